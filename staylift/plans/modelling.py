"""Train, save, apply and compare effect models. Models are fit on the training split only.

Queries that train boosted trees accept ``settings``. The default is up to 1,000 trees of depth 5,
with early stopping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staylift.jobs.scoring import score_members
from staylift.jobs.training import load_model, train_model
from staylift.models import experiments, explanations, xlearner
from staylift.models.learners import BoostedTrees, Boosting
from staylift.models.xlearner import TrainingSet, XLearner, XLearnerModel
from staylift.operators import code_features, features, uplift
from staylift.plans.dataset import Dataset
from staylift.runtime import (
    materialize,
    new_scratch_path,
    map_concurrently,
    run_jobs_concurrently,
)
from staylift.schema import APP_USAGE, CLAIMS, LOGS, SPLITS, TEST, TRAIN

EFFECT_COLUMNS = (
    "member_id",
    "outreach",
    "retained",
    "tau0",
    "tau1",
    "propensity",
    "te",
)

# Split conditions for the baseline's outcome, effect and propensity models.
BASELINE_GROUPS = ("au_count > 2", "signup_date_dt <= 395", "dx_count > 0")

SEARCH_DEPTHS = (2, 3, 5)
SEARCH_ROUNDS = (10, 50)
TRACED = Boosting(rounds=50, holdout=0.0)


def fit_and_save_model(
    train_df: DataFrame, settings: Boosting = Boosting(), output: str | None = None
) -> str:
    """Fit and save the boosted X-learner, and return the model directory."""
    output = output or new_scratch_path(train_df.sparkSession, "effect-model")
    train_model(train_df, output, XLearner.boosted(settings))
    return output


def train_effect_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Fit and save the effect model, then reload it and score the training rows."""
    train_df = materialize(Dataset(spark, data_dir).inputs())
    model = load_model(fit_and_save_model(train_df, settings, output))
    return model.transform(train_df).select(*EFFECT_COLUMNS)


def evaluate_test_members(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Return each test member's estimated effect, treatment and outcome."""
    model, test_df = _fit_model_and_build_test_inputs(
        Dataset(spark, data_dir), XLearner.boosted(settings)
    )
    return model.transform(test_df).selectExpr(
        "te", "member_id", "outreach", "1 - retained AS churn"
    )


def effect_model_hard_labels(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Score test members with an X-learner that predicts class labels in both stages."""
    model, test_df = _fit_model_and_build_test_inputs(
        Dataset(spark, data_dir), XLearner.hard_labels(settings)
    )
    return model.transform(test_df).select(*EFFECT_COLUMNS)


def effect_by_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test members with a group-mean X-learner. The effect is null if an arm is empty."""
    dataset = Dataset(spark, data_dir)
    logs = [CLAIMS, APP_USAGE]
    training_set = TrainingSet.of(
        materialize(dataset.inputs(TRAIN, logs)),
        ["signup_date_dt", "dx_count", "au_count"],
    )
    model = XLearner.group_means(*BASELINE_GROUPS).fit_prepared(training_set)
    scored_df = model.transform(dataset.inputs(TEST, logs))
    return scored_df.select("member_id", "tau0", "tau1", "propensity", "te")


def outcome_models(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Predict each member's retention probability under both arms, and impute the effect."""
    inputs_df = materialize(Dataset(spark, data_dir).all_inputs())
    training_set = TrainingSet.of(inputs_df.filter(f"split = '{TRAIN}'"))
    return xlearner.with_outcomes(
        inputs_df, training_set, BoostedTrees(settings)
    ).select(
        "split", "member_id", "outreach", "retained", "mu0", "mu1", "imputed_effect"
    )


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each member's probability of receiving outreach."""
    return _load_inputs_with_propensity(spark, data_dir).select(
        "member_id", "outreach", "propensity"
    )


def weighted_outreach_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average treatment effect of outreach with inverse propensity weighting."""
    return uplift.estimate_ipw_effect(_load_inputs_with_propensity(spark, data_dir))


def propensity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both arms occur at every propensity level; estimates are unreliable otherwise."""
    return uplift.uplift_by_propensity(_load_inputs_with_propensity(spark, data_dir))


def score_unlabelled_members(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Rank test members without using their labels, and flag the top ones for outreach.

    If ``model_folder`` is not given, a model is fit and saved first.
    """
    dataset = Dataset(spark, data_dir)
    model_folder = model_folder or fit_and_save_model(materialize(dataset.inputs()))
    output = output or new_scratch_path(spark, "outreach-list")
    return score_members(
        dataset.roster(TEST), dataset.tables(TEST, LOGS), model_folder, output
    )


def cross_fitted_effects(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Score training members out of fold, so that the training curve is free of leakage."""
    train_df = materialize(Dataset(spark, data_dir).inputs())
    scored_df = experiments.cross_fit(train_df, XLearner.boosted(settings))
    return scored_df.select("member_id", "fold", "outreach", "retained", "te")


def regularization_search(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = SEARCH_DEPTHS,
    rounds: Sequence[int] = SEARCH_ROUNDS,
) -> DataFrame:
    """Grid search tree depth and boosting rounds by Qini score on held-out training members."""
    train_df = materialize(Dataset(spark, data_dir).inputs())
    return experiments.search_settings(train_df, Boosting(holdout=0.0), depths, rounds)


def boosting_round_losses(
    spark: SparkSession, data_dir: str, settings: Boosting = TRACED
) -> DataFrame:
    """Return each retention model's loss per boosting round, to show where overfitting starts."""
    return experiments.loss_by_round(
        materialize(Dataset(spark, data_dir).inputs()), settings
    )


def claims_variant_comparison(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Compare the ranking quality of aggregate, per-code and focus-code claims features."""
    dataset = Dataset(spark, data_dir)
    codes = code_features.distinct_codes(dataset.clean(CLAIMS))

    def build_variant_inputs(split: str) -> DataFrame:
        packed_df = code_features.member_features_by_code(dataset.tables(split), codes)
        return features.build_model_inputs(
            code_features.as_model_features(packed_df, codes)
        )

    inputs_df = materialize(dataset.both_splits(build_variant_inputs))
    claims_feature_sets = {
        "all_claims": dict.fromkeys(features.log_columns(CLAIMS), 1),
        "focus_codes": dict.fromkeys(code_features.FOCUS_FEATURES, 1),
        "per_code": {"per_code": 3 * len(codes)},
    }
    claims_columns = {
        column for feature_set in claims_feature_sets.values() for column in feature_set
    }
    shared_features = {
        name: 1
        for name in features.get_feature_columns(inputs_df)
        if name not in claims_columns
    }
    variants = {
        name: shared_features | feature_set
        for name, feature_set in claims_feature_sets.items()
    }
    return experiments.compare_feature_sets(inputs_df, variants, settings)


def targeting_rule_comparison(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Compare how well the X-learner and its own outcome models rank test members."""
    model, test_df = _fit_model_and_build_test_inputs(
        Dataset(spark, data_dir), XLearner.boosted(settings)
    )
    return experiments.compare_targeting_rules(test_df, model)


def effect_feature_importance(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Compute feature importance for the estimated effect on the test split."""
    model, test_df = _fit_model_and_build_test_inputs(
        Dataset(spark, data_dir), XLearner.boosted(settings)
    )
    return experiments.feature_importance(test_df, model)


def doubly_robust_effect(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Estimate the average effect of outreach and its standard error using cross-fitted models."""
    train_df = materialize(Dataset(spark, data_dir).inputs())
    return experiments.doubly_robust_effect(train_df, settings).select(
        *["member_id", "fold", "outreach", "retained", "mu0", "mu1", "propensity"],
        *["row_effect", "effect", "std_error"],
    )


def ranking_stability(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Measure the overlap in top test members between models fit on each half of the train set."""
    dataset = Dataset(spark, data_dir)
    split_dfs = map_concurrently(
        spark, lambda split: materialize(dataset.inputs(split)), SPLITS
    )
    return experiments.ranking_stability(
        split_dfs[TRAIN], split_dfs[TEST], XLearner.boosted(settings)
    )


def explain_member_scores(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Compute each test member's Shapley values for tenure, claims, web visits and app usage."""
    inputs_df = materialize(Dataset(spark, data_dir).all_inputs())
    train_df, test_df = (
        inputs_df.filter(f"split = '{split}'") for split in (TRAIN, TEST)
    )
    model, feature_medians = run_jobs_concurrently(
        spark,
        lambda: XLearner.boosted(settings).fit(train_df),
        lambda: explanations.compute_feature_medians(
            train_df, features.get_feature_columns(train_df)
        ),
    )
    return explanations.compute_shapley_values(test_df, model, feature_medians).drop(
        "split", *model.features
    )


def uplift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment members by uplift with interpretable rules, and validate them on the test split."""
    return explanations.uplift_segments(
        materialize(Dataset(spark, data_dir).all_inputs())
    )


def _load_inputs_with_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return xlearner.with_propensity(materialize(Dataset(spark, data_dir).inputs()))


def _fit_model_and_build_test_inputs(
    dataset: Dataset, learner: XLearner
) -> tuple[XLearnerModel, DataFrame]:
    """Build test features while the model fits, to use the cores left idle between passes."""
    return run_jobs_concurrently(
        dataset.spark,
        lambda: learner.fit(materialize(dataset.inputs(TRAIN))),
        lambda: materialize(dataset.inputs(TEST)),
    )
