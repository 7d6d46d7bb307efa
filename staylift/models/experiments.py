"""Experiments for model selection and diagnostics.

Inputs are the materialized output of ``features.build_model_inputs``. Independent fits run
concurrently, and all their Qini scores come from one grouped curve. Folds are assigned by member
ID, so a member's rows never leak between training and validation.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, get, lit

from staylift.functions.sql import double, quoted, floor_fraction
from staylift.models.learners import BoostedTrees, Boosting, predict
from staylift.models.xlearner import (
    ARMS,
    TrainingSet,
    XLearner,
    XLearnerModel,
    with_label,
    with_outcomes,
    with_propensity,
)
from staylift.operators.ordering import (
    SortOrder,
    with_position_single_partition,
    with_position,
)
from staylift.operators.qini import QiniCurve
from staylift.operators.relational import (
    aggregate,
    union_with_label,
    aggregate_with_empty_groups,
    union_all,
)
from staylift.operators.uplift import uplift_at_k
from staylift.runtime import (
    cached,
    materialize,
    map_concurrently,
    run_jobs_concurrently,
)
from staylift.schema import OUTREACH_SHARE, SPLITS, TRAIN
from staylift.sources.local import create_local_dataframe

FIT, VALIDATION = PARTS = ("fit", "validation")

# Hold out one in five members for validation.
VALIDATION_SPLIT_EXPR = f"IF(pmod(member_id, 5) = 0, '{VALIDATION}', '{FIT}')"

# Log loss clips probabilities to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 1e-6

HALVES = ("even", "odd")


def cross_fit(inputs: DataFrame, learner: XLearner, n_folds: int = 3) -> DataFrame:
    """Add each row's ``fold`` and its out-of-fold scores."""
    fold_expr = f"int(pmod(member_id, {n_folds}))"
    folds_df = inputs.selectExpr("*", f"{fold_expr} AS _fold")

    def score_fold(fold: int) -> DataFrame:
        model = learner.fit(folds_df.filter(f"_fold != {fold}").drop("_fold"))
        return model.transform(inputs.filter(f"{fold_expr} = {fold}"))

    # Each fit scans all rows twice, and the columnar cache is much cheaper to scan than row storage.
    with cached(folds_df):
        scored_folds = map_concurrently(inputs.sparkSession, score_fold, range(n_folds))
    return union_all(scored_folds.values()).selectExpr("*", f"{fold_expr} AS fold")


def doubly_robust_effect(
    inputs: DataFrame, settings: Boosting, n_folds: int = 3
) -> DataFrame:
    """Add cross-fitted ``mu0``, ``mu1`` and ``propensity``, and the doubly robust ``row_effect``.

    Its mean, ``effect``, estimates the average treatment effect if either the outcome models or the
    propensity model is correctly specified. ``effect`` and ``std_error`` are repeated on every row.
    """
    folds_df = inputs.selectExpr("*", f"int(pmod(member_id, {n_folds})) AS fold")

    def predict_fold(fold: int) -> DataFrame:
        training_set = TrainingSet.of(folds_df.filter(f"fold != {fold}").drop("fold"))
        holdout_df = with_outcomes(
            folds_df.filter(f"fold = {fold}"), training_set, BoostedTrees(settings)
        )
        return with_propensity(holdout_df, training_set)

    predictions = map_concurrently(inputs.sparkSession, predict_fold, range(n_folds))
    correction_expr = "IF(outreach = 1, (retained - mu1) / propensity, (mu0 - retained) / (1 - propensity))"
    effects_df = union_all(predictions.values()).selectExpr(
        "*", f"mu1 - mu0 + {correction_expr} AS row_effect"
    )
    effects_df = materialize(effects_df)
    mean, std_error = effects_df.selectExpr(
        "avg(row_effect)", "stddev(row_effect) / sqrt(count(*))"
    ).first()
    return effects_df.selectExpr(
        "*", f"{double(mean)} AS effect", f"{double(std_error)} AS std_error"
    )


def ranking_stability(
    train: DataFrame,
    test: DataFrame,
    learner: XLearner,
    fraction: float = OUTREACH_SHARE,
) -> DataFrame:
    """Score and rank test members with two models, trained on even and on odd member IDs.

    ``in_top`` shows which models rank the member in their top ``fraction``, and ``overlap`` is the
    proportion common to both top sets. Members are deduplicated to their longest-tenure row.
    """
    longest_tenure_expr = "max_by(struct(*), signup_date_dt) AS chosen"
    members_df, *models = run_jobs_concurrently(
        train.sparkSession,
        lambda: materialize(
            aggregate(test, ["member_id"], longest_tenure_expr).select("chosen.*")
        ),
        lambda: learner.fit(train.filter("pmod(member_id, 2) = 0")),
        lambda: learner.fit(train.filter("pmod(member_id, 2) = 1")),
    )
    scores = (model.transform(members_df).select("member_id", "te") for model in models)
    scored_df = materialize(union_with_label(dict(zip(HALVES, scores)), "half"))
    # Use only numeric aggregates: collecting a list per member would make Spark sort all rows twice.
    ranks_df = aggregate(
        with_position(scored_df, [desc("te"), "member_id"], ["half"]),
        ["member_id"],
        *(f"max(IF(half = '{half}', te, NULL)) AS te_{half}" for half in HALVES),
        *(
            f"max(IF(half = '{half}', position, NULL)) AS rank_{half}"
            for half in HALVES
        ),
        f"{floor_fraction('max(list_size)', fraction)} AS top",
    )
    label_index_expr = "1 + int(rank_even <= top) + 2 * int(rank_odd <= top)"
    in_top_expr = f"elt({label_index_expr}, 'neither', 'even', 'odd', 'both') AS in_top"
    comparison_df = materialize(ranks_df.selectExpr("* EXCEPT (top)", in_top_expr))
    overlap_expr = (
        f"try_divide(count_if(in_top = 'both'), {floor_fraction('count(*)', fraction)})"
    )
    return comparison_df.selectExpr(
        "*", f"{double(comparison_df.selectExpr(overlap_expr).first()[0])} AS overlap"
    )


def search_settings(
    inputs: DataFrame,
    base_settings: Boosting,
    depths: Sequence[int],
    rounds: Sequence[int],
) -> DataFrame:
    """Grid-search tree depth and boosting rounds, returning fit and validation Qini scores."""
    training_set = _part(inputs, FIT)
    training_set.require_both_arms()
    propensity = XLearner.boosted(base_settings).fit_propensity(training_set)
    # Schedule the slowest fits first so that the faster ones overlap with them.
    grid = sorted(
        itertools.product(depths, rounds), key=lambda params: -params[0] * params[1]
    )

    def fit_and_score(params: tuple[int, int]) -> DataFrame:
        depth, n_trees = params
        learner = XLearner.boosted(
            replace(base_settings, max_depth=depth, rounds=n_trees)
        )
        scored_df = learner.fit_prepared(training_set, propensity).transform(inputs)
        return scored_df.selectExpr(
            f"{depth} max_depth",
            f"{n_trees} rounds",
            f"{VALIDATION_SPLIT_EXPR} split",
            "*",
        )

    scored_df = union_all(
        map_concurrently(inputs.sparkSession, fit_and_score, grid).values()
    )
    metrics_df = _qini_by_split(
        scored_df, {"max_depth": depths, "rounds": rounds}, PARTS
    )
    return _mark_best(
        metrics_df.selectExpr("*", "fit_qini - validation_qini AS overfit_gap"),
        [desc_nulls_last("validation_qini"), "max_depth", "rounds"],
    )


def compare_feature_sets(
    inputs: DataFrame, variants: Mapping[str, Mapping[str, int]], settings: Boosting
) -> DataFrame:
    """Train a model on each named feature set and return its train and test Qini scores.

    Each variant maps its column names to the number of features in each column.
    """
    train = inputs.filter(f"split = '{TRAIN}'")

    def fit_and_score(variant: str) -> DataFrame:
        scored_df = (
            XLearner.boosted(settings, variants[variant]).fit(train).transform(inputs)
        )
        return scored_df.select("split", "te", "outreach", "retained")

    scored_variants = map_concurrently(inputs.sparkSession, fit_and_score, variants)
    metrics_df = _qini_by_split(
        union_with_label(scored_variants, "variant"),
        {"variant": list(variants)},
        SPLITS,
    )
    feature_counts = ", ".join(
        f"'{variant}', {sum(sizes.values())}" for variant, sizes in variants.items()
    )
    return _mark_best(
        metrics_df.selectExpr(
            "variant",
            f"map({feature_counts})[variant] AS n_features",
            *metrics_df.columns[1:],
        ),
        [desc_nulls_last("test_qini"), "variant"],
    )


def compare_targeting_rules(
    inputs: DataFrame, model: XLearnerModel, fraction: float = OUTREACH_SHARE
) -> DataFrame:
    """Compare the X-learner with two baselines on Qini score and uplift in the top ``fraction``."""
    rules = {
        "x_learner": "te",
        "outcome_difference": "mu1 - mu0",
        "churn_risk": "1 - mu0",
    }
    methods = {"method": list(rules)}
    base_cols = ["member_id", "outreach", "retained"]
    predictions_df = model.predict(model.transform(inputs), "mu0", "mu1")
    # The next six passes each scan every stored row, so store wide rows and unpivot on read.
    wide_df = materialize(
        predictions_df.selectExpr(
            *base_cols, *(f"{score} AS {method}" for method, score in rules.items())
        )
    )
    stack_args = ", ".join(f"'{method}', {method}" for method in rules)
    scored_df = wide_df.selectExpr(
        *base_cols, f"stack({len(rules)}, {stack_args}) AS (method, te)"
    )
    qini_df, uplift_df = run_jobs_concurrently(
        inputs.sparkSession,
        lambda: QiniCurve.of(scored_df, methods).score(),
        lambda: uplift_at_k(scored_df, [fraction], ["overall"], methods),
    )
    metrics_df = qini_df.join(uplift_df, "method").selectExpr(
        "method", "n_rows AS n_test", "qini_score", "uplift AS top_uplift"
    )
    return _mark_best(metrics_df, [desc_nulls_last("qini_score"), "method"])


def loss_by_round(inputs: DataFrame, settings: Boosting) -> DataFrame:
    """Return each retention model's mean fit and validation log loss after every boosting round."""
    spark = inputs.sparkSession
    fit_set, validation_set = map_concurrently(
        spark, lambda part: _part(inputs, part), PARTS
    ).values()

    def compute_loss_curve(arm: int) -> list[tuple]:
        sizes = fit_set.arm_sizes[arm], validation_set.arm_sizes[arm]
        losses = [[None] * settings.rounds for _ in PARTS]
        if sizes[0]:
            datasets = [
                with_label(part.arm(arm), "retained")
                for part in (fit_set, validation_set)
            ]
            model = BoostedTrees(replace(settings, holdout=0.0)).fit(datasets[0])
            for index in range(2 if sizes[1] else 1):
                losses[index] = _staged_losses(model, datasets[index])
        best_index = losses[1].index(min(losses[1])) if all(sizes) else 0
        return [
            (arm, i + 1, *sizes, *pair, i == best_index)
            for i, pair in enumerate(zip(*losses))
        ]

    return create_local_dataframe(
        spark,
        itertools.chain(*map_concurrently(spark, compute_loss_curve, ARMS).values()),
        "outreach BIGINT, rounds INT, n_fit BIGINT, n_validation BIGINT, "
        "fit_loss DOUBLE, validation_loss DOUBLE, best BOOLEAN",
    )


def feature_importance(
    inputs: DataFrame, model: XLearnerModel, seed: int = 0
) -> DataFrame:
    """Rank features by the mean absolute change in ``te`` when each is resampled from a random row.

    Rows are indexed in sorted order, and a hash of the index selects each row's donor. This is
    deterministic, requires a single join without skew, and never uses outcomes.
    """
    features = [quoted(feature) for feature in model.features]
    indexed_df = with_position(
        inputs.select("member_id", *features), ["member_id", *features]
    )
    donors_df = indexed_df.selectExpr(
        "position AS draw", f"struct({', '.join(features)}) AS donor"
    )
    baseline_df = model.transform(indexed_df).selectExpr(
        *features,
        "te AS own_te",
        f"pmod(xxhash64(position, {seed}), list_size) + 1 AS draw",
    )
    perturbed_df = (
        baseline_df.join(donors_df, "draw")
        .selectExpr("*", f"explode(sequence(0, {len(features) - 1})) AS slot")
        .selectExpr(
            "slot",
            "own_te",
            *(
                f"IF(slot = {i}, donor.{name}, {name}) AS {name}"
                for i, name in enumerate(features)
            ),
        )
    )
    importance_df = aggregate_with_empty_groups(
        model.transform(perturbed_df).selectExpr("slot", "abs(te - own_te) AS change"),
        {"slot": range(len(features))},
        "count(change) AS n_test",
        # Decimal sums are exact and order-independent, which keeps the ranks deterministic.
        "coalesce(double(sum(CAST(change AS DECIMAL(18, 15)))) / count(change), 0D) AS importance",
    ).withColumn("feature", get(lit(model.features), "slot"))
    return with_position_single_partition(
        importance_df, [desc("importance"), "feature"]
    ).selectExpr("feature", "n_test", "importance", "position AS rank")


def _staged_losses(model: GBTClassificationModel, examples: DataFrame) -> list[float]:
    """Compute the mean log loss after each boosting round in a single pass."""
    df = examples.select("features", "label", "weight")
    for tree_index, tree in enumerate(model.trees):
        df = predict(tree, df, f"leaf_{tree_index}")
    contributions = ", ".join(
        f"{double(weight)} * leaf_{i}" for i, weight in enumerate(model.treeWeights)
    )
    cumsum_lambda = "(sums, step) -> array_append(sums, element_at(sums, -1) + step)"
    df = df.selectExpr(
        "*", f"aggregate(array({contributions}), array(0D), {cumsum_lambda}) AS margins"
    )
    low = double(MIN_PROBABILITY)
    high = double(1 - MIN_PROBABILITY)
    probability_expr = (
        f"least(greatest(1 / (1 + exp(2 * (1 - 2 * label) * margin)), {low}), {high})"
    )
    margins_df = df.selectExpr(
        "label", "weight", "posexplode(margins) AS (n_trees, margin)"
    )
    losses_df = aggregate(
        margins_df, ["n_trees"], f"-sum(weight * ln({probability_expr})) / sum(weight)"
    )
    return [loss for _, loss in sorted(losses_df.collect())[1:]]


def _part(inputs: DataFrame, part: str) -> TrainingSet:
    return TrainingSet.of(inputs.filter(f"{VALIDATION_SPLIT_EXPR} = '{part}'"))


def _qini_by_split(
    scored_df: DataFrame, model_keys: Mapping[str, Sequence], splits: Sequence[str]
) -> DataFrame:
    """Return one row per model, with per-split row counts followed by per-split Qini scores."""
    materialized_df = materialize(
        scored_df.select(*model_keys, "split", "te", "outreach", "retained")
    )
    return aggregate(
        QiniCurve.of(materialized_df, {**model_keys, "split": splits}).score(),
        model_keys,
        *(f"max(IF(split = '{split}', n_rows, NULL)) AS n_{split}" for split in splits),
        *(
            f"max(IF(split = '{split}', qini_score, NULL)) AS {split}_qini"
            for split in splits
        ),
    )


def _mark_best(candidates: DataFrame, order: SortOrder) -> DataFrame:
    return with_position_single_partition(candidates, order).selectExpr(
        *candidates.columns, "position = 1 AS best"
    )
