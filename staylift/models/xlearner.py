"""X-learner for estimating the uplift of outreach on each member's retention probability.

No member is observed both with and without outreach, so the effect is estimated with five models:

``mu0``, ``mu1``    retention without and with outreach, each trained on its own arm
``tau0``, ``tau1``  each arm's effects, imputed from its outcomes and the other arm's model
``propensity``      the probability of outreach, used to weight the two effect models

The estimate is ``te = propensity * tau0 + (1 - propensity) * tau1``. See Künzel, Sekhon, Bickel and
Yu, "Metalearners for estimating heterogeneous treatment effects using machine learning" (2019).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StructType

from staylift.functions.sql import is_finite, quoted
from staylift.models.learners import (
    BoostedTrees,
    Boosting,
    GroupMean,
    LikeliestClass,
    predict,
    with_feature_vector,
)
from staylift.models.logistic import RidgeLogistic
from staylift.models.persistence import CompositeModel
from staylift.operators.features import get_feature_columns
from staylift.operators.relational import aggregate
from staylift.runtime import materialize, map_concurrently, run_jobs_concurrently

UNTREATED, TREATED = ARMS = (0, 1)

IMPUTED_EFFECT = {UNTREATED: "mu1 - retained", TREATED: "retained - mu0"}

# Propensity scores are clipped to these bounds wherever they are used as weights.
PROPENSITY_LIMITS = (0.01, 0.99)

# Training makes many short passes, so partitions should be neither too small nor too large.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Validated training data, partitioned and materialized once for all models.

    Identical rows are deduplicated into one example with a ``weight``, then partitioned and sorted
    by value. This avoids skew from duplicates and makes training independent of input order.
    """

    examples: DataFrame
    features: list[str]
    arm_sizes: tuple[int, int]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str] | None = None) -> TrainingSet:
        """Build a training set, scanning ``df`` twice. Uses all feature columns by default."""
        features = list(features or get_feature_columns(df))
        arm_sizes = _validate_arm_sizes(df, features)
        n_rows = sum(arm_sizes)
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            min(1 + n_rows // MIN_ROWS_PER_TASK, cores), n_rows // MAX_ROWS_PER_TASK
        )
        keys = [*map(quoted, features), "outreach", "retained"]
        examples = aggregate(df, keys, "double(count(*)) AS weight")
        partitioned_df = examples.repartition(n_partitions, *keys).sortWithinPartitions(
            *keys
        )
        return cls(
            materialize(with_feature_vector(partitioned_df, features)),
            features,
            arm_sizes,
        )

    def arm(self, outreach: int) -> DataFrame:
        return self.examples.filter(f"outreach = {outreach}")

    def require_both_arms(self) -> None:
        if not all(self.arm_sizes):
            untreated, treated = self.arm_sizes
            raise ValueError(
                f"Both outreach arms need rows; got {treated} treated and {untreated} untreated"
            )


class XLearner(Estimator):
    """Fits the five models on rows with ``outreach``, ``retained`` and numeric features."""

    def __init__(
        self,
        outcome: Estimator,
        effect: Estimator,
        propensity: Estimator,
        features: Sequence[str] | None = None,
    ):
        super().__init__()
        self.outcome = outcome
        self.effect = effect
        self.propensity = propensity
        self.features = features

    @classmethod
    def boosted(
        cls, settings: Boosting = Boosting(), features: Sequence[str] | None = None
    ) -> XLearner:
        """Use boosted trees to model retention probabilities, then regress effects on that scale."""
        effect = BoostedTrees(settings, regression=True)
        return cls(BoostedTrees(settings), effect, RidgeLogistic(), features)

    @classmethod
    def hard_labels(
        cls, settings: Boosting = Boosting(), features: Sequence[str] | None = None
    ) -> XLearner:
        """Use boosted trees that predict class labels in both stages, so effects are -1, 0 or 1."""
        classifier = LikeliestClass(BoostedTrees(settings))
        return cls(classifier, classifier, RidgeLogistic(), features)

    @classmethod
    def group_means(cls, outcome: str, effect: str, propensity: str) -> XLearner:
        """Build a hand-checkable baseline: each model is two group means, split by a condition."""
        return cls(GroupMean(outcome), GroupMean(effect), GroupMean(propensity))

    def fit_propensity(self, training: TrainingSet) -> Transformer:
        return fit_target(self.propensity, training.examples, "outreach")

    def fit_prepared(
        self, training: TrainingSet, propensity: Transformer | None = None
    ) -> XLearnerModel:
        """Fit both arms concurrently, along with the propensity model unless one is provided."""

        def fit_arm(arm: int) -> dict[str, Transformer]:
            outcome_model = fit_target(self.outcome, training.arm(arm), "retained")
            other_arm = 1 - arm
            # Materialize to avoid shipping the outcome model to tasks and rescoring on every pass.
            scored_df = materialize(
                predict(outcome_model, training.arm(other_arm), f"mu{arm}")
            )
            effect_model = fit_target(self.effect, scored_df, IMPUTED_EFFECT[other_arm])
            return {f"mu{arm}": outcome_model, f"tau{other_arm}": effect_model}

        results = run_jobs_concurrently(
            training.examples.sparkSession,
            lambda: fit_arm(UNTREATED),
            lambda: fit_arm(TREATED),
            lambda: {"propensity": propensity or self.fit_propensity(training)},
        )
        parts = {name: model for result in results for name, model in result.items()}
        return XLearnerModel(parts, features=training.features)

    def _fit(self, dataset: DataFrame) -> XLearnerModel:
        training = TrainingSet.of(dataset, self.features)
        training.require_both_arms()
        return self.fit_prepared(training)


class XLearnerModel(CompositeModel):
    """Scores batch or streaming DataFrames using only their feature columns, without a shuffle."""

    @property
    def features(self) -> list[str]:
        return self.details["features"]

    def predict(self, df: DataFrame, *model_names: str) -> DataFrame:
        """Add a prediction column for each requested submodel, named after that submodel."""
        scored_df = with_feature_vector(df, self.features)
        for name in model_names:
            scored_df = predict(self.parts[name], scored_df, name)
        return scored_df.drop("features")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.predict(dataset, "tau0", "tau1", "propensity")
        return scored_df.selectExpr(
            "*", "propensity * tau0 + (1 - propensity) * tau1 AS te"
        )


def fit_target(learner: Estimator, examples: DataFrame, target: str) -> Transformer:
    """Fit a base learner to the SQL expression ``target``."""
    return learner.fit(with_label(examples, target))


def with_label(examples: DataFrame, target: str) -> DataFrame:
    return examples.selectExpr("*", f"double({target}) AS label")


def with_outcomes(
    df: DataFrame, training: TrainingSet, learner: Estimator
) -> DataFrame:
    """Run only the first stage, adding ``mu0``, ``mu1`` and each row's ``imputed_effect``."""
    training.require_both_arms()
    models = map_concurrently(
        df.sparkSession,
        lambda arm: fit_target(learner, training.arm(arm), "retained"),
        ARMS,
    )
    scored_df = with_feature_vector(df, training.features)
    for arm, model in models.items():
        scored_df = predict(model, scored_df, f"mu{arm}")
    effect_expr = (
        f"IF(outreach = 1, {IMPUTED_EFFECT[TREATED]}, {IMPUTED_EFFECT[UNTREATED]})"
    )
    return scored_df.drop("features").selectExpr(
        "*", f"{effect_expr} AS imputed_effect"
    )


def with_propensity(df: DataFrame, training: TrainingSet | None = None) -> DataFrame:
    """Add the propensity score, clipped to ``PROPENSITY_LIMITS``; null if either arm is empty.

    The model is fit on ``training``, which is built from ``df`` by default.
    """
    training = training or TrainingSet.of(df)
    if not all(training.arm_sizes):
        return df.selectExpr("*", "double(NULL) AS propensity")
    model = fit_target(RidgeLogistic(), training.examples, "outreach")
    low, high = PROPENSITY_LIMITS
    return predict(
        model, with_feature_vector(df, training.features), "_chance"
    ).selectExpr(
        *map(quoted, df.columns),
        f"least(greatest(_chance, {low}D), {high}D) AS propensity",
    )


def _validate_arm_sizes(df: DataFrame, features: Sequence[str]) -> tuple[int, int]:
    numeric_types = NumericType | BooleanType
    features = [
        f for f in features if not isinstance(df.schema[f].dataType, StructType)
    ]
    if non_numeric := [
        f for f in features if not isinstance(df.schema[f].dataType, numeric_types)
    ]:
        raise ValueError(f"Features must be numbers, and these are not: {non_numeric}")
    checks = (
        f"({is_finite(f'double({quoted(feature)})')}) IS TRUE" for feature in features
    )
    all_finite = f"array_min(array({', '.join(['true', *checks])}))"
    n_invalid, *arm_sizes = df.selectExpr(
        f"count_if((outreach IN (0, 1) AND retained IN (0, 1) AND {all_finite}) IS NOT TRUE)",
        *(f"count_if(outreach = {arm})" for arm in ARMS),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rows lack a finite feature or have a flag other than 0 and 1"
        )
    return tuple(arm_sizes)
