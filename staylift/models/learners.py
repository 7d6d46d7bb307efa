"""Base learners for the X-learner.

A learner is any Spark ML estimator that reads the columns ``features``, ``label`` and ``weight``,
where ``weight`` is the number of rows that an example represents.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, concat, expr
from pyspark.sql.types import StructType

from staylift.functions.sql import double, is_finite, quoted
from staylift.models import boosting
from staylift.models.binning import build_binned_blocks, find_thresholds
from staylift.models.boosting import MIN_IMPROVEMENT
from staylift.models.ensembles import to_spark_model
from staylift.models.persistence import CompositeModel
from staylift.models.sparse import written_out
from staylift.operators.relational import aggregate
from staylift.runtime import map_concurrently, get_checkpoint_dir

# Number of trees between checkpoints to the shared directory, which truncate the lineage.
CHECKPOINT_INTERVAL = 20

# Minimum example count at which NumPy block aggregation outweighs the Python task overhead.
MIN_BLOCK_EXAMPLES = 50_000


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the given columns into a ``features`` vector column.

    A struct column is a sparse encoding of ``size`` features: it stores ``values`` at ``positions``,
    and the remaining positions repeat the ``absent`` pattern. It is only densified here.
    """
    if missing := [feature for feature in features if feature not in rows.columns]:
        raise ValueError(f"The table lacks the features {missing}")

    def is_sparse(feature: str) -> bool:
        return isinstance(rows.schema[feature].dataType, StructType)

    arrays = []
    for sparse, group in itertools.groupby(features, is_sparse):
        columns = [col(quoted(feature)) for feature in group]
        if sparse:
            arrays.extend(map(written_out, columns))
        else:
            arrays.append(array(*(column.cast("double") for column in columns)))
    return rows.withColumn("features", array_to_vector(concat(*arrays)))


def predict(model: Transformer, rows: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with a classifier's probability of label 1, or otherwise the prediction."""
    scored_df = model.transform(rows)
    prediction_expr = "prediction"
    if "probability" in scored_df.columns:
        scored_df = scored_df.withColumn("probability", vector_to_array("probability"))
        prediction_expr = "probability[1]"
    return scored_df.selectExpr(
        *map(quoted, rows.columns), f"{prediction_expr} AS {name}"
    )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees.

    Spark's trees do not support L1 or L2 leaf regularization. Instead, the defaults use early
    stopping on a ``holdout`` set, while ``min_leaf_rows`` and ``min_gain`` prevent weak splits.

    Attributes:
        max_depth: Maximum depth of each tree.
        rounds: Maximum number of boosting rounds (trees).
        learning_rate: Weight of each tree after the first.
        min_leaf_rows: Minimum number of rows per leaf.
        min_gain: Minimum variance reduction required for a split.
        subsample: Fraction of rows sampled for each tree.
        max_bins: Maximum number of bins per feature, which limits the candidate thresholds.
        holdout: Fraction of examples held out for early stopping. Training stops once a tree no
            longer reduces the validation loss. If 0, exactly ``rounds`` trees are trained.
    """

    max_depth: int = 5
    rounds: int = 1000
    learning_rate: float = 0.1
    min_leaf_rows: int = 20
    min_gain: float = 0.0
    subsample: float = 1.0
    max_bins: int = 64
    holdout: float = 0.2
    seed: int = 0


class BoostedTrees(Estimator):
    """Gradient-boosted trees for 0/1 labels, or for continuous labels if ``regression`` is set.

    Fitting returns a Spark ML model. Large datasets are trained with the ``boosting`` module.
    """

    def __init__(self, settings: Boosting, regression: bool = False):
        super().__init__()
        self.settings = settings
        self.regression = regression

    def _fit(self, dataset: DataFrame) -> Transformer:
        settings = self.settings
        spark = dataset.sparkSession
        input_df = dataset.selectExpr(
            "features", "double(label) label", "double(weight) weight"
        )
        examples, train_stats, validation_stats = _with_holdout(
            input_df, settings, self.regression
        )
        # Spark takes the minimum leaf size as a fraction of total weight, which must be below 0.5.
        min_leaf_fraction = max(
            min((settings.min_leaf_rows - 0.5) / train_stats.n_rows, 0.499), 0.0
        )
        params = {
            "weightCol": "weight",
            "maxDepth": settings.max_depth,
            "maxIter": settings.rounds,
            "stepSize": float(settings.learning_rate),
            "minWeightFractionPerNode": min_leaf_fraction,
            "minInfoGain": float(settings.min_gain),
            "subsamplingRate": float(settings.subsample),
            "maxBins": settings.max_bins,
            "seed": settings.seed,
            "checkpointInterval": CHECKPOINT_INTERVAL,
        }
        if settings.holdout:
            params |= {
                "validationIndicatorCol": "kept_back",
                "validationTol": MIN_IMPROVEMENT,
            }
        spark_estimator = (GBTRegressor if self.regression else GBTClassifier)(**params)
        if (
            train_stats.n_examples < MIN_BLOCK_EXAMPLES
            or not boosting.supports_settings(settings)
        ):
            return spark_estimator.fit(examples)

        binning_args = train_stats.n_examples, train_stats.n_rows, settings.max_bins
        thresholds = find_thresholds(
            examples.filter("NOT kept_back"), *binning_args, settings.seed
        )
        n_bins = 1 + max(map(len, thresholds.values()), default=0)
        if n_bins > boosting.MAX_BINS:
            return spark_estimator.fit(examples)
        get_checkpoint_dir(spark)
        n_features = len(input_df.first().features)
        trees = boosting.boost(
            build_binned_blocks(examples, thresholds),
            train_stats.n_examples,
            (n_features, n_bins),
            settings,
            self.regression,
            min_leaf_weight=min_leaf_fraction * train_stats.n_rows,
            kept_back_weight=validation_stats.n_rows if validation_stats else 0,
        )
        return to_spark_model(
            spark, trees, thresholds, n_features, self.regression, params
        )


def _with_holdout(
    examples: DataFrame, settings: Boosting, regression: bool
) -> tuple[DataFrame, Row, Row | None]:
    """Add the ``kept_back`` validation flag and compute training and validation sizes in one pass.

    If a holdout is requested but either split would be empty, all examples are used in both.
    """
    holdout_expr = (
        f"pmod(xxhash64(features, {settings.seed}), 1000) < {1000 * settings.holdout}"
    )
    flagged_df = examples.withColumn("kept_back", expr(holdout_expr))
    valid_label_expr = is_finite("label") if regression else "label IN (0, 1)"
    split_stats = aggregate(
        flagged_df,
        ["kept_back"],
        "count(*) AS n_examples",
        "sum(weight) AS n_rows",
        f"count_if(({valid_label_expr} AND weight >= 0 AND {is_finite('weight')}) IS NOT TRUE) AS n_invalid",
    ).collect()
    if not split_stats or any(stats.n_invalid for stats in split_stats):
        raise ValueError("Boosting needs examples, all with a valid label and weight")
    if not settings.holdout:
        return flagged_df, split_stats[0], None
    if len(split_stats) == 2:
        return flagged_df, *sorted(split_stats)
    duplicated_df = examples.withColumn(
        "kept_back", expr("explode(array(false, true))")
    )
    return duplicated_df, split_stats[0], split_stats[0]


class LikeliestClass(Estimator):
    """One-vs-rest classifier for a small set of integer labels."""

    def __init__(self, classifier: Estimator, classes: Sequence[int] = (-1, 0, 1)):
        super().__init__()
        self.classifier = classifier
        self.classes = classes

    def _fit(self, dataset: DataFrame) -> LikeliestClassModel:
        class_present = dataset.selectExpr(
            *(f"bool_or(label = {c})" for c in self.classes)
        ).first()
        classes = [
            label for label, present in zip(self.classes, class_present) if present
        ]
        # With one or two classes, the first needs no classifier: its probability is the complement.
        indexes = range(0 if len(classes) > 2 else 1, len(classes))

        def fit_class(index: int) -> Transformer:
            is_class = expr(f"double(label = {classes[index]})")
            return self.classifier.fit(dataset.withColumn("label", is_class))

        models = map_concurrently(dataset.sparkSession, fit_class, indexes)
        submodels = {f"class_{index}": model for index, model in models.items()}
        return LikeliestClassModel(submodels, classes=classes)


class LikeliestClassModel(CompositeModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset
        for name, model in self.parts.items():
            scored_df = predict(model, scored_df, name)
        complement_expr = " - ".join(["1D", *self.parts])
        candidates = ", ".join(
            f"struct({f'class_{i}' if f'class_{i}' in self.parts else complement_expr} AS p, {label} AS label)"
            for i, label in enumerate(self.details["classes"])
        )
        argmax_expr = f"array_max(array({candidates})).label AS prediction"
        return scored_df.selectExpr(*map(quoted, dataset.columns), argmax_expr)


class GroupMean(Estimator):
    """Predicts the weighted mean label of each group defined by a boolean SQL ``condition``.

    An empty group falls back to the overall mean. With no training examples, predictions are null.
    """

    def __init__(self, condition: str):
        super().__init__()
        self.condition = condition

    def _fit(self, dataset: DataFrame) -> GroupMeanModel:
        def build_mean_expr(predicate: str) -> str:
            return f"sum(IF({predicate}, label * weight, NULL)) / sum(IF({predicate}, weight, NULL))"

        predicates = (self.condition, f"NOT ({self.condition})")
        means_df = dataset.selectExpr(
            *(
                f"coalesce({build_mean_expr(p)}, {build_mean_expr('true')})"
                for p in predicates
            )
        )
        return GroupMeanModel(condition=self.condition, means=list(means_df.first()))


class GroupMeanModel(CompositeModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = ", ".join(map(double, self.details["means"]))
        return dataset.selectExpr(
            "*", f"IF({self.details['condition']}, {means}) AS prediction"
        )
