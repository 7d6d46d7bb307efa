"""Trees from ``boosting`` as Spark ML's own models, which score rows and are stored as usual."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import SparkSession

from staylift.models.boosting import Tree
from staylift.runtime import new_scratch_path, run_jobs_concurrently
from staylift.sources.files import Folder, escape_glob
from staylift.sources.local import create_local_dataframe

TREE_SCHEMA = "treeID INT, metadata STRING, weights DOUBLE"
NODE_SCHEMA = """treeID INT, nodeData STRUCT<id INT, prediction DOUBLE, impurity DOUBLE,
    impurityStats ARRAY<DOUBLE>, rawCount BIGINT, gain DOUBLE, leftChild INT, rightChild INT,
    split STRUCT<featureIndex INT, leftCategoriesOrThreshold ARRAY<DOUBLE>, numCategories INT>>"""


def to_spark_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    thresholds: Mapping[int, Sequence[float]],
    n_features: int,
    regression: bool,
    params: Mapping[str, object],
) -> Transformer:
    """Hand the trees over in Spark ML's storage format, its only public way to take given trees."""
    kind = GBTRegressionModel if regression else GBTClassificationModel

    def metadata(model: type, params: Mapping[str, object], **more: int) -> str:
        name = f"{model.__module__}.{model.__name__}".replace(
            "pyspark", "org.apache.spark"
        )
        uid = f"{model.__name__}_{uuid.uuid4().hex[-12:]}"
        origin = {
            "class": name,
            "uid": uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        settings = {"paramMap": params, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps(origin | settings | more)

    def write(name: str, rows: list[tuple], schema: str) -> None:
        create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            folder.path_of(name)
        )

    listed = [
        (n, metadata(DecisionTreeRegressionModel, {}), t.weight)
        for n, t in enumerate(trees)
    ]
    nodes = [
        (n, node)
        for n, tree in enumerate(trees)
        for node in _serialize_nodes(tree, thresholds)
    ]
    folder = Folder(spark, new_scratch_path(spark, "trees"))
    try:
        header = metadata(kind, params, numFeatures=n_features, numTrees=len(trees))
        folder.write_text("metadata/part-00000", header)
        run_jobs_concurrently(
            spark,
            lambda: write("treesMetadata", listed, TREE_SCHEMA),
            lambda: write("data", nodes, NODE_SCHEMA),
        )
        return kind.load(escape_glob(folder.path))
    finally:
        folder.remove("")


def _serialize_nodes(
    tree: Tree, thresholds: Mapping[int, Sequence[float]]
) -> Iterator[tuple]:
    """Variances and unweighted counts are left unknown; no prediction or importance needs them."""
    ids = {node: index for index, node in enumerate(sorted(tree.totals))}
    for node, index in ids.items():
        weight = tree.totals[node].real
        total = tree.totals[node].imag
        branch = -1.0, -1, -1, (-1, [], -1)
        if node in tree.splits:
            feature, last_left = tree.splits[node]
            split = feature, [thresholds[feature][last_left]], -1
            branch = tree.gains[node], ids[2 * node], ids[2 * node + 1], split
        yield index, total / weight, math.nan, [weight, total, math.nan], -1, *branch
