"""Feature binning into columnar blocks, with one byte per value, for fast scans in tree training.

Bin thresholds are computed with the same algorithm and sample as Spark ML's trees, so both
implementations train the same model. All examples are binned, not just the sample.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size for computing thresholds, unless the number of bins squared is larger.
SAMPLED_EXAMPLES = 10_000

# A block is flushed once it reaches this many examples, or this many bytes across all features.
BLOCK_EXAMPLES = 60_000
BLOCK_BYTES = 8_000_000

# Above this feature count, a feature is stored sparsely if one bin holds this fraction of a block.
SPARSE_FEATURE_THRESHOLD = 16
DEFAULT_BIN_SHARE = 0.85

# Sample size for estimating a block's default bins. A poor estimate only affects performance.
DEFAULT_BIN_SAMPLE_SIZE = 500


def find_thresholds(
    examples: DataFrame, n_examples: int, total_weight: float, max_bins: int, seed: int
) -> dict[int, np.ndarray]:
    """Return the bin thresholds of each feature that has a nonzero value in the sample."""
    n_bins = min(max_bins, n_examples)
    fraction = min(max(n_bins**2, SAMPLED_EXAMPLES) / n_examples, 1.0)

    def compute_thresholds(values: pa.Table) -> pa.Table:
        value = values["value"].to_numpy()
        weight = values["weight"].to_numpy()
        edges = _quantile_thresholds(value, weight, fraction * total_weight, n_bins)
        return pa.table({"feature": values["feature"][:1], "thresholds": [edges]})

    values = _sample(examples, fraction, seed).select(
        posexplode(vector_to_array("features")).alias("feature", "value"), "weight"
    )
    by_feature = values.filter("value != 0").groupBy("feature")
    result = by_feature.applyInArrow(
        compute_thresholds, "feature INT, thresholds ARRAY<DOUBLE>"
    )
    return {feature: np.array(thresholds) for feature, thresholds in result.collect()}


def build_binned_blocks(examples: DataFrame, thresholds: dict[int, np.ndarray]) -> RDD:
    """Return an RDD of ``(is_holdout, bins, label, weight)`` blocks.

    ``bins`` is ``(dense, default_bins, sparse)``. ``dense`` maps some features to their full
    columns. For the other features, an example is in the default bin unless it appears in
    ``sparse``, which holds three arrays in coordinate (COO) format: feature, example and bin.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _bin_batches(batches, thresholds):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    inputs = examples.select(
        vector_to_array("features"), "label", "weight", "kept_back"
    )
    return inputs.mapInArrow(serialize_blocks, "block BINARY").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as Spark ML's trees for this seed; ``DataFrame.sample`` would differ."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _quantile_thresholds(
    value: np.ndarray, weight: np.ndarray, expected_weight: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split the values into bins of roughly equal weight.

    Any shortfall from ``expected_weight`` is attributed to implicit zeros.
    """
    zero_weight = expected_weight - weight.sum()
    if zero_weight > 100 * len(value) * np.finfo(float).eps:
        value = np.append(value, 0)
        weight = np.append(weight, zero_weight)
    distinct, inverse = np.unique(value, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weight).cumsum()
    thresholds, target = [], expected_weight / n_bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
            target += expected_weight / n_bins
    return np.array(thresholds)


def _bin_batches(
    batches: Iterator[pa.RecordBatch], thresholds: dict
) -> Iterator[tuple]:
    buffer, n_examples = [], 0
    for batch in batches:
        features, *other_cols = batch.columns
        values = features.flatten().to_numpy().reshape(len(batch), -1)
        label, weight, is_holdout = (
            column.to_numpy(zero_copy_only=False) for column in other_cols
        )
        if not np.isfinite(values).all():
            raise ValueError("Features must be finite")
        bins = np.zeros(values.shape[::-1], np.uint8)
        for feature, edges in thresholds.items():
            bins[feature] = np.searchsorted(edges, values[:, feature])
        buffer.append((is_holdout, bins, label, weight))
        n_examples += len(batch)
        if n_examples >= min(BLOCK_EXAMPLES, BLOCK_BYTES / len(bins)):
            yield from _merge_into_blocks(buffer)
            buffer, n_examples = [], 0
    if buffer:
        yield from _merge_into_blocks(buffer)


def _merge_into_blocks(batches: list[tuple]) -> Iterator[tuple]:
    is_holdout, bins, label, weight = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*batches)
    )
    groups = is_holdout.astype(np.uint8)
    if len(bins) > SPARSE_FEATURE_THRESHOLD:
        # Examples with mostly non-default bins, such as imputed ones, go into separate blocks.
        groups[
            (bins != _most_frequent_bins(bins)[:, None]).sum(axis=0, dtype=np.int32)
            > len(bins) / 2
        ] += 2
    for group in np.flatnonzero(np.bincount(groups)):
        rows = np.flatnonzero(groups == group)
        compressed = _compress_bins(bins.take(rows, axis=1))
        yield bool(group % 2), compressed, _downcast_to_bytes(
            label[rows]
        ), _downcast_to_bytes(weight[rows])


def _most_frequent_bins(bins: np.ndarray) -> np.ndarray:
    sample = bins[:, :: 1 + bins.shape[1] // DEFAULT_BIN_SAMPLE_SIZE]
    return np.array([np.bincount(column).argmax() for column in sample], np.uint8)


def _compress_bins(bins: np.ndarray) -> tuple[dict, np.ndarray, tuple]:
    default_bins = _most_frequent_bins(bins)
    dense = {}
    non_default = bins != default_bins[:, None]
    for feature, mask in enumerate(non_default):
        if len(bins) <= SPARSE_FEATURE_THRESHOLD or np.count_nonzero(mask) > (
            1 - DEFAULT_BIN_SHARE
        ) * len(mask):
            dense[feature], mask[:] = bins[feature], False
    feature, example = np.divmod(np.flatnonzero(non_default), bins.shape[1])
    return (
        dense,
        default_bins,
        (feature.astype(np.int32), example.astype(np.int32), bins[feature, example]),
    )


def _downcast_to_bytes(values: np.ndarray) -> np.ndarray:
    """Downcast to int8 if the conversion is lossless; otherwise return the values unchanged."""
    downcast = values.clip(-128, 127).astype(np.int8)
    return downcast if np.array_equal(downcast, values) else values
