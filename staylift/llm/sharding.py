"""Table sharding along a Hilbert curve over multiple columns.

Rows that are close on the curve are close in every dimension. Each shard, file and row group
therefore covers a small bounding box, and a filter on any of the columns can skip most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    get,
    greatest,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from staylift.functions.sql import quoted
from staylift.llm.tables import row_as_struct
from staylift.operators.ordering import compute_partition_offsets, with_position
from staylift.operators.relational import aggregate
from staylift.runtime import map_concurrently
from staylift.sources.scratch import Materializer, scratch_tables

SHARD_COLUMNS = ["curve_index", "shard", "slot"]


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    identity: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Order ``df`` along the Hilbert curve and add ``curve_index``, ``shard`` and ``slot``.

    Each dimension is split at its exact quantiles into ``2 ** bits`` buckets, nulls first. Shards
    are contiguous ranges of the curve. Each row's ``weight`` is an integer with a minimum and
    default of 1, and a shard's total deviates from an even split by at most the largest row weight.
    ``slot`` is the zero-based position within the shard.

    Rows in the same cell are ordered by a hash of their ``identity`` columns, so a skewed source or
    many duplicate texts spread across shards like any other rows. Only rows that also match on those
    columns (null-safe) stay together and count as one row of their combined weight. Small inputs
    can leave shards empty. Other columns pass through; the three outputs are overwritten.
    """
    if n_shards < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError(
            "Need at least one shard, and 1 to 63 bits over all dimensions"
        )
    spark = df.sparkSession
    axes = [f"axis_{n}" for n in range(len(dimensions))]
    prepared_df = df.select(
        row_as_struct(df, without=SHARD_COLUMNS),
        *(col(quoted(name)).alias(axis) for name, axis in zip(dimensions, axes)),
        greatest(lit(weight).cast("bigint"), lit(1)).alias("weight"),
        xxhash64(*map(quoted, identity)).alias("tie"),
    )

    def compute_curve_index(*coordinates: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.array(coordinates, np.int64), bits))

    sort_key = expr("lpad(hex(curve_index), 16, '0') || lpad(hex(tie), 16, '0')")
    with scratch_tables(spark) as materialize:
        keys_df = materialize(prepared_df.drop("row"))
        axis_buckets = map_concurrently(
            spark,
            lambda axis: _weighted_quantile_bucket(
                keys_df, col(axis), "1", 1 << bits, materialize
            ),
            axes,
        )
        curve_index = arrow_udf(compute_curve_index, "BIGINT")(*axis_buckets.values())
        indexed_df = keys_df.withColumn("curve_index", curve_index)
        shard = _weighted_quantile_bucket(
            indexed_df, sort_key, "weight", n_shards, materialize
        )
    sharded_df = prepared_df.withColumn("curve_index", curve_index).withColumn(
        "shard", shard
    )
    ordered_df = with_position(
        sharded_df.drop(*axes, "weight"), ["curve_index", "tie"], ["shard"]
    )
    return ordered_df.selectExpr(
        "row.*", "curve_index", "shard", "position - 1 AS slot"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard and in curve order."""
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute each point's Hilbert index, given one input row per dimension (Skilling, 2004)."""
    axes = coordinates.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(should_reflect, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits form the Gray code of the index.
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _weighted_quantile_bucket(
    df: DataFrame, value: Column, weight: str, n_buckets: int, materialize: Materializer
) -> Column:
    """Build an expression that assigns ``value`` to one of ``n_buckets`` equal-weight buckets.

    A value goes to the bucket containing the midpoint of its cumulative weight interval. Weights
    are summed per value, and running totals are computed within range partitions. Only the first
    value of each bucket is collected to the driver.
    """
    totals_df = aggregate(
        df.withColumn("value", value), ["value"], f"sum({weight}) AS weight"
    )
    partitioned_df = materialize(
        totals_df.repartitionByRange("value").withColumn("range", spark_partition_id())
    )
    offsets_df = compute_partition_offsets(
        aggregate(partitioned_df, ["range"], "sum(weight) AS mass"),
        [],
        "range",
        ["mass"],
    )
    running_total_sql = (
        "before_mass + sum(weight) OVER (PARTITION BY range ORDER BY value)"
    )
    bucket_sql = f"int(CAST(2 * ({running_total_sql}) - weight AS DECIMAL(20)) * {n_buckets} div (2 * total_mass))"
    bucketed_df = partitioned_df.join(broadcast(offsets_df), "range").selectExpr(
        "value", f"{bucket_sql} AS part"
    )
    boundaries = sorted(
        aggregate(bucketed_df, ["part"], "min(struct(value)).value").collect()
    )
    if not boundaries:
        return lit(0)
    bucket_ids, lower_bounds = (lit(list(column)) for column in zip(*boundaries))
    lower_bounds = lower_bounds.cast(
        f"ARRAY<{bucketed_df.schema['value'].dataType.simpleString()}>"
    )
    binary_search_steps = lit(
        [1 << level for level in reversed(range(len(boundaries).bit_length()))]
    )
    boundary_index = F.aggregate(
        binary_search_steps,
        lit(0),
        lambda low, step: when(
            get(lower_bounds, low + step) <= value, low + step
        ).otherwise(low),
    )
    return get(bucket_ids, boundary_index)
