"""Distributed ranks and running totals that avoid single-partition windows.

An unpartitioned window, or a window over one huge group, runs in a single task. These operators
instead split the data into ranges and offset each range by the total of the preceding ranges.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, row_number
from pyspark.sql.types import LongType, StructField, StructType

from staylift.functions.sql import double_array_literal, quoted
from staylift.operators.relational import aggregate
from staylift.operators.skew import find_hot_keys
from staylift.runtime import materialize, get_shuffle_partitions
from staylift.sources.local import create_local_dataframe

SortOrder = Sequence[Column | str]

# Several buckets per task reduce hash partitioning skew. The cap bounds the offsets table.
BUCKETS_PER_TASK = 4
MAX_BUCKETS = 8192

# Bounds the size of the quantile summary that each task emits.
MAX_QUANTILE_ACCURACY = 10_000


def sort_balanced(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort like ``orderBy``, but keep partitions balanced even when many rows are identical.

    The source partition ID is a tiebreaker that lets equal rows span several ranges. The partition
    count is fixed because Spark coalesces by byte size, and duplicates compress extremely well.
    """
    return (
        df.selectExpr("*", "spark_partition_id() AS _source")
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *order, "_source")
        .drop("_source")
        .sortWithinPartitions(*order)
    )


def with_position(
    df: DataFrame, order: SortOrder, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the group's size as ``list_size``.

    ``group_columns`` must be low-cardinality and non-null. The rows are shuffled once and returned
    sorted within and across partitions.
    """
    # Range bounds are sampled, so materialize to shared storage to fix the layout before counting.
    sorted_df = materialize(
        sort_balanced(df, [*group_columns, *order]).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _slot",
        )
    )
    range_counts = aggregate(
        sorted_df,
        [*group_columns, "_range"],
        "count(*) AS run_rows",
        "min(_slot) AS _first",
    )
    offsets = compute_partition_offsets(
        range_counts, group_columns, "_range", ["run_rows"]
    )
    return sorted_df.join(broadcast(offsets), [*group_columns, "_range"]).selectExpr(
        *map(quoted, df.columns),
        "before_run_rows + _slot - _first + 1 AS position",
        "total_run_rows AS list_size",
    )


def with_position_per_key(
    df: DataFrame, key: str, order: SortOrder, keys_df: DataFrame | None = None
) -> DataFrame:
    """Add each row's ``position`` within its non-null key, for keys of any cardinality.

    Hot keys are range-partitioned and all other keys use a window. Pass ``keys_df`` to detect hot
    keys from a table that has a similar key distribution and is cheaper to read than ``df``.
    """
    hot_keys = list(find_hot_keys(df if keys_df is None else keys_df, key))
    position = row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint")
    if not hot_keys:
        return df.withColumn("position", position)
    is_hot = col(key).isin(hot_keys)
    ranked_hot_df = with_position(materialize(df.filter(is_hot)), order, [key]).drop(
        "list_size"
    )
    return (
        df.filter(~is_hot).withColumn("position", position).unionByName(ranked_hot_df)
    )


def with_position_single_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add each row's ``position`` in a single task. The caller must bound the size of ``df``."""
    return df.withColumn("position", row_number().over(Window.orderBy(*order)))


def compute_running_totals(
    df: DataFrame,
    order_column: str,
    measures: Sequence[str],
    group_columns: Iterable[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute running totals of integer ``measures``, ordered by a finite double column.

    Returns one row per group and distinct value. Each measure ``m`` produces its sum ``m`` at that
    value, the inclusive running total ``running_m`` and the group total ``total_m``.
    ``group_columns`` must be low-cardinality and non-null.

    Ties are aggregated before the shuffle, so frequent values do not cause skew. ``df`` is read
    three times, so materialize it first if it is expensive to compute.
    """
    group_columns = list(group_columns)
    n_buckets = min(
        BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS
    )
    bucketed = with_bucket(
        df, order_column, compute_quantile_edges(df, order_column, n_buckets)
    )
    bucket_keys = [*group_columns, "band"]
    sums = [f"sum({measure}) AS {measure}" for measure in measures]
    offsets = compute_partition_offsets(
        aggregate(bucketed, bucket_keys, *sums),
        group_columns,
        "band",
        measures,
        descending,
    )
    window_spec = (
        f"PARTITION BY {', '.join(bucket_keys)} ORDER BY {order_column} {'DESC' if descending else 'ASC'} "
        "ROWS UNBOUNDED PRECEDING"
    )
    partial_totals = aggregate(
        bucketed, [*bucket_keys, order_column], *sums
    ).selectExpr(
        "*",
        *(
            f"sum({measure}) OVER ({window_spec}) AS inside_{measure}"
            for measure in measures
        ),
    )
    return partial_totals.join(
        broadcast(offsets.drop(*measures)), bucket_keys, "left"
    ).selectExpr(
        *group_columns,
        order_column,
        *measures,
        *(
            f"before_{measure} + inside_{measure} AS running_{measure}"
            for measure in measures
        ),
        *(f"total_{measure}" for measure in measures),
    )


def compute_quantile_edges(df: DataFrame, column: str, n_buckets: int) -> list[float]:
    """Return the edges of ``n_buckets`` approximate quantile buckets. Ties can repeat an edge."""
    probabilities = double_array_literal(
        bucket / n_buckets for bucket in range(1, n_buckets)
    )
    accuracy = min(4 * n_buckets, MAX_QUANTILE_ACCURACY)
    return (
        df.selectExpr(
            f"percentile_approx({column}, {probabilities}, {accuracy})"
        ).first()[0]
        or []
    )


def with_bucket(df: DataFrame, column: str, edges: Iterable[float]) -> DataFrame:
    """Bucketize ``column`` at ``edges`` and at zero, adding the ascending index as ``band``."""
    # Adding 0.0 normalizes -0.0 to 0.0, which the binary search would otherwise treat as distinct.
    splits = sorted({-math.inf, 0.0, *(edge + 0.0 for edge in edges), math.inf})
    normalized = df.withColumn(column, expr(f"{column} + 0D"))
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol="band").transform(
        normalized
    )
    return bucketed.withColumn("band", expr("int(band)"))


def compute_partition_offsets(
    totals: DataFrame,
    group_columns: Sequence[str],
    partition_column: str,
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the partition offset ``before_m`` and group total ``total_m`` for each measure ``m``.

    ``totals`` is collected to the driver. It has one row per group and partition (a range or
    bucket), and the number of partitions is fixed in advance and does not grow with the data.
    """
    group_sums = defaultdict(lambda: [0] * len(measures))
    offsets = []
    for row in sorted(
        totals.collect(), key=lambda row: row[partition_column], reverse=descending
    ):
        group = tuple(row[column] for column in group_columns)
        offsets.append((row, group_sums[group], group))
        group_sums[group] = [
            acc + row[measure] for acc, measure in zip(group_sums[group], measures)
        ]
    new_columns = [
        f"{prefix}_{measure}" for prefix in ("before", "total") for measure in measures
    ]
    return create_local_dataframe(
        totals.sparkSession,
        ([*row, *offset, *group_sums[group]] for row, offset, group in offsets),
        StructType(
            [*totals.schema, *(StructField(name, LongType()) for name in new_columns)]
        ),
    )
