"""Approximate aggregates from fixed-size sketches, in one scan and without shuffling raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylift.operators.relational import aggregate

# 2**14 registers give a relative standard error of 0.8%.
HLL_PRECISION = 14

# Partial sketches are merged in this many groups first, so that no single task receives them all.
MERGE_GROUPS = 512


def find_frequent_keys(
    df: DataFrame, key: str, support: float, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Find the keys that account for at least a ``support`` fraction of their group's rows.

    False positives are possible, but never below ``support / 2``. Null keys are ignored.
    ``n_rows`` is the exact group size, and ``key_rows`` overestimates the key's row count by less
    than ``support / 2 * n_rows``, regardless of row order.
    """
    max_keys = math.ceil(2 / support)
    max_items_tracked = 8 * max_keys
    non_null_df = df.filter(f"{key} IS NOT NULL")
    partial_sketches = aggregate(
        non_null_df.selectExpr(
            "*", f"spark_partition_id() % {MERGE_GROUPS} AS merge_group"
        ),
        [*group_columns, "merge_group"],
        "count(*) AS n_rows",
        f"approx_top_k_accumulate({key}, {max_items_tracked}) AS sketch",
    )
    estimates = aggregate(
        partial_sketches,
        group_columns,
        "sum(n_rows) AS n_rows",
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_keys}) AS top",
    )
    key_counts = estimates.selectExpr(
        *group_columns, "n_rows", f"inline(top) AS ({key}, key_rows)"
    )
    return key_counts.filter(f"key_rows >= {0.75 * support} * n_rows")


def active_members(events: DataFrame, days: int = 7) -> DataFrame:
    """Count events and estimate active members (daily and trailing ``days``) by source and day.

    The source ``all`` combines every source. Only the daily sketches are built from events. The
    rolling windows and the total are unions of those sketches.
    """
    daily_sketches = aggregate(
        events.selectExpr("source", "date(event_time) AS day", "member_id"),
        ["source", "day"],
        "count(*) AS n",
        f"hll_sketch_agg(member_id, {HLL_PRECISION}) AS sketch",
    )
    exploded = (
        daily_sketches.selectExpr(
            "explode(array(source, 'all')) AS source", "day", "n", "sketch"
        )
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS lag")
        .selectExpr("*", "date_add(day, lag) AS event_date")
    )
    merged = aggregate(
        exploded,
        ["source", "event_date"],
        "sum(n) FILTER (WHERE lag = 0) AS n_events",
        "hll_union_agg(sketch) FILTER (WHERE lag = 0) AS today",
        "hll_union_agg(sketch) AS span",
    )
    # An unmerged sketch's estimate depends on row order. Union each sketch with itself so that
    # the estimate depends only on the set of members.
    return merged.filter("n_events IS NOT NULL").selectExpr(
        "source",
        "event_date",
        "n_events",
        "hll_sketch_estimate(hll_union(today, today)) AS members_1d",
        f"hll_sketch_estimate(hll_union(span, span)) AS members_{days}d",
    )
