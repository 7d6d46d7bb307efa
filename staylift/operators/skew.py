"""Hot key detection and salted joins for skewed data.

Adaptive query execution detects skew by compressed size, so it misses keys made up of duplicate
rows. These helpers use row counts instead. Their estimates affect only how the work is
partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Hashable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import IntegerType, StructType

from staylift.runtime import get_shuffle_partitions
from staylift.sources.local import create_local_dataframe

# Sampling fraction for hot key detection, and the minimum estimated row count of a hot key.
SAMPLE_SHARE = 0.01
MIN_HOT_ROWS = 5000

# An average task's rows are divided into this many splits. A key is hot if it fills at least one.
SPLITS_PER_TASK = 2

# Several salts per split reduce hash partitioning skew.
SALTS_PER_SPLIT = 4

# A stream cannot be sampled, so each of its keys is distributed over this many salts.
STREAM_SALTS = 32


def find_hot_keys(rows: DataFrame, key: str) -> dict[Hashable, int]:
    """Map each hot value of a non-null ``key`` to the number of splits that its rows need.

    Returns at most ``SPLITS_PER_TASK`` keys per shuffle partition.
    """
    max_hot_keys = SPLITS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    counts = rows.select(key).sample(SAMPLE_SHARE, seed=0).rollup(key).count()
    top_counts = dict(counts.orderBy(desc("count")).take(max_hot_keys + 1))
    split_size = max(
        top_counts.pop(None, 0) / max_hot_keys, MIN_HOT_ROWS * SAMPLE_SHARE
    )
    return {
        value: math.ceil(count / split_size)
        for value, count in top_counts.items()
        if count >= split_size
    }


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per ``key``, salting hot keys.

    Both sides may grow with the data, so neither has a broadcast hint. The rows of a hot key are
    salted by source partition ID, and the matching lookup row is replicated for every salt.
    """
    if rows.isStreaming:
        salted_stream = rows.selectExpr(
            "*", f"spark_partition_id() % {STREAM_SALTS} AS _salt"
        )
        replicated_lookup = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {STREAM_SALTS - 1})) AS _salt"
        )
        return salted_stream.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return rows.join(lookup_df, key, how)
    salt_counts = create_local_dataframe(
        rows.sparkSession,
        [(value, SALTS_PER_SPLIT * n_splits) for value, n_splits in hot_keys.items()],
        StructType([rows.schema[key]]).add("_salts", IntegerType()),
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(broadcast(salt_counts), key, "left").fillna({"_salts": 1})
        return joined.selectExpr("* EXCEPT (_salts)", f"{salt_expr} AS _salt")

    left = with_salt(rows, "spark_partition_id() % _salts")
    right = with_salt(lookup_df, "explode(sequence(0, _salts - 1))")
    return left.join(right, [key, "_salt"], how).drop("_salt")
