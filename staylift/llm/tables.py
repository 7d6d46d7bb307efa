"""Helpers for reading corpus tables and joining results back to their source rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from staylift.functions.sql import quoted
from staylift.operators.bloom import bloom_filter, certain_misses, possible_hits
from staylift.operators.skew import salted_join
from staylift.sources.scratch import store


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and the text hash.

    The hash distinguishes documents with null or duplicate IDs, and the ID avoids skew from
    duplicate texts.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def join_by_key(
    rows: DataFrame, key: Column, lookup: DataFrame, salted: bool = False
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which must have at most one row per ``key``.

    Lookup columns replace existing columns of the same name and are null for unmatched rows. Other
    columns of ``rows`` cannot cause name collisions. ``salted`` mitigates skew from hot keys at the
    cost of a sampling pass.
    """
    new_cols = lookup.drop("key").columns
    keyed = rows.select(row_as_struct(rows, without=new_cols), key.alias("key"))
    joined = (
        salted_join(keyed, lookup, "key")
        if salted
        else keyed.join(lookup, "key", "left")
    )
    return joined.select("row.*", *new_cols)


def drop_documents(
    docs: DataFrame, drop_keys: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Drop documents whose ``document_key`` is a ``key`` in ``drop_keys``, preserving all columns.

    If ``duplicate_keys`` lists the keys shared by multiple rows, those are deduplicated to one row
    per key. A Bloom filter on both sets of keys lets the other rows bypass the join, so only
    candidate matches are shuffled.
    """
    drop_keys = drop_keys.select("key")
    keys = (
        drop_keys
        if duplicate_keys is None
        else drop_keys.union(duplicate_keys.select("key"))
    )
    bloom = store(bloom_filter(keys, "xxhash64(key)"))
    keyed = docs.select(row_as_struct(docs), document_key())
    candidates = possible_hits(keyed, "xxhash64(key)", bloom)
    if duplicate_keys is None:
        retained = salted_join(candidates, drop_keys.distinct(), "key", "left_anti")
    else:
        retained = candidates.dropDuplicates(["key"]).join(
            drop_keys.distinct(), "key", "left_anti"
        )
    return (
        certain_misses(keyed, "xxhash64(key)", bloom)
        .unionByName(retained)
        .select("row.*")
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    field_names = rows.select(struct_col).schema[0].dataType.names
    nested = rows.select(
        row_as_struct(rows, without=field_names), struct_col.alias("added")
    )
    return nested.select("row.*", "added.*")


def row_as_struct(rows: DataFrame, without: Iterable[str] = ()) -> Column:
    """Pack columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(quoted, rows.drop(*without).columns)).alias("row")
