"""Aggregation and union helpers shared by the other operators."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from staylift.sources.local import create_local_dataframe

# Maps each grouping column to all of its possible values, which bounds the number of groups.
Groups = Mapping[str, Sequence]


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group ``df`` by ``keys`` and evaluate the SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def aggregate_with_empty_groups(
    df: DataFrame, groups: Groups, *agg_exprs: str
) -> DataFrame:
    """Aggregate ``df``, returning a row for every listed group even if it is empty.

    Each group is padded with one row of nulls, so use ``count(column)`` rather than ``count(*)``.
    """
    if groups:
        schema = StructType([df.schema[name] for name in groups])
        placeholders = create_local_dataframe(
            df.sparkSession, itertools.product(*groups.values()), schema
        )
        df = df.unionByName(placeholders, allowMissingColumns=True)
    return aggregate(df, groups, *agg_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that holds each one's name."""
    return union_all(
        df.selectExpr(f"'{name}' AS {label_column}", "*") for name, df in dfs.items()
    )
