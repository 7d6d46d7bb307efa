"""Ingest and clean log files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylift.operators import cleaning
from staylift.operators.cleaning import DEFAULT_RULES, Rules
from staylift.schema import TableSpec
from staylift.sources.local import create_local_dataframe
from staylift.streaming.batches import start


def start_ingest(
    raw_df: DataFrame,
    table: TableSpec,
    output_path: str,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid rows to a table and quarantine rows whose only error is a malformed timestamp.

    They are written to the ``verdict=kept`` and ``verdict=malformed`` partitions of one file sink,
    so the input is read once and both are committed together, exactly once.
    """
    writer = (
        _to_storage_schema(raw_df, table, rules)
        .writeStream.format("parquet")
        .partitionBy("verdict")
    )
    return start(
        writer.option("path", f"{output_path}/data"), output_path, trigger_interval
    )


def read_valid_rows(
    spark: SparkSession, table: TableSpec, output_path: str
) -> DataFrame:
    """Read the valid rows ingested so far."""
    return (
        _read(spark, table, output_path)
        .filter("verdict = 'kept'")
        .select(*table.columns)
    )


def read_quarantined_rows(
    spark: SparkSession, table: TableSpec, output_path: str
) -> DataFrame:
    """Read the rows quarantined so far, with their original malformed timestamp strings."""
    quarantined_df = (
        _read(spark, table, output_path)
        .filter("verdict = 'malformed'")
        .drop(table.time_column)
    )
    return quarantined_df.withColumnRenamed("malformed_time", table.time_column).select(
        *table.columns
    )


def _to_storage_schema(raw_df: DataFrame, table: TableSpec, rules: Rules) -> DataFrame:
    validated_df = cleaning.validate_rows(raw_df.select(*table.columns), table, rules)
    time_column = table.time_column
    return validated_df.filter("verdict IN ('kept', 'malformed')").selectExpr(
        *(
            f"parsed_time AS {time_column}" if column == time_column else column
            for column in table.columns
        ),
        f"IF(verdict = 'malformed', {time_column}, NULL) AS malformed_time",
        "verdict",
    )


def _read(spark: SparkSession, table: TableSpec, output_path: str) -> DataFrame:
    schema = _to_storage_schema(
        create_local_dataframe(spark, [], table.raw_schema), table, DEFAULT_RULES
    ).schema
    return spark.read.schema(schema).parquet(f"{output_path}/data")
