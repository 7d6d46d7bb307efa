"""Validate a delivery's raw CSV files so that loads do not silently drop rows or merge members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylift.jobs.ingest import required_paths
from staylift.operators.relational import union_with_label
from staylift.runtime import map_concurrently
from staylift.sources.csv import FIELD_COUNT, is_integer, scan_csv
from staylift.sources.csv_records import QuotingError
from staylift.sources.local import create_local_dataframe
from staylift.sources.parquet import write_table
from staylift.sources.scratch import scratch_tables

QUOTING, KEY = "quoting", "key"

CHECK_RESULT_SCHEMA = """table_name STRING, fault STRING, accepted BOOLEAN, broken_records BIGINT,
    sound_records BIGINT, members BIGINT"""


def check_delivery(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Validate the four tables in ``data_dir`` and return each table's first error and counts.

    Errors in order of precedence: unbalanced quotes (counts are null), a field count that differs
    from the header, and a ``member_id`` that is not a 64-bit integer. Malformed records are written
    unchanged to ``output_dir/quarantine.parquet``.
    """
    paths = required_paths(spark, data_dir)
    with scratch_tables(spark) as materialize:

        def validate_table(name: str) -> tuple[tuple, DataFrame]:
            try:
                checks = {KEY: is_integer("member_id")}
                table = scan_csv(
                    spark, paths[name], materialize, lambda _: ["member_id"], checks
                )
            except QuotingError:
                empty_df = create_local_dataframe(
                    spark, [], "fault STRING, record STRING"
                )
                return (name, QUOTING, False, None, None, None), empty_df
            error_counts = table.fault_counts()
            first_error = next(
                (error for error in (FIELD_COUNT, KEY) if error in error_counts), None
            )
            valid_counts = table.rows.selectExpr(
                "count(*)", "count(DISTINCT bigint(member_id))"
            ).first()
            return (
                name,
                first_error,
                first_error is None,
                sum(error_counts.values()),
                *valid_counts,
            ), table.broken

        results, malformed = zip(
            *map_concurrently(spark, validate_table, paths).values()
        )
        write_table(
            union_with_label(dict(zip(paths, malformed)), "table_name"),
            output_dir,
            "quarantine",
        )
    return create_local_dataframe(spark, results, CHECK_RESULT_SCHEMA)
