"""Data quality checks to run on source data before relying on the features built from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from staylift.functions.times import TimeWindow
from staylift.jobs.quarantine import check_strict_load
from staylift.operators import audits, cleaning, sketches
from staylift.operators.relational import union_with_label
from staylift.plans.dataset import Dataset
from staylift.runtime import new_scratch_path
from staylift.schema import (
    CLAIMS,
    LABELS,
    LOGS,
    OBSERVATION_WINDOW,
    ROSTER,
    SPLITS,
    TABLES,
    WEB_VISITS,
)


def strict_load_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether each table would pass a strict load, and quarantine the rows that fail."""
    dataset = Dataset(spark, data_dir)
    raw_tables = {
        table.name_in(split): (table, dataset.raw(table, split))
        for split in SPLITS
        for table in TABLES
    }
    return check_strict_load(
        raw_tables, output or new_scratch_path(spark, "quarantine"), dataset.rules
    )


def dropped_row_audit(
    spark: SparkSession, data_dir: str, window: TimeWindow = OBSERVATION_WINDOW
) -> DataFrame:
    """Count the raw rows kept, and those dropped by each rule, in a load bounded by ``window``."""
    dataset = Dataset(spark, data_dir)
    raw_tables = {table: dataset.raw(table) for table in TABLES}
    return audits.count_dropped_rows(raw_tables, replace(dataset.rules, window=window))


def drop_nulls_in_required_columns(
    spark: SparkSession, data_dir: str, required: Sequence[str] = ROSTER.columns
) -> DataFrame:
    """Drop raw label rows with a null in ``required``. By default, null outcomes are kept."""
    return cleaning.drop_nulls(
        Dataset(spark, data_dir).raw(LABELS), LABELS.name, required
    )


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates in each raw table. Cleaning keeps them, so they inflate counts."""
    dataset = Dataset(spark, data_dir)
    return audits.repeated_rows({table.name: dataset.raw(table) for table in TABLES})


def label_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with duplicate or conflicting label rows, or with rows in both splits."""
    dataset = Dataset(spark, data_dir)
    return audits.find_duplicate_members(
        dataset.both_splits(lambda split: dataset.raw(LABELS, split))
    )


def event_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched events the feature join drops and the inactive members it fills in."""
    dataset = Dataset(spark, data_dir)
    return audits.event_coverage(dataset.clean(LABELS), dataset.events())


def title_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and members per page title, to find spellings the health-topic list misses."""
    dataset = Dataset(spark, data_dir)
    return audits.title_profile(dataset.raw(WEB_VISITS), dataset.titles())


def diagnosis_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims and members per diagnosis code and split, to find codes missing from a split."""
    dataset = Dataset(spark, data_dir)
    return audits.code_profile(
        dataset.both_splits(lambda split: dataset.clean(CLAIMS, split))
    )


def approx_heavy_members(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find members with a large ``share`` of a raw log, such as shared or automated accounts."""
    dataset = Dataset(spark, data_dir)
    events_df = union_with_label(
        {log.name: dataset.raw(log).select("member_id") for log in LOGS}, "source"
    )
    return sketches.find_frequent_keys(
        events_df, "member_id", share, ["source"]
    ).selectExpr("source", "member_id", "n_rows AS log_rows", "key_rows AS member_rows")
