"""Queries for feature tables and the underlying member activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from staylift.functions.times import TimeWindow
from staylift.jobs.backfill import backfill_features, read_backfill
from staylift.operators import activity, code_features, features, sketches
from staylift.operators.relational import union_all
from staylift.plans.dataset import Dataset
from staylift.runtime import new_scratch_path
from staylift.schema import (
    APP_USAGE,
    CLAIMS,
    FOCUS_CODES,
    LABELS,
    LOGS,
    OBSERVATION_WINDOW,
    WEB_VISITS,
    WINDOW_END,
)
from staylift.sources.parquet import write_table

FOCUS_COLUMNS = [
    column for code in FOCUS_CODES for column in code_features.code_columns(code)
]
WEEKLY_WINDOW_ENDS = tuple(
    WINDOW_END.date() - timedelta(weeks=weeks) for weeks in (2, 1, 0)
)


def claims_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's diagnosis count and days since their first and last diagnosis."""
    return features.build_log_features(Dataset(spark, data_dir).clean(CLAIMS), CLAIMS)


def web_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's health page visit count and days since their first and last visit."""
    return features.build_log_features(
        Dataset(spark, data_dir).clean(WEB_VISITS), WEB_VISITS
    )


def app_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's app session count and days since their first and last session."""
    return features.build_log_features(
        Dataset(spark, data_dir).clean(APP_USAGE), APP_USAGE
    )


def claims_focus_features(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = FOCUS_CODES
) -> DataFrame:
    """Compute claim features using only the focus diagnosis codes."""
    claims_df = code_features.filter_by_codes(
        Dataset(spark, data_dir).clean(CLAIMS), codes
    )
    return features.build_log_features(claims_df, CLAIMS)


def claims_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim features per member and diagnosis code."""
    return code_features.claims_by_code(Dataset(spark, data_dir).clean(CLAIMS))


def claims_pivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write claims pivoted to three columns per code, and return the focus code columns."""
    claims_df = Dataset(spark, data_dir).clean(CLAIMS)
    output = output or new_scratch_path(spark, "claims-pivot")
    codes = _write_code_column_mapping(claims_df, output)
    packed_df = code_features.claims_pivot(claims_df, codes)
    first_table_df, *_ = code_features.write_wide(
        packed_df, codes, output, "claims_by_code"
    )
    return first_table_df.select("member_id", *FOCUS_COLUMNS)


def member_features(
    spark: SparkSession, data_dir: str, window_end: date = WINDOW_END
) -> DataFrame:
    """Compute each labelled member's tenure, plus their event count and recency for each log."""
    return features.member_features(Dataset(spark, data_dir).tables(), window_end)


def member_features_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, leaving nulls where a member has no activity."""
    return features.member_features(Dataset(spark, data_dir).tables(), fill=False)


def member_features_windowed(
    spark: SparkSession, data_dir: str, window: TimeWindow = OBSERVATION_WINDOW
) -> DataFrame:
    """Build the feature table, excluding app sessions and claims outside ``window``."""
    return features.member_features(Dataset(spark, data_dir).tables(window=window))


def member_features_by_code(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both splits' features pivoted on the training codes; return the focus code columns."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "features-by-code")
    codes = _write_code_column_mapping(dataset.clean(CLAIMS), output)

    def write_split_features(split: str) -> DataFrame:
        packed_df = code_features.member_features_by_code(dataset.tables(split), codes)
        packed_df = packed_df.drop(*features.log_columns(CLAIMS))
        first_table_df, *_ = code_features.write_wide(
            packed_df, codes, output, f"{split}_features"
        )
        return first_table_df.select("member_id", *FOCUS_COLUMNS)

    return dataset.both_splits(write_split_features)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs for both splits: features, treatment flag and retention label."""
    return Dataset(spark, data_dir).all_inputs()


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_ends: Sequence[date] = WEEKLY_WINDOW_ENDS,
    replace: bool = False,
) -> DataFrame:
    """Backfill and return point-in-time feature snapshots for each date in ``window_ends``.

    Dates already present in ``output`` are overwritten only if ``replace`` is true.
    """
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "feature-history")
    backfill_features(
        dataset.clean(LABELS), dataset.events(), window_ends, output, replace
    )
    return read_backfill(spark, output, window_ends)


def windowed_event_timeline(
    spark: SparkSession, data_dir: str, window: TimeWindow = OBSERVATION_WINDOW
) -> DataFrame:
    """Return events from all three logs within ``window``, numbered chronologically per member."""
    dataset = Dataset(spark, data_dir)
    member_ids_df = union_all(
        dataset.raw(log).select("member_id") for log in LOGS
    ).dropna()
    return activity.build_timeline(dataset.events_within(window), member_ids_df)


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day active member counts, per log and across all logs."""
    return sketches.active_members(Dataset(spark, data_dir).events())


def _write_code_column_mapping(claims: DataFrame, output: str) -> list[str]:
    """Write the code-to-column mapping to the ``code_columns`` table and return the pivot codes."""
    codes = code_features.distinct_codes(claims)
    write_table(
        code_features.build_column_metadata(claims.sparkSession, codes),
        output,
        "code_columns",
    )
    return codes
