"""Data quality audits that profile the raw tables and measure the impact of cleaning and joins.

Distinct counts use a two-stage aggregation, first by (group, value) and then by group, so that a
skewed title, code or member is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staylift.functions.sql import quoted
from staylift.operators import cleaning
from staylift.operators.bloom import bloom_filter, possible_hits
from staylift.operators.cleaning import Rules
from staylift.operators.relational import (
    aggregate,
    union_with_label,
    aggregate_with_empty_groups,
)
from staylift.schema import FOCUS_CODES, LOG_NAMES, SPLITS, TableSpec
from staylift.sources.local import create_local_dataframe


def count_dropped_rows(
    raw_tables: Mapping[TableSpec, DataFrame], rules: Rules
) -> DataFrame:
    """Count each table's kept rows and the rows dropped by each cleaning rule; log any drops."""
    verdicts = {
        table.name: cleaning.validate_rows(df, table, rules).select("verdict")
        for table, df in raw_tables.items()
    }
    audit_df = aggregate_with_empty_groups(
        union_with_label(verdicts, "source"),
        {"source": list(verdicts)},
        *cleaning.VERDICT_COUNTS,
    )
    table_counts = sorted(audit_df.collect())
    for counts in table_counts:
        cleaning.log_dropped_rows(counts.source, counts.asDict())
    return create_local_dataframe(audit_df.sparkSession, table_counts, audit_df.schema)


def repeated_rows(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count exact duplicate rows in each table.

    Rows are first counted by hash. Only candidate duplicates are then compared on all columns.
    """

    def count_duplicates(df: DataFrame) -> DataFrame:
        hashed_df = df.selectExpr("struct(*) AS row", "xxhash64(*) AS hashed")
        bloom = bloom_filter(
            hashed_df.groupBy("hashed").count().filter("count > 1"), "hashed"
        )
        candidates = possible_hits(hashed_df, "hashed", bloom).select("row.*")
        counts_df = aggregate(
            candidates, map(quoted, df.columns), "count(*) AS _copies"
        )
        duplicates = counts_df.filter("_copies > 1").selectExpr(
            "0L AS n", "_copies AS copies"
        )
        return duplicates.union(df.selectExpr("count(*)", "NULL"))

    return aggregate(
        union_with_label(
            {name: count_duplicates(df) for name, df in raw_tables.items()}, "source"
        ),
        ["source"],
        "sum(n) AS n_rows",
        "sum(n) - coalesce(sum(copies - 1), 0L) AS distinct_rows",
        "count(copies) AS repeated_rows",
        "coalesce(max(copies), least(sum(n), 1L)) AS max_copies",
    )


def find_duplicate_members(raw_labels: DataFrame) -> DataFrame:
    """Find members with multiple label rows across both splits and count their distinct versions."""
    versions = aggregate(
        raw_labels.filter("member_id IS NOT NULL"),
        ["member_id", "signup_date", "churn", "outreach"],
        *(f"count_if(split = '{split}') AS {split}_rows" for split in SPLITS),
    )
    members = aggregate(
        versions,
        ["member_id"],
        *(f"sum({split}_rows) AS {split}_rows" for split in SPLITS),
        "count(*) AS versions",
    )
    return members.filter("train_rows + test_rows > 1").selectExpr(
        "*", "train_rows > 0 AND test_rows > 0 AS in_both_splits"
    )


def event_coverage(labels: DataFrame, events: DataFrame) -> DataFrame:
    """For each log, count events with no matching label row and members with no events."""
    # Treat labels as another source, which needs only one shuffle and no join.
    member_sources = events.select("member_id", "source").union(
        labels.selectExpr("member_id", "'labels'")
    )
    members = aggregate(
        member_sources,
        ["member_id"],
        "bool_or(source = 'labels') AS known",
        *(f"count_if(source = '{log}') AS {log}" for log in LOG_NAMES),
    )
    return aggregate_with_empty_groups(
        members.unpivot("known", LOG_NAMES, "source", "n"),
        {"source": LOG_NAMES},
        "coalesce(sum(n), 0L) AS events",
        "coalesce(sum(n) FILTER (WHERE NOT known), 0L) AS unknown_events",
        "count_if(NOT known AND n > 0) AS unknown_members",
        "count_if(known AND n > 0) AS active_members",
        "count_if(known AND n = 0) AS inactive_members",
    )


def title_profile(
    raw_visits: DataFrame, titles: Sequence[str] | DataFrame
) -> DataFrame:
    """Count visits and distinct members per page title, and flag allowlisted titles."""
    visits = raw_visits.filter("title IS NOT NULL")
    per_member = aggregate(visits, ["title", "member_id"], "count(*) AS visits")
    stats = aggregate(
        per_member, ["title"], "sum(visits) AS visits", "count(member_id) AS members"
    )
    return (
        cleaning.flag_allowlisted(stats, "title", titles)
        .withColumn("all_visits", visits.selectExpr("count(*)").scalar())
        .selectExpr(
            "title",
            "visits",
            "members",
            "visits / all_visits AS visit_share",
            "listed AS relevant",
        )
    )


def code_profile(claims: DataFrame, focus: Sequence[str] = FOCUS_CODES) -> DataFrame:
    """Count cleaned claims and distinct members per diagnosis code in each split."""
    per_member = aggregate(
        claims,
        ["icd_code", "member_id"],
        *(f"count_if(split = '{split}') AS {split}" for split in SPLITS),
    )
    stats = aggregate(
        per_member,
        ["icd_code"],
        *(f"sum({split}) AS {split}_claims" for split in SPLITS),
        *(f"count_if({split} > 0) AS {split}_members" for split in SPLITS),
    )
    return cleaning.flag_allowlisted(stats, "icd_code", focus).withColumnRenamed(
        "listed", "focus"
    )
