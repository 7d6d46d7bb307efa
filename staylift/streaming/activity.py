"""Tables maintained incrementally from a stream of cleaned events.

Both are streaming aggregations. Rows are partially aggregated within each task before they reach
the state store, and each micro-batch emits only the keys it updated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from staylift.operators.activity import events_to_totals
from staylift.operators.features import build_activity_features, join_activity_features
from staylift.operators.relational import aggregate
from staylift.runtime import cached, session_defaults
from staylift.schema import WINDOW_END
from staylift.sources.local import create_local_dataframe
from staylift.sources.stored_table import StoredTable
from staylift.streaming.batches import ROCKSDB_STATE_CONF, commit_batches, start

DAILY_KEY_COLUMNS = ["source", "event_date"]
DAILY_SCHEMA = "source STRING, event_date DATE, n_events BIGINT, n_members BIGINT"


def open_feature_table(spark: SparkSession, output_path: str) -> StoredTable:
    """Open the table maintained by ``start_member_features``."""
    return StoredTable(spark, output_path, ["member_id"])


def start_member_features(
    events: DataFrame,
    labels: DataFrame,
    output_path: str,
    window_end: date = WINDOW_END,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the feature table for the static, cleaned ``labels``.

    The table is initialized with every member inactive. Each batch upserts the members it has
    events for. Labels are stored once, on the first run, and a batch reads only its members' buckets.
    """
    table = open_feature_table(labels.sparkSession, output_path)
    activity = build_activity_features(events_to_totals(events), window_end)
    members_table = StoredTable(
        labels.sparkSession, f"{output_path}/members", ["member_id"]
    )
    if not table.exists:
        members_table.replace("labels", labels)
        empty_activity = create_local_dataframe(
            labels.sparkSession, [], activity.schema
        )
        table.replace(
            "labels",
            join_activity_features(members_table.read(), empty_activity, window_end),
        )

    def commit(label: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            members = members_table.read(near=batch_df)
            table.upsert(
                label,
                join_activity_features(members, batch_df, window_end, how="inner"),
            )

    with session_defaults(events.sparkSession, ROCKSDB_STATE_CONF):
        return start(
            commit_batches(activity, "update", table, commit),
            output_path,
            trigger_interval,
        )


def open_daily_activity_table(spark: SparkSession, output_path: str) -> StoredTable:
    """Open the table maintained by ``start_daily_activity``."""
    return StoredTable(spark, output_path, schema=DAILY_SCHEMA)


def start_daily_activity(
    events: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains exact event and distinct member counts per source and day.

    The state holds one row per day for the event count, and one row per member active that day.
    A member is counted as new for a day when their first and latest batch timestamps are equal.
    """
    table = open_daily_activity_table(events.sparkSession, output_path)
    member_events = events.selectExpr(
        "source",
        "date(event_time) AS event_date",
        "member_id",
        "current_timestamp() AS batch",
    )
    counts = member_events.groupingSets(
        [DAILY_KEY_COLUMNS, [*DAILY_KEY_COLUMNS, "member_id"]],
        *DAILY_KEY_COLUMNS,
        "member_id",
    ).agg(expr("count(*) AS n"), expr("min(batch) = max(batch) AS is_new"))

    def commit(label: str, batch_df: DataFrame) -> None:
        updates_df = batch_df.selectExpr(
            *DAILY_KEY_COLUMNS,
            "IF(member_id IS NULL, n, 0L) AS n_events",
            "bigint(member_id IS NOT NULL AND is_new) AS n_members",
        )
        combined_df = table.read().unionByName(updates_df)
        totals = aggregate(
            combined_df,
            DAILY_KEY_COLUMNS,
            "max(n_events) AS n_events",
            "sum(n_members) AS n_members",
        )
        table.replace(label, totals)

    with session_defaults(events.sparkSession, ROCKSDB_STATE_CONF):
        return start(
            commit_batches(counts, "update", table, commit),
            output_path,
            trigger_interval,
        )
