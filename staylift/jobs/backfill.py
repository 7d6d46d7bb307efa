"""Backfill point-in-time feature tables using only the data preceding each window end."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylift.functions.times import time_literal
from staylift.operators.activity import TOTALS_KEY, events_to_totals, merge_totals
from staylift.operators.features import build_activity_features, join_activity_features
from staylift.runtime import materialize, map_concurrently
from staylift.sources.files import Folder

DONE_MARKER = "_COMPLETE"


def backfill_features(
    labels: DataFrame,
    events: DataFrame,
    window_ends: Sequence[date],
    output_dir: str,
    replace: bool = False,
) -> list[date]:
    """Write features to ``output_dir/window_end=DATE`` and return the window ends written.

    Completed partitions are skipped, so a restart writes only the missing ones. With ``replace``,
    all requested partitions are overwritten. Other partitions in ``output_dir`` are never modified.

    The logs are scanned once for any number of window ends: events are pre-aggregated by the next
    window end, and each partition combines the periods preceding its window end.
    """
    folder = Folder(labels.sparkSession, output_dir)
    pending = sorted(
        {end for end in window_ends if replace or not folder.exists(_marker_path(end))}
    )
    if not pending:
        return []
    when_clauses = " ".join(
        f"WHEN event_time < {time_literal(end)} THEN {period}"
        for period, end in enumerate(pending)
    )
    period_events = events.selectExpr("*", f"CASE {when_clauses} END AS period").filter(
        "period IS NOT NULL"
    )
    totals = materialize(
        merge_totals(events_to_totals(period_events), [*TOTALS_KEY, "period"])
    )

    def write_partition(end: date) -> None:
        activity = build_activity_features(
            totals.filter(f"period <= {pending.index(end)}"), end
        )
        members = labels.filter(f"signup_date < {time_literal(end)}")
        features = join_activity_features(members, activity, end)
        features.write.parquet(folder.path_of(_partition_path(end)), mode="overwrite")
        folder.write_text(_marker_path(end), "")

    map_concurrently(labels.sparkSession, write_partition, pending)
    return pending


def read_backfill(
    spark: SparkSession, base_path: str, window_ends: Sequence[date]
) -> DataFrame:
    """Read the features for the given window ends, with ``window_end`` as the first column."""
    paths = [f"{base_path}/{_partition_path(end)}" for end in window_ends]
    features = spark.read.option("basePath", base_path).parquet(*paths)
    return features.selectExpr(
        "date(window_end) AS window_end", "* EXCEPT (window_end)"
    )


def _partition_path(end: date) -> str:
    return f"window_end={end:%Y-%m-%d}"


def _marker_path(end: date) -> str:
    return f"{_partition_path(end)}/{DONE_MARKER}"
