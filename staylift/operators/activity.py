"""Union cleaned logs into one event table and aggregate events into mergeable totals.

Totals have ``n_events``, ``first_time`` and ``last_time``. They merge by sum, min and max, so each
task partially aggregates its rows before the shuffle, and members with many events do not cause
skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staylift.operators.ordering import with_position_per_key
from staylift.operators.relational import aggregate, union_with_label
from staylift.schema import LOGS, TableSpec

TOTALS_KEY = ("member_id", "source")


def union_logs(
    tables: Mapping[str, DataFrame], logs: Sequence[TableSpec] = LOGS
) -> DataFrame:
    """Union the ``logs`` from cleaned ``tables`` as ``source, member_id, event_time, detail``."""
    events_by_source = {
        log.name: tables[log.name].selectExpr(
            "member_id",
            f"{log.time_column} AS event_time",
            f"{log.detail or 'string(NULL)'} AS detail",
        )
        for log in logs
    }
    return union_with_label(events_by_source, "source")


def events_to_totals(events: DataFrame) -> DataFrame:
    """Initialize the totals columns for each individual event."""
    return events.selectExpr(
        "*", "1L AS n_events", "event_time AS first_time", "event_time AS last_time"
    )


def merge_totals(totals: DataFrame, keys: Sequence[str] = TOTALS_KEY) -> DataFrame:
    """Merge partial totals, grouping by ``keys``."""
    return aggregate(
        totals,
        keys,
        "sum(n_events) AS n_events",
        "min(first_time) AS first_time",
        "max(last_time) AS last_time",
    )


def build_timeline(events: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Assign each member's events a chronological sequence number, ``seq``.

    Hot keys are detected from ``members`` (e.g. the raw logs), so detection parses no timestamps.
    """
    numbered = with_position_per_key(
        events, "member_id", ["event_time", "source", "detail"], members
    )
    return numbered.selectExpr(
        "member_id", "position AS seq", "event_time", "source", "detail"
    )
