"""Member features: tenure, and the count and recency of events in each log.

A log with the prefix ``dx`` produces ``dx_count``, ``first_dx_dt`` and ``last_dx_dt``. Columns that
end in ``_dt`` are ages: whole days before the window end, zero or negative for later times.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from staylift.functions.sql import quoted
from staylift.functions.times import age_in_days
from staylift.functions.uplift import RETAINED_EXPR, VALID_FLAGS_CONDITION
from staylift.operators.activity import events_to_totals, union_logs
from staylift.operators.relational import aggregate
from staylift.operators.skew import salted_join
from staylift.schema import LABELS, LOGS, NO_EVENT_DAYS, WINDOW_END, TableSpec

NON_FEATURE_COLUMNS = ("split", "member_id", "outreach", "churn", "retained")


def log_columns(log: TableSpec) -> tuple[str, str, str]:
    """Return the column names for a log's event count, first event age and last event age."""
    return f"{log.prefix}_count", f"first_{log.prefix}_dt", f"last_{log.prefix}_dt"


FILL_VALUES = {
    column: fill_value
    for log in LOGS
    for column, fill_value in zip(
        log_columns(log), ("0L", f"{NO_EVENT_DAYS}D", f"{NO_EVENT_DAYS}D")
    )
}


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the split, key, treatment and outcome columns."""
    return [column for column in df.columns if column not in NON_FEATURE_COLUMNS]


def build_log_features(
    events: DataFrame,
    log: TableSpec,
    window_end: date = WINDOW_END,
    keys: Sequence[str] = ("member_id",),
) -> DataFrame:
    """Aggregate one cleaned log by ``keys`` into its event count and first and last event ages."""
    count_column, first_column, last_column = log_columns(log)
    return aggregate(
        events,
        keys,
        f"count(*) AS {count_column}",
        f"{age_in_days(f'min({log.time_column})', window_end)} AS {first_column}",
        f"{age_in_days(f'max({log.time_column})', window_end)} AS {last_column}",
    )


def build_activity_features(
    totals: DataFrame, window_end: date = WINDOW_END, logs: Sequence[TableSpec] = LOGS
) -> DataFrame:
    """Build features for all ``logs`` in one shuffle, with nulls where a member has no events."""
    agg_exprs = []
    for log in logs:
        count_column, first_column, last_column = log_columns(log)
        source_filter = f"FILTER (WHERE source = '{log.name}')"
        agg_exprs += [
            f"sum(n_events) {source_filter} AS {count_column}",
            f"{age_in_days(f'min(first_time) {source_filter}', window_end)} AS {first_column}",
            f"{age_in_days(f'max(last_time) {source_filter}', window_end)} AS {last_column}",
        ]
    return aggregate(totals, ["member_id"], *agg_exprs)


def join_activity_features(
    labels: DataFrame,
    activity: DataFrame,
    window_end: date = WINDOW_END,
    fill: bool = True,
    how: str = "left",
) -> DataFrame:
    """Join cleaned labels to the output of ``build_activity_features`` and add tenure.

    Other label columns are passed through. With ``fill``, a member with no events in a log gets
    a count of 0 and ages of ``NO_EVENT_DAYS``.
    """
    label_columns = [
        quoted(column) for column in labels.columns if column != "signup_date"
    ]
    feature_exprs = [column for column in activity.columns if column != "member_id"]
    if fill:
        feature_exprs = [
            f"coalesce({name}, {FILL_VALUES.get(name, 'NULL')}) AS {name}"
            for name in feature_exprs
        ]
    tenure_expr = f"{age_in_days('signup_date', window_end)} AS signup_date_dt"
    return salted_join(labels, activity, "member_id", how).selectExpr(
        *label_columns, tenure_expr, *feature_exprs
    )


def member_features(
    tables: Mapping[str, DataFrame],
    window_end: date = WINDOW_END,
    fill: bool = True,
    logs: Sequence[TableSpec] = LOGS,
) -> DataFrame:
    """Build one feature row per label row from cleaned tables keyed by name.

    Events of members without a label row are ignored, and duplicate label rows are preserved.
    """
    activity = build_activity_features(
        events_to_totals(union_logs(tables, logs)), window_end, logs
    )
    return join_activity_features(tables[LABELS.name], activity, window_end, fill)


def build_model_inputs(features: DataFrame) -> DataFrame:
    """Select the feature rows with valid 0/1 flags and derive the ``retained`` outcome."""
    return features.filter(VALID_FLAGS_CONDITION).selectExpr(
        "member_id",
        "bigint(outreach) AS outreach",
        RETAINED_EXPR,
        *map(quoted, get_feature_columns(features)),
    )


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Deduplicate a cleaned roster by member, keeping the row with the earliest signup date."""
    other_columns = [
        quoted(name)
        for name in roster.columns
        if name not in ("member_id", "signup_date")
    ]
    sort_key = f"struct({', '.join(['signup_date', *other_columns])})"
    return aggregate(
        roster,
        ["member_id"],
        "min(signup_date) AS signup_date",
        *(f"min_by({column}, {sort_key}) AS {column}" for column in other_columns),
    )
