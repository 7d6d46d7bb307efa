"""Validation, cleaning and type conversion for raw batch and streaming DataFrames.

These checks apply in order, and a row's ``verdict`` is the first one that it fails:

``null``       a required column is null; empty strings and NaN do not count as null
``title``      a page view's title is not in the allowlist
``malformed``  the timestamp is not valid in the table's format; values are not trimmed or repaired
``before``     the timestamp is before the time window
``after``      the timestamp is after the time window

All other rows are ``kept``, including duplicates.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from staylift.functions.sql import all_not_null, quoted
from staylift.functions.times import ALL_TIME, TimeWindow, parse_time
from staylift.operators.skew import salted_join
from staylift.schema import HEALTH_TITLES, WEB_VISITS, TableSpec

logger = logging.getLogger(__name__)

VERDICTS = ("null", "title", "malformed", "before", "after", "kept")
VERDICT_COUNTS = (
    "count(verdict) AS rows_read",
    *(f"count_if(verdict = '{verdict}') AS {verdict}_rows" for verdict in VERDICTS),
)

# The title allowlist is expected to drop rows, so those drops are logged at INFO level.
LOSS_MESSAGES = {
    "null_rows": (logging.WARNING, "%s: dropped %d rows with nulls"),
    "title_rows": (logging.INFO, "%s: dropped %d rows with unlisted titles"),
    "malformed_rows": (logging.WARNING, "%s: left out %d rows with malformed times"),
    "before_rows": (logging.WARNING, "%s: dropped %d rows before the time window"),
    "after_rows": (logging.WARNING, "%s: dropped %d rows after the time window"),
}


@dataclass(frozen=True)
class Rules:
    """Cleaning configuration for a data load.

    Attributes:
        titles: The page title allowlist, as a list or a DataFrame with a ``title`` column.
        window: The time window for app sessions and claims. It never applies to signups.
        window_web_visits: Whether the time window also applies to page views.
    """

    titles: Sequence[str] | DataFrame = HEALTH_TITLES
    window: TimeWindow = ALL_TIME
    window_web_visits: bool = False

    def window_of(self, table: TableSpec) -> TimeWindow:
        is_windowed = table.windowed or (table == WEB_VISITS and self.window_web_visits)
        return self.window if is_windowed else ALL_TIME


DEFAULT_RULES = Rules()


def clean(
    raw_df: DataFrame, table: TableSpec, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the required columns of all valid rows, applying the checks as plain filters."""
    is_valid = " AND ".join(_validation_conditions(raw_df, table, rules).values())
    valid_df = _with_parsed_time(
        _with_allowlist_flag(raw_df, table, rules), table
    ).filter(is_valid)
    if _has_string_time_column(raw_df, table):
        valid_df = valid_df.filter(
            rules.window_of(table).may_contain(quoted(table.time_column))
        )
    return _select_typed_columns(valid_df, used_columns(raw_df.columns, table), table)


def validate_rows(
    raw_df: DataFrame, table: TableSpec, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``parsed_time`` and the validation ``verdict`` to every raw row."""
    checks = _validation_conditions(raw_df, table, rules)
    when_clauses = " ".join(
        f"WHEN NOT ({check}) THEN '{name}'" for name, check in checks.items()
    )
    df = _with_parsed_time(_with_allowlist_flag(raw_df, table, rules), table)
    return df.selectExpr("*", f"CASE {when_clauses} ELSE 'kept' END AS verdict").drop(
        "listed"
    )


def kept_rows(validated_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the same result as ``clean``, given the output of ``validate_rows``."""
    columns = used_columns(validated_df.drop("parsed_time", "verdict").columns, table)
    return _select_typed_columns(
        validated_df.filter("verdict = 'kept'"), columns, table
    )


def malformed_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows rejected only for a malformed timestamp, in their raw form."""
    return validated_df.filter("verdict = 'malformed'").drop("parsed_time", "verdict")


def rows_to_parse(
    raw_df: DataFrame, table: TableSpec, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows that pass the null and title checks and so reach timestamp validation."""
    checks = _validation_conditions(raw_df, table, rules)
    df = _with_allowlist_flag(raw_df, table, rules)
    return df.filter(f"{checks['null']} AND {checks['title']}").drop("listed")


def log_dropped_rows(name: str, counts: Mapping[str, int]) -> None:
    """Log the number of rows dropped for each reason in a table's ``VERDICT_COUNTS``."""
    for metric, (level, message) in LOSS_MESSAGES.items():
        if counts.get(metric):
            logger.log(level, message, name, counts[metric])


def drop_nulls(
    df: DataFrame, name: str, required: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any ``required`` column (default: all) and warn with the count."""
    not_null = all_not_null(df.columns if required is None else required)
    log_dropped_rows(name, {"null_rows": df.filter(f"NOT ({not_null})").count()})
    return df.filter(not_null)


def used_columns(raw_columns: Sequence[str], table: TableSpec) -> list[str]:
    """Return the raw columns retained in the cleaned table. Nulls in other columns are ignored."""
    if missing := [column for column in table.columns if column not in raw_columns]:
        raise ValueError(
            f"{table.name} lacks the columns {missing}; it has {raw_columns}"
        )
    extra = [
        column for column in raw_columns if column not in table.columns + table.ignored
    ]
    return (
        [*table.columns, *extra] if table.keeps_other_columns else list(table.columns)
    )


def flag_allowlisted(
    df: DataFrame, column: str, allowlist: Sequence[str] | DataFrame
) -> DataFrame:
    """Add a ``listed`` flag for whether a non-null ``column`` has an exact ``allowlist`` match."""
    if not isinstance(allowlist, DataFrame):
        return df.withColumn("listed", expr(column).isin(list(allowlist)))
    lookup_df = allowlist.selectExpr(f"{column} AS _value", "true AS listed").distinct()
    keyed_df = df.selectExpr("*", f"nvl({column}, '') AS _value")
    return salted_join(keyed_df, lookup_df, "_value").selectExpr(
        *map(quoted, df.columns), "listed IS NOT NULL AS listed"
    )


def _validation_conditions(
    df: DataFrame, table: TableSpec, rules: Rules
) -> dict[str, str]:
    window = rules.window_of(table)
    return {
        "null": all_not_null(used_columns(df.columns, table)),
        "title": "listed" if table.listed_titles_only else "true",
        "malformed": "parsed_time IS NOT NULL",
        "before": window.not_before("parsed_time"),
        "after": window.not_after("parsed_time"),
    }


def _with_allowlist_flag(df: DataFrame, table: TableSpec, rules: Rules) -> DataFrame:
    return (
        flag_allowlisted(df, table.detail, rules.titles)
        if table.listed_titles_only
        else df
    )


def _has_string_time_column(df: DataFrame, table: TableSpec) -> bool:
    return isinstance(df.schema[table.time_column].dataType, StringType)


def _with_parsed_time(df: DataFrame, table: TableSpec) -> DataFrame:
    column = quoted(table.time_column)
    if _has_string_time_column(df, table):
        time_expr = parse_time(column, table.time_layout)
    else:
        time_expr = f"CAST({column} AS TIMESTAMP_NTZ)"
    # Catalyst inlines a column's expression into every filter on it. Exploding a one-element array
    # prevents this, so each timestamp is parsed once; filters on other columns still push down.
    return df.selectExpr("*", f"explode(array({time_expr})) AS parsed_time")


def _select_typed_columns(
    df: DataFrame, columns: Sequence[str], table: TableSpec
) -> DataFrame:
    time_expr = f"parsed_time AS {quoted(table.time_column)}"
    return df.selectExpr(
        *(
            time_expr if column == table.time_column else quoted(column)
            for column in columns
        )
    )
