"""SQL helpers for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

# Supported input formats: yyyy-MM-dd and yyyy-MM-dd HH:mm:ss.
DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
DATE_TIME_PATTERN = r"\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"


def parse_time(text_expr: str, format_pattern: str) -> str:
    """Return SQL that parses a timestamp, or yields null if it is invalid or in another format.

    The regex validates the format and the cast validates the date and time values. Together they
    are faster than a formatter and do not depend on the session's time parser policy.
    """
    pattern = rf"\A(?!0000){format_pattern}\z"
    return f"CASE WHEN {text_expr} RLIKE r'{pattern}' THEN try_cast({text_expr} AS TIMESTAMP_NTZ) END"


def time_literal(value: date) -> str:
    """A time without a zone; a plain date means its midnight."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        raise ValueError(f"Times are wall-clock times without a zone, got {value}")
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def age_in_days(time_expr: str, end: date) -> str:
    """Return SQL counting 24-hour periods from ``time_expr`` to ``end``, truncated toward zero.

    This is not a calendar-day difference: 23:00 is 0 days before the next midnight.
    """
    return f"bigint(extract(DAY FROM {time_literal(end)} - {time_expr}))"


@dataclass(frozen=True)
class TimeWindow:
    """Inclusive time range from ``first`` to ``last``. A bound of ``None`` means unbounded."""

    first: datetime | None = None
    last: datetime | None = None

    def not_before(self, time_expr: str) -> str:
        return (
            "true"
            if self.first is None
            else f"{time_expr} >= {time_literal(self.first)}"
        )

    def not_after(self, time_expr: str) -> str:
        return (
            "true" if self.last is None else f"{time_expr} <= {time_literal(self.last)}"
        )

    def may_contain(self, text_expr: str) -> str:
        """Return a prefilter on raw strings that accepts every valid timestamp in the window.

        Well-formed strings sort chronologically, so predicate pushdown can skip entire files.
        """
        predicates = (
            [f"{text_expr} >= '{self.first.isoformat()[:10]}'"] if self.first else []
        )
        predicates += (
            [f"{text_expr} <= '{self.last.isoformat()[:10]} 23:59:59'"]
            if self.last
            else []
        )
        return " AND ".join(predicates) or "true"


ALL_TIME = TimeWindow()
