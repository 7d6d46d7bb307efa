"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return a DOUBLE literal with the exact value of a Python float, or null for ``None``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Return an ARRAY<DOUBLE> literal, encoded as one string so that large arrays parse quickly."""
    text = ",".join(repr(float(value)) for value in values)
    return f"CAST(split('{text}', ',') AS ARRAY<DOUBLE>)"


def all_not_null(columns: Iterable[str]) -> str:
    """Return a predicate that all columns are non-null. NaN and empty strings are not null."""
    return " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) or "true"


def is_finite(expr: str) -> str:
    """Return a predicate that ``expr`` is not null, NaN or infinite."""
    return f"abs({expr}) < double('inf')"


def floor_fraction(count: str, ratio: float) -> str:
    """Return SQL for ``floor(count * ratio)`` in integer math, so 29% of 100 is 29, not 28."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"A share lies between 0 and 1, got {ratio}")
    fraction = Fraction(ratio).limit_denominator(1_000_000)
    return f"({count} * {fraction.numerator} div {fraction.denominator})"
