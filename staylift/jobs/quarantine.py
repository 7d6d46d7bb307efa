"""Dry-run a strict load to report which tables would pass validation and which rows would fail."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from staylift.operators import cleaning
from staylift.operators.cleaning import DEFAULT_RULES, Rules
from staylift.operators.relational import (
    union_with_label,
    aggregate_with_empty_groups,
    union_all,
)
from staylift.schema import TableSpec
from staylift.sources.parquet import write_table


def check_strict_load(
    raw_tables: Mapping[str, tuple[TableSpec, DataFrame]],
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate each raw table and quarantine its malformed rows unchanged.

    The rows are written to ``output_dir/quarantine.parquet`` with ``table_name`` and the columns of
    all tables. The summary is computed from that output, so timestamps are parsed only once.
    """
    malformed, checked = {}, {}
    for name, (spec, raw_df) in raw_tables.items():
        malformed[name] = cleaning.malformed_rows(
            cleaning.validate_rows(raw_df, spec, rules)
        )
        checked[name] = cleaning.rows_to_parse(raw_df, spec, rules).selectExpr(
            "true AS checked"
        )
    quarantined = write_table(
        union_with_label(malformed, "table_name"), output_dir, "quarantine"
    )
    time_columns = ", ".join(
        sorted({spec.time_column for spec, _ in raw_tables.values()})
    )
    malformed_times = quarantined.selectExpr(
        "table_name", f"coalesce({time_columns}) AS text"
    )
    return aggregate_with_empty_groups(
        union_all([union_with_label(checked, "table_name"), malformed_times]),
        {"table_name": list(raw_tables)},
        "count(checked) AS checked_rows",
        "count(text) AS malformed_rows",
        "min(text) AS example",
        "count(text) = 0 AS accepted",
    )
