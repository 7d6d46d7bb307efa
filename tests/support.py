"""Test helpers for comparing results against SQL and naive reference implementations."""

from __future__ import annotations

import csv
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from fractions import Fraction
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import SCHEMAS

SCORED_SCHEMA = "member_id BIGINT, te DOUBLE, outreach BIGINT, retained BIGINT"
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return duckdb.from_arrow(connection.sql(sql).to_arrow_table())


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected = run_sql(data_dir, sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 7) if isinstance(v, float) else v) for v in row]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def read_csv_parts(csv_dir: Path | str) -> tuple[list[str], list[list[str]]]:
    """Return the shared header and the records of all CSV part files, in filename order."""
    parts = []
    for path in sorted(Path(csv_dir).glob("part-*")):
        with path.open(newline="") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    assert len({tuple(part[0]) for part in parts}) == 1
    return parts[0][0], [record for part in parts for record in part[1:]]


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def disable_partition_coalescing(spark: SparkSession):
    """Temporarily disable AQE coalescing, which merges test-sized shuffles into one partition."""
    return configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


def stop(*_) -> None:
    """Simulate an application interruption when patched in place of a step."""
    raise InterruptedError("stopped by the test")


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def exact_qini_curve(rows: Iterable[Sequence]) -> list[tuple[int, Fraction]]:
    """Compute the Qini curve of ``te, outreach, retained`` rows sequentially in exact fractions."""
    points = [(0, Fraction(0))]
    n_treated = 0
    n_control = 0
    y_treated = 0
    y_control = 0
    for _, tied_rows in itertools.groupby(
        sorted(map(tuple, rows), reverse=True), lambda row: row[0]
    ):
        for _, outreach, retained in tied_rows:
            n_treated = n_treated + outreach
            y_treated = y_treated + outreach * retained
            n_control = n_control + 1 - outreach
            y_control = y_control + (1 - outreach) * retained
        points.append(
            (
                n_treated + n_control,
                (
                    y_treated - Fraction(y_control * n_treated, n_control)
                    if n_control
                    else Fraction(y_treated)
                ),
            )
        )
    return points


def exact_qini_score(rows: Iterable[Sequence]) -> float | None:
    """Compute the Qini score of ``te, outreach, retained`` rows directly from its definition."""

    def auc(points: list) -> Fraction:
        return sum(
            (x1 - x0) * (y0 + y1) / 2
            for (x0, y0), (x1, y1) in itertools.pairwise(points)
        )

    rows = list(rows)
    model_curve = exact_qini_curve(rows)
    perfect_curve = exact_qini_curve(
        (retained * (2 * treated - 1), treated, retained)
        for _, treated, retained in rows
    )
    baseline_auc = auc([model_curve[0], model_curve[-1]])
    perfect_gain = auc(perfect_curve) - baseline_auc
    return (
        float((auc(model_curve) - baseline_auc) / perfect_gain)
        if perfect_gain
        else None
    )
