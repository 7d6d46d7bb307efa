"""Small test datasets. All members, diagnoses and corrupted values are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staylift.schema import HEALTH_TITLES, SCORES_SCHEMA, SPLITS, TABLES

SCHEMAS = {
    **{table.name_in(split): table.raw_schema for table in TABLES for split in SPLITS},
    "campaign_scores": SCORES_SCHEMA,
    "relevant_titles": "title STRING",
}
ARROW_TYPES = {"BIGINT": pa.int64(), "DOUBLE": pa.float64(), "STRING": pa.string()}

BAD_DATES = [
    *(
        "",
        "soon",
        "2025-7-01",
        "2025-06-31",
        "2025-02-29",
        "0000-00-00",
        "0000-01-01",
        "20250701",
    ),
    *(
        " 2025-07-01",
        "2025-07-01 ",
        "2025-07-01\n",
        "2025-07-01 00:00:00",
        "２０２５-07-01",
    ),
]
BAD_TIMES = [
    *(
        "",
        "soon",
        "2025-07-01",
        "2025-07-01 24:00:00",
        "2025-07-01 23:59:60",
        "2025-07-01 1:00:00",
    ),
    *("2025-07-01T10:00:00", "2025-07-01 10:00:00Z", "2025-07-01 10:00:00.5"),
    *(
        "2025-07-01 10:00:00\n",
        "2025-07-01 10:00:1Z",
        "+025-07-01 10:00:00",
        "2025-06-31 10:00:00",
    ),
]
EDGE_DATES = [
    *(
        "2025-06-30",
        "2025-07-01",
        "2025-07-09",
        "2025-07-15",
        "2025-07-16",
        "2025-07-18",
    ),
    *(
        "2024-02-29",
        "2024-09-08",
        "1970-01-01",
        "1582-10-10",
        "0001-01-01",
        "9999-12-31",
    ),
]
EDGE_TIMES = [
    *(
        "2025-06-30 23:59:59",
        "2025-07-01 00:00:00",
        "2025-07-09 00:00:00",
        "2025-07-15 23:00:00",
    ),
    *(
        "2025-07-15 23:59:59",
        "2025-07-16 00:00:00",
        "2025-07-16 23:59:59",
        "2025-07-17 12:00:00",
    ),
    *("2024-09-08 00:30:00", "2025-04-05 23:30:00"),
]
CODES = [
    "E11.9",
    "I10",
    "J00",
    "e11.9",
    "E119",
    "E11_9",
    "I10 ",
    "Ｉ10",
    "",
    "a`b'${c}\\",
    None,
]
TITLES = [
    *HEALTH_TITLES[:4],
    "aerobic exercise",
    "Aerobic\xa0exercise",
    'A "b",\nc',
    "",
    None,
]
FLAGS = [0, 1] * 8 + [2, -1, None]
EDGE_SCORES = [
    0.0,
    0.0,
    -0.0,
    0.25,
    0.25,
    1.0,
    -1.0,
    3.0,
    -7.5,
    5e-324,
    math.nan,
    math.inf,
    None,
]


def to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.Table.from_pylist(
        [dict(zip(dict(fields), row)) for row in rows], pa.schema(fields)
    )


def write_dataset(
    data_dir: Path, tables: Mapping[str, Sequence[tuple]], part_index: int = 0
) -> str:
    """Write one Parquet part file per table in ``data_dir``; omitted tables get an empty file."""
    tables = {
        "relevant_titles": [] if part_index else [(title,) for title in HEALTH_TITLES],
        **tables,
    }
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        path = data_dir / f"{name}.parquet" / f"piece-{part_index}.parquet"
        pq.write_table(to_arrow_table(tables.get(name, []), schema), path)
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[tuple]]:
    """Read each table of a dataset as tuples that can be modified and written back."""
    return {
        name: [
            tuple(row.values())
            for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        ]
        for name in SCHEMAS
    }


def write_csv(
    path: Path, header: Sequence[str], rows: Sequence[tuple], end: str = "\n"
) -> str:
    """Write a CSV file, quoting all string values and encoding nulls as unquoted empty fields."""

    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    lines = [",".join(header), *(",".join(map(format_field, row)) for row in rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def get_header(table_name: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table_name].split(",")]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, near matches and boundary timestamps.

    The data is skewed: one member accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    member_ids = [None, -3, 0, 2**62, *range(1, 60), *[7] * 32]

    def sample_time(edge_values: list[str], invalid_values: list[str]) -> str | None:
        timestamp = str(
            datetime(2025, 6, 20) + timedelta(seconds=rng.randrange(28 * 86_400))
        )
        choices = [
            timestamp[: len(edge_values[0])],
            rng.choice(edge_values),
            rng.choice(invalid_values),
            None,
        ]
        return rng.choices(choices, [11, 6, 2, 1])[0]

    def sample_score() -> float | None:
        return rng.choice(
            [rng.choice(EDGE_SCORES), rng.uniform(-1, 1), rng.uniform(-1, 1)]
        )

    row_factories = {
        "churn_labels": lambda: (
            sample_time(EDGE_DATES, BAD_DATES),
            *rng.choices(FLAGS, k=2),
        ),
        "claims": lambda: (rng.choice(CODES), sample_time(EDGE_DATES, BAD_DATES)),
        "app_usage": lambda: (
            rng.choice(["session", None]),
            sample_time(EDGE_TIMES, BAD_TIMES),
        ),
        "web_visits": lambda: (
            rng.choice(["https://example.org/a,b", None]),
            rng.choice(TITLES),
            rng.choice(['two\n"lines"', "ends in \\", "", None]),
            sample_time(EDGE_TIMES, BAD_TIMES),
        ),
        "campaign_scores": lambda: (sample_score(), *rng.choices(FLAGS, k=2)),
    }
    tables = {}
    for name in SCHEMAS:
        if make_row := row_factories.get(name.removeprefix("test_")):
            n_rows = 120 if name.endswith("labels") else 300
            rows = [(rng.choice(member_ids), *make_row()) for _ in range(n_rows)]
            tables[name] = rows + rng.choices(rows, k=n_rows // 5)
    return tables


def make_scored_members(n_rows: int, seed: int = 0) -> list[tuple]:
    """Generate ``member_id, te, outreach, retained`` rows.

    About a third of the scores tie at zero, and outreach improves retention for high scores.
    """
    rng = random.Random(seed)
    rows = []
    for member_id in range(n_rows):
        te = rng.choice([0.0, rng.uniform(-1, 1), round(rng.uniform(-1, 1), 2)])
        outreach = int(rng.random() < 0.4)
        rows.append(
            (member_id, te, outreach, int(rng.random() < 0.6 + 0.3 * te * outreach))
        )
    return rows
