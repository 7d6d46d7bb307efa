"""Synthetic test texts and tables, and naive reference implementations for checking results."""

from __future__ import annotations

import itertools
import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staylift.sources.local import create_local_dataframe
from tests.support import assert_same_rows

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "pa", "re", "si", "to", "vu", "wa", "zé"]
VOCABULARY = ["".join(parts) for parts in itertools.product(SYLLABLES, repeat=3)]

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "row",
    "key",
    "n",
    "id",
    "size",
    "line",
    "block",
    "position",
    "found",
    "_salt",
    "a.b",
]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=n_words))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(0, 1)
        )
    return " ".join(words)


LONG_TEXT = generate_text("long", 60_000)

# Null and duplicate IDs; null, empty and very long texts; a very long token; and a duplicate row.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, LONG_TEXT),
    (9005, "x" * 50_000),
    (9006, generate_text("twice", 30)),
    (9006, generate_text("twice", 30)),
    (9007, generate_text("one", 30)),
    (9007, generate_text("other", 30)),
    (None, generate_text("nameless", 30)),
    (None, None),
    (-(2**63), "ÉTÉ Été 😀\x00z \u00a0 <*> $1 \\"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and colliding columns set to their own names."""
    docs = create_local_dataframe(spark, rows, "doc_id BIGINT, text STRING")
    return with_colliding_columns(docs, *extra_columns)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*COLLIDING_COLUMNS, *extra_columns]}
    )


def assert_colliding_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(pattern, (text or "").translate(lowercase_map))


def find_connected_components(ids: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    roots, edges = {node: node for node in ids}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    connection = duckdb.connect(config={"threads": 2})
    for name in "documents", "benchmark":
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
