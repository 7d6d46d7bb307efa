import random

import pytest

from staylift.llm import queries, queries_sql
from staylift.llm.decontamination import find_contamination
from staylift.operators import skew
from staylift.sources.local import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_matches_sql,
    documents,
    generate_text,
    with_colliding_columns,
    tokenize,
)
from tests.support import assert_same_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, rows):
    return with_colliding_columns(
        create_local_dataframe(spark, rows, "item_id BIGINT, text STRING"), "doc_id"
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = tokenize(item_text, WORD_PATTERN)
        for start in range(max(len(words) - window, 0) + 1):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    words = tokenize(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for width in {len(ngram) for ngram in item_ids_by_ngram} - {0}:
        for start in range(len(words) - width + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (7, 2)])
def test_contamination_matches_brute_force(spark, window, gram):
    rng = random.Random(window)

    def generate_repetitive_text(n_words: int) -> str:
        """Generate text from a two-word vocabulary to force many hash ties and near matches."""
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_\n"]) for _ in range(n_words)
        )

    items = [
        (item_id, generate_repetitive_text(rng.randint(6, 16))) for item_id in range(12)
    ]
    items += [
        (12, None),
        (13, "?!"),
        (14, "Été 😀"),
        (15, LONG_TEXT[-90:]),
        (15, "zed"),
        items[0],
    ]
    items += [
        (None, generate_text("one", 30)),
        (16, generate_text("twice", 30)),
        (17, generate_text("nameless", 30)),
    ]
    rows = (
        [
            (doc_id, generate_repetitive_text(rng.randint(0, 60)))
            for doc_id in range(150)
        ]
        + EDGE_CASE_DOCS
        + [(0, "ZED.")]
    )
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), window, gram
    )
    positions_expr = (
        "flatten(transform(spans, span -> sequence(span.start, span.stop - 1)))"
    )
    assert_same_rows(
        result.selectExpr(
            "doc_id", "n_words", "n_hit", positions_expr, "item_ids", "contaminated"
        ),
        [
            (doc_id, *brute_force_contamination(text, items, window))
            for doc_id, text in rows
        ],
    )


def test_shared_instruction_requires_full_window_match(spark, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    instruction = generate_text("instruction", 10).split()
    items = [
        (n, " ".join([*instruction, f"q{n}", generate_text(n, 11)])) for n in range(200)
    ]
    excerpts = [instruction, instruction[1:], instruction[:-1]]
    rows = [(n, " ".join([f"d{n}", *excerpts[n % 3], "end"])) for n in range(90)] + [
        items[7]
    ]
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(
        result.selectExpr("doc_id", "n_hit", "size(item_ids)"),
        [(n, 0, 0) if n % 3 else (n, 10, 200) for n in range(90)] + [(7, 22, 200)],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])


def test_query_matches_reference_sql(spark, small_data):
    result = queries.benchmark_overlap(spark, small_data)
    assert_matches_sql(result, small_data, queries_sql.BENCHMARK_OVERLAP_SQL)
