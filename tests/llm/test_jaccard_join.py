import itertools
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from staylift.llm import jaccard_join, queries, queries_sql
from staylift.llm.jaccard_join import link_similar_texts
from staylift.llm.jaccard_screen import find_candidate_sets
from staylift.llm.segments import Similarity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    VOCABULARY,
    assert_matches_sql,
    documents,
    apply_random_edits,
    generate_text,
    find_connected_components,
    tokenize,
)
from tests.support import assert_same_rows, disable_partition_coalescing


def brute_force_jaccard_clusters(
    rows: list[tuple], similarity: Similarity
) -> list[tuple]:
    n, shingle_sets = similarity.shingle_words, []
    for _, text in rows:
        words = tokenize(text)
        shingle_sets.append(
            {
                tuple(words[start : start + n])
                for start in range(max(len(words) - n, 0) + 1)
            }
            - {()}
        )
    valid_indices = [
        i for i, row in enumerate(rows) if row[0] is not None and shingle_sets[i]
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(valid_indices, 2)
        for overlap in [len(shingle_sets[a] & shingle_sets[b])]
        if 100 * overlap
        >= similarity.percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(itertools.chain(*edges))
    roots = find_connected_components(ids, [(ids[a], ids[b]) for a, b in edges])
    return [
        (doc_id, len(shingle_sets[i]), roots[doc_id], degrees[i])
        for i, doc_id in enumerate(ids)
    ]


def make_adversarial_corpus() -> list[tuple]:
    """Build a corpus of hard cases for the similarity join.

    Includes near-threshold edits at each text length, a large near-duplicate cluster, texts that
    share a passage, and a chain of overlapping texts.
    """
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(n, n), rng.randint(0, 1 + n // 25), rng)
        for n in [*range(1, 150)] * 3
    ]
    texts += [
        apply_random_edits(generate_text("crowd", 120), rng.randint(0, 4), rng)
        for _ in range(300)
    ]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(n, 8 + n % 20)}"
        for n in range(1000, 1060)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 94])
        for start in range(0, 300, 10)
    ]
    texts += [
        "a b c d e f g h",
        "A b\tc d e f g h i",
        "a b",
        "a  B",
        "b a",
        LONG_TEXT[5000:],
    ]
    return [
        *zip(rng.sample(range(len(texts)), len(texts)), texts),
        *EDGE_CASE_DOCS,
        (None, "a b"),
    ]


@pytest.mark.parametrize("count_links", [False, True])
def test_join_matches_brute_force(spark, monkeypatch, count_links):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 40)
    rows = make_adversarial_corpus()
    with disable_partition_coalescing(spark):
        result = link_similar_texts(
            documents(spark, rows, "shingles"), count_links=count_links
        )
    expected = [
        row[: 3 + count_links]
        for row in brute_force_jaccard_clusters(rows, Similarity())
    ]
    assert_same_rows(result.drop("key"), expected)


@pytest.mark.parametrize("percent", [45, 80])
def test_join_finds_all_pairs_when_all_shingles_are_frequent(spark, percent):
    rng = random.Random(percent)
    similarity = Similarity(percent, shingle_words=1)
    rows = [
        (n, " ".join(rng.sample(VOCABULARY[:24], rng.randint(1, 22))))
        for n in range(400)
    ]
    result = link_similar_texts(documents(spark, rows), similarity, count_links=True)
    assert_same_rows(result.drop("key"), brute_force_jaccard_clusters(rows, similarity))


@given(
    st.integers(1, 100),
    st.integers(1, 5000),
    st.integers(0, 1500),
    st.integers(0, 1500),
)
def test_similar_sets_share_band_covering_symmetric_difference(
    percent, overlap, n_only_a, n_only_b
):
    similarity = Similarity(percent)
    if similarity.links(overlap, overlap + n_only_a, overlap + n_only_b):
        a, b = (
            dict(similarity.bands(overlap + n_unique))
            for n_unique in (n_only_a, n_only_b)
        )
        assert any(
            n_only_a + n_only_b <= min(a[n], b[n]) and max(a[n], b[n]) < n
            for n in a.keys() & b
        )


def test_prefilter_prunes_exact_duplicates_and_low_overlap_texts(spark):
    rows = [
        (n, f"{generate_text('passage', 40)} {generate_text(n % 200, 300)}")
        for n in range(300)
    ]
    rows.append((300, rows[0][1] + " more"))
    assert find_candidate_sets(documents(spark, rows), Similarity()).count() == 2


def test_empty_input_returns_no_rows(spark):
    assert link_similar_texts(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_data):
    result = queries.near_duplicate_groups(spark, sample_data)
    assert_matches_sql(result, sample_data, queries_sql.NEAR_DUPLICATE_GROUPS_SQL)
