import random
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staylift.llm import tables
from staylift.llm import words as word_tools
from staylift.llm.bloom_probe import build_bloom_probe
from staylift.llm.components import connected_components
from staylift.llm.words import SpanCache, Words, iter_chunks, slice_spans
from staylift.operators.bloom import bloom_filter, certain_misses, possible_hits
from staylift.sources.local import create_local_dataframe
from staylift.sources.scratch import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    documents,
    find_connected_components,
)
from tests.support import assert_same_rows, disable_partition_coalescing

TEXTS = st.lists(st.text("abAÉ \n\x00", max_size=40).map(str.encode), min_size=1)


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.lower().split()]
    assert slice_spans(words.data, words.starts, words.ends) == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_span_cache_returns_correct_values_when_full(monkeypatch):
    monkeypatch.setattr(word_tools, "CACHE_SLOTS", 4)
    cache = SpanCache(lambda spans: [sum(span) for span in spans])

    @settings(deadline=None)
    @given(TEXTS)
    def check_cached_values(texts):
        words = Words(texts)
        spans = words.data, words.starts, words.ends
        assert cache.values(*spans).tolist() == [
            sum(span) for span in slice_spans(*spans)
        ]

    check_cached_values()


def test_chunking_preserves_text_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(word_tools, "CHUNK_BYTES", 10)
    texts = [b"", b"abc", b"x" * 50, b"de", b""]
    assert list(iter_chunks([pa.array(texts)])) == [texts[:3], texts[3:]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr("id", "xxhash64(id) AS hashed")
    inserted_keys = keys.where("id < 1024")
    candidates = possible_hits(
        keys, "hashed", bloom_filter(inserted_keys, "hashed", 64), 64
    ).toPandas()
    assert (candidates.id < 1024).sum() == 1024
    assert 0 < (candidates.id >= 1024).sum() < 400
    probe_mask = build_bloom_probe(inserted_keys, "hashed")(
        keys.toPandas().hashed.to_numpy().view(np.uint64)
    )
    assert np.flatnonzero(probe_mask).tolist() == list(range(1024))


def test_drop_documents_is_exact_even_with_saturated_bloom_filter(spark, monkeypatch):
    rows = [*EDGE_CASE_DOCS, *((n, "same") for n in range(600)), (0, "same")]
    docs = documents(spark, rows, "lanes")
    keys_to_drop = docs.where("doc_id BETWEEN 0 AND 499 OR text IS NULL").select(
        tables.document_key()
    )
    expected = [
        (doc_id, text)
        for doc_id, text in rows
        if text is not None and doc_id not in range(500)
    ]
    result = tables.drop_documents(docs, keys_to_drop).collect()
    assert_colliding_columns_preserved(result)
    assert_same_rows([row[:2] for row in result], expected)

    for bloom_func in bloom_filter, possible_hits, certain_misses:
        monkeypatch.setattr(tables, bloom_func.__name__, partial(bloom_func, blocks=1))
    duplicate_keys = docs.where("doc_id IN (0, 9006)").select(tables.document_key())
    deduplicated_df = tables.drop_documents(docs, keys_to_drop, duplicate_keys)
    assert_same_rows(deduplicated_df.select("doc_id", "text"), set(expected))


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    shuffled_ids = random.Random(0).sample(range(100, 200), 100)
    edges = [(n, n + 1) for n in range(60)] + list(zip(shuffled_ids, shuffled_ids[1:]))
    edges += [(900, n) for n in range(300, 800)] + [(5, 5), (7, 8)]
    edges_df = create_local_dataframe(spark, [*edges, (None, 3)], "a BIGINT, b BIGINT")
    with disable_partition_coalescing(spark), scratch_tables(spark) as materialize:
        result = dict(connected_components(edges_df, materialize).collect())
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert result == {node: root for node, root in expected.items() if node != root}


def test_scratch_tables_are_removed(spark):
    with scratch_tables(spark) as materialize:
        data_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert data_file.exists()
    _, scratch_dir, shared_dir, *_ = data_file.parents
    assert shared_dir.exists() and not scratch_dir.exists()
