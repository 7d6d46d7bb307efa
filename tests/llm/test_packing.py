import base64
import random
from collections import Counter

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from staylift.llm import queries
from staylift.llm.packing import pack_best_fit, fill_sequences, pack_documents
from staylift.llm.tokens import SPLIT_PATTERN, Tokenizer
from tests.llm.corpus import EDGE_CASE_DOCS, SYLLABLES, documents, generate_text
from tests.support import assert_same_rows

# The middle sequence length has the lowest cost per token.
COSTS = {4: 6, 8: 9, 16: 24}

# Synthetic vocabulary: every byte, some whitespace, and syllables with and without a leading space.
MERGED_TOKENS = [
    "é",
    "  ",
    "\n\n",
    " \n",
    "'s",
    *SYLLABLES,
    *(f" {syllable}" for syllable in SYLLABLES),
]
TOKENS = [*(bytes([byte]) for byte in range(256)), *map(str.encode, MERGED_TOKENS)]
RANKS = {token: rank for rank, token in enumerate(TOKENS)}
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("vocabulary") / "ranks"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for token, rank in RANKS.items()
        )
    )
    return str(path)


def test_pack_best_fit_matches_known_example():
    sequence_ids, capacities, offsets = pack_best_fit([13, 6, 5, 4, 3, 2], COSTS)
    assert sequence_ids.tolist() == [0, 1, 2, 3, 0, 1]
    assert capacities.tolist() == [16, 8, 8, 4, 16, 8]
    assert offsets.tolist() == [0, 0, 0, 0, 13, 6]


@given(st.lists(st.integers(0, 16)))
def test_pack_best_fit_matches_linear_search(lengths):
    free_space, expected = [], []
    for length in lengths:
        if max(free_space, default=-1) < length:
            free_space.append(8 if length <= 8 else 16)
        expected.append(
            free_space.index(min(space for space in free_space if space >= length))
        )
        free_space[expected[-1]] -= length
    sequence_ids, capacities, _ = pack_best_fit(lengths, COSTS)
    assert sequence_ids.tolist() == expected
    for sequence_id, capacity in zip(sequence_ids, capacities):
        n_tokens = sum(
            length
            for length, assigned_id in zip(lengths, sequence_ids)
            if assigned_id == sequence_id
        )
        assert capacity == min(size for size in COSTS if size >= n_tokens)


def test_tokenizer_matches_reference_encoding(spark, vocabulary):
    rng = random.Random(0)
    fragments = [" ", " ", "\n", "\u00a0", "'s", "7", ".", *SYLLABLES[-3:]]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 30))) for n in range(500)
    ] + EDGE_CASE_DOCS
    tokenizer = Tokenizer(spark, vocabulary)
    tokenized_df = documents(spark, rows).select(
        "text", tokenizer.count(), tokenizer.encode()
    )
    for text, count, token_ids in tokenized_df.collect():
        assert token_ids == [
            *REFERENCE_ENCODING.encode_ordinary(text or ""),
            len(RANKS),
        ]
        assert count == len(token_ids)


def test_packed_sequences_preserve_all_tokens(spark, vocabulary):
    rows = (
        [(n, generate_text(n, n % 70)) for n in range(300)]
        + [(7, "the same row")] * 150
        + EDGE_CASE_DOCS
    )
    docs_df = documents(spark, rows, "length", "offset")
    tokenizer = Tokenizer(spark, vocabulary)
    packing_args = tokenizer.count(), {64: 80, 256: 280, 1024: 1200}, 100
    layout_df = pack_documents(docs_df, *packing_args)
    assert_same_rows(layout_df, pack_documents(docs_df.repartition(3), *packing_args))

    sequences = {
        row.sequence_id: row
        for row in fill_sequences(docs_df, layout_df, tokenizer).collect()
    }
    assert all(
        len(row.tokens) == row.capacity >= sum(row.lengths)
        for row in sequences.values()
    )
    actual = Counter(
        (
            row.doc_id,
            row.start,
            *sequences[row.sequence_id].tokens[row.offset :][: row.length],
        )
        for row in layout_df.collect()
    )
    assert actual == Counter(
        (doc_id, start, *token_ids[start : start + 1024])
        for doc_id, text in rows
        for token_ids in [[*REFERENCE_ENCODING.encode_ordinary(text or ""), len(RANKS)]]
        for start in range(0, len(token_ids), 1024)
    )


def test_pack_documents_handles_invalid_lengths_and_empty_input(spark):
    docs_df = documents(spark, [(None, "a"), (-3, "b"), (0, "c"), (32, "d")])
    chunks_df = pack_documents(docs_df, col("doc_id"), COSTS).select(
        "doc_id", "start", "length"
    )
    assert_same_rows(
        chunks_df, [(None, 0, 0), (-3, 0, 0), (0, 0, 0), (32, 0, 16), (32, 16, 16)]
    )
    assert pack_documents(documents(spark, []), lit(1)).collect() == []


def test_sample_corpus_has_high_packing_efficiency(spark, sample_data, vocabulary):
    layout_pdf = queries.sequence_layout(spark, sample_data, vocabulary).toPandas()
    capacities = layout_pdf.groupby("sequence_id").capacity.first()
    assert capacities.nunique() > 2
    assert layout_pdf.length.sum() > 0.98 * capacities.sum()
