"""Score texts with a class-based n-gram language model (Brown et al., 1992).

``P(word | history) = P(class | classes of the history) * P(word | class)``. Class transitions are
interpolated with lower-order models and word counts use add-0.5 smoothing, so the probabilities of
all known tokens plus one unknown token sum to 1 for any history.

Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, length, lit

from staylift.functions.sql import double
from staylift.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
)
from staylift.llm.word_classes import (
    END_CLASS,
    RARE_CLASS,
    ClusteringSettings,
    cluster_words,
    count_indices,
    hash_tokens,
)
from staylift.llm.words import Chunk, apply_text_udf, slice_spans
from staylift.operators.relational import aggregate
from staylift.operators.skew import salted_join
from staylift.sources.scratch import Materializer, scratch_tables, store

SMOOTHING_COUNT = 0.5

# Weight of the lower-order prior, in pseudocounts per class.
PRIOR_PER_CLASS = 4

# Words with relative frequency above 1 / MAX_COMMON_WORDS are broadcast; at most this many qualify.
MAX_COMMON_WORDS = 1 << 22

MAX_TRANSITIONS = 1 << 23

ENCODED_SCHEMA = """STRUCT<classes: BINARY, n_known: BIGINT, log_counts: DOUBLE,
    positions: ARRAY<INT>, words: ARRAY<BIGINT>>"""


@dataclass(frozen=True)
class ClassNgramModel:
    """A persisted ``vocabulary``, smoothed class counts (``masses``) and class ``transitions``."""

    vocabulary: DataFrame
    train_tokens: int
    masses: np.ndarray
    transitions: np.ndarray


def fit_and_score(
    docs: DataFrame,
    held_out: Column,
    clustering: ClusteringSettings = ClusteringSettings(),
    order: int = 3,
) -> tuple[ClassNgramModel, DataFrame]:
    """Fit on the ``docs`` that are not ``held_out``, then score every row as in ``score_texts``.

    Duplicate rows are counted each time, and rows where ``held_out`` is null are used for training.
    With no training rows, every token maps to the unknown token and has probability 1.
    """
    n_classes = clustering.n_classes
    if order < 1 or n_classes**order > MAX_TRANSITIONS:
        raise ValueError(
            f"Need an order from 1 with at most {MAX_TRANSITIONS} class n-grams"
        )
    rows = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    vocabulary = store(cluster_words(rows.where("NOT held_out"), clustering))
    class_totals = aggregate(
        vocabulary, ["class"], "sum(count) AS n", "count(*) AS n_words"
    ).collect()
    masses = SMOOTHING_COUNT * (np.arange(n_classes) == RARE_CLASS)
    for class_id, n_tokens, n_words in class_totals:
        masses[class_id] += n_tokens + SMOOTHING_COUNT * n_words
    train_tokens = sum(row.n for row in class_totals)

    with scratch_tables(docs.sparkSession) as materialize:
        encoded = materialize(_encode(rows, vocabulary, train_tokens, materialize))
        counts = count_indices(
            encoded.where("NOT held_out").selectExpr("classes AS text"),
            lambda chunk: _ngram_indices(chunk, n_classes, order),
            n_classes**order,
        )
        transitions = _interpolate_probabilities(
            counts.reshape([n_classes] * order), masses
        )
        model = ClassNgramModel(vocabulary, train_tokens, masses, transitions)
        return model, store(_score_encoded(encoded, model))


def score_texts(docs: DataFrame, model: ClassNgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the unigram
    baseline. A null text is treated as empty and has only the end token. Each row is scored
    independently on its own text, regardless of length or null or duplicate ids. Other columns are
    ignored.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        rows = docs.select("doc_id", "text")
        return store(
            _score_encoded(
                _encode(rows, model.vocabulary, model.train_tokens, materialize), model
            )
        )


def _encode(
    rows: DataFrame, vocabulary: DataFrame, train_tokens: int, keep: Materializer
) -> DataFrame:
    """Replace ``text`` with ``classes`` (one byte per token), ``n_known`` and ``log_counts``.

    Common words use a broadcast lookup. Only the remaining tokens are joined with the vocabulary.
    """
    common_words = vocabulary.where(
        f"count > {train_tokens // MAX_COMMON_WORDS}"
    ).toArrow()
    keys, counts, classes = (column.to_numpy() for column in common_words.columns)
    # Missing words get index -1, which selects the sentinel entries appended here.
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(
        (
            pd.Index(keys),
            np.append(counts, 0),
            np.append(classes, RARE_CLASS).astype(np.uint8),
        )
    )

    def encode_common_words(texts: Iterator[Chunk]) -> Iterator[pa.Array]:
        word_index, word_counts, word_classes = broadcast_vocab.value
        word_log_counts = np.log10(word_counts + SMOOTHING_COUNT)
        for chunk in texts:
            tokens, lengths = hash_tokens(chunk)
            tokens = tokens.view(np.int64)
            offsets = lengths_to_offsets(lengths)
            vocab_indices = word_index.get_indexer(tokens)
            missing = np.flatnonzero(vocab_indices < 0)
            doc_indices = np.searchsorted(offsets, missing, "right") - 1
            yield to_struct_array(
                classes=slice_spans(
                    word_classes[vocab_indices].tobytes(), offsets[:-1], offsets[1:]
                ),
                n_known=lengths - np.bincount(doc_indices, minlength=len(chunk)),
                log_counts=np.add.reduceat(
                    word_log_counts[vocab_indices], offsets[:-1]
                ),
                positions=to_list_array(
                    np.int32(missing - offsets[doc_indices]), doc_indices, len(chunk)
                ),
                words=to_list_array(tokens[missing], doc_indices, len(chunk)),
            )

    passthrough_columns = rows.drop("text").columns
    partially_encoded = keep(
        rows.select(
            *passthrough_columns,
            apply_text_udf(encode_common_words, ENCODED_SCHEMA).alias("found"),
        ).selectExpr(
            "monotonically_increasing_id() AS row", *passthrough_columns, "found.*"
        )
    )
    unmatched_tokens = partially_encoded.selectExpr(
        "row", "inline(arrays_zip(positions, words)) AS (position, word)"
    )
    # Sum in a deterministic order so that identical texts get exactly the same score.
    sum_log_gain = f"(total, n) -> total + log10(1 + n / {double(SMOOTHING_COUNT)})"
    row_patches = aggregate(
        salted_join(unmatched_tokens, vocabulary, "word", "inner"),
        ["row"],
        "collect_list(position * 256L + class) AS patches",
        f"aggregate(sort_array(collect_list(count)), 0D, {sum_log_gain}) AS log_gain",
    )
    return partially_encoded.join(row_patches, "row", "left").select(
        *passthrough_columns,
        arrow_udf(_apply_class_patches, "BINARY")("classes", "patches").alias(
            "classes"
        ),
        expr("n_known + coalesce(array_size(patches), 0) AS n_known"),
        expr("log_counts + coalesce(log_gain, 0) AS log_counts"),
    )


def _apply_class_patches(classes: pa.Array, patches: pa.Array) -> pa.Array:
    """Apply patches, encoded as ``position * 256 + class``, to each row's class sequence."""
    rows = classes.to_pylist()
    offsets = lengths_to_offsets([len(row) for row in rows])
    flat_classes = np.frombuffer(bytearray().join(rows), np.uint8)
    positions, class_ids = np.divmod(patches.flatten().to_numpy(), 256)
    flat_classes[offsets[patches.value_parent_indices().to_numpy()] + positions] = (
        class_ids
    )
    return pa.array(
        slice_spans(flat_classes.tobytes(), offsets[:-1], offsets[1:]), pa.binary()
    )


def _ngram_indices(sequences: Chunk, n_classes: int, order: int) -> np.ndarray:
    """Return the flat index of the n-gram ending at each token, left-padding with ``END_CLASS``."""
    padding = bytes([END_CLASS]) * (order - 1)
    padded = np.frombuffer(padding + padding.join(sequences), np.uint8)
    lengths = np.array([len(sequence) for sequence in sequences])
    starts = concat_ranges(lengths_to_offsets(lengths + order - 1)[:-1], lengths)
    return np.ravel_multi_index(
        [padded[starts + n] for n in range(order)], [n_classes] * order
    )


def _interpolate_probabilities(counts: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """Compute ``P(class | history)`` using the next lower-order model as the prior."""
    if counts.ndim == 1:
        return masses / masses.sum()
    weight = PRIOR_PER_CLASS * len(masses)
    prior = weight * _interpolate_probabilities(counts.sum(axis=0), masses)
    return (counts + prior) / (counts.sum(axis=-1, keepdims=True) + weight)


def _score_encoded(encoded: DataFrame, model: ClassNgramModel) -> DataFrame:
    masses = model.masses
    transitions = model.transitions

    def sum_class_log_ratios(sequences: Iterator[Chunk]) -> Iterator[pa.Array]:
        ratios = np.divide(
            transitions, masses, out=np.ones_like(transitions), where=masses > 0
        )
        log_ratios = np.log10(ratios).ravel()
        for chunk in sequences:
            indices = _ngram_indices(chunk, len(masses), transitions.ndim)
            yield pa.array(
                np.add.reduceat(
                    log_ratios[indices], lengths_to_offsets(list(map(len, chunk)))[:-1]
                )
            )

    scored = encoded.withColumns(
        {
            "n_tokens": length("classes").cast("bigint"),
            "score": col("log_counts")
            + apply_text_udf(sum_class_log_ratios, "DOUBLE", "classes"),
        }
    )
    return scored.selectExpr(
        *encoded.drop("classes", "n_known", "log_counts").columns,
        "n_tokens",
        "n_known",
        f"log_counts - n_tokens * {double(np.log10(masses.sum()))} AS base_score",
        "score",
        "power(10, -score / n_tokens) AS perplexity",
    )
