"""Word class induction by exchange clustering (Kneser and Ney, 1993).

Each word is assigned to the class that maximizes the likelihood of a class bigram model. The most
frequent (core) words are reassigned one at a time until convergence, using a fixed-size bigram
count matrix. All remaining words are then assigned in one parallel exchange step on the executors.
Words are identified by 56-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from staylift.llm.arrays import run_starts
from staylift.llm.bundles import count_keys
from staylift.llm.words import Chunk, Words, map_texts

# Key of the end-of-text token. The low byte of every key is reserved for a context ID.
END = 0
CONTEXT_MASK = np.uint64(0xFF)

# Two classes are excluded from the exchange: one for the end token, one for rare and unknown words.
END_CLASS, RARE_CLASS, FIRST_OPEN_CLASS = 0, 1, 2

# Number of words per batch when scoring classes on the executors.
BATCH_WORDS = 1 << 14


@dataclass(frozen=True)
class ClusteringSettings:
    """Exchange clustering parameters.

    The ``n_core`` most frequent words are clustered to convergence. Other words that occur fewer
    than ``min_count`` times are assigned to the rare class.
    """

    n_classes: int = 48
    n_core: int = 1024
    min_count: int = 2
    max_sweeps: int = 20

    def __post_init__(self):
        if not FIRST_OPEN_CLASS < self.n_classes <= 128:
            raise ValueError(f"Need 3 to 128 classes, got {self.n_classes}")


def hash_tokens(texts: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys of each text's words and end token, and each text's token count."""
    words = Words(texts)
    return (
        np.insert(words.hashes & ~CONTEXT_MASK, words.borders[1:], END),
        words.counts + 1,
    )


def cluster_words(
    docs: DataFrame, settings: ClusteringSettings = ClusteringSettings()
) -> DataFrame:
    """Return one row per distinct token in ``docs``: ``word`` (its key), ``count``, ``class``."""
    n_classes = settings.n_classes
    core_vocab = pd.Index(
        np.concatenate([np.uint64([END]), _most_frequent_words(docs, settings.n_core)])
    )
    size = len(core_vocab) + 1

    def index_bigrams(chunk: Chunk) -> np.ndarray:
        # Non-core words share the last row and column. An end token precedes every text.
        indices = core_vocab.get_indexer(hash_tokens(chunk)[0]) % size
        return np.roll(indices, 1) * size + indices

    bigrams = count_indices(docs, index_bigrams, size * size).reshape(size, size)
    classes = run_exchange_clustering(bigrams, n_classes, settings.max_sweeps)
    gains = _context_gains(bigrams, classes, n_classes)

    def build_context_keys(chunk: Chunk) -> np.ndarray:
        keys = hash_tokens(chunk)[0]
        class_ids = classes.astype(np.uint64)[core_vocab.get_indexer(keys)]
        return np.concatenate(
            [keys | np.roll(class_ids, 1), keys | np.roll(class_ids, -1) + n_classes]
        )

    def assign_classes(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        starts = run_starts(keys & ~CONTEXT_MASK)
        words = keys[starts] & ~CONTEXT_MASK
        totals = np.add.reduceat(counts, starts) // 2
        best = _best_classes(
            starts, (keys & CONTEXT_MASK).view(np.int64), counts, gains
        )
        indices = core_vocab.get_indexer(words)
        best = np.where(
            (indices < 0) & (totals >= settings.min_count), best, classes[indices]
        )
        return pa.record_batch(
            {"word": words.view(np.int64), "count": totals, "class": best}
        )

    return count_keys(
        docs,
        build_context_keys,
        assign_classes,
        "word BIGINT, count BIGINT, class BIGINT",
    )


def count_indices(
    docs: DataFrame, index_fn: Callable[[Chunk], np.ndarray], size: int
) -> np.ndarray:
    """Count how often ``index_fn`` produces each index in ``range(size)`` across all texts."""

    def count_partition(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for chunk in chunks:
            counts += np.bincount(index_fn(chunk), minlength=size)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    table = (
        map_texts(docs, count_partition, "cell BIGINT, n BIGINT")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in table.columns), size).astype(
        float
    )


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Return the class of each word, given a bigram count matrix.

    The first row represents the end token and the last all rare words; their classes are fixed.
    """
    classes = FIRST_OPEN_CLASS + np.arange(len(bigrams)) % (
        n_classes - FIRST_OPEN_CLASS
    )
    classes[[0, -1]] = END_CLASS, RARE_CLASS
    joint = _class_bigram_counts(bigrams, classes, n_classes)
    word_counts = bigrams.sum(axis=1)
    class_counts = joint.sum(axis=1)
    for _ in range(max_sweeps):
        prev_classes = classes.copy()
        for word in range(1, len(bigrams) - 1):
            old_class = classes[word]
            self_loops = bigrams[word, word]
            outgoing = np.bincount(classes, bigrams[word], n_classes)
            incoming = np.bincount(classes, bigrams[:, word], n_classes)
            outgoing[old_class] -= self_loops
            incoming[old_class] -= self_loops
            _add_word(joint, old_class, -outgoing, -incoming, -self_loops)
            class_counts[old_class] -= word_counts[word]

            gains = _n_log_n_delta(joint, outgoing) + _n_log_n_delta(joint.T, incoming)
            np.fill_diagonal(
                gains,
                _n_log_n_delta(joint.diagonal(), outgoing + incoming + self_loops),
            )
            gains = gains.sum(axis=1) - 2 * _n_log_n_delta(
                class_counts, word_counts[word]
            )
            classes[word] = new_class = (
                FIRST_OPEN_CLASS + gains[FIRST_OPEN_CLASS:].argmax()
            )

            _add_word(joint, new_class, outgoing, incoming, self_loops)
            class_counts[new_class] += word_counts[word]
        if np.array_equal(prev_classes, classes):
            break
    return classes


def _most_frequent_words(docs: DataFrame, n_words: int) -> np.ndarray:
    word_counts = count_keys(
        docs,
        lambda chunk: hash_tokens(chunk)[0],
        lambda keys, counts: pa.record_batch(
            {"word": keys.view(np.int64), "count": counts}
        ),
        "word BIGINT, count BIGINT",
    )
    ranked = word_counts.where(f"word != {END} AND count > 1").orderBy(
        desc("count"), "word"
    )
    return np.int64([row.word for row in ranked.take(n_words)]).view(np.uint64)


def _class_bigram_counts(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def _add_word(
    joint: np.ndarray,
    target: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    joint[target] += outgoing
    joint[:, target] += incoming
    joint[target, target] += self_loops


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in ``n log n`` from adding ``increments`` to integer ``counts``."""
    updated = counts + increments
    return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )


def _context_gains(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return each target class's gain (columns) per left or right neighbour of each class (rows).

    This approximates the exchange criterion for words whose counts are small relative to a class's.
    """
    joint = _class_bigram_counts(bigrams, classes, n_classes) + 0.5
    return np.log(np.vstack([joint / joint.sum(axis=0), joint.T / joint.sum(axis=1)]))


def _best_classes(
    starts: np.ndarray, contexts: np.ndarray, counts: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Return the non-reserved class with the highest gain for each word's run of context counts."""
    offsets, best = np.append(starts, len(counts)), []
    for batch_start in range(0, len(starts), BATCH_WORDS):
        bounds = offsets[batch_start : batch_start + BATCH_WORDS + 1]
        batch = slice(bounds[0], bounds[-1])
        matrix = np.zeros((len(bounds) - 1, len(gains)))
        matrix[np.repeat(np.arange(len(matrix)), np.diff(bounds)), contexts[batch]] = (
            counts[batch]
        )
        best.append((matrix @ gains[:, FIRST_OPEN_CLASS:]).round(6).argmax(axis=1))
    return FIRST_OPEN_CLASS + np.concatenate(best)
