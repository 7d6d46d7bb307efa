"""A gap-weighted subsequence kernel (Lodhi et al., 2002) between sentences and landmark words.

Two words are similar if they share three-character subsequences, which need not be contiguous: a
gap only lowers the weight. The kernel of two sentences is the sum of the kernels of their distinct
words, so a model's margin is a sum over words and each word is evaluated only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from staylift.llm.arrays import lengths_to_offsets, mix64, concat_ranges, run_starts
from staylift.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    Chunk,
    Words,
    hash_spans,
    slice_spans,
)

NON_ALPHANUMERIC = re.compile(r"[\W_]+")
SENTENCE_ENDS = list(b".!?\r\n")

# Text without punctuation is split into sentences of this many words.
SENTENCE_WORDS = 40

# Batch size for comparing words with landmarks. A word's index must fit in the bit layout below.
BATCH_WORDS = 1 << 10
WORD_SHIFT, GAP_BITS = 50, 4


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel that multiplies a weight by ``decay`` per skipped character, up to ``max_gap``.

    It is normalized to 1 for identical words and raised to ``degree`` to suppress random overlap.
    """

    decay: float = 0.8
    max_gap: int = 2
    degree: int = 3

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as arrays of word indices, subsequence hashes and weights."""
        delimited = "".join(f"^{word}$" for word in words)
        codepoints = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        char_to_word = np.repeat(
            np.arange(len(words), dtype=np.uint64), [len(w) + 2 for w in words]
        )
        packed_keys = []
        for middle, last in combinations(range(1, self.max_gap + 3), 2):
            positions = np.flatnonzero(char_to_word[:-last] == char_to_word[last:])
            trigram_hashes = mix64(
                codepoints[positions] << 42
                | codepoints[positions + middle] << 21
                | codepoints[positions + last]
            )
            hash_bits = trigram_hashes >> (64 - WORD_SHIFT + GAP_BITS) << GAP_BITS
            packed_keys.append(
                char_to_word[positions] << WORD_SHIFT | hash_bits | (last - 2)
            )
        # A single sort groups all occurrences of a subsequence within a word.
        packed_keys = np.sort(np.concatenate(packed_keys))
        starts = run_starts(packed_keys >> GAP_BITS)
        gap_weights = self.decay ** np.arange(self.max_gap + 1)
        weights = np.add.reduceat(
            gap_weights[packed_keys.view(np.int64) & (1 << GAP_BITS) - 1], starts
        )
        packed_keys = packed_keys[starts]
        word_indices = (packed_keys >> WORD_SHIFT).view(np.int64)
        weights /= np.sqrt(np.bincount(word_indices, weights * weights))[word_indices]
        return word_indices, (packed_keys & (1 << WORD_SHIFT) - 1) >> GAP_BITS, weights


class Landmarks:
    """Reference words for kernel comparisons, with an inverted index on their subsequences."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        if len(words) > 1 << 64 - WORD_SHIFT or kernel.max_gap >= 1 << GAP_BITS:
            raise ValueError(
                f"Too many landmarks ({len(words)}) or too wide a gap: {kernel}"
            )
        self.words, self.kernel = list(words), kernel
        word_indices, subsequences, weights = kernel.features(words)
        order = np.argsort(subsequences, kind="stable")
        unique_subsequences, self._sizes = np.unique(subsequences, return_counts=True)
        self._index, self._starts = pd.Index(unique_subsequences), lengths_to_offsets(
            self._sizes
        )
        self._numbers = word_indices[order]
        self._weights = weights[order]

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of rows."""
        n_landmarks = len(self.words)
        for offset in range(0, max(len(words), 1), BATCH_WORDS):
            batch = words[offset : offset + BATCH_WORDS]
            word_indices, subsequences, weights = self.kernel.features(batch)
            index_positions = self._index.get_indexer(subsequences)
            matches = np.flatnonzero(index_positions >= 0)
            sizes = self._sizes[index_positions[matches]]
            postings = concat_ranges(self._starts[index_positions[matches]], sizes)
            flat_indices = (
                np.repeat(word_indices[matches] * n_landmarks, sizes)
                + self._numbers[postings]
            )
            products = np.repeat(weights[matches], sizes) * self._weights[postings]
            cosines = np.bincount(flat_indices, products, len(batch) * n_landmarks)
            kernel_values = cosines.astype(float)
            for _ in range(self.kernel.degree - 1):
                kernel_values *= cosines
            yield kernel_values.reshape(len(batch), n_landmarks)


class Sentences:
    """The sentences in a chunk of texts, each represented as a set of words.

    Fragments separated only by punctuation ("idi-ot") and runs of single letters ("i d i o t") are
    also merged and added as one word.
    """

    def __init__(self, texts: Chunk):
        words = Words(texts, ALPHANUMERIC)
        data = np.frombuffer(words.data, np.uint8)
        byte_after = data[words.ends[:-1]]
        byte_before = data[words.starts[1:] - 1]
        is_non_space = np.frombuffer(NON_SPACE, bool)
        is_single_char = words.ends - words.starts == 1
        is_spelled_out = (
            is_single_char[:-1]
            & is_single_char[1:]
            & (words.starts[1:] - words.ends[:-1] <= 2)
        )
        is_same_text = words.owners[:-1] == words.owners[1:]
        should_merge = is_same_text & (
            is_non_space[byte_after] & is_non_space[byte_before] | is_spelled_out
        )

        is_sentence_end = (
            np.isin(byte_after, SENTENCE_ENDS) | (byte_before == ord("\n"))
        ) & ~should_merge | ~is_same_text
        sentence_starts = np.flatnonzero(
            np.concatenate([[len(is_single_char) > 0], is_sentence_end])
        )
        lengths = np.diff(sentence_starts, append=len(is_single_char))
        is_sentence_start = (
            concat_ranges(np.zeros_like(sentence_starts), lengths) % SENTENCE_WORDS == 0
        )
        sentence_starts = np.flatnonzero(is_sentence_start)
        sentence_ids = np.cumsum(is_sentence_start) - 1

        run_bounds = np.flatnonzero(np.diff(should_merge, prepend=False, append=False))
        run_first = run_bounds[::2]
        run_last = run_bounds[1::2]
        merged_hashes = hash_spans(
            words.data, words.starts[run_first], words.ends[run_last]
        )
        sentence_ids = np.concatenate([sentence_ids, sentence_ids[run_first]])
        dedup_keys = np.concatenate([words.hashes, merged_hashes]) + sentence_ids.view(
            np.uint64
        )
        is_first_occurrence = ~pd.Index(dedup_keys).duplicated()

        self.data = words.data
        self.word_starts = np.concatenate([words.starts, words.starts[run_first]])[
            is_first_occurrence
        ]
        self.word_ends = np.concatenate([words.ends, words.ends[run_last]])[
            is_first_occurrence
        ]
        self.word_sentences = sentence_ids[is_first_occurrence]
        self.owners = words.owners[sentence_starts]
        self.starts = words.starts[sentence_starts]
        self.ends = words.ends[
            sentence_starts + np.diff(sentence_starts, append=len(is_single_char)) - 1
        ]

    def words(self) -> list[str]:
        return normalize_words(slice_spans(self.data, self.word_starts, self.word_ends))


def normalize_words(spans: list[bytes]) -> list[str]:
    """Decode and lowercase each word, removing non-alphanumeric characters."""
    words = (span.decode(errors="ignore").lower() for span in spans)
    return [
        word if word.isalnum() else NON_ALPHANUMERIC.sub("", word) for word in words
    ]
