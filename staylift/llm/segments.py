"""Shingle sets and partition-based signatures for set similarity joins (Deng et al., 2015).

Sets whose Jaccard similarity meets a threshold differ in at most ``tolerance`` elements. Hash the
universe into segments and give each a budget of 0, 1 or 2, summing to ``tolerance + 1``. By the
pigeonhole principle, the two sets differ by less than the budget in at least one segment. In that
segment their subsets are either equal, or equal after deleting one element from one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from staylift.llm.arrays import mix64
from staylift.llm.words import Chunk, Words, hash_ngrams

# Percentage of extra segments above the minimum. They let a set skip its high-frequency subsets.
SPARE_SEGMENTS = 20


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``shingle_words`` words."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(f"Need 0 < percent <= 100 and at least one word: {self}")

    def sets(self, texts: Chunk) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text. A short text is one shingle."""
        words, n = Words(texts), self.shingle_words
        shingles = hash_ngrams(words.hashes, n)
        for offset, n_words in zip(words.borders.tolist(), words.counts.tolist()):
            if n_words >= n:
                sorted_hashes = np.sort(shingles[offset : offset + n_words - n + 1])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
            else:
                yield hash_ngrams(
                    words.hashes[offset : offset + n_words], max(n_words, 1)
                )

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield the segment count and tolerance for each size band that a set is assigned to.

        A band covers the sizes between two powers of two. A pair is compared in the band of its
        smaller set, so a set is also assigned to any lower band that could contain a match.
        """
        min_match_size = -(-size * self.percent // 100)
        for band in range(min_match_size.bit_length(), size.bit_length() + 1):
            band_max_size = (1 << band) - 1
            max_tolerance = self._tolerance(
                band_max_size, 100 * band_max_size // self.percent
            )
            max_match_size = (
                band_max_size if size > band_max_size else 100 * size // self.percent
            )
            n_segments = max_tolerance + 1 + -(-max_tolerance * SPARE_SEGMENTS // 100)
            yield n_segments, self._tolerance(size, max_match_size)

    def links(self, intersection_size, size, other_size):
        """Return whether two sets meet the Jaccard threshold, given their sizes and overlap."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def _tolerance(self, size: int, other_size: int) -> int:
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)


class SegmentedSet:
    """A sorted set of hashes, partitioned into ``n_segments`` equal ranges of the hash space.

    A subset's signature is the sum of its hashes plus a hash of its segment, so the signature with
    one element deleted can be computed by a single subtraction.
    """

    def __init__(self, shingles: np.ndarray, n_segments: int):
        self.shingles = shingles
        self.homes = ((shingles >> 32) * n_segments >> 32).view(np.int64)
        self.signatures = mix64(
            np.arange(n_segments << 32, (n_segments << 32) + n_segments)
        )
        np.add.at(self.signatures, self.homes, shingles)

    def filled_signatures(self) -> np.ndarray:
        return self.signatures[np.flatnonzero(np.bincount(self.homes))]

    def deletion_signatures(self) -> np.ndarray:
        return self.signatures[self.homes] - self.shingles


def digest(shingles: np.ndarray) -> bytes:
    """Return a collision-resistant 128-bit digest of a shingle set."""
    return hashlib.sha256(shingles).digest()[:16]


def fingerprint(set_digest: bytes) -> int:
    return int.from_bytes(set_digest[:8], signed=True)
