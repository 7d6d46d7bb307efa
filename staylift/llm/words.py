"""Words of many texts at once, as byte ranges and 64-bit hashes, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from staylift.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, concat_ranges

# A task works on about this much text at a time. A text is never cut.
CHUNK_BYTES = 1 << 21

CACHE_SLOTS = 1 << 21

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Lets eight bytes be loaded from any position of the text.
PADDING = b" " * 8

Chunk = list[bytes]


def byte_class(pattern: bytes) -> bytes:
    """A translation table that gives 1 for the bytes that match, and 0 for the others."""
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def byte_class_mask(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(members), bool)


class Words:
    """The runs of ``letters`` in a chunk of texts. Only A to Z are ever lower-cased."""

    def __init__(self, texts: Chunk, letters: bytes = NON_SPACE, lower: bool = True):
        joined = b"\n".join([b"", *texts, PADDING])
        self.data = joined.lower() if lower else joined
        inside = byte_class_mask(self.data, letters)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.hashes = hash_spans(self.data, self.starts, self.ends)
        # Text i owns the words from borders[i] up to borders[i + 1].
        self.borders = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.borders)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.counts)).astype(float)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of all bytes of each range of ``data``, which ends with ``PADDING``."""
    octets = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    skipped = 8 * concat_ranges(np.ones_like(further), further)
    span = np.repeat(long, further)
    rest = (
        octets[starts[span] + skipped]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    placed = mix64(rest + skipped.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long] += np.add.reduceat(placed, lengths_to_offsets(further)[:-1])
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


class SpanCache:
    """Remembers a costly number for recently seen byte strings, in a table of fixed size."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable[float]]):
        self._compute = compute
        self._hashes = np.zeros(CACHE_SLOTS, np.uint64)
        self._values = np.zeros(CACHE_SLOTS)

    def values(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = hash_spans(data, starts, ends)
        slots = hashes.view(np.int64) & (CACHE_SLOTS - 1)
        values = self._values[slots]
        missed = np.flatnonzero(self._hashes[slots] != hashes)
        _, first, which = np.unique(
            hashes[missed], return_index=True, return_inverse=True
        )
        new = missed[first]
        values[missed] = np.asarray(
            self._compute(slice_spans(data, starts[new], ends[new]))
        )[which]
        self._hashes[slots[new]], self._values[slots[new]] = hashes[new], values[new]
        return values


def slice_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def iter_chunks(batches: Iterable[pa.Array]) -> Iterator[Chunk]:
    """Whole texts in their order, about ``CHUNK_BYTES`` at a time."""
    for texts in batches:
        chunk = (
            lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
        )
        _, starts, sizes = np.unique(chunk, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            yield texts.slice(start, size).to_pylist()


def text_bytes(column: str | Column = "text") -> Column:
    """A text as bytes. Null counts as empty."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(text.cast("binary"), lit(b""))


def apply_text_udf(
    work: Callable[[Iterator[Chunk]], Iterator[pa.Array]],
    kind: str,
    column: str | Column = "text",
) -> Column:
    """One value of type ``kind`` for each text; ``work`` yields an array for each chunk."""

    def over_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from work(iter_chunks(batches))

    # Otherwise the optimizer may copy the call into a filter, and so run it twice.
    return arrow_udf(over_chunks, kind).asNondeterministic()(text_bytes(column))


def map_texts(
    docs: DataFrame,
    work: Callable[[Iterator[Chunk]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """The rows, any number of them, that ``work`` makes of each task's chunks of ``text``."""
    return docs.select(text_bytes()).mapInArrow(
        lambda batches: work(iter_chunks(batch.column(0) for batch in batches)), schema
    )
