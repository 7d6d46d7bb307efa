"""Shuffle large numbers of small records by hash key, packing many records into each Spark row.

A corpus yields a bigram or signature for every few bytes of text. With one row per record, the row
overhead would be several times the payload. Instead, each task sorts its records by key and emits
one row per bucket (a range of keys).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylift.llm.arrays import run_starts
from staylift.llm.words import Chunk, iter_chunks, map_texts
from staylift.runtime import get_shuffle_partitions

# Using several buckets per task reduces hash partitioning skew and keeps each bucket small.
BUCKETS_PER_TASK = 8

# Number of partial counts a task buffers before aggregating and flushing them.
MAX_PARTIAL_COUNTS = 1 << 20

KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])


def shuffle_records(
    docs: DataFrame,
    map_fn: Callable[[Iterator[Chunk]], Iterator[np.ndarray]],
    dtype: np.dtype,
    reduce_fn: Callable[[Iterator[np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Map texts to records, shuffle them into buckets and apply ``reduce_fn`` to each bucket.

    ``map_fn`` must yield ``dtype`` arrays, each sorted by a uniformly hashed 64-bit ``key``.
    """
    n_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)

    def map_and_pack(texts: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for records in filter(len, map_fn(texts)):
            buckets = ((records["key"] >> 32) * n_buckets >> 32).astype(np.int32)
            starts = run_starts(buckets)
            bundles = [part.tobytes() for part in np.split(records, starts[1:])]
            yield pa.record_batch({"bucket": buckets[starts], "records": bundles})

    def unpack_and_reduce(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bundles = iter_chunks(batch["records"] for batch in batches)
        yield reduce_fn(np.frombuffer(b"".join(chunk), dtype) for chunk in bundles)

    bundled = map_texts(docs, map_and_pack, "bucket INT, records BINARY")
    return bundled.groupBy("bucket").applyInArrow(unpack_and_reduce, schema)


def count_keys(
    docs: DataFrame,
    key_fn: Callable[[Chunk], np.ndarray],
    finalize_fn: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Count hash keys across all texts; ``finalize_fn`` gets each bucket's sorted keys and totals.

    Counts are combined map-side and again during the reduce, so hot keys need no extra memory.
    """

    def map_counts(texts: Iterator[Chunk]) -> Iterator[np.ndarray]:
        chunk_counts = (np.unique(key_fn(chunk), return_counts=True) for chunk in texts)
        for parts in _buffer_partial_counts(
            np.rec.fromarrays(part, KEY_COUNT_DTYPE) for part in chunk_counts
        ):
            yield _sum_by_key(parts)

    def reduce_counts(partial_counts: Iterator[np.ndarray]) -> pa.RecordBatch:
        totals = np.empty(0, KEY_COUNT_DTYPE)
        for parts in _buffer_partial_counts(partial_counts):
            totals = _sum_by_key([totals, *parts])
        return finalize_fn(totals["key"].copy(), totals["count"].copy())

    return shuffle_records(docs, map_counts, KEY_COUNT_DTYPE, reduce_counts, schema)


def _buffer_partial_counts(parts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part)
        if size >= MAX_PARTIAL_COUNTS:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _sum_by_key(parts: list[np.ndarray]) -> np.ndarray:
    keys, counts = (
        np.concatenate([part[field] for part in parts])
        for field in KEY_COUNT_DTYPE.names
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return np.rec.fromarrays(
        [keys[starts], np.add.reduceat(counts[order], starts)], KEY_COUNT_DTYPE
    )
