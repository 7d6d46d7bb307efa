"""Prefilter for the Jaccard join: find the few sets that may be similar to another set.

A segment whose subset is unique to one set costs nothing to probe and yields no candidates. A set
with more such segments than its tolerance has a zero-cost probe allocation, so it cannot match.
Most sets are pruned here after one shuffle of their signatures, before any index entries or
deletion neighbourhoods are built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylift.llm.arrays import mix64, run_starts
from staylift.llm.bundles import shuffle_records
from staylift.llm.segments import SegmentedSet, Similarity, digest, fingerprint
from staylift.llm.words import Chunk
from staylift.operators.relational import aggregate

# A signature, the fingerprint of its set, and the number of shared signatures that set requires.
SIGNATURE_DTYPE = np.dtype([("key", "<u8"), ("owner", "<i8"), ("needed", "<i4")])

# Sentinel owner that marks a signature as shared with some other set.
OTHERS = 0


def find_candidate_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``fingerprint`` of every set that may be similar to a different set.

    ``surplus`` is its number of shared segments above the required minimum. Identical sets count
    as one.
    """

    def emit_signatures(chunks: Iterator[Chunk]) -> Iterator[np.ndarray]:
        for chunk in chunks:
            yield _salt_shared_signatures(_compute_signatures(chunk, similarity))

    def filter_shared_signatures(batches: Iterator[np.ndarray]) -> pa.RecordBatch:
        records, is_shared, _ = _group_by_signature(np.concatenate(list(batches)))
        records = records[is_shared & (records["owner"] != OTHERS)]
        return pa.record_batch(
            {"fingerprint": records["owner"], "needed": records["needed"]}
        )

    matches = shuffle_records(
        docs,
        emit_signatures,
        SIGNATURE_DTYPE,
        filter_shared_signatures,
        "fingerprint BIGINT, needed INT",
    )
    bands = aggregate(
        matches, ["fingerprint", "needed"], "count(*) - needed AS surplus"
    )
    return aggregate(
        bands.filter("surplus >= 0"), ["fingerprint"], "max(surplus) AS surplus"
    )


def _compute_signatures(texts: Chunk, similarity: Similarity) -> np.ndarray:
    sets = {
        digest(shingles): shingles
        for shingles in similarity.sets(texts)
        if len(shingles)
    }
    groups = [(np.uint64([]), OTHERS, 0)]
    for set_digest, shingles in sets.items():
        for n_segments, tolerance in similarity.bands(len(shingles)):
            keys = SegmentedSet(shingles, n_segments).filled_signatures()
            if len(keys) <= tolerance:
                # Empty segments count as shared, and here they alone make the set a candidate.
                keys = np.frombuffer(set_digest, np.uint64, 1)
                groups.append((keys, OTHERS, 0))
            groups.append(
                (keys, fingerprint(set_digest), max(len(keys) - tolerance, 1))
            )
    keys, owners, required_counts = zip(*groups)
    sizes = [len(group_keys) for group_keys in keys]
    fields = [
        np.concatenate(keys),
        np.repeat(np.int64(owners), sizes),
        np.repeat(required_counts, sizes),
    ]
    return np.rec.fromarrays(fields, SIGNATURE_DTYPE).view(SIGNATURE_DTYPE, np.ndarray)


def _group_by_signature(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort records by signature and flag the signatures that have multiple owners.

    Return the sorted records and, for each record, the flag and its signature's minimum owner.
    """
    records = records.take(np.argsort(records["key"]))
    starts = run_starts(records["key"])
    sizes = np.diff(starts, append=len(records))
    min_owners = np.minimum.reduceat(records["owner"], starts)
    is_shared = min_owners < np.maximum.reduceat(records["owner"], starts)
    return records, np.repeat(is_shared, sizes), np.repeat(min_owners, sizes)


def _salt_shared_signatures(records: np.ndarray) -> np.ndarray:
    """Salt signatures shared within a chunk, leaving one marker record under the original key.

    This limits skew: even a hot signature sends only one record per chunk to its bucket.
    """
    records, is_shared, min_owners = _group_by_signature(records)
    shared_keys = records["key"][is_shared]
    markers = np.zeros(len(starts := run_starts(shared_keys)), SIGNATURE_DTYPE)
    markers["key"], markers["owner"] = shared_keys[starts], OTHERS
    records["key"][is_shared] = mix64(
        shared_keys + min_owners[is_shared].view(np.uint64)
    )
    records = np.concatenate([records, markers])
    return records.take(np.argsort(records["key"], kind="stable"))
