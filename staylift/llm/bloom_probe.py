"""Blocked Bloom filter lookups for keys generated inside Python tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staylift.operators.bloom import (
    BITS_PER_LANE,
    BLOCK_SHIFT,
    BLOCKS,
    LANES,
    bloom_filter,
)


def build_bloom_probe(
    df: DataFrame, hash_column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of ``hash_column`` and return a vectorized probe for tasks."""
    table = bloom_filter(df, hash_column).toArrow()
    bits = pc.list_flatten(table["lanes"]).to_numpy().view(np.uint64).reshape(-1, LANES)
    # Missing blocks get index -1, which selects this all-zero sentinel row.
    bits = np.vstack([bits, np.zeros(LANES, np.uint64)])
    broadcast_filter = df.sparkSession.sparkContext.broadcast(
        (pd.Index(table["block"].to_numpy()), bits)
    )

    def might_contain(keys: np.ndarray) -> np.ndarray:
        blocks, lanes = broadcast_filter.value
        block_indices = blocks.get_indexer(
            ((keys >> BLOCK_SHIFT) % BLOCKS).view(np.int64)
        )
        hit = np.ones(len(keys), np.uint64)
        for lane in range(LANES):
            hit &= lanes[block_indices, lane] >> (keys >> BITS_PER_LANE * lane & 63)
        return hit.astype(bool)

    return might_contain
