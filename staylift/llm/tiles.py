"""Pairwise comparison within groups of any size, in bounded tiles and without emitting pairs.

Each group is split into blocks, and a tile is a pair of blocks. A tile emits one row per linked
member, with its link count and a representative of its connected component within that tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylift.llm.components import label_components

TILE_KEY = ["low_block", "high_block"]
TILE_LINKS_SCHEMA = "member BIGINT, id BIGINT, linked_id BIGINT, n_links BIGINT"


def with_tiles(members: DataFrame, first: str, last: str) -> DataFrame:
    """Explode each member into the tiles pairing its ``block`` with ``first`` through ``last``."""
    tile_expr = (
        "struct(least(block, other) AS low_block, greatest(block, other) AS high_block)"
    )
    return members.filter(f"{first} <= {last}").selectExpr(
        "*", f"inline(transform(sequence({first}, {last}), other -> {tile_expr}))"
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for a diagonal tile."""
    blocks = tile["block"].to_numpy()
    return tuple(
        np.flatnonzero(blocks == tile[key_col][0].as_py()) for key_col in TILE_KEY
    )


def aggregate_tile_links(tile: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Aggregate the adjacency matrix between a tile's two blocks into one row per linked member.

    Each ``member`` represents ``copies`` duplicates, and ``id`` identifies the first of them.
    """
    low, high = split_tile(tile)
    rows, columns = np.nonzero(
        np.triu(adjacency, 1) if np.array_equal(low, high) else adjacency
    )
    left, right = low[rows], high[columns]
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(ids))
    n_links += np.bincount(right, copies[left], len(ids))
    summary = {
        "member": tile["member"],
        "id": ids,
        "linked_id": ids[label_components(len(ids), left, right)],
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(summary).filter(n_links > 0)
