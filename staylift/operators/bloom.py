"""A blocked Bloom filter, built and probed using only SQL functions.

A key sets one bit in each of the four 64-bit lanes of a single block, so a probe reads one row.
Only non-empty blocks are stored, so the filter stays small for small key sets. It never exceeds
``BLOCKS`` rows (32 MiB of bits), so it can always be broadcast. The false positive rate is about
0.4% at 16 million entries and increases beyond that; there are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

BLOCKS = 1 << 20
LANES = 4
BITS_PER_LANE = 6
BLOCK_SHIFT = LANES * BITS_PER_LANE


def bloom_filter(rows: DataFrame, hashed: str, blocks: int = BLOCKS) -> DataFrame:
    """Build a Bloom filter (``block``, ``lanes``) from a uniform 64-bit hash expression."""
    lanes = ", ".join(f"bit_or({_bit_mask(hashed, lane)})" for lane in range(LANES))
    block = expr(_block_index(hashed, blocks)).alias("block")
    return rows.groupBy(block).agg(expr(f"array({lanes})").alias("lanes"))


def possible_hits(
    rows: DataFrame, hashed: str, bloom: DataFrame, blocks: int = BLOCKS
) -> DataFrame:
    """Return the rows whose key may be in the filter, without a shuffle."""
    return rows.join(broadcast(bloom), _probe(hashed, blocks), "left_semi")


def certain_misses(
    rows: DataFrame, hashed: str, bloom: DataFrame, blocks: int = BLOCKS
) -> DataFrame:
    """Return the rows whose key is definitely not in the filter, without a shuffle."""
    return rows.join(broadcast(bloom), _probe(hashed, blocks), "left_anti")


def _probe(hashed: str, blocks: int) -> Column:
    all_set = " AND ".join(
        f"(lanes[{lane}] & {_bit_mask(hashed, lane)}) != 0" for lane in range(LANES)
    )
    return expr(f"block = {_block_index(hashed, blocks)} AND {all_set}")


def _block_index(hashed: str, blocks: int) -> str:
    return f"shiftrightunsigned({hashed}, {BLOCK_SHIFT}) % {blocks}"


def _bit_mask(hashed: str, lane: int) -> str:
    return (
        f"shiftleft(1L, int(shiftrightunsigned({hashed}, {BITS_PER_LANE * lane}) & 63))"
    )
