"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of variable size and cost (Crainic et al., 2011). Each chunk goes
into the open sequence where it fits most tightly. If none has room, a new sequence is opened at the
length with the lowest cost per token that fits the chunk. Finally, each sequence is downsized to
the cheapest length that fits its contents. Only documents over the maximum length are split.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from staylift.llm.tables import document_key
from staylift.llm.tokens import Tokenizer
from staylift.operators.ordering import with_position
from staylift.operators.relational import aggregate
from staylift.sources.scratch import scratch_tables

# Training cost by sequence length: fixed overhead + per-token cost + quadratic attention cost.
SEQUENCE_COSTS = {n: 64 + n + n * n / 65536 for n in (512, 1024, 2048, 4096, 8192)}

PLACEMENT_COLUMNS = ["sequence_id", "capacity", "offset"]


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    group_size: int = 8192,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) by token count, returning one layout row per chunk.

    A chunk is ``length`` tokens beginning at ``start`` in the document given by ``doc_id`` and
    ``key``. It is placed at ``offset`` in sequence ``sequence_id``, which holds ``capacity`` tokens.
    ``costs`` maps each allowed length to its cost. Chunks are assigned in hash order to groups of
    ``group_size``, which are packed independently. The layout does not depend on partitioning.

    Every row is packed, including duplicates and rows with null ids. A null or negative length
    counts as 0 and produces one empty chunk. Chunks of equal length are placed in hash order. Other
    columns are ignored.
    """
    if not costs or min(costs) < 1 or group_size < 1:
        raise ValueError("Need at least one permitted length, and positive sizes")
    costs, max_length = dict(costs), max(costs)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("position", "ascending")])
        bin_ids, capacities, offsets = pack_best_fit(group["length"].to_pylist(), costs)
        sequence_ids = group["group"].to_numpy() * group_size + bin_ids
        return pa.table(
            [*group.columns, sequence_ids, capacities, offsets],
            group.column_names + PLACEMENT_COLUMNS,
        )

    with scratch_tables(docs.sparkSession) as materialize:
        token_counts = materialize(
            docs.select(document_key(), n_tokens.cast("bigint").alias("n"))
        )
        chunks = token_counts.selectExpr(
            "*", f"explode(sequence(0L, greatest(n - 1, 0), {max_length}L)) AS start"
        ).selectExpr(
            "key", "start", f"least(greatest(n, 0) - start, {max_length}) AS length"
        )
        indexed_chunks = with_position(
            chunks, [xxhash64("key", "start"), "key", "start", "length"]
        )
    indexed_chunks = indexed_chunks.selectExpr(
        "* EXCEPT (list_size)", f"(position - 1) div {group_size} AS group"
    )
    schema = indexed_chunks.withColumns(
        dict.fromkeys(PLACEMENT_COLUMNS, lit(0).cast("bigint"))
    ).schema
    layout = indexed_chunks.groupBy("group").applyInArrow(
        pack_group, schema.toNullable()
    )
    return layout.select("key.doc_id", "key", "start", "length", *PLACEMENT_COLUMNS)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack chunks in the given order, returning each one's bin id, bin capacity and offset."""
    by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, -size))
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    open_bins = []
    loads = []
    bin_ids = []
    offsets = []
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(size for size in by_unit_cost if size >= length)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        insort(open_bins, (free_space - length, bin_id))
    capacities = [next(size for size in by_cost if size >= load) for load in loads]
    return np.int64(bin_ids), np.int64(capacities)[np.int64(bin_ids)], np.int64(offsets)


def fill_sequences(
    docs: DataFrame, layout: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return each sequence's ``tokens``, padded with end tokens, and its chunk ``lengths``.

    ``layout`` must come from ``pack_documents`` using this tokenizer's token counts.
    """
    texts = docs.select(document_key(), "text").dropDuplicates(["key"])
    spans = aggregate(layout, ["key"], "collect_set(struct(start, length)) AS cuts")
    chunks = (
        texts.join(spans, "key")
        .select("key", "cuts", tokenizer.encode().alias("ids"))
        .selectExpr(
            "key",
            "inline(transform(cuts, c -> struct(c.start, slice(ids, c.start + 1, c.length))))"
            " AS (start, ids)",
        )
    )
    sequences = aggregate(
        layout.join(chunks, ["key", "start"]),
        ["sequence_id", "capacity"],
        "sort_array(collect_list(struct(offset, length, ids))) AS pieces",
        f"array_repeat({tokenizer.end_token}, int(capacity - sum(length))) AS padding",
    )
    return sequences.selectExpr(
        "sequence_id",
        "capacity",
        "concat(flatten(pieces.ids), padding) AS tokens",
        "pieces.length AS lengths",
    )
