"""Exact Jaccard similarity self-join of texts using the pigeonhole principle (see ``segments``).

1. Prefilter the sets by segment signature, keeping those that may match another set.
2. Build an inverted index of their segment subsets and one-deletion neighbourhoods.
3. Allocate each set's probe budget to the segments with the shortest posting lists.
4. Group sets that probe the same posting lists under an anchor, together with all their
   candidates. Posting lists are never expanded into pairs.
5. Verify members against the anchor, which resolves a large cluster of near-duplicates in one
   pass. Verify all remaining pairs that could connect two components in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, lit, struct, when

from staylift.llm.arrays import to_list_array, to_struct_array
from staylift.llm.bloom_probe import build_bloom_probe
from staylift.llm.components import connected_components
from staylift.llm.jaccard_screen import find_candidate_sets
from staylift.llm.segments import SegmentedSet, Similarity, digest, fingerprint
from staylift.llm.tables import join_by_key, document_key, drop_documents
from staylift.llm.tiles import (
    TILE_KEY,
    TILE_LINKS_SCHEMA,
    aggregate_tile_links,
    split_tile,
    with_tiles,
)
from staylift.llm.words import Chunk, apply_text_udf
from staylift.operators.relational import aggregate
from staylift.operators.skew import salted_join
from staylift.sources.scratch import Materializer, scratch_tables, store

SHINGLE_SET_SCHEMA = (
    "STRUCT<size: BIGINT, digest: BINARY, fingerprint: BIGINT, shingles: ARRAY<BIGINT>>"
)
INDEX_ENTRY_SCHEMA = "member BIGINT, n_segments INT, spare INT, segment INT, signature BIGINT, whole BOOLEAN"

# Target number of shingles and approximate maximum number of sets in each block of a tile.
BLOCK_SHINGLES = 1 << 19
BLOCK_SETS = 1024

# Number of incidence matrix columns that a task multiplies at a time.
BATCH_COLUMNS = 2048


def link_similar_texts(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = False
) -> DataFrame:
    """Cluster similar texts, returning ``doc_id``, ``key``, ``n_shingles`` and ``component_id``.

    Each row's ``component_id`` is the smallest id it is connected to. Words are split on ASCII
    whitespace, with A-Z lowercased, and shingles are compared by 64-bit hash. ``count_links`` adds
    ``n_links``, the number of other similar rows, which requires verifying every pair in a group of
    near-duplicates.

    A text shorter than the shingle size forms one shingle, and long texts are never truncated. Rows
    with a null id, null text or no words are never linked. The similarity threshold is inclusive.
    Duplicate rows are preserved and link to each other, and rows that share an id share a
    component. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        candidates = materialize(find_candidate_sets(docs, similarity))
        rows = materialize(
            docs.select(
                document_key(), _compute_shingles(candidates, similarity).alias("found")
            ).selectExpr("key", "bigint(key.doc_id) AS id", "found.*")
        )
        linkable = rows.filter("size > 0 AND id IS NOT NULL")
        sets = materialize(_deduplicate_sets(linkable, candidates))
        members = materialize(
            _build_candidate_groups(materialize(_index(sets, similarity)), materialize)
        )
        members = salted_join(members, sets.drop("digest", "copies"), "member", "inner")
        if count_links:
            members = members.withColumn("anchor_id", lit(None).cast("bigint"))
        else:
            members = _verify_against_anchors(materialize(members), sets, similarity)
        members = materialize(members.drop("shingles"))
        links = materialize(_verify_in_tiles(members, sets, similarity, materialize))

        duplicate_groups = aggregate(
            linkable, ["digest"], "min(id) AS first_id", "count(*) - 1 AS n_links"
        )
        duplicate_groups = materialize(duplicate_groups.filter("n_links > 0"))
        duplicates = salted_join(
            linkable.select("id", "digest"), duplicate_groups, "digest", "inner"
        )
        edges = (
            duplicates.select("id", "first_id")
            .union(members.select("id", "anchor_id"))
            .union(links.select("id", "linked_id"))
        )
        roots = connected_components(edges, materialize).selectExpr(
            "struct(node AS id) AS key", "root"
        )
        result = join_by_key(rows.drop("shingles"), struct("id"), roots, salted=True)
        columns = [
            "key.doc_id",
            "key",
            "size AS n_shingles",
            "coalesce(root, id) AS component_id",
        ]
        if count_links:
            near_duplicate_counts = links.join(sets, "member").select(
                "digest", "n_links"
            )
            link_counts = near_duplicate_counts.union(
                duplicate_groups.select("digest", "n_links")
            )
            result = salted_join(
                result,
                aggregate(link_counts, ["digest"], "sum(n_links) AS n"),
                "digest",
            )
            columns.append("if(id IS NULL, 0, coalesce(n, 0)) AS n_links")
        return store(result.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Unlinked rows are kept. Rows with the same id and text are deduplicated.
    """
    linked = link_similar_texts(docs, similarity)
    duplicate_keys = aggregate(linked, ["key"], "count(*) AS n_rows").filter(
        "n_rows > 1"
    )
    return drop_documents(docs, linked.filter("doc_id != component_id"), duplicate_keys)


def _compute_shingles(candidates: DataFrame, similarity: Similarity) -> Column:
    """Compute each set's size, digest and fingerprint, plus its shingles if it may be a candidate."""
    might_contain = build_bloom_probe(candidates, "fingerprint")

    def shingle_chunks(chunks: Iterator[Chunk]) -> Iterator[pa.Array]:
        for chunk in chunks:
            sets = list(similarity.sets(chunk))
            sizes = np.int64([len(shingle_set) for shingle_set in sets])
            digests = list(map(digest, sets))
            fingerprints = np.int64(list(map(fingerprint, digests)))
            is_candidate = might_contain(fingerprints.view(np.uint64))
            shingles = np.concatenate(sets)[np.repeat(is_candidate, sizes)].view(
                np.int64
            )
            set_indices = np.repeat(np.arange(len(sets)), sizes * is_candidate)
            shingle_lists = to_list_array(shingles, set_indices, len(sets))
            yield to_struct_array(
                size=sizes,
                digest=digests,
                fingerprint=fingerprints,
                shingles=shingle_lists,
            )

    return apply_text_udf(shingle_chunks, SHINGLE_SET_SCHEMA)


def _deduplicate_sets(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate the candidate sets and assign each a unique ``member`` id.

    Sets that overlap more with others get lower ids, so that central sets become anchors.
    """
    sets = aggregate(
        rows.filter("size(shingles) > 0"),
        ["fingerprint", "digest", "size"],
        "min(id) AS id",
        "count(*) AS copies",
        "first(shingles) AS shingles",
    )
    rank = "127 - least(127 * surplus div size, 127)"
    return sets.join(candidates, "fingerprint").selectExpr(
        f"shiftleft({rank}, 56) + monotonically_increasing_id() AS member",
        "* EXCEPT (fingerprint, surplus)",
    )


def _index(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build index entries for each segment's ``whole`` subset and its one-deletion variants.

    Each segment has two possible probes. ``spare`` is the total number of probes a set can skip.
    """

    def build_entries(member: int, shingles: np.ndarray) -> Iterator[pa.RecordBatch]:
        for n_segments, tolerance in dict(similarity.bands(len(shingles))).items():
            segmented = SegmentedSet(shingles, n_segments)
            n_entries = n_segments + len(shingles)
            yield pa.record_batch(
                {
                    "member": np.full(n_entries, member),
                    "n_segments": np.full(n_entries, n_segments, np.int32),
                    "spare": np.full(
                        n_entries, 2 * n_segments - tolerance - 1, np.int32
                    ),
                    "segment": np.int32(
                        np.append(np.arange(n_segments), segmented.homes)
                    ),
                    "signature": np.append(
                        segmented.signatures, segmented.deletion_signatures()
                    ).view("i8"),
                    "whole": np.arange(n_entries) < n_segments,
                }
            )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for member, shingles in zip(batch["member"].to_pylist(), batch["shingles"]):
                yield from build_entries(
                    member, shingles.values.to_numpy().view(np.uint64)
                )

    return sets.select("member", "shingles").mapInArrow(
        index_batches, INDEX_ENTRY_SCHEMA
    )


def _build_candidate_groups(entries: DataFrame, keep: Materializer) -> DataFrame:
    """Return one row per ``anchor`` and group ``member``, with ``probes`` flagging probing members."""
    list_stats = aggregate(
        entries,
        ["signature"],
        "count_if(whole) AS n_whole",
        "count_if(NOT whole) AS n_cut",
        "min(if(whole, member, NULL)) AS first_whole",
        "min(if(whole, NULL, member)) AS first_cut",
    ).filter("n_whole > 0 AND n_whole + n_cut > 1")
    matched = keep(salted_join(entries, keep(list_stats), "signature", "inner"))
    probes = keep(_with_anchor(_select_cheapest_probes(matched)))
    # A posting list is read once per anchor that probes it, so consolidate on the lowest anchor.
    leaders = keep(aggregate(probes, ["list"], "min(anchor) AS leader"))
    probes = keep(_with_anchor(salted_join(probes, leaders, "list", "inner")))
    probed_lists = probes.select("anchor", "list").distinct()
    postings = matched.selectExpr("xxhash64(signature, whole) AS list", "member")
    candidates = salted_join(postings, keep(probed_lists), "list", "inner")
    members = probes.selectExpr("anchor", "member", "true AS probes").union(
        candidates.selectExpr("anchor", "member", "false")
    )
    return aggregate(members, ["anchor", "member"], "bool_or(probes) AS probes")


def _with_anchor(probes: DataFrame) -> DataFrame:
    return probes.selectExpr(
        "member", "list", "min(leader) OVER (PARTITION BY member) AS anchor"
    )


def _select_cheapest_probes(matched: DataFrame) -> DataFrame:
    """Select the posting lists each set must probe, with each list's lowest member as ``leader``.

    A segment's first probe finds sets with an identical subset. Its second finds those with one
    element more or fewer, and only counts together with the first. The most expensive probes are
    skipped.
    """

    def build_probe_expr(step: int, whole: bool, cost: str) -> str:
        leader = "first_whole" if whole else "first_cut"
        list_fields = f"xxhash64(signature, {whole}) AS list, {leader} AS leader"
        return f"struct({step} AS step, {list_fields}, {cost} AS cost)"

    def build_cost_expr(step: int) -> str:
        return f"sum(if(step = {step}, cost, 0)) OVER (PARTITION BY member, n_segments, segment)"

    subset_probes = f"array({build_probe_expr(1, True, 'n_whole - 1')}, {build_probe_expr(2, False, 'n_cut')})"
    deletion_probes = f"array({build_probe_expr(2, True, 'n_whole')})"
    cost_window = (
        "PARTITION BY member, n_segments ORDER BY price DESC, step DESC, segment"
    )
    return (
        matched.repartition("member")
        .selectExpr(
            *["member", "n_segments", "spare", "segment"],
            f"inline(if(whole, {subset_probes}, {deletion_probes}))",
        )
        .selectExpr(
            "*",
            f"greatest({build_cost_expr(1)}, (step - 1) * {build_cost_expr(2)}) AS price",
        )
        .selectExpr("*", f"dense_rank() OVER ({cost_window}) AS place")
        .filter("place > spare AND cost > 0")
        .select("member", "list", "leader")
    )


def _verify_against_anchors(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``anchor_id``: the anchor's document id if the member is similar to it, otherwise null."""
    anchors = sets.selectExpr(
        "member AS anchor", "id AS anchor_id", "shingles AS other"
    )
    overlap, size, anchor_size = (
        F.size(shingles).cast("bigint")
        for shingles in (array_intersect("shingles", "other"), "shingles", "other")
    )
    linked_id = when(similarity.links(overlap, size, anchor_size), col("anchor_id"))
    pairs = salted_join(members, anchors, "anchor", "inner")
    return pairs.select(*members.columns, linked_id.alias("anchor_id"))


def _verify_in_tiles(
    members: DataFrame, sets: DataFrame, similarity: Similarity, keep: Materializer
) -> DataFrame:
    """Find links between each group's probing sets and its members, unless both match the anchor.

    Blocks are numbered by ``kind``: members that match the anchor (0), other probing members (1),
    then the rest (2). Pairs within kind 0 or within kind 2 need no comparison. ``n_links`` is only
    counted for probing members.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        low, high = split_tile(tile)
        sizes = tile["size"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        overlaps = _intersection_sizes(shingles, low, high)
        links = aggregate_tile_links(
            tile, similarity.links(overlaps, sizes[low, None], sizes[high])
        )
        is_probing = np.isin(links["member"], tile.filter(tile["probes"])["member"])
        return links.set_column(
            3, "n_links", [links["n_links"].to_numpy() * is_probing]
        )

    members = members.selectExpr(
        "*", "if(anchor_id IS NOT NULL, 0, if(probes, 1, 2)) AS kind"
    )
    block_fraction = f"least(greatest(size / {BLOCK_SHINGLES}, 1 / {BLOCK_SETS}), 1)"
    block_counts = [
        f"int(ceil(sum(if(kind = {kind}, {block_fraction}, 0)))) AS n{kind}"
        for kind in range(3)
    ]
    layouts = aggregate(members, ["anchor"], *block_counts).filter("n1 + n2 > 0")
    first_block = "array(0, n0, n0 + n1)[kind]"
    n_blocks = "array(n0, n1, n2)[kind]"
    with_blocks = keep(
        salted_join(members, keep(layouts), "anchor", "inner").selectExpr(
            "*", f"{first_block} + int(pmod(xxhash64(member), {n_blocks})) AS block"
        )
    )
    with_shingles = salted_join(
        with_blocks, sets.select("member", "copies", "shingles"), "member", "inner"
    )
    tiles = with_tiles(
        with_shingles, "if(kind = 0, n0, 0)", "n0 + n1 + if(kind = 2, 0, n2) - 1"
    )
    return tiles.groupBy("anchor", *TILE_KEY).applyInArrow(
        verify_tile, TILE_LINKS_SCHEMA
    )


def _intersection_sizes(
    sets: pa.ListArray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets indexed by ``low`` and ``high``.

    Entries that compare a set with itself are not valid.
    """
    _, elements, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[elements]
    set_indices = sets.value_parent_indices().to_numpy()[is_shared]
    batches, columns = np.divmod(
        (np.cumsum(counts > 1) - 1)[elements[is_shared]], BATCH_COLUMNS
    )
    overlaps = np.zeros((len(low), len(high)), np.int64)
    for batch in range(batches.max(initial=-1) + 1):
        in_batch = batches == batch
        incidence = np.zeros((len(sets), columns[in_batch].max() + 1), np.float32)
        incidence[set_indices[in_batch], columns[in_batch]] = 1
        overlaps += (incidence[low] @ incidence[high].T).astype(np.int64)
    return overlaps
