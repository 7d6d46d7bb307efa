"""Near-duplicate vector search with random-projection spill trees (Dasgupta and Sinha, 2013).

Each tree level splits its nodes by a random hyperplane through the origin, and vectors close to the
plane go to both children. The probability of separating two vectors therefore depends only on their
angle, not on the surrounding data. With the defaults it is 1.9% per level at a cosine of 0.98, so
eight trees of depth 25 miss about one such pair in 2,500, and shallower trees miss far fewer.

Each vector is replicated to ten or more leaves, so only a 16-byte sketch is shuffled at that stage.
Leaf members with similar sketches form a candidate group, and full vectors are shuffled only for
those candidates, once per distinct group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id, struct

from staylift.llm.arrays import to_list_array, to_struct_array, mix64
from staylift.llm.cliques import clique_links, find_cliques, unit_vectors
from staylift.llm.components import connected_components, label_components
from staylift.llm.tables import join_by_key, with_struct_fields
from staylift.llm.tiles import (
    TILE_KEY,
    TILE_LINKS_SCHEMA,
    aggregate_tile_links,
    split_tile,
    with_tiles,
)
from staylift.operators.relational import aggregate, union_all
from staylift.operators.skew import salted_join
from staylift.sources.scratch import Materializer, scratch_tables, store

MAX_DEPTH = 48

# Maximum rounds of splitting oversized nodes. A node that is still oversized is a dense cluster,
# which further splits would only fragment; it is resolved exactly, using cliques and tiles.
SPLIT_ROUNDS = 3

# A sketch holds one sign bit for each of this many additional random hyperplanes.
SKETCH_BITS = 128

# Upper bound on the probability that the sketch filter drops a matching pair before verification.
SKETCH_FALSE_NEGATIVE_RATE = 1e-6

GROUP_SCHEMA = "member BIGINT, node BIGINT, size BIGINT"

VALID_VECTOR_CONDITION = """id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class ForestSettings:
    """Configuration of the spill tree forest.

    ``spill`` is the half-width of the overlap, in standard deviations of a projection. Nodes are
    split down to ``leaf_size`` vectors. A tile is a pair of blocks of about ``block_size`` vectors.
    """

    n_trees: int = 8
    spill: float = 0.08
    leaf_size: int = 512
    block_size: int = 1024
    seed: int = 0

    def locate(self, vectors: pa.Array) -> pa.StructArray:
        """Compute each vector's ``sketch`` and its route through each tree (``to``).

        A route is two bitmasks, ``low`` and ``high``, marking the levels that take each branch.
        """
        dims = pc.list_value_length(vectors).to_numpy()
        low_masks, high_masks = np.zeros((2, len(vectors), self.n_trees), np.int64)
        signs = np.zeros((len(vectors), SKETCH_BITS), bool)
        level_bits = 1 << np.arange(MAX_DEPTH)
        n_planes = SKETCH_BITS + self.n_trees * MAX_DEPTH
        for dim in np.unique(dims):
            planes = np.random.default_rng(self.seed).normal(size=(dim, n_planes))
            projections = _to_normalized_matrix(vectors.filter(dims == dim)) @ planes
            signs[dims == dim] = projections[:, :SKETCH_BITS] > 0
            projections = projections[:, SKETCH_BITS:].reshape(
                -1, self.n_trees, MAX_DEPTH
            )
            low_masks[dims == dim] = (projections < self.spill) @ level_bits
            high_masks[dims == dim] = (projections >= -self.spill) @ level_bits

        def group_by_vector(
            values: np.ndarray | pa.Array, list_size: int
        ) -> pa.ListArray:
            return to_list_array(
                values, np.repeat(np.arange(len(vectors)), list_size), len(vectors)
            )

        return to_struct_array(
            sketch=group_by_vector(
                np.packbits(signs).view(np.int64), SKETCH_BITS // 64
            ),
            to=group_by_vector(
                to_struct_array(low=low_masks.ravel(), high=high_masks.ravel()),
                self.n_trees,
            ),
        )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.98,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Link rows that share a label and have a cosine similarity of at least ``min_cosine``.

    Reads ``vec_id``, ``embedding`` and ``label``. Each row gets ``n_links``, the number of other
    rows linked to it; ``component_id``, the smallest id in its connected component; and ``kept``,
    whether that id is its own. Every link is verified in double precision, either by the pair's
    cosine or by both vectors being within a small angle of a common centre.

    A row has no links and is kept if its id, label or vector is null, or if the vector is empty,
    zero or has a null or non-finite element. Vectors of different lengths never link. Identical
    vectors, including duplicate rows, always link and are deduplicated before indexing. Rows that
    share an id share a component. Other columns are ignored.
    """
    vectors_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector", "label"
    )
    digest_sql = "hex(xxhash64(label, vector)) || '-' || hex(xxhash64(size(vector), vector, label))"
    vectors_df = vectors_df.selectExpr(
        "*", f"if({VALID_VECTOR_CONDITION}, {digest_sql}, '') AS digest"
    )

    @arrow_udf(
        "STRUCT<sketch: ARRAY<BIGINT>, to: ARRAY<STRUCT<low: BIGINT, high: BIGINT>>>"
    )
    def project_vectors(vectors: pa.Array) -> pa.Array:
        return forest.locate(vectors)

    with scratch_tables(vectors_df.sparkSession) as materialize:
        points_df = aggregate(
            vectors_df.filter("digest != ''"),
            ["digest", "label"],
            "min(id) AS id",
            "count(*) AS copies",
            "first(vector) AS vector",
        ).withColumn("member", monotonically_increasing_id())
        points_df = materialize(
            with_struct_fields(points_df, project_vectors("vector"))
        )
        with scratch_tables(vectors_df.sparkSession) as materialize_temp:
            groups_df = materialize(
                _build_candidate_groups(
                    points_df,
                    forest,
                    max_hamming_distance(min_cosine),
                    materialize_temp,
                )
            )
        cliques_df = find_cliques(
            points_df,
            groups_df.filter(f"size > {forest.leaf_size}"),
            min_cosine,
            materialize,
        )
        blocks_df = materialize(
            _assign_blocks(groups_df, cliques_df, forest.block_size, materialize)
        )
        links_df = materialize(
            _compare_blocks(points_df, blocks_df, min_cosine).union(
                clique_links(cliques_df)
            )
        )
        degrees_df = aggregate(links_df, ["member"], "sum(n_links) AS n_links")
        link_counts_df = points_df.join(degrees_df, "member", "left").selectExpr(
            "digest", "id AS first_id", "coalesce(n_links, 0) + copies - 1 AS n_links"
        )
        linked_df = materialize(
            salted_join(
                vectors_df.select("id", "digest"), materialize(link_counts_df), "digest"
            )
        )
        edges_df = links_df.select("id", "linked_id").union(
            linked_df.select("id", "first_id")
        )
        roots_df = connected_components(edges_df, materialize).selectExpr(
            "struct(node AS id) AS key", "root"
        )
        return store(
            join_by_key(linked_df, struct("id"), roots_df, salted=True).selectExpr(
                "id AS vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(root, id) AS component_id",
                "root IS NULL AS kept",
            )
        )


def max_hamming_distance(min_cosine: float) -> int:
    """Return the sketch Hamming distance threshold that meets ``SKETCH_FALSE_NEGATIVE_RATE``.

    Each plane separates two vectors with probability angle / pi, so the distance is binomial.
    """
    p = math.acos(min(max(min_cosine, -1), 1)) / math.pi
    n = SKETCH_BITS
    pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
    return int(np.searchsorted(np.cumsum(pmf), 1 - SKETCH_FALSE_NEGATIVE_RATE))


def _build_candidate_groups(
    points_df: DataFrame, forest: ForestSettings, max_distance: int, keep: Materializer
) -> DataFrame:
    """Return one row per ``member`` of each candidate group (``node``), with the group's ``size``.

    Each round filters the leaves by sketch distance, and splits each oversized node by as many
    levels as its size requires.
    """
    nodes_df = points_df.selectExpr("*", "posexplode(to) AS (tree, goes)").selectExpr(
        "member",
        "sketch",
        "goes",
        "xxhash64(label, size(vector), tree) AS node",
        "0 AS depth",
    )
    levels_sql = f"int(ceil(log2(2 * size / {forest.leaf_size})))"
    branches_sql = "filter(array(0, 1), side -> getbit(if(side = 0, goes.low, goes.high), level) = 1)"
    children_sql = f"flatten(transform({branches_sql}, side -> transform(above, n -> xxhash64(n, side))))"
    descendants_sql = f"aggregate(sequence(depth, deeper - 1), array(node), (above, level) -> {children_sql})"
    group_dfs = []
    for rounds_left in reversed(range(SPLIT_ROUNDS + 1)):
        can_split_sql = f"{rounds_left} > 0 AND max(depth) < {MAX_DEPTH} AS splits"
        sizes_df = aggregate(nodes_df, ["node"], "count(*) AS size", can_split_sql)
        oversized_df = keep(sizes_df.filter(f"size > {forest.leaf_size}"))
        leaves_df, nodes_df = (
            salted_join(nodes_df, oversized_df, "node", how)
            for how in ("left_anti", "inner")
        )
        dense_df = nodes_df.filter("NOT splits").select("member", "node", "size")
        group_dfs.append(
            keep(_split_leaves_by_sketch(leaves_df, max_distance).union(dense_df))
        )
        if oversized_df.filter("splits").isEmpty():
            break
        nodes_df = keep(
            nodes_df.filter("splits")
            .selectExpr("*", f"least(depth + {levels_sql}, {MAX_DEPTH}) AS deeper")
            .selectExpr(
                "member",
                "sketch",
                "goes",
                f"explode({descendants_sql}) AS node",
                "deeper AS depth",
            )
        )
    return union_all(group_dfs).distinct()


def _split_leaves_by_sketch(leaves_df: DataFrame, max_distance: int) -> DataFrame:
    """Split each leaf into connected components of similar sketches, dropping singletons.

    A group's ``node`` is a hash of its members, so it is the same in every tree that finds it.
    """

    def split_leaf(leaf: pa.Table) -> pa.Table:
        members = leaf["member"].to_numpy()
        sketches = (
            pc.list_flatten(leaf["sketch"])
            .to_numpy()
            .view(np.uint64)
            .reshape(len(leaf), -1)
        )
        distances = sum(
            np.bitwise_count(word[:, None] ^ word) for word in sketches.T.copy()
        )
        candidate_pairs = np.divmod(
            np.flatnonzero(distances <= max_distance), len(leaf)
        )
        roots = label_components(len(leaf), *candidate_pairs)
        group_hashes = np.zeros(len(leaf), np.int64)
        np.add.at(group_hashes, roots, mix64(members).view(np.int64))
        sizes = np.bincount(roots)[roots]
        return pa.table(
            {"member": members, "node": group_hashes[roots], "size": sizes}
        ).filter(sizes > 1)

    return (
        leaves_df.select("node", "member", "sketch")
        .groupBy("node")
        .applyInArrow(split_leaf, GROUP_SCHEMA)
    )


def _assign_blocks(
    groups_df: DataFrame, cliques_df: DataFrame, block_size: int, keep: Materializer
) -> DataFrame:
    """Hash each group member to a ``block``, to be compared with blocks ``first`` to ``last``.

    The group's largest clique fills the lowest-numbered blocks, which need no comparison with each
    other. A member outside all cliques is treated as a singleton ``clique``.
    """
    members_df = groups_df.join(cliques_df.select("member", "clique"), "member", "left")
    clique_sizes_df = aggregate(
        members_df.filter("clique IS NOT NULL"), ["node", "clique"], "count(*) AS n"
    )
    largest_cliques_df = keep(
        aggregate(clique_sizes_df, ["node"], "max(struct(n, clique)) AS core")
    )
    block_counts_df = salted_join(members_df, largest_cliques_df, "node").selectExpr(
        *[
            "member",
            "node",
            "coalesce(clique, member) AS clique",
            "clique = core.clique AS inside",
        ],
        f"int(ceil(coalesce(core.n, 0) / {block_size})) AS n_core",
        f"int(ceil((size - coalesce(core.n, 0)) / {block_size})) AS n_rest",
    )
    block_offset_sql = "int(pmod(xxhash64(member), if(inside, n_core, n_rest)))"
    return block_counts_df.filter("n_rest > 0").selectExpr(
        *[
            "member",
            "clique",
            "node",
            f"if(inside, 0, n_core) + {block_offset_sql} AS block",
        ],
        *["if(inside, n_core, 0) AS first", "n_core + n_rest - 1 AS last"],
    )


def _compare_blocks(
    points_df: DataFrame, blocks: DataFrame, min_cosine: float
) -> DataFrame:
    """Find the links between different cliques within each group.

    A pair that shares several groups is counted only in the one with the lowest ``node``.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = split_tile(tile)
        normalized = _to_normalized_matrix(tile["vector"].combine_chunks())
        cliques = tile["clique"].to_numpy()
        is_linked = (normalized[left] @ normalized[right].T >= min_cosine) & (
            cliques[left, None] != cliques[right]
        )
        rows = np.flatnonzero(is_linked.any(axis=1))
        columns = np.flatnonzero(is_linked.any(axis=0))
        earlier_groups = tile["earlier"].combine_chunks()
        already_compared = _overlap_matrix(
            earlier_groups.take(left[rows]), earlier_groups.take(right[columns])
        )
        is_linked[np.ix_(rows, columns)] &= ~already_compared
        return aggregate_tile_links(tile, is_linked)

    assignments_sql = "collect_list(struct(node, block, first, last)) AS homes"
    members_df = (
        points_df.join(
            aggregate(blocks, ["member"], "min(clique) AS clique", assignments_sql),
            "member",
        )
        .selectExpr(
            "member",
            "id",
            "copies",
            "label",
            "vector",
            "clique",
            "homes",
            "inline(homes)",
        )
        .selectExpr(
            "* EXCEPT (homes)", "filter(homes.node, other -> other < node) AS earlier"
        )
    )
    tiles = with_tiles(members_df, "first", "last").groupBy("label", "node", *TILE_KEY)
    return tiles.applyInArrow(verify_tile, TILE_LINKS_SCHEMA)


def _overlap_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of ``left`` and ``right`` lists that intersect."""
    common_values = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )

    def to_indicator_matrix(lists: pa.ListArray) -> np.ndarray:
        values = lists.flatten().to_numpy()
        parent_indices = lists.value_parent_indices().to_numpy()
        is_common = np.isin(values, common_values)
        matrix = np.zeros((len(lists), len(common_values)), np.float32)
        matrix[
            parent_indices[is_common], np.searchsorted(common_values, values[is_common])
        ] = 1
        return matrix

    return to_indicator_matrix(left) @ to_indicator_matrix(right).T > 0


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    return unit_vectors(vectors).flatten().to_numpy().reshape(len(vectors), -1)
