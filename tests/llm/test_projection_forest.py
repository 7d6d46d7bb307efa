import math

import numpy as np
import pyarrow as pa
import pytest

from staylift.llm import projection_forest, queries
from staylift.llm.projection_forest import (
    ForestSettings,
    find_near_duplicate_vectors,
    max_hamming_distance,
)
from staylift.llm.tables import read_table
from staylift.sources.local import create_local_dataframe
from tests.llm.corpus import find_connected_components, with_colliding_columns
from tests.support import assert_same_rows, disable_partition_coalescing


def embeddings(spark, rows):
    df = create_local_dataframe(
        spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )
    return with_colliding_columns(df, "vector", "n_links", "kept")


def rotate_vector(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_cosine_clusters(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_connected_components(ids, ids[np.argwhere(adjacency)])
    return [
        (vec_id, n - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    ]


def test_clusters_chains_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(300, 32)))
    vectors += [rotate_vector(vectors[0], 0.99, rng) for _ in range(200)] + [
        vectors[1]
    ] * 100
    for _ in range(30):
        vectors.append(rotate_vector(vectors[-1], 0.985, rng))
    vectors += [
        rotate_vector(vectors[n], cosine, rng)
        for n in range(2, 40)
        for cosine in (0.9799, 0.9801)
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, list(vector), int(vec_id % 9 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    settings = ForestSettings(leaf_size=64, block_size=50)
    with disable_partition_coalescing(spark):
        result_df = find_near_duplicate_vectors(
            embeddings(spark, rows), forest=settings
        )
    assert_same_rows(result_df, brute_force_cosine_clusters(rows))


def test_deep_trees_have_high_recall_at_threshold(spark):
    rng = np.random.default_rng(1)
    # Use a nonzero mean to mimic the anisotropy of learned embeddings.
    base_vectors = rng.normal(0.7, size=(1000, 64))
    vectors = [
        *base_vectors,
        *(rotate_vector(vector, 0.9801, rng) for vector in base_vectors),
    ]
    rows = [(vec_id, list(vector), 0) for vec_id, vector in enumerate(vectors)]
    actual = find_near_duplicate_vectors(
        embeddings(spark, rows), forest=ForestSettings(leaf_size=8)
    ).collect()
    expected = {row[0]: row[1] for row in brute_force_cosine_clusters(rows)}
    assert all(row.n_links <= expected[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.99 * sum(expected.values())


@pytest.mark.parametrize("cosine", [-1, 0.5, 0.9, 0.98, 1])
def test_sketches_at_threshold_are_within_max_hamming_distance(cosine):
    rng = np.random.default_rng(2)
    base_vectors = list(rng.normal(size=(2000, 64)))
    sketches = [
        ForestSettings()
        .locate(pa.array(vectors))
        .field("sketch")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        for vectors in (
            base_vectors,
            [rotate_vector(vector, cosine, rng) for vector in base_vectors],
        )
    ]
    distances = (
        np.bitwise_count(sketches[0] ^ sketches[1])
        .reshape(len(base_vectors), -1)
        .sum(axis=1)
    )
    assert (
        max_hamming_distance(cosine) - 16
        <= distances.max()
        <= max_hamming_distance(cosine)
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Spy on ``with_tiles`` and record the vector ID of every tile assignment."""
    original_with_tiles = projection_forest.with_tiles
    ids = []

    def with_tiles_spy(*args):
        tiles_df = original_with_tiles(*args)
        ids.extend(row.id for row in tiles_df.select("id").collect())
        return tiles_df

    monkeypatch.setattr(projection_forest, "with_tiles", with_tiles_spy)
    return ids


def test_verifies_only_candidate_pairs_exactly_once(spark, tile_rows):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(1500, 64)))
    vectors += [rotate_vector(vector, 0.99, rng) for vector in vectors[:20]]
    rows = [(vec_id, list(vector), 0) for vec_id, vector in enumerate(vectors)]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings(spark, rows)),
        brute_force_cosine_clusters(rows),
    )
    assert sorted(tile_rows) == [*range(20), *range(1500, 1520)]


def test_dense_cluster_skips_tiling_and_boundary_counts_are_exact(spark, tile_rows):
    rng = np.random.default_rng(4)
    center = rng.normal(size=32)
    rows = [
        (vec_id, list(vec_id * rotate_vector(center, 0.9995, rng)), 0)
        for vec_id in range(1, 1501)
    ]
    # A similar cluster under another label spans both the clique boundary and the cosine threshold.
    cosines = [0.9995] * 700 + list(np.linspace(0.97, 0.999, 100))
    rows += [
        (2000 + n, list(rotate_vector(center, cosine, rng)), 1)
        for n, cosine in enumerate(cosines)
    ]
    rows += [(3000 + n, rows[n % 3][1], 0) for n in range(10)]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), forest=ForestSettings(block_size=256)
    )
    assert_same_rows(result_df, brute_force_cosine_clusters(rows))
    assert min(tile_rows) >= 2000


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(None, [1.0, 2.0], 1), (31, [1.0, 2.0], 1), (31, [1.0, 2.0], 1)]
    rows += [(30, [1e-300, 2e-300], 1), (32, [1e300, 2e300], 1)]
    linked = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    result_df = find_near_duplicate_vectors(embeddings(spark, rows))
    assert_same_rows(result_df, [*singletons, (None, 0, None, True), *linked])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_embedding_duplicates_query_matches_brute_force(spark, sample_data):
    embeddings_df = read_table(spark, sample_data, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    assert_same_rows(
        queries.embedding_duplicates(spark, sample_data),
        brute_force_cosine_clusters(embeddings_df.collect()),
    )
