"""Model tests on synthetic examples with sparse, high-dimensional features."""

import pickle

import numpy as np
import pytest

from staylift.models import binning, learners
from staylift.models.learners import (
    BoostedTrees,
    Boosting,
    predict,
    with_feature_vector,
)
from staylift.runtime import materialize
from staylift.sources.local import create_local_dataframe

SPARSE_SCHEMA = (
    "size INT, absent ARRAY<DOUBLE>, positions ARRAY<INT>, values ARRAY<DOUBLE>"
)
N_EXAMPLES, WIDTH = 4000, 90


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = np.random.default_rng(0), []
    for _ in range(N_EXAMPLES):
        is_imputed = rng.random() < 0.3
        indices = [] if is_imputed else [int(rng.integers(WIDTH))]
        sparse_features = (
            WIDTH,
            [0.0, *[999.0 * is_imputed] * 2],
            indices,
            [rng.random() for _ in indices],
        )
        rows.append(
            (sparse_features, rng.normal() + is_imputed + sum(indices) / 20, 1.0, False)
        )
    schema = (
        f"wide STRUCT<{SPARSE_SCHEMA}>, label DOUBLE, weight DOUBLE, kept_back BOOLEAN"
    )
    return materialize(
        with_feature_vector(
            create_local_dataframe(spark, rows, schema), ["wide"]
        ).repartition(2)
    )


def test_sparse_binned_trees_match_spark_ml(examples, monkeypatch):
    learner = BoostedTrees(
        Boosting(max_depth=3, rounds=2, holdout=0.0), regression=True
    )
    scored_df = predict(learner.fit(examples), examples, "expected")
    monkeypatch.setattr(learners, "MIN_BLOCK_EXAMPLES", 0)
    scored_df = predict(learner.fit(examples), scored_df, "found")
    assert scored_df.selectExpr("max(abs(found - expected))").first()[0] < 1e-10


def test_binned_blocks_use_well_under_one_byte_per_absent_feature(examples):
    thresholds = dict.fromkeys(range(WIDTH), np.array([0.0, 0.5, 1.0]))
    blocks = binning.build_binned_blocks(examples, thresholds).collect()
    assert sum(len(labels) for _, _, labels, _ in blocks) == N_EXAMPLES
    assert len(pickle.dumps(blocks)) < N_EXAMPLES * WIDTH / 5


def test_malformed_sparse_features_are_densified_without_array_position(spark):
    rows = [
        (4, [9.0], [1, 1, 7, -1, None, 2], [1.0, 2.0, 3.0, 4.0, 5.0, None]),
        (4, [7.0, 8.0], [3, 0], [6.0]),
    ]
    df = (
        create_local_dataframe(spark, rows, SPARSE_SCHEMA)
        .repartition(1)
        .selectExpr("struct(*) AS wide")
    )
    vectors_df = with_feature_vector(df, ["wide"])
    actual = sorted(row.features.toArray().tolist() for row in vectors_df.collect())
    assert actual == [[7, 8, 7, 6], [9, 1, 9, 9]]
    assert "array_position" not in vectors_df._jdf.queryExecution().toString()
