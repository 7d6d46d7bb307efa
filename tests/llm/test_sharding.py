import itertools
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from staylift.llm import queries
from staylift.llm.sharding import assign_shards, hilbert_index, write_shards
from staylift.sources.local import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, disable_partition_coalescing

POINTS_SCHEMA = "doc_id BIGINT, x DOUBLE, y STRING"


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=n_dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid = itertools.product([2.0**n for n in range(16)], "abcdefghijklmnop")
    points_df = create_local_dataframe(
        spark, [(n, *point) for n, point in enumerate(grid)], POINTS_SCHEMA
    )
    write_shards(assign_shards(points_df, ["x", "y"], 16), f"{tmp_path}/shards")
    shards = [
        pd.read_parquet(f"{tmp_path}/shards/shard={shard_id}") for shard_id in range(16)
    ]
    assert all(list(shard.slot) == list(range(16)) for shard in shards)
    assert sum(shard.x.min() <= 32 <= shard.x.max() for shard in shards) == 4
    assert sum(shard.y.min() <= "k" <= shard.y.max() for shard in shards) == 4


def test_skewed_and_null_keys_are_balanced_regardless_of_partitioning(spark):
    rng = random.Random(0)
    xs = [None, float("nan"), float("inf"), -1.5, 0.0, 7.0]
    ys = [None, "", "é", "a'b"]
    rows = [(n, rng.choice(xs), rng.choice(ys)) for n in range(200)] + [
        (None, None, None)
    ]
    rows += [(n, 7.0, "hot") for n in range(200, 402)]
    points_df = with_colliding_columns(
        create_local_dataframe(spark, rows, POINTS_SCHEMA),
        "shard",
        "slot",
        "weight",
        "tie",
    )
    with disable_partition_coalescing(spark):
        assignments = assign_shards(points_df, ["x", "y"], 8).collect()
    assert_colliding_columns_preserved(assignments)
    assert set(np.bincount([row.shard for row in assignments])) == {50, 51}
    repartitioned_df = assign_shards(points_df.repartition(3), ["x", "y"], 8).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(
        repartitioned_df, [(row.doc_id, row.shard, row.slot) for row in assignments]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            create_local_dataframe(spark, [], POINTS_SCHEMA), ["x", "y"], 8, col("x")
        ).collect()
        == []
    )


def test_shards_are_contiguous_and_balanced_by_byte_size(spark, tmp_path):
    rows = [
        (n, generate_text(n, 100 + n % 37 * 40)) for n in range(1500)
    ] + EDGE_CASE_DOCS
    rows_with_metadata = [
        (*row, [None, "en", "fr"][n % 3], None) for n, row in enumerate(rows)
    ]
    docs_df = create_local_dataframe(
        spark,
        rows_with_metadata,
        "doc_id BIGINT, text STRING, lang STRING, source STRING",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    layout_df = queries.shard_layout(spark, str(tmp_path))
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        layout_df.select("doc_id", "size", "text_crc32"),
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs],
    )
    layout_pdf = layout_df.toPandas().sort_values(["shard", "slot"])
    assert layout_pdf.curve_index.is_monotonic_increasing
    assert list(layout_pdf.slot) == list(layout_pdf.groupby("shard").cumcount())
    shard_sizes = layout_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(8))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= layout_pdf["size"].max()
