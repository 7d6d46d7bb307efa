import itertools
import random
from collections import Counter

import pytest

from staylift.operators import ordering, ranking
from staylift.sources.local import create_local_dataframe
from tests.made_up import make_scored_members
from tests.support import (
    SCORED_SCHEMA,
    assert_same_rows,
    disable_partition_coalescing,
    get_partition_sizes,
)


def compute_expected_positions(rows: list[tuple]) -> list[tuple]:
    groups = (
        list(group) for _, group in itertools.groupby(sorted(rows), lambda row: row[0])
    )
    return [
        (*row, position, len(group))
        for group in groups
        for position, row in enumerate(group, 1)
    ]


def test_positions_match_python_sort_within_each_group(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaab"), rng.choice([0, rng.randrange(500)])) for _ in range(2000)
    ]
    df = create_local_dataframe(spark, rows, "list STRING, x INT").repartition(7)
    assert_same_rows(
        ordering.with_position(df, ["x"], ["list"]), compute_expected_positions(rows)
    )


def test_duplicate_rows_are_spread_across_partitions_in_order(spark):
    df = spark.range(24_000, numPartitions=24).selectExpr("IF(id % 2 = 0, 7, id) AS x")
    numbered_df = ordering.with_position(df, ["x"])
    assert max(get_partition_sizes(numbered_df)) < 24_000 / 4
    assert [row.position for row in numbered_df.collect()] == list(range(1, 24_001))


def test_hot_key_gets_exact_positions_across_partitions(spark):
    df = spark.range(24_000, numPartitions=24).selectExpr(
        "IF(id % 2 = 0, -1, id % 999) AS key", "id % 5 AS x"
    )
    with disable_partition_coalescing(spark):
        numbered_df = ordering.with_position_per_key(df, "key", ["x"])
        assert max(get_partition_sizes(numbered_df)) < 24_000 / 6
    expected = compute_expected_positions(list(map(tuple, df.collect())))
    assert_same_rows(numbered_df, [row[:3] for row in expected])


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_python_reference(spark, descending):
    rng = random.Random(1)
    values = [0.0, -0.0, 1e300, -1e300, *(0.3 + step * 1e-15 for step in range(200))]
    rows = [
        (rng.choice("ab"), rng.choice(values), rng.randrange(5)) for _ in range(1500)
    ]
    expected = []
    for group in "ab":
        sums = Counter()
        for _, value, amount in filter(lambda row: row[0] == group, rows):
            sums[value] += amount
        sorted_sums = sorted(sums.items(), reverse=descending)
        running_totals = itertools.accumulate(amount for _, amount in sorted_sums)
        expected += [
            (group, *entry, cumulative, sums.total())
            for entry, cumulative in zip(sorted_sums, running_totals)
        ]
    df = create_local_dataframe(spark, rows, "g STRING, value DOUBLE, amount BIGINT")
    with disable_partition_coalescing(spark):
        totals_df = ordering.compute_running_totals(
            df, "value", ["amount"], ["g"], descending
        )
        assert sorted(map(tuple, totals_df.collect())) == sorted(expected)


@pytest.mark.parametrize("n", [0, 40, 500])
def test_top_n_returns_highest_ranked_rows_with_either_strategy(spark, monkeypatch, n):
    rows = make_scored_members(300)
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    expected = [(*row[:2], rank) for rank, row in enumerate(sorted_rows[:n], 1)]
    scored_df = create_local_dataframe(spark, rows, SCORED_SCHEMA)
    assert_same_rows(ranking.top_n(scored_df, n), expected)
    monkeypatch.setattr(ranking, "MAX_MERGED_LIST", -1)
    assert_same_rows(ranking.top_n(scored_df, n), expected)
