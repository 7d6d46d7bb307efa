"""Check that each estimate is within its error bound of the exact brute-force result."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from staylift.operators import qini_estimates, ranking, sketches
from staylift.plans import (
    campaign,
    campaign_sql,
    dataset_sql,
    diagnostics,
    diagnostics_sql,
    features,
    quality,
)
from staylift.sources.local import create_local_dataframe
from tests.made_up import make_scored_members
from tests.support import (
    SCORED_SCHEMA,
    assert_same_rows,
    exact_qini_curve,
    exact_qini_score,
    run_sql,
)


def load_observed_rows(data_dir: str) -> list[tuple]:
    sql = f"SELECT te, outreach, retained FROM ({campaign_sql.OBSERVED_SCORES_SQL})"
    return run_sql(data_dir, sql).fetchall()


def assert_curve_is_close(estimate_df, rows: list[tuple]) -> None:
    n, qini = np.array(exact_qini_curve(rows), dtype=float).T
    points = sorted(estimate_df.collect())
    assert [point[:2] for point in points] == [
        (p, len(rows) * p // 100) for p in range(101)
    ]
    for point in points:
        tolerance = 0 if point.target_percent in (0, 100) else 0.001 * len(rows)
        assert point.qini == pytest.approx(
            np.interp(point.n, n, qini), abs=tolerance + 1e-9
        )


def assert_score_is_close(estimate_df, rows: list[tuple]) -> None:
    assert estimate_df.first() == (
        len(rows),
        pytest.approx(exact_qini_score(rows), abs=0.002),
    )


def test_approx_qini_curve_and_score(spark, any_data):
    rows = load_observed_rows(any_data)
    assert_curve_is_close(campaign.approx_qini_curve(spark, any_data), rows)
    assert_score_is_close(campaign.approx_qini_score(spark, any_data), rows)


def test_coarse_bands_are_split_to_meet_error_bound(spark, monkeypatch):
    monkeypatch.setattr(qini_estimates, "BANDS", 200)
    rng = random.Random(0)
    # Nearly all top-ranked rows are treated, so each control row among them makes the curve jump.
    rows = [
        (
            1 - rank * 1e-12,
            int(rng.random() < (0.998 if rank < 2000 else 0.4)),
            rng.randrange(2),
        )
        for rank in range(4000)
    ]
    scored_df = create_local_dataframe(
        spark, [(0, *row) for row in rows], SCORED_SCHEMA
    )
    assert_curve_is_close(qini_estimates.estimate_curve(scored_df), rows)
    assert_score_is_close(qini_estimates.estimate_score(scored_df), rows)


def test_confidence_interval_matches_row_level_bootstrap(spark, small_data):
    rows = load_observed_rows(small_data)
    rng = random.Random(0)
    bootstrap_scores = [
        exact_qini_score(rng.choices(rows, k=len(rows))) for _ in range(1000)
    ]
    lower, upper = np.percentile(bootstrap_scores, [2.5, 97.5])
    actual = campaign.qini_confidence_interval(spark, small_data).first()
    assert actual[:2] == (len(rows), pytest.approx(exact_qini_score(rows)))
    assert actual[2:] == pytest.approx((lower, upper), abs=0.1 * (upper - lower))


def test_confidence_interval_is_independent_of_partitioning(spark):
    scored_df = create_local_dataframe(spark, make_scored_members(3000), SCORED_SCHEMA)
    assert_same_rows(
        qini_estimates.bootstrap_confidence_interval(scored_df),
        qini_estimates.bootstrap_confidence_interval(scored_df.repartition(5)),
    )


@pytest.mark.parametrize("rows", [[], [(1, 0.5, 0, 1), (2, 0.1, 0, 0)]])
def test_confidence_interval_is_null_when_score_is_undefined(spark, rows):
    actual = qini_estimates.bootstrap_confidence_interval(
        create_local_dataframe(spark, rows, SCORED_SCHEMA)
    )
    assert_same_rows(actual, [(len(rows), None, None, None)])


def assert_cutoffs_are_close(cutoffs, scores: np.ndarray) -> None:
    cutoffs, tolerance = sorted(cutoffs.collect()), 0.001 * len(scores) + 1
    assert [row.top_percent for row in cutoffs] == [*campaign.TOP_PERCENTS] * bool(
        len(scores)
    )
    assert [row.cutoff for row in cutoffs] == sorted(
        (row.cutoff for row in cutoffs), reverse=True
    )
    for percent, n_target, cutoff, n_selected in cutoffs:
        assert n_target == math.ceil(len(scores) * percent / 100)
        assert cutoff in scores
        assert (scores > cutoff).sum() <= n_target + tolerance
        assert n_selected == (scores >= cutoff).sum() >= n_target - tolerance


def test_score_cutoffs(spark, any_data):
    scores = np.array(
        run_sql(any_data, f"SELECT te {campaign_sql.RANKABLE_SCORES_SQL}").fetchall()
    ).ravel()
    assert_cutoffs_are_close(campaign.approx_score_cutoffs(spark, any_data), scores)


def test_score_cutoffs_across_many_partitions(spark):
    scored_df = spark.range(400_000, numPartitions=16).selectExpr("pow(id, 3) AS te")
    cutoffs = ranking.estimate_score_cutoffs(scored_df, campaign.TOP_PERCENTS)
    assert_cutoffs_are_close(cutoffs, scored_df.toArrow()["te"].to_numpy())


def test_feature_quantiles(spark, any_data):
    sql = f"""{diagnostics_sql.WITH_FEATURE_VALUES}
        SELECT split, feature, list(value) FROM feature_values WHERE is_real GROUP BY ALL"""
    values_by_key = {
        (s, f): np.array(values) for s, f, values in run_sql(any_data, sql).fetchall()
    }
    actual = diagnostics.approx_feature_quantiles(spark, any_data).collect()
    expected = [
        (*key, percent) for key in values_by_key for percent in diagnostics.PERCENTILES
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for split, feature, percent, n_values, estimate in actual:
        values = values_by_key[split, feature]
        rank = len(values) * percent / 100
        tolerance = 0.002 * len(values) + 1
        assert n_values == len(values)
        assert estimate in values
        assert (
            (values < estimate).sum() - tolerance
            <= rank
            <= (values <= estimate).sum() + tolerance
        )


def test_active_members(spark, any_data):
    sql = f"SELECT source, event_time::DATE, member_id FROM ({dataset_sql.events()})"
    ids_by_key = defaultdict(list)
    for source, day, member_id in run_sql(any_data, sql).fetchall():
        ids_by_key[source, day].append(member_id)
        ids_by_key["all", day].append(member_id)
    actual = features.approx_active_members(spark, any_data).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(ids_by_key[key])) for key in ids_by_key],
    )
    for source, day, _, members_1d, members_7d in actual:
        for estimate, window in [
            (members_1d, timedelta(1)),
            (members_7d, timedelta(7)),
        ]:
            keys = [
                key
                for key in ids_by_key
                if key[0] == source and timedelta(0) <= day - key[1] < window
            ]
            active_ids = {member_id for key in keys for member_id in ids_by_key[key]}
            assert estimate == pytest.approx(len(active_ids), rel=0.05, abs=3)


def test_large_active_counts_are_accurate_and_ignore_duplicates(spark):
    events_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS member_id",
        "'claims' AS source",
        "TIMESTAMP_NTZ '2025-07-01' AS event_time",
    )
    baseline_df = sketches.active_members(events_df).drop("n_events")
    duplicated_df = sketches.active_members(
        events_df.union(events_df).repartition(3)
    ).drop("n_events")
    assert baseline_df.first().members_1d == pytest.approx(60_000, rel=0.05)
    assert_same_rows(baseline_df, duplicated_df)


def assert_heavy_keys_are_found(actual: list, keys: list) -> None:
    counts, total_rows = Counter(keys), len(keys)
    reported_keys = {key for key, _, _ in actual}
    assert {
        key for key, count in counts.items() if count >= 0.01 * total_rows
    } <= reported_keys
    for key, n_rows, estimate in actual:
        assert n_rows == total_rows
        assert counts[key] >= 0.005 * total_rows
        assert estimate == pytest.approx(counts[key], abs=0.005 * total_rows)


def test_heavy_hitter_members(spark, any_data):
    actual = quality.approx_heavy_members(spark, any_data).collect()
    for source in dataset_sql.FEATURE_PREFIXES:
        members = run_sql(
            any_data, f"SELECT member_id FROM {source} WHERE member_id IS NOT NULL"
        )
        source_rows = [row[1:] for row in actual if row.source == source]
        assert_heavy_keys_are_found(
            source_rows, [member_id for (member_id,) in members.fetchall()]
        )


def test_finds_heavy_hitters_clustered_or_spread_across_partitions(spark):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        """CASE WHEN id % 100 = 0 THEN -1 WHEN id < 2021 THEN -2 WHEN id % 205 = 1 THEN -3
           ELSE id END AS key"""
    )
    actual = (
        sketches.find_frequent_keys(df, "key", 0.01)
        .select("key", "n_rows", "key_rows")
        .collect()
    )
    assert {row.key for row in actual} == {-1, -2}
    assert_heavy_keys_are_found(actual, df.toArrow()["key"].to_pylist())
