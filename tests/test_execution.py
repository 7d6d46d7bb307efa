"""Tests for query execution: scans, shuffles and checkpointing."""

import re
from types import SimpleNamespace

import pytest

from staylift import runtime
from staylift.operators.skew import salted_join
from staylift.plans import campaign, diagnostics, features, quality
from tests.support import (
    assert_same_rows,
    configured,
    get_executed_plan,
    disable_partition_coalescing,
    get_partition_sizes,
)

# Disable automatic broadcast joins to get the plans Spark would choose for large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "query",
    [
        features.member_features,
        features.windowed_event_timeline,
        quality.title_profile,
        campaign.priority_list,
        campaign.qini_curve,
        campaign.outreach_size,
        campaign.uplift_at_k,
        diagnostics.split_feature_drift,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_python_udfs_cross_joins_and_global_windows(
    spark, small_data, query
):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(query(spark, small_data))
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", plan)


def test_member_features_prune_columns_parse_once_and_join_once(spark, small_data):
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        plan = get_executed_plan(features.member_features(spark, small_data))
    assert not re.search("url|description|event_type", plan)
    assert re.search(r"PushedFilters: \[[^]]*In\(title", plan)
    assert plan.count("FileScan") == plan.count("RLIKE") == 4
    assert (plan.count("Join"), plan.count("Exchange")) == (1, 2)


def test_time_filters_are_pushed_down_to_all_event_scans(spark, small_data):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(features.windowed_event_timeline(spark, small_data))
    assert len(re.findall(r"GreaterThanOrEqual\(\w+,2025-07-01\)", plan)) == 3


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_spreads_hot_key_across_partitions(spark, how):
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(0, 90_000, 3).selectExpr("id AS key", "-id AS value")
    with configured(spark, NO_BROADCAST_CONF), disable_partition_coalescing(spark):
        joined_df = salted_join(skewed_df, lookup_df, "key", how)
        assert max(get_partition_sizes(joined_df)) < 45_000 * 0.5
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks, as if every executor had been replaced."""
    sc = spark.sparkContext._jsc.sc()
    sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        sc.env().blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [campaign.priority_list, campaign.qini_curve, diagnostics.uplift_by_feature_band],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_executor_loss(spark, small_data, query):
    result_df = query(spark, small_data)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    checkpoint_dir = runtime.get_checkpoint_dir(spark)
    assert checkpoint_dir.rstrip("/") == spark.conf.get(
        "spark.checkpoint.dir", checkpoint_dir
    ).rstrip("/")
    assert runtime.new_scratch_path(spark, "a").startswith(
        f"{runtime.get_checkpoint_dir(spark)}/a-"
    )
    assert runtime.new_scratch_path(spark, "a") != runtime.new_scratch_path(spark, "a")


def test_cluster_requires_explicit_checkpoint_dir():
    stub_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=stub_sc, conf={}))


def test_session_defaults_preserve_explicit_config_and_are_unset_on_exit(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with runtime.session_defaults(spark, {set_key: "3", unset_key: "5"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)
