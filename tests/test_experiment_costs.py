"""Tests for the scan, compute and materialization costs of experiments on synthetic data."""

import pytest

from staylift.models import experiments, logistic
from staylift.models.learners import with_feature_vector
from staylift.models.xlearner import TrainingSet, XLearner
from staylift.runtime import materialize
from tests.support import get_executed_plan

N_MEMBERS = 600
LEARNER = XLearner.group_means("x > 0.5", "y > 0.5", "x > y")


@pytest.fixture(scope="module")
def inputs(spark):
    df = spark.range(N_MEMBERS, numPartitions=2).selectExpr(
        "id AS member_id",
        "rand(1) AS x",
        "rand(3) AS y",
        "bigint(rand(5) < 0.5) AS outreach",
    )
    return materialize(
        df.selectExpr("*", "bigint(rand(7) < 0.3 + y * outreach / 2) AS retained")
    )


def test_small_logistic_model_unrolls_dot_product_with_identical_results(
    inputs, monkeypatch
):
    model = logistic.RidgeLogisticModel(weights=[0.3, -1.7], intercept=0.1)
    features_df = with_feature_vector(inputs, ["x", "y"])
    unrolled_df = model.transform(features_df)
    assert "lambdafunction" not in get_executed_plan(unrolled_df)
    monkeypatch.setattr(logistic, "MAX_WRITTEN_TERMS", 0)
    assert unrolled_df.collect() == model.transform(features_df).collect()


def test_targeting_rules_materialize_one_row_per_member(inputs, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(experiments, "materialize", materialize_spy)
    comparison_df = experiments.compare_targeting_rules(inputs, LEARNER.fit(inputs))
    assert [row.n_test for row in comparison_df.collect()] == [N_MEMBERS] * 3
    assert [df.count() for df in materialized_dfs] == [N_MEMBERS]


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_cross_fit_reads_input_once_and_unpersists_it(spark, inputs):
    instrumented_df, rows_read = with_read_counter(inputs)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    scored_df = experiments.cross_fit(instrumented_df, LEARNER)
    assert rows_read.value == N_MEMBERS
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
    assert scored_df.filter("te IS NOT NULL").count() == N_MEMBERS


def test_validation_error_counts_nan_infinite_and_null_features(inputs):
    invalid_expr = "double(get(array('nan', 'inf', '-inf', NULL), int(member_id)))"
    with pytest.raises(ValueError, match="^4 rows lack a finite feature"):
        TrainingSet.of(
            inputs.selectExpr("*", f"IF(member_id < 4, {invalid_expr}, 1) AS z")
        )


def test_ranking_stability_deduplicates_once_without_collect_list(inputs, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(experiments, "materialize", materialize_spy)
    test_df = inputs.selectExpr("*", "explode(array(1, 2)) AS signup_date_dt")
    rows = experiments.ranking_stability(inputs, test_df, LEARNER).collect()
    plan_text = "".join(plans)
    assert (plan_text.count("max_by"), plan_text.count("collect_list")) == (1, 0)
    categories = {(1, 1): "both", (1, 0): "even", (0, 1): "odd", (0, 0): "neither"}
    assert len(rows) == N_MEMBERS
    assert all(
        row.in_top == categories[row.rank_even <= 96, row.rank_odd <= 96]
        for row in rows
    )
