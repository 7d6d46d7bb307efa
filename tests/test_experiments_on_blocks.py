"""Check that block-based and row-based boosting give matching results on synthetic data."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from staylift.models import experiments, learners
from staylift.models.learners import Boosting
from staylift.models.xlearner import XLearner
from staylift.runtime import materialize

LEARNER = XLearner.boosted(Boosting(max_depth=2, rounds=2))


@pytest.fixture(scope="module")
def inputs(spark):
    df = spark.range(3000, numPartitions=2).selectExpr(
        "id AS member_id",
        "rand(1) AS x",
        "rand(3) AS y",
        "bigint(rand(5) < 0.5) AS outreach",
    )
    retained_expr = "bigint(rand(7) < 0.2 + 0.3 * y + 0.5 * x * outreach) AS retained"
    return materialize(df.selectExpr("*", retained_expr))


def assert_same_on_blocks(monkeypatch, run_experiment) -> None:
    expected = sorted(map(tuple, run_experiment().collect()))
    monkeypatch.setattr(learners, "MIN_BLOCK_EXAMPLES", 0)
    for estimator_cls in (GBTClassifier, GBTRegressor):
        monkeypatch.setattr(
            estimator_cls, "_fit", lambda *_: pytest.fail("Boosted row by row")
        )
    actual = sorted(map(tuple, run_experiment().collect()))
    assert actual == [pytest.approx(row, abs=1e-10) for row in expected]


def test_cross_fit_matches_row_based_boosting(inputs, monkeypatch):
    assert_same_on_blocks(monkeypatch, lambda: experiments.cross_fit(inputs, LEARNER))


def test_targeting_rule_comparison_matches_row_based_boosting(inputs, monkeypatch):
    assert_same_on_blocks(
        monkeypatch,
        lambda: experiments.compare_targeting_rules(inputs, LEARNER.fit(inputs)),
    )


def test_ranking_stability_matches_row_based_boosting(inputs, monkeypatch):
    test_df = inputs.selectExpr("*", "1 AS signup_date_dt")
    assert_same_on_blocks(
        monkeypatch, lambda: experiments.ranking_stability(inputs, test_df, LEARNER)
    )
