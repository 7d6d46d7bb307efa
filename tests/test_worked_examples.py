"""Check queries against hand-computed results for a small set of synthetic members."""

from datetime import timedelta

import pytest

from staylift.operators.qini import QiniCurve
from staylift.plans import campaign, diagnostics
from staylift.schema import WINDOW_END
from staylift.sources.local import create_local_dataframe
from tests import made_up
from tests.support import SCORED_SCHEMA, assert_same_rows

# Rows are (tenure in days, outreach, churn). The previous campaign scored the same members by tenure.
TRAIN = [(40, 1, 0), (30, 0, 1), (20, 1, 1), (10, 0, 0)]
TEST = [(30, 1, 0), (50, 0, 0)]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    def make_label_rows(members: list[tuple]) -> list[tuple]:
        return [
            (days, f"{WINDOW_END - timedelta(days):%Y-%m-%d}", churn, outreach)
            for days, outreach, churn in members
        ]

    tables = {
        "churn_labels": make_label_rows(TRAIN),
        "test_churn_labels": make_label_rows(TEST),
        "campaign_scores": [(days, days / 100, *flags) for days, *flags in TRAIN],
    }
    return made_up.write_dataset(tmp_path_factory.mktemp("worked"), tables)


def filter_signup_date_feature(df):
    return df.filter("feature = 'signup_date_dt'").drop("feature")


def test_treatment_balance(spark, data):
    # Both arms have variance 200, and their means differ by 10.
    balance_df = filter_signup_date_feature(diagnostics.treatment_balance(spark, data))
    assert_same_rows(balance_df, [(2, 2, 30.0, 20.0, 10 / 200**0.5)])


def test_split_feature_drift(spark, data):
    # The empirical CDFs differ by 0.5 at both 20 and 40 days.
    assert_same_rows(
        filter_signup_date_feature(diagnostics.split_feature_drift(spark, data)),
        [(4, 2, 0.5, 20.0)],
    )


def test_uplift_by_feature_band(spark, data):
    bands_df = diagnostics.uplift_by_feature_band(spark, data)
    assert_same_rows(
        filter_signup_date_feature(bands_df),
        [(n, 10.0 * n, 10.0 * n, 1 - n % 2, n % 2, None) for n in (1, 2, 3, 4)],
    )
    assert_same_rows(
        bands_df.filter("feature = 'dx_count'"), [("dx_count", 1, 0.0, 0.0, 2, 2, 0.0)]
    )


def test_feature_qini_screen(spark, data):
    # Descending tenure gives the curve 1, 1, 1, 0 (area 3); ascending gives 0, -1, -0.5, 0 (area -1.5).
    # The perfect curve has area 3, and the random baseline has area 0.
    screen_df = filter_signup_date_feature(
        diagnostics.feature_qini_screen(spark, data)
    ).filter("split = 'train'")
    assert_same_rows(
        screen_df, [("train", "high_first", 4, 1.0), ("train", "low_first", 4, -0.5)]
    )


def test_uplift_by_decile(spark, data):
    expected = [(1, 1, 0, 0.4), (3, 0, 1, 0.3), (6, 1, 0, 0.2), (8, 0, 1, 0.1)]
    deciles_df = campaign.uplift_by_decile(spark, data)
    assert_same_rows(deciles_df, [(*row, row[-1], row[-1], None) for row in expected])


def test_uplift_curve_area(spark, data):
    # The cumulative gains are 1, 2, 1.5 and 0.
    assert_same_rows(campaign.uplift_curve_area(spark, data), [(4, 4.5, 0.0, 4.5 / 16)])


def test_outreach_size_by_cost_maximizes_profit(spark, data):
    sizes_df = campaign.outreach_size_by_cost(spark, data, [0.25, 1.0])
    assert_same_rows(sizes_df, [(0.25, 2, 0.3, 2.0, 1.5), (1.0, 0, None, 0.0, 0.0)])


def test_optimal_outreach_size_is_zero_without_churn(spark):
    rows = [(n, -n / 1000, int(n < 100 or n % 2), 1) for n in range(1000)]
    sizes_df = QiniCurve.of(
        create_local_dataframe(spark, rows, SCORED_SCHEMA)
    ).most_profitable([0.0, 0.01, 0.5])
    assert {row.outreach_size for row in sizes_df.collect()} == {0}
