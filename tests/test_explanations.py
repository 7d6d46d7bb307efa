"""Check doubly robust effects, stability, Shapley values and segments against reference results."""

import itertools
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from staylift.models import explanations
from staylift.models.xlearner import XLearner
from staylift.plans import modelling
from staylift.plans.dataset import Dataset
from staylift.plans.diagnostics_sql import FEATURES
from staylift.runtime import materialize
from tests.support import assert_same_rows
from tests.test_modelling import KEY_COLUMNS, load_inputs, qini, roc_auc, to_tuples

CONTRIBUTION_COLUMNS = [f"{group}_part" for group in explanations.FEATURE_GROUPS]


def test_doubly_robust_effect_agrees_with_ipw_estimate(spark, sample_data):
    pdf = modelling.doubly_robust_effect(spark, sample_data).toPandas()
    assert_same_rows(
        to_tuples(pdf, KEY_COLUMNS),
        to_tuples(load_inputs(sample_data, "train"), KEY_COLUMNS),
    )
    t = pdf.outreach
    y = pdf.retained
    p = pdf.propensity
    effects = (
        pdf.mu1 - pdf.mu0 + t * (y - pdf.mu1) / p - (1 - t) * (y - pdf.mu0) / (1 - p)
    )
    np.testing.assert_allclose(pdf.row_effect, effects, atol=1e-12)
    assert (pdf.effect[0], pdf.std_error[0]) == pytest.approx(
        (effects.mean(), effects.sem())
    )
    ipw_effect = modelling.weighted_outreach_effect(spark, sample_data).first().uplift
    assert effects.mean() == pytest.approx(ipw_effect, abs=0.02 + effects.sem())
    assert roc_auc(pdf.mu0[t == 0], y[t == 0]) > 0.55
    assert roc_auc(pdf.mu1[t == 1], y[t == 1]) > 0.5


def test_split_half_rankings_partially_overlap_on_top_members(spark, sample_data):
    pdf = modelling.ranking_stability(spark, sample_data).toPandas()
    test = load_inputs(sample_data, "test").drop_duplicates("member_id")
    assert sorted(pdf.member_id) == sorted(test.member_id)
    for half in "even", "odd":
        ordered = pdf.sort_values([f"te_{half}", "member_id"], ascending=[False, True])
        assert list(ordered[f"rank_{half}"]) == list(range(1, len(pdf) + 1))
        assert qini(pdf.merge(test), f"te_{half}") > 0.03
    top_k = len(pdf) * 16 // 100
    categories = np.array(["neither", "even", "odd", "both"])
    assert list(pdf.in_top) == list(
        categories[(pdf.rank_even <= top_k) + 2 * (pdf.rank_odd <= top_k)]
    )
    assert 0.2 < pdf.overlap[0] == (pdf.in_top == "both").sum() / top_k < 1


def test_shapley_values_are_additive_and_tenure_contributes_most(spark, sample_data):
    pdf = modelling.explain_member_scores(spark, sample_data).toPandas()
    assert list(pdf.columns) == [*KEY_COLUMNS, "te", "base_te", *CONTRIBUTION_COLUMNS]
    assert_same_rows(
        to_tuples(pdf, KEY_COLUMNS),
        to_tuples(load_inputs(sample_data, "test"), KEY_COLUMNS),
    )
    np.testing.assert_allclose(
        pdf[CONTRIBUTION_COLUMNS].sum(axis=1), pdf.te - pdf.base_te, atol=1e-12
    )
    assert pdf.base_te.nunique() == 1
    assert pdf[CONTRIBUTION_COLUMNS].abs().mean().idxmax() == "tenure_part"
    assert qini(pdf) > 0.05


def test_shapley_value_is_mean_marginal_contribution_over_permutations(spark, odd_data):
    train_df = materialize(Dataset(spark, odd_data).inputs())
    model = XLearner.group_means(*modelling.BASELINE_GROUPS).fit(train_df)
    medians = explanations.compute_feature_medians(train_df, model.features)
    assert (
        medians
        == train_df.toPandas()[model.features]
        .quantile(0.5, interpolation="lower")
        .to_dict()
    )

    def score(member: dict) -> float:
        is_early_signup = member["signup_date_dt"] > 395
        has_no_claims = member["dx_count"] == 0
        tau0, tau1 = (
            model.parts[name].details["means"][is_early_signup]
            for name in ("tau0", "tau1")
        )
        propensity = model.parts["propensity"].details["means"][has_no_claims]
        return propensity * tau0 + (1 - propensity) * tau1

    for row in explanations.compute_shapley_values(train_df, model, medians).collect():
        contributions = dict.fromkeys(explanations.FEATURE_GROUPS, 0.0)
        for permutation in itertools.permutations(contributions):
            member = dict(medians)
            for group in permutation:
                previous_score = score(member)
                member |= {
                    name: row[name] for name in explanations.FEATURE_GROUPS[group]
                }
                contributions[group] += (score(member) - previous_score) / 24
        assert [row[column] for column in CONTRIBUTION_COLUMNS] == pytest.approx(
            list(contributions.values())
        )


def build_reference_tree(
    node_id: int, train: pd.DataFrame, test: pd.DataFrame
) -> list[tuple]:
    def compute_stats(outreach: np.ndarray, retained: np.ndarray) -> tuple:
        arms = [retained[outreach == arm] for arm in (1, 0)]
        rates = [Fraction(int(arm.sum()), len(arm)) for arm in arms if len(arm)]
        return *map(len, arms), rates[0] - rates[1] if len(rates) == 2 else None

    labels = train[KEY_COLUMNS[1:]].to_numpy().T
    candidates = []
    for feature in FEATURES if node_id < 8 else ():
        values = train[feature].to_numpy()
        for threshold in np.unique(values):
            left = compute_stats(*labels[:, values <= threshold])
            right = compute_stats(*labels[:, values > threshold])
            if min(*left[:2], *right[:2]) >= 20:
                score = sum(left[:2]) * sum(right[:2]) * (left[2] - right[2]) ** 2
                candidates.append((-score, feature, float(threshold)))
    _, feature, threshold = min(candidates, default=(None, None, None))
    stats = [
        x
        for pdf in (train, test)
        for x in compute_stats(*pdf[KEY_COLUMNS[1:]].to_numpy().T)
    ]
    nodes = [
        (
            node_id,
            feature,
            threshold,
            *(float(x) if type(x) is Fraction else x for x in stats),
        )
    ]
    for side in (0, 1) if feature else ():
        nodes += build_reference_tree(
            2 * node_id + side,
            *(pdf[(pdf[feature] > threshold) == side] for pdf in (train, test)),
        )
    return nodes


def test_uplift_segments_match_exhaustive_split_search(spark, any_data):
    expected = build_reference_tree(
        1, load_inputs(any_data, "train"), load_inputs(any_data, "test")
    )
    assert_same_rows(modelling.uplift_segments(spark, any_data), expected)
