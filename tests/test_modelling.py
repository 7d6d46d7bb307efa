"""Check model queries for held-out accuracy and agreement with brute-force reference results."""

import numpy as np
import pandas as pd
import pytest
from staylift.models import experiments
from staylift.models.learners import BoostedTrees, Boosting
from staylift.models.xlearner import TrainingSet, XLearner, with_label
from staylift.plans import dataset_sql, modelling
from staylift.plans.dataset import Dataset
from staylift.plans.diagnostics_sql import FEATURES
from staylift.runtime import materialize
from tests import made_up
from tests.support import assert_same_rows, exact_qini_score, read_csv_parts, run_sql

KEY_COLUMNS = ["member_id", "outreach", "retained"]
ONE_TREE = Boosting(max_depth=2, rounds=1, holdout=0.0)


def load_inputs(data_dir: str, split: str) -> pd.DataFrame:
    return run_sql(data_dir, dataset_sql.inputs(split)).df()


def to_tuples(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return list(pdf[columns].itertuples(index=False, name=None))


def qini(pdf: pd.DataFrame, score_column: str = "te") -> float:
    return exact_qini_score(to_tuples(pdf, [score_column, "outreach", "retained"]))


def observed_uplift(pdf: pd.DataFrame) -> float:
    rates = pdf.groupby("outreach").retained.mean()
    return rates[1] - rates[0]


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        1 - labels
    ).sum()


def assert_effects_are_blended(pdf: pd.DataFrame) -> None:
    expected_te = pdf.propensity * pdf.tau0 + (1 - pdf.propensity) * pdf.tau1
    np.testing.assert_allclose(pdf.te, expected_te, atol=1e-12, equal_nan=False)


def optimal_propensity(train: pd.DataFrame) -> np.ndarray:
    x = np.column_stack([train[list(FEATURES)], np.ones(len(train))])
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    coefficients = np.zeros(x.shape[1])
    for _ in range(100):
        p = np.exp(-np.logaddexp(0, -x @ coefficients))
        gradient = x.T @ (p - train.outreach.to_numpy()) + penalty @ coefficients
        coefficients -= 0.5 * np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty, gradient
        )
    return p.clip(0.01, 0.99)


@pytest.fixture(scope="module")
def trained(spark, sample_data, tmp_path_factory) -> tuple[str, pd.DataFrame]:
    model_dir = str(tmp_path_factory.mktemp("trained"))
    return (
        model_dir,
        modelling.train_effect_model(spark, sample_data, model_dir).toPandas(),
    )


def test_saved_model_fits_training_data(sample_data, trained):
    _, scored = trained
    assert_same_rows(
        to_tuples(scored, KEY_COLUMNS),
        to_tuples(load_inputs(sample_data, "train"), KEY_COLUMNS),
    )
    assert_effects_are_blended(scored)
    assert scored.te.mean() == pytest.approx(observed_uplift(scored), abs=0.05)
    assert qini(scored) > 0.05


def test_model_generalizes_to_held_out_members(spark, sample_data):
    scored = modelling.evaluate_test_members(spark, sample_data).toPandas()
    scored["retained"] = 1 - scored.churn
    assert_same_rows(
        to_tuples(scored, KEY_COLUMNS),
        to_tuples(load_inputs(sample_data, "test"), KEY_COLUMNS),
    )
    assert qini(scored) > 0.05
    train_uplift = observed_uplift(load_inputs(sample_data, "train"))
    assert scored.te.mean() == pytest.approx(train_uplift, abs=0.05)


def test_held_out_labels_do_not_leak_into_model(spark, odd_data, tmp_path):
    tables = made_up.make_edge_case_tables()
    tables["test_churn_labels"] = [
        (member_id, signup_date, *({0: 1, 1: 0}.get(label, label) for label in labels))
        for member_id, signup_date, *labels in tables["test_churn_labels"]
    ]
    original_df, flipped_df = (
        modelling.evaluate_test_members(spark, data_dir, ONE_TREE).select(
            "member_id", "te"
        )
        for data_dir in (odd_data, made_up.write_dataset(tmp_path, tables))
    )
    assert_same_rows(original_df, flipped_df)


def test_hard_labels_produce_integer_effects_that_beat_random(spark, sample_data):
    scored = modelling.effect_model_hard_labels(spark, sample_data).toPandas()
    assert {*scored.tau0, *scored.tau1} <= {-1, 0, 1}
    assert_effects_are_blended(scored)
    assert qini(scored) > 0


def test_outcome_models_predict_their_own_arm(spark, sample_data):
    scored = modelling.outcome_models(spark, sample_data).toPandas()
    for arm, min_auc in [(0, 0.55), (1, 0.5)]:
        arm_splits = dict(list(scored[scored.outreach == arm].groupby("split")))
        train = arm_splits["train"]
        test = arm_splits["test"]
        prediction_column = f"mu{arm}"
        assert scored[prediction_column].between(0, 1).all()
        assert roc_auc(test[prediction_column], test.retained) > min_auc
        assert train[prediction_column].mean() == pytest.approx(
            train.retained.mean(), abs=0.05
        )
    imputed = np.where(
        scored.outreach, scored.retained - scored.mu0, scored.mu1 - scored.retained
    )
    np.testing.assert_allclose(scored.imputed_effect, imputed)


@pytest.mark.parametrize("dataset", ["sample_data", "odd_data"])
def test_propensity_scores_and_ipw_effect_match_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    train = load_inputs(data_dir, "train")
    train["propensity"] = optimal_propensity(train)
    columns = ["member_id", "outreach", "propensity"]
    actual = (
        modelling.propensity_scores(spark, data_dir).toPandas().sort_values(columns)
    )
    np.testing.assert_allclose(
        actual, train.sort_values(columns)[columns], rtol=0, atol=1e-8
    )

    train["weight"] = 1 / np.where(
        train.outreach, train.propensity, 1 - train.propensity
    )
    arms = [train[train.outreach == arm] for arm in (1, 0)]
    rates = [np.average(arm.retained, weights=arm.weight) for arm in arms]
    effective_sample_sizes = [
        arm.weight.sum() ** 2 / (arm.weight**2).sum() for arm in arms
    ]
    expected = (*map(len, arms), *rates, rates[0] - rates[1], *effective_sample_sizes)
    assert tuple(
        modelling.weighted_outreach_effect(spark, data_dir).first()
    ) == pytest.approx(expected)


def test_overlap_counts_both_arms_per_propensity_band(spark, odd_data):
    train = load_inputs(odd_data, "train")
    train["propensity"] = optimal_propensity(train)
    expected = []
    for band, group in train.groupby(np.floor(train.propensity * 20) / 20):
        arm_counts = [(group.outreach == arm).sum() for arm in (1, 0)]
        uplift = observed_uplift(group) if all(arm_counts) else None
        expected.append(
            (band, group.propensity.mean(), group.outreach.mean(), *arm_counts, uplift)
        )
    actual = sorted(map(tuple, modelling.propensity_overlap(spark, odd_data).collect()))
    assert actual == [pytest.approx(row) for row in expected]


def test_ranks_unlabelled_members_and_flags_top_for_contact(
    spark, sample_data, trained, tmp_path
):
    ranked = modelling.score_unlabelled_members(
        spark, sample_data, str(tmp_path), trained[0]
    )
    ranked = ranked.toPandas()
    roster_sql = f"""SELECT DISTINCT member_id FROM test_churn_labels
        WHERE member_id IS NOT NULL AND {dataset_sql.is_real("signup_date", dataset_sql.DATE)}"""
    assert_same_rows(
        to_tuples(ranked, ["member_id"]), run_sql(sample_data, roster_sql).fetchall()
    )
    ordered = ranked.sort_values(
        ["prioritization_score", "member_id"], ascending=[False, True]
    )
    assert list(ordered["rank"]) == list(range(1, len(ranked) + 1))
    assert ranked.contact.equals(ranked["rank"] <= len(ranked) * 16 // 100)
    assert (
        qini(ranked.merge(load_inputs(sample_data, "test")), "prioritization_score")
        > 0.05
    )
    header, records = read_csv_parts(tmp_path / "top_n.csv")
    assert header == list(ranked.columns)
    assert [int(record[0]) for record in records] == list(ordered.member_id)


def test_cross_fitted_scores_rank_training_members(spark, sample_data):
    scored = modelling.cross_fitted_effects(spark, sample_data).toPandas()
    assert_same_rows(
        to_tuples(scored, KEY_COLUMNS),
        to_tuples(load_inputs(sample_data, "train"), KEY_COLUMNS),
    )
    assert (scored.fold == scored.member_id % 3).all()
    assert qini(scored) > 0.05
    assert scored.te.mean() == pytest.approx(observed_uplift(scored), abs=0.05)


def test_fold_outcomes_do_not_leak_into_same_fold_scores(spark, odd_data):
    inputs_df = materialize(Dataset(spark, odd_data).inputs())
    flipped_df = inputs_df.selectExpr(
        "IF(pmod(member_id, 3) = 0, 1 - retained, retained) AS retained",
        "* EXCEPT (retained)",
    )
    learner = XLearner.group_means(*modelling.BASELINE_GROUPS)
    before_df, after_df = (
        experiments.cross_fit(df, learner).select("fold", "member_id", "te")
        for df in (inputs_df, flipped_df)
    )
    assert {row.fold for row in before_df.exceptAll(after_df).collect()} == {1, 2}


def test_regularization_search_matches_direct_fit(spark, sample_data):
    results = modelling.regularization_search(
        spark, sample_data, (1, 2), (1, 3)
    ).toPandas()
    assert_same_rows(
        to_tuples(results, ["max_depth", "rounds"]), [(1, 1), (1, 3), (2, 1), (2, 3)]
    )
    assert list(results.validation_qini[results.best]) == [
        results.validation_qini.max()
    ]

    inputs_df = materialize(Dataset(spark, sample_data).inputs())
    model = XLearner.boosted(ONE_TREE).fit(inputs_df.where("member_id % 5 != 0"))
    scored = model.transform(inputs_df).toPandas()
    train, validation = (
        group for _, group in scored.groupby(scored.member_id % 5 == 0)
    )
    gap = qini(train) - qini(validation)
    expected = [len(train), len(validation), qini(train), qini(validation), gap]
    actual = results.set_index(["max_depth", "rounds"]).loc[2, 1].drop("best")
    assert list(actual) == pytest.approx(expected)


def test_default_search_grid_exceeds_minimum_qini(spark, sample_data):
    results = modelling.regularization_search(spark, sample_data).toPandas()
    grid = [(depth, rounds) for depth in (2, 3, 5) for rounds in (10, 50)]
    assert_same_rows(to_tuples(results, ["max_depth", "rounds"]), grid)
    assert results.fit_qini.min() > 0.03
    assert results.validation_qini[results.best].item() > 0.03


def test_training_loss_decreases_and_best_round_minimizes_validation_loss(
    spark, small_data
):
    results = modelling.boosting_round_losses(spark, small_data).toPandas()
    train = load_inputs(small_data, "train").query("member_id % 5 != 0")
    for arm, losses in results.sort_values("rounds").groupby("outreach"):
        retained = train.retained[train.outreach == arm]
        baseline_loss = -np.log(
            np.where(retained, retained.mean(), 1 - retained.mean())
        ).mean()
        assert list(losses.rounds) == list(range(1, 51))
        assert set(losses.n_fit) == {len(retained)}
        assert losses.fit_loss.iloc[-1] < min(losses.fit_loss.iloc[0], baseline_loss)
        assert list(losses.index[losses.best]) == [losses.validation_loss.idxmin()]


def test_round_losses_match_clipped_log_loss_of_staged_predictions(
    spark, odd_data, monkeypatch
):
    settings = Boosting(max_depth=2, rounds=3, min_leaf_rows=3, holdout=0.0)
    monkeypatch.setattr(experiments, "MIN_PROBABILITY", 0.3)
    inputs_df = materialize(Dataset(spark, odd_data).inputs().where("outreach = 1"))
    results = (
        experiments.loss_by_round(inputs_df, settings).toPandas().sort_values("rounds")
    )
    assert (
        results[results.outreach == 0][["fit_loss", "validation_loss"]]
        .isna()
        .all(axis=None)
    )

    train_df, validation_df = (
        with_label(
            TrainingSet.of(inputs_df.where(f"member_id % 5 {op} 0")).examples,
            "retained",
        )
        for op in ("!=", "=")
    )
    model = BoostedTrees(settings).fit(train_df)
    margin = 0
    expected = []
    for tree, weight in zip(model.trees, model.treeWeights):
        pdf = (
            tree.transform(validation_df)
            .select("label", "weight", "prediction")
            .toPandas()
        )
        margin = margin + weight * pdf.prediction
        p = (1 / (1 + np.exp(-2 * margin))).clip(0.3, 0.7)
        expected.append(
            np.average(-np.log(np.where(pdf.label, p, 1 - p)), weights=pdf.weight)
        )
    assert list(results.validation_loss[results.outreach == 1]) == pytest.approx(
        expected
    )


def test_all_claims_variants_generalize_to_held_out_members(spark, sample_data):
    results = (
        modelling.claims_variant_comparison(spark, sample_data)
        .toPandas()
        .set_index("variant")
    )
    n_codes = run_sql(sample_data, dataset_sql.clean_claims()).df().icd_code.nunique()
    expected_feature_counts = {
        "all_claims": 10,
        "focus_codes": 10,
        "per_code": 7 + 3 * n_codes,
    }
    assert results.n_features.to_dict() == expected_feature_counts
    assert set(results.n_train) == {len(load_inputs(sample_data, "train"))}
    assert set(results.n_test) == {len(load_inputs(sample_data, "test"))}
    assert results.test_qini.min() > 0.03
    assert list(results.index[results.best]) == [results.test_qini.idxmax()]


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (modelling.train_effect_model, 2),
        (modelling.effect_model_hard_labels, 0),
        (modelling.targeting_rule_comparison, 3),
        (modelling.claims_variant_comparison, 3),
        (modelling.effect_feature_importance, 10),
        (modelling.boosting_round_losses, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_queries_handle_minimal_dataset_without_events_or_test_split(
    spark, tmp_path, query, n_rows
):
    labels = [(1, "2025-01-01", 0, 1), (2, "2025-01-01", 0, 0)]
    data_dir = made_up.write_dataset(tmp_path, {"churn_labels": labels})
    assert len(query(spark, data_dir, settings=Boosting(rounds=1)).collect()) == n_rows
