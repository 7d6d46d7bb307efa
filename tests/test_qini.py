import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylift.operators import uplift
from staylift.operators.qini import QiniCurve, compute_benchmark_curves
from staylift.sources.local import create_local_dataframe
from tests.made_up import make_scored_members
from tests.support import (
    SCORED_SCHEMA,
    assert_same_rows,
    exact_qini_curve,
    exact_qini_score,
)

# Includes two pairs of tied scores; the first curve point has no untreated rows.
EXAMPLE_ROWS = [
    (1, 0.9, 1, 1),
    (2, 0.7, 0, 0),
    (3, 0.7, 1, 1),
    (4, 0.4, 0, 1),
    (5, 0.0, 1, 1),
    (6, 0.0, 0, 0),
    (7, -0.2, 1, 0),
    (8, -0.6, 0, 1),
]

flags = st.integers(0, 1)
scores = st.sampled_from([0.0, -0.0, 0.5]) | st.floats(
    allow_nan=False, allow_infinity=False
)


def test_curve_and_metrics_match_hand_computed_values(spark):
    scored_df = create_local_dataframe(spark, EXAMPLE_ROWS, SCORED_SCHEMA)
    curve = QiniCurve.of(scored_df)
    assert_same_rows(
        curve.points().select("n", "qini"),
        [(0, 0), (1, 1), (3, 2), (4, 1), (6, 2), (7, 5 / 3), (8, 1)],
    )
    assert_same_rows(
        compute_benchmark_curves(scored_df),
        [("perfect", *point) for point in [(0, 0), (3, 3), (6, 3), (8, 1)]]
        + [("random", 0, 0), ("random", 8, 1)],
    )
    assert_same_rows(curve.score(), [(6, 8, 67 / 6, 35 / 2, 4.0, 43 / 81)])
    assert_same_rows(curve.elbow(), [(3, 3 / 8, 0.7, 2.0, 1.625)])
    assert_same_rows(
        uplift.uplift_at_k(scored_df, [4, 0.25]),
        [
            ("overall", "4", 2, 2, 0.5),
            ("overall", "25%", 1, 1, 1.0),
            ("by_group", "4", 4, 4, 0.25),
            ("by_group", "25%", 1, 1, 1.0),
        ],
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(st.tuples(scores, flags, flags), max_size=40))
def test_score_and_elbow_match_exact_fractions(spark, rows):
    curve = QiniCurve.of(
        create_local_dataframe(spark, [(0, *row) for row in rows], SCORED_SCHEMA)
    )
    assert_same_rows(curve.score().select("qini_score"), [(exact_qini_score(rows),)])
    points = exact_qini_curve(rows)
    slope = points[-1][1] / max(len(rows), 1)
    elbow, _ = max(points, key=lambda point: point[1] - point[0] * slope)
    assert curve.elbow().first().outreach_size == elbow


def test_qini_score_depends_only_on_rank_order(spark):
    rows = make_scored_members(500)
    rankings_df = create_local_dataframe(spark, rows, SCORED_SCHEMA).selectExpr(
        "outreach",
        "retained",
        """stack(4, 'model', te, 'stretched', exp(5 * te), 'constant', 0.3D,
            'ideal', double(retained * (2 * outreach - 1))) AS (ranking, te)""",
    )
    groups = {"ranking": ["model", "stretched", "constant", "ideal", "absent"]}
    actual = dict(
        QiniCurve.of(rankings_df, groups)
        .score()
        .select("ranking", "qini_score")
        .collect()
    )
    expected_score = pytest.approx(exact_qini_score(row[1:] for row in rows))
    assert actual == {
        "model": expected_score,
        "stretched": expected_score,
        "constant": 0.0,
        "ideal": pytest.approx(1.0),
        "absent": None,
    }


def test_curve_matching_random_baseline_has_no_elbow(spark):
    treatment_outcomes = [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)]
    rows = [
        (0, score / 10, *flags) for score in range(37) for flags in treatment_outcomes
    ]
    assert_same_rows(
        QiniCurve.of(create_local_dataframe(spark, rows, SCORED_SCHEMA)).elbow(),
        [(0, 0, None, 0, 0)],
    )


def test_fractional_k_is_robust_to_floating_point_error(spark):
    scored_df = create_local_dataframe(spark, make_scored_members(100), SCORED_SCHEMA)
    result = uplift.uplift_at_k(scored_df, [0.29], ["overall"]).first()
    assert (result.k, result.n_treated + result.n_untreated) == ("29%", 29)
