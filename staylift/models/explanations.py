"""Model explainability: per-member Shapley values and interpretable uplift segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import comb

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from staylift.functions.sql import double, quoted
from staylift.functions.uplift import (
    COUNT_COLUMNS,
    ROW_COUNTS,
    SUMMED_COUNTS,
    UpliftCounts,
)
from staylift.models.xlearner import XLearnerModel
from staylift.operators.features import get_feature_columns, log_columns
from staylift.operators.ordering import compute_running_totals
from staylift.operators.relational import aggregate, aggregate_with_empty_groups
from staylift.runtime import materialize
from staylift.schema import APP_USAGE, CLAIMS, SPLITS, TRAIN, WEB_VISITS
from staylift.sources.local import create_local_dataframe

FEATURE_GROUPS = {
    "tenure": ("signup_date_dt",),
    "claims": log_columns(CLAIMS),
    "web": log_columns(WEB_VISITS),
    "app": log_columns(APP_USAGE),
}

# Number of top splits per node, ranked in single precision, to rescore with exact fractions.
MAX_SPLIT_CANDIDATES = 64

# Maps a node ID to its split feature and threshold.
Splits = Mapping[int, tuple[str, float]]


def compute_feature_medians(
    inputs: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's exact lower median. ``inputs`` must be materialized and non-empty."""
    values_df = inputs.selectExpr(_explode_features_expr(features), "1L AS n")
    upper_half_df = compute_running_totals(values_df, "value", ["n"], ["slot"]).filter(
        "2 * running_n >= total_n"
    )
    medians = aggregate(upper_half_df, ["slot"], "min(value)").collect()
    return {features[index]: median for index, median in medians}


def compute_shapley_values(
    df: DataFrame,
    model: XLearnerModel,
    baseline: Mapping[str, float],
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
) -> DataFrame:
    """Add ``te``, the baseline score ``base_te``, and exact Shapley values as ``<group>_part``.

    A coalition is scored using the row's values for its feature groups and ``baseline`` values for
    the other groups. All 2^n coalitions are scored, so keep the number of groups small.
    """
    n_groups = len(groups)
    group_by_feature = {
        col: i for i, cols in enumerate(groups.values()) for col in cols
    }
    indexed_df = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS _number")
    )
    coalitions_df = indexed_df.selectExpr(
        "*", "struct(*) AS _row", f"explode(sequence(0, {2**n_groups - 1})) AS _set"
    ).withColumns(
        {
            name: expr(
                f"IF(getbit(_set, {bit}) = 1, {quoted(name)}, {double(baseline[name])})"
            )
            for name, bit in group_by_feature.items()
        }
    )
    coalition_scores_df = aggregate(
        model.transform(coalitions_df),
        ["_row"],
        "sort_array(collect_list(struct(_set, te))).te AS worth",
    )

    def build_shapley_expr(bit: int) -> str:
        return " + ".join(
            f"(worth[{coalition | 1 << bit}] - worth[{coalition}])"
            f" / {n_groups * comb(n_groups - 1, coalition.bit_count())}"
            for coalition in range(2**n_groups)
            if not coalition >> bit & 1
        )

    return coalition_scores_df.selectExpr(
        "_row.*",
        f"worth[{2**n_groups - 1}] AS te",
        "worth[0] AS base_te",
        *(
            f"{build_shapley_expr(bit)} AS {name}_part"
            for bit, name in enumerate(groups)
        ),
    ).drop("_number")


def grow_uplift_tree(
    train: DataFrame, depth: int = 3, min_arm_rows: int = 20
) -> Splits:
    """Grow an uplift tree level by level on materialized rows and return its splits.

    Node ``k`` sends rows at or below its threshold to ``2k`` and the rest to ``2k + 1``. An exhaustive
    search maximizes ``nL * nR * (uL - uR)^2``, subject to each child having at least ``min_arm_rows``
    rows per arm. Ties are broken by feature name, then by the lowest threshold.
    """
    features = sorted(get_feature_columns(train))
    splits = {}
    left = UpliftCounts.of("running_{0}")
    right = UpliftCounts.of("(total_{0} - running_{0})")
    score_expr = f"double({left.n}) * {right.n} * power(round({left.uplift} - {right.uplift}, 14), 2)"
    rank_expr = f"row_number() OVER (PARTITION BY node ORDER BY float({score_expr}) DESC, slot, value)"
    for level in range(depth):
        values_df = train.selectExpr(
            f"{_leaf_id_expr(splits)} AS node",
            _explode_features_expr(features),
            *ROW_COUNTS.named(),
        )
        values_df = values_df.filter(f"node >= {2**level}")
        candidates_df = (
            compute_running_totals(values_df, "value", COUNT_COLUMNS, ["node", "slot"])
            .filter(
                f"least({left.nt}, {left.nc}, {right.nt}, {right.nc}) >= {max(min_arm_rows, 1)}"
            )
            .selectExpr("*", f"{rank_expr} AS place")
            .filter(f"place <= {MAX_SPLIT_CANDIDATES}")
        )
        for candidate in sorted(
            candidates_df.collect(), key=lambda c: (-_exact_score(c), c.slot, c.value)
        ):
            splits.setdefault(
                candidate.node, (features[candidate.slot], candidate.value)
            )
    return splits


def uplift_segments(
    inputs: DataFrame, depth: int = 3, min_arm_rows: int = 20
) -> DataFrame:
    """Fit a tree on the training split and return each node's train and test arm sizes and uplift."""
    splits = grow_uplift_tree(inputs.filter(f"split = '{TRAIN}'"), depth, min_arm_rows)
    nodes = sorted({1, *(2 * node + side for node in splits for side in (0, 1))})
    path_expr = f"filter(transform(sequence(0, {depth}), up -> shiftright(leaf, up)), node -> node > 0)"
    node_rows_df = inputs.selectExpr(
        "*", f"{_leaf_id_expr(splits)} AS leaf"
    ).selectExpr("split", *ROW_COUNTS.named(), f"explode({path_expr}) AS node")
    totals_df = aggregate_with_empty_groups(
        node_rows_df,
        {"node": nodes, "split": SPLITS},
        *SUMMED_COUNTS.arms(),
        SUMMED_COUNTS.uplift,
    )
    node_metrics = {
        (node, split): metrics for node, split, *metrics in totals_df.collect()
    }
    schema_template = "{0}_treated BIGINT, {0}_untreated BIGINT, {0}_uplift DOUBLE"
    return create_local_dataframe(
        inputs.sparkSession,
        (
            (
                node,
                *splits.get(node, (None, None)),
                *(x for s in SPLITS for x in node_metrics[node, s]),
            )
            for node in nodes
        ),
        f"node INT, feature STRING, threshold DOUBLE, {', '.join(map(schema_template.format, SPLITS))}",
    )


def _explode_features_expr(features: Sequence[str]) -> str:
    cast_exprs = ", ".join(f"double({quoted(feature)})" for feature in features)
    return f"posexplode(array({cast_exprs})) AS (slot, value)"


def _leaf_id_expr(splits: Splits, node: int = 1) -> str:
    if node not in splits:
        return str(node)
    feature, threshold = splits[node]
    child_exprs = (
        f"{_leaf_id_expr(splits, 2 * node)}, {_leaf_id_expr(splits, 2 * node + 1)}"
    )
    return f"IF(double({quoted(feature)}) <= {double(threshold)}, {child_exprs})"


def _exact_score(candidate: Row) -> Fraction:
    left = [candidate[f"running_{name}"] for name in COUNT_COLUMNS]
    right = [
        candidate[f"total_{name}"] - count for name, count in zip(COUNT_COLUMNS, left)
    ]
    left_uplift, right_uplift = (
        Fraction(yt, nt) - Fraction(yc, nc) for nt, nc, yt, yc in (left, right)
    )
    return sum(left[:2]) * sum(right[:2]) * (left_uplift - right_uplift) ** 2
