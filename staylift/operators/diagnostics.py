"""Per-feature diagnostics: covariate balance, drift, quantiles and model-free uplift.

Inputs come from ``features.build_model_inputs``, with a ``split`` column where splits are compared.
All features are processed in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylift.functions.sql import double_array_literal, quoted
from staylift.functions.uplift import COUNT_COLUMNS, ROW_COUNTS, SUMMED_COUNTS
from staylift.operators.features import get_feature_columns, log_columns
from staylift.operators.ordering import compute_running_totals
from staylift.operators.qini import (
    PREVIOUS_COUNTS,
    STEP_COUNTS,
    TOTAL_COUNTS,
    QiniCurve,
)
from staylift.operators.relational import aggregate, aggregate_with_empty_groups
from staylift.operators.uplift import UPLIFT_COLUMNS
from staylift.runtime import materialize
from staylift.schema import LOGS, SPLITS

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

COUNT_COLUMN_BY_AGE = {
    age: count for count, *ages in map(log_columns, LOGS) for age in ages
}


def treatment_balance(inputs: DataFrame) -> DataFrame:
    """Return each feature's mean per treatment arm and the standardized mean difference."""
    features = get_feature_columns(inputs)
    values = _unpivot_features(
        _nullify_imputed_ages(inputs, ["outreach"]), ["outreach"]
    ).selectExpr(
        "feature",
        "IF(outreach = 1, value, NULL) AS treated",
        "IF(outreach = 0, value, NULL) AS untreated",
    )
    arms = ("treated", "untreated")
    # Force a constant arm's variance to zero, since merging partial variances adds rounding error.
    variance_sum = " + ".join(
        f"var_samp({arm}) * int(min({arm}) < max({arm}))" for arm in arms
    )
    return aggregate_with_empty_groups(
        values,
        {"feature": features},
        *(f"count({arm}) AS n_{arm}" for arm in arms),
        *(f"avg({arm}) AS mean_{arm}" for arm in arms),
        f"try_divide(avg(treated) - avg(untreated), sqrt(({variance_sum}) / 2)) AS std_difference",
    )


def feature_quantiles(inputs: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return approximate percentiles of each feature in each split."""
    features = [quoted(feature) for feature in get_feature_columns(inputs)]
    probabilities = double_array_literal(percent / 100 for percent in percents)
    quantiles = aggregate(
        _nullify_imputed_ages(inputs, ["split"]),
        ["split"],
        *(
            f"""named_struct('n_values', count({feature}), 'estimates',
                percentile_approx({feature}, {probabilities}, {QUANTILE_ACCURACY})) AS {feature}"""
            for feature in features
        ),
    )
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percents))}), spread.estimates)"
    )
    return (
        quantiles.unpivot("split", features, "feature", "spread")
        .selectExpr("*", f"explode({percentile_map}) AS (pct, estimate)")
        .select("split", "feature", "pct", "spread.n_values", "estimate")
    )


def split_drift(inputs: DataFrame) -> DataFrame:
    """Return each feature's train/test Kolmogorov-Smirnov statistic and the value where it occurs."""
    counts = _uplift_counts_by_feature_value(inputs, ["split"]).selectExpr(
        "feature",
        "value",
        *(f"IF(split = '{split}', {STEP_COUNTS.n}, 0L) AS {split}" for split in SPLITS),
    )
    # Compare the empirical CDFs over a common denominator so that rounding cannot break ties.
    gap_expr = """abs(CAST(running_train AS DECIMAL(18)) * CAST(total_test AS DECIMAL(18))
        - CAST(running_test AS DECIMAL(18)) * CAST(total_train AS DECIMAL(18)))"""
    max_gaps = aggregate_with_empty_groups(
        compute_running_totals(counts, "value", SPLITS, ["feature"]).selectExpr(
            "*", f"{gap_expr} AS gap"
        ),
        {"feature": get_feature_columns(inputs)},
        *(f"coalesce(sum({split}), 0L) AS n_{split}" for split in SPLITS),
        "max(gap) AS gap",
        "max_by(value, struct(gap, -value)) AS value",
    )
    return max_gaps.selectExpr(
        "feature",
        "n_train",
        "n_test",
        "try_divide(double(gap), double(n_train) * n_test) AS max_gap",
        "IF(n_train > 0 AND n_test > 0, value, NULL) AS at_value",
    )


def uplift_by_band(inputs: DataFrame, n_bands: int = 5) -> DataFrame:
    """Return the observed uplift per quantile band of each feature. Tied values share a band."""
    steps = compute_running_totals(
        _uplift_counts_by_feature_value(inputs, []), "value", COUNT_COLUMNS, ["feature"]
    )
    return aggregate(
        steps.selectExpr(
            "*",
            f"int({n_bands} * {PREVIOUS_COUNTS.n} div {TOTAL_COUNTS.n} + 1) AS band",
        ),
        ["feature", "band"],
        "min(value) AS min_value",
        "max(value) AS max_value",
        *UPLIFT_COLUMNS,
    )


def qini_screen(inputs: DataFrame) -> DataFrame:
    """Return the Qini score of ranking by each feature alone, per sort direction and split."""
    rankings = _uplift_counts_by_feature_value(inputs, ["split"]).selectExpr(
        "*", "stack(2, 'high_first', value, 'low_first', -value) AS (direction, te)"
    )
    groups = {
        "split": SPLITS,
        "feature": get_feature_columns(inputs),
        "direction": ("high_first", "low_first"),
    }
    return (
        QiniCurve.of_counts(rankings, groups)
        .score()
        .select(*groups, "n_scores", "qini_score")
    )


def _nullify_imputed_ages(inputs: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Cast the features to double and replace ages imputed for missing activity with null."""
    feature_exprs = []
    for name in get_feature_columns(inputs):
        is_observed = (
            f"{COUNT_COLUMN_BY_AGE[name]} > 0"
            if name in COUNT_COLUMN_BY_AGE
            else "true"
        )
        feature_exprs.append(
            f"IF({is_observed}, double({quoted(name)}), NULL) AS {quoted(name)}"
        )
    return inputs.selectExpr(*id_columns, *feature_exprs)


def _unpivot_features(inputs: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    features = [quoted(feature) for feature in get_feature_columns(inputs)]
    numeric_df = inputs.selectExpr(
        *id_columns, *(f"double({name}) AS {name}" for name in features)
    )
    return numeric_df.unpivot(list(id_columns), features, "feature", "value")


def _uplift_counts_by_feature_value(
    inputs: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Aggregate the four uplift counts by feature and value, and materialize them for reuse."""
    values = _unpivot_features(inputs, [*group_columns, "outreach", "retained"])
    counts = values.selectExpr("*", *ROW_COUNTS.named())
    return materialize(
        aggregate(counts, [*group_columns, "feature", "value"], *SUMMED_COUNTS.named())
    )
