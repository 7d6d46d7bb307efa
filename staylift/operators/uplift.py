"""Observed uplift (treated minus untreated retention rate) by population segment."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from staylift.functions.sql import floor_fraction
from staylift.functions.uplift import ROW_COUNTS, SUMMED_COUNTS
from staylift.operators.ordering import (
    compute_partition_offsets,
    compute_quantile_edges,
    with_bucket,
)
from staylift.operators.ranking import SCORED_COLUMNS, rank
from staylift.operators.relational import Groups, aggregate, aggregate_with_empty_groups

# Ranking partition key per strategy: one global ranking, or one per treatment arm.
STRATEGIES = {"overall": "-1L", "by_group": "bigint(outreach)"}

# Each slice boundary requires sorting one bucket: about 1 / SLICING_BUCKETS of the rows, plus ties.
SLICING_BUCKETS = 256

UPLIFT_COLUMNS = (*SUMMED_COUNTS.arms(), f"{SUMMED_COUNTS.uplift} AS uplift")


def uplift_at_k(
    scored_df: DataFrame,
    budgets: Sequence[int | float],
    strategies: Sequence[str] = tuple(STRATEGIES),
    groups: Groups | None = None,
) -> DataFrame:
    """Compute uplift among the top-k ranked rows for each strategy and budget.

    An integer budget is a row count, and a float is a fraction of the ranking. ``overall`` ranks
    all rows together; ``by_group`` takes the top k of each treatment arm separately.
    """
    groups = groups or {}
    cutoff_exprs = dict(map(_parse_budget, budgets))
    strategy_args = ", ".join(
        f"'{strategy}', {STRATEGIES[strategy]}" for strategy in strategies
    )
    stacked_df = _with_score_bucket(
        scored_df.select(*groups, *SCORED_COLUMNS)
    ).selectExpr("*", f"stack({len(strategies)}, {strategy_args}) AS (strategy, list)")
    runs_df = _build_slice_runs(
        stacked_df,
        [*groups, "strategy", "list"],
        lambda position: " + ".join(
            f"int({position} > {cutoff})" for cutoff in cutoff_exprs.values()
        ),
    )
    cutoff_args = ", ".join(f"'{k}', {cutoff}" for k, cutoff in cutoff_exprs.items())
    top_k_df = runs_df.selectExpr(
        "*", f"stack({len(cutoff_exprs)}, {cutoff_args}) AS (k, top)"
    ).filter("position <= top")
    return aggregate_with_empty_groups(
        top_k_df,
        {**groups, "strategy": strategies, "k": list(cutoff_exprs)},
        *UPLIFT_COLUMNS,
    )


def uplift_by_decile(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed uplift in each decile of the priority list."""

    def decile_expr(position: str) -> str:
        return f"int(({position} - 1) * 10 div list_size + 1)"

    runs_df = _build_slice_runs(
        _with_score_bucket(scored_df.select(*SCORED_COLUMNS)), [], decile_expr
    )
    return aggregate(
        runs_df.selectExpr("*", f"{decile_expr('position')} AS decile"),
        ["decile"],
        *SUMMED_COUNTS.arms(),
        "min(min_te) AS min_te",
        "max(max_te) AS max_te",
        f"sum(sum_te) / {SUMMED_COUNTS.n} AS mean_te",
        f"{SUMMED_COUNTS.uplift} AS uplift",
    )


def estimate_average_effect(outcomes_df: DataFrame, groups: Groups) -> DataFrame:
    """Compute each arm's retention rate, the uplift and its standard error for each group."""
    rates_df = aggregate_with_empty_groups(
        outcomes_df.selectExpr(*groups, *ROW_COUNTS.named()),
        groups,
        *SUMMED_COUNTS.arms(),
        f"{SUMMED_COUNTS.treated_rate} AS retention_treated",
        f"{SUMMED_COUNTS.untreated_rate} AS retention_untreated",
        f"{SUMMED_COUNTS.uplift} AS uplift",
    )
    variance_exprs = (
        f"try_divide(retention_{arm} * (1 - retention_{arm}), n_{arm})"
        for arm in ("treated", "untreated")
    )
    return rates_df.selectExpr("*", f"sqrt({' + '.join(variance_exprs)}) AS std_error")


def estimate_ipw_effect(outcomes_df: DataFrame) -> DataFrame:
    """Estimate the average treatment effect using inverse propensity weighting (IPW).

    Weighting corrects for selection bias in who was contacted. Requires a ``propensity`` column.
    An arm's effective sample size is the number of equally weighted rows with the same precision.
    """
    weighted_df = outcomes_df.selectExpr(
        "outreach",
        "retained",
        "IF(outreach = 1, 1 / propensity, NULL) AS treated",
        "IF(outreach = 0, 1 / (1 - propensity), NULL) AS untreated",
    )
    arms = ("treated", "untreated")
    return weighted_df.selectExpr(
        "count_if(outreach = 1) AS n_treated",
        "count_if(outreach = 0) AS n_untreated",
        *(f"sum({arm} * retained) / sum({arm}) AS retention_{arm}" for arm in arms),
        "retention_treated - retention_untreated AS uplift",
        *(
            f"pow(sum({arm}), 2) / sum({arm} * {arm}) AS effective_{arm}"
            for arm in arms
        ),
    )


def uplift_by_propensity(outcomes_df: DataFrame, n_buckets: int = 20) -> DataFrame:
    """Compute arm sizes and uplift in equal-width ``propensity`` buckets.

    A ``treated_share`` near ``mean_propensity`` shows that the propensities are calibrated.
    """
    bucket_expr = f"least(floor(propensity * {n_buckets}), {n_buckets - 1}) / {n_buckets} AS propensity_from"
    return aggregate(
        outcomes_df.filter("propensity IS NOT NULL").selectExpr(
            bucket_expr, "propensity", *ROW_COUNTS.named()
        ),
        ["propensity_from"],
        "avg(propensity) AS mean_propensity",
        "avg(nt) AS treated_share",
        *UPLIFT_COLUMNS,
    )


def uplift_by_detail(outcomes_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compute uplift among members with each diagnosis code or page title, ignoring repeat events.

    Outcomes are pre-aggregated and events deduplicated before the join, which limits each member's
    fan-out to the number of result rows.
    """
    member_counts_df = aggregate(
        outcomes_df.selectExpr("member_id", *ROW_COUNTS.named()),
        ["member_id"],
        *SUMMED_COUNTS.named(),
    )
    details_df = events_df.select("member_id", "source", "detail").distinct()
    return aggregate(
        details_df.join(member_counts_df, "member_id"),
        ["source", "detail"],
        *UPLIFT_COLUMNS,
    )


def _parse_budget(k: int | float) -> tuple[str, str]:
    """Return a budget's label and a SQL expression for the number of rows it selects."""
    if isinstance(k, float):
        return f"{100 * k:g}%", floor_fraction("list_size", k)
    return str(k), f"{k}L"


def _with_score_bucket(scored_df: DataFrame) -> DataFrame:
    return with_bucket(
        scored_df, "te", compute_quantile_edges(scored_df, "te", SLICING_BUCKETS)
    )


def _build_slice_runs(
    bucketed_df: DataFrame,
    partition_keys: Sequence[str],
    slice_expr: Callable[[str], str],
) -> DataFrame:
    """Aggregate each ranking into runs of consecutive rows that never cross a slice boundary.

    ``slice_expr`` builds the SQL that maps a position to its slice. A score bucket within a single
    slice becomes one run, so only the few boundary buckets are sorted, yielding one run per row. A
    run has its start ``position``, ``list_size``, the four counts, and the min, max and sum of ``te``.
    """
    bucket_keys = [*partition_keys, "band"]
    score_aggs = ("min", "max", "sum")
    bucket_totals_df = aggregate(
        bucketed_df.selectExpr("*", *ROW_COUNTS.named()),
        bucket_keys,
        "count(*) AS n",
        *SUMMED_COUNTS.named(),
        *(f"{agg}(te) AS {agg}_te" for agg in score_aggs),
    )
    bucket_runs_df = compute_partition_offsets(
        bucket_totals_df, partition_keys, "band", ["n"], descending=True
    ).selectExpr("*", "before_n + 1 AS position", "total_n AS list_size")
    crosses_boundary = f"{slice_expr('position')} != {slice_expr('before_n + n')}"
    boundary_buckets_df = broadcast(
        bucket_runs_df.filter(crosses_boundary).select(
            *bucket_keys, "before_n", "total_n"
        )
    )
    row_runs_df = rank(
        bucketed_df.join(boundary_buckets_df, bucket_keys), bucket_keys
    ).selectExpr(
        *partition_keys,
        "before_n + position AS position",
        "total_n AS list_size",
        *ROW_COUNTS.named(),
        *(f"te AS {agg}_te" for agg in score_aggs),
    )
    return row_runs_df.union(
        bucket_runs_df.filter(f"NOT ({crosses_boundary})").select(*row_runs_df.columns)
    )
