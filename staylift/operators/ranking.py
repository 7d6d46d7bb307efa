"""Outreach priority lists and score thresholds, ranked by descending score ``te``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from staylift.functions.sql import double, double_array_literal, is_finite
from staylift.functions.uplift import RETAINED_EXPR, VALID_FLAGS_CONDITION
from staylift.operators.ordering import (
    SortOrder,
    with_position_single_partition,
    with_position,
)
from staylift.operators.relational import aggregate
from staylift.sources.local import create_local_dataframe

SCORED_COLUMNS = ("member_id", "te", "outreach", "retained")
PRIORITY_LIST_COLUMNS = (
    "member_id",
    "te AS prioritization_score",
    "bigint(position) AS rank",
)

# Lists up to this size are merged from each partition's top rows. Longer lists need a full sort.
MAX_MERGED_LIST = 20_000

# The relative rank error of a cutoff is at most 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 10_000


def filter_rankable(scores: DataFrame) -> DataFrame:
    """Keep the rows with a non-null member ID and a finite score."""
    return scores.filter(f"member_id IS NOT NULL AND {is_finite('te')}")


def filter_observed(scores: DataFrame) -> DataFrame:
    """Keep the rankable rows with a known treatment and outcome, and add ``retained``."""
    return (
        filter_rankable(scores)
        .filter(VALID_FLAGS_CONDITION)
        .selectExpr("*", RETAINED_EXPR)
    )


def priority_order(scored: DataFrame) -> SortOrder:
    """Return a deterministic sort order: descending score, then member ID, then flags."""
    flags = ["outreach", desc("retained")] if "retained" in scored.columns else []
    return [desc("te"), "member_id", *flags]


def rank(scored: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Sort ``scored`` in priority order and add ``position`` and ``list_size``."""
    return with_position(scored, priority_order(scored), group_columns)


def priority_list(scored: DataFrame) -> DataFrame:
    """Return every row as ``member_id, prioritization_score, rank``, sorted by rank from 1 to N."""
    return rank(scored.select("member_id", "te")).selectExpr(*PRIORITY_LIST_COLUMNS)


def top_n(scored: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows of the ``priority_list``."""
    if n > MAX_MERGED_LIST:
        return priority_list(scored).filter(f"rank <= {n}")
    scores = scored.select("member_id", "te")
    order = priority_order(scores)
    return with_position_single_partition(
        scores.orderBy(*order).limit(n), order
    ).selectExpr(*PRIORITY_LIST_COLUMNS)


def get_max_score_per_member(scored: DataFrame) -> DataFrame:
    """Return the highest score for each member."""
    return aggregate(scored, ["member_id"], "max(te) AS te")


def contact_list(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Rank the distinct members scoring at least ``threshold``, or return no rows if it is None."""
    condition = "false" if threshold is None else f"te >= {double(threshold)}"
    return priority_list(get_max_score_per_member(scored.filter(condition)))


def estimate_score_cutoffs(scored: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return an approximate cutoff for each top percentage and the exact row count it selects."""
    probabilities = double_array_literal(1 - percent / 100 for percent in percents)
    n_rows, cutoffs = scored.selectExpr(
        "count(*)", f"percentile_approx(te, {probabilities}, {CUTOFF_ACCURACY})"
    ).first()
    rows = []
    if n_rows:
        target_counts = [(n_rows * percent + 99) // 100 for percent in percents]
        selected_counts = scored.selectExpr(
            *(f"count_if(te >= {double(cutoff)})" for cutoff in cutoffs)
        ).first()
        rows = zip(percents, target_counts, cutoffs, selected_counts)
    schema = "top_percent INT, target_rows BIGINT, cutoff DOUBLE, rows_selected BIGINT"
    return create_local_dataframe(scored.sparkSession, rows, schema)
