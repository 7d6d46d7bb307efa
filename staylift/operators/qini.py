"""Exact Qini curves: incremental members retained against members targeted, by descending score.

Rows have a finite score ``te`` and the 0/1 flags ``outreach`` and ``retained``. A curve starts at
(0, 0) and has one point for each distinct score, so tied rows share a point. See Radcliffe,
"Using control groups to target on predicted lift" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from staylift.functions.sql import double_array_literal
from staylift.functions.uplift import (
    COUNT_COLUMNS,
    ROW_COUNTS,
    SUMMED_COUNTS,
    UpliftCounts,
)
from staylift.operators.ordering import compute_running_totals
from staylift.operators.relational import Groups, aggregate_with_empty_groups

# Counts for each step of the curve: at its score, at or above it, strictly above it, and overall.
# The previous point can be derived from the same row, so computing areas needs no lag window.
STEP_COUNTS = UpliftCounts.of("{0}")
CUMULATIVE_COUNTS = UpliftCounts.of("running_{0}")
PREVIOUS_COUNTS = UpliftCounts.of("(running_{0} - {0})")
TOTAL_COUNTS = UpliftCounts.of("total_{0}")

STEP_AREA = f"{STEP_COUNTS.n} * ({PREVIOUS_COUNTS.qini} + {CUMULATIVE_COUNTS.qini}) / 2"

# Gaps are compared at this resolution, relative to the row count, to ignore floating-point error.
GAP_RESOLUTION = 1e-13


@dataclass(frozen=True)
class QiniCurve:
    """The steps of a single Qini curve, or of one curve per group for a small number of groups."""

    steps: DataFrame
    within: Groups = field(default_factory=dict)

    @classmethod
    def of(cls, scored: DataFrame, within: Groups | None = None) -> QiniCurve:
        """Build the curve from scored rows. The input is read three times."""
        return cls.of_counts(
            scored.selectExpr(*(within or ()), "te", *ROW_COUNTS.named()), within
        )

    @classmethod
    def of_counts(cls, counts: DataFrame, within: Groups | None = None) -> QiniCurve:
        """Build the curve from pre-aggregated rows with a score and the four uplift counts."""
        within = within or {}
        return cls(
            compute_running_totals(
                counts, "te", COUNT_COLUMNS, within, descending=True
            ),
            within,
        )

    def points(self) -> DataFrame:
        """Return every point of a single curve, with its ``threshold`` and cumulative counts."""
        origin = self.steps.sparkSession.range(1, numPartitions=1).selectExpr(
            "0L", "double(NULL)", *["0L"] * len(COUNT_COLUMNS), "0D"
        )
        return self.steps.selectExpr(
            f"{CUMULATIVE_COUNTS.n} AS n",
            "te AS threshold",
            *CUMULATIVE_COUNTS.named(),
            f"{CUMULATIVE_COUNTS.qini} AS qini",
        ).union(origin)

    def score(self) -> DataFrame:
        """Return the normalized area under each curve: 0 for random targeting and 1 for perfect.

        The score is null when no ranking could beat random. ``n_scores`` counts distinct scores.
        """
        areas = aggregate_with_empty_groups(
            self.steps,
            self.within,
            "count(te) AS n_scores",
            f"coalesce(sum({STEP_AREA}), 0D) AS model_area",
            *SUMMED_COUNTS.named(),
        ).selectExpr("*", f"{STEP_COUNTS.n} * {STEP_COUNTS.qini} / 2 AS random_area")
        return areas.selectExpr(
            *self.within,
            "n_scores",
            f"{STEP_COUNTS.n} AS n_rows",
            "model_area",
            f"random_area + {STEP_COUNTS.perfect_lead} AS perfect_area",
            "random_area",
            f"try_divide(model_area - random_area, {STEP_COUNTS.perfect_lead}) AS qini_score",
        )

    def uplift_area(self) -> DataFrame:
        """Return the area under the uplift curve (retention rate difference times rows targeted)."""
        areas = aggregate_with_empty_groups(
            self.steps,
            self.within,
            f"{SUMMED_COUNTS.n} AS n_rows",
            f"coalesce(sum({STEP_COUNTS.n} * ({PREVIOUS_COUNTS.gain} + {CUMULATIVE_COUNTS.gain}) / 2), 0D) AS model_area",
            f"{SUMMED_COUNTS.n} * {SUMMED_COUNTS.gain} / 2 AS random_area",
        )
        return areas.selectExpr(
            "*", "try_divide(model_area - random_area, double(n_rows) * n_rows) AS auuc"
        )

    def elbow(self) -> DataFrame:
        """Return the point of a single curve with the largest gap above random targeting.

        Ties are broken by the smallest outreach size. Beyond this point, additional contacts gain
        no more on average than randomly chosen ones.
        """
        points = self.steps.selectExpr(
            f"{CUMULATIVE_COUNTS.n} AS outreach_size",
            f"{CUMULATIVE_COUNTS.n} / {TOTAL_COUNTS.n} AS share",
            "te AS threshold",
            f"{CUMULATIVE_COUNTS.qini} AS qini",
            f"qini - share * {TOTAL_COUNTS.qini} AS gap",
            f"bigint(rint(gap / {TOTAL_COUNTS.n} / {GAP_RESOLUTION})) AS lead",
        )
        origin = points.sparkSession.range(1, numPartitions=1).selectExpr(
            "0L", "0D", "double(NULL)", "0D", "0D", "0L"
        )
        return (
            points.union(origin)
            .orderBy(desc("lead"), "outreach_size")
            .limit(1)
            .drop("lead")
        )

    def most_profitable(self, costs: Sequence[float]) -> DataFrame:
        """Return the point of a single curve that maximizes net gain for each cost per contact.

        Costs are in units of a retained member's value: at 0.05, one retained member pays for twenty
        contacts. Only points with rows in both arms are considered, since uplift is otherwise
        undefined. If no point has a positive net gain, the size is 0 and the threshold is null.
        """
        points = self.steps.selectExpr(
            f"explode({double_array_literal(costs)}) AS cost",
            "te",
            f"{CUMULATIVE_COUNTS.n} AS n",
            f"{CUMULATIVE_COUNTS.uplift} * {CUMULATIVE_COUNTS.n} AS gain",
        ).selectExpr("*", "gain - cost * n AS net")
        best_expr = "max_by(struct(n, te, gain, net), struct(net, -n)) AS best"
        return aggregate_with_empty_groups(
            points.filter("net > 0"), {"cost": costs}, best_expr
        ).selectExpr(
            "cost",
            "coalesce(best.n, 0L) AS outreach_size",
            "best.te AS threshold",
            "coalesce(best.gain, 0D) AS extra_retained",
            "coalesce(best.net, 0D) AS net_gain",
        )


def compute_benchmark_curves(scored: DataFrame) -> DataFrame:
    """Return the ``perfect`` and ``random`` curves as ``curve, n, qini``.

    The perfect ranking puts treated retained rows first and untreated retained rows last, so both
    curves can be derived from the four uplift counts.
    """
    totals = scored.selectExpr(*ROW_COUNTS.named()).selectExpr(*SUMMED_COUNTS.named())
    vertices_expr = f"""stack(6,
        'perfect', 0L, 0D,
        'perfect', yt, double(yt),
        'perfect', {STEP_COUNTS.n} - yc, double(yt),
        'perfect', {STEP_COUNTS.n}, {STEP_COUNTS.qini},
        'random', 0L, 0D,
        'random', {STEP_COUNTS.n}, {STEP_COUNTS.qini}) AS (curve, n, qini)"""
    return totals.selectExpr(vertices_expr).distinct()
