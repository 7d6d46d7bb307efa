"""Rankings, curves and evaluation metrics for a scored campaign with observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staylift.jobs.report import LIST_NAME, write_report
from staylift.operators import qini, qini_estimates, ranking, uplift
from staylift.plans.dataset import Dataset
from staylift.runtime import new_scratch_path
from staylift.schema import OUTREACH_SHARE, OUTREACH_SIZE
from staylift.sources.csv import write_csv

BUDGETS = (0.1, OUTREACH_SHARE, 0.3, OUTREACH_SIZE)
CONTACT_COSTS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5)
TOP_PERCENTS = (1, 5, 10, 16, 30, 50)


def priority_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank every scored row for outreach, and write the list as CSV."""
    ranked_df = ranking.priority_list(Dataset(spark, data_dir).rankable_scores())
    write_csv(ranked_df, output or new_scratch_path(spark, "priority-list"), LIST_NAME)
    return ranked_df


def top_n_members(
    spark: SparkSession, data_dir: str, n: int = OUTREACH_SIZE
) -> DataFrame:
    """Return the top ``n`` rows of the priority list for a fixed-size outreach campaign."""
    return ranking.top_n(Dataset(spark, data_dir).rankable_scores(), n)


def approx_score_cutoffs(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Estimate the score threshold for each outreach budget without ranking the rows."""
    return ranking.estimate_score_cutoffs(
        Dataset(spark, data_dir).rankable_scores(), percents
    )


def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incremental members retained versus members targeted at each distinct score."""
    return _build_qini_curve(spark, data_dir).points()


def qini_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the perfect and random Qini curves, which bound a useful model's curve."""
    return qini.compute_benchmark_curves(Dataset(spark, data_dir).observed_scores())


def qini_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized area under the ranking's Qini curve."""
    return _build_qini_curve(spark, data_dir).score().drop("n_scores")


def uplift_curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the uplift curve (AUUC) in excess of random targeting."""
    return _build_qini_curve(spark, data_dir).uplift_area()


def outreach_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the number of members to contact from the elbow of the Qini curve."""
    return _build_qini_curve(spark, data_dir).elbow()


def outreach_size_by_cost(
    spark: SparkSession, data_dir: str, costs: Sequence[float] = CONTACT_COSTS
) -> DataFrame:
    """Find the most profitable outreach size for each contact cost (a fraction of member value)."""
    return _build_qini_curve(spark, data_dir).most_profitable(costs)


def outreach_contact_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the distinct members up to the Qini curve's elbow, and write the list as CSV."""
    scored_df = Dataset(spark, data_dir).observed_scores()
    contacts_df = ranking.contact_list(
        scored_df, qini.QiniCurve.of(scored_df).elbow().first().threshold
    )
    write_csv(
        contacts_df, output or new_scratch_path(spark, "contact-list"), "contact_list"
    )
    return contacts_df


def uplift_at_k(
    spark: SparkSession, data_dir: str, budgets: Sequence[int | float] = BUDGETS
) -> DataFrame:
    """Compute retention uplift among the top-scored members for each budget."""
    return uplift.uplift_at_k(Dataset(spark, data_dir).observed_scores(), budgets)


def uplift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed uplift in each decile of the ranking."""
    return uplift.uplift_by_decile(Dataset(spark, data_dir).observed_scores())


def uplift_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the campaign report directory and return a one-row summary."""
    scored_df = Dataset(spark, data_dir).observed_scores()
    return write_report(
        scored_df, output or new_scratch_path(spark, "report")
    ).summary()


def approx_qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 101-point Qini curve for plotting, without a global sort."""
    return qini_estimates.estimate_curve(Dataset(spark, data_dir).observed_scores())


def approx_qini_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Qini score without a global sort, for frequent monitoring."""
    return qini_estimates.estimate_score(Dataset(spark, data_dir).observed_scores())


def qini_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 95% bootstrap interval around the Qini score, to tell a real gain from noise."""
    return qini_estimates.bootstrap_confidence_interval(
        Dataset(spark, data_dir).observed_scores()
    )


def _build_qini_curve(spark: SparkSession, data_dir: str) -> qini.QiniCurve:
    return qini.QiniCurve.of(Dataset(spark, data_dir).observed_scores())
