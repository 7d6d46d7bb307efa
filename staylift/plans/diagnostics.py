"""Exploratory outreach diagnostics to run before fitting a treatment effect model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staylift.operators import diagnostics, uplift
from staylift.plans.dataset import Dataset
from staylift.schema import CLAIMS, SPLITS, WEB_VISITS

PERCENTILES = (1, 25, 50, 75, 99)


def average_outreach_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention with and without outreach, uplift and its standard error per split."""
    dataset = Dataset(spark, data_dir)
    return uplift.estimate_average_effect(
        dataset.both_splits(dataset.outcomes), {"split": SPLITS}
    )


def treatment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure covariate balance between treated and untreated members for each feature."""
    return diagnostics.treatment_balance(Dataset(spark, data_dir).inputs())


def split_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's train and test distributions to distinguish drift from overfitting."""
    return diagnostics.split_drift(Dataset(spark, data_dir).all_inputs())


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each feature's quantiles in both splits to detect outliers before training."""
    return diagnostics.feature_quantiles(
        Dataset(spark, data_dir).all_inputs(), percents
    )


def uplift_by_feature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed uplift by quintile for each feature."""
    return diagnostics.uplift_by_band(Dataset(spark, data_dir).inputs())


def uplift_by_code_and_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed uplift by diagnosis code and by visited page title."""
    dataset = Dataset(spark, data_dir)
    return uplift.uplift_by_detail(
        dataset.outcomes(), dataset.events(logs=[CLAIMS, WEB_VISITS])
    )


def feature_qini_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Qini score of ranking by each feature alone, as a baseline for models."""
    return diagnostics.qini_screen(Dataset(spark, data_dir).all_inputs())
