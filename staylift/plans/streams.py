"""Streaming jobs that run until all available files in a dataset have been processed.

Each job returns its output table. Rerunning with the same ``output`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylift.jobs.training import has_model
from staylift.plans.dataset import Dataset
from staylift.plans.modelling import fit_and_save_model
from staylift.runtime import materialize, new_scratch_path
from staylift.schema import LABELS, TEST, WEB_VISITS
from staylift.streaming import activity, campaign, ingest, scoring


def stream_ingest_web_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and append health page visits as their files arrive."""
    streaming_dataset = Dataset(spark, data_dir, streaming=True)
    output = output or new_scratch_path(spark, "web-visits")
    raw_df = streaming_dataset.raw(WEB_VISITS)
    ingest.start_ingest(
        raw_df, WEB_VISITS, output, streaming_dataset.rules
    ).awaitTermination()
    return ingest.read_valid_rows(spark, WEB_VISITS, output)


def stream_member_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the feature table from the three event logs."""
    events_df = Dataset(spark, data_dir, streaming=True).events()
    labels_df = Dataset(spark, data_dir).clean(LABELS)
    output = output or new_scratch_path(spark, "member-features")
    activity.start_member_features(events_df, labels_df, output).awaitTermination()
    return activity.open_feature_table(spark, output).read()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count events and active members per log and day, updating the counts as late data arrives."""
    events_df = Dataset(spark, data_dir, streaming=True).events()
    output = output or new_scratch_path(spark, "daily-activity")
    activity.start_daily_activity(events_df, output).awaitTermination()
    return activity.open_daily_activity_table(spark, output).read()


def stream_top_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the table of highest-scoring members."""
    scored_df = Dataset(spark, data_dir, streaming=True).rankable_scores()
    output = output or new_scratch_path(spark, "top-members")
    campaign.start_top_members(scored_df, output).awaitTermination()
    return campaign.open_top_members_table(spark, output).read()


def stream_qini_by_band(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update a campaign's Qini curve over fixed score bands as outcomes arrive."""
    scored_df = Dataset(spark, data_dir, streaming=True).observed_scores()
    output = output or new_scratch_path(spark, "qini-by-band")
    campaign.start_qini_by_band(scored_df, output).awaitTermination()
    return campaign.open_curve_table(spark, output).read()


def stream_score_members(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Score test members as they arrive, using the model in ``model_folder``.

    ``model_folder`` defaults to ``output``. In that case, a model is fit before the stream starts
    if none has been saved there yet.
    """
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "member-scores")
    if model_folder is None and not has_model(spark, output):
        fit_and_save_model(materialize(dataset.inputs()), output=output)
    model_folder = model_folder or output
    roster_df = Dataset(spark, data_dir, streaming=True).roster(TEST)
    scoring.start_scoring(
        roster_df, dataset.events(TEST), model_folder, output
    ).awaitTermination()
    return scoring.read_scores(spark, output)
