"""Score members with a saved model as their records arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylift.jobs.training import load_model
from staylift.operators.activity import events_to_totals
from staylift.operators.features import build_activity_features, join_activity_features
from staylift.runtime import cached, new_scratch_path
from staylift.schema import WINDOW_END
from staylift.sources.files import Folder
from staylift.sources.local import create_local_dataframe
from staylift.sources.stored_table import StoredTable
from staylift.streaming.batches import start

SCORE_SCHEMA = "member_id BIGINT, signup_date_dt BIGINT, te DOUBLE"


def start_scoring(
    members: DataFrame,
    events: DataFrame,
    model_path: str,
    output_path: str,
    window_end: date = WINDOW_END,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a score for each row of the cleaned ``members`` stream, exactly once.

    The static ``events`` are pre-aggregated per member before the stream starts, so no batch
    scans the logs. Each batch reads only its members' buckets and writes to its own partition,
    which is overwritten on replay.
    """
    model = load_model(model_path)
    spark = events.sparkSession
    activity_table = StoredTable(
        spark, new_scratch_path(spark, "scoring"), ["member_id"]
    )
    activity_table.replace(
        "logs", build_activity_features(events_to_totals(events), window_end)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scored_df = model.transform(
                join_activity_features(
                    batch_df, activity_table.read(near=batch_df), window_end
                )
            )
            writer = scored_df.select("member_id", "signup_date_dt", "te").write
            writer.parquet(f"{output_path}/data/batch={batch_id}", mode="overwrite")

    return start(
        members.writeStream.foreachBatch(score_batch), output_path, trigger_interval
    )


def read_scores(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the scores written so far."""
    if not Folder(spark, output_path).exists("data"):
        return create_local_dataframe(spark, [], SCORE_SCHEMA)
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{output_path}/data").drop("batch")
