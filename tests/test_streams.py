"""Check that streaming output is unaffected by input batching, failures and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from staylift.operators.features import member_features
from staylift.plans import features_sql, streams, streams_sql
from staylift.plans.dataset import Dataset
from staylift.schema import WEB_VISITS
from staylift.sources.arrivals import read_file_stream
from staylift.sources.files import Folder
from staylift.streaming import campaign, ingest
from tests import made_up
from tests.support import assert_matches_sql, assert_same_rows, stop

N_BATCHES = 3
STREAMING_TABLES = (
    "app_usage",
    "web_visits",
    "claims",
    "campaign_scores",
    "test_churn_labels",
)


def write_input_batch(base_dir: Path, batch_id: int) -> str:
    """Append a third of each streaming table; static tables are written in full in the first batch."""
    tables = {
        name: (
            rows[batch_id::N_BATCHES]
            if name in STREAMING_TABLES
            else [] if batch_id else rows
        )
        for name, rows in made_up.make_edge_case_tables().items()
    }
    data_dir = made_up.write_dataset(base_dir / "data", tables, batch_id)
    if batch_id == N_BATCHES - 1:
        # Backdate the last batch to simulate old files that were only just moved into place.
        for late_file in Path(data_dir).glob(f"*/piece-{batch_id}.parquet"):
            os.utime(late_file, (1e9, 1e9))
    return data_dir


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a failure after a batch is written but before it is committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_ingest_web_visits, streams_sql.CLEAN_WEB_VISITS_SQL),
        (streams.stream_member_features, features_sql.MEMBER_FEATURES_SQL),
        (streams.stream_daily_activity, streams_sql.DAILY_ACTIVITY_SQL),
        (streams.stream_top_members, streams_sql.TOP_MEMBERS_SQL),
        (streams.stream_qini_by_band, streams_sql.QINI_BY_BAND_SQL),
    ],
    ids=["ingest", "features", "daily", "top", "qini"],
)
def test_output_matches_sql_after_each_batch_and_replay(spark, tmp_path, query, sql):
    output_dir = tmp_path / "output"
    for batch_id in range(N_BATCHES):
        data_dir = write_input_batch(tmp_path, batch_id)
        assert_matches_sql(query(spark, data_dir, str(output_dir)), data_dir, sql)
        if batch_id == 1:
            remove_last_checkpoint_commit(output_dir)


def test_failure_between_state_update_and_table_commit_loses_no_data(
    spark, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/output"
    streams.stream_daily_activity(spark, write_input_batch(tmp_path, 0), output_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "write_text", stop)
        streams.stream_daily_activity(spark, write_input_batch(tmp_path, 1), output_dir)
    data_dir = write_input_batch(tmp_path, 2)
    totals_df = streams.stream_daily_activity(spark, data_dir, output_dir)
    assert_matches_sql(totals_df, data_dir, streams_sql.DAILY_ACTIVITY_SQL)


def test_evicted_member_can_reenter_top_n_and_ties_break_by_member_id(spark, tmp_path):
    batches = [
        ([(5, 0.5), (6, 0.4), (7, 0.3)], [(5, 0.5, 1), (6, 0.4, 2)]),
        ([(4, 0.4), (5, 0.1)], [(5, 0.5, 1), (4, 0.4, 2)]),
        ([(7, 0.9), (7, 0.8)], [(7, 0.9, 1), (5, 0.5, 2)]),
    ]
    output_dir = f"{tmp_path}/output"
    for batch_id, (scores, expected) in enumerate(batches):
        tables = {"campaign_scores": [(*row, None, None) for row in scores]}
        dataset = Dataset(
            spark, made_up.write_dataset(tmp_path, tables, batch_id), streaming=True
        )
        campaign.start_top_members(
            dataset.rankable_scores(), output_dir, n=2
        ).awaitTermination()
        assert_same_rows(
            campaign.open_top_members_table(spark, output_dir).read(), expected
        )


def test_csv_stream_is_cleaned_per_file_and_quarantines_invalid_timestamps(
    spark, tmp_path
):
    # Synthetic visits: one valid, one with an invalid timestamp, and one both invalid and off-topic.
    visits = [
        (1, None, "Sleep hygiene", 'two\n"lines"', "2025-07-01 10:00:00"),
        (2, None, "Sleep hygiene", None, ""),
        (3, None, "Pottery", None, "soon"),
    ]
    header = made_up.get_header("web_visits")
    for index, visit in enumerate(visits):
        made_up.write_csv(tmp_path / "in" / f"{index}.csv", header, [visit])
    raw_df = read_file_stream(
        spark, f"{tmp_path}/in", WEB_VISITS.raw_schema, "csv", files_per_batch=1
    )
    output_dir = f"{tmp_path}/output"
    query = ingest.start_ingest(raw_df, WEB_VISITS, output_dir)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert [
        row.member_id
        for row in ingest.read_valid_rows(spark, WEB_VISITS, output_dir).collect()
    ] == [1]
    assert_same_rows(
        ingest.read_quarantined_rows(spark, WEB_VISITS, output_dir),
        [(2, "", "Sleep hygiene")],
    )
