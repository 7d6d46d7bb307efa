from pathlib import Path

import pytest

from staylift.jobs.activity_table import ActivityTable
from staylift.operators.activity import events_to_totals, merge_totals
from staylift.operators.features import build_activity_features, join_activity_features
from staylift.plans.dataset import Dataset
from staylift.plans.features_sql import MEMBER_FEATURES_SQL
from staylift.runtime import materialize
from staylift.schema import LABELS
from staylift.sources import stored_table
from staylift.sources.files import Folder
from staylift.sources.local import create_local_dataframe
from staylift.sources.stored_table import StoredTable
from tests.support import assert_matches_sql, assert_same_rows, stop

SCHEMA = "key INT, value STRING"


def test_upsert_replaces_all_rows_for_matching_keys_and_writes_only_changes(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.upsert(
        "a",
        create_local_dataframe(spark, [(1, "x"), (1, "x"), (2, "y"), (3, "z")], SCHEMA),
    )
    table.upsert(
        "b/c-d %",
        create_local_dataframe(spark, [(1, "new"), (4, "w"), (4, "w")], SCHEMA),
    )
    reopened = StoredTable(spark, str(tmp_path), ["key"])
    assert_same_rows(
        reopened.read(), [(1, "new"), (2, "y"), (3, "z"), (4, "w"), (4, "w")]
    )
    assert spark.read.parquet(f"{tmp_path}/data/commit=1").count() == 3
    assert reopened.has("b/c-d %")
    assert not reopened.has("b")


def test_compaction_merges_changes_and_deletes_only_current_writer_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    previous_writer = StoredTable(spark, str(tmp_path), ["key"], n_buckets=1)
    previous_writer.replace(
        "earlier run", create_local_dataframe(spark, [(9, "")], SCHEMA)
    )
    table = StoredTable(spark, str(tmp_path), ["key"])
    for batch_id in range(7):
        table.upsert(
            str(batch_id),
            create_local_dataframe(spark, [(batch_id % 3, str(batch_id))], SCHEMA),
        )
    reopened = StoredTable(spark, str(tmp_path), ["key"])
    assert_same_rows(reopened.read(), [(0, "6"), (1, "4"), (2, "5"), (9, "")])
    assert all(reopened.has(str(batch_id)) for batch_id in range(7))
    remaining_commits = {
        commit_dir.name for commit_dir in (tmp_path / "data").iterdir()
    }
    assert remaining_commits == {f"commit={number}" for number in (0, 6, 7)}
    assert reopened.superseded_paths() == [f"{tmp_path}/data/commit=0"]
    assert not any("commit=0" in file for file in reopened.read().inputFiles())


def test_single_key_update_reads_and_compacts_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 1)
    table = StoredTable(spark, str(tmp_path), ["key"], n_buckets=16)
    table.replace(
        "all",
        create_local_dataframe(spark, [(key, "old") for key in range(800)], SCHEMA),
    )
    update_df = create_local_dataframe(spark, [(5, "new")], SCHEMA)
    assert (
        len({Path(file).parent for file in table.read(near=update_df).inputFiles()})
        == 1
    )
    table.upsert("first", update_df)
    table.upsert("second", update_df)
    assert 1 < spark.read.parquet(f"{tmp_path}/data/commit=2").count() < 100
    assert_same_rows(
        table.read(), [(key, "new" if key == 5 else "old") for key in range(800)]
    )


def test_reading_table_without_commits_requires_schema(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), schema=SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_batches_merge_exactly_once_despite_replays_and_failures(
    spark, odd_data, tmp_path, monkeypatch
):
    events_df = materialize(Dataset(spark, odd_data).events())
    recent_df = events_df.filter("event_time >= '2025-07-05'")
    old_claims_df = events_df.filter("event_time < '2025-07-05' AND source = 'claims'")
    old_non_claims_df = events_df.filter(
        "event_time < '2025-07-05' AND source != 'claims'"
    )

    def reopen_table() -> ActivityTable:
        return ActivityTable(spark, str(tmp_path))

    assert reopen_table().merge("recent", recent_df)
    assert not reopen_table().merge("recent", recent_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", stop)
        reopen_table().merge("old claims", old_claims_df)
    assert_same_rows(reopen_table().read(), merge_totals(events_to_totals(recent_df)))

    assert reopen_table().merge("old others", old_non_claims_df)
    assert reopen_table().merge("old claims", old_claims_df)
    assert reopen_table().merge("nothing", events_df.filter("false"))
    assert not reopen_table().merge("recent", recent_df)
    assert_same_rows(reopen_table().read(), merge_totals(events_to_totals(events_df)))


def test_features_build_from_stored_totals_without_event_logs(
    spark, odd_data, tmp_path
):
    dataset = Dataset(spark, odd_data)
    table = ActivityTable(spark, str(tmp_path))
    table.merge("everything", dataset.events())
    features_df = join_activity_features(
        dataset.clean(LABELS), build_activity_features(table.read())
    )
    assert_matches_sql(features_df, odd_data, MEMBER_FEATURES_SQL)
