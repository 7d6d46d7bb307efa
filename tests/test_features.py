from datetime import date, datetime

import pandas as pd
import pytest

from staylift.jobs.backfill import backfill_features, read_backfill
from staylift.models.learners import with_feature_vector
from staylift.operators import code_features, features
from staylift.plans import features as plans
from staylift.plans.dataset import Dataset
from staylift.schema import CLAIMS, FOCUS_CODES, LABELS
from staylift.sources.local import create_local_dataframe
from tests import made_up
from tests.support import assert_same_rows

NO_EVENTS = (0, 100_000.0, 100_000.0)

# Synthetic data. Member 3 has no events, member 4 has no signup date, and member 9 has no label.
EXAMPLE_TABLES = {
    "churn_labels": [
        (1, "2025-01-01", 0, 1),
        (2, "2024-07-16", 1, 0),
        (3, "2025-06-16", 0, 0),
        (4, None, 1, 1),
    ],
    "app_usage": [
        (1, "session", "2025-07-15 23:00:00"),
        (1, "session", "2025-07-01 10:00:00"),
        (1, "session", "2025-07-15 23:00:00"),
        (2, None, "2025-07-10 00:00:00"),
        (2, "session", None),
        (9, "session", "2025-07-10 00:00:00"),
    ],
    "web_visits": [
        (
            1,
            "https://example.org/a",
            "Sleep hygiene",
            "rest, routine",
            "2025-07-02 08:00:00",
        ),
        (1, "https://example.org/b", "Unrelated topic", "x", "2025-07-14 20:00:00"),
        (2, None, "HbA1c targets", None, "2025-07-17 12:00:00"),
    ],
    "claims": [
        (1, "E11.9", "2025-07-03"),
        (1, "I10", "2025-07-12"),
        (2, "J00", "2025-06-30"),
        (2, None, "2025-07-12"),
    ],
    "test_churn_labels": [(1, "2025-01-01", 0, 1), (5, "2025-01-01", 0, 1)],
    "test_claims": [(5, "Q99", "2025-07-01")],
}


@pytest.fixture(scope="module")
def by_hand(tmp_path_factory) -> str:
    return made_up.write_dataset(tmp_path_factory.mktemp("by-hand"), EXAMPLE_TABLES)


def test_member_features_match_hand_computed_values(spark, by_hand):
    assert_same_rows(
        plans.member_features(spark, by_hand),
        [
            (1, 0, 1, 196, *(2, 13.0, 4.0), *(1, 13.0, 13.0), *(3, 14.0, 0.0)),
            (2, 1, 0, 365, *(1, 16.0, 16.0), *(1, -1.0, -1.0), *(1, 6.0, 6.0)),
            (3, 0, 0, 30, *NO_EVENTS * 3),
        ],
    )


def test_window_end_shifts_tenure_and_recency_without_filtering_events(spark, by_hand):
    features_df = plans.member_features(spark, by_hand, datetime(2025, 7, 10, 12))
    row = features_df.where("member_id = 1").first()
    assert (row.signup_date_dt, row.dx_count, row.last_dx_dt) == (190, 2, -1.0)


def test_supports_string_keys_and_extra_label_columns_as_features(spark, by_hand):
    tables = {
        name: df.selectExpr(
            "concat('m', member_id) AS member_id", "* EXCEPT (member_id)"
        )
        for name, df in Dataset(spark, by_hand).tables().items()
    }
    tables[LABELS.name] = tables[LABELS.name].selectExpr("*", "42 AS `age.years`")
    inputs_df = features.build_model_inputs(features.member_features(tables))
    assert features.get_feature_columns(inputs_df)[:3] == [
        "age.years",
        "signup_date_dt",
        "dx_count",
    ]
    assert inputs_df.where("member_id = 'm1'").first()[:6] == ("m1", 1, 1, 42, 196, 2)


def test_deduplicate_roster_keeps_earliest_signup(spark):
    early = datetime(2024, 1, 1)
    late = datetime(2025, 1, 1)
    rows = [(1, late, 1), (1, early, 5), (2, late, 3)]
    roster_df = create_local_dataframe(
        spark, rows, "member_id BIGINT, signup_date TIMESTAMP_NTZ, tier INT"
    )
    assert_same_rows(features.deduplicate_roster(roster_df), rows[1:])


def test_claims_pivot_writes_all_codes_and_column_mapping(spark, odd_data, tmp_path):
    plans.claims_pivot(spark, odd_data, str(tmp_path))
    wide_df = spark.read.parquet(f"{tmp_path}/claims_by_code.parquet")
    mapping_rows = spark.read.parquet(f"{tmp_path}/code_columns.parquet").collect()
    column_names = {
        (row.icd_code, row.measure): row.column_name for row in mapping_rows
    }
    measures = features.log_columns(CLAIMS)
    columns_by_code = {
        code: [column_names[code, measure] for measure in measures]
        for code, _ in column_names
    }
    assert set(columns_by_code) == {*made_up.CODES, *FOCUS_CODES} - {None}
    unpivoted_rows = [
        (row.member_id, code, *(row[column] for column in columns))
        for row in wide_df.collect()
        for code, columns in columns_by_code.items()
        if any(row[column] for column in columns)
    ]
    assert_same_rows(unpivoted_rows, plans.claims_by_code(spark, odd_data))


def test_both_splits_are_written_with_training_schema(spark, by_hand, tmp_path):
    plans.member_features_by_code(spark, by_hand, str(tmp_path))
    train_df = spark.read.parquet(f"{tmp_path}/train_features.parquet")
    test_df = spark.read.parquet(f"{tmp_path}/test_features.parquet")
    assert train_df.schema == test_df.schema
    count_columns = {
        column for column in test_df.columns if column.startswith("dx_count")
    }
    assert count_columns == {
        "dx_count_e11_9",
        "dx_count_i10",
        "dx_count_j00",
        "dx_count_z71_3",
    }
    assert {"churn", "signup_date_dt", "wv_count", "last_au_dt"} < set(test_df.columns)
    assert_same_rows(
        test_df.select("member_id", "last_dx_dt_j00"), [(1, 100_000.0), (5, 0.0)]
    )


def test_wide_table_focus_features_match_filtered_claims(spark, odd_data):
    tables = Dataset(spark, odd_data).tables()
    packed_df = code_features.member_features_by_code(tables, FOCUS_CODES)
    wide_df = code_features.as_model_features(packed_df, FOCUS_CODES)
    filtered_tables = {
        **tables,
        CLAIMS.name: code_features.filter_by_codes(tables[CLAIMS.name]),
    }
    assert_same_rows(
        wide_df.select("member_id", *code_features.FOCUS_FEATURES),
        features.member_features(filtered_tables).select(
            "member_id", *features.log_columns(CLAIMS)
        ),
    )
    base_df = features.member_features(tables)
    assert_same_rows(wide_df.select(*base_df.columns), base_df)


def test_sparse_feature_vectors_match_stored_columns(spark, odd_data, tmp_path):
    tables = Dataset(spark, odd_data).tables()
    codes = code_features.distinct_codes(tables[CLAIMS.name])
    packed_df = code_features.member_features_by_code(tables, codes)
    (stored_df,) = code_features.write_wide(packed_df, codes, str(tmp_path), "wide")
    columns = [column for code in codes for column in code_features.code_columns(code)]
    vector_rows = with_feature_vector(
        code_features.as_model_features(packed_df, codes), ["per_code"]
    ).collect()
    dense_rows = [(row.member_id, *row.features.tolist()) for row in vector_rows]
    assert_same_rows(stored_df.select("member_id", *columns), dense_rows)


def test_claims_pivot_handles_high_cardinality_codes(spark, tmp_path):
    claims = [(i % 7, f"C{i}", "2025-07-10") for i in range(3100)]
    plans.claims_pivot(
        spark, made_up.write_dataset(tmp_path, {"claims": claims}), f"{tmp_path}/out"
    )
    blocks = [
        pd.read_parquet(path) for path in (tmp_path / "out").glob("claims_by_code*")
    ]
    wide = pd.concat(
        [block.set_index(["member_id", "row_id"]) for block in blocks], axis=1
    )
    assert wide.shape == (7, 3 * (3100 + len(FOCUS_CODES)))
    assert wide.sum().sum() == 3100 * (1 + 6 + 6)
    assert all(wide[f"dx_count_c{i}"].idxmax()[0] == i % 7 for i in range(3100))


def test_backfill_fills_missing_partitions_and_overwrites_only_on_request(
    spark, by_hand, tmp_path
):
    dataset = Dataset(spark, by_hand)
    output_dir = str(tmp_path)
    labels_df = dataset.clean(LABELS)
    events_df = dataset.events()
    early, late = window_ends = [date(2025, 7, 2), date(2025, 7, 16)]

    def read_session_counts() -> list:
        stored_df = read_backfill(spark, output_dir, window_ends).where("member_id = 1")
        return [row.au_count for row in stored_df.orderBy("window_end").collect()]

    assert backfill_features(labels_df, events_df, [early], output_dir) == [early]
    # Simulate a partially written partition left by an interrupted run.
    (tmp_path / f"window_end={late}").mkdir()
    (tmp_path / f"window_end={late}" / "part-0.parquet").write_text(
        "made up, half written"
    )
    assert backfill_features(labels_df, events_df, window_ends, output_dir) == [late]
    assert backfill_features(labels_df, events_df, window_ends, output_dir) == []
    assert read_session_counts() == [1, 3]

    assert backfill_features(
        labels_df, events_df.union(events_df), [late], output_dir, replace=True
    ) == [late]
    assert read_session_counts() == [1, 6]
