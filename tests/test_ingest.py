from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from staylift.jobs.delivery_check import check_delivery
from staylift.operators.cleaning import Rules
from staylift.plans import quality
from tests import made_up
from tests.support import assert_same_rows

CLAIMS_HEADER = made_up.get_header("claims")

# Synthetic claims, in order: valid, early date, null code and invalid date (31 June).
SAMPLE_CLAIMS = [
    (1, "I10", "2025-07-02"),
    (2, "J00", "2025-06-01"),
    (3, None, "2025-07-02"),
    (4, "I10", "2025-06-31"),
]


def test_malformed_rows_are_quarantined_unchanged(spark, tmp_path):
    multiline_visit = (
        1,
        "https://example.org",
        "Sleep hygiene",
        "two\nlines",
        "2025-07-01",
    )
    data_dir = made_up.write_dataset(
        tmp_path, {"claims": SAMPLE_CLAIMS, "test_web_visits": [multiline_visit]}
    )
    results_df = quality.strict_load_check(spark, data_dir, f"{tmp_path}/out")
    rejected_tables = {
        row.table_name for row in results_df.collect() if not row.accepted
    }
    assert rejected_tables == {"claims", "test_web_visits"}
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine.parquet")
    for table_name, row in [
        ("claims", SAMPLE_CLAIMS[3]),
        ("test_web_visits", multiline_visit),
    ]:
        malformed_df = quarantine_df.filter(f"table_name = '{table_name}'")
        assert_same_rows(malformed_df.select(*made_up.get_header(table_name)), [row])


def test_check_delivery_detects_each_error_type(spark, tmp_path):
    # Synthetic CSV files covering each type of malformed input.
    csv_by_table = {
        "churn_labels": "churn,member_id\n0,7.0\n1,+7\n0,7\n1,\n",
        "claims": "member_id,icd_code\nx,I10\n1,I10,x\n2,I10\n",
        "app_usage": 'member_id,timestamp\n1,"soon\n',
        "web_visits": 'member_id,title\n1,"a\n""b"""\n',
    }
    for table_name, content in csv_by_table.items():
        (tmp_path / f"{table_name}.csv").write_text(content)
    assert_same_rows(
        check_delivery(spark, str(tmp_path), f"{tmp_path}/out"),
        [
            ("churn_labels", "key", False, 1, 3, 1),
            ("claims", "field_count", False, 2, 1, 1),
            ("app_usage", "quoting", False, None, None, None),
            ("web_visits", None, True, 0, 1, 1),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine.parquet"),
        [
            ("churn_labels", "key", "0,7.0"),
            ("claims", "key", "x,I10"),
            ("claims", "field_count", "1,I10,x"),
        ],
    )
