"""Tests for jobs that write lists and reports, including their CLI entry points where available."""

from pathlib import Path

import pytest

from staylift import cli
from staylift.plans import campaign, campaign_sql
from staylift.schema import SPLITS, TABLES
from tests import made_up
from tests.support import assert_same_rows, read_csv_parts, run_sql

PRIORITY_LIST_HEADER = ["member_id", "prioritization_score", "rank"]


def write_input_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for split in SPLITS:
        for name in {table.name_in(split) for table in TABLES} & set(tables):
            made_up.write_csv(
                data_dir / split / f"{name}.csv", made_up.get_header(name), tables[name]
            )
    return str(data_dir)


def read_priority_list(path: Path) -> list[tuple]:
    header, records = read_csv_parts(path)
    assert header == PRIORITY_LIST_HEADER
    return [
        (int(member_id), float(score), int(rank)) for member_id, score, rank in records
    ]


def read_curves(report_dir: Path) -> list[tuple]:
    header, records = read_csv_parts(report_dir / "qini_curve.csv")
    assert header == ["curve", "n", "qini"]
    return [(curve, int(n), float(qini)) for curve, n, qini in records]


@pytest.mark.parametrize(
    ("query", "name", "sql"),
    [
        (campaign.priority_list, "top_n.csv", campaign_sql.PRIORITY_LIST_SQL),
        (
            campaign.outreach_contact_list,
            "contact_list.csv",
            campaign_sql.OUTREACH_CONTACT_LIST_SQL,
        ),
    ],
    ids=["priority", "contact"],
)
def test_list_is_written_in_rank_order_and_overwrites_only_its_own_output(
    spark, odd_data, small_data, tmp_path, query, name, sql
):
    (tmp_path / "notes.txt").write_text("somebody else's file")
    for data_dir in (odd_data, small_data):
        query(spark, data_dir, str(tmp_path))
        assert (
            read_priority_list(tmp_path / name)
            == run_sql(data_dir, f"{sql} ORDER BY rank").fetchall()
        )
    assert (tmp_path / "notes.txt").exists()


def test_report_overwrites_previous_output(spark, odd_data, empty_data, tmp_path):
    report_dir = tmp_path / "not" / "there"
    for data_dir in (odd_data, empty_data):
        summary = campaign.uplift_report(spark, data_dir, str(report_dir)).first()
        expected_ranking = run_sql(
            data_dir,
            f"{campaign_sql.rank_by_score(campaign_sql.OBSERVED_SCORES_SQL)} ORDER BY rank",
        )
        curves_sql = f"""SELECT 'model', n, qini FROM ({campaign_sql.QINI_CURVE_SQL})
            UNION ALL ({campaign_sql.QINI_BENCHMARKS_SQL})"""
        assert (
            read_priority_list(report_dir / "top_n.csv") == expected_ranking.fetchall()
        )
        assert_same_rows(
            read_curves(report_dir), run_sql(data_dir, curves_sql).fetchall()
        )
        assert (report_dir / "report.txt").read_text() == summary.report_line + "\n"
        (report_dir / "top_n.csv" / "part-99999.csv").write_text(
            "made up: left by a stopped run"
        )
    assert summary.report_line == "AUUC Score: nan"


def test_cli_lists_and_runs_builtin_queries(spark, odd_data, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "95% bootstrap" in " ".join(capsys.readouterr().out.split())

    folder_args = ["--data-folder", odd_data, "--output-folder", str(tmp_path)]
    cli.main(["query", "priority_list", *folder_args])
    result_df = spark.read.parquet(f"{tmp_path}/priority_list/result.parquet")
    assert_same_rows(
        result_df, read_priority_list(tmp_path / "priority_list" / "top_n.csv")
    )
