import gzip
import random

import pytest

from staylift.sources.csv import find_tables, inferred_type, read_csv, write_csv
from staylift.sources.local import create_local_dataframe
from tests import made_up
from tests.support import assert_same_rows, configured

# Synthetic values that cover CSV parsing edge cases.
EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "null",
        "#x",
        "é😀",
    ),
    *(
        "\n",
        "two\nlines",
        "a\n\nb\n",
        '"\n"',
        'x\n1,"looks like a record",2\ny',
        "cr\rlf\r\nend",
    ),
]
HEADER = ["id", "a", "b"]


def make_edge_case_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (str(row_id), *rng.choices(EDGE_CASE_VALUES, k=2)) for row_id in range(n_rows)
    ]


def test_round_trip_preserves_edge_case_values(spark, tmp_path):
    rows = make_edge_case_rows(200)
    write_csv(
        create_local_dataframe(spark, rows, "id STRING, a STRING, b STRING"),
        str(tmp_path),
        "things",
    )
    assert_same_rows(read_csv(spark, f"{tmp_path}/things.csv"), rows)


def test_reads_csv_from_external_tool(spark, tmp_path):
    path = tmp_path / "things [1].csv"
    path.write_bytes('﻿,"a.b",A.B\r\n1,"",\r\n\r\n2,x,"y"'.encode())
    df = read_csv(spark, str(path))
    assert df.columns == ["_c0", "a.b", "A.B_c2"]
    assert_same_rows(df, [("1", "", None), ("2", "x", "y")])


def test_single_column_csv_preserves_nulls(spark, tmp_path):
    rows = [(value,) for value in [*EDGE_CASE_VALUES, None]]
    assert_same_rows(
        read_csv(spark, made_up.write_csv(tmp_path / "one.csv", ["a"], rows)), rows
    )


def test_unions_part_files_by_column_name(spark, tmp_path):
    made_up.write_csv(tmp_path / "one.csv", ["a", "b"], [("a1", "b1")])
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(b"b,a\nb2,a2\n"))
    (tmp_path / "_notes").write_text("not a piece")
    (tmp_path / "empty.csv").touch()
    assert_same_rows(read_csv(spark, str(tmp_path)), [("a1", "b1"), ("a2", "b2")])


def test_rejects_part_files_with_mismatched_columns(spark, tmp_path):
    made_up.write_csv(tmp_path / "one.csv", ["a", "b"], [])
    made_up.write_csv(tmp_path / "two.csv", ["a", "c"], [])
    with pytest.raises(ValueError, match="different columns"):
        read_csv(spark, str(tmp_path))


def test_reads_thousands_of_part_files_with_varying_column_order(spark, tmp_path):
    for part_index in range(2001):
        header = random.Random(part_index).sample("abc", 3)
        row = [f"{name}{part_index}" for name in header]
        made_up.write_csv(tmp_path / f"{part_index}.csv", header, [row])
    expected = [
        (f"a{part_index}", f"b{part_index}", f"c{part_index}")
        for part_index in range(2001)
    ]
    assert_same_rows(read_csv(spark, str(tmp_path)), expected)


def test_long_header_is_not_truncated(spark, tmp_path):
    header = [f"{'x' * 100}{index}" for index in range(800)]
    df = read_csv(spark, made_up.write_csv(tmp_path / "wide.csv", header, [header]))
    assert df.columns == list(df.first()) == header


@pytest.mark.parametrize("split_bytes", ["97", "1000"])
def test_handles_split_boundaries_inside_quoted_fields(spark, tmp_path, split_bytes):
    rows = [*make_edge_case_rows(150), ("long", "line\n" * 100, None)]
    made_up.write_csv(tmp_path / "one.csv", HEADER, rows[:50])
    made_up.write_csv(tmp_path / "two.csv", HEADER, rows[50:70], end="\r")
    made_up.write_csv(tmp_path / "three.csv", HEADER, rows[70:], end="\r\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_same_rows(read_csv(spark, str(tmp_path)), rows)


def test_infers_types_from_all_values(spark):
    expected = {
        ("1", "-2", None): "bigint",
        ("1", "2.5", "NaN"): "double",
        ("1", "1.0E-5", "-Infinity"): "double",
        ("1", "2", str(2**63)): "double",
        ("1", "2", ""): "string",
        ("1", "2", "3d"): "string",
        ("true", "false", "true"): "string",
        (None, None, None): None,
    }
    schema = ", ".join(f"c{index} STRING" for index in range(len(expected)))
    df = create_local_dataframe(spark, zip(*expected), schema)
    assert df.selectExpr(*map(inferred_type, df.columns)).first() == (
        *expected.values(),
    )


def test_find_tables_lists_directory_and_strips_test_prefix(spark, tmp_path):
    for name in [
        "test_claims.csv",
        "latest_notes.csv/part-0",
        "readme.txt",
        "old/claims.csv",
    ]:
        made_up.write_csv(tmp_path / name, ["a"], [])
    assert find_tables(spark, str(tmp_path)) == {
        "claims": f"{tmp_path}/test_claims.csv",
        "latest_notes": f"{tmp_path}/latest_notes.csv",
    }
    made_up.write_csv(tmp_path / "claims.csv", ["a"], [])
    with pytest.raises(ValueError, match="both hold the table claims"):
        find_tables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        find_tables(spark, f"{tmp_path}/absent")
