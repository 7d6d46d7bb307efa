"""Read and write CSV. ``NAME.csv`` is one file or a directory of part files, each with a header.

An unquoted empty field is null and ``""`` is an empty string. Quoted fields may contain commas,
line breaks and doubled quotes. Backslashes are literal, and whitespace is not trimmed. Records end
with LF, CRLF or CR. Column order may differ between part files, but a header must be a single line.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_csv

from staylift.functions.sql import quoted
from staylift.schema import TEST_PREFIX
from staylift.sources.csv_records import find_records, join_fragments
from staylift.sources.files import Folder
from staylift.sources.scratch import Materializer, store

FILE_EXTENSION = ".csv"

# Error code for a record that cannot be split into the same number of fields as its header.
FIELD_COUNT = "field_count"

# A field is either fully quoted or unquoted. Quotes within an unquoted field must be balanced and
# must not enclose a delimiter or line break.
FIELD_PATTERN = r'(?>(?:"[^"]*+")++|(?:[^",]++|"[^",\r\n]*+")*+)'

FIELD_OPTIONS = {
    "escape": '"',
    # Spark also reads quoted empty strings as null unless nullValue is set to something else.
    "nullValue": "\ufffe\ufffe",
}
READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    **FIELD_OPTIONS,
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

INTEGER_PATTERN = r"\A[+-]?\d+\z"
NUMBER_PATTERN = r"(?i)\A(nan|[+-]?(inf|infinity|(\d+\.?\d*|\.\d+)(e[+-]?\d+)?))\z"


class MalformedRecordError(ValueError):
    """Raised when records do not match their header or the table's declared types."""


@dataclass(frozen=True)
class CsvTable:
    """A parsed CSV, split into valid and malformed records.

    Attributes:
        path: Path of the CSV file or directory.
        rows: Valid rows, with every column as a string.
        broken: Malformed rows, with the error code in ``fault`` and the raw text in ``record``.
    """

    path: str
    rows: DataFrame
    broken: DataFrame

    def fault_counts(self) -> dict[str, int]:
        return dict(self.broken.groupBy("fault").count().collect())

    def require_sound(self) -> None:
        if error_counts := self.fault_counts():
            example = self.broken.selectExpr("left(record, 200)").first()[0]
            raise MalformedRecordError(
                f"{self.path} has broken records {error_counts}, such as {example!r}"
            )


def find_tables(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the CSV paths directly under ``path``, by name without ``test_`` and ``.csv``."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {path}")
    table_paths: dict[str, str] = {}
    for entry in folder.names():
        if entry.endswith(FILE_EXTENSION):
            name = entry.removesuffix(FILE_EXTENSION).removeprefix(TEST_PREFIX)
            if name in table_paths:
                raise ValueError(
                    f"{table_paths[name]} and {entry} both hold the table {name}"
                )
            table_paths[name] = folder.path_of(entry)
    return table_paths


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with every column as a string, and raise if any record is malformed."""
    table = scan_csv(spark, path, store)
    table.require_sound()
    return table.rows


def scan_csv(
    spark: SparkSession,
    path: str,
    materializer: Materializer,
    select_columns: Callable[[list[str]], Sequence[str]] = list,
    checks: Mapping[str, str] | None = None,
) -> CsvTable:
    """Parse a CSV once, materializing the columns that ``select_columns`` picks from its header.

    ``checks`` maps additional error codes to SQL conditions that are false for invalid records.
    A file with unbalanced quotes raises ``QuotingError``.
    """
    header_lines, raw_df = (
        find_records(spark, path) if Folder(spark, path).exists() else ([], None)
    )
    if not (
        headers := sorted(
            enumerate(map(_parse_header, header_lines)), key=lambda pair: pair[1]
        )
    ):
        raise FileNotFoundError(f"There is no CSV with a header at {path}")
    if len({frozenset(header) for _, header in headers}) > 1:
        raise ValueError(f"The pieces of {path} have different columns: {header_lines}")
    columns = select_columns(headers[0][1])
    column_positions = [
        {name: i for i, name in enumerate(header)} for _, header in sorted(headers)
    ]
    if missing := [column for column in columns if column not in column_positions[0]]:
        raise ValueError(f"{path} lacks the columns {missing}")

    def parse_and_materialize(records_df: DataFrame) -> DataFrame:
        return materializer(
            _parse_records(records_df, column_positions, columns, checks or {})
        )

    parsed_df = parse_and_materialize(raw_df)
    reassembled_df = parse_and_materialize(
        join_fragments(parsed_df.filter("fragment IS NOT NULL"))
    )
    records_df = (
        parsed_df.filter("fragment.file IS NULL")
        .drop("fragment")
        .unionByName(reassembled_df)
    )
    malformed_df = records_df.filter("fault IS NOT NULL").select("fault", "record")
    return CsvTable(
        path, records_df.filter("fault IS NULL").select("row.*"), malformed_df
    )


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite ``NAME.csv`` in ``folder`` with part files named in partition order."""
    df.write.options(**WRITE_OPTIONS).csv(
        f"{folder}/{name}{FILE_EXTENSION}", mode="overwrite"
    )


def is_integer(text: str) -> str:
    """Build a SQL predicate for optionally signed digits that fit a BIGINT; null for null input."""
    is_bigint = (
        f"{text} RLIKE r'{INTEGER_PATTERN}' AND try_cast({text} AS BIGINT) IS NOT NULL"
    )
    return f"IF({text} IS NULL, NULL, {is_bigint})"


def has_field_count(record: str, num_fields: int) -> str:
    """Build a SQL predicate that checks a record has ``num_fields`` well-formed fields.

    Records without quotes are checked by counting commas.
    """
    pattern = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{num_fields - 1}}}+\z"
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ',', ''))"
    return f"""IF(contains({record}, '"'), {record} RLIKE r'{pattern}', {comma_count} = {num_fields - 1})"""


def inferred_type(text: str, booleans: bool = False) -> str:
    """Build a SQL aggregate that infers a column's narrowest type: bigint, double or string.

    With ``booleans``, a column of true and false values is boolean. An all-null column yields null.
    """
    type_rank = f"""CASE WHEN {is_integer(text)} THEN 1
        WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN 2
        WHEN {text} IS NOT NULL THEN 3 END"""
    narrowest_type = f"elt(max({type_rank}), 'bigint', 'double', 'string')"
    if not booleans:
        return narrowest_type
    return (
        f"IF(bool_and(lower({text}) IN ('true', 'false')), 'boolean', {narrowest_type})"
    )


def _parse_header(header: str) -> list[str]:
    """Parse column names from a header line, suffixing blank or duplicate ones with their index."""
    names: dict[str, str] = {}
    for name in next(csv.reader([header])):
        while not name or name.lower() in names:
            name = f"{name}_c{len(names)}"
        names[name.lower()] = name
    return list(names.values())


def _parse_records(
    records_df: DataFrame,
    column_positions: Sequence[Mapping[str, int]],
    columns: Sequence[str],
    checks: Mapping[str, str],
) -> DataFrame:
    """Add the ``row`` and ``fault`` columns, keeping the raw text only for invalid records."""
    num_fields = len(column_positions[0])
    if num_fields > 1:
        # Skip blank lines, except in a single-column table, where they represent nulls.
        records_df = records_df.filter("record IS DISTINCT FROM ''")
    positional_schema = ", ".join(f"c{i} STRING" for i in range(num_fields))

    def build_field_expr(column: str) -> str:
        choices = ", ".join(f"fields.c{header[column]}" for header in column_positions)
        return f"elt(int(layout) + 1, {choices}) AS {quoted(column)}"

    # Exploding a one-element array stops Catalyst from reparsing the record for each column.
    fields = explode(array(from_csv("record", positional_schema, FIELD_OPTIONS)))
    passthrough_columns = records_df.drop("record").columns
    check_clauses = "".join(
        f" WHEN NOT ({check}) THEN '{name}'" for name, check in checks.items()
    )
    is_well_formed = has_field_count("_source.record", num_fields)
    return (
        records_df.select("*", fields.alias("fields"))
        .selectExpr(
            f"struct({', '.join(records_df.columns)}) AS _source",
            *map(build_field_expr, columns),
        )
        .selectExpr(
            "_source.*",
            f"struct({', '.join(map(quoted, columns))}) AS row",
            f"CASE WHEN NOT {is_well_formed} THEN '{FIELD_COUNT}'{check_clauses} END AS fault",
        )
        .selectExpr(
            *passthrough_columns,
            "row",
            "fault",
            "IF(fault IS NULL, NULL, record) AS record",
        )
    )
