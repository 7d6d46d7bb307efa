"""Claim features by diagnosis code, with three columns per code.

Codes are matched exactly, so ``E11.9``, ``e11.9`` and ``E119`` get separate columns. To scale to
any number of codes, each member's features are packed into a sparse ``by_code`` map, which is
expanded to wide format only on write, in blocks of columns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylift.functions.sql import quoted
from staylift.operators.activity import events_to_totals, union_logs
from staylift.operators.features import (
    build_activity_features,
    join_activity_features,
    log_columns,
    build_log_features,
)
from staylift.operators.relational import aggregate
from staylift.operators.skew import salted_join
from staylift.runtime import materialize, map_concurrently
from staylift.schema import CLAIMS, FOCUS_CODES, LABELS, LOGS, NO_EVENT_DAYS, WINDOW_END
from staylift.sources.local import create_local_dataframe
from staylift.sources.parquet import write_table
from staylift.sources.scratch import scratch_tables

# Spark's planning and writes handle a few hundred columns well, but degrade with thousands.
CODES_PER_BLOCK = 64

STANDARD_CODE = re.compile(r"[A-Z0-9]+(\.[A-Z0-9]+)?")
FOCUS_FEATURES = tuple(f"focus_{column}" for column in log_columns(CLAIMS))


def filter_by_codes(claims: DataFrame, codes: Sequence[str] = FOCUS_CODES) -> DataFrame:
    """Return the claims whose code exactly matches one of ``codes``."""
    return claims.filter(col("icd_code").isin(list(codes)))


def distinct_codes(
    claims: DataFrame, required_codes: Sequence[str] = FOCUS_CODES
) -> list[str]:
    """Return ``required_codes``, then the other distinct codes in the cleaned claims, sorted."""
    observed_codes = {
        row.icd_code for row in claims.select("icd_code").distinct().collect()
    }
    return [*required_codes, *sorted(observed_codes.difference(required_codes))]


def code_columns(code: str) -> tuple[str, ...]:
    """Return the three column names for a code, such as ``dx_count_e11_9``.

    Names depend only on the code. Non-standard codes get a hash suffix to avoid collisions.
    """
    suffix = re.sub(r"[^a-z0-9]", "_", code.lower())
    if not STANDARD_CODE.fullmatch(code):
        suffix = f"{suffix}__{hashlib.sha256(code.encode()).hexdigest()[:12]}"
    return tuple(f"{column}_{suffix}" for column in log_columns(CLAIMS))


def build_column_metadata(spark: SparkSession, codes: Sequence[str]) -> DataFrame:
    """Return each column's code, measure and block, to be stored alongside a wide table."""
    rows = [
        (name, code, measure, code_idx // CODES_PER_BLOCK)
        for code_idx, code in enumerate(codes)
        for name, measure in zip(code_columns(code), log_columns(CLAIMS))
    ]
    schema = "column_name STRING, icd_code STRING, measure STRING, block INT"
    return create_local_dataframe(spark, rows, schema)


def claims_by_code(claims: DataFrame, window_end: date = WINDOW_END) -> DataFrame:
    """Build claim features in long format (one row per member and code) for any number of codes."""
    return build_log_features(claims, CLAIMS, window_end, ["member_id", "icd_code"])


def claims_pivot(
    claims: DataFrame,
    codes: Sequence[str],
    window_end: date = WINDOW_END,
    absent_age: int = 0,
) -> DataFrame:
    """Return one packed row per member with a claim. Missing codes get count 0 and ``absent_age``.

    The default age of 0 looks like a same-day diagnosis; only the count distinguishes the two.
    """
    packed_df = _aggregate_claim_features(claims, codes, window_end)
    return packed_df.selectExpr("member_id", "by_code", f"{absent_age}L AS absent_age")


def member_features_by_code(
    tables: Mapping[str, DataFrame],
    codes: Sequence[str],
    window_end: date = WINDOW_END,
    absent_age: int = 0,
) -> DataFrame:
    """Combine ``features.member_features`` with the packed per-code features of ``claims_pivot``.

    Members with no claims get the age ``NO_EVENT_DAYS`` for every code. Pass the training codes for
    every split to keep the schema consistent.
    """
    logs = [log for log in LOGS if log != CLAIMS]
    events = union_logs(tables, logs)
    # Both sides are already aggregated by member, so this join needs no extra shuffle.
    activity = _aggregate_claim_features(tables[CLAIMS.name], codes, window_end).join(
        build_activity_features(events_to_totals(events), window_end, logs),
        "member_id",
        "full",
    )
    packed_df = join_activity_features(tables[LABELS.name], activity, window_end)
    return packed_df.selectExpr(
        "*", f"IF(by_code IS NULL, {NO_EVENT_DAYS}D, {absent_age}D) AS absent_age"
    )


def write_wide(
    packed_df: DataFrame, codes: Sequence[str], folder: str, name: str
) -> list[DataFrame]:
    """Write packed rows in wide format (three columns per code) and return the written blocks.

    ``NAME.parquet`` holds the non-code columns and the first block of codes, ``NAME_1.parquet`` the
    next block, and so on. Every block contains all rows and can be joined on ``row_id``.
    """
    measures = log_columns(CLAIMS)
    with scratch_tables(packed_df.sparkSession) as stage:
        df = stage(packed_df.selectExpr("monotonically_increasing_id() AS row_id", "*"))

        def write_block(block_idx: int) -> DataFrame:
            indices = range(len(codes))[block_idx * CODES_PER_BLOCK :][:CODES_PER_BLOCK]
            base_cols = df.drop("by_code", "absent_age").columns
            cols = list(
                map(quoted, ["row_id", "member_id"] if block_idx else base_cols)
            )
            block_df = df.selectExpr(
                *cols, "absent_age", *(f"by_code[{i}] AS _{i}" for i in indices)
            )
            exprs = (
                f"coalesce(_{code_idx}.{measure}, {'absent_age' if i else '0L'}) AS {column}"
                for code_idx in indices
                for i, (measure, column) in enumerate(
                    zip(measures, code_columns(codes[code_idx]))
                )
            )
            table_name = f"{name}_{block_idx}" if block_idx else name
            return write_table(block_df.selectExpr(*cols, *exprs), folder, table_name)

        n_blocks = max(-(-len(codes) // CODES_PER_BLOCK), 1)
        return list(
            map_concurrently(
                packed_df.sparkSession, write_block, range(n_blocks)
            ).values()
        )


def as_model_features(
    packed_df: DataFrame, codes: Sequence[str], focus: Sequence[str] = FOCUS_CODES
) -> DataFrame:
    """Unpack into ``FOCUS_FEATURES``, aggregated over ``focus``, and a sparse ``per_code`` column.

    ``per_code`` holds each code's three features in the format ``learners.with_feature_vector`` reads.
    """
    focus_array = (
        f"array({', '.join(f'by_code[{codes.index(code)}]' for code in focus)})"
    )
    entries = "sort_array(map_entries(by_code))"
    values = ", ".join(f"double(e.value.{measure})" for measure in log_columns(CLAIMS))
    count_col, first_col, last_col = FOCUS_FEATURES
    return packed_df.selectExpr(
        "* EXCEPT (by_code, absent_age)",
        f"aggregate({focus_array}.dx_count, 0L, (total, n) -> total + coalesce(n, 0)) AS {count_col}",
        f"coalesce(array_max({focus_array}.first_dx_dt), {NO_EVENT_DAYS}D) AS {first_col}",
        f"coalesce(array_min({focus_array}.last_dx_dt), {NO_EVENT_DAYS}D) AS {last_col}",
        f"""named_struct('size', {3 * len(codes)}, 'absent', array(0D, absent_age, absent_age),
            'positions', flatten(transform({entries}, e -> sequence(3 * e.key, 3 * e.key + 2))),
            'values', flatten(transform({entries}, e -> array({values})))) AS per_code""",
    )


def _aggregate_claim_features(
    claims: DataFrame, codes: Sequence[str], window_end: date
) -> DataFrame:
    """Aggregate claim features per member, with a ``by_code`` map of their codes within ``codes``.

    Map keys are indices into ``codes``. Only this compact map is shuffled, not the wide columns.
    """
    lookup_df = create_local_dataframe(
        claims.sparkSession, enumerate(codes), "slot INT, icd_code STRING"
    )
    indexed_df = salted_join(
        materialize(claims_by_code(claims, window_end)), lookup_df, "icd_code"
    )
    entry = f"IF(slot IS NULL, NULL, struct(slot, struct({', '.join(log_columns(CLAIMS))})))"
    return aggregate(
        indexed_df,
        ["member_id"],
        "sum(dx_count) AS dx_count",
        "max(first_dx_dt) AS first_dx_dt",
        "min(last_dx_dt) AS last_dx_dt",
        f"map_from_entries(collect_list({entry})) AS by_code",
    )
