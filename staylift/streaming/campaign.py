"""Campaign tables maintained incrementally from streams of scores and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylift.functions.sql import double
from staylift.functions.uplift import ROW_COUNTS, SUMMED_COUNTS, UpliftCounts
from staylift.operators import ranking
from staylift.operators.qini import STEP_COUNTS
from staylift.operators.relational import aggregate
from staylift.schema import OUTREACH_SIZE
from staylift.sources.stored_table import StoredTable
from staylift.streaming.batches import commit_batches, start

BUCKETS_PER_UNIT = 16

PRIORITY_LIST_SCHEMA = "member_id BIGINT, prioritization_score DOUBLE, rank BIGINT"
CURVE_SCHEMA = "band INT, band_rows BIGINT, nt BIGINT, nc BIGINT, yt BIGINT, yc BIGINT, qini DOUBLE"


def open_top_members_table(spark: SparkSession, output_path: str) -> StoredTable:
    """Open the table maintained by ``start_top_members``."""
    return StoredTable(spark, output_path, schema=PRIORITY_LIST_SCHEMA)


def start_top_members(
    scored_df: DataFrame,
    output_path: str,
    n: int = OUTREACH_SIZE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the top ``n`` members by maximum score so far.

    Input rows must be valid for ranking. A member's maximum score never decreases, so an evicted
    member can re-enter only through a new row. The stored top ``n`` is thus the only state needed.
    """
    table = open_top_members_table(scored_df.sparkSession, output_path)

    def commit(label: str, batch_df: DataFrame) -> None:
        top_members = table.read()
        if cutoff_row := top_members.filter(f"rank = {n}").first():
            batch_df = batch_df.filter(
                f"te >= {double(cutoff_row.prioritization_score)}"
            )
        top_scores = top_members.selectExpr("member_id", "prioritization_score AS te")
        table.replace(
            label,
            ranking.top_n(
                ranking.get_max_score_per_member(top_scores.union(batch_df)), n
            ),
        )

    scores = scored_df.select("member_id", "te")
    return start(
        commit_batches(scores, "append", table, commit), output_path, trigger_interval
    )


def open_curve_table(spark: SparkSession, output_path: str) -> StoredTable:
    """Open the table maintained by ``start_qini_by_band``."""
    return StoredTable(spark, output_path, schema=CURVE_SCHEMA)


def start_qini_by_band(
    scored_df: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the Qini curve for scored rows with observed outcomes.

    Scores are grouped into fixed-width buckets from -1 to 1.
    """
    table = open_curve_table(scored_df.sparkSession, output_path)
    bucket_expr = (
        f"int(floor({BUCKETS_PER_UNIT} * least(greatest(te, -1D), 1D))) AS band"
    )
    counts = aggregate(
        scored_df.selectExpr(bucket_expr, *ROW_COUNTS.named()),
        ["band"],
        *SUMMED_COUNTS.named(),
    )

    def commit(label: str, bucket_counts: DataFrame) -> None:
        # There are at most 2 * BUCKETS_PER_UNIT + 1 rows, so an unpartitioned window is safe.
        cumulative_counts = UpliftCounts.of("sum({0}) OVER (ORDER BY band DESC)")
        points = bucket_counts.selectExpr(
            "band", f"{STEP_COUNTS.n} AS band_rows", *cumulative_counts.named()
        )
        table.replace(label, points.selectExpr("*", f"{STEP_COUNTS.qini} AS qini"))

    return start(
        commit_batches(counts, "complete", table, commit), output_path, trigger_interval
    )
