"""Use a saved model to score and rank members whose treatment and outcome are not yet known."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylift.functions.sql import floor_fraction
from staylift.jobs.ingest import load_tables, required_paths
from staylift.jobs.report import LIST_NAME
from staylift.jobs.training import load_model
from staylift.operators import ranking
from staylift.operators.cleaning import DEFAULT_RULES, Rules
from staylift.operators.features import deduplicate_roster, member_features
from staylift.runtime import materialize
from staylift.schema import LABELS, LOGS, OUTREACH_SHARE, ROSTER, WINDOW_END
from staylift.sources.csv import write_csv


def score_members(
    roster: DataFrame,
    logs: Mapping[str, DataFrame],
    model_dir: str,
    output_dir: str,
    outreach_share: float = OUTREACH_SHARE,
    window_end: date = WINDOW_END,
) -> DataFrame:
    """Score a cleaned roster, write the priority list to ``output_dir/top_n.csv`` and return it.

    Members are deduplicated, with tenure based on their earliest signup. The top ``outreach_share``
    of the list is flagged as ``contact``.
    """
    model = load_model(model_dir)
    features = member_features(
        {**logs, LABELS.name: deduplicate_roster(roster)}, window_end
    )
    ranked = ranking.rank(
        materialize(model.transform(features).select("member_id", "te"))
    )
    priority_list = ranked.selectExpr(
        *ranking.PRIORITY_LIST_COLUMNS,
        f"position <= {floor_fraction('list_size', outreach_share)} AS contact",
    )
    write_csv(priority_list, output_dir, LIST_NAME)
    return priority_list


def score_folder(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    window_end: date = WINDOW_END,
) -> DataFrame:
    """Run ``score_members`` on a CSV directory. Treatment and outcome flags are not required."""
    paths = required_paths(spark, data_dir)
    with load_tables(spark, paths, rules, strict, [ROSTER, *LOGS]) as tables:
        logs = {log.name: tables[log.name].rows for log in LOGS}
        roster = tables[ROSTER.name].rows
        return score_members(roster, logs, model_dir, output_dir, window_end=window_end)
