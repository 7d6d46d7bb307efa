"""DuckDB reference SQL for the group-mean baseline, used to verify the X-learner's arithmetic."""

from __future__ import annotations

from staylift.plans import dataset_sql as data


def _group_mean(target: str, train_query: str, condition: str) -> str:
    """Build SQL that predicts the current row from two group means fit on ``train_query``."""

    def mean_sql(predicate: str) -> str:
        return f"(SELECT avg({target}) FROM ({train_query}) WHERE {predicate})"

    return f"""coalesce(
        CASE WHEN {condition} THEN {mean_sql(condition)} ELSE {mean_sql(f"NOT {condition}")} END,
        {mean_sql("true")})"""


EFFECT_BY_GROUP_MEANS_SQL = f"""
WITH train AS MATERIALIZED ({data.inputs("train")}),
treated AS (
    SELECT *, {_group_mean("retained", "FROM train WHERE outreach = 0", "au_count > 2")} AS mu0
    FROM train WHERE outreach = 1),
untreated AS (
    SELECT *, {_group_mean("retained", "FROM train WHERE outreach = 1", "au_count > 2")} AS mu1
    FROM train WHERE outreach = 0)
SELECT *, propensity * tau0 + (1 - propensity) * tau1 AS te
FROM (
    SELECT member_id,
           {_group_mean("mu1 - retained", "FROM untreated", "signup_date_dt <= 395")} AS tau0,
           {_group_mean("retained - mu0", "FROM treated", "signup_date_dt <= 395")} AS tau1,
           {_group_mean("outreach", "FROM train", "dx_count > 0")} AS propensity
    FROM ({data.inputs("test")}))"""
