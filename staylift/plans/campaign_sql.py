"""DuckDB reference SQL for the campaign queries."""

from __future__ import annotations

from staylift.plans import dataset_sql as data

RANKABLE_SCORES_SQL = (
    "FROM campaign_scores WHERE member_id IS NOT NULL AND isfinite(te)"
)

OBSERVED_SCORES_SQL = f"""
SELECT *, 1 - churn AS retained, 'model' AS curve FROM ({RANKABLE_SCORES_SQL}) WHERE {data.VALID_FLAGS}"""

PRIORITY_ORDER_BY = "ORDER BY te DESC, member_id, outreach, churn"


def rank_by_score(scored_sql: str) -> str:
    return f"""
    SELECT member_id, te AS prioritization_score,
           row_number() OVER (ORDER BY te DESC, member_id) AS rank
    FROM ({scored_sql})"""


PRIORITY_LIST_SQL = rank_by_score(RANKABLE_SCORES_SQL)

TOP_N_MEMBERS_SQL = f"SELECT * FROM ({PRIORITY_LIST_SQL}) WHERE rank <= 1600"

QINI_CURVE_SQL = f"""
SELECT n, te AS threshold, nt, nc, yt, yc, qini FROM ({data.curve_points(OBSERVED_SCORES_SQL)})
UNION ALL SELECT 0, NULL, 0, 0, 0, 0, 0"""

QINI_BENCHMARKS_SQL = f"""
WITH perfect AS ({data.curve_points(data.with_perfect_scores(OBSERVED_SCORES_SQL))})
SELECT 'perfect' AS curve, n, qini FROM perfect
UNION ALL (SELECT 'random', n, qini FROM perfect ORDER BY n DESC LIMIT 1)
UNION ALL VALUES ('perfect', 0, 0), ('random', 0, 0)"""

QINI_SCORE_SQL = f"""
SELECT coalesce(max(n_rows), 0) AS n_rows, coalesce(max(model_area), 0) AS model_area,
       coalesce(max(perfect_area), 0) AS perfect_area, coalesce(max(random_area), 0) AS random_area,
       max(qini_score) AS qini_score
FROM ({data.qini_scores(OBSERVED_SCORES_SQL)})"""

UPLIFT_CURVE_AREA_SQL = f"""
SELECT coalesce(max(n_rows), 0) AS n_rows, coalesce(max(area), 0) AS model_area,
       coalesce(max(random_area), 0) AS random_area,
       max((area - random_area) / n_rows / n_rows) AS auuc
FROM ({data.curve_areas(OBSERVED_SCORES_SQL, "gain")})"""

OUTREACH_SIZE_SQL = f"""
SELECT n AS outreach_size, share, threshold, qini, qini - share * last_qini AS gap
FROM (SELECT *, n / greatest(max(n) OVER (), 1) AS share, arg_max(qini, n) OVER () AS last_qini
      FROM ({QINI_CURVE_SQL}))
ORDER BY round(gap, 9) DESC, n LIMIT 1"""

OUTREACH_SIZE_BY_COST_SQL = f"""
SELECT cost, n AS outreach_size, te AS threshold, gain AS extra_retained,
       gain - cost * n AS net_gain
FROM (SELECT *, unnest([0.01, 0.02, 0.05, 0.1, 0.2, 0.5])::DOUBLE AS cost
      FROM (SELECT n, te, gain FROM ({data.curve_points(OBSERVED_SCORES_SQL)}) WHERE nt > 0 AND nc > 0
            UNION ALL SELECT 0, NULL, 0))
QUALIFY row_number() OVER (PARTITION BY cost ORDER BY net_gain DESC, n) = 1"""

OUTREACH_CONTACT_LIST_SQL = rank_by_score(
    f"""
SELECT member_id, max(te) AS te FROM ({OBSERVED_SCORES_SQL}) AS observed
WHERE observed.te >= (SELECT threshold FROM ({OUTREACH_SIZE_SQL})) GROUP BY member_id"""
)

UPLIFT_AT_K_SQL = f"""
WITH placed AS (
    SELECT *, 'overall' AS strategy, row_number() OVER ({PRIORITY_ORDER_BY}) AS place,
           count(*) OVER () AS length
    FROM ({OBSERVED_SCORES_SQL})
    UNION ALL
    SELECT *, 'by_group', row_number() OVER (PARTITION BY outreach {PRIORITY_ORDER_BY}),
           count(*) OVER (PARTITION BY outreach)
    FROM ({OBSERVED_SCORES_SQL})),
budgets AS (
    SELECT unnest(['overall', 'by_group']) AS strategy, k, pct
    FROM (VALUES ('10%', 10), ('16%', 16), ('30%', 30), ('1600', NULL)) AS listed(k, pct))
SELECT budgets.strategy, k, {data.ARM_SIZES}, {data.UPLIFT} AS uplift
FROM budgets LEFT JOIN placed
  ON budgets.strategy = placed.strategy AND place <= coalesce(length * pct // 100, 1600)
GROUP BY ALL"""

UPLIFT_BY_DECILE_SQL = f"""
SELECT decile::INT AS decile, {data.ARM_SIZES},
       min(te) AS min_te, max(te) AS max_te, avg(te) AS mean_te, {data.UPLIFT} AS uplift
FROM (SELECT *, (row_number() OVER ({PRIORITY_ORDER_BY}) - 1) * 10 // count(*) OVER () + 1 AS decile
      FROM ({OBSERVED_SCORES_SQL}))
GROUP BY ALL"""

UPLIFT_REPORT_SQL = f"""
SELECT *, 'AUUC Score: ' || coalesce(printf('%.3f', qini_score), 'nan') AS report_line
FROM (
    SELECT count(*) AS list_rows, arg_min(member_id, rank) AS first_member_id,
           arg_max(member_id, rank) AS last_member_id,
           count(DISTINCT prioritization_score) + 1 AS curve_points,
           (SELECT qini_score FROM ({QINI_SCORE_SQL})) AS qini_score
    FROM ({rank_by_score(OBSERVED_SCORES_SQL)}))"""
