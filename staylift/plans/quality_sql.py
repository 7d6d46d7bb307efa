"""DuckDB reference SQL for the data quality checks."""

from __future__ import annotations

from staylift.plans import dataset_sql as data

# Table name -> (non-nullable columns, time column, time format).
TABLE_SPECS = {
    "churn_labels": (
        ["member_id", "signup_date", "churn", "outreach"],
        "signup_date",
        data.DATE,
    ),
    "app_usage": (["member_id", "timestamp"], "timestamp", data.DATE_TIME),
    "web_visits": (["member_id", "timestamp", "title"], "timestamp", data.DATE_TIME),
    "claims": (
        ["member_id", "icd_code", "diagnosis_date"],
        "diagnosis_date",
        data.DATE,
    ),
}


def _validate_rows(table: str, prefix: str = "") -> str:
    required_columns, time_column, time_format = TABLE_SPECS[table]
    is_windowed = table in ("app_usage", "claims")
    return f"""
    SELECT {time_column} AS text, CASE
        WHEN {" OR ".join(f"{column} IS NULL" for column in required_columns)} THEN 'null'
        WHEN NOT ({data.IS_RELEVANT_TITLE if table == "web_visits" else "true"}) THEN 'title'
        WHEN NOT {data.is_real(time_column, time_format)} THEN 'malformed'
        WHEN {is_windowed} AND {time_column} < '2025-07-01' THEN 'before'
        WHEN {is_windowed} AND {time_column} > '2025-07-15 23:59:59' THEN 'after'
        ELSE 'kept' END AS verdict
    FROM {prefix}{table}"""


STRICT_LOAD_CHECK_SQL = data.union_all(
    f"""
    SELECT '{prefix}{table}' AS table_name,
           count(*) FILTER (verdict NOT IN ('null', 'title')) AS checked_rows,
           count(*) FILTER (verdict = 'malformed') AS malformed_rows,
           min(text) FILTER (verdict = 'malformed') AS example,
           malformed_rows = 0 AS accepted
    FROM ({_validate_rows(table, prefix)})"""
    for prefix in data.SPLIT_PREFIXES.values()
    for table in TABLE_SPECS
)

DROPPED_ROW_AUDIT_SQL = data.union_all(f"""
    SELECT '{table}' AS source, count(*) AS rows_read,
           count(*) FILTER (verdict = 'null') AS null_rows,
           count(*) FILTER (verdict = 'title') AS title_rows,
           count(*) FILTER (verdict = 'malformed') AS malformed_rows,
           count(*) FILTER (verdict = 'before') AS before_rows,
           count(*) FILTER (verdict = 'after') AS after_rows,
           count(*) FILTER (verdict = 'kept') AS kept_rows
    FROM ({_validate_rows(table)})""" for table in TABLE_SPECS)

DROP_NULLS_IN_REQUIRED_COLUMNS_SQL = """
SELECT member_id, signup_date, churn, outreach FROM churn_labels
WHERE member_id IS NOT NULL AND signup_date IS NOT NULL"""

REPEATED_ROW_AUDIT_SQL = data.union_all(
    f"""
    SELECT '{table}' AS source, coalesce(sum(copies), 0)::BIGINT AS n_rows,
           count(*) AS distinct_rows, count(*) FILTER (copies > 1) AS repeated_rows,
           coalesce(max(copies), 0) AS max_copies
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"""
    for table in TABLE_SPECS
)

LABEL_KEY_AUDIT_SQL = """
SELECT member_id, count(*) FILTER (in_train) AS train_rows,
       count(*) FILTER (NOT in_train) AS test_rows,
       count(DISTINCT (signup_date, churn, outreach)) AS versions,
       train_rows > 0 AND test_rows > 0 AS in_both_splits
FROM (SELECT *, true AS in_train FROM churn_labels
      UNION ALL SELECT *, false FROM test_churn_labels)
WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1"""

EVENT_COVERAGE_AUDIT_SQL = f"""
WITH known AS (SELECT DISTINCT member_id FROM ({data.clean_labels()})),
events AS (SELECT *, member_id IN (FROM known) AS is_known FROM ({data.events()}))
SELECT source, count(member_id) AS events, count(*) FILTER (NOT is_known) AS unknown_events,
       count(DISTINCT member_id) FILTER (NOT is_known) AS unknown_members,
       count(DISTINCT member_id) FILTER (is_known) AS active_members,
       (SELECT count(*) FROM known) - active_members AS inactive_members
FROM unnest({list(data.FEATURE_PREFIXES)}) AS logs(source) LEFT JOIN events USING (source)
GROUP BY source"""

TITLE_PROFILE_SQL = f"""
SELECT title, count(*) AS visits, count(DISTINCT member_id) AS members,
       count(*) / sum(count(*)) OVER () AS visit_share, {data.IS_RELEVANT_TITLE} AS relevant
FROM web_visits WHERE title IS NOT NULL GROUP BY title"""

DIAGNOSIS_CODE_PROFILE_SQL = f"""
SELECT icd_code,
       count(*) FILTER (in_train) AS train_claims, count(*) FILTER (NOT in_train) AS test_claims,
       count(DISTINCT member_id) FILTER (in_train) AS train_members,
       count(DISTINCT member_id) FILTER (NOT in_train) AS test_members,
       {data.IS_FOCUS_CODE} AS focus
FROM (SELECT *, true AS in_train FROM ({data.clean_claims("train")})
      UNION ALL SELECT *, false FROM ({data.clean_claims("test")}))
GROUP BY icd_code"""
