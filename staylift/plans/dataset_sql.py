"""DuckDB reference SQL for each dataset stage, over views named after the source tables.

The SQL modules are deliberately simple and share no code with the Spark implementation they verify.
"""

from __future__ import annotations

DATE = "%Y-%m-%d"
DATE_TIME = "%Y-%m-%d %H:%M:%S"
WINDOW_END = "TIMESTAMP '2025-07-16'"
IN_WINDOW = "BETWEEN TIMESTAMP '2025-07-01' AND TIMESTAMP '2025-07-15 23:59:59'"
IS_RELEVANT_TITLE = "title IN (SELECT title FROM relevant_titles)"
VALID_FLAGS = "churn IN (0, 1) AND outreach IN (0, 1)"
IS_FOCUS_CODE = "icd_code IN ('E11.9', 'I10', 'Z71.3')"

FEATURE_PREFIXES = {"claims": "dx", "web_visits": "wv", "app_usage": "au"}
SPLIT_PREFIXES = {"train": "", "test": "test_"}


def is_real(column: str, time_format: str) -> str:
    """Build a predicate that checks a date or timestamp string round-trips through ``time_format``."""
    round_trip_expr = (
        f"strftime(try_strptime({column}, '{time_format}'), '{time_format}')"
    )
    return f"coalesce({round_trip_expr} = {column} AND {column} >= '0001', false)"


def age(time_expr: str, end: str = WINDOW_END) -> str:
    return f"date_sub('day', {time_expr}, {end})"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def clean_labels(split: str = "train") -> str:
    return f"""
    SELECT member_id, try_cast(signup_date AS TIMESTAMP) AS signup_date, churn, outreach
    FROM {SPLIT_PREFIXES[split]}churn_labels AS raw
    WHERE member_id IS NOT NULL AND churn IS NOT NULL AND outreach IS NOT NULL
      AND {is_real("raw.signup_date", DATE)}"""


def clean_claims(split: str = "train") -> str:
    return f"""
    SELECT member_id, icd_code, try_cast(diagnosis_date AS TIMESTAMP) AS diagnosis_date
    FROM {SPLIT_PREFIXES[split]}claims AS raw
    WHERE member_id IS NOT NULL AND icd_code IS NOT NULL
      AND {is_real("raw.diagnosis_date", DATE)}"""


def clean_web_visits(split: str = "train") -> str:
    return f"""
    SELECT member_id, try_cast(timestamp AS TIMESTAMP) AS timestamp, title
    FROM {SPLIT_PREFIXES[split]}web_visits AS raw
    WHERE member_id IS NOT NULL AND {IS_RELEVANT_TITLE} AND {is_real("raw.timestamp", DATE_TIME)}"""


def clean_app_usage(split: str = "train") -> str:
    return f"""
    SELECT member_id, try_cast(timestamp AS TIMESTAMP) AS timestamp
    FROM {SPLIT_PREFIXES[split]}app_usage AS raw
    WHERE member_id IS NOT NULL AND {is_real("raw.timestamp", DATE_TIME)}"""


def events(split: str = "train") -> str:
    return f"""
    SELECT member_id, diagnosis_date AS event_time, 'claims' AS source, icd_code AS detail
    FROM ({clean_claims(split)})
    UNION ALL SELECT member_id, timestamp, 'web_visits', title FROM ({clean_web_visits(split)})
    UNION ALL SELECT member_id, timestamp, 'app_usage', NULL FROM ({clean_app_usage(split)})"""


def log_features(
    events_sql: str, source: str, group_keys: str = "member_id", end: str = WINDOW_END
) -> str:
    prefix = FEATURE_PREFIXES[source]
    return f"""
    SELECT {group_keys}, count(*) AS {prefix}_count,
           {age("min(event_time)", end)} AS first_{prefix}_dt,
           {age("max(event_time)", end)} AS last_{prefix}_dt
    FROM ({events_sql}) WHERE source = '{source}' GROUP BY ALL"""


def unfilled_features(labels_sql: str, events_sql: str, end: str = WINDOW_END) -> str:
    joins = "\n".join(
        f"LEFT JOIN ({log_features(events_sql, source, end=end)}) USING (member_id)"
        for source in FEATURE_PREFIXES
    )
    feature_columns = ", ".join(
        f"{p}_count, first_{p}_dt, last_{p}_dt" for p in FEATURE_PREFIXES.values()
    )
    return f"""
    SELECT member_id, churn, outreach, {age("signup_date", end)} AS signup_date_dt, {feature_columns}
    FROM ({labels_sql}) {joins}"""


def filled_features(labels_sql: str, events_sql: str, end: str = WINDOW_END) -> str:
    fill_exprs = ", ".join(
        f"""coalesce({p}_count, 0) AS {p}_count,
            coalesce(first_{p}_dt, 100000)::DOUBLE AS first_{p}_dt,
            coalesce(last_{p}_dt, 100000)::DOUBLE AS last_{p}_dt"""
        for p in FEATURE_PREFIXES.values()
    )
    return f"SELECT * REPLACE ({fill_exprs}) FROM ({unfilled_features(labels_sql, events_sql, end)})"


def inputs(split: str = "train") -> str:
    return f"""
    SELECT '{split}' AS split, member_id, outreach, 1 - churn AS retained,
           * EXCLUDE (member_id, churn, outreach)
    FROM ({filled_features(clean_labels(split), events(split))}) WHERE {VALID_FLAGS}"""


ARM_SIZES = """count(*) FILTER (outreach = 1) AS n_treated,
    count(*) FILTER (outreach = 0) AS n_untreated"""
UPLIFT = "avg(retained) FILTER (outreach = 1) - avg(retained) FILTER (outreach = 0)"


def curve_points(scored_sql: str) -> str:
    """Build SQL for the Qini and uplift curve points, excluding the origin.

    ``scored_sql`` must provide the ``curve``, ``te``, ``outreach`` and ``retained`` columns.
    """
    return f"""
    SELECT *, nt + nc AS n, CASE WHEN nc = 0 THEN yt ELSE yt - yc * nt / nc END AS qini,
           (coalesce(yt / nullif(nt, 0), 0) - coalesce(yc / nullif(nc, 0), 0)) * n AS gain
    FROM (
        SELECT curve, te,
               (sum(sum(outreach)) OVER above)::BIGINT AS nt,
               (sum(sum(1 - outreach)) OVER above)::BIGINT AS nc,
               (sum(sum(outreach * retained)) OVER above)::BIGINT AS yt,
               (sum(sum((1 - outreach) * retained)) OVER above)::BIGINT AS yc
        FROM ({scored_sql}) GROUP BY curve, te
        WINDOW above AS (PARTITION BY curve ORDER BY te DESC))"""


def curve_areas(scored_sql: str, y_column: str = "qini") -> str:
    return f"""
    SELECT curve, count(*) AS n_scores, max(n) AS n_rows, sum(width * mean_height) AS area,
           max(n) * arg_max({y_column}, n) / 2 AS random_area
    FROM (
        SELECT *, n - lag(n, 1, 0) OVER along AS width,
               ({y_column} + lag({y_column}, 1, 0) OVER along) / 2 AS mean_height
        FROM ({curve_points(scored_sql)}) WINDOW along AS (PARTITION BY curve ORDER BY n))
    GROUP BY curve"""


def with_perfect_scores(scored_sql: str) -> str:
    return f"SELECT * REPLACE (retained * (2 * outreach - 1) AS te) FROM ({scored_sql})"


def qini_scores(scored_sql: str) -> str:
    return f"""
    SELECT curve, model.n_scores, model.n_rows, model.area AS model_area,
           perfect.area AS perfect_area, model.random_area,
           (model.area - model.random_area)
               / nullif(round(perfect.area - model.random_area, 9), 0) AS qini_score
    FROM ({curve_areas(scored_sql)}) AS model
    JOIN ({curve_areas(with_perfect_scores(scored_sql))}) AS perfect USING (curve)"""
