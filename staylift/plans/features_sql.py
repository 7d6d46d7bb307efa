"""DuckDB reference SQL for the feature queries."""

from __future__ import annotations

from staylift.plans import dataset_sql as data

FOCUS_SUFFIXES = {"E11.9": "e11_9", "I10": "i10", "Z71.3": "z71_3"}


def _focus_pivot(split: str) -> str:
    columns = ", ".join(
        f"""count(*) FILTER (icd_code = '{code}') AS dx_count_{suffix},
            coalesce(max(age) FILTER (icd_code = '{code}'), 0) AS first_dx_dt_{suffix},
            coalesce(min(age) FILTER (icd_code = '{code}'), 0) AS last_dx_dt_{suffix}"""
        for code, suffix in FOCUS_SUFFIXES.items()
    )
    return f"""
    SELECT member_id, {columns}
    FROM (SELECT *, {data.age("diagnosis_date")} AS age FROM ({data.clean_claims(split)}))
    GROUP BY member_id"""


def _filled_focus_pivot(split: str) -> str:
    columns = ", ".join(
        f"""coalesce(dx_count_{suffix}, 0) AS dx_count_{suffix},
            coalesce(first_dx_dt_{suffix}, 100000)::DOUBLE AS first_dx_dt_{suffix},
            coalesce(last_dx_dt_{suffix}, 100000)::DOUBLE AS last_dx_dt_{suffix}"""
        for suffix in FOCUS_SUFFIXES.values()
    )
    return f"""
    SELECT '{split}' AS split, member_id, {columns}
    FROM ({data.clean_labels(split)}) LEFT JOIN ({_focus_pivot(split)}) USING (member_id)"""


def _features_as_of(day: str) -> str:
    window_end = f"TIMESTAMP '{day}'"
    labels_sql = f"FROM ({data.clean_labels()}) WHERE signup_date < {window_end}"
    events_sql = f"FROM ({data.events()}) WHERE event_time < {window_end}"
    features_sql = data.filled_features(labels_sql, events_sql, window_end)
    return f"SELECT DATE '{day}' AS window_end, * FROM ({features_sql})"


CLAIMS_FEATURES_SQL = data.log_features(data.events(), "claims")

WEB_VISIT_FEATURES_SQL = data.log_features(data.events(), "web_visits")

APP_USAGE_FEATURES_SQL = data.log_features(data.events(), "app_usage")

CLAIMS_FOCUS_FEATURES_SQL = data.log_features(
    f"SELECT *, detail AS icd_code FROM ({data.events()}) WHERE {data.IS_FOCUS_CODE}",
    "claims",
)

CLAIMS_BY_CODE_SQL = data.log_features(
    data.events(), "claims", "member_id, detail AS icd_code"
)

CLAIMS_PIVOT_SQL = _focus_pivot("train")

MEMBER_FEATURES_SQL = data.filled_features(data.clean_labels(), data.events())

MEMBER_FEATURES_UNFILLED_SQL = data.unfilled_features(
    data.clean_labels(), data.events()
)

MEMBER_FEATURES_WINDOWED_SQL = data.filled_features(
    data.clean_labels(),
    f"FROM ({data.events()}) WHERE source = 'web_visits' OR event_time {data.IN_WINDOW}",
)

MEMBER_FEATURES_BY_CODE_SQL = data.union_all(
    map(_filled_focus_pivot, data.SPLIT_PREFIXES)
)

MODEL_INPUTS_SQL = data.union_all(map(data.inputs, data.SPLIT_PREFIXES))

FEATURE_BACKFILL_SQL = data.union_all(
    map(_features_as_of, ["2025-07-02", "2025-07-09", "2025-07-16"])
)

WINDOWED_EVENT_TIMELINE_SQL = f"""
SELECT member_id,
       row_number() OVER (PARTITION BY member_id ORDER BY event_time, source, detail) AS seq,
       event_time, source, detail
FROM ({data.events()}) WHERE event_time {data.IN_WINDOW}"""
