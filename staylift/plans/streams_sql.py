"""DuckDB reference SQL for the streaming output tables after all input has been processed."""

from __future__ import annotations

from staylift.plans import dataset_sql as data
from staylift.plans.campaign_sql import (
    OBSERVED_SCORES_SQL,
    RANKABLE_SCORES_SQL,
    rank_by_score,
)

CLEAN_WEB_VISITS_SQL = data.clean_web_visits()

DAILY_ACTIVITY_SQL = f"""
SELECT source, event_time::DATE AS event_date, count(*) AS n_events,
       count(DISTINCT member_id) AS n_members
FROM ({data.events()}) GROUP BY ALL"""

TOP_MEMBERS_SQL = f"""
SELECT * FROM ({rank_by_score(f"SELECT member_id, max(te) AS te FROM ({RANKABLE_SCORES_SQL}) GROUP BY member_id")})
WHERE rank <= 1600"""

BUCKETED_SCORES_SQL = f"SELECT * REPLACE (least(greatest(floor(16 * te), -16), 16) AS te) FROM ({OBSERVED_SCORES_SQL})"

QINI_BY_BAND_SQL = f"""
SELECT te::INT AS band, n - lag(n, 1, 0) OVER (ORDER BY n) AS band_rows, nt, nc, yt, yc, qini
FROM ({data.curve_points(BUCKETED_SCORES_SQL)})"""
