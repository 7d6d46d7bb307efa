"""Source table schemas and related business constants."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from staylift.functions.times import DATE_PATTERN, DATE_TIME_PATTERN, TimeWindow

# Recency and tenure are measured from the start of the day after the observation window.
WINDOW_END = datetime(2025, 7, 16)
OBSERVATION_WINDOW = TimeWindow(datetime(2025, 7, 1), datetime(2025, 7, 15, 23, 59, 59))

# Sentinel recency, in days, for an event that never occurred.
NO_EVENT_DAYS = 100_000

# The page titles that count as health topics.
HEALTH_TITLES = (
    "Aerobic exercise",
    "Cardio workouts",
    "Cardiometabolic health",
    "Cholesterol friendly foods",
    "Diabetes management",
    "Exercise routines",
    "HbA1c targets",
    "Healthy eating guide",
    "High-fiber meals",
    "Hypertension basics",
    "Lowering blood pressure",
    "Meditation guide",
    "Mediterranean diet",
    "Restorative sleep tips",
    "Sleep hygiene",
    "Strength training basics",
    "Stress reduction",
    "Weight management",
)

# The diagnoses the programme focuses on: type 2 diabetes, hypertension and dietary counselling.
FOCUS_CODES = ("E11.9", "I10", "Z71.3")

# Default outreach budget, as a member count and as a fraction of all members.
OUTREACH_SIZE = 1600
OUTREACH_SHARE = 0.16

TRAIN, TEST = SPLITS = ("train", "test")
TEST_PREFIX = "test_"

SCORES_SCHEMA = "member_id BIGINT, te DOUBLE, outreach BIGINT, churn BIGINT"


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """Schema and cleaning rules for a source table.

    Attributes:
        name: File or directory name, without the extension.
        raw_schema: DDL schema of the raw data.
        columns: Required columns. Rows with a null in any of them are dropped.
        time_column: The date or timestamp column in ``columns``, formatted as ``time_layout``.
        detail: String column that describes the event.
        prefix: Prefix of the log's feature columns, such as ``dx`` in ``dx_count``.
        keeps_other_columns: Whether extra columns are also loaded, with the same null check.
        ignored: Columns to exclude even when ``keeps_other_columns`` is set.
        windowed: Whether rows are filtered to the load's time window.
        listed_titles_only: Whether ``detail`` must be in the load's title allowlist.
    """

    name: str
    raw_schema: str
    columns: tuple[str, ...]
    time_column: str
    time_layout: str
    detail: str | None = None
    prefix: str | None = None
    keeps_other_columns: bool = False
    ignored: tuple[str, ...] = ()
    windowed: bool = False
    listed_titles_only: bool = False

    def name_in(self, split: str) -> str:
        return TEST_PREFIX + self.name if split == TEST else self.name


LABELS = TableSpec(
    name="churn_labels",
    raw_schema="member_id BIGINT, signup_date STRING, churn BIGINT, outreach BIGINT",
    columns=("member_id", "signup_date", "churn", "outreach"),
    time_column="signup_date",
    time_layout=DATE_PATTERN,
    keeps_other_columns=True,
)
# Variant of the label table for members whose treatment and outcome are not yet known.
ROSTER = replace(
    LABELS,
    raw_schema="member_id BIGINT, signup_date STRING",
    columns=("member_id", "signup_date"),
    ignored=("churn", "outreach"),
)
CLAIMS = TableSpec(
    name="claims",
    raw_schema="member_id BIGINT, icd_code STRING, diagnosis_date STRING",
    columns=("member_id", "icd_code", "diagnosis_date"),
    time_column="diagnosis_date",
    time_layout=DATE_PATTERN,
    detail="icd_code",
    prefix="dx",
    keeps_other_columns=True,
    windowed=True,
)
WEB_VISITS = TableSpec(
    name="web_visits",
    raw_schema="member_id BIGINT, url STRING, title STRING, description STRING, timestamp STRING",
    columns=("member_id", "timestamp", "title"),
    time_column="timestamp",
    time_layout=DATE_TIME_PATTERN,
    detail="title",
    prefix="wv",
    listed_titles_only=True,
)
APP_USAGE = TableSpec(
    name="app_usage",
    raw_schema="member_id BIGINT, event_type STRING, timestamp STRING",
    columns=("member_id", "timestamp"),
    time_column="timestamp",
    time_layout=DATE_TIME_PATTERN,
    prefix="au",
    windowed=True,
)

LOGS = (CLAIMS, WEB_VISITS, APP_USAGE)
LOG_NAMES = tuple(log.name for log in LOGS)
TABLES = (LABELS, *LOGS)
