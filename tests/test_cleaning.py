import logging
from datetime import UTC, date, datetime

import pytest

from staylift.functions.times import (
    DATE_PATTERN,
    DATE_TIME_PATTERN,
    TimeWindow,
    age_in_days,
    parse_time,
)
from staylift.operators import audits, cleaning
from staylift.operators.cleaning import Rules
from staylift.schema import (
    APP_USAGE,
    CLAIMS,
    LABELS,
    OBSERVATION_WINDOW,
    WEB_VISITS,
    WINDOW_END,
)
from staylift.sources.local import create_local_dataframe
from tests import made_up
from tests.support import assert_same_rows, configured


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("layout", "good", "bad"),
    [
        (DATE_PATTERN, made_up.EDGE_DATES, made_up.BAD_DATES),
        (DATE_TIME_PATTERN, made_up.EDGE_TIMES, made_up.BAD_TIMES),
    ],
)
def test_parse_time_accepts_only_valid_values_in_exact_format(
    spark, ansi, layout, good, bad
):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_local_dataframe(
            spark, [(text,) for text in good + bad], "text STRING"
        )
        parsed = dict(df.selectExpr("text", parse_time("text", layout)).collect())
    assert parsed == {
        text: datetime.fromisoformat(text) for text in good
    } | dict.fromkeys(bad)


def test_age_in_days_truncates_toward_zero(spark):
    expected_ages = {
        datetime(2025, 7, 15, 23): 0,
        datetime(2025, 7, 15): 1,
        datetime(2025, 7, 16, 23): 0,
        datetime(2025, 7, 17, 12): -1,
        # This midnight falls in a DST gap in the session time zone.
        datetime(2024, 9, 8): 311,
    }
    df = create_local_dataframe(
        spark, [(timestamp,) for timestamp in expected_ages], "time TIMESTAMP_NTZ"
    )
    assert (
        dict(df.selectExpr("time", age_in_days("time", WINDOW_END)).collect())
        == expected_ages
    )


def test_time_window_rejects_timezone_aware_bound():
    with pytest.raises(ValueError, match="without a zone"):
        TimeWindow(datetime(2025, 7, 1, tzinfo=UTC)).not_before("time")


@pytest.mark.parametrize(
    ("first", "last", "days"),
    [(None, None, [1, 2, 3]), (2, None, [2, 3]), (None, 2, [1, 2]), (2, 2, [2])],
)
def test_time_window_bounds_are_optional_and_inclusive(spark, first, last, days):
    raw_df = create_local_dataframe(
        spark, [(1, "I10", f"2025-07-0{d}") for d in (1, 2, 3)], CLAIMS.raw_schema
    )
    window = TimeWindow(*(day and datetime(2025, 7, day) for day in (first, last)))
    cleaned_rows = cleaning.clean(raw_df, CLAIMS, Rules(window=window)).collect()
    assert sorted(row.diagnosis_date.day for row in cleaned_rows) == days


def test_time_window_is_opt_in_for_web_visits_and_never_filters_labels(spark):
    visit = (1, None, "Sleep hygiene", None, "2025-07-17 12:00:00")
    visits_df = create_local_dataframe(spark, [visit], WEB_VISITS.raw_schema)
    labels_df = create_local_dataframe(
        spark, [(1, "2019-01-01", 0, 1)], LABELS.raw_schema
    )
    strict_rules = Rules(window=OBSERVATION_WINDOW, window_web_visits=True)
    assert (
        cleaning.clean(visits_df, WEB_VISITS, Rules(window=OBSERVATION_WINDOW)).count()
        == 1
    )
    assert cleaning.clean(visits_df, WEB_VISITS, strict_rules).count() == 0
    assert cleaning.clean(labels_df, LABELS, strict_rules).count() == 1


def test_validate_rows_reports_first_failed_check(spark):
    # The malformed timestamps are synthetic.
    expected_verdicts = {
        (None, "Unlisted", "not a time"): "null",
        (1, "sleep hygiene", "not a time"): "title",
        (1, "Sleep hygiene", ""): "malformed",
        (1, "Sleep hygiene", "2025-06-30 23:59:59"): "before",
        (1, "Sleep hygiene", "2025-07-16 00:00:00"): "after",
        (1, "Sleep hygiene", "2025-07-15 23:59:59"): "kept",
    }
    raw_df = create_local_dataframe(
        spark, expected_verdicts, "member_id BIGINT, title STRING, timestamp STRING"
    )
    rules = Rules(window=OBSERVATION_WINDOW, window_web_visits=True)
    validated_df = cleaning.validate_rows(raw_df, WEB_VISITS, rules)
    assert {row[:3]: row.verdict for row in validated_df.collect()} == expected_verdicts
    assert_same_rows(
        cleaning.kept_rows(validated_df, WEB_VISITS),
        cleaning.clean(raw_df, WEB_VISITS, rules),
    )


def test_title_allowlist_accepts_dataframe_with_duplicates(spark):
    raw_df = create_local_dataframe(
        spark, made_up.make_edge_case_tables()["web_visits"], WEB_VISITS.raw_schema
    )
    titles = ["Aerobic exercise", "", "Aerobic exercise"]
    titles_df = create_local_dataframe(
        spark, [(title,) for title in titles], "title STRING"
    )
    expected_df = cleaning.clean(raw_df, WEB_VISITS, Rules(titles))
    assert {row.title for row in expected_df.collect()} == set(titles)
    assert_same_rows(cleaning.clean(raw_df, WEB_VISITS, Rules(titles_df)), expected_df)


def test_clean_accepts_already_typed_time_column(spark):
    raw_df = create_local_dataframe(
        spark, [(1, date(2025, 7, 1)), (2, None)], "member_id INT, timestamp DATE"
    )
    assert_same_rows(cleaning.clean(raw_df, APP_USAGE), [(1, datetime(2025, 7, 1))])


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="timestamp"):
        cleaning.clean(create_local_dataframe(spark, [], "member_id BIGINT"), APP_USAGE)


def test_drop_nulls_keeps_nan_and_empty_strings_and_logs_warning(spark, caplog):
    df = create_local_dataframe(
        spark, [(float("nan"), ""), (None, "a"), (1.0, None)], "x DOUBLE, y STRING"
    )
    assert cleaning.drop_nulls(df, "things").count() == 1
    assert cleaning.drop_nulls(df, "things", ["x"]).count() == 2
    assert caplog.messages == [
        "things: dropped 2 rows with nulls",
        "things: dropped 1 rows with nulls",
    ]


def test_audit_logs_warning_for_each_nonzero_drop_count(spark, caplog):
    rows = [(1, None, "2025-07-02"), (1, "I10", "2025-06-01"), (1, "I10", "2025-07-02")]
    raw_tables = {CLAIMS: create_local_dataframe(spark, rows, CLAIMS.raw_schema)}
    audits.count_dropped_rows(raw_tables, Rules(window=OBSERVATION_WINDOW))
    assert [(level, message) for _, level, message in caplog.record_tuples] == [
        (logging.WARNING, "claims: dropped 1 rows with nulls"),
        (logging.WARNING, "claims: dropped 1 rows before the time window"),
    ]
