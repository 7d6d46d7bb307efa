"""Check every SQL-expressible query against its reference SQL on sample, edge-case and empty data."""

import pytest

from staylift.operators import skew
from staylift.plans import (
    campaign,
    campaign_sql,
    diagnostics,
    diagnostics_sql,
    features,
    features_sql,
    modelling,
    modelling_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)
from staylift.sources import parquet
from tests.support import assert_matches_sql, configured

REFERENCE_SQL = {
    quality.strict_load_check: quality_sql.STRICT_LOAD_CHECK_SQL,
    quality.dropped_row_audit: quality_sql.DROPPED_ROW_AUDIT_SQL,
    quality.drop_nulls_in_required_columns: quality_sql.DROP_NULLS_IN_REQUIRED_COLUMNS_SQL,
    quality.repeated_row_audit: quality_sql.REPEATED_ROW_AUDIT_SQL,
    quality.label_key_audit: quality_sql.LABEL_KEY_AUDIT_SQL,
    quality.event_coverage_audit: quality_sql.EVENT_COVERAGE_AUDIT_SQL,
    quality.title_profile: quality_sql.TITLE_PROFILE_SQL,
    quality.diagnosis_code_profile: quality_sql.DIAGNOSIS_CODE_PROFILE_SQL,
    features.claims_features: features_sql.CLAIMS_FEATURES_SQL,
    features.web_visit_features: features_sql.WEB_VISIT_FEATURES_SQL,
    features.app_usage_features: features_sql.APP_USAGE_FEATURES_SQL,
    features.claims_focus_features: features_sql.CLAIMS_FOCUS_FEATURES_SQL,
    features.claims_by_code: features_sql.CLAIMS_BY_CODE_SQL,
    features.claims_pivot: features_sql.CLAIMS_PIVOT_SQL,
    features.member_features: features_sql.MEMBER_FEATURES_SQL,
    features.member_features_unfilled: features_sql.MEMBER_FEATURES_UNFILLED_SQL,
    features.member_features_windowed: features_sql.MEMBER_FEATURES_WINDOWED_SQL,
    features.member_features_by_code: features_sql.MEMBER_FEATURES_BY_CODE_SQL,
    features.model_inputs: features_sql.MODEL_INPUTS_SQL,
    features.feature_backfill: features_sql.FEATURE_BACKFILL_SQL,
    features.windowed_event_timeline: features_sql.WINDOWED_EVENT_TIMELINE_SQL,
    diagnostics.average_outreach_effect: diagnostics_sql.AVERAGE_OUTREACH_EFFECT_SQL,
    diagnostics.treatment_balance: diagnostics_sql.TREATMENT_BALANCE_SQL,
    diagnostics.split_feature_drift: diagnostics_sql.SPLIT_FEATURE_DRIFT_SQL,
    diagnostics.uplift_by_feature_band: diagnostics_sql.UPLIFT_BY_FEATURE_BAND_SQL,
    diagnostics.uplift_by_code_and_title: diagnostics_sql.UPLIFT_BY_CODE_AND_TITLE_SQL,
    diagnostics.feature_qini_screen: diagnostics_sql.FEATURE_QINI_SCREEN_SQL,
    modelling.effect_by_group_means: modelling_sql.EFFECT_BY_GROUP_MEANS_SQL,
    campaign.priority_list: campaign_sql.PRIORITY_LIST_SQL,
    campaign.top_n_members: campaign_sql.TOP_N_MEMBERS_SQL,
    campaign.qini_curve: campaign_sql.QINI_CURVE_SQL,
    campaign.qini_benchmarks: campaign_sql.QINI_BENCHMARKS_SQL,
    campaign.qini_score: campaign_sql.QINI_SCORE_SQL,
    campaign.uplift_curve_area: campaign_sql.UPLIFT_CURVE_AREA_SQL,
    campaign.outreach_size: campaign_sql.OUTREACH_SIZE_SQL,
    campaign.outreach_size_by_cost: campaign_sql.OUTREACH_SIZE_BY_COST_SQL,
    campaign.outreach_contact_list: campaign_sql.OUTREACH_CONTACT_LIST_SQL,
    campaign.uplift_at_k: campaign_sql.UPLIFT_AT_K_SQL,
    campaign.uplift_by_decile: campaign_sql.UPLIFT_BY_DECILE_SQL,
    campaign.uplift_report: campaign_sql.UPLIFT_REPORT_SQL,
    streams.stream_ingest_web_visits: streams_sql.CLEAN_WEB_VISITS_SQL,
    streams.stream_member_features: features_sql.MEMBER_FEATURES_SQL,
    streams.stream_daily_activity: streams_sql.DAILY_ACTIVITY_SQL,
    streams.stream_top_members: streams_sql.TOP_MEMBERS_SQL,
    streams.stream_qini_by_band: streams_sql.QINI_BY_BAND_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_data, query):
    assert_matches_sql(query(spark, any_data), any_data, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [
        quality.dropped_row_audit,
        quality.title_profile,
        features.member_features,
        features.member_features_by_code,
        features.windowed_event_timeline,
        streams.stream_ingest_web_visits,
        streams.stream_member_features,
    ],
    ids=lambda query: query.__name__,
)
def test_hot_key_and_large_title_list_code_paths_match_reference_sql(
    spark, odd_data, monkeypatch, query
):
    monkeypatch.setattr(parquet, "MAX_INLINE_TITLES", 0)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, odd_data), odd_data, REFERENCE_SQL[query])
