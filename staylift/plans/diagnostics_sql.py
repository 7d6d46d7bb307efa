"""DuckDB reference SQL for the diagnostic queries."""

from __future__ import annotations

from staylift.plans import dataset_sql as data
from staylift.plans.features_sql import MODEL_INPUTS_SQL

# Maps each feature to a predicate that is true when its value is observed rather than imputed.
FEATURES = {"signup_date_dt": "true"} | {
    feature: observed_condition
    for p in data.FEATURE_PREFIXES.values()
    for feature, observed_condition in [
        (f"{p}_count", "true"),
        (f"first_{p}_dt", f"{p}_count > 0"),
        (f"last_{p}_dt", f"{p}_count > 0"),
    ]
}

UNPIVOTED_FEATURES_SQL = data.union_all(
    f"""SELECT split, outreach, retained, '{feature}' AS feature, {feature}::DOUBLE AS value,
               {observed_condition} AS is_real FROM inputs"""
    for feature, observed_condition in FEATURES.items()
)

WITH_FEATURE_VALUES = f"""
WITH inputs AS MATERIALIZED ({MODEL_INPUTS_SQL}),
features AS (SELECT unnest({list(FEATURES)}) AS feature),
feature_values AS MATERIALIZED ({UNPIVOTED_FEATURES_SQL})"""


def _outcomes(split: str) -> str:
    labels_sql = data.clean_labels(split)
    return (
        f"SELECT *, 1 - churn AS retained FROM ({labels_sql}) WHERE {data.VALID_FLAGS}"
    )


AVERAGE_OUTREACH_EFFECT_SQL = data.union_all(f"""
    SELECT '{split}' AS split, n_treated, n_untreated,
           p1 AS retention_treated, p0 AS retention_untreated, p1 - p0 AS uplift,
           sqrt(p1 * (1 - p1) / n_treated + p0 * (1 - p0) / n_untreated) AS std_error
    FROM (SELECT {data.ARM_SIZES}, avg(retained) FILTER (outreach = 1) AS p1,
                 avg(retained) FILTER (outreach = 0) AS p0
          FROM ({_outcomes(split)}))""" for split in data.SPLIT_PREFIXES)

TREATMENT_BALANCE_SQL = f"""{WITH_FEATURE_VALUES}
SELECT feature, {data.ARM_SIZES},
       avg(value) FILTER (outreach = 1) AS mean_treated,
       avg(value) FILTER (outreach = 0) AS mean_untreated,
       (mean_treated - mean_untreated) / nullif(sqrt((
           var_samp(value) FILTER (outreach = 1) + var_samp(value) FILTER (outreach = 0)) / 2), 0)
           AS std_difference
FROM features LEFT JOIN (FROM feature_values WHERE split = 'train' AND is_real) USING (feature)
GROUP BY feature"""

SPLIT_FEATURE_DRIFT_SQL = f"""{WITH_FEATURE_VALUES},
counts AS (
    SELECT feature, value, count(*) FILTER (split = 'train') AS train,
           count(*) FILTER (split = 'test') AS test
    FROM features LEFT JOIN feature_values USING (feature) GROUP BY ALL),
shares AS (
    SELECT feature, value,
           (sum(train) OVER whole)::BIGINT AS n_train, (sum(test) OVER whole)::BIGINT AS n_test,
           sum(train) OVER below AS train_below, sum(test) OVER below AS test_below
    FROM counts
    WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY value)),
gaps AS (SELECT *, abs(train_below * n_test - test_below * n_train) AS gap FROM shares)
SELECT feature, n_train, n_test, gap / nullif(n_train * n_test, 0) AS max_gap,
       CASE WHEN n_train * n_test > 0 THEN value END AS at_value
FROM gaps QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gap DESC, value) = 1"""

UPLIFT_BY_FEATURE_BAND_SQL = f"""{WITH_FEATURE_VALUES}
SELECT feature, band::INT AS band, min(value) AS min_value, max(value) AS max_value,
       {data.ARM_SIZES}, {data.UPLIFT} AS uplift
FROM (SELECT *, 5 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
                // count(*) OVER (PARTITION BY feature) + 1 AS band
      FROM feature_values WHERE split = 'train')
GROUP BY ALL"""

UPLIFT_BY_CODE_AND_TITLE_SQL = f"""
SELECT source, detail, {data.ARM_SIZES}, {data.UPLIFT} AS uplift
FROM ({_outcomes("train")})
JOIN (SELECT DISTINCT member_id, source, detail FROM ({data.events()}) WHERE source != 'app_usage')
USING (member_id)
GROUP BY ALL"""

FEATURE_QINI_SCREEN_SQL = f"""{WITH_FEATURE_VALUES},
rankings AS (
    SELECT *, concat_ws(' ', split, feature, direction) AS curve
    FROM (SELECT *, unnest(['high_first', 'low_first']) AS direction
          FROM (SELECT unnest(['train', 'test']) AS split, feature FROM features))),
scored AS (
    SELECT *, CASE direction WHEN 'high_first' THEN value ELSE -value END AS te
    FROM rankings JOIN feature_values USING (split, feature))
SELECT split, feature, direction, coalesce(n_scores, 0) AS n_scores, qini_score
FROM rankings LEFT JOIN ({data.qini_scores("FROM scored")}) USING (curve)"""
