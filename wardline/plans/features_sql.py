"""DuckDB statements for the queries in ``features``."""

from wardline.plans.common_sql import (
    CATEGORY_COLUMNS_SQL,
    DISTINCT_STAYS,
    IS_VALID_MONTH,
    days,
    encounter_aggregates,
    features,
    stays_with_next_admission,
    timestamp_sql,
    timed_encounters,
)

LATEST_MONTH = f"""(
    SELECT max(drop_month) FROM (SELECT drop_month FROM patients
                                 UNION SELECT drop_month FROM encounters
                                 UNION SELECT drop_month FROM conditions)
    WHERE {IS_VALID_MONTH})"""

PATIENT_FEATURES = f"SELECT * FROM {features()}"

MASKED_FEATURES = f"SELECT * FROM {features(IS_VALID_MONTH, masked=True)}"

FEATURES_WITH_CHANGE_KIND = f"""
WITH newest(month) AS {LATEST_MONTH}
SELECT *, CASE
    WHEN NOT EXISTS (FROM patients, newest
                     WHERE id = patient_token AND {IS_VALID_MONTH} AND drop_month < month)
        THEN 'inserted'
    WHEN EXISTS (FROM encounters, newest WHERE patient = patient_token AND drop_month = month)
      OR EXISTS (FROM conditions, newest WHERE patient = patient_token AND drop_month = month)
        THEN 'updated'
    ELSE 'unchanged' END AS change_kind
FROM {features(IS_VALID_MONTH)}"""

DEMOGRAPHICS = f"""
SELECT patient_token AS id, age_years, {CATEGORY_COLUMNS_SQL},
       healthcare_expenses, healthcare_coverage, income
FROM {features()}"""

ENCOUNTER_STATS = f"SELECT * FROM {encounter_aggregates()}"

CONDITION_COUNTS = """
SELECT patient, count(*) AS condition_count FROM conditions WHERE patient IS NOT NULL GROUP BY 1"""

FEATURES_AT_DISCHARGE = f"""
WITH visits AS (SELECT patient, start_ts AS ts FROM {timed_encounters()}),
     diagnoses AS (SELECT patient, {timestamp_sql("start_date")} AS ts FROM conditions)
SELECT s.patient, start_ts, stop_ts, los_days, count(ts) AS prior_encounters,
       count(*) FILTER (ts >= start_ts - INTERVAL 365 DAY) AS prior_year_encounters,
       {days("max(ts)", "start_ts")} AS days_since_last,
       (SELECT count(*) FROM diagnoses d WHERE d.patient = s.patient AND d.ts <= stop_ts)
           AS condition_count,
       is_readmitted::INT AS readmit_30d
FROM {stays_with_next_admission(DISTINCT_STAYS)} s LEFT JOIN visits v ON v.patient = s.patient AND ts < start_ts
GROUP BY s.patient, start_ts, stop_ts, los_days, is_readmitted"""

LATEST_VITALS = rf"""
SELECT patient, start_ts, stop_ts, code, obs_ts, reading
FROM {DISTINCT_STAYS}
JOIN (SELECT patient, code, {timestamp_sql("obs_time")} AS obs_ts, try_cast(obs_value AS DOUBLE) AS reading
      FROM observations
      WHERE category = 'vital-signs' AND code IS NOT NULL
        AND regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?')) USING (patient)
WHERE obs_ts BETWEEN start_ts AND stop_ts
QUALIFY row_number() OVER (PARTITION BY patient, start_ts, stop_ts, code
                           ORDER BY obs_ts DESC, reading DESC) = 1"""
