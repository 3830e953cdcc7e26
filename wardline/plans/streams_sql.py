"""DuckDB SQL for the final output tables of the queries in ``streams``."""

from wardline.plans.common_sql import (
    DISTINCT_STAYS,
    IS_VALID_MONTH,
    encounter_aggregates,
    features,
    stays_with_next_admission,
    scored,
)
from wardline.plans.scoring_sql import SCORED_REQUESTS

LANDED_ENCOUNTERS = f"""
SELECT row_no, drop_month, batch_no, id, patient, encounterclass, start_time, stop_time
FROM encounters WHERE {IS_VALID_MONTH}
QUALIFY row_number() OVER (PARTITION BY drop_month, id ORDER BY batch_no, row_no) = 1"""

CURRENT_ENCOUNTER_STATS = f"""
SELECT * REPLACE (coalesce(avg_enc_duration_days, 0) AS avg_enc_duration_days,
                  coalesce(active_span_days, 0) AS active_span_days)
FROM {encounter_aggregates()}"""

CURRENT_LABELS = f"""
SELECT patient, count(*) AS stay_count, count(*) FILTER (is_readmitted) AS readmitted_stays,
       max(is_readmitted)::INT AS readmit_30d,
       max(next_start) FILTER (is_readmitted) AS last_readmission
FROM {stays_with_next_admission(DISTINCT_STAYS)} GROUP BY patient"""

CURRENT_PATIENT_RISK = f"""
SELECT patient_token AS patient, encounter_count, condition_count, probability, prediction
FROM {scored(features(), "patient_token")}"""

RESPONSES = f"""
SELECT request_id, received_at, patient_token, prediction, probability, threshold, run_id
FROM {SCORED_REQUESTS}"""

HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(r.received_at))) AS hour_start,
       count(*) AS request_count, count(*) - count(probability) AS rejected_count,
       count(*) FILTER (prediction = 1) AS flagged_count, avg(probability) AS mean_probability
FROM (SELECT DISTINCT request_id, received_at FROM score_requests) r
LEFT JOIN {SCORED_REQUESTS} USING (request_id)
GROUP BY 1"""

LATEST_RISK = f"""
SELECT patient_token, request_id, received_at, probability, prediction,
       count(*) OVER (PARTITION BY patient_token) AS request_count
FROM {SCORED_REQUESTS} WHERE patient_token IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_token
                           ORDER BY received_at DESC, request_id DESC) = 1"""
