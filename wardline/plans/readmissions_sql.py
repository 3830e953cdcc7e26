"""DuckDB statements for the queries in ``readmissions``."""

from wardline.plans.common_sql import (
    DISTINCT_STAYS,
    IS_VALID_MONTH,
    age_days,
    unpivot_categorical,
    days,
    deduplicated_patients,
    stays_with_next_admission,
    labels,
    stays,
    timestamp_sql,
)

_COHORT = f"""(SELECT p.*, coalesce(readmit_30d, 0) AS readmit_30d
    FROM {deduplicated_patients()} p LEFT JOIN {labels()} l ON l.patient = p.id)"""
_RATE_AGGREGATES = """count(*) AS patient_count, sum(readmit_30d)::BIGINT AS readmitted_patients,
       avg(readmit_30d) AS readmit_rate"""

QUALIFYING_STAYS = f"SELECT row_no, patient, start_ts, stop_ts, los_days FROM {stays()}"

NEXT_ADMISSIONS = f"""
SELECT row_no, patient, start_ts, stop_ts, next_start, gap_days, is_readmitted
FROM {stays_with_next_admission(stays(), order="start_ts, stop_ts, row_no")}"""

READMISSION_LABELS = f"SELECT * FROM {labels()}"

STAY_EPISODES = f"""
WITH marked AS (
    SELECT *, max(stop_ts) OVER (PARTITION BY patient ORDER BY start_ts, stop_ts, row_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_stop
    FROM {stays(min_days=0)}),
numbered AS (
    SELECT *, count(*) FILTER (coalesce({days("latest_stop", "start_ts")} >= 2, true))
                  OVER (PARTITION BY patient ORDER BY start_ts, stop_ts, row_no) AS episode_no
    FROM marked),
episodes AS (
    SELECT patient, episode_no, min(start_ts) AS start_ts, max(stop_ts) AS stop_ts,
           count(*) AS row_count
    FROM numbered GROUP BY patient, episode_no)
SELECT * EXCLUDE (next_start) FROM {stays_with_next_admission("episodes")}"""

RATES_BY_DISCHARGE_MONTH = f"""
WITH months AS (
    SELECT date_trunc('month', stop_ts)::DATE AS discharge_month, count(*) AS stay_count,
           count(*) FILTER (is_readmitted) AS readmitted_stays,
           avg(is_readmitted::INT) AS readmit_rate, avg(los_days) AS mean_los_days
    FROM {stays_with_next_admission(DISTINCT_STAYS)} GROUP BY 1)
SELECT *, (SELECT sum(readmitted_stays) / sum(stay_count) FROM months
           WHERE date_diff('month', discharge_month, m.discharge_month) BETWEEN 0 AND 11)
              AS trailing_rate
FROM months m"""

LABEL_DISTRIBUTION = f"""
SELECT readmit_30d, count(*) AS patient_count, (sum(count(*)) OVER ())::BIGINT AS cohort_size,
       patient_count / cohort_size AS patient_share, count(*) OVER () = 2 AS is_trainable
FROM {_COHORT} GROUP BY readmit_30d"""

RATES_BY_RULE = f"""
WITH rules AS (FROM (VALUES (1), (2)) a(min_stay_days), (VALUES (1), (2)) b(min_gap_days),
                    (VALUES (30), (60), (90)) c(max_gap_days)),
     counted AS (FROM {stays(min_days=0)} JOIN rules ON los_days >= min_stay_days
                 WHERE patient IN (SELECT id FROM patients))
SELECT min_stay_days, min_gap_days, max_gap_days, count(patient) AS stay_count,
       count(*) FILTER (gap_days BETWEEN min_gap_days AND max_gap_days) AS readmitted_stays,
       count(DISTINCT patient) FILTER (gap_days BETWEEN min_gap_days AND max_gap_days)
           AS readmitted_patients,
       readmitted_patients / (SELECT nullif(count(DISTINCT id), 0) FROM patients) AS readmit_rate
FROM rules LEFT JOIN {stays_with_next_admission("counted", "patient, min_stay_days, min_gap_days, max_gap_days")}
     USING (min_stay_days, min_gap_days, max_gap_days)
GROUP BY min_stay_days, min_gap_days, max_gap_days"""

RATES_BY_CUTOFF = f"""
WITH cutoffs AS (SELECT drop_month AS as_of FROM patients WHERE {IS_VALID_MONTH}
                 UNION SELECT drop_month FROM encounters WHERE {IS_VALID_MONTH}),
     members AS (SELECT as_of, id FROM cutoffs
                 JOIN {deduplicated_patients(IS_VALID_MONTH)} ON drop_month <= as_of),
     so_far AS (SELECT as_of, s.* FROM members m
                JOIN {stays(IS_VALID_MONTH)} s ON s.patient = m.id AND s.drop_month <= as_of)
SELECT *, readmitted_patients / nullif(patient_count, 0) AS readmit_rate
FROM (SELECT as_of, (SELECT count(*) FROM members m WHERE m.as_of = c.as_of) AS patient_count,
             count(patient) AS stay_count,
             count(DISTINCT patient) FILTER (is_readmitted) AS readmitted_patients
      FROM cutoffs c LEFT JOIN {stays_with_next_admission("so_far", "as_of, patient")} USING (as_of)
      GROUP BY as_of)"""

RATES_BY_DEMOGRAPHICS = f"""
WITH cohort AS {_COHORT}
SELECT feature, category, {_RATE_AGGREGATES}
FROM (FROM {unpivot_categorical("cohort", "readmit_30d")}
      UNION ALL
      SELECT readmit_30d, 'age_decade',
             (floor({age_days(timestamp_sql("birthdate"))} / 3652.5)::BIGINT * 10)::VARCHAR
      FROM cohort)
GROUP BY feature, category"""

RATES_BY_CONDITION = f"""
WITH cohort AS {_COHORT}
SELECT code, {_RATE_AGGREGATES}, readmit_rate / (SELECT nullif(avg(readmit_30d), 0) FROM cohort) AS lift
FROM (SELECT DISTINCT patient, code FROM conditions WHERE code IS NOT NULL)
JOIN cohort ON id = patient
GROUP BY code"""
