"""DuckDB statements for the queries in ``privacy``."""

from wardline.plans.common_sql import (
    CATEGORY_COLUMNS_SQL,
    IS_VALID_MONTH,
    days,
    deduplicated_patients,
    offset,
    shifted_timestamp,
    timestamp_sql,
    token,
)
from wardline.schemas import CLINICAL_TABLES, TIME_COLUMNS

_UP_TO_CUTOFF = f"{IS_VALID_MONTH} AND drop_month <= '202509'"
_DURATION = f"{days('shifted_start', 'shifted_stop')} AS duration_days"


def _with_token(table: str, where: str = "true") -> str:
    if table == "patients":
        unique_patients = deduplicated_patients(where)
        return f"(SELECT *, id AS patient, {token('id')} AS patient_token FROM {unique_patients})"
    is_known = f"patient IN (SELECT id FROM patients WHERE {where})"
    return f"""(SELECT *, if({is_known}, {token("patient")}, NULL) AS patient_token
        FROM {table} WHERE {where})"""


TOKEN_MAP = f"SELECT DISTINCT id, {token('id')} AS patient_token FROM patients WHERE id IS NOT NULL"

MASKED_PATIENTS = f"""
SELECT row_no, birthdate, deathdate, marital, race, ethnicity, gender, state, healthcare_expenses,
       healthcare_coverage, income, drop_month, batch_no, {token("id")} AS patient_token
FROM patients"""

TOKENISED_OBSERVATIONS = f"""
SELECT patient_token, * EXCLUDE (patient, patient_token) FROM {_with_token("observations")}"""

MASKED_ENCOUNTERS = f"""
SELECT row_no, id, encounterclass, patient_token, {shifted_timestamp("start_time")} AS shifted_start,
       {shifted_timestamp("stop_time")} AS shifted_stop, {_DURATION}
FROM {_with_token("encounters")}"""

SHIFTED_ENCOUNTERS = f"SELECT * EXCLUDE (id, encounterclass) FROM ({MASKED_ENCOUNTERS})"

MASKED_SNAPSHOT_ROWS = f"""
SELECT *, {_DURATION} FROM (
    SELECT 'encounters' AS table_name, drop_month, patient_token, id AS encounter_id, code,
           {shifted_timestamp("start_time")} AS shifted_start, {shifted_timestamp("stop_time")} AS shifted_stop
    FROM {_with_token("encounters", _UP_TO_CUTOFF)}
    UNION ALL SELECT 'patients', drop_month, patient_token, NULL, NULL, {shifted_timestamp("birthdate")}, NULL
    FROM {_with_token("patients", _UP_TO_CUTOFF)}
    UNION ALL SELECT 'conditions', drop_month, patient_token, encounter, code, NULL, NULL
    FROM {_with_token("conditions", _UP_TO_CUTOFF)}
    UNION ALL SELECT 'observations', drop_month, patient_token, encounter, code, NULL, NULL
    FROM {_with_token("observations", _UP_TO_CUTOFF)})"""

_SHIFTED_VALUES = " UNION ALL ".join(
    f"""SELECT patient_token, '{column}' AS column_name, {shifted_timestamp(column)} AS ts
        FROM {_with_token(table)}"""
    for table, columns in TIME_COLUMNS.items()
    for column in columns
)
SHIFTED_DATE_RANGES = f"""
SELECT patient_token, column_name, count(*) AS value_count, min(ts) AS earliest_ts,
       max(ts) AS latest_ts, {days("min(ts)", "max(ts)")} AS span_days
FROM ({_SHIFTED_VALUES}) WHERE ts IS NOT NULL GROUP BY patient_token, column_name"""

_MONTH_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, patient, patient_token, drop_month
        FROM {_with_token(table, IS_VALID_MONTH)}""" for table in CLINICAL_TABLES
)
REFRESH_COUNTS = f"""
SELECT table_name, patient_token, count(*) AS row_count,
       count(*) FILTER (drop_month > '202509') AS added_rows,
       count(*) FILTER (drop_month <= '202509' AND first_month > '202509') AS relinked_rows
FROM ({_MONTH_ROWS})
LEFT JOIN (SELECT id AS patient, drop_month AS first_month FROM {deduplicated_patients(IS_VALID_MONTH)})
     USING (patient)
GROUP BY table_name, patient_token"""

IDENTIFIER_LEAKS = " UNION ALL ".join(
    f"""SELECT {token("patient")} AS patient_token, '{column}' AS identifier_kind,
               count(*) AS leaking_rows, min(drop_month) AS first_month
        FROM observations o
        WHERE EXISTS (SELECT * FROM patients p
                      WHERE p.id = o.patient AND p.{column} <> '' AND contains(o.obs_value, p.{column}))
        GROUP BY patient""" for column in ("id", "ssn", "phone", "last_name")
)

K_ANONYMITY_PROFILE = f"""
SELECT group_size, count(*) AS group_count, sum(group_size)::BIGINT AS patient_count,
       sum(sum(group_size)) OVER (ORDER BY group_size) / sum(sum(group_size)) OVER ()
           AS share_at_most
FROM (SELECT count(*) AS group_size FROM {deduplicated_patients()}
      GROUP BY {CATEGORY_COLUMNS_SQL}, year({timestamp_sql("birthdate")}))
GROUP BY group_size"""

OFFSET_EXPOSURE = f"""
WITH visits AS (
    SELECT patient_token, id AS encounter, min(shifted_start)::DATE AS shifted_day
    FROM ({MASKED_ENCOUNTERS}) GROUP BY ALL),
clues AS (
    SELECT 'conditions' AS table_name, patient_token, encounter,
           min({timestamp_sql("start_date")})::DATE AS true_day
    FROM {_with_token("conditions")} GROUP BY ALL
    UNION ALL SELECT 'observations', patient_token, encounter, min({timestamp_sql("obs_time")})::DATE
    FROM {_with_token("observations")} GROUP BY ALL),
guesses AS (
    SELECT table_name, patient_token, shifted_day - true_day AS guess
    FROM clues JOIN visits USING (patient_token, encounter)
    WHERE guess IS NOT NULL GROUP BY table_name, patient_token, guess
    QUALIFY row_number() OVER (PARTITION BY table_name, patient_token
                               ORDER BY count(*) DESC, guess DESC) = 1)
SELECT table_name, count(*) AS patients_with_clue,
       count(*) FILTER (to_days(guess::INT) = {offset("patient_token")}) AS exposed,
       exposed / (SELECT count(DISTINCT id) FROM patients) AS exposed_share
FROM guesses GROUP BY table_name"""
