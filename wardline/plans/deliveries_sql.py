"""DuckDB reference SQL for the queries in ``deliveries``."""

from wardline.plans.common_sql import (
    IS_VALID_MONTH,
    days,
    timestamp_sql,
    timed_encounters,
)

_ALL_ROWS = """(
    SELECT 'patients' AS table_name, drop_month, batch_no, row_no, id, id AS patient,
           NULL AS time_text FROM patients
    UNION ALL SELECT 'encounters', drop_month, batch_no, row_no, id, patient, start_time
              FROM encounters
    UNION ALL SELECT 'conditions', drop_month, batch_no, NULL, NULL, patient, start_date
              FROM conditions
    UNION ALL SELECT 'observations', drop_month, batch_no, NULL, NULL, patient, obs_time
              FROM observations)"""

OVERWRITE_RECEIPT = f"""
SELECT table_name, drop_month, batch_no, status, count(*) AS rows_received,
       count(*) FILTER (status = 'landed') AS rows_stored
FROM (SELECT *, CASE WHEN NOT {IS_VALID_MONTH} THEN 'refused'
                     WHEN batch_no = max(batch_no) OVER (PARTITION BY drop_month) THEN 'landed'
                     ELSE 'replaced' END AS status
      FROM {_ALL_ROWS})
GROUP BY ALL"""

APPEND_RECEIPT = f"""
SELECT table_name, drop_month, batch_no, if({IS_VALID_MONTH}, 'landed', 'refused') AS status,
       count(*) AS rows_received,
       count(*) FILTER ({IS_VALID_MONTH} AND (deliveries = 1 OR row_no IS NULL OR sending = 1))
           AS rows_stored
FROM (SELECT *, count(DISTINCT batch_no) OVER (PARTITION BY drop_month) AS deliveries,
             row_number() OVER (PARTITION BY table_name, drop_month, id ORDER BY batch_no, row_no)
                 AS sending
      FROM {_ALL_ROWS})
GROUP BY table_name, drop_month, batch_no"""

ROWS_PER_PATIENT_AT_CUTOFF = f"""
SELECT table_name, patient, count(*) AS row_count, count(DISTINCT drop_month) AS month_count,
       min(drop_month) AS first_month, max(drop_month) AS last_month
FROM {_ALL_ROWS} WHERE {IS_VALID_MONTH} AND drop_month <= '202507' GROUP BY ALL"""

DEDUPLICATED_ENCOUNTERS = """
SELECT row_no, id, drop_month, patient, encounterclass, start_time, stop_time,
       count(*) OVER (PARTITION BY id) AS copies
FROM encounters QUALIFY row_number() OVER (PARTITION BY id ORDER BY drop_month, row_no) = 1"""

DISCARDED_CORRECTIONS = " UNION ALL ".join(f"""(
    WITH cells AS (
        SELECT * FROM (SELECT row_no, id,
                              COLUMNS(* EXCLUDE (row_no, id, drop_month, batch_no))::VARCHAR
                       FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_no, id))))),
    firsts AS (SELECT first(row_no ORDER BY drop_month, row_no) FROM {table} GROUP BY id)
    SELECT '{table}' AS table_name, later.row_no, later.id, kept.row_no AS first_row_no,
           list(later.name ORDER BY later.name) AS changed_columns
    FROM cells later JOIN cells kept ON kept.id = later.id AND kept.name = later.name
    WHERE kept.row_no IN (FROM firsts) AND later.cell IS DISTINCT FROM kept.cell
    GROUP BY ALL)""" for table in ("patients", "encounters"))

LINKAGE_QUALITY = f"""
SELECT table_name, drop_month, count(*) AS row_count,
       count(*) FILTER (patient IS NULL) AS null_patient_rows,
       count(*) FILTER (patient IS NOT NULL AND first_month IS NULL) AS unknown_patient_rows,
       count(*) FILTER (first_month > drop_month) AS early_rows,
       count(*) FILTER (time_text IS NULL) AS null_time_rows,
       count(*) FILTER (time_text IS NOT NULL AND {timestamp_sql("time_text")} IS NULL)
           AS unreadable_time_rows
FROM {_ALL_ROWS}
LEFT JOIN (SELECT id AS patient, min(drop_month) AS first_month
           FROM patients WHERE {IS_VALID_MONTH} GROUP BY id) USING (patient)
WHERE table_name <> 'patients' AND {IS_VALID_MONTH}
GROUP BY table_name, drop_month"""

ENCOUNTER_TIMES = f"""
SELECT row_no, start_ts, stop_ts, {days("start_ts", "stop_ts")} AS duration_days
FROM {timed_encounters()}"""
