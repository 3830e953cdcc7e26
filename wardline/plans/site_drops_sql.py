"""DuckDB SQL for the queries in ``site_drops``. Assumes quotes only enclose whole CSV fields."""

from wardline.plans.common_sql import (
    CATEGORY_COLUMNS_SQL,
    IS_INPATIENT,
    age_days,
    days,
    stays_with_next_admission,
    offset,
    timestamp_sql,
    token,
)
from wardline.schemas import CATEGORICAL_INPUTS, MONEY_INPUTS

# Table files in month folders, each parsed into a header and valid records (lists of fields).
_FILES = r"""(
    SELECT * EXCLUDE (records), records[1] AS header,
           [cells FOR cells IN records[2:] IF len(cells) <= len(records[1])] AS records
    FROM (SELECT file_id, site_id, folder, file_name,
                 [[if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                   FOR cell IN regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1)]
                  FOR record IN regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''),
                                                   '(?:"[^"]*"|[^"\r\n])+')] AS records
          FROM drop_files
          WHERE regexp_full_match(folder, '[0-9]{6}') AND file_name IN
                ('patients.csv', 'encounters.csv', 'conditions.csv', 'observations.csv')))"""
_MONTHS = """(SELECT DISTINCT site_id, folder FROM drop_files
    WHERE regexp_full_match(folder, '[0-9]{6}'))"""
_NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"


def build_records_sql(table: str, **headers: str) -> str:
    """Build a subquery of a table's valid CSV records, with one column per ``headers`` entry."""
    field_exprs = {
        name: f"cells[list_position(header, '{header}')]"
        for name, header in headers.items()
    }
    columns = ", ".join(
        f"if({expr} IN {_NULL_MARKERS}, NULL, {expr}) AS {name}"
        for name, expr in field_exprs.items()
    )
    return f"""(SELECT file_id, site_id, folder, record_no, {columns}
        FROM (SELECT file_id, site_id, folder, header, unnest(records) AS cells,
                     generate_subscripts(records, 1) AS record_no
              FROM {_FILES} WHERE file_name = '{table}.csv'))"""


_OBSERVATIONS_SOURCE = build_records_sql(
    "observations",
    patient="PATIENT",
    encounter="ENCOUNTER",
    obs_time="DATE",
    category="CATEGORY",
    code="CODE",
    obs_value="VALUE",
    units="UNITS",
)
OBSERVATION_RECORDS = f"""
SELECT site_id, folder, patient, encounter, {timestamp_sql("obs_time")} AS obs_ts,
       category, code, obs_value, units
FROM {_OBSERVATIONS_SOURCE}"""

_ENCOUNTERS_SOURCE = build_records_sql(
    "encounters",
    id="Id",
    patient="PATIENT",
    encounterclass="ENCOUNTERCLASS",
    code="CODE",
    start_time="START",
    stop_time="STOP",
)
ENCOUNTER_RECORDS = f"""
SELECT file_id, site_id, folder, id, patient, encounterclass, code,
       {timestamp_sql("start_time")} AS start_ts, {timestamp_sql("stop_time")} AS stop_ts
FROM {_ENCOUNTERS_SOURCE}"""

_PATIENTS_SOURCE = build_records_sql(
    "patients",
    id="Id",
    born="BIRTHDATE",
    gender="GENDER",
    marital="MARITAL",
    state="STATE",
    zip="ZIP",
    fips="FIPS",
    language_name="LANGUAGE",
    earned="INCOME",
)
PATIENT_RECORDS = f"""
SELECT site_id, folder, record_no, id, {timestamp_sql("born")}::DATE AS birthdate,
       gender, marital, state, zip, fips, language_name,
       if(regexp_full_match(earned, '[-+.0-9eE]+'), try_cast(earned AS DOUBLE), NULL) AS income
FROM {_PATIENTS_SOURCE}"""

MONTH_CATALOG = f"""
SELECT site_id, folder, (row_number() OVER (PARTITION BY site_id ORDER BY folder))::INT AS month_no,
       folder = max(folder) OVER (PARTITION BY site_id) AS is_latest,
       max(len(records)) FILTER (file_name = 'patients.csv') AS patient_rows,
       max(len(records)) FILTER (file_name = 'encounters.csv') AS encounter_rows,
       max(len(records)) FILTER (file_name = 'conditions.csv') AS condition_rows,
       max(len(records)) FILTER (file_name = 'observations.csv') AS observation_rows
FROM {_MONTHS} LEFT JOIN {_FILES} USING (site_id, folder)
GROUP BY site_id, folder"""

FOLDER_COMPLETENESS = """
SELECT site_id, folder, is_month, missing_files, len(missing_files) = 0 AS is_complete,
       CASE WHEN NOT is_month THEN 'bad_month' WHEN is_complete THEN 'refused' ELSE 'written' END
           AS plain_landing
FROM (SELECT *, regexp_full_match(folder, '[0-9]{6}') AS is_month,
             [name FOR name IN
                  ['conditions.csv', 'encounters.csv', 'observations.csv', 'patients.csv']
              IF NOT list_contains(present, name)] AS missing_files
      FROM (SELECT site_id, folder, list(file_name) AS present FROM drop_files GROUP BY ALL))"""

HEADER_CHANGES = f"""
SELECT site_id, file_name, folder, previous_folder,
       list_sort(list_distinct([h FOR h IN header IF h NOT IN previous])) AS added_columns,
       list_sort(list_distinct([h FOR h IN previous IF h NOT IN header])) AS removed_columns,
       [h FOR h IN header IF h IN previous] <> [h FOR h IN previous IF h IN header] AS is_reordered
FROM (SELECT site_id, file_name, folder, header,
             lag(folder) OVER months AS previous_folder, lag(header) OVER months AS previous
      FROM {_FILES} WHERE header IS NOT NULL
      WINDOW months AS (PARTITION BY site_id, file_name ORDER BY folder))
WHERE previous_folder IS NOT NULL"""

_CHILD_RECORDS = " UNION ALL ".join(
    f"SELECT site_id, '{table}', patient FROM {build_records_sql(table, patient='PATIENT')}"
    for table in ("encounters", "conditions", "observations")
)
MASKED_RECORD_COUNTS = f"""
WITH known AS (SELECT DISTINCT site_id, id FROM {build_records_sql("patients", id="Id")} WHERE id NOTNULL),
     sent AS (SELECT site_id, 'patients' AS table_name, id AS patient FROM known
              UNION ALL {_CHILD_RECORDS})
SELECT sent.site_id, table_name, {token("id")} AS patient_token, as_of, count(*) AS row_count
FROM sent
JOIN (SELECT site_id, max(folder) AS as_of FROM {_MONTHS} GROUP BY site_id) USING (site_id)
LEFT JOIN known ON known.site_id = sent.site_id AND known.id = sent.patient
WHERE sent.site_id IN (SELECT site_id FROM {_FILES} GROUP BY 1 HAVING count(DISTINCT file_name) = 4)
GROUP BY ALL"""

SITE_LABELS = f"""
WITH site_stays AS (
    SELECT * FROM ({ENCOUNTER_RECORDS})
    WHERE patient IS NOT NULL AND {days("start_ts", "stop_ts")} >= 2
      AND ({IS_INPATIENT}
           OR site_id NOT IN (SELECT site_id FROM {_FILES} WHERE 'ENCOUNTERCLASS' IN header)))
SELECT site_id, patient, count(*) AS stay_count, max(is_readmitted)::INT AS readmit_30d
FROM {stays_with_next_admission("site_stays", "site_id, patient")} GROUP BY ALL"""

_REQUIRED_HEADERS = {
    name: name.upper() for name in ("birthdate", *CATEGORICAL_INPUTS, *MONEY_INPUTS)
}
_MONEY_CASTS = ", ".join(
    f"if(regexp_full_match({name}, '[-+.0-9eE]+'), try_cast({name} AS DOUBLE), NULL) AS {name}"
    for name in MONEY_INPUTS
)
SITE_FEATURES = f"""
WITH files AS (FROM {_FILES} WHERE folder <= '202512'),
     sites AS (
        SELECT site_id,
               coalesce(bool_or(file_name = 'encounters.csv' AND 'ENCOUNTERCLASS' IN header), false)
                   AS has_class,
               list_has_all(flatten(list(header) FILTER (file_name = 'patients.csv')),
                            {list(_REQUIRED_HEADERS.values())}) AS has_columns
        FROM files GROUP BY site_id HAVING count(DISTINCT file_name) = 4),
     people AS (
        SELECT *, {token("id")} AS patient_token, {offset("patient_token")} AS shift
        FROM {build_records_sql("patients", id="Id", **_REQUIRED_HEADERS)} WHERE id NOTNULL AND folder <= '202512'
        QUALIFY row_number() OVER (PARTITION BY site_id, id ORDER BY folder, record_no) = 1),
     visits AS (FROM ({ENCOUNTER_RECORDS}) JOIN sites USING (site_id) WHERE folder <= '202512'),
     site_stays AS (FROM visits
                    WHERE {days("start_ts", "stop_ts")} >= 2 AND ({IS_INPATIENT} OR NOT has_class))
SELECT site_id, patient_token,
       round({age_days(timestamp_sql("birthdate") + " + shift")} / 365.25, 1) AS age_years,
       {CATEGORY_COLUMNS_SQL}, {_MONEY_CASTS}, coalesce(visit_count, 0) AS encounter_count,
       coalesce(mean_days, 0) AS avg_enc_duration_days,
       earliest + shift AS first_encounter, latest + shift AS last_encounter,
       coalesce({days("earliest", "latest")}, 0) AS active_span_days,
       coalesce(diagnoses, 0) AS condition_count, coalesce(came_back, 0) AS readmit_30d,
       CASE WHEN NOT has_columns THEN 'missing_columns'
            WHEN count(DISTINCT readmit_30d) OVER (PARTITION BY site_id) = 1 THEN 'one_class'
            ELSE 'written' END AS site_status
FROM people JOIN sites USING (site_id)
LEFT JOIN (SELECT site_id, patient AS id, count(start_ts) AS visit_count, min(start_ts) AS earliest,
                  max(start_ts) AS latest, avg({days("start_ts", "stop_ts")}) AS mean_days
           FROM visits GROUP BY 1, 2) USING (site_id, id)
LEFT JOIN (SELECT site_id, id, count(*) AS diagnoses FROM {build_records_sql("conditions", id="PATIENT")}
           WHERE folder <= '202512' GROUP BY 1, 2) USING (site_id, id)
LEFT JOIN (SELECT site_id, patient AS id, max(is_readmitted)::INT AS came_back
           FROM {stays_with_next_admission("site_stays", "site_id, patient")} GROUP BY 1, 2) USING (site_id, id)"""
