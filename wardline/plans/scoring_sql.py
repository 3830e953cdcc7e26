"""DuckDB statements for the queries in ``scoring``."""

from wardline.operators.requests import NUMBER_FIELDS, TEXT_FIELDS, INTEGER_FIELDS
from wardline.plans.common_sql import (
    IS_VALID_MONTH,
    unpivot_categorical,
    contributions,
    features,
    unpivot_numeric,
    scored,
    token,
)
from wardline.plans.features_sql import LATEST_MONTH

_JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_NUMERIC_FIELDS = NUMBER_FIELDS + INTEGER_FIELDS

_FIELD_EXPRS = (
    [
        f"""if(regexp_full_match(object ->> '{name}', '{_JSON_NUMBER}'),
           try_cast(object ->> '{name}' AS DOUBLE), NULL) AS {name.lower()}"""
        for name in _NUMERIC_FIELDS
    ]
    + [
        f"if(json_type(object, '{name}') = 'VARCHAR', object ->> '{name}', NULL) AS {name.lower()}"
        for name in (*TEXT_FIELDS, "patient_token")
    ]
)
_FIELD_CHECKS = {
    **{name: f"isfinite({name})" for name in NUMBER_FIELDS},
    **{name: f"isfinite({name}) AND {name} = floor({name})" for name in INTEGER_FIELDS},
    **{name: f"{name} IS NOT NULL" for name in TEXT_FIELDS},
    "patient_token": "coalesce(json_type(object, 'patient_token'), 'NULL') IN ('NULL', 'VARCHAR')",
}
_FIELD_ERRORS = ", ".join(
    f"if({check}, NULL, '{name}')" for name, check in _FIELD_CHECKS.items()
)

# DuckDB accepts NaN, Infinity and trailing commas in JSON, so reject them outside string literals.
_IS_NONSTANDARD_JSON = r"""regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'),
    '(?i)nan|inf|,\s*[]}]')"""
_VALIDATED_REQUESTS = f"""(
    SELECT *, if(json_type(object) = 'OBJECT', list_sort(list_distinct([{_FIELD_ERRORS}])), ['body'])
                  AS bad_fields
    FROM (SELECT *, {", ".join(_FIELD_EXPRS)}
          FROM (SELECT DISTINCT request_id, make_timestamp(epoch_us(received_at)) AS received_at,
                       if(json_valid(body) AND NOT {_IS_NONSTANDARD_JSON}, body, NULL) AS object
                FROM score_requests)))"""
VALID_REQUESTS = f"(SELECT * FROM {_VALIDATED_REQUESTS} WHERE len(bad_fields) = 0)"

SCORED_REQUESTS = scored(VALID_REQUESTS, "request_id")

REQUEST_VALIDATION_RESULTS = f"SELECT request_id, len(bad_fields) = 0 AS is_valid, bad_fields FROM {_VALIDATED_REQUESTS}"

BATCH_RESPONSES = f"""
SELECT request_id, if(probability IS NULL, 'rejected', 'scored') AS status,
       prediction, probability, threshold, run_id
FROM (SELECT DISTINCT request_id FROM score_requests) LEFT JOIN {SCORED_REQUESTS} USING (request_id)"""

COHORT_SCORES = f"""
SELECT row_no, patient_token, probability, threshold, prediction, run_id
FROM {scored("training_cohort")}"""

SNAPSHOT_SCORES = f"""
SELECT {token("patient_token")} AS patient_token, {LATEST_MONTH} AS as_of,
       probability, prediction, run_id
FROM {scored(features(IS_VALID_MONTH), "patient_token")}"""

RISKIEST_PER_STATE = f"""
SELECT patient_token, state,
       (row_number() OVER (PARTITION BY state ORDER BY probability DESC, patient_token))::INT
           AS risk_rank,
       probability
FROM {scored("training_cohort")}
WHERE row_no IN (SELECT min(row_no) FROM training_cohort GROUP BY patient_token)
QUALIFY risk_rank <= 20"""

TOP_CONTRIBUTIONS = f"""
SELECT row_no,
       (row_number() OVER (PARTITION BY row_no ORDER BY contribution DESC, feature))::INT
           AS driver_rank,
       feature, contribution
FROM {contributions("training_cohort")}
WHERE model_version = (SELECT max(model_version) FROM registered_models)
QUALIFY driver_rank <= 3"""

INPUT_DRIFT = f"""
WITH requests AS MATERIALIZED (SELECT *, received_at::DATE AS request_date FROM {VALID_REQUESTS}),
days AS (SELECT request_date, count(*) AS request_count FROM requests GROUP BY ALL),
ranges AS (
    SELECT feature, avg(value) AS mean, min(value) AS low, max(value) AS high,
           if(low = high, 1, stddev_pop(value)) AS spread
    FROM {unpivot_numeric("training_cohort")} GROUP BY feature),
baseline AS (
    SELECT feature, category, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS expected
    FROM {unpivot_categorical("training_cohort")} WHERE category IS NOT NULL GROUP BY feature, category),
requested AS (
    SELECT request_date, feature, category, count(*) / any_value(request_count) AS observed
    FROM {unpivot_categorical("requests", "request_date")} JOIN days USING (request_date) GROUP BY ALL)
SELECT request_date, feature, count(*) AS request_count, (avg(value) - mean) / spread AS drift,
       avg((value < low OR value > high)::INT) AS unseen_share
FROM {unpivot_numeric("requests", "request_date")} JOIN ranges USING (feature)
GROUP BY request_date, feature, mean, spread
UNION ALL
SELECT request_date, feature, request_count,
       if(count(expected) > 0, sum(abs(coalesce(observed, 0) - coalesce(expected, 0))) / 2, NULL),
       if(count(expected) > 0, sum(if(expected IS NULL, observed, 0)), NULL)
FROM requested
FULL JOIN (SELECT request_date, baseline.* FROM days, baseline)
     USING (request_date, feature, category)
JOIN days USING (request_date)
GROUP BY ALL"""

DAILY_OUTCOMES = f"""
SELECT received_at::DATE AS request_date, count(*) AS scored_count,
       count(*) - count(outcome) AS unknown_count,
       count(*) FILTER (prediction = 1 AND outcome = 1) AS tp,
       count(*) FILTER (prediction = 1 AND outcome = 0) AS fp,
       count(*) FILTER (prediction = 0 AND outcome = 1) AS fn,
       count(*) FILTER (prediction = 0 AND outcome = 0) AS tn,
       avg((prediction = outcome)::INT) AS accuracy
FROM {SCORED_REQUESTS}
LEFT JOIN (SELECT patient_token, max(readmit_30d) AS outcome FROM training_cohort GROUP BY ALL)
     USING (patient_token)
GROUP BY 1"""

MODEL_PREDICTION_CHANGES = f"""
SELECT other.model_version, count(*) AS request_count,
       count(*) FILTER (other.prediction > served.prediction) AS newly_flagged,
       count(*) FILTER (other.prediction < served.prediction) AS no_longer_flagged,
       avg(abs(other.probability - served.probability)) AS mean_change
FROM {scored(VALID_REQUESTS, "request_id", every_model=True)} other
JOIN {SCORED_REQUESTS} served USING (request_id)
GROUP BY 1"""
