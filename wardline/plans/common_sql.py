"""Shared SQL fragments for the DuckDB reference queries.

The SQL is deliberately naive, using whole-group windows and pairwise joins, so that it is
independent of the algorithms in the Spark code it validates.
"""

from wardline.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS

CATEGORY_COLUMNS_SQL = ", ".join(CATEGORICAL_INPUTS)
IS_VALID_MONTH = "regexp_full_match(drop_month, '[0-9]{6}')"
# The byte length rules out a dotted capital I, which only DuckDB lower-cases to a plain i.
IS_INPATIENT = "(lower(encounterclass) = 'inpatient' AND strlen(encounterclass) = 9)"


def timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, or null if it is invalid."""
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time_pattern = r"[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    return f"""make_timestamp(epoch_us(try_cast(CASE
        WHEN {expr} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({expr}, '{date_pattern}') THEN {expr} || ' 00:00:00Z'
        WHEN regexp_full_match({expr}, '{date_pattern}{time_pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{date_pattern}{time_pattern}(Z|[+-][01][0-9]:[0-5][0-9])') THEN {expr}
        END AS TIMESTAMPTZ)))"""


def days(start: str, stop: str) -> str:
    """Return SQL for the signed fractional days between two timestamps."""
    return f"((epoch_us({stop}) - epoch_us({start})) / 86400e6)"


def age_days(birth_ts: str) -> str:
    """Return SQL for the age in whole days at the fixed reference date."""
    return f"""floor({days(birth_ts, "TIMESTAMP '2026-01-01'")})"""


def token(raw_id: str) -> str:
    """Return SQL that pseudonymizes an id as an HMAC token."""
    return _hmac(f"encode({raw_id})")


def shifted_timestamp(expr: str, patient_token: str = "patient_token") -> str:
    """Return SQL that parses a timestamp string and shifts it by the patient token's offset."""
    return f"({timestamp_sql(expr)} + {offset(patient_token)})"


def offset(patient_token: str) -> str:
    """Return SQL for a patient token's date-shift offset as an interval."""
    digest = _hmac(rf"'\xFFshift:'::BLOB || encode({patient_token})")
    return f"to_days((('0x' || left({digest}, 15))::BIGINT % 365)::INT)"


def deduplicated_patients(where: str = "true") -> str:
    """Return SQL that deduplicates patients by id, keeping the first row."""
    return f"""(SELECT * FROM patients WHERE id IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY drop_month, row_no) = 1)"""


def timed_encounters(where: str = "true") -> str:
    """Return SQL for encounters with parsed ``start_ts`` and ``stop_ts``."""
    return f"""(SELECT *, {timestamp_sql("start_time")} AS start_ts, {timestamp_sql("stop_time")} AS stop_ts
        FROM encounters WHERE {where})"""


def stays(where: str = "true", min_days: int = 2) -> str:
    """Return SQL for qualifying stays with ``los_days``."""
    return f"""(SELECT *, {days("start_ts", "stop_ts")} AS los_days FROM {timed_encounters(where)}
        WHERE patient IS NOT NULL AND {IS_INPATIENT} AND los_days >= {min_days})"""


def stays_with_next_admission(
    source: str, keys: str = "patient", order: str = "start_ts, stop_ts"
) -> str:
    """Return SQL that adds ``next_start``, ``gap_days`` and ``is_readmitted`` to stays."""
    return f"""(SELECT *, {days("stop_ts", "next_start")} AS gap_days,
               coalesce(gap_days BETWEEN 2 AND 30, false) AS is_readmitted
        FROM (SELECT *, lead(start_ts) OVER (PARTITION BY {keys} ORDER BY {order}) AS next_start
              FROM {source}))"""


def labels(where: str = "true") -> str:
    """Return SQL for the readmission label of each patient with a qualifying stay."""
    return f"""(SELECT patient, max(is_readmitted)::INT AS readmit_30d
        FROM {stays_with_next_admission(stays(where))} GROUP BY patient)"""


def encounter_aggregates(where: str = "true") -> str:
    """Return SQL for the five encounter aggregates per patient."""
    return f"""(SELECT patient, count(start_ts) AS encounter_count,
               avg({days("start_ts", "stop_ts")}) AS avg_enc_duration_days,
               min(start_ts) AS first_encounter, max(start_ts) AS last_encounter,
               {days("min(start_ts)", "max(start_ts)")} AS active_span_days
        FROM {timed_encounters(where)} WHERE patient IS NOT NULL GROUP BY patient)"""


def features(where: str = "true", masked: bool = False) -> str:
    """Return SQL for the feature table, with tokenized ids and shifted dates if ``masked``."""
    key = token("id") if masked else "id"
    shift = offset(key) if masked else "INTERVAL 0 DAY"
    birth_ts = f"{timestamp_sql('birthdate')} + {shift}"
    return f"""(SELECT {key} AS patient_token, round({age_days(birth_ts)} / 365.25, 1) AS age_years,
               {CATEGORY_COLUMNS_SQL}, healthcare_expenses, healthcare_coverage, income,
               coalesce(encounter_count, 0) AS encounter_count,
               coalesce(avg_enc_duration_days, 0) AS avg_enc_duration_days,
               first_encounter + {shift} AS first_encounter,
               last_encounter + {shift} AS last_encounter,
               coalesce(active_span_days, 0) AS active_span_days,
               (SELECT count(*) FROM conditions c WHERE c.patient = p.id AND {where})
                   AS condition_count,
               coalesce(readmit_30d, 0) AS readmit_30d
        FROM {deduplicated_patients(where)} p
        LEFT JOIN {encounter_aggregates(where)} e ON e.patient = p.id
        LEFT JOIN {labels(where)} l ON l.patient = p.id)"""


def unpivot_numeric(source: str, key: str = "row_no") -> str:
    """Return SQL that unpivots numeric inputs to (key, feature, value), mapping NaN to null."""
    selects = (
        f"""SELECT {key}, '{name}' AS feature, if(isnan({name}), NULL, {name}::DOUBLE) AS value
            FROM {source}"""
        for name in NUMERIC_INPUTS
    )
    return f"({' UNION ALL '.join(selects)})"


def unpivot_categorical(source: str, key: str = "row_no") -> str:
    """Return SQL that unpivots categorical inputs to (key, feature, category)."""
    selects = (
        f"SELECT {key}, '{name}' AS feature, {name} AS category FROM {source}"
        for name in CATEGORICAL_INPUTS
    )
    return f"({' UNION ALL '.join(selects)})"


def contributions(source: str, key: str = "row_no") -> str:
    """Return SQL for each feature's log-odds contribution, per row and registered model."""

    def unnest_terms(column: str) -> str:
        return f"(SELECT model_version, unnest({column}, recursive := true) FROM registered_models)"

    return f"""(
        SELECT {key}, model_version, feature,
               weight * (coalesce(value, fill) - center) / spread AS contribution
        FROM {unpivot_numeric(source, key)} JOIN {unnest_terms("numeric_terms")} USING (feature)
        UNION ALL
        SELECT {key}, f.model_version, c.feature, coalesce(weight, 0)
        FROM {unpivot_categorical(source, key)} c
        JOIN {unnest_terms("category_fills")} f ON f.feature = c.feature
        LEFT JOIN {unnest_terms("category_terms")} t ON t.model_version = f.model_version
             AND t.feature = c.feature AND t.category = coalesce(c.category, f.fill))"""


def scored(source: str, key: str = "row_no", every_model: bool = False) -> str:
    """Return SQL that scores rows with the serving model, or all models if ``every_model``."""
    latest_version = "(SELECT max(model_version) FROM registered_models)"
    return f"""(WITH inputs AS MATERIALIZED (SELECT * FROM {source})
        SELECT inputs.*, model_version, run_id, 1 / (1 + exp(-intercept - added)) AS probability,
               0.5::DOUBLE AS threshold, (probability >= 0.5)::INT AS prediction
        FROM inputs
        JOIN (SELECT {key}, model_version, list_sum(list(contribution ORDER BY feature)) AS added
              FROM {contributions("inputs", key)} GROUP BY ALL) USING ({key})
        JOIN registered_models USING (model_version)
        WHERE {every_model} OR model_version = {latest_version})"""


def with_secret(statement: str, secret: str) -> str:
    """Fill the HMAC key placeholders in ``statement`` using a secret of at most 64 bytes."""
    key = secret.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        f"unhex('{bytes(byte ^ pad for byte in key).hex()}')" for pad in (0x36, 0x5C)
    )
    return statement.replace("$inner_key", inner_key).replace("$outer_key", outer_key)


def _hmac(message: str) -> str:
    return f"sha256($outer_key || unhex(sha256($inner_key || {message})))"


DISTINCT_STAYS = (
    f"(SELECT DISTINCT patient, start_ts, stop_ts, los_days FROM {stays()})"
)
