"""Table names, column names and schemas shared across jobs."""

CHILD_TABLES = ("encounters", "conditions", "observations")
CLINICAL_TABLES = ("patients", *CHILD_TABLES)
FEATURE_SOURCES = ("patients", "encounters", "conditions")

# Tables with their own ID column, which allows redelivered rows to be deduplicated.
KEYED_TABLES = ("patients", "encounters")

# Ingestion metadata columns that record when a row was delivered.
DELIVERY_COLUMNS = ("row_no", "drop_month", "batch_no")
ARRIVAL_ORDER = ("drop_month", "row_no")

# Direct patient identifiers, dropped during masking.
IDENTIFIER_COLUMNS = (
    "id",
    "ssn",
    "drivers",
    "passport",
    "prefix",
    "first_name",
    "middle",
    "last_name",
    "suffix",
    "maiden",
    "birthplace",
    "address",
    "city",
    "county",
    "fips",
    "zip",
    "phone",
    "lat",
    "lon",
)

# All date and timestamp string columns. For child tables, the first is the event time.
TIME_COLUMNS = {
    "patients": ("birthdate", "deathdate"),
    "encounters": ("start_time", "stop_time"),
    "conditions": ("start_date", "stop_date"),
    "observations": ("obs_time",),
}

# Site CSV headers are the upper-cased column names, with these exceptions.
IRREGULAR_HEADERS = {
    "patients": {"Id": "id", "FIRST": "first_name", "LAST": "last_name"},
    "encounters": {"Id": "id", "START": "start_time", "STOP": "stop_time"},
    "conditions": {"START": "start_date", "STOP": "stop_date"},
    "observations": {"DATE": "obs_time", "VALUE": "obs_value", "TYPE": "value_type"},
}

# Label and input features of the readmission model, in the order the model expects.
LABEL = "readmit_30d"
MONEY_INPUTS = ("healthcare_expenses", "healthcare_coverage", "income")
NUMERIC_INPUTS = (
    "age_years",
    *MONEY_INPUTS,
    "encounter_count",
    "avg_enc_duration_days",
    "active_span_days",
    "condition_count",
)
CATEGORICAL_INPUTS = ("gender", "race", "ethnicity", "marital", "state")
MODEL_INPUTS = (*CATEGORICAL_INPUTS, *NUMERIC_INPUTS)

# Columns typically present in a site's file for each table.
SITE_COLUMNS = {
    "patients": (
        *IDENTIFIER_COLUMNS,
        "birthdate",
        "deathdate",
        *CATEGORICAL_INPUTS,
        *MONEY_INPUTS,
    ),
    "encounters": (
        "id",
        "start_time",
        "stop_time",
        "patient",
        "organization",
        "encounterclass",
        "code",
        "description",
        "total_claim_cost",
    ),
    "conditions": (
        "patient",
        "encounter",
        "start_date",
        "stop_date",
        "code",
        "description",
    ),
    "observations": (
        "patient",
        "encounter",
        "obs_time",
        "category",
        "code",
        "description",
        "obs_value",
        "units",
        "value_type",
    ),
}

# In landed and masked CSV files, only the metadata columns added by the jobs are typed. Source
# values remain strings, so a read/write round trip never loses or reformats them.
METADATA_COLUMN_TYPES = {"site_id": "bigint", "row_no": "bigint", "batch_no": "int"}

# Types of the non-string columns in a feature file.
FEATURE_TYPES = METADATA_COLUMN_TYPES | {
    "healthcare_expenses": "double",
    "healthcare_coverage": "double",
    "income": "double",
    "age_years": "double",
    "encounter_count": "bigint",
    "avg_enc_duration_days": "double",
    "first_encounter": "timestamp",
    "last_encounter": "timestamp",
    "active_span_days": "double",
    "condition_count": "bigint",
    LABEL: "int",
}

# Tables with a fixed schema. The clinical tables and the cohort may have extra or missing columns.
FIXED_SCHEMAS = {
    "drop_files": """
        file_id bigint, site_id bigint, folder string, file_name string, file_text string""",
    "score_requests": "request_id bigint, received_at timestamp, body string",
    "registered_models": """
        model_version bigint, run_id string, experiment string, target_col string,
        feature_cols array<string>, intercept double,
        numeric_terms array<
            struct<feature string, fill double, center double, spread double, weight double>>,
        category_fills array<struct<feature string, fill string>>,
        category_terms array<struct<feature string, category string, weight double>>""",
}

# Streaming sources require an explicit schema, even for tables whose columns may vary.
STREAM_SCHEMAS = FIXED_SCHEMAS | {
    "patients": """
        row_no bigint, id string, birthdate string, deathdate string, ssn string, drivers string,
        passport string, prefix string, first_name string, middle string, last_name string,
        suffix string, maiden string, marital string, race string, ethnicity string, gender string,
        birthplace string, address string, city string, state string, county string, fips string,
        zip string, phone string, lat double, lon double, healthcare_expenses double,
        healthcare_coverage double, income double, drop_month string, batch_no int""",
    "encounters": """
        row_no bigint, id string, start_time string, stop_time string, patient string,
        organization string, encounterclass string, code string, description string,
        total_claim_cost double, drop_month string, batch_no int""",
    "conditions": """
        patient string, encounter string, start_date string, stop_date string, code string,
        description string, drop_month string, batch_no int""",
}
