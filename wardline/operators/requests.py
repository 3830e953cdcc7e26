"""Validation and scoring of JSON requests.

Each request is a row with ``request_id``, ``received_at`` and ``body``. Rows with the same ID are
assumed to be exact duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import (
    matching_condition_names,
    with_columns_evaluated_once,
)
from wardline.functions.json_text import (
    parse_json_number,
    parse_json_object,
    extract_json_string,
)
from wardline.operators.model import DEFAULT_THRESHOLD, RiskModel

# Required request body fields. Their lowercase names are the model's input columns.
NUMBER_FIELDS = (
    "age_years",
    "HEALTHCARE_EXPENSES",
    "HEALTHCARE_COVERAGE",
    "INCOME",
    "avg_enc_duration_days",
    "active_span_days",
)
INTEGER_FIELDS = ("encounter_count", "condition_count")
TEXT_FIELDS = ("GENDER", "RACE", "ETHNICITY", "MARITAL", "STATE")
OPTIONAL_FIELD = "patient_token"

SCORE_COLUMNS = ("prediction", "probability", "threshold", "run_id")


def validate(requests_df: DataFrame) -> DataFrame:
    """Validate and deduplicate requests, adding ``is_valid``, ``bad_fields`` and typed columns.

    Numeric strings are accepted. Integer fields remain doubles because their range is unbounded.
    ``body`` is kept only for invalid requests, so most of the raw text is never shuffled.
    """
    return _parse_and_validate(requests_df).dropDuplicates(["request_id"])


def answer(
    requests_df: DataFrame, model: RiskModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score and deduplicate requests. Invalid requests get ``bad_fields`` instead of a score."""
    is_valid = F.col("is_valid")
    return (
        model.score(_parse_and_validate(requests_df), threshold)
        .select(
            "request_id",
            "received_at",
            "is_valid",
            "patient_token",
            *(F.when(is_valid, F.col(name)).alias(name) for name in SCORE_COLUMNS),
            "body",
            "bad_fields",
        )
        .dropDuplicates(["request_id"])
    )


def filter_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the valid requests from the output of ``validate`` or ``answer``."""
    return validated_df.filter("is_valid").drop("is_valid", "body", "bad_fields")


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return requests rejected by ``validate`` or ``answer``, with ``body`` and ``bad_fields``."""
    return validated_df.filter(~F.col("is_valid")).select(
        "request_id", "received_at", "body", "bad_fields"
    )


def _parse_and_validate(requests_df: DataFrame) -> DataFrame:
    numeric_fields = NUMBER_FIELDS + INTEGER_FIELDS
    string_fields = (*TEXT_FIELDS, OPTIONAL_FIELD)
    # Parsing as string preserves a JSON value's text. Parsing as variant also preserves its type.
    schema_ddl = ", ".join(
        [f"{n} string" for n in numeric_fields]
        + [f"{n} variant" for n in string_fields]
    )
    parsed_df = with_columns_evaluated_once(
        requests_df.select("request_id", "received_at", "body"),
        _object=parse_json_object(F.col("body"), schema_ddl),
    )
    body = F.col("_object")
    typed_df = with_columns_evaluated_once(
        parsed_df,
        **{name.lower(): parse_json_number(body[name]) for name in numeric_fields},
        **{name.lower(): extract_json_string(body[name]) for name in string_fields},
    )

    error_conditions = {name: F.isnull(name.lower()) for name in TEXT_FIELDS}
    error_conditions |= {
        n: F.expr(f"(abs({n.lower()}) < double('inf')) IS NOT TRUE")
        for n in NUMBER_FIELDS
    }
    error_conditions |= {
        n: F.expr(f"({n.lower()} % 1 = 0) IS NOT TRUE") for n in INTEGER_FIELDS
    }
    has_token = body[OPTIONAL_FIELD].isNotNull() & ~F.is_variant_null(
        body[OPTIONAL_FIELD]
    )
    error_conditions[OPTIONAL_FIELD] = has_token & F.isnull(OPTIONAL_FIELD)
    bad_fields = F.when(body.isNull(), F.lit(["body"])).otherwise(
        matching_condition_names(error_conditions)
    )
    is_valid = F.size("bad_fields") == 0
    return (
        with_columns_evaluated_once(typed_df, bad_fields=bad_fields)
        .withColumns({"is_valid": is_valid, "body": F.when(~is_valid, F.col("body"))})
        .drop("_object")
    )
