"""Queries that score tables and logged requests with the serving model and monitor the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.tokens import Pseudonymizer
from wardline.jobs.scoring import (
    score_requests,
    score_snapshot,
    validate_and_write_requests,
)
from wardline.operators import monitoring
from wardline.operators.dedup import keep_first
from wardline.operators.model import DEFAULT_THRESHOLD
from wardline.operators.ordered import top_n_per_key
from wardline.operators.requests import filter_valid_requests, answer, validate
from wardline.plans.common import AGE_ON, load_serving_model
from wardline.runtime import new_run_dir
from wardline.schemas import FEATURE_SOURCES
from wardline.sources.model_store import load_all_models
from wardline.sources.tables import read_table, read_tables, read_text_table


def score_cohort(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score readmission risk for every cohort row, imputing missing inputs as in training."""
    cohort = read_table(spark, data_dir, "training_cohort")
    scored = load_serving_model(spark, data_dir).score(cohort, threshold)
    return scored.select(
        "row_no", "patient_token", "probability", "threshold", "prediction", "run_id"
    )


def score_patient_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    age_on: date = AGE_ON,
) -> DataFrame:
    """Score every patient in the latest snapshot without retraining, and write the results."""
    pseudonymizer = Pseudonymizer(spark)
    tables = read_tables(spark, data_dir, FEATURE_SOURCES)
    out_root = out_dir or new_run_dir(spark, "scores")
    return score_snapshot(
        tables, load_serving_model(spark, data_dir), pseudonymizer, age_on, out_root
    )


def top_risk_patients(
    spark: SparkSession, data_dir: str, per_state: int = 20
) -> DataFrame:
    """Return the highest-risk patients in each state for follow-up."""
    scored = load_serving_model(spark, data_dir).score(
        read_table(spark, data_dir, "training_cohort")
    )
    patients = keep_first(
        scored.select("row_no", "patient_token", "state", "probability"),
        ["patient_token"],
        ["row_no"],
    )
    order_by = [F.desc("probability"), "patient_token"]
    ranked = top_n_per_key(patients, ["state"], order_by, per_state, "risk_rank")
    return ranked.select("patient_token", "state", "risk_rank", "probability")


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three feature contributions to each row's score."""
    cohort = read_table(spark, data_dir, "training_cohort")
    return load_serving_model(spark, data_dir).top_contributions(cohort, ["row_no"], 3)


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid requests as typed rows, quarantine the rest, and report their invalid fields."""
    requests = read_text_table(spark, data_dir, "score_requests")
    valid, rejected = validate_and_write_requests(
        requests, out_dir or new_run_dir(spark, "requests")
    )
    valid_results = valid.select(
        "request_id", F.array().cast("array<string>").alias("bad_fields")
    )
    return valid_results.unionByName(
        rejected.select("request_id", "bad_fields")
    ).select("request_id", (F.size("bad_fields") == 0).alias("is_valid"), "bad_fields")


def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score readmission risk for each logged request, rejecting invalid requests."""
    requests = read_text_table(spark, data_dir, "score_requests")
    out_root = out_dir or new_run_dir(spark, "responses")
    return score_requests(
        requests, load_serving_model(spark, data_dir), out_root, threshold
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in request inputs relative to the training cohort."""
    requests = filter_valid_requests(
        validate(read_text_table(spark, data_dir, "score_requests"))
    )
    return monitoring.compute_input_drift(
        requests, read_table(spark, data_dir, "training_cohort")
    )


def served_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's served predictions with the known patient outcomes."""
    requests = read_text_table(spark, data_dir, "score_requests")
    responses = answer(requests, load_serving_model(spark, data_dir)).filter("is_valid")
    return monitoring.compute_daily_outcomes(
        responses, read_table(spark, data_dir, "training_cohort")
    )


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged requests on which each registered model disagrees with the serving model."""
    models = load_all_models(read_table(spark, data_dir, "registered_models"))
    requests = filter_valid_requests(
        validate(read_text_table(spark, data_dir, "score_requests"))
    )
    return monitoring.compare_model_predictions(
        models[max(models)].score(requests), models
    )
