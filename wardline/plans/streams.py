"""Run the streaming jobs on a data directory's tables until all available input is processed.

Rerunning a job with the same ``out_dir`` processes only the files added since the last run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.tokens import Pseudonymizer
from wardline.plans.common import AGE_ON, load_serving_model, with_shifted_interval
from wardline.runtime import new_run_dir
from wardline.schemas import FEATURE_SOURCES
from wardline.sources.tables import read_table, stream_table
from wardline.streaming import ingest, patients, scoring


def stream_csv_drops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the encounter files delivered by sites into typed records."""
    files = stream_table(spark, data_dir, "drop_files")
    return ingest.parse_encounter_files(
        files, out_dir or new_run_dir(spark, "records")
    ).result()


def stream_land_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate encounters within each drop month, keeping the first record delivered."""
    encounters = stream_table(spark, data_dir, "encounters")
    landed = ingest.land_encounters(
        encounters, out_dir or new_run_dir(spark, "landed")
    ).result()
    return landed.select(
        *("row_no", "drop_month", "batch_no", "id"),
        *("patient", "encounterclass", "start_time", "stop_time"),
    )


def stream_mask_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tokenise and date-shift encounters as they arrive."""
    job = ingest.mask_encounters(
        stream_table(spark, data_dir, "encounters"),
        read_table(spark, data_dir, "patients"),
        Pseudonymizer(spark),
        out_dir or new_run_dir(spark, "masked"),
    )
    return with_shifted_interval(
        job.result(), "row_no", "id", "encounterclass", "patient_token"
    )


def stream_encounter_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each patient's current encounter features."""
    encounters = stream_table(spark, data_dir, "encounters")
    run_dir = out_dir or new_run_dir(spark, "stats")
    return patients.track_encounter_stats(encounters, run_dir).result()


def stream_readmit_label(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each inpatient's current label, accounting for late and out-of-order stays."""
    encounters = stream_table(spark, data_dir, "encounters")
    return patients.track_labels(
        encounters, out_dir or new_run_dir(spark, "labels")
    ).result()


def stream_patient_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    age_on: date = AGE_ON,
) -> DataFrame:
    """Return each patient's current risk score, recomputed whenever they have a new record."""
    streams = {name: stream_table(spark, data_dir, name) for name in FEATURE_SOURCES}
    run_dir = out_dir or new_run_dir(spark, "risk")
    job = patients.track_patient_risk(
        streams, load_serving_model(spark, data_dir), age_on, run_dir
    )
    return job.result().select(
        "patient", "encounter_count", "condition_count", "probability", "prediction"
    )


def score_requests_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the request stream, returning exactly one response per valid request."""
    requests = stream_table(spark, data_dir, "score_requests")
    run_dir = out_dir or new_run_dir(spark, "responses")
    job = scoring.score_request_stream(
        requests, load_serving_model(spark, data_dir), run_dir
    )
    return job.result().drop("model_version")


def stream_scoring_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return hourly scoring metrics: volume, rejections, flagged requests and mean risk."""
    run_dir = out_dir or new_run_dir(spark, "responses")
    return scoring.track_hourly_activity(
        _build_response_log(spark, data_dir, run_dir), f"{run_dir}/monitor"
    ).result()


def stream_latest_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each patient's latest risk score from the request stream."""
    run_dir = out_dir or new_run_dir(spark, "responses")
    response_log = _build_response_log(spark, data_dir, run_dir)
    return scoring.track_latest_risk(response_log, f"{run_dir}/latest").result()


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_old_id: int | None = None,
) -> DataFrame:
    """Score requests up to ``last_old_id`` with the previous model, and the rest with the latest.

    The cutover defaults to the approximate median of the logged request IDs.
    """
    if last_old_id is None:
        median_id = F.zeroifnull(F.percentile_approx("request_id", 0.5))
        last_old_id = (
            read_table(spark, data_dir, "score_requests").agg(median_id).first()[0]
        )
    job = scoring.roll_over_model(
        stream_table(spark, data_dir, "score_requests"),
        read_table(spark, data_dir, "registered_models"),
        F.col("request_id") <= last_old_id,
        out_dir or new_run_dir(spark, "responses"),
    )
    return job.result().select(
        "request_id",
        "received_at",
        "model_version",
        "run_id",
        "probability",
        "prediction",
    )


def _build_response_log(
    spark: SparkSession, data_dir: str, folder: str
) -> scoring.ResponseLog:
    score_requests_stream(spark, data_dir, folder)
    return scoring.ResponseLog(spark, folder)
