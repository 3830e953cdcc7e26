"""The scoring stream and its downstream consumers.

Scoring is stateless: requests are deduplicated against the stored responses for the same day.
Each request is stored once, so downstream streams do not need to track request IDs either.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.functions.times import utc_date, utc_hour
from wardline.operators.model import DEFAULT_THRESHOLD, RiskModel
from wardline.operators.requests import answer
from wardline.runtime import cached, run_concurrently, spread
from wardline.schemas import MODEL_INPUTS
from wardline.sources.incremental_tables import DailyTable
from wardline.sources.model_store import load_latest_models
from wardline.sources.storage import Storage
from wardline.streaming.runner import RunningJob, start_upsert_stream, start

_RESPONSE_SCHEMA = """
    request_id bigint, received_at timestamp, patient_token string, prediction int,
    probability double, threshold double, run_id string, model_version bigint"""
_REJECTION_SCHEMA = """
    request_id bigint, received_at timestamp, body string, bad_fields array<string>"""


class ResponseLog:
    """Output tables of the scoring stream: ``responses``, and ``rejected`` requests with reasons."""

    def __init__(self, spark: SparkSession, folder: str):
        self.responses = DailyTable(
            spark, f"{folder}/responses", _RESPONSE_SCHEMA, "request_id"
        )
        self.rejected = DailyTable(
            spark, f"{folder}/rejected", _REJECTION_SCHEMA, "request_id"
        )


def score_request_stream(
    requests: DataFrame,
    model: RiskModel,
    out_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
    progress_dir: str | None = None,
) -> RunningJob:
    """Append exactly one response per valid request, even if it is duplicated or arrives late.

    To deploy another model, stop the job and restart it with that model. Stored responses are
    never overwritten, so a duplicate request keeps its original response. The checkpoint is stored
    under ``progress_dir``, which defaults to ``out_dir``.
    """
    model.require_features(MODEL_INPUTS)
    log = ResponseLog(requests.sparkSession, out_dir)
    version = F.lit(model.metadata.model_version).cast("bigint")
    metadata_columns = {"day": utc_date("received_at"), "model_version": version}

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            answer(spread(batch_df), model, threshold).withColumns(metadata_columns)
        ) as results:
            key_ranges = log.responses.key_ranges(results)
            run_concurrently(
                lambda: log.responses.add_new(results.filter("is_valid"), key_ranges),
                lambda: log.rejected.add_new(
                    results.filter("NOT is_valid"), key_ranges
                ),
            )

    return RunningJob(
        start(requests, write_batch, progress_dir or out_dir, trigger_interval),
        log.responses,
    )


def roll_over_model(
    requests: DataFrame,
    registry: DataFrame,
    before_cutover: Column,
    out_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Cut over to the latest registered model at a chosen point in the request backlog.

    The previous model first scores the requests matching ``before_cutover``. The stream then
    restarts with the latest model, which scores all remaining requests. Repeating the call resumes
    an interrupted run, and the previous model is never used again once the cutover is complete.
    """
    latest_model, *previous_models = load_latest_models(registry, 2)
    storage = Storage(requests.sparkSession)
    cutover_dir = f"{out_dir}/_handovers/{latest_model.metadata.model_version}"
    if not storage.exists(f"{cutover_dir}/finished"):
        previous_model = (previous_models or [latest_model])[0]
        backlog = requests.filter(before_cutover)
        score_request_stream(
            backlog, previous_model, out_dir, threshold, progress_dir=cutover_dir
        ).result()
        storage.make_folder(f"{cutover_dir}/finished")
    return score_request_stream(
        requests, latest_model, out_dir, threshold, trigger_interval
    )


def track_hourly_activity(
    log: ResponseLog, out_dir: str, trigger_interval: str | None = None
) -> RunningJob:
    """Upsert request, rejected and flagged counts and mean risk per UTC hour, including late data."""
    hourly_stats = (
        union_by_name([log.responses.stream(), log.rejected.stream()])
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.isnull("prediction")).alias("rejected_count"),
            F.count_if(F.col("prediction") == 1).alias("flagged_count"),
            F.avg("probability").alias("mean_probability"),
        )
    )
    return start_upsert_stream(
        hourly_stats, "hour_start", out_dir, "hours", trigger_interval
    )


def track_latest_risk(
    log: ResponseLog, out_dir: str, trigger_interval: str | None = None
) -> RunningJob:
    """Upsert the latest score for each patient token.

    Out-of-order requests are counted but never overwrite a newer score.
    """
    score = F.struct("request_id", "received_at", "probability", "prediction")
    latest_scores = (
        log.responses.stream()
        .filter(F.col("patient_token").isNotNull())
        .groupBy("patient_token")
        .agg(
            F.max_by(score, F.struct("received_at", "request_id")).alias("latest"),
            F.count("*").alias("request_count"),
        )
        .select("patient_token", "latest.*", "request_count")
    )
    return start_upsert_stream(
        latest_scores, "patient_token", out_dir, "latest_risk", trigger_interval
    )
