"""Batch scoring of logged requests and patient snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.tokens import Pseudonymizer
from wardline.operators.features import compute_patient_features
from wardline.operators.model import DEFAULT_THRESHOLD, RiskModel
from wardline.operators.requests import (
    SCORE_COLUMNS,
    filter_valid_requests,
    answer,
    get_rejected_requests,
    validate,
)
from wardline.operators.snapshots import Tables, take_snapshot
from wardline.runtime import cached, run_concurrently
from wardline.sources.tables import write_parquet


def validate_and_write_requests(
    requests: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid requests as typed rows and rejected ones with their errors; return both tables."""
    with cached(validate(requests)) as validated_df:
        valid_df, rejected_df = run_concurrently(
            lambda: write_parquet(
                filter_valid_requests(validated_df), f"{out_dir}/valid"
            ),
            lambda: write_parquet(
                get_rejected_requests(validated_df), f"{out_dir}/rejected"
            ),
        )
    return valid_df, rejected_df


def score_requests(
    requests: DataFrame,
    model: RiskModel,
    out_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write one response per request, plus the rejected requests with their rejection reasons.

    A rerun overwrites both tables. Returns the written responses.
    """
    status = F.when(F.col("is_valid"), "scored").otherwise("rejected").alias("status")
    with cached(answer(requests, model, threshold)) as results_df:
        responses = results_df.select("request_id", status, *SCORE_COLUMNS)
        written_df, _ = run_concurrently(
            lambda: write_parquet(responses, f"{out_dir}/responses"),
            lambda: write_parquet(
                get_rejected_requests(results_df), f"{out_dir}/rejected"
            ),
        )
    return written_df


def score_snapshot(
    tables: Tables,
    model: RiskModel,
    pseudonymizer: Pseudonymizer,
    age_on: date,
    out_root: str,
    as_of: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score all patients in the raw tables as of a cutoff and write to ``as_of=<month>``.

    Only that cutoff's partition is overwritten. Returns the written scores, keyed by patient token.
    """
    snapshot = take_snapshot(tables, as_of)
    score_cols = ["probability", "prediction", "run_id"]
    scores = model.score(
        compute_patient_features(snapshot.tables, age_on), threshold
    ).select(pseudonymizer.token("patient_token").alias("patient_token"), *score_cols)
    written_df = write_parquet(scores, f"{out_root}/as_of={snapshot.as_of}")
    return written_df.select(
        "patient_token", F.lit(snapshot.as_of).alias("as_of"), *score_cols
    )
