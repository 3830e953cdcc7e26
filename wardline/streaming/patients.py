"""Streaming jobs that incrementally update per-patient features, labels and scores.

Arbitrarily late data is accepted, so there is no watermark. State rows have a fixed size, and
input rows are partially aggregated by patient before they reach the state store.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.operators import features, stays
from wardline.operators.model import DEFAULT_THRESHOLD, RiskModel
from wardline.operators.skew import LookupTable
from wardline.operators.snapshots import Tables
from wardline.operators.stays import DEFAULT_RULE, ReadmissionRule
from wardline.runtime import materialize
from wardline.schemas import ARRIVAL_ORDER, MODEL_INPUTS
from wardline.sources.incremental_tables import KeyedTable
from wardline.sources.storage import Storage
from wardline.streaming.runner import RunningJob, start_upsert_stream, start


def track_encounter_stats(
    encounters: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> RunningJob:
    """Upsert encounter features for each patient with new encounters."""
    stats = features.fill_missing_history(features.compute_encounter_stats(encounters))
    return start_upsert_stream(
        stats, "patient", out_dir, "encounter_stats", trigger_interval
    )


def track_labels(
    encounters: DataFrame,
    out_dir: str,
    rule: ReadmissionRule = DEFAULT_RULE,
    trigger_interval: str | None = None,
    buckets: int = 32,
) -> RunningJob:
    """Upsert the label of each patient with a new stay, retracting it if necessary.

    The stream deduplicates stays and maintains admission periods. When a patient's periods change,
    their label is recomputed from the stored periods rather than the full stay history. Periods
    are hashed by patient into ``buckets`` partitions, and a micro-batch reads only those it updated.
    """
    spark = encounters.sparkSession
    Storage(spark).pin(
        f"{out_dir}/_rule.json", [asdict(rule), buckets], "rule or bucket count"
    )
    periods = KeyedTable(
        spark, f"{out_dir}/admission_periods", ["patient", "period"], ["bucket"]
    )
    labels = KeyedTable(spark, f"{out_dir}/labels", ["patient"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted = periods.upsert(_repartition_by_bucket(batch_df, buckets), batch_id)
        updated_buckets = [
            row.bucket for row in upserted.select("bucket").distinct().collect()
        ]
        updated_patients = materialize(upserted.select("patient").distinct())
        lookup = LookupTable(updated_patients, ["patient"], unique=True)

        def filter_updated(df: DataFrame) -> DataFrame:
            return lookup.join(
                df.filter(F.col("bucket").isin(updated_buckets)), "left_semi"
            )

        labels.upsert(
            stays.summarize_periods(periods.read(narrow=filter_updated), rule=rule),
            batch_id,
        )

    period_updates = stays.aggregate_admission_periods(
        stays.get_distinct_stays(encounters, rule), rule=rule
    )
    return RunningJob(
        start(period_updates, write_batch, out_dir, trigger_interval), labels
    )


def track_patient_risk(
    streams: Tables,
    model: RiskModel,
    age_reference_date: date,
    out_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Upsert a patient's model inputs and score whenever a record, encounter or condition arrives.

    The three streams are unioned and aggregated rather than joined, so rows that precede their
    patient record need no buffering. A patient is emitted only once that record has arrived.
    """
    records = streams["patients"].select(
        F.col("id").alias("patient"),
        F.struct(*ARRIVAL_ORDER).alias("arrival"),
        F.struct(*features.RECORD_COLUMNS).alias("record"),
    )
    encounters = stays.with_times(streams["encounters"]).select(
        "patient", "start_ts", "stop_ts"
    )
    conditions = streams["conditions"].select(
        "patient", F.lit(True).alias("is_condition")
    )
    histories = (
        union_by_name([records, encounters, conditions])
        .filter(F.col("patient").isNotNull())
        .groupBy("patient")
        .agg(
            F.min_by("record", "arrival").alias("record"),
            *features.encounter_aggregates(),
            F.count("is_condition").alias("condition_count"),
        )
    )
    known_patients = histories.filter(F.col("record").isNotNull()).select(
        "*", "record.*"
    )
    inputs = features.fill_missing_history(
        features.with_age(known_patients, age_reference_date)
    )
    scores = model.score(inputs.select("patient", *MODEL_INPUTS), threshold)
    return start_upsert_stream(
        scores, "patient", out_dir, "patient_risk", trigger_interval
    )


def _repartition_by_bucket(periods: DataFrame, buckets: int) -> DataFrame:
    """Add each patient's ``bucket`` and repartition into equal, contiguous bucket ranges.

    Spark ignores rebalance hints in stateful streams, so each task would otherwise write a file to
    every bucket. If there are more partitions than buckets, a bucket spans several partitions.
    """
    num_partitions = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("patient"), F.lit(buckets))
    salted_bucket = bucket * num_partitions + F.pmod(
        F.xxhash64("patient", "period"), F.lit(num_partitions)
    )
    partition_id = F.floor(salted_bucket / buckets).cast("int")
    return periods.withColumn("bucket", bucket).repartitionById(
        num_partitions, partition_id
    )
