"""Point-in-time patient features as of each stay's admission or discharge.

Joining stays to events on patient would pair every stay with every event. Instead, each stay adds
probe rows (as-of lookups) to the patient's timeline, and one pass of running aggregates in time
order resolves them all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name, with_columns_evaluated_once
from wardline.functions.times import add_days, elapsed_days, timestamp_column
from wardline.operators.ordered import CHUNK_COL, range_chunks, with_running
from wardline.operators.skew import find_hot_keys, salted_join
from wardline.operators.stays import (
    DEFAULT_RULE,
    STAY_KEY,
    ReadmissionRule,
    get_distinct_stays,
    is_stay,
    get_readmitted_stays,
    with_times,
)
from wardline.runtime import materialize
from wardline.schemas import LABEL
from wardline.session import get_shuffle_partitions

_PLAIN_DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?\z"

# Tie-break order for timeline rows with the same timestamp.
_BEFORE, _EVENT, _AFTER = 0, 1, 2

# Caps the task count so a small input does not use a large cluster's initial shuffle partitions.
_PARTITIONS_PER_SPLIT = 8


def compute_discharge_features(
    encounters: DataFrame,
    conditions: DataFrame,
    rule: ReadmissionRule = DEFAULT_RULE,
    lookback_days: int = 365,
) -> DataFrame:
    """Compute each distinct stay's label and features. Features use no post-discharge data."""
    # Scan encounters only once. stop_ts is null for all but qualifying stays.
    parsed = with_times(encounters.filter(F.col("patient").isNotNull())).dropna(
        subset="start_ts"
    )
    stay_stop = F.when(is_stay(encounters, rule), F.col("stop_ts")).alias("stop_ts")
    visits = materialize(parsed.groupBy("patient", "start_ts", stay_stop).count())
    stays = visits.dropna(subset="stop_ts").select(*STAY_KEY)
    probes = stays.select(
        *STAY_KEY,
        F.inline(
            F.array(
                _probe_struct(
                    "lookback", add_days("start_ts", -lookback_days), _BEFORE
                ),
                _probe_struct("admission", F.col("start_ts"), _BEFORE),
                _probe_struct("discharge", F.col("stop_ts"), _AFTER),
            )
        ),
    )
    starts = visits.selectExpr(
        "patient", "start_ts AS at", "stop_ts", "count AS encounters"
    )
    diagnoses = _select_timed_events(conditions, "start_date").groupBy("patient", "at")
    events = union_by_name([starts, diagnoses.agg(F.count("*").alias("conditions"))])
    timeline = union_by_name([events.withColumn("turn", F.lit(_EVENT)), probes])
    running_aggs = with_running(
        _chunk_hot_timelines(
            timeline, ["patient"], _find_hot_patients(visits, conditions)
        ),
        ["patient"],
        ["at", "turn"],
        sums={
            "encounters_so_far": F.col("encounters"),
            "conditions_so_far": F.col("conditions"),
        },
        maxima={"latest_start": F.when(F.col("encounters") > 0, F.col("at"))},
    )

    def get_value_at(probe: str, column: str) -> Column:
        return F.max(F.when(F.col("probe") == probe, F.col(column)))

    prior_count = get_value_at("admission", "encounters_so_far")
    readmitted = get_readmitted_stays(stays, rule).withColumn(LABEL, F.lit(1))
    return (
        union_by_name([running_aggs.filter(F.col("probe").isNotNull()), readmitted])
        .groupBy(*STAY_KEY)
        .agg(
            elapsed_days("start_ts", "stop_ts").alias("los_days"),
            prior_count.alias("prior_encounters"),
            (prior_count - get_value_at("lookback", "encounters_so_far")).alias(
                "prior_year_encounters"
            ),
            elapsed_days(get_value_at("admission", "latest_start"), "start_ts").alias(
                "days_since_last"
            ),
            get_value_at("discharge", "conditions_so_far").alias("condition_count"),
            F.zeroifnull(F.max(LABEL)).alias(LABEL),
        )
    )


def get_latest_vitals(
    encounters: DataFrame, observations: DataFrame, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the latest numeric reading of each vital sign taken during each distinct stay.

    Hot-key patients are processed separately so that only their rows incur the chunking overhead.
    """
    vitals = observations.filter(
        (F.col("category") == "vital-signs")
        & F.col("code").isNotNull()
        & F.col("obs_value").rlike(_PLAIN_DECIMAL)
    )
    readings = materialize(
        _select_timed_events(
            vitals,
            "obs_time",
            code=F.col("code"),
            value=F.col("obs_value").try_cast("double"),
        )
    )
    stays = materialize(get_distinct_stays(encounters, rule))
    hot_keys = _find_hot_patients(stays, readings)
    if not hot_keys:
        return _get_latest_readings(stays, readings, hot_keys)
    is_hot = _is_hot_patient(hot_keys)
    # Range chunking cannot split ties, so deduplicate hot-key readings per code and timestamp.
    grouped = readings.filter(is_hot).groupBy("patient", "code", "at")
    deduplicated = materialize(grouped.agg(F.max("value").alias("value")))
    non_hot_latest = _get_latest_readings(
        stays.filter(~is_hot), readings.filter(~is_hot), {}
    )
    return union_by_name(
        [
            non_hot_latest,
            _get_latest_readings(stays.filter(is_hot), deduplicated, hot_keys),
        ]
    )


def _get_latest_readings(
    stays: DataFrame, readings: DataFrame, hot_keys: dict[tuple, int]
) -> DataFrame:
    """Look up each vital sign as of discharge, for either hot-key patients or the rest.

    A non-hot patient's codes are collected into one row to reduce shuffle size. Hot-key patients
    keep a time range per code, so that a rare code is not probed by all of the patient's stays.
    """
    code_ranges = readings.groupBy(
        ["patient", "code"] if hot_keys else ["patient"]
    ).agg(
        F.collect_set("code").alias("codes"),
        F.min("at").alias("first_taken"),
        F.max("at").alias("last_taken"),
    )
    code = F.explode("codes").alias("code")
    probes = (
        salted_join(stays, code_ranges, ["patient"], hot_keys, "inner")
        .filter("start_ts <= last_taken AND first_taken <= stop_ts")
        .select(
            *STAY_KEY, code, F.col("stop_ts").alias("at"), F.lit(_AFTER).alias("turn")
        )
    )
    timeline = union_by_name([readings.withColumn("turn", F.lit(_EVENT)), probes])
    if not hot_keys:
        timeline = timeline.repartition(
            _estimate_timeline_partitions(readings), "patient"
        )
    running_aggs = with_running(
        _chunk_hot_timelines(timeline, ["patient", "code"], hot_keys),
        ["patient", "code"],
        ["at", "turn"],
        maxima={"latest": F.when(F.col("turn") == _EVENT, F.struct("at", "value"))},
    )
    return running_aggs.filter(F.col("latest.at") >= F.col("start_ts")).selectExpr(
        *STAY_KEY, "code", "latest.at AS obs_ts", "latest.value AS reading"
    )


def _estimate_timeline_partitions(readings: DataFrame) -> int:
    """Estimate the partition count for the timelines of non-hot patients.

    A patient's rows compress so well that Spark would coalesce them into partitions with too many
    rows to sort. Doubling the usual count leaves headroom for duplicates and unmatched probes.
    """
    spark = readings.sparkSession
    size_based_count = readings.rdd.getNumPartitions() * _PARTITIONS_PER_SPLIT
    return 2 * min(
        get_shuffle_partitions(spark),
        max(size_based_count, spark.sparkContext.defaultParallelism),
    )


def _probe_struct(name: str, at: Column, tiebreaker: int) -> Column:
    return F.struct(
        F.lit(name).alias("probe"), at.alias("at"), F.lit(tiebreaker).alias("turn")
    )


def _select_timed_events(df: DataFrame, time_col: str, **values: Column) -> DataFrame:
    """Select ``patient``, timestamp ``at`` and ``values``, dropping null patients and times."""
    parsed = with_columns_evaluated_once(
        df.filter(F.col("patient").isNotNull()), at=timestamp_column(df, time_col)
    )
    return parsed.filter(F.col("at").isNotNull()).select(
        "patient", "at", *(value.alias(name) for name, value in values.items())
    )


def _find_hot_patients(*tables: DataFrame) -> dict[tuple, int]:
    patients = union_by_name(table.select("patient") for table in tables)
    return find_hot_keys(patients.filter(F.col("patient").isNotNull()), ["patient"])


def _is_hot_patient(hot_keys: dict[tuple, int]) -> Column:
    return F.col("patient").isin([patient for (patient,) in hot_keys])


def _chunk_hot_timelines(
    timeline: DataFrame, keys: Sequence[str], hot_keys: dict[tuple, int]
) -> DataFrame:
    """Split the timelines of hot-key patients into equal-sized chunks, leaving the rest unchunked.

    Chunk boundaries can also separate stays with the same timestamp, such as a placeholder date.
    The timeline is materialized because the running aggregates scan the chunks twice.
    """
    if not hot_keys:
        return timeline
    chunks = range_chunks(timeline, [*keys, "at", "turn", "start_ts", "stop_ts"])
    if CHUNK_COL not in chunks.columns:
        return chunks
    return chunks.withColumn(
        CHUNK_COL, F.when(_is_hot_patient(hot_keys), F.col(CHUNK_COL))
    )
