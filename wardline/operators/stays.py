"""Hospital stays, the gaps between them and the readmission label.

Encounters require ``patient``, ``start_time`` and ``stop_time`` (strings or timestamps). To handle
skew, no operator here sends all of a patient's rows to one task: a placeholder record shared by
unidentified patients can account for a large part of the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import with_columns_evaluated_once
from wardline.functions.times import elapsed_days, period_number, timestamp_column
from wardline.operators.ordered import CHUNK_COL, with_lead
from wardline.schemas import LABEL

STAY_KEY = ("patient", "start_ts", "stop_ts")


@dataclass(frozen=True)
class ReadmissionRule:
    """Thresholds that define a qualifying stay and a readmission. All bounds are inclusive.

    The two minimums prevent short visits and transfers from being counted as readmissions.
    """

    min_stay_days: float = 2
    min_gap_days: float = 2
    max_gap_days: float = 30

    def __post_init__(self):
        if self.min_stay_days < 0 or not 0 <= self.min_gap_days <= self.max_gap_days:
            raise ValueError(
                "Need min_stay_days >= 0 and 0 <= min_gap_days <= max_gap_days"
            )
        if self.shortest_cycle_days == 0:
            raise ValueError("min_stay_days and min_gap_days cannot both be 0")

    @property
    def shortest_cycle_days(self) -> float:
        """The minimum number of days from an admission to its readmission."""
        return self.min_stay_days + self.min_gap_days

    def is_readmission(self, gap_days: Column) -> Column:
        """Return whether a discharge-to-admission gap counts as a readmission; never null."""
        return F.coalesce(
            gap_days.between(self.min_gap_days, self.max_gap_days), F.lit(False)
        )


DEFAULT_RULE = ReadmissionRule()


def is_inpatient() -> Column:
    """Return whether ``encounterclass`` is 'inpatient', ignoring case but not whitespace."""
    return F.col("encounterclass").rlike(r"(?i)^inpatient\z")


def with_times(encounters: DataFrame) -> DataFrame:
    """Add ``start_ts`` and ``stop_ts``, null where the timestamp cannot be parsed."""
    return with_columns_evaluated_once(
        encounters,
        start_ts=timestamp_column(encounters, "start_time"),
        stop_ts=timestamp_column(encounters, "stop_time"),
    )


def is_stay(encounters: DataFrame, rule: ReadmissionRule = DEFAULT_RULE) -> Column:
    """Flag qualifying stays in ``with_times(encounters)``. Assumes ``patient`` is not null."""
    meets_min_los = elapsed_days("start_ts", "stop_ts") >= rule.min_stay_days
    return (
        is_inpatient() & meets_min_los
        if "encounterclass" in encounters.columns
        else meets_min_los
    )


def get_qualifying_stays(
    encounters: DataFrame, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Return inpatient encounters that meet the minimum length, with timestamps and ``los_days``.

    In a table without an ``encounterclass`` column, every encounter counts as inpatient.
    """
    if "encounterclass" in encounters.columns:
        encounters = encounters.filter(is_inpatient())
    return (
        with_times(encounters.filter(F.col("patient").isNotNull()))
        .withColumn("los_days", elapsed_days("start_ts", "stop_ts"))
        .filter(F.col("los_days") >= rule.min_stay_days)
    )


def get_distinct_stays(
    encounters: DataFrame, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the deduplicated (patient, start, stop) keys of qualifying stays."""
    return get_qualifying_stays(encounters, rule).select(*STAY_KEY).distinct()


def with_next_admission(
    stays: DataFrame, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``next_start``, ``gap_days`` and ``is_readmitted`` to stays with a unique ``row_no``.

    When stays tie on start time, all but the last get that same time as ``next_start``. Only
    distinct start times therefore need sorting, which is done in daily chunks.
    """
    distinct_starts = (
        stays.groupBy("patient", "start_ts")
        .agg(F.max(F.struct("stop_ts", "row_no"))["row_no"].alias("row_no"))
        .withColumn(CHUNK_COL, period_number("start_ts"))
    )
    next_starts = with_lead(
        distinct_starts, ["patient"], ["start_ts"], "start_ts", "next_start"
    ).select("row_no", "next_start", F.lit(True).alias("_is_last"))
    next_start = F.when(F.col("_is_last"), F.col("next_start")).otherwise(
        F.col("start_ts")
    )
    joined = stays.join(next_starts, "row_no", "left").withColumn(
        "next_start", next_start
    )
    return _with_gap(joined.drop("_is_last"), rule)


def aggregate_admission_periods(
    stays: DataFrame,
    keys: Sequence[str] = ("patient",),
    rule: ReadmissionRule = DEFAULT_RULE,
) -> DataFrame:
    """Pre-aggregate stays to one row per key and calendar period for computing the label.

    A period spans ``rule.shortest_cycle_days``, so a stay followed by another in the same period
    is never readmitted. Only the period's ``last_stay`` can be, and its next admission is the
    ``first_start`` of the key's next period. Rows per key are bounded by the number of periods.
    """
    period = period_number("start_ts", rule.shortest_cycle_days).alias("period")
    return stays.groupBy(*keys, period).agg(
        F.count("*").alias("stay_count"),
        F.min("start_ts").alias("first_start"),
        F.max(F.struct("start_ts", "stop_ts")).alias("last_stay"),
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial admission period aggregates built from disjoint subsets of each key's stays."""
    return periods.groupBy(*keys, "period").agg(
        F.sum("stay_count").alias("stay_count"),
        F.min("first_start").alias("first_start"),
        F.max("last_stay").alias("last_stay"),
    )


def with_period_gaps(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``next_start`` and ``gap_days`` of each admission period's last stay."""
    next_start = F.lead("first_start").over(Window.partitionBy(*keys).orderBy("period"))
    return periods.withColumn("next_start", next_start).withColumn(
        "gap_days", elapsed_days("last_stay.stop_ts", "next_start")
    )


def summarize_periods(
    periods: DataFrame,
    keys: Sequence[str] = ("patient",),
    rule: ReadmissionRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute ``stay_count``, ``readmitted_stays``, the label and ``last_readmission`` per key."""
    is_readmitted = rule.is_readmission(F.col("gap_days"))
    return (
        with_period_gaps(periods, keys)
        .groupBy(*keys)
        .agg(
            F.sum("stay_count").alias("stay_count"),
            F.count_if(is_readmitted).alias("readmitted_stays"),
            F.max(is_readmitted.cast("int")).alias(LABEL),
            F.max(F.when(is_readmitted, F.col("next_start"))).alias("last_readmission"),
        )
    )


def compute_readmission_labels(
    encounters: DataFrame, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Label each patient with a qualifying stay: 1 if any was followed by a readmission, else 0."""
    periods = aggregate_admission_periods(
        get_qualifying_stays(encounters, rule), rule=rule
    )
    return summarize_periods(periods, rule=rule).select("patient", LABEL)


def get_readmitted_stays(
    stays: DataFrame, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the distinct (patient, start, stop) of qualifying stays followed by a readmission."""
    gaps = with_period_gaps(aggregate_admission_periods(stays, rule=rule), ["patient"])
    return gaps.filter(rule.is_readmission(F.col("gap_days"))).select(
        "patient", "last_stay.*"
    )


def build_stay_episodes(
    encounters: DataFrame, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Merge inpatient encounters of any length into episodes if less than ``min_gap_days`` apart.

    Encounters that start in the same ``min_gap_days`` period always share an episode, so they are
    pre-aggregated before any window function runs.
    """
    any_length_rule = ReadmissionRule(0, rule.min_gap_days, rule.max_gap_days)
    interval_aggs = [
        F.min("start_ts").alias("start_ts"),
        F.max("stop_ts").alias("stop_ts"),
    ]
    partial_episodes = (
        get_qualifying_stays(encounters, any_length_rule)
        .groupBy("patient", period_number("start_ts", rule.min_gap_days))
        .agg(*interval_aggs, F.count("*").alias("row_count"))
    )

    patient_window = Window.partitionBy("patient").orderBy("start_ts")
    latest_stop = F.max("stop_ts").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = F.coalesce(
        elapsed_days(latest_stop, "start_ts") >= rule.min_gap_days, F.lit(True)
    )
    episodes = (
        partial_episodes.withColumn("_opens", is_new_episode)
        .withColumn("episode_no", F.count_if("_opens").over(patient_window))
        .groupBy("patient", "episode_no")
        .agg(*interval_aggs, F.sum("row_count").alias("row_count"))
        .withColumn("next_start", F.lead("start_ts").over(patient_window))
    )
    return _with_gap(episodes, rule).drop("next_start")


def _with_gap(stays: DataFrame, rule: ReadmissionRule) -> DataFrame:
    gap_days = elapsed_days("stop_ts", "next_start")
    return stays.withColumns(
        {"gap_days": gap_days, "is_readmitted": rule.is_readmission(gap_days)}
    )
