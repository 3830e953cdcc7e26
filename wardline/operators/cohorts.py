"""Readmission rates for a cohort, defined as the set of distinct non-null patient ids.

Unpartitioned windows are only applied to aggregated results with one row per label or month.
"""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.functions.times import (
    DAYS_PER_YEAR,
    elapsed_days,
    timestamp_column,
    utc_date,
    whole_days_until,
)
from wardline.operators import stays
from wardline.operators.stays import DEFAULT_RULE, ReadmissionRule
from wardline.schemas import CATEGORICAL_INPUTS, LABEL


def get_cohort_members(patients: DataFrame) -> DataFrame:
    """Return the distinct non-null patient ids in a ``patient`` column."""
    return patients.select(F.col("id").alias("patient")).dropna().distinct()


def with_label(
    members: DataFrame, encounters: DataFrame, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Add the readmission label per ``patient``, defaulting to 0 for patients without stays."""
    labels = stays.compute_readmission_labels(encounters, rule)
    return members.join(labels, "patient", "left").fillna(0, [LABEL])


def compute_label_distribution(labelled_df: DataFrame) -> DataFrame:
    """Return the patient count and share per label, and whether both classes are present."""
    global_window = Window.partitionBy()
    cohort_size = F.sum("patient_count").over(global_window)
    return (
        labelled_df.groupBy(LABEL)
        .agg(F.count("*").alias("patient_count"))
        .withColumns(
            {
                "cohort_size": cohort_size,
                "patient_share": F.col("patient_count") / cohort_size,
                "is_trainable": F.count("*").over(global_window) == 2,
            }
        )
    )


def rates_by_demographics(
    patients: DataFrame,
    encounters: DataFrame,
    age_on: date,
    rule: ReadmissionRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute the readmission rate per category and age decade. Expects one row per ``id``."""
    age_days = whole_days_until(timestamp_column(patients, "birthdate"), age_on)
    decade = (F.floor(age_days / (10 * DAYS_PER_YEAR)) * 10).cast("string")
    return (
        with_label(patients.withColumnRenamed("id", "patient"), encounters, rule)
        .withColumn("age_decade", decade)
        .unpivot(LABEL, [*CATEGORICAL_INPUTS, "age_decade"], "feature", "category")
        .groupBy("feature", "category")
        .agg(*_rate_aggregates())
    )


def rates_by_condition(labelled_df: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute the readmission rate per condition code and its ``lift`` over the cohort rate."""
    overall_rate = labelled_df.agg(F.avg(LABEL)).scalar()
    return (
        conditions.select("patient", "code")
        .filter(F.col("code").isNotNull())
        .distinct()
        .join(labelled_df, "patient")
        .groupBy("code")
        .agg(*_rate_aggregates())
        .withColumn("lift", F.try_divide("readmit_rate", overall_rate))
    )


def rates_by_discharge_month(
    encounters: DataFrame,
    rule: ReadmissionRule = DEFAULT_RULE,
    trailing_months: int = 12,
) -> DataFrame:
    """Compute the share of distinct stays followed by a readmission, per UTC discharge month."""
    month = F.trunc(utc_date("stop_ts"), "month").alias("discharge_month")
    month_index = F.year("discharge_month") * 12 + F.month("discharge_month")
    window = Window.orderBy(month_index).rangeBetween(1 - trailing_months, 0)
    trailing_rate = F.sum("readmitted_stays").over(window) / F.sum("stay_count").over(
        window
    )
    los_days = elapsed_days("start_ts", "stop_ts")
    all_stays = stays.get_distinct_stays(encounters, rule).withColumn(
        "los_days", los_days
    )
    qualifying_df = stays.get_qualifying_stays(encounters, rule)
    readmitted_df = stays.get_readmitted_stays(qualifying_df, rule).withColumn(
        LABEL, F.lit(1)
    )
    return (
        union_by_name([all_stays, readmitted_df])
        .groupBy(month)
        .agg(
            F.count("los_days").alias("stay_count"),
            F.count(LABEL).alias("readmitted_stays"),
            (F.count(LABEL) / F.count("los_days")).alias("readmit_rate"),
            F.avg("los_days").alias("mean_los_days"),
        )
        .withColumn("trailing_rate", trailing_rate)
    )


def rates_by_rule(
    patients: DataFrame, encounters: DataFrame, rules: Sequence[ReadmissionRule]
) -> DataFrame:
    """Compute the cohort's stay count, readmission counts and rate per rule in a single scan."""
    members = get_cohort_members(patients)
    min_stay_thresholds = sorted({rule.min_stay_days for rule in rules})
    # Periods built for the rule with the shortest cycle are valid for all other rules too.
    shortest_cycle_rule = min(rules, key=lambda rule: rule.shortest_cycle_days)
    qualifying_df = (
        stays.get_qualifying_stays(
            encounters, min(rules, key=lambda rule: rule.min_stay_days)
        )
        .withColumn("min_stay", F.explode(F.lit(min_stay_thresholds)))
        .filter(F.col("los_days") >= F.col("min_stay"))
    )
    keys = ["patient", "min_stay"]
    periods = stays.aggregate_admission_periods(
        qualifying_df, keys, shortest_cycle_rule
    ).join(members, "patient")

    rule_col = F.explode(F.array(*map(_rule_struct, rules))).alias("rule")
    is_readmitted = F.col("gap_days").between(
        F.col("rule.min_gap_days"), F.col("rule.max_gap_days")
    )
    patient_stats = (
        stays.with_period_gaps(periods, keys)
        .select("*", rule_col)
        .filter(F.col("rule.min_stay_days") == F.col("min_stay"))
        .groupBy("patient", "rule")
        .agg(
            F.sum("stay_count").alias("stays"),
            F.count_if(is_readmitted).alias("readmissions"),
        )
    )
    all_rules_df = patients.sparkSession.range(1, numPartitions=1).select(rule_col)
    cohort_size = members.agg(F.count("*")).scalar()
    return (
        union_by_name([patient_stats, all_rules_df])
        .groupBy("rule")
        .agg(
            F.zeroifnull(F.sum("stays")).alias("stay_count"),
            F.zeroifnull(F.sum("readmissions")).alias("readmitted_stays"),
            F.count_if(F.col("readmissions") > 0).alias("readmitted_patients"),
        )
        .select("rule.*", "stay_count", "readmitted_stays", "readmitted_patients")
        .withColumn("readmit_rate", F.try_divide("readmitted_patients", cohort_size))
    )


def rates_by_cutoff(
    patients: DataFrame, encounters: DataFrame, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the cohort size, stay count and readmission rate as of each ``drop_month``.

    A patient is re-evaluated only in months in which one of their stays was delivered. The
    deltas are aggregated per month, and running totals give the state at every cutoff.
    """
    first_months = (
        patients.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("patient"))
        .agg(F.min("drop_month").alias("first_month"))
    )
    monthly_periods = stays.aggregate_admission_periods(
        stays.get_qualifying_stays(encounters, rule), ["patient", "drop_month"], rule
    )
    as_of_periods = (
        monthly_periods.join(first_months, "patient")
        .withColumn("counts_from", F.greatest("drop_month", "first_month"))
        .withColumn(
            "months", F.collect_set("counts_from").over(Window.partitionBy("patient"))
        )
        .withColumn("as_of", F.explode("months"))
        .filter(F.col("as_of") >= F.col("counts_from"))
    )
    keys = ["patient", "as_of"]
    snapshots = stays.summarize_periods(
        stays.merge_periods(as_of_periods, keys), keys, rule
    )

    def compute_delta(name: str) -> Column:
        return F.col(name) - F.lag(name, 1, 0).over(
            Window.partitionBy("patient").orderBy("as_of")
        )

    deltas = union_by_name(
        [
            snapshots.select(
                "as_of",
                compute_delta("stay_count").alias("stay_count"),
                compute_delta(LABEL).alias("readmitted_patients"),
            ),
            first_months.select(
                F.col("first_month").alias("as_of"), F.lit(1).alias("patient_count")
            ),
            *(
                df.select(F.col("drop_month").alias("as_of"))
                for df in (patients, encounters)
            ),
        ]
    )
    metrics = ("patient_count", "stay_count", "readmitted_patients")
    cumulative_window = Window.orderBy("as_of")
    return (
        deltas.groupBy("as_of")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metrics))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in metrics})
        .withColumn(
            "readmit_rate", F.try_divide("readmitted_patients", "patient_count")
        )
    )


def _rate_aggregates() -> list[Column]:
    return [
        F.count("*").alias("patient_count"),
        F.sum(LABEL).alias("readmitted_patients"),
        F.avg(LABEL).alias("readmit_rate"),
    ]


def _rule_struct(rule: ReadmissionRule) -> Column:
    return F.struct(*(F.lit(days).alias(name) for name, days in asdict(rule).items()))
