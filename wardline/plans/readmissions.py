"""Queries for inpatient stays, readmission labels and readmission rates."""

from collections.abc import Sequence
from datetime import date
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import cohorts, stays
from wardline.operators.dedup import deduplicate_patients
from wardline.operators.snapshots import filter_as_of
from wardline.operators.stays import STAY_KEY, ReadmissionRule
from wardline.plans.common import AGE_ON
from wardline.schemas import CATEGORICAL_INPUTS, FEATURE_SOURCES
from wardline.sources.tables import read_table, read_tables

# The standard rule, plus every combination of relaxed values for its three bounds.
RELAXED_RULES = tuple(starmap(ReadmissionRule, product((1, 2), (1, 2), (30, 60, 90))))

_COHORT_TABLES = ("patients", "encounters")


def qualifying_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inpatient stays eligible for the readmission label, with length of stay."""
    qualifying = stays.get_qualifying_stays(read_table(spark, data_dir, "encounters"))
    return qualifying.select("row_no", *STAY_KEY, "los_days")


def next_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next admission time, gap in days and readmission flag to each qualifying stay."""
    return stays.with_next_admission(qualifying_stays(spark, data_dir).drop("los_days"))


def readmit_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hospitalised patient by whether any stay was followed by a readmission."""
    return stays.compute_readmission_labels(read_table(spark, data_dir, "encounters"))


def chained_stay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inpatient stays into episodes so transfers cause no false or missed readmissions."""
    return stays.build_stay_episodes(read_table(spark, data_dir, "encounters"))


def monthly_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stay-level readmission rates per discharge month and over the trailing 12 months."""
    return cohorts.rates_by_discharge_month(read_table(spark, data_dir, "encounters"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cohort's size and class balance, and whether it is suitable for training."""
    patients, encounters = read_tables(spark, data_dir, _COHORT_TABLES).values()
    return cohorts.compute_label_distribution(
        cohorts.with_label(cohorts.get_cohort_members(patients), encounters)
    )


def readmit_rule_sensitivity(
    spark: SparkSession, data_dir: str, rules: Sequence[ReadmissionRule] = RELAXED_RULES
) -> DataFrame:
    """Compute the readmission rate under each rule to show sensitivity to the label's bounds."""
    patients, encounters = read_tables(spark, data_dir, _COHORT_TABLES).values()
    return cohorts.rates_by_rule(patients, encounters, rules)


def cohort_summary_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort size and readmission rate as of each monthly cutoff."""
    patients, encounters = filter_as_of(
        read_tables(spark, data_dir, _COHORT_TABLES)
    ).values()
    return cohorts.rates_by_cutoff(patients, encounters)


def readmit_rate_by_demographics(
    spark: SparkSession, data_dir: str, age_on: date = AGE_ON
) -> DataFrame:
    """Compute readmission rates by demographic category and ten-year age band."""
    patients, encounters = read_tables(spark, data_dir, _COHORT_TABLES).values()
    unique_patients = deduplicate_patients(patients, ["birthdate", *CATEGORICAL_INPUTS])
    return cohorts.rates_by_demographics(unique_patients, encounters, age_on)


def readmit_rate_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate per diagnosis and its lift over the cohort's overall rate."""
    patients, encounters, conditions = read_tables(
        spark, data_dir, FEATURE_SOURCES
    ).values()
    labelled = cohorts.with_label(cohorts.get_cohort_members(patients), encounters)
    return cohorts.rates_by_condition(labelled, conditions)
