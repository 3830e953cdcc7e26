"""Patient-level and stay-level feature queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.tokens import Pseudonymizer
from wardline.jobs.features import (
    MonthlyFeatures,
    build_features,
    build_masked_features,
)
from wardline.operators import features, timelines
from wardline.operators.dedup import deduplicate_patients
from wardline.operators.snapshots import list_delivered_months, filter_as_of
from wardline.plans.common import AGE_ON
from wardline.runtime import new_run_dir
from wardline.schemas import FEATURE_SOURCES
from wardline.sources.tables import read_table, read_tables


def build_patient_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    age_on: date = AGE_ON,
) -> DataFrame:
    """Build and write the 17-column patient feature table with its 30-day readmission label."""
    tables = read_tables(spark, data_dir, FEATURE_SOURCES)
    return build_features(
        tables, age_on, out_dir or new_run_dir(spark, "features")
    ).rows


def masked_patient_features(
    spark: SparkSession, data_dir: str, age_on: date = AGE_ON
) -> DataFrame:
    """Build the feature table across all months, with tokenised ids and shifted dates."""
    pseudonymizer = Pseudonymizer(spark)
    return build_masked_features(
        filter_as_of(read_tables(spark, data_dir, FEATURE_SOURCES)),
        pseudonymizer,
        age_on,
    )


def patient_features_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    age_on: date = AGE_ON,
) -> DataFrame:
    """Write the features for the earlier months, then upsert the latest month."""
    tables = read_tables(spark, data_dir, FEATURE_SOURCES)
    feature_table = MonthlyFeatures(
        spark, out_dir or new_run_dir(spark, "features"), age_on
    )
    for month in list(list_delivered_months(tables))[-2:]:
        feature_table.advance(tables, month)
    return feature_table.read()


def patient_demographics(
    spark: SparkSession, data_dir: str, age_on: date = AGE_ON
) -> DataFrame:
    """Return age, five categorical and three monetary features per patient, as first delivered."""
    patients = deduplicate_patients(
        read_table(spark, data_dir, "patients"), features.RECORD_COLUMNS
    )
    return features.with_age(patients, age_on).select(
        "id", *features.DEMOGRAPHIC_COLUMNS
    )


def encounter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounters per patient: count, mean duration, first, last and active span."""
    return features.compute_encounter_stats(read_table(spark, data_dir, "encounters"))


def condition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conditions recorded for each patient."""
    return features.count_conditions(read_table(spark, data_dir, "conditions"))


def discharge_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for each stay as of discharge to prevent label leakage."""
    encounters, conditions = read_tables(
        spark, data_dir, ["encounters", "conditions"]
    ).values()
    return timelines.compute_discharge_features(encounters, conditions)


def vitals_at_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading of each vital sign taken during each qualifying stay."""
    encounters, observations = read_tables(
        spark, data_dir, ["encounters", "observations"]
    ).values()
    return timelines.get_latest_vitals(encounters, observations)
