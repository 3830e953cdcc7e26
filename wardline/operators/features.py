"""Build the patient feature table: demographics, care utilisation and the readmission label.

Encounters and conditions are aggregated to one row per patient before joining, to avoid join
skew. Raw tables are keyed by ``id`` and ``patient``, masked tables by ``patient_token``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.csv_text import decimal_number
from wardline.functions.times import age_years, elapsed_days, timestamp_column
from wardline.operators.dedup import deduplicate_patients
from wardline.operators.snapshots import Tables
from wardline.operators.stays import (
    DEFAULT_RULE,
    ReadmissionRule,
    compute_readmission_labels,
    with_times,
)
from wardline.schemas import CATEGORICAL_INPUTS, FEATURE_SOURCES, LABEL, MONEY_INPUTS

RECORD_COLUMNS = ("birthdate", *CATEGORICAL_INPUTS, *MONEY_INPUTS)
DEMOGRAPHIC_COLUMNS = ("age_years", *CATEGORICAL_INPUTS, *MONEY_INPUTS)
FEATURE_COLUMNS = (
    "patient_token",
    *DEMOGRAPHIC_COLUMNS,
    "encounter_count",
    "avg_enc_duration_days",
    "first_encounter",
    "last_encounter",
    "active_span_days",
    "condition_count",
    LABEL,
)
_ZERO_FILL_COLUMNS = (
    "encounter_count",
    "avg_enc_duration_days",
    "active_span_days",
    "condition_count",
    LABEL,
)


def encounter_aggregates() -> list[Column]:
    """Return the five aggregates over ``start_ts`` and ``stop_ts``, for batch or streaming use."""
    first_start = F.min("start_ts")
    last_start = F.max("start_ts")
    return [
        F.count("start_ts").alias("encounter_count"),
        F.avg(elapsed_days("start_ts", "stop_ts")).alias("avg_enc_duration_days"),
        first_start.alias("first_encounter"),
        last_start.alias("last_encounter"),
        elapsed_days(first_start, last_start).alias("active_span_days"),
    ]


def compute_encounter_stats(encounters: DataFrame) -> DataFrame:
    """Compute encounter count, mean duration, first and last start, and active span per patient."""
    valid_df = encounters.filter(F.col("patient").isNotNull())
    return with_times(valid_df).groupBy("patient").agg(*encounter_aggregates())


def count_conditions(conditions: DataFrame) -> DataFrame:
    """Count condition rows per patient, including duplicates."""
    valid_df = conditions.filter(F.col("patient").isNotNull())
    return valid_df.groupBy("patient").agg(F.count("*").alias("condition_count"))


def with_age(df: DataFrame, age_on: date) -> DataFrame:
    """Add ``age_years`` as of ``age_on``, ignoring any date of death."""
    return df.withColumn(
        "age_years", age_years(timestamp_column(df, "birthdate"), age_on)
    )


def fill_missing_history(df: DataFrame) -> DataFrame:
    """Fill null counts, mean duration, span and label with 0 for patients without history."""
    return df.fillna(0, [name for name in _ZERO_FILL_COLUMNS if name in df.columns])


def build_patient_histories(
    tables: Tables, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per ``patient``: first record, encounter stats, condition count and label."""
    patients, encounters, conditions = (
        _keyed_by_patient(tables[name]) for name in FEATURE_SOURCES
    )
    return (
        deduplicate_patients(patients, RECORD_COLUMNS, ["patient"])
        .join(compute_encounter_stats(encounters), "patient", "left")
        .join(count_conditions(conditions), "patient", "left")
        .join(compute_readmission_labels(encounters, rule), "patient", "left")
    )


def build_feature_table(histories: DataFrame, age_on: date) -> DataFrame:
    """Build the 17 feature columns from patient histories. Monetary strings must be decimals."""
    string_cols = [
        name
        for name, dtype in histories.dtypes
        if name in MONEY_INPUTS and dtype == "string"
    ]
    parsed_df = histories.withColumns(
        {name: _parse_money(F.col(name)) for name in string_cols}
    )
    features = fill_missing_history(with_age(parsed_df, age_on))
    return features.withColumnRenamed("patient", "patient_token").select(
        *FEATURE_COLUMNS
    )


def compute_patient_features(
    tables: Tables, age_on: date, rule: ReadmissionRule = DEFAULT_RULE
) -> DataFrame:
    """Build the feature table from raw or masked tables. Raw ids are used as ``patient_token``."""
    return build_feature_table(build_patient_histories(tables, rule), age_on)


@dataclass(frozen=True)
class CohortSummary:
    """The shape and class balance of a feature table."""

    label_counts: dict[int, int]
    column_count: int

    @classmethod
    def of(cls, features: DataFrame) -> "CohortSummary":
        return cls(
            dict(features.groupBy(LABEL).count().collect()), len(features.columns)
        )

    @property
    def row_count(self) -> int:
        return sum(self.label_counts.values())

    @property
    def readmit_rate(self) -> float | None:
        return self.label_counts.get(1, 0) / self.row_count if self.row_count else None

    def require_two_classes(self) -> None:
        """Raise ``ValueError`` if the cohort has fewer than the two classes needed for training."""
        if len(self.label_counts) < 2:
            raise ValueError(
                f"{LABEL} has fewer than two classes (rows per value: {self.label_counts}). "
                "Add patients or change the readmission rule."
            )


def _parse_money(text: Column) -> Column:
    # The string "NaN" only comes from a numeric NaN; "NaN" in a site's file is stored as null.
    return F.when(text == "NaN", float("nan")).otherwise(decimal_number(text))


def _keyed_by_patient(table: DataFrame) -> DataFrame:
    if "patient" in table.columns:
        return table
    key = "patient_token" if "patient_token" in table.columns else "id"
    return table.withColumnRenamed(key, "patient")
