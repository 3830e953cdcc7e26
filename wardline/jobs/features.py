"""Build the labelled feature table as a full refresh or incrementally by month."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.functions.tokens import Pseudonymizer
from wardline.operators.features import (
    FEATURE_COLUMNS,
    CohortSummary,
    build_feature_table,
    compute_patient_features,
    build_patient_histories,
)
from wardline.operators.masking import mask_histories
from wardline.operators.skew import LookupTable
from wardline.operators.snapshots import Tables
from wardline.operators.stays import DEFAULT_RULE, ReadmissionRule
from wardline.runtime import cached, materialize
from wardline.schemas import FEATURE_SOURCES
from wardline.sources.csv_tables import write_csv
from wardline.sources.incremental_tables import KeyedTable
from wardline.sources.intake import IncrementalIngestion, IngestionStep
from wardline.sources.storage import Storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredFeatures:
    """A stored feature table and its cohort summary."""

    rows: DataFrame
    summary: CohortSummary


def build_features(
    tables: Tables, age_on: date, out_dir: str, rule: ReadmissionRule = DEFAULT_RULE
) -> StoredFeatures:
    """Compute features from raw or masked tables and write CSV to ``<out_dir>/patient_features``.

    Overwrites any existing table. Nothing is written if the label has fewer than two classes.
    """
    out_path = f"{out_dir}/patient_features"
    with cached(compute_patient_features(tables, age_on, rule)) as features_df:
        summary = CohortSummary.of(features_df)
        log.info("Rows per label value: %s", summary.label_counts)
        summary.require_two_classes()
        written_df = write_csv(features_df, out_path)
    log.info(
        "Wrote %d rows of %d columns to %s; the readmission rate is %.4f",
        summary.row_count,
        summary.column_count,
        out_path,
        summary.readmit_rate,
    )
    return StoredFeatures(written_df, summary)


def build_masked_features(
    tables: Tables,
    pseudonymizer: Pseudonymizer,
    age_on: date,
    rule: ReadmissionRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute features from raw tables, with tokenized IDs and shifted dates.

    Raises if the label has fewer than two classes.
    """
    histories = mask_histories(build_patient_histories(tables, rule), pseudonymizer)
    features_df = materialize(build_feature_table(histories, age_on))
    CohortSummary.of(features_df).require_two_classes()
    return features_df


class MonthlyFeatures:
    """A stored feature table that is updated incrementally as deliveries arrive.

    ``age_on`` and ``rule`` must not change between runs, as unchanged patients are not recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        age_on: date,
        rule: ReadmissionRule = DEFAULT_RULE,
    ):
        settings = {"age_on": age_on.isoformat(), **asdict(rule)}
        Storage(spark).pin(
            f"{folder}/_settings.json", settings, "age date or readmission rule"
        )
        self._table = KeyedTable(spark, folder, ["patient_token"])
        self._intake = IncrementalIngestion(spark, folder)
        self._age_on = age_on
        self._rule = rule

    def advance(self, tables: Tables, month: str) -> None:
        """Ingest all unprocessed batches up to ``month``, including late-arriving ones.

        Only patients with rows in the new batches are recomputed. This needs their full history,
        since a late-arriving stay can fall between two existing stays and set or clear the label.
        """
        sources = {name: tables[name] for name in FEATURE_SOURCES}
        sources["patients"] = sources["patients"].withColumnRenamed("id", "patient")
        self._intake.take_in(sources, month, self._merge)

    def read(self) -> DataFrame:
        """Read the features with the last run's ``change_kind``: inserted, updated or unchanged."""
        is_current = F.col("changed_in") == self._table.latest_version()
        change_kind = F.when(is_current, F.col("change_kind")).otherwise("unchanged")
        return self._table.read().select(
            *FEATURE_COLUMNS, change_kind.alias("change_kind")
        )

    def _merge(self, step: IngestionStep) -> None:
        if not step.number:
            changes_df = compute_patient_features(step.so_far, self._age_on, self._rule)
            changes_df = changes_df.withColumn("change_kind", F.lit("inserted"))
        else:
            affected_df = materialize(self._affected(step))
            lookup = LookupTable(affected_df.select("patient"), ["patient"])
            history = {
                name: lookup.join(df, "left_semi") for name, df in step.so_far.items()
            }
            changes_df = compute_patient_features(
                history, self._age_on, self._rule
            ).join(
                affected_df.withColumnRenamed("patient", "patient_token"),
                "patient_token",
            )
        self._table.upsert(
            changes_df.withColumn("changed_in", F.lit(step.number)), step.number
        )

    def _affected(self, step: IngestionStep) -> DataFrame:
        """Return each ``patient`` to upsert and the corresponding ``change_kind``.

        An existing patient is updated on any new event, or on a late-arriving patient record,
        which may take precedence during deduplication.
        """
        is_late = (F.col("drop_month") <= step.previous_cutoff).alias("is_late")
        incoming_df = union_by_name(
            df.select("patient", F.lit(name == "patients").alias("is_record"), is_late)
            for name, df in step.new.items()
        )
        existing_df = self._table.read(step.number).select(
            F.col("patient_token").alias("patient"), F.lit(True).alias("is_stored")
        )
        change_kind = F.when(F.col("is_stored") & F.col("has_news"), "updated").when(
            F.col("is_stored").isNull() & F.col("has_record"), "inserted"
        )
        return (
            incoming_df.groupBy("patient")
            .agg(
                F.bool_or("is_record").alias("has_record"),
                F.bool_or(~F.col("is_record") | F.col("is_late")).alias("has_news"),
            )
            .join(existing_df, "patient", "left")
            .select("patient", change_kind.alias("change_kind"))
            .dropna()
        )
