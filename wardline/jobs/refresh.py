"""Incremental refresh of a masked snapshot, without reprocessing earlier batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name, with_columns_evaluated_once
from wardline.functions.tokens import Pseudonymizer
from wardline.operators.dedup import deduplicate_patients
from wardline.operators.masking import (
    FEATURE_DATES,
    DateColumns,
    mask_patients,
    shift_dates,
)
from wardline.operators.skew import LookupTable
from wardline.operators.snapshots import Tables
from wardline.runtime import map_concurrently, materialize, unsorted_writes
from wardline.schemas import ARRIVAL_ORDER, CHILD_TABLES
from wardline.sources.incremental_tables import KeyedTable
from wardline.sources.intake import IncrementalIngestion, IngestionStep
from wardline.sources.storage import Storage, escape_glob
from wardline.sources.tables import parquet_writer, read_parquet

_UNLINKED = "unlinked"
_TOKEN_KEY = ["patient_token"]


class IncrementalSnapshot:
    """Four masked Parquet tables that always match a full masking run at the same cutoff.

    The tables are stored under ``<root>/zone=masked/table_name=<table>``. Their ``linked_in``
    column is the cutoff at which a row received its token. Each refresh adds one partition per
    table and overwrites the small partition of unlinked rows. Patients are upserted into a
    ``KeyedTable``, because a late batch can contain a record that sorts before the stored one.

    A child row can arrive months before its patient. Until then, it is published with a null token
    and null dates, and a copy with the token and shifted dates is staged in ``zone=waiting``.
    Neither zone therefore needs to store raw IDs, original dates or date offsets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Pseudonymizer,
        date_columns: DateColumns = FEATURE_DATES,
    ):
        self._spark = spark
        self._storage = Storage(spark)
        self._root = root
        self._key = key
        self._date_columns = date_columns
        self._intake = IncrementalIngestion(spark, root)
        self._patients = KeyedTable(
            spark, self._folder("masked", "patients"), _TOKEN_KEY
        )

    def cutoffs(self) -> list[str]:
        """Return the cutoffs of all completed refreshes, in order."""
        return self._intake.cutoffs()

    def read(self) -> dict[str, DataFrame]:
        """Return the four masked tables, keyed by name."""

        def read_table(table: str) -> DataFrame:
            path = escape_glob(self._folder("masked", table))
            return self._spark.read.parquet(
                path, mergeSchema=True, recursiveFileLookup=True
            )

        return {"patients": self._patients.read()} | map_concurrently(
            read_table, CHILD_TABLES
        )

    def advance(self, tables: Tables, as_of: str) -> None:
        """Ingest all unprocessed batches up to month ``as_of``, including late-arriving ones.

        ``tables`` only needs to contain new batches and those from an interrupted refresh.
        """
        self._storage.pin(f"{self._root}/_key.json", self._key.fingerprint, "secret")
        self._intake.take_in(tables, as_of, self._refresh)

    def _refresh(self, step: IngestionStep) -> None:
        self._add_patients(step)
        tokens = self._patients.read(narrow=lambda df: df.select("patient_token"))
        tokens = materialize(tokens.withColumn("linked_in", F.lit(step.cutoff)))
        # Neither the join nor the write sorts, so each task buffers only its tokens, not the rows.
        token_lookup = LookupTable(tokens, _TOKEN_KEY, unique=True)
        with unsorted_writes(self._spark):
            map_concurrently(
                lambda table: self._add_rows(table, token_lookup, step), CHILD_TABLES
            )

    def _add_patients(self, step: IngestionStep) -> None:
        """Upsert patients, keeping the earliest record in arrival order for each token."""
        masked_df = mask_patients(deduplicate_patients(step.new["patients"]), self._key)
        masked_df = shift_dates(
            masked_df, self._date_columns.get("patients", ()), self._key
        )
        masked_df = masked_df.withColumn("linked_in", F.lit(step.cutoff))
        if step.number:
            arrival = F.struct(
                *(name for name in ARRIVAL_ORDER if name in masked_df.columns)
            )
            existing_df = self._patients.read(
                step.number,
                lambda df: df.select(*_TOKEN_KEY, arrival.alias("_first"), "linked_in"),
            )
            masked_df = (
                masked_df.join(
                    existing_df.withColumnRenamed("linked_in", "_since"),
                    _TOKEN_KEY,
                    "left",
                )
                .filter(F.isnull("_since") | (arrival < F.col("_first")))
                .withColumn("linked_in", F.coalesce("_since", "linked_in"))
                .drop("_first", "_since")
            )
        self._patients.upsert(masked_df, step.number)

    def _add_rows(
        self, table: str, token_lookup: LookupTable, step: IngestionStep
    ) -> None:
        date_cols = self._date_columns.get(table, ())
        part = str(step.number)
        df = with_columns_evaluated_once(
            step.new[table], patient_token=self._key.token("patient")
        )
        df = shift_dates(df.drop("patient"), date_cols, self._key)
        if self._storage.exists(
            waiting_dir := self._folder("waiting", table, str(step.number - 1))
        ):
            df = union_by_name(
                [df, read_parquet(self._spark, waiting_dir).drop("linked_in")]
            )

        is_resolved = F.col("linked_in").isNotNull() | F.col("patient_token").isNull()
        partitions = F.when(
            is_resolved, F.array(_partition_struct("masked", table, part))
        ).otherwise(
            F.array(
                _partition_struct("masked", table, _UNLINKED),
                _partition_struct("waiting", table, part),
            )
        )
        linked_only_cols = [
            name for name in ("patient_token", *date_cols) if name in df.columns
        ]
        keep_values = F.col("part") != _UNLINKED
        routed_df = (
            token_lookup.join(df)
            .select("*", F.inline(partitions))
            .withColumns(
                {name: F.when(keep_values, F.col(name)) for name in linked_only_cols}
            )
        )
        writer = parquet_writer(routed_df, dynamic=True)
        writer.partitionBy("zone", "table_name", "part").save(self._root)

        if not self._storage.exists(self._folder("waiting", table, part)):
            empty_df = routed_df.drop("zone", "table_name", "part").limit(0)
            parquet_writer(empty_df).save(self._folder("masked", table, _UNLINKED))

    def _folder(self, zone: str, table: str, part: str | None = None) -> str:
        table_dir = f"{self._root}/zone={zone}/table_name={table}"
        return f"{table_dir}/part={part}" if part else table_dir


def _partition_struct(zone: str, table: str, part: str) -> Column:
    return F.expr(
        f"struct('{zone}' AS zone, '{table}' AS table_name, '{part}' AS part)"
    )
