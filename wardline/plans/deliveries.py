"""Queries that land, snapshot and audit the delivered tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.times import elapsed_days
from wardline.jobs.landing import land_deliveries
from wardline.operators import delivery_audits
from wardline.operators.dedup import keep_first
from wardline.operators.snapshots import filter_as_of, union_tables, take_snapshot
from wardline.operators.stays import with_times
from wardline.runtime import map_concurrently, new_run_dir
from wardline.schemas import ARRIVAL_ORDER, CHILD_TABLES, KEYED_TABLES
from wardline.sources.tables import read_table, read_tables


def land_month_overwrite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land each delivery by overwriting its month partition; return statuses and row counts."""
    root = out_dir or new_run_dir(spark, "raw")
    tables = read_tables(spark, data_dir)
    return land_deliveries(tables, root, overwrite=True, compress=True).receipt()


def land_month_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each delivery into its month partition; return statuses and row counts.

    Existing rows take precedence on key conflicts.
    """
    root = out_dir or new_run_dir(spark, "raw")
    tables = read_tables(spark, data_dir)
    return land_deliveries(tables, root, append=True, compress=True).receipt()


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: str | None = "202507"
) -> DataFrame:
    """Summarize rows delivered per table and patient up to ``as_of`` (None: the latest month)."""
    tables = dict(take_snapshot(read_tables(spark, data_dir), as_of).tables)
    tables["patients"] = tables["patients"].withColumnRenamed("id", "patient")
    return (
        union_tables(tables, "patient", "drop_month")
        .groupBy("table_name", "patient")
        .agg(
            F.count("*").alias("row_count"), F.collect_set("drop_month").alias("months")
        )
        .select(
            "table_name",
            "patient",
            "row_count",
            F.size("months").cast("bigint").alias("month_count"),
            F.array_min("months").alias("first_month"),
            F.array_max("months").alias("last_month"),
        )
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate encounters by id, keeping the first arrival and counting all ``copies``."""
    encounters = read_table(spark, data_dir, "encounters").select(
        "row_no",
        "id",
        "drop_month",
        "patient",
        "encounterclass",
        "start_time",
        "stop_time",
    )
    return keep_first(encounters, ["id"], ARRIVAL_ORDER, count_as="copies")


def resent_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient and encounter corrections that keep-first deduplication would discard."""
    tables = read_tables(spark, data_dir, KEYED_TABLES)
    return union_tables(
        map_concurrently(
            lambda name: delivery_audits.find_discarded_corrections(tables[name]),
            tables,
        )
    )


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month that masking would leave without a token or whose time is invalid."""
    return delivery_audits.audit_linkage_quality(
        filter_as_of(read_tables(spark, data_dir))
    )


def approx_patients_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient and encounter counts per table at every cutoff month."""
    tables = read_tables(spark, data_dir, CHILD_TABLES)
    return delivery_audits.estimate_coverage(filter_as_of(tables))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse encounter timestamps and compute durations; unparseable values become null."""
    return with_times(read_table(spark, data_dir, "encounters")).select(
        "row_no",
        "start_ts",
        "stop_ts",
        elapsed_days("start_ts", "stop_ts").alias("duration_days"),
    )
