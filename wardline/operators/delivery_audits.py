"""Data quality checks on raw deliveries, run before downstream rules can hide defects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import (
    to_column,
    matching_condition_names,
    quoted,
    union_by_name,
)
from wardline.functions.times import timestamp_column
from wardline.operators.dedup import keep_first
from wardline.operators.skew import LookupTable
from wardline.operators.snapshots import Tables, union_tables
from wardline.runtime import cached, materialize
from wardline.schemas import ARRIVAL_ORDER, CHILD_TABLES, DELIVERY_COLUMNS, TIME_COLUMNS

# A sketch of 2^14 hashes is exact up to that count, and has a standard error of 0.8% beyond it.
_SKETCH_BITS = 14
# Merge each month's sketches in two stages, so no task receives one from every input partition.
_MERGE_SALT_BUCKETS = 256


def find_discarded_corrections(df: DataFrame) -> DataFrame:
    """Return rows that differ from the first record for their id, with the ``changed_columns``."""
    valid_df = df.filter(F.col("id").isNotNull())
    compare_cols = [
        name for name in df.columns if name not in ("id", *DELIVERY_COLUMNS)
    ]
    first_records = (
        keep_first(valid_df, ["id"], ARRIVAL_ORDER, count_as="_copies")
        .filter(F.col("_copies") > 1)
        .select("id", F.struct("row_no", *map(quoted, compare_cols)).alias("_first"))
    )
    first_row = F.col("_first")
    changed_cols = matching_condition_names(
        {name: ~to_column(name).eqNullSafe(first_row[name]) for name in compare_cols}
    )
    audit_cols = [
        first_row["row_no"].alias("first_row_no"),
        changed_cols.alias("changed_columns"),
    ]
    # The first records are used twice, but only their column names may be written to storage.
    with cached(first_records):
        joined_df = LookupTable(first_records, ["id"]).join(valid_df, "inner")
        return materialize(
            joined_df.select("row_no", "id", *audit_cols).filter(
                F.size("changed_columns") > 0
            )
        )


def audit_linkage_quality(tables: Tables) -> DataFrame:
    """Count rows with a null, unknown or late patient or a bad time, per child table and month."""

    def count_by_patient(name: str) -> DataFrame:
        df, time_col = tables[name], TIME_COLUMNS[name][0]
        return df.groupBy(F.lit(name).alias("table_name"), "patient", "drop_month").agg(
            F.count("*").alias("rows"),
            F.count(time_col).alias("with_time"),
            F.count(timestamp_column(df, time_col)).alias("with_readable_time"),
        )

    def count_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    first_months = (
        tables["patients"]
        .groupBy(F.col("id").alias("patient"))
        .agg(F.min("drop_month").alias("first_month"))
    )
    patient = F.col("patient")
    first_month = F.col("first_month")
    return (
        union_by_name(map(count_by_patient, CHILD_TABLES))
        .join(first_months, "patient", "left")
        .groupBy("table_name", "drop_month")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_if(patient.isNull()).alias("null_patient_rows"),
            count_rows_if(patient.isNotNull() & first_month.isNull()).alias(
                "unknown_patient_rows"
            ),
            count_rows_if(first_month > F.col("drop_month")).alias("early_rows"),
            (F.sum("rows") - F.sum("with_time")).alias("null_time_rows"),
            (F.sum("with_time") - F.sum("with_readable_time")).alias(
                "unreadable_time_rows"
            ),
        )
    )


def estimate_coverage(tables: Tables) -> DataFrame:
    """Return cumulative row and distinct patient and encounter counts per child table and month.

    Distinct counts are estimated by merging monthly theta sketches, which avoids shuffling ids.
    A theta sketch depends only on the set of values, not on their order or on duplicates.
    """
    renamed = {
        **tables,
        "encounters": tables["encounters"].withColumnRenamed("id", "encounter"),
    }

    def build_sketch(name: str) -> Column:
        # Hash the values first: sketches ignore empty strings, which must be counted here.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.theta_sketch_agg(hashed, _SKETCH_BITS).alias(name)

    def merge_sketches(name: str) -> Column:
        return F.theta_union_agg(name, _SKETCH_BITS).alias(name)

    cumulative_window = Window.partitionBy("table_name").orderBy("drop_month")

    def estimate_cumulative_distinct(name: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(name, _SKETCH_BITS).over(cumulative_window)
        )

    return (
        union_tables(renamed, "drop_month", "patient", "encounter")
        .withColumn("lane", F.spark_partition_id() % _MERGE_SALT_BUCKETS)
        .groupBy("table_name", "drop_month", "lane")
        .agg(
            F.count("*").alias("rows"),
            build_sketch("patient"),
            build_sketch("encounter"),
        )
        .groupBy("table_name", "drop_month")
        .agg(
            F.sum("rows").alias("rows"),
            merge_sketches("patient"),
            merge_sketches("encounter"),
        )
        .select(
            "table_name",
            F.col("drop_month").alias("as_of"),
            F.sum("rows").over(cumulative_window).alias("row_count"),
            estimate_cumulative_distinct("patient").alias("approx_patients"),
            estimate_cumulative_distinct("encounter").alias("approx_encounters"),
        )
    )
