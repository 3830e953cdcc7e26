"""Build a labelled feature file per site, using only the sites' masked CSV tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.functions.times import parse_timestamps
from wardline.jobs.deidentify import MONITORED_COLUMNS, read_masked
from wardline.operators import drops
from wardline.operators.features import FEATURE_COLUMNS, compute_patient_features
from wardline.operators.masking import FEATURE_DATES
from wardline.operators.skew import LookupTable
from wardline.operators.stays import DEFAULT_RULE, ReadmissionRule
from wardline.runtime import materialize, run_concurrently
from wardline.schemas import FEATURE_SOURCES, LABEL
from wardline.sources.csv_tables import csv_writer
from wardline.sources.storage import Storage
from wardline.sources.tables import read_parquet, write_parquet


def build_site_features(
    spark: SparkSession,
    masked_dir: str,
    age_on: date,
    out_dir: str,
    date_format: str | None = None,
    rule: ReadmissionRule = DEFAULT_RULE,
) -> DataFrame:
    """Write ``<out_dir>/site_features/site_id=<n>`` for each site eligible for training.

    Returns patient features for all sites with a ``site_status`` column: 'missing_columns' if the
    site never exports one of the demographic columns, 'one_class' if all its patients have the same
    label, and 'written' otherwise. ``<out_dir>/sites_without_features`` records why each remaining
    site was skipped, including sites rejected during masking. A rerun overwrites both directories.

    If a site never exports the encounter class, all its encounters are treated as inpatient.
    """
    tables = read_masked(spark, masked_dir, FEATURE_SOURCES)
    tables = {
        name: _conform_to_feature_inputs(df, name, date_format)
        for name, df in tables.items()
    }
    encounter_class = F.when(
        F.isnull("absent_headers"), F.col("encounterclass")
    ).otherwise("inpatient")
    tables["encounters"] = tables["encounters"].withColumn(
        "encounterclass", encounter_class
    )
    site_id, token = (
        F.substring_index("patient_token", ":", count) for count in (1, -1)
    )
    features = compute_patient_features(tables, age_on, rule).withColumns(
        {"site_id": site_id.cast("bigint"), "patient_token": token}
    )
    features = materialize(features.select("site_id", *FEATURE_COLUMNS))

    status_inputs = [
        features.select("site_id", LABEL),
        tables["patients"]["site_id", "absent_headers"],
    ]
    sites = union_by_name(status_inputs).groupBy("site_id")
    sites = materialize(
        sites.agg(_site_status(), F.max("absent_headers").alias("lacking"))
    )
    result_df = LookupTable(sites.drop("lacking"), ["site_id"]).join(features)
    is_written = F.col("site_status") == "written"
    skipped_sites = union_by_name(
        [sites.filter(~is_written), *_read_rejected_sites(spark, masked_dir)]
    )
    writer = csv_writer(
        result_df.filter(is_written).drop("site_status").hint("rebalance", "site_id")
    )
    writer = writer.option("partitionOverwriteMode", "static").partitionBy("site_id")
    run_concurrently(
        lambda: writer.save(f"{out_dir}/site_features"),
        lambda: write_parquet(skipped_sites, f"{out_dir}/sites_without_features"),
    )
    return result_df


def _conform_to_feature_inputs(
    df: DataFrame, table: str, date_format: str | None
) -> DataFrame:
    """Add missing input columns, parse dates and build a ``patient`` key from site and token."""
    monitored_cols = MONITORED_COLUMNS.get(table, ())
    date_cols = FEATURE_DATES.get(table, ())
    missing = drops.standard_headers(
        table, *(name for name in monitored_cols if name not in df.columns)
    )
    defaults = dict.fromkeys([*monitored_cols, *date_cols], F.lit(None).cast("string"))
    defaults["site_id"] = F.lit(0)
    defaults["absent_headers"] = F.lit(" ".join(sorted(missing.values())) or None).cast(
        "string"
    )
    df = df.withColumns(
        {name: defaults[name] for name in defaults if name not in df.columns}
    )
    patient_key = F.concat("site_id", F.lit(":"), "patient_token")
    return parse_timestamps(df, date_cols, date_format).withColumn(
        "patient", patient_key
    )


def _site_status() -> Column:
    return (
        F.when(F.count("absent_headers") > 0, "missing_columns")
        .when(F.min(LABEL) == F.max(LABEL), "one_class")
        .otherwise("written")
        .alias("site_status")
    )


def _read_rejected_sites(spark: SparkSession, masked_dir: str) -> list[DataFrame]:
    report_path = f"{masked_dir}/reports/refused_sites"
    if not Storage(spark).exists(report_path):
        return []
    reason_exprs = (
        "'missing_files' AS site_status",
        "array_join(missing_files, ' ') AS lacking",
    )
    return [read_parquet(spark, report_path).selectExpr("site_id", *reason_exprs)]
