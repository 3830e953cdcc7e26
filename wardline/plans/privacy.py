"""Queries that mask the clinical tables and audit the residual privacy risk.

The secret comes from the environment variable ``WARDLINE_SECRET``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.functions.times import elapsed_days, parse_time, utc_date
from wardline.functions.tokens import DEFAULT_SHIFT_RANGE, Pseudonymizer
from wardline.jobs.deidentify import deidentify
from wardline.jobs.refresh import IncrementalSnapshot
from wardline.operators import masking, privacy_audits
from wardline.operators.dedup import deduplicate_patients
from wardline.operators.snapshots import list_delivered_months, union_tables
from wardline.plans.common import CUTOFF, with_shifted_interval
from wardline.runtime import map_concurrently, new_run_dir
from wardline.schemas import CATEGORICAL_INPUTS, TIME_COLUMNS
from wardline.sources.tables import read_table, read_tables, write_parquet


def token_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient id to its keyed, deterministic pseudonym."""
    return masking.build_token_map(
        read_table(spark, data_dir, "patients"), Pseudonymizer(spark)
    )


def mask_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the id in each patient row with a token and drop the identifier columns."""
    return masking.mask_patients(
        read_table(spark, data_dir, "patients"), Pseudonymizer(spark)
    )


def attach_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the patient token to each observation; the token is null for unknown patients."""
    tables = read_tables(spark, data_dir, ["patients", "observations"])
    linker = masking.PatientLinker(tables["patients"], Pseudonymizer(spark))
    masked = linker.mask(tables["observations"])
    return masked.select("patient_token", *masked.drop("patient_token").columns)


def shift_encounter_dates(
    spark: SparkSession, data_dir: str, shift_range: int = DEFAULT_SHIFT_RANGE
) -> DataFrame:
    """Shift encounter timestamps by a secret per-patient offset."""
    pseudonymizer = Pseudonymizer(spark, shift_range=shift_range)
    tables = read_tables(spark, data_dir, ["patients", "encounters"])
    linker = masking.PatientLinker(tables["patients"], pseudonymizer)
    masked = linker.mask(tables["encounters"], masking.FEATURE_DATES["encounters"])
    return with_shifted_interval(masked, "row_no", "patient_token")


def deidentify_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str | None = CUTOFF,
) -> DataFrame:
    """Mask deliveries up to a cutoff and return each stored row's token, code and shifted times."""
    pseudonymizer = Pseudonymizer(spark)
    out_root = out_dir or new_run_dir(spark, "masked")
    stored = deidentify(
        read_tables(spark, data_dir), out_root, pseudonymizer, as_of, compress=True
    ).tables
    rename_map = {
        "birthdate": "start_time",
        "id": "encounter_id",
        "encounter": "encounter_id",
    }
    combined = union_tables(
        {name: df.withColumnsRenamed(rename_map) for name, df in stored.items()}
    )
    return with_shifted_interval(
        combined, "table_name", "drop_month", "patient_token", "encounter_id", "code"
    )


def shift_all_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the four tables with all dates shifted and return date ranges per token and column."""
    masked = masking.mask_tables(
        read_tables(spark, data_dir), Pseudonymizer(spark), TIME_COLUMNS
    )
    out_root = out_dir or new_run_dir(spark, "masked")
    stored = map_concurrently(
        lambda name: write_parquet(masked[name], f"{out_root}/{name}"), masked
    )
    earliest, latest = F.min("time"), F.max("time")
    return (
        union_by_name(
            df.unpivot("patient_token", list(TIME_COLUMNS[name]), "column_name", "time")
            for name, df in stored.items()
        )
        .dropna()
        .groupBy("patient_token", "column_name")
        .agg(
            F.count("*").alias("value_count"),
            earliest.alias("earliest_ts"),
            latest.alias("latest_ts"),
            elapsed_days(earliest, latest).alias("span_days"),
        )
    )


def masked_snapshot_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = CUTOFF
) -> DataFrame:
    """Mask up to a cutoff, load later months incrementally, and count added and relinked rows."""
    pseudonymizer = Pseudonymizer(spark)
    tables = read_tables(spark, data_dir)
    snapshot = IncrementalSnapshot(
        spark, out_dir or new_run_dir(spark, "rolling"), pseudonymizer
    )
    for month in [
        as_of,
        *(month for month in list_delivered_months(tables) if month > as_of),
    ]:
        snapshot.advance(tables, month)

    is_added = F.col("drop_month") > as_of
    return (
        union_tables(snapshot.read(), "patient_token", "drop_month", "linked_in")
        .groupBy("table_name", "patient_token")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_added).alias("added_rows"),
            F.count_if(~is_added & (F.col("linked_in") > as_of)).alias("relinked_rows"),
        )
    )


def identifier_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose own identifiers appear in observation text, which is not masked."""
    tables = read_tables(spark, data_dir, ["patients", "observations"])
    return privacy_audits.find_identifier_leaks(
        tables["patients"], tables["observations"], Pseudonymizer(spark)
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile k-anonymity using the categorical inputs and birth year as quasi-identifiers."""
    patients = read_table(spark, data_dir, "patients")
    unique_patients = deduplicate_patients(patients, ["birthdate", *CATEGORICAL_INPUTS])
    birth_year = F.year(utc_date(parse_time("birthdate"))).alias("birth_year")
    return privacy_audits.profile_k_anonymity(
        unique_patients, [*CATEGORICAL_INPUTS, birth_year]
    )


def date_shift_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients whose offset can be inferred from dates left unshifted by standard masking."""
    pseudonymizer = Pseudonymizer(spark)
    masked = masking.mask_tables(read_tables(spark, data_dir), pseudonymizer)
    return privacy_audits.audit_offset_exposure(masked, pseudonymizer)
