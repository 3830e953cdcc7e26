"""Streaming jobs that parse, land and mask incoming encounters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.functions.months import is_month
from wardline.functions.tokens import Pseudonymizer
from wardline.operators import drops
from wardline.operators.dedup import keep_first
from wardline.operators.masking import FEATURE_DATES, PatientLinker
from wardline.operators.skew import LookupTable
from wardline.operators.stays import with_times
from wardline.runtime import cached, materialize, run_concurrently, spread
from wardline.sources.incremental_tables import BatchLog, KeyedTable
from wardline.sources.storage import Storage
from wardline.streaming.runner import RunningJob, start

_TEXT_COLUMNS = ("id", "patient", "encounterclass", "code")


def parse_encounter_files(
    files_df: DataFrame, out_dir: str, every: str | None = None
) -> RunningJob:
    """Parse incoming encounter files, append the typed records, and quarantine malformed ones."""
    table = BatchLog(files_df.sparkSession, f"{out_dir}/encounters")
    quarantine = BatchLog(files_df.sparkSession, f"{out_dir}/quarantine")
    headers = drops.standard_headers(
        "encounters", *_TEXT_COLUMNS, "start_time", "stop_time"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(drops.read_records(spread(batch_df), headers)) as records_df:
            typed_df = with_times(drops.usable(records_df)).select(
                "file_id", "site_id", "folder", *_TEXT_COLUMNS, "start_ts", "stop_ts"
            )
            run_concurrently(
                lambda: table.append(typed_df, batch_id),
                lambda: quarantine.append(drops.malformed(records_df), batch_id),
            )

    return RunningJob(
        start(drops.table_files(files_df, "encounters"), process_batch, out_dir, every),
        table,
    )


def land_encounters(
    encounters: DataFrame, out_dir: str, every: str | None = None
) -> RunningJob:
    """Deduplicate by month and ID, keeping the earliest batch's first row even if it arrives late.

    Each micro-batch reads existing keys only for its own months, and shuffles only those matching
    its IDs. Rows with an invalid ``drop_month`` are quarantined.
    """
    key_cols = ["drop_month", "id"]
    order_cols = ["batch_no", "row_no"]
    spark = encounters.sparkSession
    table = KeyedTable(
        spark, f"{out_dir}/encounters", key_cols, partition_by=["drop_month"]
    )
    quarantine = BatchLog(spark, f"{out_dir}/quarantine")

    def upsert_batch(incoming_df: DataFrame, batch_id: int) -> None:
        candidates_df = incoming_df.withColumn("_is_new", F.lit(True))
        if table.latest_version(before=batch_id) is not None:
            months = [
                row.drop_month
                for row in incoming_df.select("drop_month").distinct().collect()
            ]
            # Join on the hash so that null IDs also match.
            id_hash = F.xxhash64("id").alias("id_hash")
            incoming_ids = LookupTable(
                incoming_df.select(id_hash).distinct(), ["id_hash"]
            )

            def filter_matching_keys(existing_df: DataFrame) -> DataFrame:
                pruned_df = existing_df.filter(F.col("drop_month").isin(months))
                return incoming_ids.join(
                    pruned_df.select(*key_cols, *order_cols, id_hash), "left_semi"
                )

            candidates_df = union_by_name(
                [
                    candidates_df,
                    table.read(batch_id, filter_matching_keys).drop("id_hash"),
                ]
            )
        table.upsert(
            keep_first(candidates_df, key_cols, order_cols)
            .filter("_is_new")
            .drop("_is_new"),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                lambda: upsert_batch(batch_df.filter(is_month("drop_month")), batch_id),
                lambda: quarantine.append(
                    batch_df.filter(~is_month("drop_month")), batch_id
                ),
            )

    return RunningJob(start(encounters, process_batch, out_dir, every), table)


def mask_encounters(
    encounters: DataFrame,
    patients: DataFrame,
    key: Pseudonymizer,
    out_dir: str,
    every: str | None = None,
) -> RunningJob:
    """Tokenize, date-shift and append incoming encounters, using a static patient table.

    Patient IDs are materialized once at startup, and each micro-batch hashes only those it uses.
    Restarting with a different secret raises, since it would mix two sets of tokens in one table.
    """
    spark = encounters.sparkSession
    Storage(spark).pin(f"{out_dir}/_key.json", key.fingerprint, "secret")
    table = BatchLog(spark, f"{out_dir}/encounters")
    patient_ids_df = materialize(patients.select("id").distinct())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_ids = LookupTable(
            batch_df.select(F.col("patient").alias("id")).distinct(), ["id"]
        )
        with cached(incoming_ids.join(patient_ids_df, "left_semi")) as matched_df:
            masked_df = PatientLinker(matched_df, key).mask(
                batch_df, FEATURE_DATES["encounters"]
            )
            table.append(masked_df, batch_id)

    return RunningJob(start(encounters, process_batch, out_dir, every), table)
