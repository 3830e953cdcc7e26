"""De-identify raw deliveries or multi-site CSV drops and write the four masked tables."""

from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import matching_condition_names, union_by_name
from wardline.functions.times import parse_timestamps
from wardline.functions.tokens import Pseudonymizer
from wardline.operators import drops
from wardline.operators.features import RECORD_COLUMNS
from wardline.operators.masking import FEATURE_DATES, DateColumns, masking
from wardline.operators.skew import LookupTable
from wardline.operators.snapshots import Snapshot, Tables, take_snapshot
from wardline.runtime import cached, map_concurrently, materialize, spread
from wardline.schemas import CLINICAL_TABLES, IDENTIFIER_COLUMNS, METADATA_COLUMN_TYPES
from wardline.sources.csv_tables import read_csv, write_csv
from wardline.sources.drop_folders import read_folder
from wardline.sources.storage import Storage
from wardline.sources.tables import write_parquet

# Columns whose absence from a site's exports affects feature computation.
MONITORED_COLUMNS = {"patients": RECORD_COLUMNS, "encounters": ("encounterclass",)}


@dataclass(frozen=True)
class MaskedSites:
    """The masked tables and reports written by ``deidentify_sites``."""

    tables: Tables
    months_used: DataFrame
    refused_sites: DataFrame
    set_aside_files: DataFrame
    left_out_records: DataFrame


def deidentify(
    tables: Tables,
    out_root: str,
    pseudonymizer: Pseudonymizer,
    as_of: str | None = None,
    date_columns: DateColumns = FEATURE_DATES,
    date_format: str | None = None,
    like: Tables | None = None,
    compress: bool = False,
) -> Snapshot:
    """Mask all months up to ``as_of`` (default: latest) and write ``<out_root>/as_of=<month>``.

    Dates to be shifted must be ISO strings or match ``date_format``. ``like`` is an optional,
    cheaper-to-scan copy of the same rows, used to detect skewed patient keys.
    With ``compress``, the files are written as ``.csv.gz``.
    A rerun overwrites only that cutoff's tables. Returns the snapshot as written.
    """
    snapshot = take_snapshot(
        parse_date_columns(tables, date_format, date_columns), as_of, complete=True
    )
    out_dir = f"{out_root}/as_of={snapshot.as_of}"
    with masking(snapshot.tables, pseudonymizer, date_columns, like=like) as masked:
        written_tables = map_concurrently(
            lambda name: write_csv(masked[name], f"{out_dir}/{name}", compress), masked
        )
    return Snapshot(snapshot.as_of, written_tables)


def read_masked(
    spark: SparkSession, folder: str, table_names: Iterable[str] = CLINICAL_TABLES
) -> dict[str, DataFrame]:
    """Read the masked tables in ``folder``, accepting canonical column names or source headers.

    Each table is a subfolder written by a masking job, or an external ``<table>_masked.csv`` file.
    """

    def read_table(table: str) -> DataFrame:
        if not Storage(spark).exists(f"{folder}/{table}_masked.csv"):
            df = read_csv(spark, f"{folder}/{table}", METADATA_COLUMN_TYPES)
            return df.toDF(*(drops.column_name(table, header) for header in df.columns))
        is_table_file = F.col("file_name") == f"{table}_masked.csv"
        file_df = read_folder(spark, folder, opened=is_table_file).filter(is_table_file)
        file_df = file_df.withColumn("file_name", F.lit(f"{table}.csv"))
        headers = drops.read_headers(file_df).names[table]
        columns = drops.name_columns(table, headers, without=["patient_token"])
        columns = {
            name: header for name, header in columns.items() if header in headers
        }
        columns["patient_token"] = "patient_token"
        return drops.as_delivered(drops.read_records(file_df, columns), columns)

    return map_concurrently(read_table, table_names)


def deidentify_sites(
    files_df: DataFrame,
    out_root: str,
    pseudonymizer: Pseudonymizer,
    date_columns: DateColumns = FEATURE_DATES,
    as_of: str | None = None,
    date_format: str | None = None,
    max_columns: int = drops.MAX_COLUMNS,
) -> MaskedSites:
    """Mask each site's month folders up to ``as_of`` and write CSV tables with the source headers.

    Patient IDs are scoped to their site. Rows are tagged with ``site_id`` and the site's latest
    month. Patients and encounters also get ``absent_headers``, the headers the site never exports.
    A site is rejected if one of the four files is missing from all of its months, and files
    rejected by ``drops.read_headers`` are skipped. Rejections, months used and malformed record
    counts are written under ``reports``, without any raw text. Each file is parsed once.
    A rerun overwrites all output.
    """
    within_cutoff = drops.in_months(as_of)
    contents_df = files_df.withColumn(
        "file_text", F.when(within_cutoff, F.col("file_text"))
    )
    headers = drops.read_headers(contents_df, max_columns)
    sites_df = materialize(_site_status(headers.files, as_of))
    is_rejected = F.size("missing_files") > 0
    site_metadata_df = sites_df.filter(~is_rejected).drop("months", "missing_files")
    valid_sites = LookupTable(site_metadata_df, ["site_id"])

    with ExitStack() as stack:
        columns, records, tables = {}, {}, {}
        for table, header_names in headers.names.items():
            # Prune identifiers and any alternate spelling of the patient key at read time.
            excluded_columns = (
                IDENTIFIER_COLUMNS if table == "patients" else ("patient",)
            )
            columns[table] = drops.name_columns(
                table, header_names, without=excluded_columns
            )
            raw_df = spread(files_df.filter(within_cutoff & drops.is_file_of(table)))
            metadata = (
                {"absent_headers": F.col(table)} if table in MONITORED_COLUMNS else {}
            )
            raw_df = (
                valid_sites.join(raw_df, "inner")
                .withColumns(metadata)
                .drop(*MONITORED_COLUMNS)
            )
            parsed_df = drops.read_records(raw_df, columns[table], header_names)
            records[table] = stack.enter_context(cached(parsed_df))
            tables[table] = drops.as_delivered(
                parsed_df, ["as_of", *metadata, *columns[table]]
            )

        parsed_tables = parse_date_columns(tables, date_format, date_columns)
        masked = stack.enter_context(
            masking(parsed_tables, pseudonymizer, date_columns, scope=["site_id"])
        )
        written_tables = map_concurrently(
            lambda name: _write_with_site_headers(
                masked[name], name, columns[name], out_root
            ),
            masked,
        )
        malformed_groups = union_by_name(
            map(drops.malformed, records.values())
        ).groupBy(*drops.FILE_KEY, "fault")
        reports = {
            "months_used": sites_df.filter(~is_rejected).select("site_id", "months"),
            "refused_sites": sites_df.filter(is_rejected).select(
                "site_id", "as_of", "missing_files"
            ),
            "set_aside_files": headers.set_aside(),
            "left_out_records": malformed_groups.agg(
                F.count("*").alias("record_count")
            ),
        }
        written_reports = map_concurrently(
            lambda name: write_parquet(reports[name], f"{out_root}/reports/{name}"),
            reports,
        )
    return MaskedSites(written_tables, **written_reports)


def parse_date_columns(
    tables: Tables, date_format: str | None, date_columns: DateColumns = FEATURE_DATES
) -> Tables:
    """Parse each table's ``date_columns`` as ISO timestamps, falling back to ``date_format``."""
    return {
        name: parse_timestamps(df, date_columns.get(name, ()), date_format)
        for name, df in tables.items()
    }


def _site_status(headers_df: DataFrame, as_of: str | None) -> DataFrame:
    """Summarize each site's months and the table files and headers missing from all of them."""

    def find_missing_headers(table: str) -> Column:
        expected = drops.standard_headers(table, *MONITORED_COLUMNS[table]).values()
        predicate = f"count_if(file_name = '{table}.csv' AND array_contains(header, '{{}}')) = 0"
        missing = matching_condition_names(
            {header: F.expr(predicate.format(header)) for header in expected}
        )
        return F.nullif(F.array_join(missing, " "), F.lit("")).alias(table)

    in_range_columns = {
        name: F.when(drops.in_months(as_of), F.col(name))
        for name in ("folder", "file_name")
    }
    return (
        headers_df.withColumns(in_range_columns)
        .groupBy("site_id")
        .agg(
            F.max("folder").alias("as_of"),
            F.sort_array(F.collect_set("folder")).alias("months"),
            drops.missing_files().alias("missing_files"),
            *map(find_missing_headers, MONITORED_COLUMNS),
        )
    )


def _write_with_site_headers(
    df: DataFrame, table: str, headers: Mapping[str, str], out_root: str
) -> DataFrame:
    """Write a CSV table with source headers, except for columns renamed to avoid a collision."""
    renames = {
        name: h
        for name, h in headers.items()
        if h and drops.column_name(table, h) == name
    }
    renamed_df = df.toDF(*(renames.get(name, name) for name in df.columns))
    return write_csv(renamed_df, f"{out_root}/{table}").toDF(*df.columns)
