"""Landing zone for deliveries, partitioned by month.

The layout is ``<root>/drop_month=<month>/table_name=<table>/batch_no=<n>/part-*.csv``. Each
delivery has its own partitions, so appending one does not rewrite the month, and reloading one
overwrites only its own data. Each root supports only one writer at a time.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.runtime import map_concurrently, unsorted_writes
from wardline.schemas import CLINICAL_TABLES
from wardline.sources.csv_tables import (
    csv_reader,
    csv_writer,
    read_header,
    build_ddl_schema,
)
from wardline.sources.storage import Storage, escape_glob
from wardline.sources.tables import write_parquet

_PARTITION_COLUMNS = ("drop_month", "table_name", "batch_no")
_DELIVERY_DIR_PATTERN = re.compile(
    r"drop_month=([0-9]{6})/table_name=[^/]+/batch_no=(-?[0-9]+)$"
)


class Delivery(NamedTuple):
    """Identifies one batch of the four clinical tables."""

    month: str
    batch_no: int


def in_deliveries(deliveries: Iterable[Delivery]) -> Column:
    """Build a filter for rows in ``deliveries`` that supports predicate pushdown."""
    months_by_batch = defaultdict(list)
    for month, batch_no in sorted(deliveries):
        months_by_batch[batch_no].append(month)
    predicate = F.lit(False)
    for batch_no, months in months_by_batch.items():
        predicate |= (F.col("batch_no") == batch_no) & F.col("drop_month").isin(months)
    return predicate


class LandingZone:
    """Reads and writes the monthly partitions under a root directory.

    Writes ``.csv.gz`` files if ``compress`` is set. Reads both compressed and uncompressed files,
    even within the same month.
    """

    def __init__(self, spark: SparkSession, root: str, compress: bool = False):
        self._spark = spark
        self._storage = Storage(spark)
        self._root = root.rstrip("/")
        self._compress = compress

    def deliveries(self, table: str) -> list[Delivery]:
        """List the deliveries that have a partition for ``table``, in ascending order."""
        folders = self._storage.find(
            self._root, f"drop_month=*/table_name={table}/batch_no=*"
        )
        matches = filter(None, map(_DELIVERY_DIR_PATTERN.search, folders))
        return sorted(Delivery(match[1], int(match[2])) for match in matches)

    def complete_batches(self, month: str) -> set[int]:
        """Return the batch numbers in ``month`` for which all four tables exist."""
        complete = set.intersection(
            *(set(self.deliveries(table)) for table in CLINICAL_TABLES)
        )
        return {delivery.batch_no for delivery in complete if delivery.month == month}

    def months(self) -> list[str]:
        """List the landed months in ascending order. Raise if there are none."""
        folders = self._storage.find(self._root, "drop_month=" + "[0-9]" * 6)
        if not folders:
            raise FileNotFoundError(f"No month has been landed under {self._root}")
        return [folder[-6:] for folder in folders]

    def row_counts(self, months: Iterable[str]) -> DataFrame:
        """Count the stored records per table and delivery for the given months."""
        folders = [escape_glob(f"{self._root}/drop_month={month}") for month in months]
        # Counts need no column names, so one scan covers all tables. Headers are subtracted below.
        reader = csv_reader(
            self._spark, build_ddl_schema(["first_cell", *_PARTITION_COLUMNS])
        )
        return (
            reader.options(basePath=self._root, header=False)
            .load(folders)
            .groupBy(*_PARTITION_COLUMNS, "_metadata.file_name")
            .count()
            .groupBy(*_PARTITION_COLUMNS)
            .agg(F.sum(F.col("count") - 1).alias("rows_stored"))
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read the four clinical tables across all months."""
        return map_concurrently(self.read, CLINICAL_TABLES)

    def read(
        self, table: str, deliveries: Collection[Delivery] | None = None
    ) -> DataFrame:
        """Read a table with source columns as strings, unioning deliveries by column name."""
        if self._interrupted_rewrites(table):
            raise RuntimeError(
                f"A merge of {table} was interrupted; land its delivery again"
            )
        deliveries = self.deliveries(table) if deliveries is None else deliveries
        if not deliveries:
            raise FileNotFoundError(f"No month under {self._root} holds {table}")
        folders_by_header = defaultdict(list)
        for delivery in deliveries:
            folder = self._delivery_folder(table, delivery)
            folders_by_header[read_header(self._storage, folder)].append(
                escape_glob(folder)
            )
        return union_by_name(
            csv_reader(self._spark, build_ddl_schema(header + _PARTITION_COLUMNS))
            .option("basePath", self._root)
            .load(folders)
            for header, folders in folders_by_header.items()
        ).drop("table_name")

    def write(self, table: str, df: DataFrame) -> None:
        """Write ``df``, overwriting only the delivery partitions present in it."""
        writer = csv_writer(df.withColumn("table_name", F.lit(table)), self._compress)
        writer = writer.option("partitionOverwriteMode", "dynamic")
        with unsorted_writes(df.sparkSession):
            writer.partitionBy(*_PARTITION_COLUMNS).save(self._root)

    def write_header(
        self, table: str, delivery: Delivery, template_df: DataFrame
    ) -> None:
        """Write a header-only file for a delivery that has no rows for ``table``."""
        empty_df = template_df.drop(*_PARTITION_COLUMNS).limit(0)
        csv_writer(empty_df, self._compress).save(
            self._delivery_folder(table, delivery)
        )

    def replace_month(self, table: str, month: str, df: DataFrame) -> None:
        """Overwrite all partitions of ``table`` for ``month`` with ``df``."""
        writer = csv_writer(df.drop("drop_month"), self._compress)
        writer = writer.option("partitionOverwriteMode", "static")
        writer.partitionBy("batch_no").save(self._table_folder(table, month))

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Like ``write``, but safe when ``df`` reads from the partitions it overwrites.

        The data is staged first. If the job fails during the overwrite, ``finish_rewrites``
        completes it from the staged copy.
        """
        with self._storage.new_folder(self._rewrites_folder(table)) as staging_dir:
            self.write(table, write_parquet(df, f"{staging_dir}/rows"))
            self._storage.write_json(f"{staging_dir}/finished.json", True)

    def finish_rewrites(self, table: str) -> None:
        """Complete any ``rewrite`` that was interrupted in a previous run."""
        for staging_dir in self._interrupted_rewrites(table):
            self.write(
                table, self._spark.read.parquet(escape_glob(f"{staging_dir}/rows"))
            )
            self._storage.write_json(f"{staging_dir}/finished.json", True)

    def _interrupted_rewrites(self, table: str) -> list[str]:
        success_markers = self._storage.find(
            self._rewrites_folder(table), "*/rows/_SUCCESS"
        )
        staging_dirs = [
            marker.removesuffix("/rows/_SUCCESS") for marker in success_markers
        ]
        return [
            path
            for path in staging_dirs
            if not self._storage.exists(f"{path}/finished.json")
        ]

    def _rewrites_folder(self, table: str) -> str:
        return f"{self._root}/_rewrites/{table}"

    def _table_folder(self, table: str, month: str) -> str:
        return f"{self._root}/drop_month={month}/table_name={table}"

    def _delivery_folder(self, table: str, delivery: Delivery) -> str:
        return (
            f"{self._table_folder(table, delivery.month)}/batch_no={delivery.batch_no}"
        )
