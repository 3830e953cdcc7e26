"""Read and write Parquet tables, each stored as a ``<table>.parquet`` file or directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wardline.runtime import map_concurrently, spread
from wardline.schemas import CLINICAL_TABLES, FIXED_SCHEMAS, STREAM_SCHEMAS
from wardline.sources.storage import Storage, escape_glob

# Per-core input limit for each trigger, so that a backlog is split across micro-batches.
_TRIGGER_BYTES_PER_CORE = 1 << 30


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read an existing Parquet file or directory. Without ``schema``, all columns are read."""
    escaped_path = escape_glob(Storage(spark).require(path, "table"))
    df = (spark.read.schema(schema) if schema else spark.read).parquet(escaped_path)
    if dict(df.dtypes).get("drop_month", "string") == "string":
        return df
    # Spark infers a numeric type for month partition values, so read them again as strings.
    month_field = StructField("drop_month", StringType())
    fields = [
        month_field if field.name == month_field.name else field for field in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(escaped_path)


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, unless ``spark.wardline.table.<name>`` overrides it."""
    return (
        spark.conf.get(f"spark.wardline.table.{name}", None)
        or f"{data_dir}/{name}.parquet"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name from the data directory."""
    return read_parquet(
        spark, resolve_table_path(spark, data_dir, name), FIXED_SCHEMAS.get(name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = CLINICAL_TABLES
) -> dict[str, DataFrame]:
    """Read multiple tables by name, defaulting to the four clinical tables."""
    return map_concurrently(lambda name: read_table(spark, data_dir, name), names)


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw CSV or JSON payloads, partitioned across cores for parallel parsing."""
    return spread(read_table(spark, data_dir, name))


def parquet_writer(df: DataFrame, dynamic: bool = False) -> DataFrameWriter:
    """Return a writer that overwrites its target or, if ``dynamic``, only the partitions in ``df``.

    The ``_SUCCESS`` marker is enabled regardless of the cluster default.
    """
    options = {
        "partitionOverwriteMode": "dynamic" if dynamic else "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.format("parquet").mode("overwrite").options(**options)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    parquet_writer(df).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the existing and newly arriving files of a table in the data directory."""
    return stream_files(
        spark, resolve_table_path(spark, data_dir, name), STREAM_SCHEMAS[name]
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Stream the Parquet files at ``path`` with an explicit schema.

    With ``recursive``, subdirectories are scanned for files rather than treated as partitions.
    """
    storage = Storage(spark)
    storage.require(path, "table")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", recursive)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option(
            "maxBytesPerTrigger", num_cores * _TRIGGER_BYTES_PER_CORE
        )
    # By default Spark ignores files over a week older than the newest, which can skip copied files.
    reader = reader.option("maxFileAge", "36500d")
    if storage.is_folder(path):
        return reader.option("basePath", path).parquet(escape_glob(path))
    # The file source requires a directory or a glob, so pass a single file as a glob.
    parent_dir, separator, file_name = escape_glob(path).rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
