"""Read and write tables as directories of CSV files with headers, with a lossless round trip."""

import csv
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wardline.functions.columns import quoted
from wardline.schemas import FEATURE_TYPES, METADATA_COLUMN_TYPES
from wardline.sources.storage import Storage, escape_glob

_DIALECT = {
    "header": True,
    "escape": '"',
    # Without this, the reader treats a NUL next to a quote as an escape character.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # A multiline CSV file is read by a single task, so cap the file size.
    "maxRecordsPerFile": 1_000_000,
}
# These files are not splittable anyway. Higher compression levels are much slower for little gain.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_READ_OPTIONS = {
    "multiLine": True,
    # With an unused sentinel, unquoted empty fields read as null and quoted ones as empty strings.
    "nullValue": "\x00null\x00",
}


def csv_writer(df: DataFrame, compress: bool = False) -> DataFrameWriter:
    """Return a CSV writer in overwrite mode. With ``compress``, it writes ``.csv.gz`` files."""
    writer = (
        df.write.format("csv").mode("overwrite").options(**_DIALECT, **_WRITE_OPTIONS)
    )
    return writer.options(**_GZIP_OPTIONS) if compress else writer


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a reader for files written by ``csv_writer`` with the given ``schema``."""
    return spark.read.format("csv").schema(schema).options(**_DIALECT, **_READ_OPTIONS)


def write_csv(df: DataFrame, path: str, compress: bool = False) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    csv_writer(df, compress).save(path)
    return csv_reader(df.sparkSession, df.schema).load(escape_glob(path))


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] = FEATURE_TYPES
) -> DataFrame:
    """Read a table written by ``write_csv``. Columns not in ``types`` are read as strings."""
    header = read_header(Storage(spark), path)
    return csv_reader(spark, build_ddl_schema(header, types)).load(escape_glob(path))


def read_header(storage: Storage, path: str) -> tuple[str, ...]:
    """Read the header shared by the part files under ``path``."""
    first_file = storage.find_first(path, "part-*")
    if first_file is None:
        raise FileNotFoundError(f"There is no CSV table at {path}")
    with closing(storage.lines(first_file)) as lines:
        return tuple(next(csv.reader(lines)))


def build_ddl_schema(
    columns: Sequence[str], types: Mapping[str, str] = METADATA_COLUMN_TYPES
) -> str:
    """Build a DDL schema for ``columns``. Those not in ``types`` default to string."""
    return ", ".join(f"{quoted(name)} {types.get(name, 'string')}" for name in columns)
