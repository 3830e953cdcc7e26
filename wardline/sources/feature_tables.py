"""Read feature tables in any of the formats supported for training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import to_column
from wardline.functions.csv_text import unless_missing
from wardline.operators.ordered import CHUNK_COL, with_running
from wardline.runtime import materialize
from wardline.schemas import FEATURE_TYPES
from wardline.sources.csv_tables import read_csv
from wardline.sources.storage import Storage, escape_glob
from wardline.sources.tables import read_parquet


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a features job output directory, a ``.parquet`` table, or a ``.csv`` file.

    External CSV files may have mixed-case headers and duplicate tokens. Headers are lowercased, and
    ``row_no`` defaults to the row's position in the file, regardless of Spark's input splits.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path)
    if not path.endswith(".csv"):
        return read_csv(spark, path)
    escaped_path = escape_glob(Storage(spark).require(path, "feature file"))
    raw_df = spark.read.csv(escaped_path, header=True, escape='"')
    normalized_df = raw_df.toDF(*map(str.lower, raw_df.columns))
    cast_exprs = {
        name: unless_missing(to_column(name)).try_cast(
            FEATURE_TYPES.get(name, "string")
        )
        for name in normalized_df.columns
    }
    typed_cols = [expr.alias(name) for name, expr in cast_exprs.items()]
    if "row_no" in cast_exprs:
        return normalized_df.select(*typed_cols)
    split_id = F.struct("_metadata.file_name", "_metadata.file_block_start").alias(
        CHUNK_COL
    )
    indexed_df = materialize(
        raw_df.select("*", split_id, F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.toDF(*normalized_df.columns, CHUNK_COL, "_read")
    numbered_df = with_running(indexed_df, [], ["_read"], sums={"row_no": F.lit(1)})
    return materialize(
        numbered_df.select(*typed_cols, (F.col("row_no") - 1).alias("row_no"))
    )
