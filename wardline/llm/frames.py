"""DataFrame helpers shared by several operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.ordered import CHUNK_COL, with_running
from wardline.runtime import materialize, new_run_dir
from wardline.sources.tables import write_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NARROW_ROWS_PER_TASK = 1 << 18


def with_working_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` and give the input columns internal names to avoid collisions."""
    return df.select("*", *working_cols.values()).toDF(
        *passthrough_names(df), *working_cols
    )


def passthrough_names(df: DataFrame) -> list[str]:
    """Return the internal names that ``with_working_columns`` gives the columns of ``df``."""
    return [f"_carried_{position}" for position in range(len(df.columns))]


def restore_columns(
    working_df: DataFrame, original_df: DataFrame, **new_cols: Column
) -> DataFrame:
    """Restore the original columns and append ``new_cols``, replacing any with the same name."""
    restored_cols = [
        F.col(internal_name).alias(name)
        for internal_name, name in zip(
            passthrough_names(original_df), original_df.columns
        )
        if name.lower() not in map(str.lower, new_cols)
    ]
    return working_df.select(
        *restored_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    working_df = with_working_columns(df, result=struct)
    field_names = working_df.schema["result"].dataType.names
    return restore_columns(
        working_df, df, **{name: F.col("result")[name] for name in field_names}
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, so later reads can prune columns."""
    return write_parquet(df, new_run_dir(df.sparkSession, purpose))


def estimate_task_count(
    df: DataFrame, rows_per_task: int = NARROW_ROWS_PER_TASK
) -> int:
    """Estimate tasks for narrow tables derived from a materialized ``df``, at least one per core.

    Shuffle partitions are sized for text data. Tables with only a few numbers per document are
    coalesced to this count before checkpointing, to avoid writing one tiny file per partition.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / rows_per_task))


def number_duplicates(
    df: DataFrame,
    is_duplicate: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``repeat``, a zero-based row number per key for ``is_duplicate`` rows and 0 otherwise.

    Only the duplicate rows are shuffled, and each key's rows stay split by input partition.
    """
    is_duplicate = F.coalesce(is_duplicate, F.lit(False))
    duplicates_df = materialize(
        df.filter(is_duplicate).withColumn(CHUNK_COL, F.spark_partition_id())
    )
    numbered_df = with_running(duplicates_df, keys, order_by, sums={"repeat": F.lit(1)})
    unique_df = df.filter(~is_duplicate).withColumn("repeat", F.lit(0).cast("long"))
    return unique_df.unionByName(numbered_df.withColumn("repeat", F.col("repeat") - 1))


def row_hash(original_df: DataFrame) -> Column:
    """Hash all passthrough columns, of any type, as a tiebreaker for rows with the same key."""
    return F.xxhash64(
        *(F.col(name).cast("string") for name in passthrough_names(original_df))
    )
