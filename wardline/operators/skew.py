"""Joins that keep partitions balanced when join keys are skewed.

Spark's adaptive skew join optimisation does not apply when one side of a join is the direct output
of an aggregation, such as a deduplicated patient table. This module detects and salts hot keys.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import to_column, quoted
from wardline.runtime import create_local_df
from wardline.session import get_broadcast_threshold, get_shuffle_partitions

# Keys with more rows than this are hot, and are split into salt buckets of this target size.
ROWS_PER_LANE = 20_000
# Only the largest keys are salted. Any key beyond this limit has less than 1/4096 of the rows.
MAX_HOT_KEYS = 4096
# Maximum build-side size per task in a shuffle hash join, because hash tables cannot spill.
MAX_HASHED_BYTES = 128 << 20

ESTIMATE_FRACTION = 0.01
_BYTES_PER_FIELD = 16


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[tuple, int]:
    """Map each key that is too large for one task to the number of salt buckets it needs.

    Row counts are estimated from a sample. They affect only partitioning, never the join result.
    """
    max_buckets = 4 * get_shuffle_partitions(rows.sparkSession)
    samples_per_bucket = ROWS_PER_LANE * ESTIMATE_FRACTION
    key_counts_df = (
        rows.select(*keys).sample(ESTIMATE_FRACTION, seed=0).groupBy(*keys).count()
    )
    hot_key_counts = (
        key_counts_df.filter(F.col("count") > samples_per_bucket)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {
        tuple(key): min(math.ceil(count / samples_per_bucket), max_buckets)
        for *key, count in hot_key_counts
    }


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: dict[tuple, int],
    how: str,
    hashed: bool = False,
) -> DataFrame:
    """Join on ``keys``, salting hot keys in ``rows`` and replicating their matches in ``table``.

    If ``hashed``, use a shuffle hash join with ``table`` as the build side to avoid sorting.
    """

    def join(left_df: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
        return left_df.join(
            right_df.hint("shuffle_hash") if hashed else right_df, list(on), how
        )

    if not hot:
        return join(rows, table, keys)
    fields = [f"_hot_{key} {rows.schema[key].dataType.simpleString()}" for key in keys]
    hot_keys_df = create_local_df(
        rows.sparkSession,
        [(*key, count) for key, count in hot.items()],
        ", ".join([*fields, "_lanes int"]),
    )
    is_hot = reduce(
        Column.__and__, (F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys)
    )
    bucket_count = F.coalesce("_lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(F.broadcast(hot_keys_df), is_hot, "left")
        return joined_df.select(*map(quoted, df.columns), salt.alias("_lane"))

    # Derive the salt from the input partition ID. This also spreads exact duplicates and, unlike
    # a random salt, is deterministic across task retries.
    left_df = add_salt(rows, F.pmod(F.spark_partition_id(), bucket_count))
    right_df = add_salt(table, F.explode(F.sequence(F.lit(0), bucket_count - 1)))
    return join(left_df, right_df, [*keys, "_lane"]).drop("_lane")


class LookupTable:
    """A lookup table with one or a few rows per key, for joining to large, skewed tables.

    The table is broadcast if its estimated size is within the session's broadcast threshold.
    Otherwise, it uses a shuffle join with hot keys salted. If the per-row size of the non-key
    columns is known, pass it as ``value_bytes`` so that size estimation evaluates only the keys.

    A table with ``unique`` keys partitions evenly, so it uses a shuffle hash join if its partitions
    are small enough. The probe side is then streamed without sorting, buffering or spilling.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        value_bytes: int | None = None,
        unique: bool = False,
    ):
        spark = table.sparkSession
        broadcast_threshold = get_broadcast_threshold(spark)
        sizing_df = table if value_bytes is None else table.select(*keys)
        size_bytes = (
            _estimate_size_bytes(sizing_df, value_bytes or 0)
            if broadcast_threshold > 0 or unique
            else math.inf
        )
        self._table = table
        self._keys = list(keys)
        self._fits_broadcast = (
            broadcast_threshold > 0 and size_bytes <= broadcast_threshold
        )
        self._fits_hash_tables = (
            unique and size_bytes <= MAX_HASHED_BYTES * get_shuffle_partitions(spark)
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether joins broadcast this table and avoid shuffling the other side."""
        return self._fits_broadcast

    def join(
        self, rows: DataFrame, how: str = "left", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to the table using ``left``, ``inner``, ``left_semi`` or ``left_anti``.

        Pass ``like`` to detect hot keys from a DataFrame with the same keys that is cheaper to scan.
        """
        if self._fits_broadcast:
            return rows.join(F.broadcast(self._table), self._keys, how)
        hot = find_hot_keys(rows if like is None else like, self._keys)
        return salted_join(
            rows, self._table, self._keys, hot, how, self._fits_hash_tables
        )


def _estimate_size_bytes(table: DataFrame, extra_bytes_per_row: int) -> int:
    fields = [to_column(name).cast("string") for name in table.columns]
    row_bytes = F.octet_length(F.concat_ws("", *fields)) + _BYTES_PER_FIELD * len(
        fields
    )
    return table.agg(F.sum(row_bytes + extra_bytes_per_row)).first()[0] or 0
