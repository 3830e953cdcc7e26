"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only the DataFrame API.

A bucket holds the rows whose hash starts with its prefix. A bucket is split on the next bit only
when it exceeds the byte limit, so adding rows to one shard never moves rows in another. Prefixes
are encoded as integers with a leading 1 bit: the root is 1, and ``b`` splits into ``2b`` and
``2b + 1``.

The directory maps all prefixes of a given length to their buckets. To keep a few very deep buckets
from repeatedly doubling its size, they go in additional pages, each indexed by a longer prefix.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import to_column
from wardline.llm.frames import (
    with_working_columns,
    number_duplicates,
    restore_columns,
    row_hash,
)
from wardline.operators.skew import LookupTable
from wardline.runtime import materialize
from wardline.sources.storage import escape_glob
from wardline.sources.tables import parquet_writer

SHARD_BYTES = 32 << 20

_HASH_BITS = 62
_MIN_PAGE_BITS = 6


@dataclass(frozen=True)
class BucketDirectoryPage:
    """Mapping from ``depth``-bit prefixes (``slot``) to their ``bucket`` and ``rows_per_part``.

    ``rows_per_part`` is null unless the bucket exceeds the limit and all its rows share one hash.
    """

    depth: int
    slots: DataFrame
    has_overflow: bool


def key_hash_prefix(key: Column) -> Column:
    """Return the key's hash as a full-length prefix. Null keys are hashed like any other value."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )


def build_directory(entries: DataFrame, max_bytes: int) -> list[BucketDirectoryPage]:
    """Build the bucket directory for ``(path, n_bytes)`` rows, collecting only a few aggregates."""
    pages, depth = [], 0
    pending = materialize(entries)
    max_pending_bytes = pending.agg(F.sum("n_bytes")).first()[0]
    while max_pending_bytes is not None:
        bits_needed = math.ceil(math.log2(max_pending_bytes / max_bytes + 1)) + 1
        start_depth = depth
        depth = min(depth + max(bits_needed, _MIN_PAGE_BITS), _HASH_BITS)
        leaves = materialize(_find_leaf_buckets(pending, start_depth, depth, max_bytes))
        max_pending_bytes, n_overflows = leaves.agg(
            F.max(F.when(F.col("splits"), F.col("bytes"))), F.count("rows_per_part")
        ).first()
        n_slots = F.expr(f"shiftleft(1L, {depth} - depth)")
        slot = F.explode(
            F.sequence(
                F.col("bucket") * n_slots, F.col("bucket") * n_slots + (n_slots - 1)
            )
        )
        slots = leaves.filter(~F.col("splits")).select(
            slot.alias("slot"), "bucket", "rows_per_part"
        )
        pages.append(BucketDirectoryPage(depth, slots, n_overflows > 0))
        if max_pending_bytes is not None:
            slots_to_split = leaves.filter("splits").select(
                F.col("bucket").alias("slot")
            )
            pending = pending.withColumn("slot", _hash_prefix(depth))
            pending = materialize(
                LookupTable(slots_to_split, ["slot"])
                .join(pending, "left_semi")
                .drop("slot")
            )
    return pages


def assign_shards(
    docs: DataFrame,
    *,
    key: Column | str = "doc_id",
    n_bytes: Column | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_bytes``, the bucket's ``local_depth`` and ``shard`` (``b`` plus the prefix bits).

    ``n_bytes`` defaults to the UTF-8 size of ``text``, with null treated as 0. A shard exceeds
    ``max_bytes`` only if it consists of a single oversized row. Rows with the same key share a
    bucket. If one key exceeds the limit, no hash bit can separate its rows, so they are split
    across overflow shards named ``<bucket>-<n>``.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_size = F.octet_length("text") if n_bytes is None else n_bytes
    df = with_working_columns(
        docs,
        path=key_hash_prefix(to_column(key)),
        n_bytes=F.zeroifnull(row_size).cast("long"),
    )
    pages = build_directory(df.select("path", "n_bytes"), max_bytes)

    df = df.withColumn(
        "leaf", F.lit(None).cast("struct<bucket: long, rows_per_part: long>")
    )
    for page in pages:
        entries = page.slots.select(
            "slot", F.struct("bucket", "rows_per_part").alias("found")
        )
        df = LookupTable(entries, ["slot"]).join(
            df.withColumn("slot", _hash_prefix(page.depth))
        )
        df = df.withColumn("leaf", F.coalesce("leaf", "found")).drop("slot", "found")
    prefix_bits = F.substr(F.bin("leaf.bucket"), F.lit(2))
    shard = F.concat(F.lit("b"), prefix_bits)
    if any(page.has_overflow for page in pages):
        is_overflow = F.col("leaf.rows_per_part").isNotNull()
        df = number_duplicates(df, is_overflow, ["path"], [row_hash(docs)])
        shard = F.concat_ws("-", shard, F.expr("repeat div leaf.rows_per_part"))
    return restore_columns(
        df,
        docs,
        n_bytes=F.col("n_bytes"),
        local_depth=F.length(prefix_bits),
        shard=shard,
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet file per shard to a new ``output_dir`` and read the result back."""
    writer = parquet_writer(sharded_df.repartition("shard")).mode("errorifexists")
    writer.option("compression", "zstd").partitionBy("shard").save(output_dir)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        escape_glob(output_dir)
    )


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("path", _HASH_BITS - depth)


def _find_leaf_buckets(
    entries: DataFrame, start_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Return leaf buckets from ``start_depth`` down, plus those still to be split at ``depth``."""
    agg_exprs = [
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.max("longest").alias("longest"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    row_stats = entries.select(
        _hash_prefix(depth), "n_bytes", F.lit(1), "n_bytes", "path", "path"
    )
    row_stats = row_stats.toDF("slot", "bytes", "rows", "longest", "lowest", "highest")
    level = F.explode(F.sequence(F.lit(start_depth), F.lit(depth)))
    slots_by_depth = (
        row_stats.groupBy("slot").agg(*agg_exprs).withColumn("depth", level)
    )
    bucket = F.expr(f"shiftright(slot, {depth} - depth)").alias("bucket")
    buckets = slots_by_depth.groupBy("depth", bucket).agg(*agg_exprs)

    parent_window = Window.partitionBy(F.shiftright("bucket", 1))
    parent_splits = (F.sum("bytes").over(parent_window) > max_bytes) & (
        F.min("lowest").over(parent_window) < F.max("highest").over(parent_window)
    )
    is_oversized = F.col("bytes") > max_bytes
    is_splittable = F.col("lowest") < F.col("highest")
    is_overflow = is_oversized & ~is_splittable & (F.col("rows") > 1)
    flagged_buckets = buckets.withColumns(
        {
            "reached": (F.col("depth") == start_depth) | parent_splits,
            "splits": is_oversized & is_splittable,
            "rows_per_part": F.when(
                is_overflow, F.expr(f"greatest({max_bytes} div longest, 1)")
            ),
        }
    )
    return flagged_buckets.filter(
        F.col("reached") & (~F.col("splits") | (F.col("depth") == depth))
    )
