"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

A covering family (Pagh, "Locality-sensitive Hashing without False Negatives", 2016) is a set of bit
masks such that, for any ``radius`` bit positions, at least one mask clears them all. Fingerprints
within that Hamming distance therefore collide under some mask, so only collisions are compared.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively with a new
covering family over their masked-out bits, which halves those bits each time and misses no pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardline.functions.columns import to_column, union_by_name
from wardline.llm.components import (
    EDGE_SCHEMA,
    merge_components,
    with_component_ids,
    with_roots,
)
from wardline.llm.frames import (
    with_working_columns,
    restore_columns,
    row_hash,
    estimate_task_count,
)
from wardline.llm.workers import Batches, map_batches, apply_row_udf
from wardline.operators.ordered import top_n_per_key
from wardline.operators.skew import LookupTable
from wardline.runtime import materialize, create_local_df

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 256

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_KEYS = ["mask", "bits"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle, and
    a text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(bit_votes > 0).view("<i8")[0])


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build a covering family of signed masks that all include the bits of ``base_mask``.

    For any ``radius`` of the remaining bits, at least one mask clears them all. Each remaining bit
    is assigned a non-zero vector over GF(2) with ``radius + 1`` dimensions. Any ``radius`` of these
    are orthogonal to some non-zero ``v``, and the mask for ``v`` clears the bits orthogonal to it.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    vector_by_bit = {
        bit: vectors[rank % len(vectors)] for rank, bit in enumerate(free_bits)
    }
    mask_extensions = {
        sum(1 << bit for bit in free_bits if (vector_by_bit[bit] & v).bit_count() % 2)
        for v in vectors
    }
    return sorted(base_mask | (bits - (bits >> 63 << 64)) for bits in mask_extensions)


def build_fingerprint_edges(
    nodes: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build near-duplicate edges between the distinct fingerprints in the ``node`` column.

    Each bucket emits a spanning forest, which yields the same connected components as linking every
    pair within Hamming distance ``radius``. ``max_bucket_size`` does not affect the components.
    """
    if not 0 <= radius <= 7:
        raise ValueError(
            "The radius must be from 0 to 7, as each bit doubles the tables"
        )
    n_partitions = estimate_task_count(nodes)
    # A bucket with at most `radius` masked-out bits cannot be split, but has <= 2**radius entries.
    entries = union_by_name(
        _iter_bounded_buckets(
            nodes, radius, max(max_bucket_size, 2**radius), n_partitions
        )
    )
    sorted_entries = entries.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, "node"
    )
    search_fn = partial(_search_buckets, radius=radius)
    return map_batches(sorted_entries.select("mask", "node"), search_fn, EDGE_SCHEMA)


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` (a long) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0 and are
    clustered as usual. So are rows with a null id; a cluster containing only such rows has a null
    ``component_id``.
    """
    fingerprints, nodes = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    clusters = with_component_ids(nodes, build_fingerprint_edges(nodes, max_distance))
    members = LookupTable(clusters.select("node", "component_id"), ["node"]).join(
        fingerprints
    )
    return members.select("id", "node", "component_id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per ``cluster_near_duplicates`` cluster, keeping the smallest id.

    Null ids sort last. Ties on id are broken by a hash of the row's content.
    """
    fingerprints, nodes = _compute_fingerprints(docs, id_col, text_col, shingle_words)
    clusters = with_roots(
        nodes.select("node"), build_fingerprint_edges(nodes, max_distance)
    )
    members = LookupTable(clusters, ["node"]).join(fingerprints)
    key_counts = members.groupBy("root", "id", "key").count()
    first_member = F.min(F.struct(F.col("id").isNull(), "id", "key", "count")).alias(
        "first"
    )
    representatives = (
        key_counts.groupBy("root").agg(first_member).select("first.key", "first.count")
    )
    representatives = materialize(
        representatives.coalesce(estimate_task_count(fingerprints))
    )
    keyed_df = with_working_columns(docs, key=_row_key(id_col, text_col))
    deduped_df = LookupTable(representatives.select("key"), ["key"]).join(
        keyed_df, "left_semi"
    )
    if not representatives.filter(F.col("count") > 1).isEmpty():
        deduped_df = top_n_per_key(deduped_df, ["key"], [row_hash(docs)], 1, "rank")
    return restore_columns(deduped_df, docs)


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key from a row's text hash and id."""
    return F.concat_ws(
        ":", F.hex(F.xxhash64(to_column(text_col))), to_column(id_col).cast("string")
    )


def _compute_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(id, key, node)`` per row and ``(node, first_id)`` per distinct fingerprint."""
    fingerprint_fn = partial(fingerprint, shingle_words=shingle_words)
    node = apply_row_udf(docs.sparkSession, text_col, fingerprint_fn, "long")
    fingerprints = docs.select(to_column(id_col), _row_key(id_col, text_col), node)
    fingerprints = materialize(fingerprints.toDF("id", "key", "node"))
    nodes = fingerprints.groupBy("node").agg(F.min("id").alias("first_id"))
    return fingerprints, materialize(nodes.coalesce(estimate_task_count(fingerprints)))


def _iter_bounded_buckets(
    nodes: DataFrame, radius: int, max_bucket_size: int, n_partitions: int
) -> Iterator[DataFrame]:
    """Yield ``(mask, bits, node)`` for buckets within ``max_bucket_size``, one level at a time."""
    entries = nodes.select(
        F.explode(F.lit(build_covering_masks(radius)).cast("array<long>")), "node"
    )
    while True:
        entries = entries.toDF("mask", "node").withColumn("bits", F.expr("node & mask"))
        bucket_sizes = entries.groupBy(*_BUCKET_KEYS).count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > max_bucket_size)
            .drop("count")
            .coalesce(n_partitions)
        )
        # Safe to collect: the number of masks depends only on the radius.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            yield entries
            return
        oversized_lookup = LookupTable(oversized, _BUCKET_KEYS)
        yield oversized_lookup.join(entries, "left_anti")
        refined_masks = [(mask, build_covering_masks(radius, mask)) for mask in masks]
        refined_masks = create_local_df(
            nodes.sparkSession, refined_masks, "mask long, finer array<long>"
        )
        pending = oversized_lookup.join(entries, "left_semi").join(
            F.broadcast(refined_masks), "mask"
        )
        # Two masks can refine to the same mask, so deduplicate the fingerprints in each bucket.
        entries = materialize(
            pending.select(F.explode("finer"), "node").distinct().coalesce(n_partitions)
        )


def _search_buckets(batches: Batches, radius: int) -> Batches:
    """Yield edges within buckets of sorted entries, carrying each batch's last bucket forward."""
    masks = nodes = np.empty(0, np.int64)
    for batch in batches:
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        nodes = np.concatenate([nodes, batch["node"].to_numpy()])
        bits = nodes & masks
        is_bucket_start = (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])
        bucket_ids = np.cumulative_sum(is_bucket_start, include_initial=True)
        roots = nodes[
            _find_bucket_components(bucket_ids, nodes.view(np.uint64), radius)
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )
        in_last_bucket = bucket_ids == bucket_ids[-1]
        masks = masks[in_last_bucket]
        nodes = nodes[in_last_bucket]


def _find_bucket_components(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Label connected components by comparing all pairs in each bucket, one offset at a time."""
    labels = left = np.arange(len(fingerprints))
    n_following = np.searchsorted(bucket_ids, bucket_ids, "right") - left - 1
    for offset in range(1, n_following.max() + 1):
        left = left[n_following[left] >= offset]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset]) <= radius
        ]
        labels = merge_components(labels, matches, matches + offset)
    return labels
