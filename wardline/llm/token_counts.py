"""Exact token counts using a two-tier map-side lookup.

The first tier is a compact broadcast hash table mapping frequent pre-tokens to their token counts.
Misses fall back to the worker's cache and then to the tokenizer. The tiers affect only lookup
speed, and pre-tokens are never shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from wardline.llm.frames import expand_struct
from wardline.llm.pretokens import (
    TOKEN_TYPE,
    broadcast_tokenizer,
    split_pretokens,
    worker_encoder,
)
from wardline.llm.workers import (
    Batches,
    take_first_texts,
    map_batches,
    apply_batch_udf,
    iter_slices,
    segment_sums,
)

_MAX_KEY_BYTES = 32


class TokenCountTable:
    """An open-addressing hash table from pre-tokens to token counts, stored in three flat arrays.

    Keys are compared in full, so hash collisions cannot produce a wrong count.
    """

    def __init__(self, keys: pa.Array, lengths: np.ndarray):
        self._keys = keys
        self._lengths = lengths.astype(np.int16)
        self._slots = np.full(2 * len(keys) + 1, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)

    def lookup(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        lengths = np.full(len(pretokens), -1, np.int64)
        pending = np.arange(len(pretokens))
        slots = self._home_slots(pretokens)
        while len(pending):
            is_occupied = self._slots[slots] >= 0
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            entries = self._slots[slots]
            is_hit = np.asarray(
                pc.equal(self._keys.take(entries), pretokens.take(pending)), bool
            )
            lengths[pending[is_hit]] = self._lengths[entries[is_hit]]
            pending = pending[~is_hit]
            slots = (slots[~is_hit] + 1) % len(self._slots)
        return lengths

    def _home_slots(self, keys: pa.Array) -> np.ndarray:
        hashes = map(xxh3_64_intdigest, keys.to_numpy(zero_copy_only=False))
        return (np.fromiter(hashes, np.uint64, len(keys)) % len(self._slots)).astype(
            np.int64
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text_col: str = "text",
    table_entries: int = 1 << 18,
    sample_docs: int = 8192,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns; both are 0 for null or empty text.

    Counts match the tokenizer's output without added special tokens, truncation or padding.
    The lookup table holds up to ``table_entries`` keys of at most 32 bytes, selected from the first
    ``sample_docs`` documents. Neither setting affects the counts.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    table = _build_token_count_table(
        take_first_texts(docs, text_col, sample_docs), tokenizer, table_entries
    )
    count_fn = partial(
        _count_batch_tokens,
        table=spark.sparkContext.broadcast(table),
        tokenizer=tokenizer,
    )
    return expand_struct(
        docs, apply_batch_udf(spark, text_col, count_fn, "n_bytes long, n_tokens long")
    )


def _count_batch_tokens(
    texts: pa.Array, table: Broadcast, tokenizer: Broadcast
) -> pa.Array:
    pretokens, offsets = split_pretokens(texts)
    lengths = table.value.lookup(pretokens.dictionary)
    misses = np.flatnonzero(lengths < 0)
    lengths[misses] = _count_tokens_per_pretoken(
        pretokens.dictionary.take(misses), tokenizer
    )
    n_tokens = segment_sums(lengths[pretokens.indices.to_numpy()], offsets)
    n_bytes = pc.binary_length(texts).cast(pa.int64())
    return pa.StructArray.from_arrays(
        [n_bytes, pa.array(n_tokens)], ["n_bytes", "n_tokens"]
    )


def _count_tokens_per_pretoken(pretokens: pa.Array, tokenizer: Broadcast) -> np.ndarray:
    token_ids = worker_encoder(tokenizer.value).encode(pretokens)
    return pc.binary_length(token_ids).to_numpy() // TOKEN_TYPE.itemsize


def _build_token_count_table(
    sample_df: DataFrame, tokenizer: Broadcast, max_entries: int
) -> TokenCountTable:
    def find_frequent_pretokens(batches: Batches) -> Batches:
        counts = pa.schema({"key": pa.binary(), "count": pa.int64()}).empty_table()
        for texts in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            pretokens, _ = split_pretokens(texts)
            chunk_counts = pa.table(
                {"key": pretokens.dictionary, "count": np.bincount(pretokens.indices)}
            )
            chunk_counts = chunk_counts.filter(
                pc.binary_length(pc.field("key")) <= _MAX_KEY_BYTES
            )
            merged = pa.concat_tables([counts, chunk_counts]).group_by(
                "key", use_threads=False
            )
            merged = merged.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
            counts = merged.sort_by([("count", "descending")]).slice(0, max_entries)
        keys = counts.filter(pc.field("count") > 1)["key"].combine_chunks()
        yield pa.record_batch(
            {"key": keys, "length": _count_tokens_per_pretoken(keys, tokenizer)}
        )

    entries = map_batches(
        sample_df, find_frequent_pretokens, "key binary, length int"
    ).toArrow()
    return TokenCountTable(
        entries["key"].combine_chunks().cast(pa.binary()), entries["length"].to_numpy()
    )
