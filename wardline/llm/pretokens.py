"""Split texts into pre-tokens that can be encoded independently, and cache their token ids."""

import json
import os
import time
import weakref
from functools import lru_cache
from itertools import batched
from threading import Thread

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from wardline.llm.workers import (
    binary_array_from_buffers,
    get_raw_buffers,
    release_memory,
)

TOKEN_TYPE = np.dtype("<u4")

# Per-worker limits for the cache and for tokenizer batches.
_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_LENGTH = 64
_ENCODE_BATCH_SIZE = 4096
_PRETOKENS_PER_CHUNK = 64
_IDLE_TIMEOUT_SECONDS = 10

_CACHE_SCHEMA = pa.schema({"key": pa.binary(), "ids": pa.binary()})

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Control characters, space, and the UTF-8 lead bytes of all non-ASCII whitespace.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Whitespace before a special token, such as <|endoftext|>, is encoded like trailing whitespace.
_STARTS_WORD = ~_MAY_START_SPACE & (np.arange(256) != ord("<"))

# Test input for detecting tokenizers whose output depends on context across whitespace.
_PROBE_TEXT = (
    "It's  a\ttest,\n\n of 12 \xa0 cafés \u0301x \r\n<|endoftext|> ΣΣ end ".encode()
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_pretokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all pre-tokens of ``texts`` in order, and each text's offsets into that array.

    A pre-token is a word with its leading whitespace character. Texts are split only where that
    character cannot be followed by more whitespace or by a special token in angle brackets.
    """
    content, text_bounds = get_raw_buffers(texts)
    candidates = np.flatnonzero(content[:-1] <= ord(" "))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[candidates] = (
        _IS_SPACE[content[candidates]] & _STARTS_WORD[content[candidates + 1]]
    )
    # Ignore the lookahead from a text's last byte, since it reads into the next text.
    is_boundary[text_bounds[1:] - 1] = False
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return binary_array_from_buffers(
        content, bounds
    ).dictionary_encode(), np.searchsorted(bounds, text_bounds)


class CachingEncoder:
    """A tokenizer with a bounded cache. It does not truncate, pad or add special tokens.

    The cache is stored in Arrow, so hits allocate no Python objects. It is a segmented LRU: reused
    pre-tokens are stored separately from those seen once, so rare words do not evict frequent ones.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._widths = _token_byte_lengths(self._tokenizer)
        self._recent = self._older = _CACHE_SCHEMA.empty_table()
        self.last_used = time.monotonic()

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return each pre-token's ids as ``TOKEN_TYPE`` bytes. ``pretokens`` must be distinct."""
        self.last_used = time.monotonic()
        pretokens = pretokens.cast(pa.binary())
        cache = pa.concat_tables([self._older, self._recent])
        indices = pc.index_in(cache["key"], pretokens).fill_null(-1).to_numpy()
        is_hit = indices >= 0
        miss_indices = np.delete(np.arange(len(pretokens)), indices[is_hit])
        hits = cache.filter(is_hit)
        misses = self._new_entries(pretokens.take(miss_indices))
        self._remember(hits, misses, ~is_hit)
        indices = np.concatenate([indices[is_hit], miss_indices])
        order = np.empty(len(pretokens), np.int64)
        order[indices] = np.arange(len(indices))
        return pa.concat_tables([hits, misses])["ids"].combine_chunks().take(order)

    def encode_whole(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text directly with the tokenizer, bypassing the cache."""
        encoded = []
        for batch in batched(
            (text.decode(errors="replace") for text in texts), _ENCODE_BATCH_SIZE
        ):
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded += [
                np.array(result.ids, TOKEN_TYPE).tobytes() for result in results
            ]
        return encoded

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text by concatenating the token ids of its pre-tokens."""
        pretokens, text_bounds = split_pretokens(texts)
        content, bounds = get_raw_buffers(
            self.encode(pretokens.dictionary).take(pretokens.indices)
        )
        return binary_array_from_buffers(content, bounds[text_bounds])

    def _remember(
        self, hits: pa.Table, misses: pa.Table, is_unused: np.ndarray
    ) -> None:
        """Move the entries just used to the front of the cache and evict the least recently used."""
        older_mask, recent_mask = np.split(is_unused, [len(self._older)])
        cacheable = misses.filter(
            pc.less_equal(pc.binary_length(misses["key"]), _MAX_CACHED_LENGTH)
        )
        older = pa.concat_tables([hits, self._older.filter(older_mask)])
        recent = pa.concat_tables([cacheable, self._recent.filter(recent_mask)])
        self._older = older[: _CACHE_ENTRIES * 3 // 4].combine_chunks()
        self._recent = recent[: _CACHE_ENTRIES - len(self._older)].combine_chunks()

    def _new_entries(self, pretokens: pa.Array) -> pa.Table:
        starts = range(0, len(pretokens), _ENCODE_BATCH_SIZE)
        ids = [
            self._encode_joined(pretokens.slice(start, _ENCODE_BATCH_SIZE))
            for start in starts
        ]
        return pa.table(
            [pretokens, pa.chunked_array(ids, pa.binary())], schema=_CACHE_SCHEMA
        )

    def _encode_joined(self, pretokens: pa.Array) -> pa.Array:
        """Encode pre-tokens in concatenated chunks, as per-input overhead costs as much as a word.

        The ids are split back per pre-token using token byte lengths. If those are unknown or do
        not align, as with invalid UTF-8, fall back to encoding each pre-token separately.
        """
        if self._widths is not None:
            content, bounds = get_raw_buffers(pretokens)
            chunks = binary_array_from_buffers(
                content, _chunk_bounds(content, bounds)
            ).to_pylist()
            ids = np.frombuffer(b"".join(self.encode_whole(chunks)), TOKEN_TYPE)
            token_bounds = np.cumulative_sum(self._widths[ids], include_initial=True)
            splits = np.searchsorted(token_bounds, bounds)
            if token_bounds[-1] == bounds[-1] and np.array_equal(
                token_bounds[splits], bounds
            ):
                return binary_array_from_buffers(ids, splits)
        pretoken_list = pretokens.to_numpy(zero_copy_only=False).tolist()
        return pa.array(self.encode_whole(pretoken_list), pa.binary())


def _chunk_bounds(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of short chunks that would each split back into the same pre-tokens."""
    candidates = np.flatnonzero(np.diff(bounds) > 1)
    candidates = candidates[candidates % _PRETOKENS_PER_CHUNK > 0]
    can_merge = (
        _IS_SPACE[content[bounds[candidates]]]
        & _STARTS_WORD[content[bounds[candidates] + 1]]
    )
    return np.delete(bounds, candidates[can_merge])


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id, or None if tokenization may not be lossless."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        not (isinstance(model, BPE) and isinstance(pre_tokenizer, ByteLevel))
        or tokenizer.normalizer is not None
        or pre_tokenizer.add_prefix_space
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
        or any(token.lstrip or token.rstrip for token in added_tokens.values())
        or None in map(model.token_to_id, ByteLevel.alphabet())
    ):
        return None
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab(False).items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachingEncoder:
    """Return this worker process's encoder, whose cache is reused across tasks until it is idle."""
    # Spark already runs one task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = CachingEncoder(definition)
    Thread(target=_evict_when_idle, args=[weakref.ref(encoder)], daemon=True).start()
    return encoder


def _evict_when_idle(encoder: weakref.ref[CachingEncoder]) -> None:
    """Evict the encoder once idle. Workers outlive a stage, and the next stage needs the memory."""
    while time.monotonic() < getattr(encoder(), "last_used", 0) + _IDLE_TIMEOUT_SECONDS:
        time.sleep(1)
    worker_encoder.cache_clear()
    release_memory()


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON definition so that executors do not need a local copy.

    Byte-level and word-level BPE are supported. Raises ``ValueError`` if a word's token ids depend
    on the surrounding words or are non-deterministic.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    encoder = CachingEncoder(definition)
    probe_ids = encoder.encode_texts(pa.array([_PROBE_TEXT])).to_pylist()
    if json.loads(definition)["model"].get(
        "dropout"
    ) or probe_ids != encoder.encode_whole([_PROBE_TEXT]):
        raise ValueError(f"The tokenizer in {path} does not encode words independently")
    return spark.sparkContext.broadcast(definition)
