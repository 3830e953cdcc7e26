"""A hidden Markov language model, trained with Baum-Welch on the whole corpus.

Texts are tokenised into ASCII-lowercased words followed by an end-of-text marker. States emit
symbols, and each frequent token has a dedicated symbol. Any other token is emitted in two steps:
first the symbol for its suffix bucket, then the token by its relative frequency in that bucket.
This keeps the matrices at a fixed size, while the full vocabulary grows with the corpus and stays
in a DataFrame.

The most frequent tokens are looked up map-side in a broadcast lexicon, which removes all hot keys
from the join that looks up the remaining tokens.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import to_column
from wardline.llm.frames import stored
from wardline.llm.hidden_markov import HiddenMarkovModel, Sequences
from wardline.llm.training import sum_over_partitions
from wardline.llm.workers import (
    Batches,
    binary_array_from_buffers,
    map_batches,
    apply_batch_udf,
    get_raw_buffers,
    iter_slices,
    text_bytes,
)
from wardline.operators.skew import LookupTable
from wardline.runtime import materialize

# Additive smoothing constant that gives unseen tokens a non-zero probability.
PSEUDO_COUNT = 0.1

_SUFFIX_BYTES = 3
_SUFFIX_BUCKETS = 1021
_SYMBOL_TYPE = np.dtype("<u2")
_TRELLIS_TOKENS = 1 << 19
# Scoring is vectorised across texts and takes as many steps as the longest, so use large batches.
_SCORING_BATCH_BYTES = 32 << 20
_MAX_LEXICON_TOKEN_LENGTH = 64
_MAP_SIDE_TERMS_SCHEMA = (
    "n_tokens long, base double, score double, unlisted array<binary>"
)


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat token array and per-text offsets. The end-of-text marker is an empty token."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    terminated = pc.if_else(
        pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.values.view(pa.binary()), tokens.offsets.to_numpy().astype(np.int64)


def suffix_symbols(tokens: pa.Array) -> np.ndarray:
    """Hash the trailing bytes of each token to a suffix bucket symbol."""
    data, offsets = get_raw_buffers(tokens)
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(tokens), np.int64)
    for i in range(1, _SUFFIX_BYTES + 1):
        has_byte = lengths >= i
        suffixes[has_byte] = 256 * suffixes[has_byte] + data[offsets[1:][has_byte] - i]
    return suffixes % _SUFFIX_BUCKETS


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``tokens`` and their ``counts``. The first ``own`` have dedicated symbols.

    ``masses`` holds each symbol's smoothed count: suffix buckets first, then dedicated symbols.
    """

    tokens: pa.Array
    counts: np.ndarray
    own: int
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Tokens not in the lexicon have a count of 0."""
        encoded = tokens.dictionary_encode()
        positions = (
            pc.index_in(self.tokens, encoded.dictionary).fill_null(-1).to_numpy()
        )
        ranks = np.flatnonzero(positions >= 0)
        symbols = suffix_symbols(encoded.dictionary).astype(_SYMBOL_TYPE)
        dedicated_ranks = ranks[ranks < self.own]
        symbols[positions[dedicated_ranks]] = _SUFFIX_BUCKETS + dedicated_ranks
        counts = np.zeros(len(symbols), np.int64)
        counts[positions[ranks]] = self.counts[ranks]
        indices = encoded.indices.to_numpy()
        return symbols[indices], counts[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``vocabulary`` holds every training ``token`` and its ``count``."""

    chain: HiddenMarkovModel
    lexicon: Lexicon
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score documents, returning one row per input row even for null or duplicate ids.

        The output has the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (the text's log10 probability under a smoothed unigram model) and ``score`` (its log10
        probability under the HMM). A null or empty text consists of just the end-of-text marker.
        """
        spark = docs.sparkSession
        model = spark.sparkContext.broadcast((self.chain, self.lexicon))
        score_batch = partial(_map_side_terms, model=model)
        terms = apply_batch_udf(
            spark, text_col, score_batch, _MAP_SIDE_TERMS_SCHEMA, _SCORING_BATCH_BYTES
        )
        scored = docs.select(to_column(id_col).alias("id"), terms.alias("terms"))
        scored = scored.select(
            "id", "terms.*", F.monotonically_increasing_id().alias("row")
        )
        scored = stored(scored, "language-scores")

        # Tokens missing from the lexicon were scored as unseen. Those found in the full vocabulary
        # add the same correction to both scores.
        misses = scored.select("row", F.explode("unlisted").alias("token"))
        matched = LookupTable(self.vocabulary.select("token", "count"), ["token"]).join(
            misses, "inner"
        )
        corrections = matched.groupBy("row").agg(
            F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1)).alias("gain"),
            F.count("*").alias("seen"),
        )
        with_hit_counts = scored.withColumn(
            "listed", F.col("n_tokens") - F.size("unlisted")
        )
        log_total = math.log10(
            self.train_tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)
        )
        return with_hit_counts.join(corrections, "row", "left").select(
            F.col("id").alias(id_col),
            "n_tokens",
            (F.col("listed") + F.zeroifnull("seen")).alias("n_known"),
            (
                F.col("base") + F.zeroifnull("gain") - F.col("n_tokens") * log_total
            ).alias("base_score"),
            (F.col("score") + F.zeroifnull("gain")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    states: int = 16,
    iterations: int = 6,
    own_symbols: int = 1 << 13,
    min_count: int = 16,
    listed_tokens: int = 1 << 19,
    window: int = 512,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token in ``docs`` for ``iterations`` passes. Empty input is allowed.

    Up to ``own_symbols`` tokens that occur at least ``min_count`` times get a dedicated symbol.
    ``listed_tokens`` sets how many token counts are broadcast and only affects performance. To
    bound memory, training splits each text into consecutive sequences of ``window`` tokens;
    scoring always processes the whole text.
    """
    if _SUFFIX_BUCKETS + own_symbols > np.iinfo(_SYMBOL_TYPE).max:
        raise ValueError("own_symbols must leave all symbols within 16 bits")
    spark = docs.sparkSession
    texts = docs.select(text_bytes(text_col).alias("text"))
    counts = map_batches(texts, _count_tokens, "token binary, ending long, count long")
    counts = counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    vocabulary = stored(counts, "vocabulary")
    bucket_totals = np.zeros((2, _SUFFIX_BUCKETS), np.int64)
    for bucket, *sizes in (
        vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        bucket_totals[:, bucket] = sizes
    top_tokens = _most_frequent_tokens(vocabulary, max(listed_tokens, own_symbols))
    lexicon = _build_lexicon(top_tokens, *bucket_totals, own_symbols, min_count)

    encode = partial(_symbol_sequences, lexicon=spark.sparkContext.broadcast(lexicon))
    sequences = materialize(map_batches(texts, encode, "symbols binary"))
    background = lexicon.masses / lexicon.masses.sum()
    chain = HiddenMarkovModel.initial(background, states, seed)
    for _ in range(iterations):
        broadcast_chain = spark.sparkContext.broadcast(chain.in_single_precision())
        e_step = partial(_expected_counts, chain=broadcast_chain, window=window)
        expected_counts = sum_over_partitions(sequences, e_step, chain.counts_shape)
        chain = HiddenMarkovModel.from_counts(expected_counts, background)
        broadcast_chain.destroy()
    return LanguageModel(
        chain, lexicon, vocabulary, *bucket_totals.sum(axis=1).tolist()
    )


def _most_frequent_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` short tokens by descending count. Ties are all kept or all dropped.

    The cutoff is computed over distinct counts, of which n tokens have fewer than sqrt(2n).
    """
    eligible = vocabulary.filter(F.length("token") <= _MAX_LEXICON_TOKEN_LENGTH)
    running_total = (
        F.sum(F.count("*")).over(Window.orderBy(F.desc("count"))).alias("at_least")
    )
    over_limit = (
        eligible.groupBy("count").agg(running_total).filter(F.col("at_least") > limit)
    )
    top_tokens = eligible.filter(
        F.col("count") > over_limit.agg(F.zeroifnull(F.max("count"))).first()[0]
    )
    return top_tokens.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )


def _build_lexicon(
    top_tokens: pa.Table,
    n_tokens: np.ndarray,
    n_distinct: np.ndarray,
    own_symbols: int,
    min_count: int,
) -> Lexicon:
    """Build the lexicon, reserving probability mass for one unseen token per suffix bucket.

    ``n_tokens`` and ``n_distinct`` are indexed by suffix bucket.
    """
    counts = top_tokens["count"].to_numpy()
    n_dedicated = min(own_symbols, int((counts >= min_count).sum()))
    buckets = top_tokens["ending"].to_numpy()[:n_dedicated]
    n_tokens = n_tokens - np.bincount(buckets, counts[:n_dedicated], _SUFFIX_BUCKETS)
    n_distinct = n_distinct - np.bincount(buckets, minlength=_SUFFIX_BUCKETS)
    masses = np.concatenate(
        [
            n_tokens + PSEUDO_COUNT * (n_distinct + 1),
            counts[:n_dedicated] + PSEUDO_COUNT,
        ]
    )
    return Lexicon(
        top_tokens["token"].combine_chunks().cast(pa.binary()),
        counts,
        n_dedicated,
        masses,
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            tokens, counts = pc.value_counts(tokenize(texts)[0]).flatten()
            yield pa.record_batch(
                {"token": tokens, "ending": suffix_symbols(tokens), "count": counts}
            )


def _symbol_sequences(batches: Batches, lexicon: Broadcast) -> Batches:
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            tokens, offsets = tokenize(texts)
            symbols, _ = lexicon.value.look_up(tokens)
            yield pa.record_batch(
                {"symbols": binary_array_from_buffers(symbols, offsets)}
            )


def _expected_counts(batches: Batches, chain: Broadcast, window: int) -> np.ndarray:
    counts = np.zeros(chain.value.counts_shape)
    for batch in batches:
        data, offsets = get_raw_buffers(batch["symbols"])
        symbols, offsets = data.view(_SYMBOL_TYPE), offsets // _SYMBOL_TYPE.itemsize
        starts = np.concatenate(
            [np.arange(*span, window) for span in pairwise(offsets)]
        )
        lengths = np.diff(starts, append=len(symbols))
        # Batch windows of similar length so that every trellis step runs on a full batch.
        by_length = np.argsort(lengths)
        batch_size = max(1, _TRELLIS_TOKENS // window)
        for indices in np.split(by_length, range(batch_size, len(starts), batch_size)):
            counts += chain.value.expected_counts(
                Sequences(symbols, starts[indices], lengths[indices])
            )
    return counts


def _map_side_terms(texts: pa.Array, model: Broadcast) -> pa.Array:
    chain, lexicon = model.value
    symbols, terms = zip(
        *(_token_terms(chunk, lexicon) for chunk in iter_slices(texts))
    )
    terms = pa.concat_batches(terms)
    lengths = terms["n_tokens"].to_numpy()
    sequences = Sequences(
        np.concatenate(symbols), np.cumsum(lengths) - lengths, lengths
    )
    score = chain.log10_likelihoods(sequences) + terms["within_symbols"].to_numpy()
    return terms.set_column(2, "score", pa.array(score)).to_struct_array()


def _token_terms(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the symbol of every token and the state-independent score terms summed per text."""
    tokens, offsets = tokenize(texts)
    symbols, counts = lexicon.look_up(tokens)
    base = np.add.reduceat(np.log10(counts + PSEUDO_COUNT), offsets[:-1])
    missing = np.flatnonzero(counts == 0)
    missing_offsets = pa.array(np.searchsorted(missing, offsets), pa.int32())
    terms = {
        "n_tokens": np.diff(offsets),
        "base": base,
        "within_symbols": base
        - np.add.reduceat(np.log10(lexicon.masses)[symbols], offsets[:-1]),
        "unlisted": pa.ListArray.from_arrays(missing_offsets, tokens.take(missing)),
    }
    return symbols, pa.record_batch(terms)
