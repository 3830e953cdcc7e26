"""Test the hidden Markov model against path enumeration, and its scores against token counts."""

import math
from collections import Counter
from itertools import pairwise, product
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import split_lowercase_words
from tests.support import (
    SHUFFLE_ONLY,
    assert_rows_close,
    sort_rows,
    collect_rows,
    session_settings,
)
from wardline.llm import queries
from wardline.llm.hidden_markov import HiddenMarkovModel, Sequences
from wardline.llm.language_model import fit_language_model
from wardline.llm.model_files import load_language_model, save_language_model
from wardline.operators import skew
from wardline.runtime import create_local_df
from wardline.sources.tables import read_table


def reference_tokenize(text):
    return [*split_lowercase_words(text), ""]


def expected_base_columns(text, counts, total):
    freqs = [counts[token] for token in reference_tokenize(text)]
    log_probs = (
        math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1))) for count in freqs
    )
    return len(freqs), sum(map(bool, freqs)), math.fsum(log_probs)


def reference_score(model, text, counts):
    """Score the text with the forward algorithm in log space, one token at a time."""
    tokens = reference_tokenize(text)
    symbols, _ = model.lexicon.look_up(pa.array([token.encode() for token in tokens]))
    log_p = np.log(model.chain.start)
    for token, symbol in zip(tokens, symbols):
        token_prob = (counts[token] + 0.1) / model.lexicon.masses[symbol]
        log_p = log_p + np.log(model.chain.emission[symbol] * token_prob)
        log_p = log_p.max() + np.log(
            np.exp(log_p - log_p.max()) @ model.chain.transition
        )
    return float(np.logaddexp.reduce(log_p) / math.log(10))


def test_likelihoods_and_expected_counts_match_path_enumeration():
    rng = np.random.default_rng(0)
    start, *transition = rng.dirichlet(np.ones(3), 4)
    model = HiddenMarkovModel(
        start, np.array(transition), rng.dirichlet(np.ones(4), 3).T
    )
    sequences = [[2], [0, 1, 3, 3, 2], [1, 1, 0]]
    likelihoods = []
    counts = np.zeros(model.counts_shape)
    for symbols in sequences:
        path_probs = {}
        for path in product(range(3), repeat=len(symbols)):
            trans_prob = math.prod(
                model.transition[state_pair] for state_pair in pairwise(path)
            )
            path_probs[path] = (
                start[path[0]] * trans_prob * model.emission[symbols, path].prod()
            )
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (rows, path * 2), prob / likelihoods[-1])
    batch = Sequences(
        np.concatenate(sequences), np.array([0, 1, 6]), np.array([1, 5, 3])
    )
    assert model.log10_likelihoods(batch) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(batch) == pytest.approx(counts)


def test_each_em_iteration_increases_likelihood():
    rng = np.random.default_rng(1)
    symbols = (np.arange(4000) // 25 % 2) * 3 + rng.integers(3, size=4000)
    sequences = Sequences(symbols, np.arange(0, 4000, 100), np.full(40, 100))
    background = np.bincount(symbols) / len(symbols)
    models = [HiddenMarkovModel.initial(background, states=3, seed=0)]
    for _ in range(6):
        counts = models[-1].expected_counts(sequences)
        models.append(HiddenMarkovModel.from_counts(counts, background))
    assert (
        np.diff([model.log10_likelihoods(sequences).sum() for model in models]) > 0
    ).all()


def test_hmm_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents").collect()
    held_out = {doc.doc_id for doc in docs if crc32(b"%d" % doc.doc_id) % 10 == 0}
    counts = Counter(
        t
        for doc in docs
        if doc.doc_id not in held_out
        for t in reference_tokenize(doc.text)
    )
    total = counts.total()
    scores = queries.hmm_scores(spark, sample_dir)
    expected = [
        (d[0], d[0] in held_out, total, *expected_base_columns(d.text, counts, total))
        for d in docs
    ]
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
    )
    assert_rows_close(collect_rows(scores.select(*columns)), sort_rows(expected))
    gain = (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.3


def test_edge_case_scores_match_reference_with_salted_join_lookup(
    spark, odd_docs, odd_rows, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 500)
    train_rows = [row for row in odd_rows if row[0] is not None and row[0] % 2]
    counts = Counter(
        token for row in train_rows for token in reference_tokenize(row[1])
    )
    with session_settings(spark, SHUFFLE_ONLY):
        params = {"states": 3, "iterations": 1, "own_symbols": 5, "listed_tokens": 20}
        model = fit_language_model(odd_docs.filter("doc_id % 2 = 1"), **params)
        actual = collect_rows(model.score(odd_docs))
    total = counts.total()
    expected = (
        (
            row[0],
            *expected_base_columns(row[1], counts, total),
            reference_score(model, row[1], counts),
        )
        for row in odd_rows
    )
    assert_rows_close(actual, sort_rows(expected))

    # Including one unseen token per suffix, each symbol's token probabilities sum to 1.
    symbols, _ = model.lexicon.look_up(pa.array([token.encode() for token in counts]))
    masses = np.bincount(
        symbols, np.array([*counts.values()]) + 0.1, len(model.lexicon.masses)
    )
    masses[:-5] += 0.1
    assert masses == pytest.approx(model.lexicon.masses)
    assert model.chain.emission.sum(axis=0) == pytest.approx(1)


def test_model_learns_word_cooccurrence_and_round_trips(spark, tmp_path):
    rng = Random(4)
    topics = ["abcd", "efgh"]
    texts = [" ".join(rng.choices(topics[n % 2], k=40)) for n in range(100)]
    schema = "doc_id long, text string"
    model = fit_language_model(
        create_local_df(spark, enumerate(texts), schema).coalesce(2), states=2
    )
    test_docs = create_local_df(
        spark, enumerate(["a b c d e f g h", "a e b f c g d h"]), schema
    )
    save_language_model(model, str(tmp_path))
    grouped, mixed = sorted(
        load_language_model(spark, str(tmp_path)).score(test_docs).collect()
    )
    assert [grouped, mixed] == sorted(model.score(test_docs).collect())
    assert grouped.base_score == pytest.approx(mixed.base_score)
    assert grouped.score > mixed.score + 2


def test_model_trained_on_empty_input_can_score(odd_docs, no_docs):
    model = fit_language_model(no_docs, iterations=1)
    scores = model.score(odd_docs.filter("doc_id < 5")).collect()
    assert [(row.n_known, round(row.base_score, 9)) for row in scores] == [(0, 0)] * 5
    assert all(-math.inf < row.score < 0 for row in scores)
    assert model.score(no_docs).collect() == []
