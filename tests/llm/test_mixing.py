"""Test source mixing against hand-computed targets and sampling rates from iterative scaling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import get_physical_plan, split_words
from tests.support import SHUFFLE_ONLY, sort_rows, collect_rows, session_settings
from wardline.llm import queries
from wardline.llm.balancing import compute_balanced_rates
from wardline.llm.mixing import SourceMixture, cyclic_weights
from wardline.runtime import create_local_df
from wardline.sources.tables import read_table


def compute_rates(spark, tokens, targets, softness):
    """Compute sampling rates for the token count matrix ``tokens[source, has_trait]``."""
    strata = [
        (
            str(source),
            trait,
            int(tokens[source, trait]),
            int(tokens[source].sum()),
            targets[source],
        )
        for source, trait in np.ndindex(tokens.shape)
    ]
    schema = "source string, traits int, tokens long, source_size long, target double"
    rates = compute_balanced_rates(
        create_local_df(spark, strata, schema), 1, 3, softness
    )
    return np.array([row[-1] for row in collect_rows(rates)]).reshape(tokens.shape)


def assert_near_targets(decisions):
    assert (decisions.taken == decisions.copies * decisions["size"]).all()
    assert decisions.copies.between(0, 3).all()
    for _, group in decisions.groupby("source", dropna=False):
        assert (group.source_size == group["size"].sum()).all()
        assert (
            abs(group.taken.sum() - group.target.iloc[0])
            <= group["size"].max() / 2 + 1e-6
        )


def test_rates_match_iterative_scaling(spark):
    tokens = np.array([[900, 100], [300, 700], [500, 500]])
    targets = [1900.0, 400.0, 700.0]
    scaled = tokens.astype(float)
    for _ in range(500):
        scaled *= tokens.sum(axis=0) / scaled.sum(axis=0)
        scaled *= (targets / scaled.sum(axis=1))[:, None]
        scaled = np.minimum(scaled, 3 * tokens)
    rates = compute_rates(spark, tokens, targets, softness=1e-8)
    assert rates.max() == 3
    assert rates == pytest.approx(scaled / tokens, rel=1e-4)


def test_source_targets_take_precedence_over_conflicting_trait_proportions(spark):
    tokens = np.array([[1000, 10], [0, 1000], [50, 50], [9, 9]])
    targets = [1500.0, 300.0, 300.0, 0]
    rates = compute_rates(spark, tokens, targets, softness=0.01)
    assert (rates * tokens).sum(axis=1) == pytest.approx(targets, rel=1e-5)
    assert rates[0, 1] == 3


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "", "\U0001f600", "\uffee", "b"]
    weights = dict(
        cyclic_weights(create_local_df(spark, zip(sources), "source string")).collect()
    )
    assert weights == {"": 1, "B": 2, "b": 3, "\uffee": 1, "\U0001f600": 2, None: 3}


def test_redistributes_excess_and_rounds_duplicate_rows_separately(spark):
    counts = {"big": 85, "small": 2, "medium": 10, "unweighted": 3, "empty": 1}
    rows = [
        (7, name, 10 * (name != "empty"))
        for name, n in counts.items()
        for _ in range(n)
    ]
    docs = create_local_df(spark, rows, "doc_id long, source string, words int")
    mix = SourceMixture(
        docs, {"big": 2, "small": 3, "medium": 1, "empty": 1}, size=F.col("words")
    )
    source_totals = mix.decisions().groupBy("source", F.round("target", 6)).sum("taken")
    assert collect_rows(source_totals) == [
        ("big", 640, 640),
        ("empty", 0, 0),
        ("medium", 300, 300),
        ("small", 60, 60),
        ("unweighted", 0, 0),
    ]


def test_source_mix_query_meets_targets_regardless_of_partitioning(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    result = queries.source_mix(spark, sample_dir)
    decisions = result.join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert_near_targets(decisions)
    targets = decisions.groupby("source").target.first().sort_index()
    assert targets.sum() == pytest.approx(decisions["size"].sum())
    assert list(targets[:6] / targets.iloc[0]) == pytest.approx([1, 2, 3, 1, 2, 3])

    rerun = SourceMixture(docs.repartition(3), cyclic_weights(docs)).decisions()
    assert collect_rows(rerun.select("doc_id", "taken")) == collect_rows(
        result.select("doc_id", "taken")
    )
    assert "Python" not in get_physical_plan(
        rerun
    ) and "Arrow" not in get_physical_plan(rerun)


def test_edge_case_rows_are_replicated_per_sampling_decisions(
    spark, odd_docs, odd_rows
):
    with session_settings(spark, SHUFFLE_ONLY):
        mix = SourceMixture(
            odd_docs, cyclic_weights(odd_docs), traits=[F.col("lang") == "en"]
        )
        decisions = mix.decisions().toPandas()
        mixed = mix.documents().collect()
    assert_near_targets(decisions)
    assert sorted(decisions["size"]) == sorted(
        len(split_words(row[1])) for row in odd_rows
    )
    assert mix.documents().columns == odd_docs.columns and mixed[0]["size"] == "mine"
    expected = Counter(decisions.text.repeat(decisions.copies))
    assert sort_rows(Counter(row.text for row in mixed).items()) == sort_rows(
        expected.items()
    )


def test_empty_input_produces_empty_mixture(no_docs):
    assert SourceMixture(no_docs, cyclic_weights(no_docs)).documents().collect() == []
