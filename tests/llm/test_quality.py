"""Test the quality rules and quality classifier. The low-quality texts are synthetic."""

import time
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text
from tests.support import assert_matches_sql, sort_rows, collect_rows
from wardline.llm import quality_model, queries
from wardline.llm.model_files import load_quality_model, save_weights
from wardline.llm.quality_model import fit_quality_model
from wardline.llm.quality_rules import (
    DEFAULT_RULES,
    RuleCascade,
    SampleOutcome,
    Rule,
    calibrate_cascade,
    rank_rules,
)
from wardline.llm.queries_sql import STRUCTURE_COUNTS
from wardline.llm.text_profile import TextProfile
from wardline.llm.training import TrainingSchedule, scatter_add_rows
from wardline.runtime import create_local_df
from wardline.sources.tables import read_table

CLEAN_TEXT = generate_text(Random(7), 200)
REJECTED_TEXTS = {
    "too_few_words": " ".join(CLEAN_TEXT.split()[:49]),
    "repeated_words": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": "\nnext\n".join(CLEAN_TEXT.splitlines()) + "\nnext" * 4,
    "many_symbols": CLEAN_TEXT.replace(" ", " | "),
    "few_letters": " ".join(str(7919 * i) for i in range(200)),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "short_words": " ".join(Random(7).choices("abcdefghijklmnopqrstuvwxyz", k=200)),
    "long_words": " ".join(word * 5 for word in CLEAN_TEXT.split()),
}


@pytest.mark.parametrize("name", REJECTED_TEXTS)
def test_each_rule_rejects_matching_text(name):
    cascade = RuleCascade(DEFAULT_RULES)
    assert cascade.first_rejection(TextProfile(REJECTED_TEXTS[name].encode())) == name
    assert cascade.first_rejection(TextProfile(CLEAN_TEXT.encode())) is None


def test_rule_ranking_excludes_rows_rejected_by_earlier_rules():
    outcomes = [
        SampleOutcome([True, True, False], 50, [100, 50, 50]),
        SampleOutcome([False, False, True], 10, [20, 10, 10]),
        SampleOutcome([False, False, False], 40, [80, 40, 40]),
    ]
    assert rank_rules(outcomes, 3) == [1, 2, 0]


def test_cheap_selective_rule_runs_first_and_short_circuits(spark):
    def slow_predicate(profile):
        start_time = time.thread_time()
        while time.thread_time() < start_time + 0.005:
            pass
        return profile.n_words < 3

    docs = spark.range(60, numPartitions=2).selectExpr(
        "repeat('word ', id % 6) AS text"
    )
    cascade = calibrate_cascade(
        docs,
        [
            Rule("slow", slow_predicate),
            Rule("quick", lambda profile: profile.n_words < 2),
        ],
    )
    assert [rule.name for rule in cascade.rules] == ["quick", "slow"]
    outcome_counts = cascade.judge(docs).groupBy("rejected_by", "kept").count()
    assert collect_rows(outcome_counts) == [
        (None, True, 30),
        ("quick", False, 20),
        ("slow", False, 10),
    ]
    raising_rule = Rule("fails", lambda profile: 1 / 0)
    assert (
        RuleCascade([Rule("all", lambda profile: True), raising_rule])
        .filter(docs)
        .count()
        == 0
    )


def test_calibration_sampling_avoids_full_scan(spark):
    docs = spark.range(10**9).selectExpr(
        "if(id > 9999, raise_error('too far'), 'word') AS text"
    )
    assert len(calibrate_cascade(docs).rules) == len(DEFAULT_RULES)


def test_edge_case_structure_counts_match_sql(spark, odd_docs, tmp_path):
    unique_id_docs = odd_docs.drop("a.b").withColumn(
        "doc_id", F.monotonically_increasing_id()
    )
    unique_id_docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.rule_verdicts(spark, str(tmp_path))
    assert_matches_sql(result.drop("kept"), STRUCTURE_COUNTS, tmp_path)
    filtered = RuleCascade(DEFAULT_RULES[::-1]).filter(odd_docs)
    assert filtered.columns == odd_docs.columns
    assert 0 < filtered.count() == result.where("kept").count() < odd_docs.count()


def test_rule_results_agree_with_labels(spark, sample_dir):
    result = queries.rule_verdicts(spark, sample_dir)
    assert_matches_sql(result.drop("kept"), STRUCTURE_COUNTS, sample_dir)
    labelled = result.join(read_table(spark, sample_dir, "labels"), "doc_id").toPandas()
    assert not (labelled.kept & labelled.base_failed).any()
    assert (labelled.kept == labelled.quality)[~labelled.base_failed].mean() > 0.99


def test_logit_matches_pairwise_sum_and_gradient_matches_finite_difference(monkeypatch):
    rng = np.random.default_rng(8)
    weights = rng.normal(size=(9, 4))
    indices = np.array([0, 3, 4, 8])
    values = rng.random(4)
    pairs = combinations(zip(indices, values), 2)
    pair_sum = sum(weights[i, 1:] @ weights[j, 1:] * x * y for (i, x), (j, y) in pairs)
    logit = quality_model.logit
    assert logit(weights, indices, values) == pytest.approx(
        weights[indices, 0] @ values + pair_sum
    )

    monkeypatch.setattr(quality_model, "_PENALTY", 0)
    gradient = scatter_add_rows(
        *quality_model.log_loss_gradient(weights, [(indices, values, 1)]), 9
    )
    delta = 1e-6 * rng.normal(size=weights.shape)
    losses = [
        np.logaddexp(0, -logit(weights + sign * delta, indices, values))
        for sign in (1, -1)
    ]
    assert (losses[0] - losses[1]) / 2 == pytest.approx(
        (gradient * delta).sum(), rel=1e-5
    )


def test_model_learns_word_metadata_interaction_and_round_trips(spark, tmp_path):
    docs = spark.range(400).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'left', 'right') AS text",
        "id % 4 < 2 AS flag",
        "int(id % 4 IN (0, 3)) AS quality",
    )
    schedule = TrainingSchedule(
        rounds=2, steps=100, batch_rows=16, shard_rows=200, learning_rate=0.8
    )
    model = fit_quality_model(docs, docs, metadata=[F.col("flag")], schedule=schedule)
    save_weights(spark, model, str(tmp_path))
    loaded = load_quality_model(spark, str(tmp_path), metadata=[F.col("flag")])
    assert loaded.score(docs).where("abs(score - quality) > 0.3").count() == 0


def test_model_predicts_held_out_labels(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas()
    assert len(scores) == 1000 and (scores.predicted == (scores.score >= 0.3)).all()
    held_out = scores[scores.held_out].merge(
        read_table(spark, sample_dir, "labels").toPandas()
    )
    assert held_out.quality.mean() < 0.9
    assert (held_out.predicted == held_out.quality).mean() > 0.97


def test_training_on_edge_cases_is_independent_of_partitioning(
    spark, odd_docs, odd_rows
):
    label_rows = [(n, n % 2) for n in range(12)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (30, 7),
        (999, 1),
    ]
    labels = create_local_df(spark, label_rows, "doc_id long, quality int")
    params = {
        "metadata": [F.col("lang")],
        "schedule": TrainingSchedule(1, 5, 4, 5),
        "max_labels": 10,
    }
    model = fit_quality_model(odd_docs, labels, **params)
    retrained = fit_quality_model(
        odd_docs.repartition(2), labels.repartition(3), **params
    )
    assert np.allclose(model.weights, retrained.weights)
    scores = model.score(odd_docs).select("doc_id", "score").collect()
    assert sort_rows(row[:1] for row in scores) == sort_rows(
        row[:1] for row in odd_rows
    )
    assert all(0 < row.score < 1 for row in scores)


def test_rules_and_model_handle_empty_input(spark, no_docs):
    assert calibrate_cascade(no_docs).judge(no_docs).collect() == []
    labels = create_local_df(spark, [], "doc_id long, quality int")
    assert fit_quality_model(no_docs, labels).score(no_docs).collect() == []
