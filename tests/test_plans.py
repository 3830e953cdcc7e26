"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import SHUFFLE_ONLY, session_settings
from wardline.operators import skew, timelines
from wardline.operators.ordered import CHUNK_COL, top_n_per_key
from wardline.operators.privacy_audits import find_candidate_substrings
from wardline.plans import deliveries, features, privacy, readmissions, scoring

# Maximum number of shuffles allowed per query with broadcast joins disabled.
SHUFFLE_BUDGETS = {
    deliveries.coerce_timestamps: 0,
    privacy.mask_patients: 0,
    scoring.score_cohort: 0,
    scoring.risk_drivers: 0,
    deliveries.dedup_keep_first: 1,
    features.encounter_stats: 1,
    privacy.attach_token: 2,
    readmissions.readmit_label: 2,
    readmissions.chained_stay_episodes: 2,
    scoring.top_risk_patients: 2,
    features.vitals_at_discharge: 6,
    features.discharge_time_features: 6,
}


@pytest.fixture
def hot_keys(monkeypatch):
    """Configure skew detection so keys in small tables qualify as hot keys."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    monkeypatch.setattr(skew, "ESTIMATE_FRACTION", 1.0)


@pytest.fixture
def plan_of(spark, tiny_dir, capsys, monkeypatch):
    """Return a function that captures the plans of a query and its intermediate checkpoints."""
    df_class = type(spark.range(0))

    def explain_and_checkpoint(df, checkpoint=df_class.checkpoint):
        df.explain("formatted")
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)

    def explain(query):
        with session_settings(spark, SHUFFLE_ONLY):
            query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", SHUFFLE_BUDGETS, ids=lambda query: query.__name__)
def test_shuffles_stay_within_budget_and_avoid_single_partition(plan_of, query):
    plan = plan_of(query)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_BUDGETS[query]
    )
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|BroadcastExchange", plan
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (features.condition_count, {"patient"}),
        (
            readmissions.readmit_label,
            {"patient", "encounterclass", "start_time", "stop_time"},
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, query, columns):
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan_of(query))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "query, tables",
    [
        (features.vitals_at_discharge, ["encounters", "observations"]),
        (features.discharge_time_features, ["conditions", "encounters"]),
    ],
)
def test_scans_each_table_once_with_hot_keys(plan_of, hot_keys, query, tables):
    plan = plan_of(query)
    assert "rangepartitioning" in plan
    assert sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan)) == tables


def test_stays_with_placeholder_date_are_distributed_across_chunks(
    spark, hot_keys, monkeypatch
):
    encounters_df = spark.range(4000).selectExpr(
        "'shared' AS patient",
        "'1900-01-01' AS start_time",
        "timestamp_seconds(id) AS stop_time",
    )
    conditions_df = encounters_df.limit(1).selectExpr(
        "patient", "'1950-01-01' AS start_date"
    )
    chunk_sizes = []
    original_with_running = timelines.with_running

    def spy_with_running(df, *args, **kwargs):
        chunk_sizes.extend(
            row["count"] for row in df.groupBy(CHUNK_COL).count().collect()
        )
        return original_with_running(df, *args, **kwargs)

    monkeypatch.setattr(timelines, "with_running", spy_with_running)
    with session_settings(spark, SHUFFLE_ONLY):
        stays_df = timelines.compute_discharge_features(encounters_df, conditions_df)
        assert stays_df.groupBy(
            "prior_encounters", "condition_count"
        ).count().first() == (0, 1, 4000)
    assert max(chunk_sizes) < sum(chunk_sizes) / 5


def test_prunes_most_unmatched_substrings_before_shuffle_for_shared_patient_id(
    spark, capsys
):
    # The phone numbers are synthetic test data.
    phone_expr = "binary(format_string('555-%04d', id))"
    identifiers_df = spark.range(500).selectExpr(
        "'shared' AS patient", f"{phone_expr} AS value"
    )
    filler_expr = "binary(sha2(string(id), 512) || ' ')"
    texts_df = spark.range(400, 600).selectExpr(
        "'shared' AS patient",
        f"{filler_expr} || {phone_expr} AS text",
        "'202501' AS drop_month",
    )
    with session_settings(spark, SHUFFLE_ONLY):
        candidates_df = find_candidate_substrings(texts_df, identifiers_df)
        candidates_df.explain()
        assert candidates_df.join(identifiers_df, ["patient", "value"]).count() == 100
        assert candidates_df.count() < 110
    assert capsys.readouterr().out.count("Range (400, 600") == 1


def test_filters_are_pushed_down_to_scans(plan_of):
    assert (
        plan_of(deliveries.snapshot_as_of).count("LessThanOrEqual(drop_month,202507)")
        == 4
    )
    assert "EqualTo(category,vital-signs)" in plan_of(features.vitals_at_discharge)


def test_top_risk_patients_applies_partial_limit_before_ranking(plan_of):
    assert "20, Partial" in plan_of(scoring.top_risk_patients)


def test_large_top_n_limits_each_input_partition_first(spark, capsys):
    df = spark.range(5000, numPartitions=4).withColumn("state", F.expr("id % 2"))
    ranked_df = top_n_per_key(df, ["state"], [F.desc("id")], 1001, "rank")
    ranked_df.explain()
    assert re.search(
        rf"hashpartitioning\(state#\w+, {CHUNK_COL}", capsys.readouterr().out
    )
    assert ranked_df.selectExpr("count(*)", "min(id)", "max(rank)").first() == (
        2002,
        2998,
        1001,
    )
