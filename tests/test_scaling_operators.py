"""Verify that skew-aware operators match their standard Spark equivalents."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import SHUFFLE_ONLY, assert_same_rows, collect_rows, session_settings
from wardline.operators import quantiles, skew
from wardline.operators.dedup import deduplicate_patients, keep_first
from wardline.operators.ordered import CHUNK_COL, range_chunks, with_lead, with_running
from wardline.runtime import create_local_df
from wardline.session import get_broadcast_threshold


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END")
    return spark.range(0, 600_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def names(spark):
    rows = [(key, f"name of {key}") for key in ["hot", *map(str, range(500))]]
    return create_local_df(spark, rows, "key string, name string")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, names, how):
    with session_settings(spark, SHUFFLE_ONLY):
        joined_df = skew.LookupTable(names, ["key"]).join(skewed, how)
        expected_df = skewed.join(names, "key", how)
        assert_same_rows(
            *(df.groupBy(df.columns).count() for df in (joined_df, expected_df))
        )


def test_salted_join_spreads_hot_keys_across_partitions(spark, skewed, names):
    with session_settings(spark, SHUFFLE_ONLY | {"spark.sql.shuffle.partitions": "64"}):
        assert set(skew.find_hot_keys(skewed, ["key"])) == {("hot",), (None,)}
        joined_df = skew.LookupTable(names, ["key"]).join(skewed)
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert max(count for _, count in partition_counts_df.collect()) < 80_000


def test_lookup_respects_broadcast_threshold(spark, skewed, names, capsys):
    for threshold, expect_broadcast in (("1m", True), ("1k", False)):
        with session_settings(
            spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": threshold}
        ):
            assert (
                get_broadcast_threshold(spark)
                == {"1m": 1 << 20, "1k": 1 << 10}[threshold]
            )
            skew.LookupTable(names, ["key"]).join(skewed.limit(10)).explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast


def test_keep_first_preserves_whole_row_and_groups_null_keys(spark):
    rows = [("a", 2, "late"), ("a", 1, None), (None, 4, "y"), (None, 3, "x")]
    df = create_local_df(spark, rows, "id string, position int, `odd.name` string")
    deduplicated_df = keep_first(df, ["id"], ["position"], count_as="copies")
    assert collect_rows(deduplicated_df) == [(None, 3, "x", 2), ("a", 1, None, 2)]


def test_deduplicate_patients_is_deterministic_without_arrival_order(spark):
    rows = [("a", str(n)) for n in range(50)] + [(None, "x")]
    df, reversed_df = (
        create_local_df(spark, r, "id string, value string") for r in (rows, rows[::-1])
    )
    assert deduplicate_patients(df).count() == 1
    assert_same_rows(deduplicate_patients(df), deduplicate_patients(reversed_df))


@pytest.fixture
def series(spark):
    rng = random.Random(2)
    keys = ["a", "a", "b", None]
    rows = [(rng.choice(keys), i, rng.choice([None, -4, 1, i])) for i in range(400)]
    return create_local_df(spark, rows, "key string, at int, value int")


@pytest.mark.parametrize(
    "chunk", ["at div 7", "if(key = 'a', at div 7, null)", "int(null)", None]
)
def test_running_aggregates_match_unchunked_window(spark, series, chunk):
    window = Window.partitionBy("key").orderBy("at")
    expected_df = series.withColumns(
        {
            "total": F.zeroifnull(F.sum("value").over(window)),
            "most": F.max("value").over(window),
        }
    )
    with session_settings(spark, SHUFFLE_ONLY):
        chunked_df = (
            series.withColumn(CHUNK_COL, F.expr(chunk))
            if chunk
            else range_chunks(series, ["at"])
        )
        value = F.col("value")
        totals_df = with_running(
            chunked_df, ["key"], ["at"], {"total": value}, {"most": value}
        )
        assert_same_rows(totals_df, expected_df)
    unchunked_totals_df = with_running(
        series, ["key"], ["at"], {"total": value}, {"most": value}
    )
    assert_same_rows(unchunked_totals_df, expected_df)


def test_with_lead_matches_unchunked_window(series):
    window = Window.partitionBy("key").orderBy("at")
    expected_df = series.withColumn("next", F.lead("value").over(window))
    chunked_df = series.withColumn(CHUNK_COL, F.expr("at div 5"))
    assert_same_rows(
        with_lead(chunked_df, ["key"], ["at"], "value", "next"), expected_df
    )


@pytest.mark.parametrize("count", [1, 2, 5, 30_000, 30_001])
@pytest.mark.parametrize("candidates", [quantiles.MAX_MEDIAN_CANDIDATES, 1])
def test_medians_are_exact(spark, monkeypatch, count, candidates):
    monkeypatch.setattr(quantiles, "MAX_MEDIAN_CANDIDATES", candidates)
    rng = random.Random(count)
    columns = {
        "long_tail": [rng.lognormvariate(0, 5) for _ in range(count)],
        "ascending": [float(n) for n in range(count)],
        "two_halves": [float(n % 2) for n in range(count)],
        "tie_beside_middle": [0.0 if n % 2 else rng.random() for n in range(count)],
        "gaps": [1.0]
        + [rng.choice([None, math.nan, -rng.random()]) for _ in range(count - 1)],
        "empty": [None] * count,
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{n} double" for n in columns)
    )
    profiles = quantiles.profile_columns(df, list(columns))
    for name, values in columns.items():
        valid_values = [
            value for value in values if value is not None and not math.isnan(value)
        ]
        assert profiles[name].median == (
            statistics.median(valid_values) if valid_values else None
        ), name
