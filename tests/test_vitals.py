"""Tests for the latest vital signs per stay. All patients and readings are synthetic."""

import re
from datetime import datetime

import pytest

from tests.support import SHUFFLE_ONLY, collect_rows, session_settings
from wardline.operators import skew, timelines
from wardline.runtime import create_local_df

JAN = {day: datetime(2020, 1, day) for day in range(1, 32)}
COPIES = {"shared": 20, "a": 2, "": 1, None: 1}


@pytest.fixture
def encounters(spark):
    intervals = [
        (f"2020-01-{start:02d}", f"2020-01-{stop:02d}")
        for start, stop in [(1, 5), (3, 9), (20, 25)]
    ]
    intervals += [(None, "2020-01-05"), ("2020-01-01", "")]
    rows = [
        (patient, *stay)
        for patient in [*COPIES, "unmeasured"]
        for stay in intervals * 2
    ]
    return create_local_df(
        spark, rows, "patient string, start_time string, stop_time string"
    )


@pytest.fixture
def observations(spark):
    readings = [
        ("pulse", "2020-01-05", "70"),
        ("pulse", "2020-01-05", "80"),
        ("pulse", "2020-01-05", "60"),
        ("pulse", "2020-01-06", None),
        ("pulse", "2020-01-07", "<50"),
        ("pulse", "2020-01-30", "90"),
        ("pulse", None, "99"),
        ("", "2020-01-01", "-1.5"),
        (None, "2020-01-04", "1"),
    ]
    rows = [
        (patient, "vital-signs", *reading)
        for patient, copies in (COPIES | {"never admitted": 1}).items()
        for reading in readings * copies
    ]
    schema = "patient string, category string, code string, obs_time string, obs_value string"
    return create_local_df(spark, rows, schema)


@pytest.fixture(autouse=True)
def plans_of_large_tables(spark, monkeypatch):
    monkeypatch.setattr(skew, "ESTIMATE_FRACTION", 1.0)
    with session_settings(spark, SHUFFLE_ONLY):
        yield


@pytest.mark.parametrize(
    "rows_per_lane", [1, 50, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_latest_vitals_handles_invalid_and_duplicate_rows_regardless_of_skew(
    encounters, observations, monkeypatch, rows_per_lane
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", rows_per_lane)
    vitals = [
        (JAN[1], JAN[5], "", JAN[1], -1.5),
        (JAN[1], JAN[5], "pulse", JAN[5], 80.0),
        (JAN[3], JAN[9], "pulse", JAN[5], 80.0),
    ]
    expected = [(patient, *row) for patient in ("", "a", "shared") for row in vitals]
    assert (
        collect_rows(timelines.get_latest_vitals(encounters, observations)) == expected
    )


def test_latest_vitals_is_empty_when_either_input_is_empty(encounters, observations):
    assert timelines.get_latest_vitals(encounters.limit(0), observations).isEmpty()
    assert timelines.get_latest_vitals(encounters, observations.limit(0)).isEmpty()


def test_range_chunking_applies_only_to_hot_keys(encounters, observations, monkeypatch):
    chunked_patients = []
    original_range_chunks = timelines.range_chunks

    def spy_range_chunks(df, order):
        chunked_patients.extend(collect_rows(df.select("patient").distinct()))
        return original_range_chunks(df, order)

    monkeypatch.setattr(timelines, "range_chunks", spy_range_chunks)
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 50)
    timelines.get_latest_vitals(encounters, observations)
    assert chunked_patients == [("shared",)]


def test_unskewed_vitals_are_partitioned_by_patient_only(
    encounters, observations, capsys
):
    timelines.get_latest_vitals(encounters, observations).explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
    )
    assert [re.findall(r"(\w+)#", keys) for keys in shuffles] == [["patient"]] * 3


def test_timeline_partition_count_scales_with_input(spark):
    cores = spark.sparkContext.defaultParallelism
    input_dfs = [
        spark.range(10**6, numPartitions=cores * factor) for factor in (1, 3, 100)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(100 * cores)}):
        small_count, medium_count, large_count = map(
            timelines._estimate_timeline_partitions, input_dfs
        )
    assert (
        cores < small_count
        and medium_count == 3 * small_count
        and large_count == 200 * cores
    )
