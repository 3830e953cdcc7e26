"""Tests for readmission labels and the feature table, using hand-computed expected values."""

from datetime import datetime, timedelta

import pytest

from tests.support import collect_rows
from wardline.jobs.features import build_features, build_masked_features
from wardline.operators.features import compute_patient_features
from wardline.operators.stays import (
    ReadmissionRule,
    compute_readmission_labels,
    build_stay_episodes,
)
from wardline.plans.common import AGE_ON
from wardline.runtime import create_local_df
from wardline.schemas import CATEGORICAL_INPUTS, MONEY_INPUTS

SECOND = 1 / 86400

# Maps each patient to their stays, as (start day, stop day) pairs, and their expected label.
HISTORIES = {
    "gap of exactly 2": ([(0, 2), (4, 6)], 1),
    "gap just under 2": ([(0, 2), (4 - SECOND, 8)], 0),
    "gap of exactly 30": ([(0, 2), (32, 34)], 1),
    "gap just over 30": ([(0, 2), (32 + SECOND, 36)], 0),
    "return too short": ([(0, 2), (9, 11 - SECOND)], 0),
    "short visit between": ([(0, 2), (2.5, 3), (9, 11)], 1),
    "only the next stay counts": ([(0, 2), (3, 5), (6, 8)], 0),
    "same start, longer one last": ([(0, 9), (0, 2), (10, 12)], 0),
    "stay within a stay": ([(0, 20), (4, 7), (12, 14)], 1),
    "copies": ([(0, 2), (0, 2), (9, 11), (9, 11)], 1),
    "before 1970": ([(-18265, -18263), (-18261, -18259)], 1),
    "single stay": ([(0, 4)], 0),
}


def make_encounters(spark, stays_by_patient, kind="inpatient"):
    def to_iso(day):
        return (
            None if day is None else (datetime(2020, 1, 1) + timedelta(day)).isoformat()
        )

    rows = [
        (p, kind, to_iso(start), to_iso(stop))
        for p, stays in stays_by_patient.items()
        for start, stop in stays
    ]
    schema = (
        "patient string, encounterclass string, start_time string, stop_time string"
    )
    return create_local_df(spark, rows, schema)


@pytest.fixture
def two_patients(spark):
    columns = [f"{n} string" for n in CATEGORICAL_INPUTS] + [
        f"{n} double" for n in MONEY_INPUTS
    ]
    schema = ", ".join(["id string, birthdate string", *columns])
    records = [("a", "2000-01-01", *[None] * 8), ("b", None, *[None] * 8)]
    return {
        "patients": create_local_df(spark, records, schema),
        "encounters": make_encounters(spark, {"a": [(0, 2), (10, None), (None, 19)]}),
        "conditions": create_local_df(
            spark, [("a",), ("a",), (None,)], "patient string"
        ),
    }


def test_readmission_labels_at_rule_boundaries(spark):
    encounters_df = make_encounters(
        spark, {name: stays for name, (stays, _) in HISTORIES.items()}
    )
    labels = dict(compute_readmission_labels(encounters_df).collect())
    assert labels == {name: label for name, (_, label) in HISTORIES.items()}


def test_skips_encounter_class_filter_when_column_is_missing(spark):
    encounters_df = make_encounters(spark, {"a": [(0, 2), (9, 11)]}, kind="ambulatory")
    assert collect_rows(compute_readmission_labels(encounters_df)) == []
    assert collect_rows(
        compute_readmission_labels(encounters_df.drop("encounterclass"))
    ) == [("a", 1)]


def test_readmission_rule_is_configurable_and_validated(spark):
    encounters_df = make_encounters(spark, {"a": [(0, 0.5), (0.75, 1.25)]})
    assert collect_rows(
        compute_readmission_labels(encounters_df, ReadmissionRule(0.5, 0.25, 1))
    ) == [("a", 1)]
    for bounds in [(0, 0, 30), (-1, 2, 30), (2, 5, 4)]:
        with pytest.raises(ValueError):
            ReadmissionRule(*bounds)


def test_long_transfer_chain_merges_into_one_episode(spark):
    transfers = [(day, day + 0.25) for day in range(0, 2000, 2)]
    episodes_df = build_stay_episodes(
        make_encounters(spark, {"a": [*transfers, (2000.25, 2001)]})
    )
    actual = collect_rows(
        episodes_df.select("episode_no", "row_count", "gap_days", "is_readmitted")
    )
    assert actual == [(1, 1000, 2.0, True), (2, 1, None, False)]


def test_patient_features_with_and_without_history(two_patients):
    features_df = compute_patient_features(two_patients, AGE_ON).drop(
        *CATEGORICAL_INPUTS, *MONEY_INPUTS
    )
    assert collect_rows(features_df) == [
        ("a", 26.0, 2, 2.0, datetime(2020, 1, 1), datetime(2020, 1, 11), 10.0, 2, 0),
        ("b", None, 0, 0.0, None, None, 0.0, 0, 0),
    ]


def test_single_class_label_fails_job_before_writing(two_patients, key, tmp_path):
    with pytest.raises(ValueError, match="fewer than two classes"):
        build_features(two_patients, AGE_ON, str(tmp_path / "features"))
    assert not list(tmp_path.iterdir())
    with pytest.raises(ValueError, match="fewer than two classes"):
        build_masked_features(two_patients, key, AGE_ON)


def test_job_returns_summary_and_overwrites_only_its_own_output(
    spark, two_patients, tmp_path
):
    (tmp_path / "notes.txt").touch()
    tables = two_patients | {
        "encounters": make_encounters(spark, {"a": [(0, 2), (9, 11)]})
    }
    for _ in range(2):
        result = build_features(tables, AGE_ON, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
    summary = result.summary
    assert (summary.label_counts, summary.readmit_rate) == ({0: 1, 1: 1}, 0.5)
    assert (summary.row_count, summary.column_count) == (result.rows.count(), 17)
