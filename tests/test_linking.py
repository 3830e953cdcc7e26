"""Tests for patient linking when the token table is too large to broadcast. All IDs are synthetic."""

import pytest

from tests.support import sort_rows, collect_rows, session_settings, expected_token
from wardline.operators import masking, skew
from wardline.operators.masking import PatientLinker
from wardline.runtime import create_local_df

KNOWN_IDS = ["", "é", *(f"p{i}" for i in range(60))]
UNKNOWN_IDS = ["stranger", "P1", "p1 "]


@pytest.fixture(autouse=True)
def no_token_table_fits(spark):
    conf_names = ("autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold")
    with session_settings(spark, {f"spark.sql.{name}": "1" for name in conf_names}):
        yield


@pytest.fixture
def linker(spark, key):
    ids = [(raw_id,) for raw_id in [*KNOWN_IDS, *KNOWN_IDS, None]]
    return PatientLinker(create_local_df(spark, ids, "id string"), key)


@pytest.fixture
def joined(monkeypatch):
    """Record the IDs of patients whose rows go through the shuffle join."""
    patient_ids = set()
    original_join = skew.salted_join

    def spy_salted_join(df, *args):
        patient_ids.update(row.patient for row in df.collect())
        return original_join(df, *args)

    monkeypatch.setattr(skew, "salted_join", spy_salted_join)
    return patient_ids


def assert_every_row_gets_its_token(spark, linker):
    patients = [*KNOWN_IDS, *UNKNOWN_IDS, None, *["stranger", "p1"] * 10]
    rows = [(note, patient) for patient in patients for note in ("x", "x", None)]
    masked_df = linker.mask(
        create_local_df(spark, rows, "`odd.name` string, patient string")
    )
    assert masked_df.columns == ["odd.name", "patient_token"]
    expected = [
        (note, expected_token(patient) if patient in KNOWN_IDS else None)
        for note, patient in rows
    ]
    assert collect_rows(masked_df) == sort_rows(expected)


def test_shuffles_only_unknown_patient_rows(spark, linker, joined):
    assert_every_row_gets_its_token(spark, linker)
    assert joined == set(UNKNOWN_IDS)


def test_bucket_collision_with_unknown_hot_key_preserves_tokens(
    spark, linker, joined, monkeypatch
):
    monkeypatch.setattr(masking, "ID_BUCKETS", 8)
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    monkeypatch.setattr(skew, "ESTIMATE_FRACTION", 1.0)
    assert_every_row_gets_its_token(spark, linker)
    assert set(UNKNOWN_IDS) < joined < {*KNOWN_IDS, *UNKNOWN_IDS}


def test_joins_all_rows_when_most_buckets_contain_unknown_ids(
    spark, linker, joined, monkeypatch
):
    monkeypatch.setattr(masking, "ID_BUCKETS", 1)
    assert_every_row_gets_its_token(spark, linker)
    assert joined == {*KNOWN_IDS, *UNKNOWN_IDS, None}


@pytest.mark.parametrize("ids, patients", [([], ["a"]), (["a"], []), (["a"], ["a"])])
def test_handles_empty_and_fully_matched_inputs(spark, key, ids, patients):
    linker = PatientLinker(create_local_df(spark, zip(ids), "id string"), key)
    masked_df = linker.mask(create_local_df(spark, zip(patients), "patient string"))
    assert collect_rows(masked_df) == [
        (expected_token(raw_id) if raw_id in ids else None,) for raw_id in patients
    ]


def test_ids_match_only_within_their_scope(spark, key):
    patients_df = create_local_df(spark, [(1, "a"), (None, "a")], "site int, id string")
    df = create_local_df(
        spark, [(1, "a"), (2, "a"), (None, "a")], "site int, patient string"
    )
    masked_df = PatientLinker(patients_df, key, ["site"]).mask(df)
    assert collect_rows(masked_df) == [
        (None, None),
        (1, expected_token("a")),
        (2, None),
    ]


def test_token_uses_patient_table_id_when_join_key_types_differ(spark, key):
    linker = PatientLinker(create_local_df(spark, [(7,)], "id int"), key)
    masked_df = linker.mask(create_local_df(spark, [("007",)], "patient string"))
    assert collect_rows(masked_df) == [(expected_token("7"),)]
