"""Tests for model persistence, request validation and batch scoring. All requests are synthetic."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from tests.support import assert_same_rows, collect_rows
from wardline.jobs.scoring import (
    score_requests,
    score_snapshot,
    validate_and_write_requests,
)
from wardline.operators.encoding import Encoding
from wardline.operators.model import ModelMetadata, RiskModel
from wardline.operators.requests import (
    NUMBER_FIELDS,
    TEXT_FIELDS,
    INTEGER_FIELDS,
    validate,
)
from wardline.plans import preparation
from wardline.plans.common import AGE_ON, load_serving_model
from wardline.runtime import create_local_df
from wardline.schemas import FEATURE_SOURCES
from wardline.sources.model_store import load_model, model_in_service, save_model
from wardline.sources.tables import read_table, read_tables

VALID_BODY = dict.fromkeys(NUMBER_FIELDS + INTEGER_FIELDS, 3) | dict.fromkeys(
    TEXT_FIELDS, "x"
)

# Maps field overrides for a valid request body to the fields expected to fail validation.
VALIDATION_CASES = {
    '"encounter_count": 5.0, "condition_count": "5.0", "INCOME": "-1e3"': [],
    '"encounter_count": 1e30, "condition_count": 123456789012345678901234567890': [],
    '"GENDER": "", "patient_token": null, "income": "ignored", "extra": {"RACE": 1}': [],
    '"encounter_count": 5.5, "condition_count": "5.5"': [
        "condition_count",
        "encounter_count",
    ],
    '"age_years": "old", "MARITAL": null, "STATE": 7': [
        "MARITAL",
        "STATE",
        "age_years",
    ],
    '"INCOME": 1e999, "age_years": "1e999"': ["INCOME", "age_years"],
    '"INCOME": "NaN", "age_years": true': ["INCOME", "age_years"],
    '"INCOME": "1d", "age_years": " 1"': ["INCOME", "age_years"],
    '"RACE": ["x"], "GENDER": true, "patient_token": 5': [
        "GENDER",
        "RACE",
        "patient_token",
    ],
    '"INCOME": NaN': ["body"],
    '"INCOME": 1} {"more": 2': ["body"],
}


def make_requests(spark, bodies):
    rows = [
        (request_id, datetime(2026, 1, 1, tzinfo=UTC), body)
        for request_id, body in enumerate(bodies)
    ]
    return create_local_df(
        spark, rows, "request_id bigint, received_at timestamp, body string"
    )


@pytest.fixture
def model(spark, tiny_dir):
    return load_serving_model(spark, tiny_dir)


def test_validate_reports_invalid_fields(spark):
    bodies = [
        f"{json.dumps(VALID_BODY)[:-1]}, {overrides}}}"
        for overrides in VALIDATION_CASES
    ]
    results = validate(make_requests(spark, bodies)).orderBy("request_id").collect()
    assert (
        dict(zip(VALIDATION_CASES, (row.bad_fields for row in results)))
        == VALIDATION_CASES
    )


def test_casts_valid_requests_and_quarantines_invalid_requests(spark, tmp_path):
    requests_df = make_requests(
        spark, [json.dumps(VALID_BODY | {"INCOME": "2.5"}), "[]"]
    )
    valid_df, rejected_df = validate_and_write_requests(
        requests_df.union(requests_df), str(tmp_path)
    )
    assert collect_rows(valid_df.select("request_id", "income", "gender")) == [
        (0, 2.5, "x")
    ]
    assert collect_rows(rejected_df.drop("received_at")) == [(1, "[]", ["body"])]


def test_threshold_is_inclusive_and_rerun_overwrites_output(spark, tmp_path):
    requests_df = make_requests(spark, [json.dumps(VALID_BODY), None])
    constant_model = RiskModel(Encoding(), 0.0, ())
    for threshold, prediction in ((0.5, 1), (0.51, 0)):
        assert collect_rows(
            score_requests(requests_df, constant_model, str(tmp_path), threshold)
        ) == [
            (0, "scored", prediction, 0.5, threshold, None),
            (1, "rejected", None, None, None, None),
        ]
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == 1


def test_scoring_error_lists_missing_features(spark, tiny_dir, model, tmp_path):
    with pytest.raises(ValueError, match="race, income"):
        model.score(
            read_table(spark, tiny_dir, "training_cohort").drop("income", "race")
        )
    incompatible_model = replace(
        model, metadata=ModelMetadata(feature_cols=("income", "shoe_size"))
    )
    with pytest.raises(ValueError, match="needs: shoe_size"):
        score_requests(make_requests(spark, ["{}"]), incompatible_model, str(tmp_path))


def test_model_is_required_and_metadata_is_optional(spark, tiny_dir, model, tmp_path):
    with pytest.raises(FileNotFoundError, match="no model"):
        load_model(spark, str(tmp_path))
    with pytest.raises(LookupError):
        model_in_service(read_table(spark, tiny_dir, "registered_models").limit(0))

    save_model(spark, model, f"{tmp_path}/full")
    assert load_model(spark, f"{tmp_path}/full") == model
    (tmp_path / "model.json").write_text((tmp_path / "full/model.json").read_text())
    assert load_model(spark, str(tmp_path)) == replace(model, metadata=ModelMetadata())


def test_saved_encoding_reproduces_scaling(spark, tiny_dir, tmp_path):
    scaled_df = preparation.standardize(spark, tiny_dir, str(tmp_path)).filter(
        "row_no % 2 = 0"
    )
    encoding = Encoding.from_dict(json.loads((tmp_path / "encoding.json").read_text()))
    subset_df = read_table(spark, tiny_dir, "training_cohort").filter("row_no % 2 = 0")
    columns = [entry.scaled().alias(entry.feature) for entry in encoding.numeric]
    assert_same_rows(subset_df.select("row_no", *columns), scaled_df)


def test_score_snapshot_overwrites_only_its_as_of_partition(
    spark, tiny_dir, model, key, tmp_path
):
    tables = read_tables(spark, tiny_dir, FEATURE_SOURCES)
    counts = [
        score_snapshot(tables, model, key, AGE_ON, str(tmp_path), as_of).count()
        for as_of in ("202503", None, None)
    ]
    stored_counts = collect_rows(
        spark.read.parquet(str(tmp_path)).groupBy("as_of").count()
    )
    assert stored_counts == [(202503, counts[0]), (202512, counts[2])]
