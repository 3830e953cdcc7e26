"""Tests that late-arriving batches for earlier months produce the same tables as a full refresh."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from wardline.jobs.features import MonthlyFeatures
from wardline.jobs.refresh import IncrementalSnapshot
from wardline.operators.features import compute_patient_features
from wardline.operators.masking import mask_tables
from wardline.operators.snapshots import filter_as_of
from wardline.plans.common import AGE_ON
from wardline.sources.tables import read_tables


@pytest.fixture
def deliveries(spark, tiny_dir):
    """Return first batches and all batches, where late January records supersede those from June on."""
    tables = filter_as_of(read_tables(spark, tiny_dir))
    first_batches = {name: df.filter("batch_no = 1") for name, df in tables.items()}
    overrides = {
        "drop_month": F.lit("202501"),
        "batch_no": F.lit(99),
        "state": F.lit("Late"),
    }
    late_patients_df = (
        first_batches["patients"]
        .filter("drop_month >= '202506'")
        .withColumns(overrides)
    )
    return first_batches, tables | {
        "patients": tables["patients"].unionByName(late_patients_df)
    }


def test_incremental_snapshot_includes_late_batches(spark, deliveries, key, tmp_path):
    first_batches, all_batches = deliveries
    snapshot = IncrementalSnapshot(spark, str(tmp_path), key)
    snapshot.advance(first_batches, "202512")
    late_batches = {name: df.filter("batch_no > 1") for name, df in all_batches.items()}
    for tables in (late_batches, all_batches):
        snapshot.advance(tables, "202512")

    assert snapshot.cutoffs() == ["202512", "202512"]
    assert not snapshot.read()["patients"].filter("state = 'Late'").isEmpty()
    for name, df in mask_tables(all_batches, key).items():
        assert_same_rows(snapshot.read()[name].drop("linked_in"), df)


def test_monthly_features_include_late_batches(spark, deliveries, tmp_path):
    first_batches, all_batches = deliveries
    monthly_features = MonthlyFeatures(spark, str(tmp_path), AGE_ON)
    for tables in (first_batches, all_batches, all_batches):
        monthly_features.advance(tables, "202512")

    assert_same_rows(
        monthly_features.read().drop("change_kind"),
        compute_patient_features(all_batches, AGE_ON),
    )
    updated_df = monthly_features.read().filter("state = 'Late'")
    assert collect_rows(updated_df.select("change_kind").distinct()) == [("updated",)]
