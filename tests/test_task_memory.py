"""Verify that joins and writes stream input rows without buffering whole partitions in memory."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import SHUFFLE_ONLY, assert_same_rows, session_settings
from wardline.jobs.deidentify import deidentify
from wardline.jobs.landing import land_deliveries
from wardline.jobs.refresh import IncrementalSnapshot
from wardline.operators import skew
from wardline.operators.masking import mask_tables
from wardline.schemas import CHILD_TABLES, CLINICAL_TABLES
from wardline.session import temporary_defaults

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def tables(spark):
    """Build tables with a hot patient (half the rows) and late-arriving, unmatched and null IDs."""
    batch_exprs = ["string(202501 + id % 3 DIV 2) AS drop_month", "1 AS batch_no"]
    patients_df = spark.range(30).selectExpr(
        "string(id) AS id", "id AS row_no", *batch_exprs
    )
    patient_expr = "nullif(string(if(id % 2 = 0, 0, id % 50)), '1') AS patient"
    child_df = spark.range(200).selectExpr(
        patient_expr, "'2025-01-05' AS start_time", *batch_exprs
    )
    return {"patients": patients_df} | dict.fromkeys(CHILD_TABLES, child_df)


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the output path, physical plan and concurrent file writer limit of each write."""
    recorded_writes = []

    def spy_save(writer, path, original_save=DataFrameWriter.save):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        recorded_writes.append((path, plan, int(spark.conf.get(MAX_WRITERS_CONF))))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    with session_settings(spark, SHUFFLE_ONLY):
        yield recorded_writes


@pytest.mark.parametrize("rows_per_lane, is_salted", [(10, True), (1000, False)])
def test_refresh_does_not_sort_input_rows(
    spark, tables, key, tmp_path, writes, monkeypatch, rows_per_lane, is_salted
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", rows_per_lane)
    monkeypatch.setattr(skew, "ESTIMATE_FRACTION", 1.0)
    snapshot = IncrementalSnapshot(spark, str(tmp_path), key)
    for month in ("202501", "202502"):
        snapshot.advance(tables, month)

    child_writes = [write for write in writes if write[0] == str(tmp_path)]
    assert len(child_writes) == 2 * len(CHILD_TABLES)
    for _, plan, max_writers in child_writes:
        assert "Sort" not in plan
        assert ("_lane" in plan) == is_salted
        assert max_writers >= 3
    assert spark.conf.get(MAX_WRITERS_CONF, None) is None
    stored_tables = snapshot.read()
    for name, expected_df in mask_tables(tables, key).items():
        assert_same_rows(stored_tables[name].drop("linked_in"), expected_df)


def test_masking_joins_tokens_with_shuffled_hash_join(tables, key, tmp_path, writes):
    deidentify(tables, str(tmp_path), key)
    plans = [plan for path, plan, _ in writes if path.endswith(CHILD_TABLES)]
    assert len(plans) == len(CHILD_TABLES)
    assert all(
        "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans
    )


def test_landing_allows_concurrent_writer_per_delivery(tables, tmp_path, writes):
    land_deliveries(tables, str(tmp_path), append=True)
    assert [max_writers >= 2 for _, _, max_writers in writes] == [True] * len(
        CLINICAL_TABLES
    )


def test_oversized_lookup_falls_back_to_sort_merge_join(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "MAX_HASHED_BYTES", 10)
    with session_settings(spark, SHUFFLE_ONLY):
        skew.LookupTable(spark.range(100), ["id"], unique=True).join(
            spark.range(1000)
        ).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_temporary_defaults_persist_until_last_overlapping_context_exits(spark):
    first_context = temporary_defaults(spark, {MAX_WRITERS_CONF: "5"})
    first_context.__enter__()
    with temporary_defaults(spark, {MAX_WRITERS_CONF: "5"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_WRITERS_CONF) == "5"
    assert spark.conf.get(MAX_WRITERS_CONF, None) is None
