"""Tests for writing deliveries to the landing zone's monthly partitions."""

from pathlib import Path

import pytest

from tests.support import collect_rows
from wardline.jobs.landing import land_deliveries, land_month
from wardline.runtime import create_local_df
from wardline.schemas import CLINICAL_TABLES
from wardline.sources.landing_zone import LandingZone


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "raw [zone]")


def delivery(spark, rows, schema="id string, value string"):
    return dict.fromkeys(CLINICAL_TABLES, create_local_df(spark, rows, schema))


def read_landed_rows(spark, root, table, *columns):
    return collect_rows(
        LandingZone(spark, root).read(table).select(*(columns or ("id", "value")))
    )


def test_rejects_invalid_arguments_before_writing(spark, root):
    tables = delivery(spark, [("a", "1")])
    with pytest.raises(ValueError, match="six digits"):
        land_month(tables, "2025-01", root)
    with pytest.raises(ValueError, match="not both"):
        land_month(tables, "202501", root, overwrite=True, append=True)
    with pytest.raises(ValueError, match="lacks encounters, conditions, observations"):
        land_month({"patients": tables["patients"]}, "202501", root)
    assert not Path(root).exists()


def test_completed_month_requires_overwrite_or_append(spark, root):
    land_month(delivery(spark, [("a", "1")]), "202501", root)
    with pytest.raises(FileExistsError, match="202501"):
        land_month(delivery(spark, [("b", "2")]), "202501", root)
    assert read_landed_rows(spark, root, "patients") == [("a", "1")]


def test_overwrite_replaces_only_target_month_and_allows_empty_tables(spark, root):
    land_month(delivery(spark, [("a", "1")]), "202501", root)
    other_month_files = set(Path(root).rglob("*.csv"))
    for _ in range(2):
        land_month(delivery(spark, [("b", "2")]), "202502", root, append=True)

    replacement = delivery(spark, [("c", "3"), ("c", "4")])
    replacement["conditions"] = replacement["conditions"].limit(0)
    for _ in range(2):
        land_month(replacement, "202502", root, overwrite=True)
        assert read_landed_rows(spark, root, "patients") == [
            ("a", "1"),
            ("c", "3"),
            ("c", "4"),
        ]
        assert read_landed_rows(spark, root, "conditions") == [("a", "1")]
    assert other_month_files <= set(Path(root).rglob("*.csv"))


def test_append_keeps_existing_rows_and_aligns_columns_by_name(spark, root):
    existing_rows = [("a", "1"), ("b", "2"), ("a", "repeat"), (None, "5")]
    land_month(delivery(spark, existing_rows), "202501", root, append=True)
    assert len(read_landed_rows(spark, root, "patients")) == 4

    new_rows = [
        ("x", "9", "b"),
        ("y", "3", "c"),
        ("z", "4", "c"),
        ("z", "6", None),
        ("z", "7", ""),
    ]
    reordered = delivery(spark, new_rows, "extra string, value string, id string")
    land_month(reordered, "202501", root, append=True)
    assert read_landed_rows(spark, root, "patients", "id", "value", "extra") == [
        (None, "5", None),
        ("", "7", "z"),
        ("a", "1", None),
        ("b", "2", None),
        ("c", "3", "y"),
    ]
    assert len(read_landed_rows(spark, root, "observations")) == 9


def test_interrupted_merge_recovers_without_data_loss(spark, root, monkeypatch):
    land_month(delivery(spark, [("a", "1"), ("a", "2"), ("b", "3")]), "202501", root)
    second_delivery = delivery(spark, [("b", "4"), ("c", "5")])
    original_write = LandingZone.write

    def write_one_row_then_fail(zone, table, df):
        if table != "patients":
            return original_write(zone, table, df)
        original_write(zone, table, df.limit(1))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(LandingZone, "write", write_one_row_then_fail)
        land_month(second_delivery, "202501", root, append=True)
    with pytest.raises(RuntimeError, match="interrupted"):
        read_landed_rows(spark, root, "patients")

    land_month(second_delivery, "202501", root, append=True)
    for table in ("patients", "encounters"):
        assert read_landed_rows(spark, root, table) == [
            ("a", "1"),
            ("b", "3"),
            ("c", "5"),
        ]
    assert len(read_landed_rows(spark, root, "conditions")) == 5


def test_mixed_input_partitions_do_not_increase_file_count(spark, root):
    df = spark.range(640, numPartitions=16).selectExpr(
        "string(id) AS value", "string(202501 + id % 5) AS drop_month", "1 AS batch_no"
    )
    land_deliveries(dict.fromkeys(CLINICAL_TABLES, df), root, append=True)
    assert len(list(Path(root).rglob("*.csv"))) == 5 * len(CLINICAL_TABLES)
