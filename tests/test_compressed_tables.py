"""Tests for storing landed and masked tables as gzip-compressed CSV files."""

import gzip

import pytest

from tests.support import collect_rows
from wardline.jobs.landing import land_month
from wardline.plans import deliveries, privacy, training
from wardline.runtime import create_local_df
from wardline.schemas import CLINICAL_TABLES


@pytest.mark.parametrize(
    "query, folders",
    [
        (training.raw_drops_to_risk_scores, ["raw", "masked"]),
        (deliveries.land_month_append, ["."]),
        (deliveries.land_month_overwrite, ["."]),
        (privacy.deidentify_snapshot, ["."]),
    ],
)
def test_output_tables_compress_to_under_half_size(
    spark, tiny_dir, tmp_path, query, folders
):
    query(spark, tiny_dir, str(tmp_path))
    for folder in folders:
        files = list((tmp_path / folder).rglob("part-*"))
        assert {tuple(path.suffixes[-2:]) for path in files} == {(".csv", ".gz")}
        compressed = [path.read_bytes() for path in files]
        assert (
            sum(map(len, compressed))
            < sum(len(gzip.decompress(data)) for data in compressed) / 2
        )


def test_month_supports_mixed_compressed_and_uncompressed_deliveries(spark, tmp_path):
    def land_rows(rows, **options):
        tables = dict.fromkeys(
            CLINICAL_TABLES, create_local_df(spark, rows, "id string, value string")
        )
        return land_month(tables, "202501", str(tmp_path), **options)

    def read_patients(landing):
        return collect_rows(landing.zone.read("patients").select("id", "value"))

    land_rows([("a", "1"), ("a", "repeat")])
    merged = land_rows(
        [("a", "again"), ("b", 'two\n"lines" é')], append=True, compress=True
    )
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".csv", ".gz"}
    assert read_patients(merged) == [("a", "1"), ("b", 'two\n"lines" é')]
    counts_df = merged.zone.row_counts(["202501"]).filter("table_name = 'conditions'")
    assert collect_rows(counts_df.select("batch_no", "rows_stored")) == [(1, 2), (2, 2)]

    assert read_patients(land_rows([], overwrite=True, compress=True)) == []
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".gz"}
