"""Verify that micro-batch cost scales with batch size, not with the size of the stored table."""

from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, session_settings
from wardline.runtime import create_local_df
from wardline.sources.incremental_tables import DailyTable, KeyedTable
from wardline.sources.tables import stream_files
from wardline.streaming import ingest
from wardline.streaming.patients import track_labels

SCHEMA = """
    row_no bigint, id string, patient string, start_time string, stop_time string,
    drop_month string, batch_no bigint"""
BACKLOG_ROWS = 60_000


def write_input_batch(input_dir, row_numbers, month="202501", day=1):
    input_dir.mkdir(exist_ok=True)
    stay = {"start_time": f"2020-01-{day:02d}", "stop_time": f"2020-01-{day + 2:02d}"}
    rows = [
        {
            "row_no": n,
            "id": f"e{n}",
            "patient": f"p{n}",
            **stay,
            "drop_month": month,
            "batch_no": 1,
        }
        for n in row_numbers
    ]
    pq.write_table(
        pa.Table.from_pylist(rows),
        input_dir / f"{len(list(input_dir.iterdir())):03d}.parquet",
    )


def corrupt_files(paths):
    """Zero out files so that any scan of them fails, and return their original contents."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    return contents


@pytest.fixture
def arrivals(spark, tmp_path):
    write_input_batch(tmp_path / "in", range(BACKLOG_ROWS))
    return lambda: stream_files(spark, f"{tmp_path}/in", SCHEMA, files_per_trigger=1)


def test_small_batches_do_not_scan_or_rewrite_other_month_partitions(
    arrivals, tmp_path
):
    ingest.land_encounters(arrivals(), f"{tmp_path}/out").result()
    january_files = corrupt_files(
        tmp_path.glob("out/encounters/*/drop_month=202501/*.parquet")
    )
    for batch in range(20):
        write_input_batch(tmp_path / "in", [batch, batch + 1], month="202502")
    landed_df = ingest.land_encounters(arrivals(), f"{tmp_path}/out").result()

    assert set(tmp_path.glob("out/encounters/*/drop_month=202501/*.parquet")) == set(
        january_files
    )
    for path, content in january_files.items():
        path.write_bytes(content)
    assert collect_rows(landed_df.groupBy("drop_month").count()) == [
        ("202501", BACKLOG_ROWS),
        ("202502", 21),
    ]
    assert len(landed_df.inputFiles()) <= len(january_files) + 8


def test_new_stay_scans_one_bucket_and_relabels_one_patient(spark, arrivals, tmp_path):
    track_labels(arrivals(), f"{tmp_path}/out", buckets=8).result()
    patient_bucket = spark.range(1).selectExpr("pmod(xxhash64('p7'), 8)").first()[0]
    period_files = tmp_path.glob("out/admission_periods/*/bucket=*/*.parquet")
    corrupt_files(
        path for path in period_files if path.parent.name != f"bucket={patient_bucket}"
    )
    write_input_batch(tmp_path / "in", [7], day=10)
    labels_df = track_labels(arrivals(), f"{tmp_path}/out", buckets=8).result()

    assert collect_rows(labels_df.groupBy("readmit_30d").count()) == [
        (0, BACKLOG_ROWS - 1),
        (1, 1),
    ]
    latest_version_dir = max(tmp_path.glob("out/labels/versions-*"))
    assert collect_rows(
        spark.read.parquet(str(latest_version_dir)).select("patient")
    ) == [("p7",)]


@pytest.mark.parametrize("tasks, buckets", [(6, 32), (12, 4)])
def test_admission_period_write_limits_file_count_and_task_skew(
    spark, arrivals, tmp_path, tasks, buckets
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        track_labels(arrivals(), f"{tmp_path}/out", buckets=buckets).result()

    files = list(tmp_path.glob("out/admission_periods/*/bucket=*/*.parquet"))
    assert len(files) < tasks + buckets
    rows_by_task = Counter()
    for path in files:
        rows_by_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert rows_by_task.total() == BACKLOG_ROWS
    assert max(rows_by_task.values()) < 1.2 * BACKLOG_ROWS / tasks


def test_batches_without_new_stays_leave_labels_unchanged(spark, tmp_path):
    schema = "patient string, start_time string, stop_time string"
    first_stay = ("a", "2020-01-01", "2020-01-03")
    second_stay = ("a", "2020-01-10", "2020-01-12")
    invalid_stays = [
        (None, *first_stay[1:]),
        ("b", None, "2020-01-03"),
        ("b", "2020-01-01", ""),
    ]
    for batch in (
        invalid_stays,
        [second_stay, second_stay, ("", *first_stay[1:])],
        [],
        [second_stay],
        [first_stay],
    ):
        create_local_df(spark, batch, schema).coalesce(1).write.parquet(
            f"{tmp_path}/in", "append"
        )
    encounters_df = stream_files(spark, f"{tmp_path}/in", schema, files_per_trigger=1)
    labels_df = track_labels(encounters_df, f"{tmp_path}/out").result()
    assert collect_rows(labels_df) == [
        ("", 1, 0, 0, None),
        ("a", 2, 1, 1, datetime(2020, 1, 10)),
    ]


def test_masking_reads_patients_once_and_hashes_only_patients_in_batch(
    spark, key, tmp_path, monkeypatch
):
    spark.range(BACKLOG_ROWS).selectExpr("concat('p', id) AS id").write.parquet(
        f"{tmp_path}/patients"
    )
    hashed_counts = []
    original_linker = ingest.PatientLinker

    def spy_linker(patients, key):
        corrupt_files(tmp_path.glob("patients/*.parquet"))
        hashed_counts.append(patients.count())
        return original_linker(patients, key)

    monkeypatch.setattr(ingest, "PatientLinker", spy_linker)
    for batch in range(3):
        write_input_batch(tmp_path / "in", [batch, batch, batch + 1, BACKLOG_ROWS])
    encounters_df = stream_files(spark, f"{tmp_path}/in", SCHEMA, files_per_trigger=1)
    patients_df = spark.read.parquet(f"{tmp_path}/patients")
    masked_df = ingest.mask_encounters(
        encounters_df, patients_df, key, f"{tmp_path}/out"
    ).result()
    assert hashed_counts == [2, 2, 2]
    assert masked_df.selectExpr("count(*)", "count(patient_token)").first() == (12, 9)


def test_small_upserts_compact_separately_and_cleanup_skips_previous_runs(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=2)
    table.upsert(spark.range(BACKLOG_ROWS).withColumn("value", F.lit(0)), 0)
    for version in range(1, 6):
        written_df = table.upsert(
            spark.range(1).withColumn("value", F.lit(version)), version
        )
        assert written_df.count() == 1
    assert len(list(tmp_path.glob("versions-000000000000-*"))) == 1
    assert len(table.superseded_folders()) == 2

    previous_run_dirs = set(tmp_path.glob("versions-*"))
    restarted_table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=2)
    restarted_table.upsert(written_df, 6)
    assert previous_run_dirs < set(tmp_path.glob("versions-*"))
    assert collect_rows(table.read().groupBy("value").count()) == [
        (0, BACKLOG_ROWS - 1),
        (5, 1),
    ]


def test_request_deduplication_scans_only_overlapping_key_ranges(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "id bigint", "id")
    day = date(2026, 1, 1)

    def append_id_range(start, stop):
        batch_df = spark.range(start, stop).withColumn("day", F.lit(day))
        table.add_new(batch_df, table.key_ranges(batch_df))

    append_id_range(0, BACKLOG_ROWS)
    assert collect_rows(table.stored_keys({day: (5, 6)})) == [(5,), (6,)]
    backlog_files = corrupt_files(tmp_path.rglob("*.parquet"))
    for batch in range(3):
        append_id_range(BACKLOG_ROWS + batch, BACKLOG_ROWS + batch + 2)
    for path, content in backlog_files.items():
        path.write_bytes(content)
    assert table.read().count() == table.read().distinct().count() == BACKLOG_ROWS + 4
