"""Tests for table storage and CSV sources. All records and malformed strings are synthetic."""

import random
import re
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_rows, session_settings
from wardline.operators.snapshots import filter_as_of
from wardline.plans.streams import stream_land_encounters
from wardline.runtime import create_local_df
from wardline.sources import drop_folders
from wardline.sources.csv_tables import read_csv, write_csv
from wardline.sources.feature_tables import read_feature_table
from wardline.sources.incremental_tables import BatchLog, DailyTable, KeyedTable
from wardline.sources.tables import read_table


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "a",
        "é",
        "\U0001f600",
        " ",
        "\t",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "NA",
    ]
    fragments += ["\x00", "\x85", "\N{ZERO WIDTH NO-BREAK SPACE}"]
    strings = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2000)),
    ]
    timestamps = [
        None,
        datetime(1500, 1, 1, tzinfo=UTC),
        datetime(2020, 1, 1, 2, 3, 4, 5, UTC),
    ]
    rows = [
        (text, rng.choice(timestamps), rng.random(), rng.choice(strings))
        for text in strings
    ]
    df = create_local_df(
        spark, rows, 'a string, at timestamp, income double, `b, "c"` string'
    )
    assert_same_rows(write_csv(df, str(tmp_path / "t")), df)
    assert_same_rows(read_csv(spark, str(tmp_path / "t")).drop("at"), df.drop("at"))


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="patients"):
        read_table(spark, str(tmp_path), "patients")
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        drop_folders.read_raw_root(spark, str(tmp_path / "absent"))


def test_read_feature_table_casts_external_csv_and_adds_row_numbers(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        "patient_token,STATE,INCOME\r\nt,NA,2.5\r\nt,Here,\r\n"
    )
    features_df = read_feature_table(spark, f"{tmp_path}/f.csv")
    assert features_df.columns == ["patient_token", "state", "income", "row_no"]
    assert collect_rows(features_df) == [("t", None, 2.5, 0), ("t", "Here", None, 1)]


def test_feature_row_numbers_are_independent_of_partition_size(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        "encounter_count\n" + "".join(f"{n}\n" for n in range(2000))
    )
    for split_bytes in ("500", "1m"):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            features_df = read_feature_table(spark, f"{tmp_path}/f.csv")
        assert collect_rows(features_df) == [(n, n) for n in range(2000)]


def test_month_partitions_keep_string_type_and_are_pruned(
    spark, tiny_dir, tmp_path, capsys
):
    encounters_df = read_table(spark, tiny_dir, "encounters").filter(
        "length(drop_month) = 6"
    )
    encounters_df = encounters_df.replace("202501", "000001", "drop_month")
    encounters_df.write.partitionBy("drop_month").parquet(
        f"{tmp_path}/encounters.parquet"
    )
    partitioned_df = read_table(spark, str(tmp_path), "encounters")
    assert_same_rows(partitioned_df, encounters_df)
    landed_df = stream_land_encounters(spark, str(tmp_path))
    assert_same_rows(
        *(df.select("drop_month").distinct() for df in (landed_df, encounters_df))
    )

    filter_as_of({"encounters": partitioned_df}, "202503")["encounters"].explain(
        "formatted"
    )
    assert re.search(r"PartitionFilters: .*<= 202503", capsys.readouterr().out)


def test_keyed_table_upserts_are_correct_after_compaction_and_retries(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=2)
    rng, expected = random.Random(7), {}
    for version in range(8):
        changes = dict.fromkeys(
            rng.sample([None, "", "a", "b", "c"], version % 3), version
        )
        expected |= changes
        for _ in range(1 + version % 2):
            table.upsert(
                create_local_df(spark, changes.items(), "key string, value int"),
                version,
            )
        stored_rows = table.read().collect()
        assert (len(stored_rows), dict(stored_rows)) == (len(expected), expected)
    for folder in table.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert len(list(tmp_path.glob("versions-*"))) <= 3
    assert dict(table.read().collect()) == expected
    with pytest.raises(ValueError, match="after 3"):
        table.upsert(table.read(), 3)


def test_keyed_table_ignores_partially_written_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id"), 1
        )
    assert (table.latest_version(), collect_rows(table.read())) == (0, [(0,), (1,)])


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    for batch_id, count in ((0, 1), (1, 2), (1, 5)):
        log.append(spark.range(count), batch_id)
    assert collect_rows(log.read()) == [(0,), (0,), (1,)]


def test_daily_table_appends_only_new_keys_without_rewriting_files(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "id int, value string", "id")
    days = [date(2026, 1, 1), date(2026, 1, 2)]
    schema = "id int, value string, day date"
    first_batch_df = create_local_df(spark, [(1, "first", days[0])], schema)
    table.add_new(first_batch_df, table.key_ranges(first_batch_df))
    initial_files = set(Path(tmp_path).rglob("*.parquet"))
    second_batch_df = create_local_df(
        spark, [(1, "again", days[0]), (2, "new", days[1])], schema
    )
    table.add_new(second_batch_df, table.key_ranges(second_batch_df))
    assert collect_rows(table.read()) == [(1, "first"), (2, "new")]
    assert initial_files < set(Path(tmp_path).rglob("*.parquet"))
