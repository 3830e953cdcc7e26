"""Verify that streaming results are independent of batching, input order and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from wardline.functions.tokens import SECRET_ENV_VAR
from wardline.plans import privacy_sql, site_drops_sql, streams, streams_sql
from wardline.schemas import FEATURE_SOURCES
from wardline.sources.incremental_tables import BatchLog, DailyTable, KeyedTable
from wardline.sources.tables import read_table
from wardline.streaming.patients import track_labels
from wardline.streaming.scoring import (
    ResponseLog,
    score_request_stream,
    track_latest_risk,
)

STREAMS = {
    streams.stream_csv_drops: (["drop_files"], site_drops_sql.ENCOUNTER_RECORDS),
    streams.stream_land_encounters: (["encounters"], streams_sql.LANDED_ENCOUNTERS),
    streams.stream_mask_encounters: (["encounters"], privacy_sql.MASKED_ENCOUNTERS),
    streams.stream_encounter_stats: (
        ["encounters"],
        streams_sql.CURRENT_ENCOUNTER_STATS,
    ),
    streams.stream_readmit_label: (["encounters"], streams_sql.CURRENT_LABELS),
    streams.stream_patient_risk: (FEATURE_SOURCES, streams_sql.CURRENT_PATIENT_RISK),
    streams.score_requests_stream: (["score_requests"], streams_sql.RESPONSES),
    streams.stream_scoring_monitor: (["score_requests"], streams_sql.HOURLY_ACTIVITY),
    streams.stream_latest_risk: (["score_requests"], streams_sql.LATEST_RISK),
}


def simulate_arrivals(source_dir, input_dir, streamed_tables, num_parts):
    """Copy tables to ``input_dir``, yielding after each shuffled batch of ``streamed_tables``."""
    input_dir.mkdir()
    shuffled_tables = {}
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem in streamed_tables:
            table = pq.read_table(path)
            shuffled_tables[path.name] = table.take(
                random.Random(1).sample(range(len(table)), len(table))
            )
            (input_dir / path.name).mkdir()
        else:
            shutil.copy(path, input_dir)
    for part in range(num_parts):
        for name, table in shuffled_tables.items():
            pq.write_table(
                table[part::num_parts], input_dir / name / f"part-{part}.parquet"
            )
        yield part


def fail_after_first_write(monkeypatch):
    """Inject a failure after a micro-batch's first table write, before the batch is committed."""

    def wrap_with_failure(write):
        def write_then_fail(*args):
            write(*args)
            raise OSError("stopped")

        return write_then_fail

    for table_cls, method in (
        (BatchLog, "append"),
        (DailyTable, "add_new"),
        (KeyedTable, "upsert"),
    ):
        monkeypatch.setattr(
            table_cls, method, wrap_with_failure(getattr(table_cls, method))
        )


def test_restart_rejects_changed_secret(spark, tiny_dir, tmp_path, monkeypatch):
    streams.stream_mask_encounters(spark, tiny_dir, str(tmp_path))
    monkeypatch.setenv(SECRET_ENV_VAR, "another made-up secret")
    with pytest.raises(ValueError, match="secret"):
        streams.stream_mask_encounters(spark, tiny_dir, str(tmp_path))


def test_latest_risk_is_empty_for_empty_response_log(spark, tmp_path):
    latest_df = track_latest_risk(
        ResponseLog(spark, str(tmp_path)), f"{tmp_path}/latest"
    ).result()
    assert "probability" in latest_df.columns and latest_df.isEmpty()
