"""Helpers for comparing results."""

import hmac
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from wardline.plans.common_sql import with_secret

# Dummy secret used only in tests.
SECRET = "unit-test-secret"

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}

# Disable auto-broadcast and partition coalescing so small tables get the same plans as large ones.
SHUFFLE_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(sql, data_dir):
    """Return a DuckDB relation for ``sql`` over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(with_secret(sql, SECRET))


def write_files(base_dir, contents_by_path):
    """Write each text in ``contents_by_path`` to its relative path under ``base_dir``."""
    for relative_path, text in contents_by_path.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(text.encode())


def collect_rows(df):
    """Collect a DataFrame as sorted tuples, with timestamps normalized to UTC."""
    return _sorted_rows(df.toArrow())


def sort_rows(rows):
    """Sort tuples in the same order as ``collect_rows``."""
    return sorted(rows, key=_sort_key)


def expected_token(raw_id):
    return hmac.digest(SECRET.encode(), raw_id.encode(), "sha256").hex()


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    expected_rows = _sorted_rows(pa.table(expected))
    assert expected_rows, "an empty result would prove nothing"
    assert_rows_close(collect_rows(df), expected_rows)


def assert_same_rows(actual_df, expected_df):
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert_rows_close(
        collect_rows(actual_df), collect_rows(expected_df.select(*actual_df.columns))
    )


def assert_rows_close(actual, expected):
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sorted_rows(table):
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    """Build a key that compares non-float values first, so rounding errors cannot reorder rows."""
    exact_key = [
        (0, "") if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
