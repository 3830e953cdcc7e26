"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardline.functions.columns import to_column
from wardline.runtime import new_run_dir
from wardline.sources.storage import Storage

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed at a time. Intermediate arrays are roughly ten times this size.
SLICE_BYTES = 4 << 20

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = "wardline-code.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those that start later."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    path = f"{new_run_dir(spark, 'code')}/{_ARCHIVE}"
    Storage(spark).write_bytes(path, zip_buffer.getvalue())
    sc.addPyFile(path)


def text_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(to_column(text_col).cast("string"), F.lit("")).cast("binary")


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of binary ``values`` up to ``max_bytes``. A larger value gets its own slice."""
    offsets = np.cumulative_sum(
        pc.binary_length(values).to_numpy(), include_initial=True
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield values[start:stop]
        start = stop


def get_raw_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data``, split at the given element ``offsets``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` between consecutive ``offsets``. Empty segments sum to 0."""
    return np.diff(
        np.cumulative_sum(values, dtype=np.int64, include_initial=True)[offsets]
    )


def release_memory() -> None:
    """Return freed memory to the OS, since allocators retain it and workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame, batch_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package and run ``mapInArrow``, releasing memory before and after ``batch_fn``."""
    ship_package(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        yield from batch_fn(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def take_first_texts(docs: DataFrame, text_col: str, n_docs: int) -> DataFrame:
    """Return the first ``n_docs`` texts as bytes in one partition, avoiding a full scan.

    The limit must be applied in Spark, because a task keeps reading after its Python code stops.
    """
    return docs.select(text_bytes(text_col).alias("text")).coalesce(1).limit(n_docs)


def apply_batch_udf(
    spark: SparkSession,
    text_col: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to size-bounded slices of a text column's bytes."""
    ship_package(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(chunk) for chunk in iter_slices(texts, max_bytes)]
        )

    return F.arrow_udf(apply, return_type)(text_bytes(text_col))


def apply_row_udf(
    spark: SparkSession,
    text_col: str,
    row_fn: Callable[..., Any],
    return_type: str,
    *extra_cols: Column,
) -> Column:
    """Apply ``row_fn`` as an Arrow UDF to each row's text bytes and ``extra_cols`` values."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*inputs: pa.Array) -> pa.Array:
        results = [row_fn(*(value.as_py() for value in row)) for row in zip(*inputs)]
        return pa.array(results, arrow_type)

    return F.arrow_udf(apply, return_type)(text_bytes(text_col), *extra_cols)
