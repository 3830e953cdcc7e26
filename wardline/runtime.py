"""Helpers for shared scratch storage, concurrent Spark actions and small local DataFrames."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.session import is_local, temporary_defaults

Item = TypeVar("Item")
Result = TypeVar("Result")

log = logging.getLogger(__name__)

_MAX_CONCURRENT_ACTIONS = 8
# Without this, a cached DataFrame keeps every shuffle partition and writes one file for each.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: the session's ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wardline-")
        log.warning(
            "spark.checkpoint.dir is unset; working data, raw rows too, stay in %s",
            shared_dir,
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_dir(spark)}/wardline/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    with temporary_defaults(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables concurrent output writers for partitioned writes.

    Without them, each task first sorts by the partition columns, buffering or spilling every row.
    """
    return temporary_defaults(spark, _CONCURRENT_WRITERS_CONF)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use them.

    Intended for rows that cost far more to parse than to shuffle, such as CSV files or JSON bodies.
    Never reduces the partition count, and does not shuffle a scan that has enough partitions.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def run_concurrently(
    *actions: Callable[[], Any], at_once: int = _MAX_CONCURRENT_ACTIONS
) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = _MAX_CONCURRENT_ACTIONS,
) -> dict[Item, Result]:
    """Apply ``action`` to each item concurrently and return the results keyed by item."""
    items = list(items)
    results = run_concurrently(
        *(partial(action, item) for item in items), at_once=at_once
    )
    return dict(zip(items, results))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, with a known size and no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
