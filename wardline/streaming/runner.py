"""Helpers for starting streaming queries that write micro-batches to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardline.session import get_local_shuffle_conf, temporary_defaults
from wardline.sources.incremental_tables import BatchLog, DailyTable, KeyedTable

# State holds a row per patient with no watermark to evict it, so keep it off-heap in RocksDB.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: BatchLog | DailyTable | KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    ``write_batch`` must be idempotent. Restarts resume from ``<out_dir>/_checkpoint``. With a
    ``trigger_interval`` (such as '1 minute') the query runs until stopped; otherwise it processes
    all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    with temporary_defaults(
        spark, _STATE_STORE_DEFAULTS | get_local_shuffle_conf(spark)
    ):
        return writer.option("checkpointLocation", f"{out_dir}/_checkpoint").start()


def start_upsert_stream(
    aggregated_df: DataFrame,
    key: str,
    out_dir: str,
    table_name: str,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Upsert the updated rows of a streaming aggregation into ``<out_dir>/<table_name>``."""
    table = KeyedTable(aggregated_df.sparkSession, f"{out_dir}/{table_name}", [key])
    table.declare(aggregated_df.schema)
    return RunningJob(
        start(aggregated_df, table.upsert, out_dir, trigger_interval), table
    )
