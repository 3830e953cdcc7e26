"""Incremental Parquet tables with idempotent writes that are safe to retry after a failure.

Each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.functions.columns import literal, quoted, union_by_name
from wardline.operators.dedup import keep_first
from wardline.runtime import create_local_df
from wardline.sources.storage import Storage, escape_glob
from wardline.sources.tables import parquet_writer, stream_files

_SEGMENT_DIR_PATTERN = re.compile(".*/versions-([0-9]+)-([0-9]+)")
_WRITE_DIR_PATTERN = re.compile(".*/write_id=(-?[0-9]+)_(-?[0-9]+)_[^/]*")

DataFrameFilter = Callable[[DataFrame], DataFrame]


class _Segment(NamedTuple):
    """A directory with the latest row for each key changed in versions ``first`` to ``last``."""

    first: int
    last: int
    folder: str


class KeyedTable:
    """A merge-on-read table with one row per key, updated through versioned upserts.

    An upsert writes only the changed rows as a segment, and reads return the latest row per key.
    To keep reads fast, the newest segments are compacted once the count exceeds
    ``max_change_sets``. An older segment is included only if it is at most twice their combined
    size, so a small upsert never rewrites a large table. Later upserts never modify existing
    segments, so a failure causes no data loss.

    Superseded segments are retained until the next compaction for in-flight readers. They are then
    deleted if this run wrote them; those from earlier runs are left to a retention job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_change_sets: int = 8,
    ):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder
        self._keys = list(keys)
        self._partition_by = list(partition_by)
        self._max_change_sets = max_change_sets

    def declare(self, schema: StructType) -> None:
        """Save the schema of a new table so that it can be read before its first upsert."""
        if self.latest_version() is None:
            self._storage.write_json(f"{self._folder}/schema.json", schema.jsonValue())

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below ``before``, if given), or None."""
        return max(
            (segment.last for segment in self._current_runs(before)), default=None
        )

    def read(
        self, before: int | None = None, narrow: DataFrameFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``narrow`` filters rows by key. It is applied to each scan, before any shuffle.
        """
        return self._combine(self._current_runs(before), narrow)

    def upsert(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Insert or replace one row per key. Versions must increase; the latest may be retried.

        New columns are added to the table schema. Returns the changes as written.
        """
        if (self.latest_version() or 0) > version:
            raise ValueError(f"{self._folder} already holds a version after {version}")
        prior_segments = self._current_runs(version)
        self.declare(changes_df.schema)
        if len(prior_segments) > self._max_change_sets:
            self._merge_newest(prior_segments)
        return self._load(self._write(changes_df, version, version))

    def superseded_folders(self) -> list[str]:
        """List directories no longer needed by reads or retries, for a retention job to expire."""
        active = self._current_runs(None)
        older = (
            segment
            for segment in self._runs()
            if active and segment.last < active[-1].first
        )
        return [segment.folder for segment in older if segment not in active]

    def _merge_newest(self, segments: list[_Segment]) -> None:
        for folder in self.superseded_folders():
            self._storage.remove_if_own(folder)
        sizes = [self._storage.size(segment.folder) for segment in segments]
        start = len(segments) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._write(
            self._combine(segments[start:]), segments[start].first, segments[-1].last
        )

    def _write(self, df: DataFrame, first_version: int, last_version: int) -> _Segment:
        folder = f"{self._folder}/versions-{first_version:012d}-{last_version:012d}"
        self._storage.make_own_folder(folder)
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        parquet_writer(df).partitionBy(*self._partition_by).save(folder)
        self._storage.write_json(f"{folder}/_schema.json", df.schema.jsonValue())
        self._storage.make_folder(f"{folder}/_finished")
        return _Segment(first_version, last_version, folder)

    def _load(self, segment: _Segment) -> DataFrame:
        schema = StructType.fromJson(
            self._storage.read_json(f"{segment.folder}/_schema.json")
        )
        segment_df = self._spark.read.schema(schema).parquet(
            escape_glob(segment.folder)
        )
        return segment_df.select(*map(quoted, schema.names))

    def _combine(
        self, segments: Sequence[_Segment], narrow: DataFrameFilter | None = None
    ) -> DataFrame:
        """Return the latest row per key. The oldest segment is the largest, so it is not sorted."""
        if not segments:
            schema_file = self._storage.require(
                f"{self._folder}/schema.json", "table schema"
            )
            schema = StructType.fromJson(self._storage.read_json(schema_file))
            return create_local_df(self._spark, [], schema.toDDL())
        base_df, *change_dfs = (
            narrow(df) if narrow else df for df in map(self._load, segments)
        )
        if not change_dfs:
            return base_df
        ranked_dfs = (
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(change_dfs)
        )
        changes_df = keep_first(union_by_name(ranked_dfs), self._keys, ["_age"]).drop(
            "_age"
        )
        join_condition = [
            base_df[key].eqNullSafe(changes_df[key]) for key in self._keys
        ]
        return union_by_name(
            [base_df.join(changes_df, join_condition, "left_anti"), changes_df]
        )

    def _runs(self) -> list[_Segment]:
        """List all segments, committed or not: newest first, compacted ones before their inputs."""
        matches = map(
            _SEGMENT_DIR_PATTERN.fullmatch,
            self._storage.find(self._folder, "versions-*"),
        )
        segments = [
            _Segment(int(match[1]), int(match[2]), match[0])
            for match in matches
            if match
        ]
        return sorted(segments, key=lambda segment: (-segment.last, segment.first))

    def _current_runs(self, before: int | None) -> list[_Segment]:
        """List the fewest committed segments covering versions below ``before``, oldest first."""
        active = []
        for segment in self._runs():
            is_in_range = before is None or segment.last < before
            if is_in_range and self._storage.exists(f"{segment.folder}/_finished"):
                active.insert(0, segment)
                before = segment.first
        return active


class BatchLog:
    """An append-only table with one directory per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless a previous attempt already committed it."""
        batch_dir = f"{self._folder}/batch_id={batch_id}"
        if not self._storage.exists(f"{batch_dir}/_SUCCESS"):
            parquet_writer(df).save(batch_dir)

    def read(self) -> DataFrame:
        folder = self._storage.require(self._folder, "table")
        return self._spark.read.parquet(escape_glob(folder)).drop("batch_id")


class DailyTable:
    """An append-only table partitioned by ``day`` and deduplicated on an integer key.

    All rows with the same key must have the same day, and each write records its key range in its
    directory name. A new row, however late, is checked only against writes for that day whose range
    covers its key, so no deduplication state is needed.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder
        self._schema = schema
        self._key = key

    def key_ranges(self, df: DataFrame) -> dict[date, tuple[int, int]]:
        """Return the minimum and maximum key for each ``day`` in ``df``."""
        bounds = (F.zeroifnull(agg_func(self._key)) for agg_func in (F.min, F.max))
        return {
            day: (low, high)
            for day, low, high in df.groupBy("day").agg(*bounds).collect()
        }

    def stored_keys(self, ranges: Mapping[date, tuple[int, int]]) -> DataFrame | None:
        """Read keys in ``ranges`` from overlapping writes only. Return None if none overlap."""
        scans = []
        for day, (low, high) in ranges.items():
            write_dirs = self._storage.find(self._folder, f"day={day}/write_id=*")
            matches = filter(None, map(_WRITE_DIR_PATTERN.fullmatch, write_dirs))
            if folders := [
                m[0] for m in matches if int(m[1]) <= high and low <= int(m[2])
            ]:
                keys_df = self._load(folders).select(self._key)
                scans.append(keys_df.filter(F.col(self._key).between(low, high)))
        return union_by_name(scans) if scans else None

    def add_new(self, df: DataFrame, ranges: Mapping[date, tuple[int, int]]) -> None:
        """Append rows with new keys. ``df`` must be deduplicated and fall within ``ranges``."""
        self._storage.make_folder(self._folder)
        if not ranges:
            return
        if (existing_keys_df := self.stored_keys(ranges)) is not None:
            df = df.join(existing_keys_df, self._key, "left_anti")
        # Append mode would also commit orphaned task files from a killed job. Dynamic partition
        # overwrite stages each write separately, and the unique ID gives it its own partitions.
        write_uuid = uuid.uuid4().hex
        write_ids = {
            str(day): f"{low}_{high}_{write_uuid}"
            for day, (low, high) in ranges.items()
        }
        day = F.coalesce(F.col("day").cast("string"), F.lit(str(None)))
        write_id = literal(write_ids, "map<string, string>")[day].alias("write_id")
        new_df = df.select(*StructType.fromDDL(self._schema).names, "day", write_id)
        new_df = new_df.hint("rebalance", "day").sortWithinPartitions(
            "day", "write_id", self._key
        )
        parquet_writer(new_df, dynamic=True).partitionBy("day", "write_id").save(
            self._folder
        )

    def read(self) -> DataFrame:
        return self._load([self._storage.require(self._folder, "table")])

    def stream(self) -> DataFrame:
        """Stream existing and newly appended rows, each exactly once."""
        self._storage.make_folder(self._folder)
        return stream_files(self._spark, self._folder, self._schema, recursive=True)

    def _load(self, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(*map(escape_glob, folders), recursiveFileLookup=True)
