"""File listing and small-file I/O on any file system that Spark supports."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GLOB_METACHAR_PATTERN = r"([\\*?\[\]{}])"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(_GLOB_METACHAR_PATTERN, r"\\\1", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, including empty files. The list stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def read_lines(files_df: DataFrame, path: Column) -> DataFrame:
    """Read the lines of each file in the ``path`` column. The path list stays in the JVM."""
    spark = files_df.sparkSession
    paths_df = files_df.select(F.regexp_replace(path, _GLOB_METACHAR_PATTERN, r"\\$1"))
    paths_ds = getattr(paths_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark._jsparkSession.read().option("lineSep", "\n")
    return DataFrame(reader.text(paths_ds.collect()), spark)


class Storage:
    """Wraps the session's Hadoop file systems. For metadata only: table data goes through Spark."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def require(self, path: str, description: str) -> str:
        """Return ``path`` if it exists; otherwise raise with ``description`` in the message."""
        if not self.exists(path):
            raise FileNotFoundError(f"There is no {description} at {path}")
        return path

    def plain(self, path: str) -> str:
        """Return the absolute form of ``path``, without scheme or host."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match a glob."""
        return sorted(
            status.getPath().toString() for status in self._glob(folder, pattern)
        )

    def find_first(self, folder: str, pattern: str) -> str | None:
        """Return the first path under ``folder`` that matches a glob, or None."""
        statuses = self._glob(folder, pattern)
        return statuses[0].getPath().toString() if statuses else None

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_own_folder(self, path: str) -> None:
        """Create a directory and track it for ``remove_if_own``, unless it already exists."""
        if not self.exists(path):
            self.make_folder(path)
            self._own_folders.add(self.plain(path))

    def remove_if_own(self, path: str) -> None:
        """Delete a directory only if this instance created it with ``make_own_folder``."""
        if self.plain(path) in self._own_folders:
            self._own_folders.remove(self.plain(path))
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)

    @contextmanager
    def new_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary directory in ``parent``, deleted only if the block succeeds."""
        path = f"{parent}/{uuid.uuid4().hex}"
        self.make_own_folder(path)
        yield path
        self.remove_if_own(path)

    def lines(self, path: str) -> Iterator[str]:
        """Lazily yield the lines of a UTF-8 file, either uncompressed or ``.gz``."""
        fs, hadoop_path = self._locate(path)
        java = self._jvm.java
        stream = fs.open(hadoop_path)
        try:
            if path.endswith(".gz"):
                stream = java.util.zip.GZIPInputStream(stream)
            reader = java.io.BufferedReader(java.io.InputStreamReader(stream, "UTF-8"))
            while (line := reader.readLine()) is not None:
                yield line + "\n"
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads("".join(self.lines(path)))

    def write_json(self, path: str, value: Any) -> None:
        self.write_bytes(path, json.dumps(value).encode() + b"\n")

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def pin(self, path: str, value: Any, description: str) -> None:
        """Save ``value`` on first use, and raise if a later run passes a different value."""
        stored_json = "".join(self.lines(path)) if self.exists(path) else ""
        if not stored_json:
            self.write_json(path, value)
        elif json.loads(stored_json) != value:
            raise ValueError(f"The {description} is not the one recorded in {path}")

    def _glob(self, folder: str, pattern: str):
        fs, hadoop_path = self._locate(f"{escape_glob(folder)}/{pattern}")
        return fs.globStatus(hadoop_path) or []

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
