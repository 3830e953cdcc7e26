"""SparkSession setup and accessors for the session configuration that operators use."""

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    _ADAPTIVE_BROADCAST_THRESHOLD_KEY: "64m",
}
# AQE coalesces small shuffle partitions but never adds any, so start with a high count.
_CLUSTER_SHUFFLE_CONF = {_INITIAL_PARTITIONS_KEY: "8192"}

_settings_lock = threading.Lock()
# Reference counts of active ``temporary_defaults`` contexts, per session and config key.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``.

    Defaults for the time zone, broadcast threshold and shuffle partitions apply only if unset.
    """
    builder = (
        SparkSession.builder.appName("wardline")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording a Python call site for every column operation makes plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(_DEFAULT_CONF)
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        defaults |= get_local_shuffle_conf(spark) or _CLUSTER_SHUFFLE_CONF
    _apply_conf_defaults(spark, defaults)
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys until the last context using them exits."""
    with _settings_lock:
        shared_keys = [key for key in defaults if (spark, key) in _conf_ref_counts]
        acquired_keys = shared_keys + _apply_conf_defaults(spark, defaults)
        _conf_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_local_shuffle_conf(spark: SparkSession) -> dict[str, str]:
    """Return config for one shuffle partition per core in local mode, otherwise an empty dict."""
    parallelism = spark.sparkContext.defaultParallelism
    return {_SHUFFLE_PARTITIONS_KEY: str(parallelism)} if is_local(spark) else {}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for a table's runtime size; negative if disabled."""
    threshold = spark.conf.get(_ADAPTIVE_BROADCAST_THRESHOLD_KEY, None)
    threshold = (threshold or spark.conf.get(_BROADCAST_THRESHOLD_KEY)).strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def _apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
