"""Tests for scratch directories and session configuration."""

from unittest.mock import Mock

import pytest

from tests.support import session_settings
from wardline.runtime import (
    cached,
    materialize,
    new_run_dir,
    run_concurrently,
    get_shared_dir,
    spread,
)
from wardline.session import temporary_defaults


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_checkpoint_dir_is_optional_only_in_local_mode():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_shared_folder("yarn"))
    local_session = session_without_shared_folder("local[2]")
    shared_dir = get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_run_dirs_are_unique_and_under_shared_dir(spark):
    run_dirs = {new_run_dir(spark, "trial") for _ in range(2)}
    assert len(run_dirs) == 2
    assert all(run_dir.startswith(get_shared_dir(spark)) for run_dir in run_dirs)
    assert materialize(spark.range(3)).count() == 3


def test_repartitioning_uses_input_splits_and_never_reduces_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    (tmp_path / "lines.txt").write_text("123456789\n" * 300 * parallelism)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        many_splits_df = spark.read.text(str(tmp_path))
        assert spread(many_splits_df) is many_splits_df
    assert spread(spark.read.text(str(tmp_path))).rdd.getNumPartitions() == parallelism


def test_failed_action_propagates_error_and_unpersists(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        run_concurrently(df.count, lambda: 1 / 0)
    assert not df.storageLevel.useMemory


def test_temporary_defaults_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    original_value = spark.conf.get(configured_key)
    with temporary_defaults(spark, {configured_key: "77", unset_key: "77"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert spark.conf.get(unset_key, None) is None
