"""Test shared scratch space, concurrent jobs and temporary session settings."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.support import assert_same_rows, make_df
from yardmart import runtime
from yardmart.sources.files import Location


def session_without_checkpoint_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_shared_folder(session_without_checkpoint_folder(master))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_checkpoint_folder("local[2]")
    shared_dir = runtime.ensure_shared_folder(session)
    assert Path(shared_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_cached_splits_skewed_partition_and_unpersists_on_exit(spark):
    skewed_df = spark.range(0, 20_000, 1, 4).selectExpr("id", "id DIV 20000 AS week")
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    with runtime.session_settings(spark, small_partition_conf):
        with runtime.cached(skewed_df.hint("rebalance", "week")) as cached_df:
            assert cached_df.storageLevel.useDisk
            assert cached_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert not cached_df.storageLevel.useDisk


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    shared_dir = Path(urlparse(runtime.ensure_shared_folder(spark)).path)
    first, second = (
        Path(urlparse(str(runtime.create_scratch_folder(spark))).path) for _ in range(2)
    )
    assert first != second
    assert first.is_dir() and first.parent == shared_dir


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]])
def test_materialization_preserves_rows(rows):
    df = make_df("week int, team string", rows)
    assert_same_rows(runtime.checkpoint(df), df)
    assert_same_rows(runtime.materialize_scratch_table(df, ["week"]), df)


def test_checkpoints_are_marked_for_deletion_on_exit(spark):
    shared_dir = Path(urlparse(runtime.ensure_shared_folder(spark)).path)
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    runtime.checkpoint(spark.range(3))
    (checkpoint_dir,) = set(shared_dir.rglob("rdd-*")) - existing_checkpoints
    location = Location(spark, f"file:{checkpoint_dir}")
    assert location._system.cancelDeleteOnExit(location._path)


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
    assert runtime.run_concurrently(spark, lambda: "a", lambda: "b") == ["a", "b"]


def test_session_settings_are_restored_on_exit(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    ansi_key = "spark.sql.ansi.enabled"
    with runtime.session_settings(spark, {partitions_key: "3", ansi_key: "false"}):
        assert spark.conf.get(partitions_key) == "3"
    assert spark.conf.get(partitions_key) == "8"
    assert spark.conf.get(ansi_key, None) is None


def test_checkpoint_by_keys_avoids_reshuffle_on_join(spark):
    checkpointed_df = runtime.checkpoint_by_keys(
        spark.range(1000).selectExpr("id % 50 AS key", "id"), ["key"]
    )
    joined_df = checkpointed_df.join(
        spark.range(40).toDF("key").hint("shuffle_hash"), "key"
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert joined_df.count() == 800
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
