"""Spark runtime helpers for sessions, shared scratch storage and concurrent jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from yardmart.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Jobs run many short, similar stages, so reduce codegen and call-site capture overhead.
FAST_PLANNING_CONF = {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")


def start_session(app_name: str = "yardmart") -> SparkSession:
    """Return the active session or create one. Resource sizing is left to ``spark-submit``."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config(map=FAST_PLANNING_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return a directory shared by all executors, setting the checkpoint directory if unset.

    Clusters must configure it in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory, because on a cluster that directory would be lost if its node failed.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="yardmart-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty directory in shared storage that is deleted on application exit."""
    scratch_dir = (
        Location(spark, ensure_shared_folder(spark)) / f"yardmart-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that executor loss cannot change the result.

    The files are deleted on application exit unless Spark's cleaner removes them first.
    """
    ensure_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_dir = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    Location(rows.sparkSession, checkpoint_dir).remove_at_exit()
    return checkpointed_df


def checkpoint_by_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Repartition and checkpoint ``rows`` so later joins on ``join_keys`` do not shuffle them.

    Spark cannot split skewed partitions in such a join, so hot keys need a salt in ``join_keys``.
    """
    # Disable AQE because an adaptive plan does not pass its output partitioning to the checkpoint.
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(rows.repartition(*join_keys))


def materialize_scratch_table(
    rows: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in shared storage.

    Use this for data that is read repeatedly or selectively. Unlike a checkpoint, the table
    supports column and partition pruning and gives Spark accurate sizes for join planning.
    """
    path = str(create_scratch_folder(rows.sparkSession) / "rows")
    if partition_cols:
        rows = rows.hint("rebalance", *partition_cols)
    rows.write.partitionBy(*partition_cols).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist them on exit.

    Data that does not fit in executor memory spills to disk.
    """
    # By default, AQE cannot split a large partition in the final shuffle of a cached plan.
    cache_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with session_settings(rows.sparkSession, cache_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently to improve executor utilization.

    Waits for all of them, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within the block and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
