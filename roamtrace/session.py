"""SparkSession utilities: recommended settings, checkpointing and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roamtrace.storage.files import Location

_ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# For jobs that materialize every step to a table, so shuffle files can be cleaned up immediately.
SHUFFLE_SETTINGS = {
    **_ADAPTIVE_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

SETTINGS = {
    **_ADAPTIVE_SETTINGS,
    # Clean up random forest checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce per-plan overhead: jobs run many small plans, and streaming jobs rerun the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory from `spark.checkpoint.dir` or the SparkContext.

    On a cluster, it must be configured and accessible to all executors. A local session falls back
    to its own temporary directory, which is deleted on exit.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = (
        Location(spark, tempfile.gettempdir()).unique_child("roamtrace").make_folder()
    )
    temp_dir.discard_at_exit()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def _set_context_checkpoint_dir(spark: SparkSession) -> None:
    """Set the SparkContext's checkpoint directory from the session, unless already set.

    This makes it available to the whole application, including Spark's built-in algorithms.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, preserving its partitioning and ordering."""
    _set_context_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of `spark` plus `overrides`, without affecting other jobs."""
    _set_context_checkpoint_dir(spark)
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        # Spark rejects application-level configs, which cannot be changed per session anyway.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to another session in the same application via a global temp view."""
    view_name = f"roamtrace_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], T], at_once: int = 4
) -> list[T]:
    """Run `steps` on up to `at_once` threads and return their results in order.

    Each step inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
