"""Intermediate tables in the cluster's shared checkpoint directory.

A result used by several downstream steps is materialized once as Parquet. Unlike a cache, it
survives executor loss, supports column pruning, and gives Spark accurate size statistics for
broadcast decisions. Spark can also split a skewed join against a stored table, which it cannot do
directly on the output of an aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roamtrace.session import (
    SHUFFLE_SETTINGS,
    get_checkpoint_dir,
    rebind_to_session,
    create_isolated_session,
)
from roamtrace.storage.files import Location

ROW_GROUP_CONFIG_KEY = "spark.roamtrace.scratchRowGroupBytes"

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def row_group_bytes(spark: SparkSession) -> int:
    """Return the configured Parquet row group size for intermediate tables (default 16 MB).

    Smaller row groups let more tasks read a single task's output in parallel.
    """
    return int(spark.conf.get(ROW_GROUP_CONFIG_KEY, str(16 * 2**20)))


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create an empty directory that is deleted when the application or `scratch_scope` exits."""
    root = Location(spark, get_checkpoint_dir(spark))
    scratch_dir = root.unique_child(f"roamtrace-{name}").make_folder()
    scratch_dir.discard_at_exit()
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.path


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Eagerly write `rows` to a scratch table and read it back, truncating the lineage."""
    spark = rows.sparkSession
    path = create_scratch_dir(spark, name)
    rows.write.option("parquet.block.size", row_group_bytes(spark)).parquet(
        path, mode="append"
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_shuffle_cleanup(rows: DataFrame, name: str) -> DataFrame:
    """Like `materialize`, but remove shuffle files without waiting for Spark's own cleanup."""
    spark = rows.sparkSession
    materialized = materialize(
        rebind_to_session(create_isolated_session(spark, SHUFFLE_SETTINGS), rows), name
    )
    return rebind_to_session(spark, materialized)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. Required for long-running jobs."""
    scoped_dirs: list[Location] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.discard()
