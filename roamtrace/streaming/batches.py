"""Exactly-once streaming sinks, with checkpoints stored alongside the output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roamtrace.storage.outputs import OutputFolder, Snapshot, Snapshots
from roamtrace.storage.scratch import scratch_scope

BATCH_NO = "batch_no"


def _create_stream_writer(
    stream: DataFrame, folder: OutputFolder, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", (folder / "checkpoints" / name).path
    )


def append_to_table(
    stream: DataFrame, folder: OutputFolder, table: str, *partition_by: str
) -> StreamingQuery:
    """Append to a Parquet table. The file sink's metadata log deduplicates replayed batches."""
    writer = (
        _create_stream_writer(stream, folder, table)
        .format("parquet")
        .partitionBy(*partition_by)
    )
    return writer.start((folder / table).path)


def for_each_batch(
    stream: DataFrame,
    folder: OutputFolder,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its ID. It must be idempotent to allow replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return (
        _create_stream_writer(stream, folder, name).foreachBatch(process_batch).start()
    )


def get_job_state(folder: OutputFolder, name: str) -> Snapshots:
    """Return the state snapshots that `fold_batches` maintains for the named job."""
    return Snapshots(folder.spark, (folder / "state" / name).path)


def fold_batches(
    stream: DataFrame,
    folder: OutputFolder,
    name: str,
    update_state: Callable[[DataFrame, Snapshot | None, Snapshot], None],
) -> StreamingQuery:
    """Call `update_state` to derive the next state from each micro-batch and the previous state.

    State is stored in tables rather than per key in Spark's state store, so updates can use the
    batch operators, which spread a hot key across tasks. Each batch is applied exactly once.
    """
    snapshots = get_job_state(folder, name)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state = snapshots.current()
        if prev_state is None or prev_state.notes[BATCH_NO] < batch_id:
            with snapshots.publish(**{BATCH_NO: batch_id}) as next_state:
                update_state(batch_df, prev_state, next_state)

    return for_each_batch(stream, folder, name, apply_batch)
