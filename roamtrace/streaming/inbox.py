"""File source for the streaming jobs: a directory that receives log lines in ingestion order.

Spark's file source orders files by modification time, which cannot be set on object stores, and
lists the entire source directory on every trigger. The jobs therefore read from a small directory
that is filled one batch at a time, in the order recorded in a committed manifest.

    manifest/   one entry per delivery, listing its files in ingestion order
    receipts/   committed delivery names, used to deduplicate deliveries
    waiting/    pending files that no job has read yet
    batches/    one entry per batch, written before any of its files are moved
    current/    published batches; the only directory that Spark lists
    archive/    batches that every job has committed
    followers/  query IDs of the jobs that consume the inbox

An inbox supports one producer and one consumer process at a time; the consumer may run any number
of jobs. Either process can be stopped at any point and restarted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import count, islice
from time import sleep
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamtrace import schemas
from roamtrace.operators.timeline import get_shuffle_partitions
from roamtrace.storage.files import Journal, Location
from roamtrace.storage.scratch import row_group_bytes

# Callback that starts one or more streaming queries on the log line stream.
StartJobs = Callable[[DataFrame], StreamingQuery | Sequence[StreamingQuery]]

# The `job` value of the sentinel row that marks the end of input.
_END_OF_INPUT = "roamtrace:end-of-input"

_MIN_FILE_LINES = 10_000
_MAX_FILE_LINES = 500_000
_BATCH_BYTES_PER_TASK = 32 * 2**20

# Spark part file names encode the writing task and the file's index within that task.
_PART_FILE = re.compile(r"part-(\d+)-.*[-.]c(\d+)\b.*\.parquet")

# Spark ignores files that are this much older than the newest it has seen.
_UNLIMITED_FILE_AGE = "365000d"

# File systems with atomic directory renames.
_ATOMIC_SCHEMES = ("file", "hdfs")
_BATCHES_PER_RUN = 16


def is_end_of_input() -> Column:
    """Match the sentinel row that tells the streaming jobs to flush their buffered state."""
    return F.col("job") == _END_OF_INPUT


@dataclass(frozen=True)
class Inbox:
    """A directory of log deliveries with the schema `schemas.LOG_LINES_SCHEMA`.

    Attributes:
        max_batch_bytes: Maximum batch size, so a backlog is processed in bounded steps. A larger
            file forms its own batch. Defaults to 32 MB per shuffle partition.
        max_batch_files: Maximum number of files per batch.
        batches_per_run: Number of batches to process before stopping the jobs, archiving the
            batches and restarting. With 1, files move only while no job is listing them, which is
            required without atomic directory renames. The default depends on the file system.
    """

    spark: SparkSession
    path: str
    max_batch_bytes: int | None = None
    max_batch_files: int = 10_000
    batches_per_run: int | None = None

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, self.path) / name

    # Producer API.

    def has(self, name: str) -> bool:
        """Return whether a delivery with this name has been committed."""
        latest_entry = Journal(self / "manifest").last()
        return latest_entry is not None and (
            latest_entry["name"] == name or self._receipt(name).exists()
        )

    def deliver(
        self,
        name: str,
        lines_df: DataFrame,
        last: bool = False,
        parts: int | None = None,
    ) -> None:
        """Commit `lines_df` as the next delivery. Do nothing if `name` is already committed.

        Files are range-partitioned by ingestion time, which preserves ingestion order across batch
        boundaries. `parts` sets the number of partitions; by default Spark chooses it. Set `last`
        to mark the end of input.
        """
        if self.has(name):
            return
        if last:
            sentinel_df = self.spark.range(1, numPartitions=1).select(
                F.lit(_END_OF_INPUT).alias("job")
            )
            lines_df = lines_df.unionByName(sentinel_df, allowMissingColumns=True)
        sort_cols = [F.asc_nulls_last("ingest_ns"), F.col("seq")]
        partitioned_df = lines_df.repartitionByRange(
            *([parts] if parts else []), *sort_cols
        )
        delivery_dir = (self / "waiting").unique_child("delivery")
        try:
            writer = partitioned_df.sortWithinPartitions(*sort_cols).write
            writer.option("parquet.block.size", row_group_bytes(self.spark))
            writer.option("maxRecordsPerFile", _MAX_FILE_LINES).parquet(
                delivery_dir.path
            )
        except BaseException:
            delivery_dir.discard()
            raise
        part_files = sorted(
            (int(match[1]), int(match[2]), f"{delivery_dir.name}/{file}", size)
            for file, size in delivery_dir.child_sizes().items()
            if (match := _PART_FILE.fullmatch(file))
        )

        # The latest manifest entry acts as its own receipt, so a crash between the writes is safe.
        manifest = Journal(self / "manifest")
        if (latest_entry := manifest.last()) and not self._receipt(
            latest_entry["name"]
        ).exists():
            self._receipt(latest_entry["name"]).write_pieces([])
        manifest.append({"name": name, "files": [file[2:] for file in part_files]})

    def _receipt(self, name: str) -> Location:
        return self / "receipts" / f"{quote(name, safe='')}.receipt"

    # Consumer API.

    def follow(
        self, start_jobs: StartJobs, poll_seconds: float | None = None
    ) -> list[StreamingQuery]:
        """Run the jobs until all deliveries are consumed, and return the stopped queries.

        With `poll_seconds`, poll for new deliveries indefinitely. A batch is published only after
        all jobs have committed the previous one. Every job that has consumed this inbox before must
        be included; a new job starts from the lines that are not yet archived.
        """
        has_atomic_rename = (self / "current").scheme in _ATOMIC_SCHEMES
        batches_per_run = self.batches_per_run or (
            _BATCHES_PER_RUN if has_atomic_rename else 1
        )
        if last_batch := Journal(self / "batches").last():
            self._bring_into_view(last_batch)
        batch_iter = self._admissions(poll_seconds)
        if not (self / "current").child_names():
            next(batch_iter, None)
        while True:
            with self._running(start_jobs) as queries:
                _process_all_available(queries)
                for _ in islice(batch_iter, batches_per_run - 1):
                    _process_all_available(queries)
            for name in (self / "current").child_names():
                (self / "current" / name).merge_into(self / "archive" / name)
            if next(batch_iter, None) is None:
                return queries

    def archived_lines(self) -> DataFrame:
        """Return the lines that all jobs have committed, which can be used to backfill a new job."""
        reader = self.spark.read.schema(schemas.LOG_LINES_SCHEMA)
        lines_df = reader.parquet(
            (self / "archive").make_folder().path, recursiveFileLookup=True
        )
        return lines_df.where(~F.col("job").eqNullSafe(_END_OF_INPUT))

    @contextmanager
    def _running(self, start_jobs: StartJobs) -> Iterator[list[StreamingQuery]]:
        reader = self.spark.readStream.schema(schemas.LOG_LINES_SCHEMA).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        current_dir = (self / "current").make_folder()
        started = start_jobs(reader.parquet(current_dir.path, recursiveFileLookup=True))
        queries = [started] if isinstance(started, StreamingQuery) else list(started)
        try:
            active_ids = {query.id for query in queries}
            registered_ids = (self / "followers").child_names()
            if missing_ids := sorted(set(registered_ids) - active_ids):
                raise ValueError(
                    f"The queries {missing_ids} also follow {self.path} and would miss lines. Start "
                    "them too, or retire them by removing their files from its folder followers"
                )
            for query_id in active_ids.difference(registered_ids):
                (self / "followers" / query_id).write_pieces([])
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _admissions(self, poll_seconds: float | None) -> Iterator[dict]:
        """Lazily publish one batch per iteration and yield its journal entry."""
        max_bytes = (
            self.max_batch_bytes
            or _BATCH_BYTES_PER_TASK * get_shuffle_partitions(self.spark)
        )
        batch_journal = Journal(self / "batches")
        batch = batch_journal.last() or {"number": -1, "next": (0, 0)}
        while True:
            files, total_bytes = [], 0
            for file, size, next_offset in islice(
                self._files_from(*batch["next"]), self.max_batch_files
            ):
                if files and total_bytes + size > max_bytes:
                    break
                files.append(file)
                total_bytes = total_bytes + size
                end_offset = next_offset
            if files:
                batch = {
                    "number": batch["number"] + 1,
                    "files": files,
                    "next": end_offset,
                }
                batch_journal.append(batch)
                self._bring_into_view(batch)
                yield batch
            elif poll_seconds is None:
                return
            else:
                sleep(poll_seconds)

    def _files_from(
        self, delivery_offset: int, file_offset: int
    ) -> Iterator[tuple[str, int, tuple]]:
        """Yield (file, size, next offset) for each manifest file, starting at the given offset."""
        for delivery_index in count(delivery_offset):
            if (delivery := Journal(self / "manifest").get(delivery_index)) is None:
                return
            for next_file_index, (file, size) in enumerate(
                delivery["files"][file_offset:], file_offset + 1
            ):
                yield file, size, (delivery_index, next_file_index)
            file_offset = 0

    def _bring_into_view(self, batch: dict) -> None:
        """Stage a batch's files and publish them together. Completed steps are skipped on retry."""
        name = f"batch-{batch['number']:012d}"
        staging_dir = self / "gathering" / name
        for file in batch["files"]:
            pending_file = self / "waiting" / file
            pending_file.merge_into(staging_dir / pending_file.name)
        staging_dir.merge_into(self / "current" / name)


def _process_all_available(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()


def replay(
    log_df: DataFrame,
    inbox: Inbox,
    start_jobs: StartJobs,
    min_batches: int = 3,
    ends_input: bool = True,
) -> None:
    """Run streaming jobs over a stored log, in ingestion order and in bounded batches.

    This backfills the jobs' tables and resumes where it left off if called after an interruption.
    Set `ends_input` to False if the jobs will continue with live data afterwards.
    """
    lines_per_batch = max(log_df.count(), 1) / min_batches
    parallelism = log_df.sparkSession.sparkContext.defaultParallelism
    files_for_parallelism = min(
        parallelism, math.ceil(lines_per_batch / _MIN_FILE_LINES)
    )
    files_per_batch = max(
        files_for_parallelism, math.ceil(lines_per_batch / _MAX_FILE_LINES)
    )
    inbox.deliver("replay", log_df, ends_input, parts=min_batches * files_per_batch)
    replace(inbox, max_batch_files=min(files_per_batch, inbox.max_batch_files)).follow(
        start_jobs
    )
