"""Helpers for small files and directories on any file system Spark is configured to use."""

from __future__ import annotations

import json
import threading
import time
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

_created_in_this_run: set[str] = set()

_REPLACED = "_replaced"
_INCOMING = "incoming-"

# Prevents a thread from mistaking another thread's in-progress swap for an interrupted one.
_swap_lock = threading.Lock()


@dataclass(frozen=True)
class Location:
    """A Hadoop file system path, with file operations that the DataFrame API does not provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._hadoop_path.getParent().toString() or ".")

    @property
    def scheme(self) -> str:
        return self._file_system.getUri().getScheme()

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def child_names(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def child_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file in this directory, keyed by name."""
        statuses = self._file_system.listStatus(self._hadoop_path)
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def unique_child(self, prefix: str) -> Location:
        """Return a unique child path and register it as safe for this run to delete."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        _created_in_this_run.add(child.path)
        return child

    def discard(self) -> None:
        """Delete this path if it came from `unique_child` in this run; otherwise do nothing."""
        if self.path in _created_in_this_run:
            _created_in_this_run.remove(self.path)
            self._file_system.cancelDeleteOnExit(self._hadoop_path)
            self._file_system.delete(self._hadoop_path, True)

    def discard_at_exit(self) -> None:
        """Like `discard`, but deferred until the Spark application exits."""
        if self.path in _created_in_this_run:
            self._file_system.deleteOnExit(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a UTF-8 file atomically, so readers never see partial content."""
        with self.drafted() as staging:
            staging.write_pieces([text])

    def write_pieces(self, chunks: Iterable[str]) -> None:
        """Stream text chunks to a new UTF-8 file."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            for chunk in chunks:
                stream.write(chunk.encode("utf-8"))
        finally:
            stream.close()

    def merge_into(self, target: Location) -> None:
        """Move this file or directory to `target`, resuming an interrupted move if necessary."""
        if not self.exists():
            return
        if not target.exists():
            target.parent.make_folder()
            self._move_to(target)
        elif self._file_system.getFileStatus(self._hadoop_path).isDirectory():
            for name in self.child_names():
                (self / name).merge_into(target / name)

    @contextmanager
    def drafted(self) -> Iterator[Location]:
        """Yield a hidden staging path that is moved to this location if the block succeeds."""
        staging = self.parent.unique_child("_draft")
        try:
            yield staging
            self.replace_with(staging)
        finally:
            staging.discard()

    def replace_with(self, source: Location) -> None:
        """Replace this path with the fully written file or directory at `source`.

        This run does not own the existing data, so it is archived rather than deleted. It moves to
        the sibling `_replaced` directory, which Spark ignores, subject to the site's retention
        policy. The new version is staged there first, so `recover` can finish an interrupted swap.
        """
        self.parent.recover()
        if self.exists():
            incoming = (
                self.parent / _REPLACED
            ).make_folder() / f"{_INCOMING}{self.name}"
            with _swap_lock:
                source._move_to(incoming)
                self._finish_swap(incoming)
        else:
            source._move_to(self)

    def recover(self) -> None:
        """Complete any swaps in this directory left pending by an interrupted run."""
        pending_glob = (self / _REPLACED / f"{_INCOMING}*")._hadoop_path
        with _swap_lock:
            for status in self._file_system.globStatus(pending_glob) or []:
                name = status.getPath().getName()
                (self / name.removeprefix(_INCOMING))._finish_swap(
                    self / _REPLACED / name
                )

    def _finish_swap(self, incoming: Location) -> None:
        if self.exists():
            self._move_to(incoming.parent / f"{time.time_ns()}-{self.name}")
        incoming._move_to(self)

    def _move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")


@dataclass(frozen=True)
class Journal:
    """A single-writer, append-only log of small JSON entries, indexed from 0.

    Entries are looked up by index, so no directory listing is needed as the journal grows.
    """

    folder: Location

    def _file(self, index: int) -> Location:
        return self.folder / f"{index // 1000:09d}" / f"{index % 1000:03d}.json"

    def count(self) -> int:
        """Count the entries using exponential search followed by binary search."""
        low, high = 0, 0
        while self._file(high).exists():
            low, high = high + 1, 2 * high + 1
        return bisect_left(
            range(high), True, low, key=lambda i: not self._file(i).exists()
        )

    def get(self, index: int) -> dict | None:
        file = self._file(index)
        return json.loads(file.read_text()) if file.exists() else None

    def last(self) -> dict | None:
        return self.get(count - 1) if (count := self.count()) else None

    def append(self, entry: dict) -> None:
        self._file(self.count()).write_text(json.dumps(entry))
