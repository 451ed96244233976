"""Tests that the inbox delivers lines to jobs exactly once, in ingest order, despite crashes."""

from __future__ import annotations

import time
from itertools import count
from pathlib import Path

import pytest

from roamtrace.storage.files import Journal, Location
from roamtrace.storage.outputs import OutputFolder
from roamtrace.streaming.batches import for_each_batch
from roamtrace.streaming.inbox import Inbox, replay
from tests.comparing import collect_sorted_rows


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


class RecordingJob:
    """A job that records each batch's lines and the number of files visible to Spark at the time."""

    def __init__(self, spark, folder: Path, name: str = "recorder"):
        self.output = OutputFolder(spark, str(folder))
        self.name = name
        self.batches, self.listed = {}, []

    def __call__(self, stream):
        return for_each_batch(stream, self.output, self.name, self.record)

    def record(self, batch_df, batch_id: int) -> None:
        self.batches[batch_id] = sorted(
            row.seq for row in batch_df.dropna(subset="seq").collect()
        )
        self.listed.append(
            len(list(Path(self.output.root).glob("inbox/current/*/part-*")))
        )

    @property
    def lines(self) -> list[int]:
        return [seq for _, batch in sorted(self.batches.items()) for seq in batch]


def lines(spark, start: int, stop: int):
    """Build log lines whose `seq` equals their ingest time, newest first."""
    return spark.range(stop - 1, start - 1, -1, 1).selectExpr(
        "id AS seq",
        "id AS ingest_ns",
        "'syslog_raw' AS job",
        "'host' AS host",
        "'text' AS line",
    )


def test_file_listing_does_not_grow_with_history(spark, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/inbox", max_batch_files=2, batches_per_run=3)
    job = RecordingJob(spark, tmp_path)
    for day in range(3):
        inbox.deliver(f"day {day}", lines(spark, 90 * day, 90 * day + 90), parts=9)
        inbox.follow(job)
    assert job.lines == list(range(270))
    assert len(job.listed) == 15 and max(job.listed) == 6
    assert not list(tmp_path.glob("inbox/current/*"))
    assert collect_sorted_rows(inbox.archived_lines(), "seq") == [
        (seq,) for seq in range(270)
    ]


def test_delivery_is_idempotent_by_name_after_archiving(spark, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/inbox")
    job = RecordingJob(spark, tmp_path)
    for _ in range(2):
        for seq, name in enumerate(["z", "../12:00", "empty", "a"]):
            inbox.deliver(name, lines(spark, seq, seq + (name != "empty")))
        inbox.follow(job)
    assert job.batches == {0: [0, 1, 3]}


def test_crash_at_any_move_does_not_lose_or_duplicate_lines(
    spark, tmp_path, monkeypatch
):
    original_move = Location._move_to
    for crash_at in count():
        folder, move_counter = tmp_path / str(crash_at), count()
        inbox = Inbox(spark, f"{folder}/inbox", max_batch_files=2)
        job = RecordingJob(spark, folder)

        def run() -> None:
            inbox.deliver("only", lines(spark, 0, 30), parts=3)
            inbox.follow(job)

        def move_or_crash(source: Location, target: Location) -> None:
            if next(move_counter) == crash_at:
                raise SimulatedCrash
            original_move(source, target)

        monkeypatch.setattr(Location, "_move_to", move_or_crash)
        try:
            run()
            break
        except SimulatedCrash:
            run()
        assert job.lines == list(range(30)), crash_at
        assert len(list(folder.glob("inbox/archive/*/part-*"))) == 3
    assert crash_at == 10


def test_order_is_preserved_with_non_atomic_folder_moves(spark, tmp_path, monkeypatch):
    """Simulate an object store: the newest file may appear first, and a move may fail partway."""
    original_move = Location._move_to
    move_counter = count()

    def move_file_by_file(source: Location, target: Location) -> None:
        if not Path(source.path).is_dir():
            return original_move(source, target)
        for name in reversed(source.child_names()):
            original_move(source / name, target.make_folder() / name)
            time.sleep(0.1)
            if next(move_counter) == 6:
                raise SimulatedCrash
        Path(source.path).rmdir()

    monkeypatch.setattr(Location, "scheme", "s3a")
    monkeypatch.setattr(Location, "_move_to", move_file_by_file)
    inbox = Inbox(spark, f"{tmp_path}/inbox", max_batch_files=3)
    job = RecordingJob(spark, tmp_path)
    inbox.deliver("only", lines(spark, 0, 90), parts=9)
    with pytest.raises(SimulatedCrash):
        inbox.follow(job)
    inbox.follow(job)
    assert len(job.batches) == 3 and job.lines == list(range(90))


def test_lines_are_not_archived_until_all_jobs_consume_them(spark, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/inbox")
    first_job, second_job = (
        RecordingJob(spark, tmp_path, name) for name in ("first", "second")
    )
    inbox.deliver("1", lines(spark, 0, 3))
    inbox.follow(lambda stream: [first_job(stream), second_job(stream)])
    inbox.deliver("2", lines(spark, 3, 6))
    with pytest.raises(ValueError, match="would miss lines"):
        inbox.follow(first_job)
    assert not spark.streams.active
    inbox.follow(lambda stream: [first_job(stream), second_job(stream)])
    assert first_job.lines == second_job.lines == list(range(6))


def test_job_resumes_after_replay_and_polls_for_deliveries(
    spark, tmp_path, monkeypatch
):
    inbox = Inbox(spark, f"{tmp_path}/inbox")
    job = RecordingJob(spark, tmp_path)
    replay(lines(spark, 0, 30), inbox, job, ends_input=False)

    def deliver_between_polls(seconds: float) -> None:
        if inbox.has("later"):
            raise SimulatedCrash
        inbox.deliver("later", lines(spark, 30, 35))

    monkeypatch.setattr("roamtrace.streaming.inbox.sleep", deliver_between_polls)
    with pytest.raises(SimulatedCrash):
        inbox.follow(job, poll_seconds=1)
    assert len(job.batches) == 4 and job.lines == list(range(35))


def test_journal_finds_last_entry_without_listing_files(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Location, "child_names")
    journal = Journal(Location(spark, str(tmp_path)))
    assert journal.last() is None
    for number in range(20):
        journal.append({"number": number})
        assert (journal.count(), journal.last()) == (number + 1, {"number": number})
