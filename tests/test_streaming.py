"""Verify that streaming results are independent of batch boundaries, restarts and replays."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from roamtrace import schemas
from roamtrace.functions.times import seconds_to_micros
from roamtrace.storage.files import Location
from roamtrace.storage.outputs import OutputFolder
from roamtrace.streaming.batches import get_job_state
from roamtrace.streaming.counts import (
    ingest_outcomes,
    read_active_users,
    read_zone_congestion,
    start_active_users,
    start_log_ingest,
    start_zone_congestion,
)
from roamtrace.streaming.events import (
    read_events,
    read_last_positions,
    start_events,
    start_last_positions,
)
from roamtrace.streaming.inbox import Inbox, replay
from roamtrace.streaming.visits import (
    LIVE_RULES,
    WatermarkAdvance,
    _advance_flows,
    read_flows,
    read_zone_moves,
    start_flows,
    start_zone_moves,
)
from tests.comparing import (
    assert_same_rows,
    query_duckdb,
    read_table,
    collect_sorted_rows,
)
from tests.made_up import (
    SECONDS_PER_DAY,
    edge_case_log,
    make_dataframe,
    local_time_at,
    make_log_rows,
    on_time_entry,
)

# Job name -> (start function, number of inputs taken from (registry, zone model), result reader).
JOBS = {
    "stream_log_ingest": (start_log_ingest, 0, ingest_outcomes),
    "stream_active_users": (start_active_users, 1, read_active_users),
    "stream_zone_congestion": (start_zone_congestion, 2, read_zone_congestion),
    "stream_events": (start_events, 2, read_events),
    "stream_last_position": (start_last_positions, 2, read_last_positions),
    "stream_zone_moves": (start_zone_moves, 2, read_zone_moves),
    "stream_flows": (start_flows, 2, read_flows),
}


class StreamingJobRunner:
    """Test harness that restarts a streaming job for each delivery and stops it afterwards."""

    def __init__(self, spark, name, inputs, output_dir):
        self.spark, self.output = spark, str(output_dir)
        self.inbox = Inbox(spark, f"{output_dir}/inbox")
        start_job, input_count, self.read = JOBS[name]
        self.start = lambda stream: start_job(
            stream, *inputs[:input_count], self.output
        )
        self.deliveries = 0
        self.state_rows = 0

    def feed(self, rows, last=False):
        self.deliveries += 1
        self.inbox.deliver(
            str(self.deliveries),
            make_dataframe(self.spark, rows, schemas.LOG_LINES_SCHEMA),
            last,
        )
        self.resume()

    def resume(self):
        progress = [query.lastProgress for query in self.inbox.follow(self.start)]
        operators = [
            operator for batch in progress for operator in batch.stateOperators
        ]
        self.state_rows = sum(operator.numRowsTotal for operator in operators)

    def result(self):
        return self.read(self.spark, self.output)

    def carried(self, job_name: str, table_name: str):
        state = get_job_state(OutputFolder(self.spark, self.output), job_name).current()
        return self.spark.read.parquet((state / table_name).path)


@pytest.fixture
def live_job(spark, awkward_dir, lookup, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    registry_df = read_table(spark, awkward_dir, "device_registry")
    return lambda name: StreamingJobRunner(spark, name, (registry_df, lookup), tmp_path)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    live_job, awkward_dir, name
):
    job = live_job(name)
    log_rows = sorted(edge_case_log(), key=lambda row: row[1])
    for batch_rows in (log_rows[:900], log_rows[900:1_300], log_rows[1_300:-200]):
        job.feed(batch_rows)
    assert not job.result().isEmpty()
    assert job.state_rows < 100
    job.feed(log_rows[-200:], last=True)
    assert_same_rows(job.result(), query_duckdb(name, awkward_dir))


@pytest.mark.parametrize("name", ["stream_flows", "stream_zone_moves"])
def test_hot_key_splitting_preserves_results(
    live_job, awkward_dir, split_hot_keys, name
):
    job = live_job(name)
    log_rows = sorted(edge_case_log(), key=lambda row: row[1])
    job.feed(log_rows[:1_100])
    job.feed(log_rows[1_100:], last=True)
    assert_same_rows(job.result(), query_duckdb(name, awkward_dir))


def test_salted_join_for_large_registry_preserves_results(
    spark, live_job, awkward_dir, monkeypatch
):
    monkeypatch.setattr("roamtrace.streaming.counts._MAX_BROADCAST_DEVICES", 0)
    job = live_job("stream_active_users")
    log_df = read_table(spark, awkward_dir, "syslog_lines")
    for _ in range(2):
        replay(log_df, job.inbox, job.start, min_batches=1)
    assert_same_rows(job.result(), query_duckdb("stream_active_users", awkward_dir))


def test_state_is_evicted_for_closed_visits_and_bounded_for_open_visits(live_job):
    short_visit = [on_time_entry(seconds, mac="bb:01") for seconds in (0, 60)]
    open_visit = [
        on_time_entry(seconds, ap=5 + seconds // 4_000)
        for seconds in range(0, 10_000, 100)
    ]
    job = live_job("stream_flows")
    job.feed(make_log_rows(short_visit + open_visit))
    assert collect_sorted_rows(job.result(), "user_id", "end_time") == [
        ("bb:01", local_time_at(60))
    ]
    assert (
        collect_sorted_rows(job.carried("live_flows", "events"), "user_id")
        == [("aa:01",)] * 9
    )
    job.feed([], last=True)
    assert collect_sorted_rows(job.result(), "user_id", "zone_flow") == [
        ("aa:01", "I → J → K"),
        ("bb:01", "C"),
    ]


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
def test_interrupted_batch_is_counted_exactly_once(live_job, monkeypatch, committed):
    job = live_job("stream_zone_moves")
    log_rows = make_log_rows(
        on_time_entry(seconds, ap=5 + seconds // 100 % 2)
        for seconds in range(0, 3_000, 100)
    )
    job.feed(log_rows[:15])
    original_write_text = Location.write_text

    def fail_on_commit(location: Location, text: str) -> None:
        is_commit = "/state/" in location.path
        if committed or not is_commit:
            original_write_text(location, text)
        if is_commit:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "write_text", fail_on_commit)
        job.feed(log_rows[15:], last=True)
    job.resume()
    assert collect_sorted_rows(job.result(), "from_zone", "moves") == [
        ("I", 15),
        ("J", 14),
    ]
    assert job.carried("zone_moves", "recent").isEmpty()


def test_late_events_out_of_ingest_order_are_quarantined(spark, live_job):
    job = live_job("stream_zone_moves")
    log_rows = make_log_rows(
        [on_time_entry(5_000), on_time_entry(0, ap=5), on_time_entry(4_900, ap=5)]
    )
    job.feed(log_rows[:1])
    job.feed(log_rows[1:], last=True)
    assert collect_sorted_rows(job.result(), "from_zone", "to_zone", "moves") == [
        ("I", "C", 1)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.output}/overtaken/zone_moves"), "seq"
    ) == [(2,)]


def test_positions_are_written_only_for_users_in_batch(spark, live_job, tmp_path):
    job = live_job("stream_last_position")
    log_rows = make_log_rows(
        [on_time_entry(0, mac="bb:01"), on_time_entry(0), on_time_entry(9, 5)]
    )
    job.feed(log_rows[:2])
    files_before = set(tmp_path.glob("positions/*/rows/*.parquet"))
    job.feed(log_rows[2:])
    files_after = set(tmp_path.glob("positions/*/rows/*.parquet"))
    assert files_before < files_after
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, files_after - files_before)), "user_id"
    ) == [("aa:01",)]
    assert collect_sorted_rows(job.result(), "user_id", "zone") == [
        ("aa:01", "I"),
        ("bb:01", "C"),
    ]


@pytest.mark.parametrize("name", ["stream_zone_moves", "stream_zone_congestion"])
def test_backlog_is_processed_in_bounded_batches(
    spark, live_job, awkward_dir, configure, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    job = live_job(name)
    log_rows = sorted(edge_case_log(), key=lambda row: row[1])
    job.inbox = Inbox(spark, job.inbox.path, max_batch_bytes=1)
    job.inbox.deliver(
        "waiting",
        make_dataframe(spark, log_rows[:1_200][::-1], schemas.LOG_LINES_SCHEMA),
    )
    job.feed(log_rows[1_200:][::-1], last=True)
    assert len(list(Path(job.output).glob("checkpoints/*/commits/[0-9]*"))) >= 4
    assert_same_rows(job.result(), query_duckdb(name, awkward_dir))


@pytest.mark.parametrize("name", ["stream_flows", "stream_zone_congestion"])
def test_file_mtimes_do_not_affect_results_when_delivery_spans_batches(
    spark, live_job, awkward_dir, name
):
    job = live_job(name)
    job.inbox = Inbox(spark, job.inbox.path, max_batch_bytes=1, batches_per_run=3)
    job.inbox.deliver(
        "all", read_table(spark, awkward_dir, "syslog_lines"), last=True, parts=4
    )
    files = sorted(Path(job.inbox.path).glob("waiting/*/part-*"))
    for file, days in zip(files, [9_000, 20_000, 10, 500], strict=True):
        os.utime(file, (days * SECONDS_PER_DAY, days * SECONDS_PER_DAY))
    job.resume()
    assert len(list(Path(job.inbox.path).glob("archive/batch-*"))) == 4
    assert not Path(job.output, "overtaken").exists()
    assert_same_rows(job.result(), query_duckdb(name, awkward_dir))


def test_trained_model_receives_already_parsed_events(spark, lookup, tmp_path):
    plans = []

    class SpyModel:
        def add_zones(self, readings_df):
            plans.append(readings_df._jdf.queryExecution().optimizedPlan().toString())
            return lookup.add_zones(readings_df)

    log_df = make_dataframe(
        spark,
        make_log_rows([on_time_entry(0), on_time_entry(60), on_time_entry(120)]),
        schemas.LOG_LINES_SCHEMA,
    )
    registry_df = make_dataframe(spark, [], schemas.DEVICE_REGISTRY_SCHEMA)
    output_dir = str(tmp_path)
    inbox = Inbox(spark, f"{output_dir}/inbox")
    replay(
        log_df,
        inbox,
        lambda stream: start_events(stream, registry_df, SpyModel(), output_dir),
    )
    assert collect_sorted_rows(read_events(spark, output_dir), "zone") == [("C",)] * 3
    assert plans and "regexp_extract" not in "".join(plans)


def test_state_update_shuffles_only_trailing_events(spark, lookup, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Each hour, a new user produces ten association events, one minute apart.
    start = "timestamp_ntz'1970-01-01'"
    events_df = spark.range(1_000).selectExpr(
        "id AS seq",
        "string(id div 10) AS user_id",
        "string(id div 10) AS client_mac",
        f"timestampadd(MINUTE, id div 10 * 60 + id % 10, {start}) AS local_time",
        "'association' AS event_type",
        "'member' AS user_type",
        "'ap1' AS ap_name",
        "5 AS band",
        "50d AS rssi",
    )
    state = {}
    next_snapshot = SimpleNamespace(replace=state.setdefault)
    watermark = seconds_to_micros((99 * 60 + 8.5) * 60)
    _advance_flows(
        WatermarkAdvance(events_df, 0, watermark, None, next_snapshot),
        lookup,
        LIVE_RULES,
    )

    # Both open visits retain their last two processed associations; one more is past the watermark.
    assert sorted(row.seq for row in state["events"].collect()) == [
        988,
        989,
        997,
        998,
        999,
    ]
    plan_node = state["events"]._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 12
