"""Tests that loads avoid unnecessary rebuilds, reads and writes. All users are synthetic."""

from __future__ import annotations

import threading

from pyspark.sql import functions as F

from roamtrace.plans.incremental import IncrementalFlows
from roamtrace.storage.outputs import LayeredTable, Snapshots
from tests.comparing import collect_sorted_rows
from tests.made_up import SECONDS_PER_DAY, local_time_at, make_log_df, on_time_entry


def make_visit_entries(start: float, **fields) -> list[tuple]:
    return [on_time_entry(start, **fields), on_time_entry(start + 60, **fields)]


def feed(table: IncrementalFlows, entries: list[tuple]) -> None:
    load_id = len(table.finished_loads())
    log_df = make_log_df(table.spark, entries).withColumn(
        "seq", F.col("seq") + 1_000 * load_id
    )
    table.load(str(load_id), log_df)


def read_last_written(
    table: IncrementalFlows, table_name: str, metadata_key: str, column: str
) -> list:
    layer = (
        Snapshots(table.spark, f"{table.root}/state").current().notes[metadata_key][-1]
    )
    df = table.spark.read.parquet(f"{table.root}/{table_name}/{layer}/rows")
    return [value for (value,) in collect_sorted_rows(df, column)]


def spans(table: IncrementalFlows) -> list[tuple]:
    return [
        (
            flow,
            (start - local_time_at(0)).total_seconds(),
            (end - local_time_at(0)).total_seconds(),
        )
        for flow, start, end in collect_sorted_rows(
            table.flows(), "flow", "start_time", "end_time"
        )
    ]


def test_in_order_load_does_not_read_history_or_rewrite_closed_flows(
    spark, lookup, tmp_path
):
    table = IncrementalFlows(spark, str(tmp_path), lookup)
    lee_entries = make_visit_entries(0, mac="bb:01", identity="lee")
    feed(
        table,
        [
            *make_visit_entries(0, identity="kim"),
            on_time_entry(SECONDS_PER_DAY),
            *make_visit_entries(2 * SECONDS_PER_DAY),
            *lee_entries,
        ],
    )
    # Corrupt these files so that the next load fails if it reads any of them.
    for path in (tmp_path / "loads").rglob("*.parquet"):
        path.write_bytes(b"no longer a Parquet file")

    feed(
        table,
        [
            on_time_entry(2 * SECONDS_PER_DAY + 120),
            *make_visit_entries(3 * SECONDS_PER_DAY),
        ],
    )
    assert spans(table) == [
        ("kim_flow01", 0, 60),
        ("kim_flow03", 2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY + 120),
        ("kim_flow04", 3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY + 60),
        ("lee_flow01", 0, 60),
    ]
    assert read_last_written(table, "flows", "layers", "flow") == [
        "kim_flow03",
        "kim_flow04",
    ]
    assert read_last_written(table, "devices", "devices", "client_mac") == []
    open_event_times = read_last_written(
        table, "open_events", "open_events", "local_time"
    )
    assert open_event_times == [
        local_time_at(3 * SECONDS_PER_DAY),
        local_time_at(3 * SECONDS_PER_DAY + 60),
    ]


def test_late_lines_and_device_reassignments_rebuild_from_preceding_flow(
    spark, lookup, tmp_path
):
    table = IncrementalFlows(spark, str(tmp_path), lookup)
    kim_entries = [
        entry
        for start in (0, SECONDS_PER_DAY, SECONDS_PER_DAY + 1_000, 2 * SECONDS_PER_DAY)
        for entry in make_visit_entries(start, identity="kim")
    ]
    lee_entries = [
        entry
        for start in (0, SECONDS_PER_DAY, 3 * SECONDS_PER_DAY)
        for entry in make_visit_entries(start, mac=None, identity="lee")
    ]
    feed(
        table,
        [
            *kim_entries,
            *lee_entries,
            *make_visit_entries(2 * SECONDS_PER_DAY, mac=None),
        ],
    )

    late_entry = on_time_entry(SECONDS_PER_DAY + 500, identity="kim")
    feed(
        table,
        [
            late_entry,
            on_time_entry(4 * SECONDS_PER_DAY, mac=None, identity="park", rssi=None),
        ],
    )
    assert spans(table) == [
        ("kim_flow01", 0, 60),
        ("kim_flow02", SECONDS_PER_DAY, SECONDS_PER_DAY + 1_060),
        ("kim_flow03", 2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY + 60),
        ("lee_flow01", 0, 60),
        ("lee_flow02", SECONDS_PER_DAY, SECONDS_PER_DAY + 60),
        ("lee_flow03", 3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY + 60),
        ("park_flow01", 2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY + 60),
    ]
    assert not {"kim_flow01", "lee_flow01"} & {
        *read_last_written(table, "flows", "layers", "flow")
    }


def test_load_writes_three_tables_concurrently(spark, lookup, monkeypatch, tmp_path):
    barrier = threading.Barrier(3, timeout=60)
    original_replace_keys = LayeredTable.replace_keys

    def replace_keys_after_barrier(table: LayeredTable, *args) -> list[str]:
        if table.key == "user_id":
            barrier.wait()
        return original_replace_keys(table, *args)

    monkeypatch.setattr(LayeredTable, "replace_keys", replace_keys_after_barrier)
    table = IncrementalFlows(spark, str(tmp_path), lookup)
    feed(table, make_visit_entries(0))
    assert spans(table) == [("aa:01_flow01", 0, 60)]
