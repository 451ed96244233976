from __future__ import annotations

import csv
import json

import pytest

from roamtrace.cli import main
from roamtrace.streaming.events import read_events, read_last_positions
from roamtrace.streaming.inbox import Inbox
from tests.comparing import query_duckdb, collect_sorted_rows
from tests.made_up import make_log_rows, write_data_folder
from tests.test_visits import LOG, EXPECTED_REPORT


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command on the handwritten test log; `{name}` expands to that table's path."""
    write_data_folder(tmp_path, syslog_lines=make_log_rows(LOG))
    table_paths = {path.stem: path for path in tmp_path.iterdir()}
    return lambda command: main(
        [arg.format(tmp=tmp_path, **table_paths) for arg in command.split()]
    )


def test_export_report(run, tmp_path):
    with open(tmp_path / "week.csv", "w", newline="", encoding="utf-8") as file:
        export_rows = [
            (seconds, text.replace("site_", "hall_")) for seconds, text in LOG
        ]
        csv.writer(file).writerows([("Time", "Line"), *export_rows])
    run(
        "export-report --exports {tmp} --zones {zones} --access-points {access_points}"
        " --host-prefix hall --output {tmp}/out"
    )
    assert (
        json.loads((tmp_path / "out" / "report.json").read_text(encoding="utf-8"))
        == EXPECTED_REPORT
    )


def test_live_job_uses_upserted_registry(spark, run, tmp_path, capsys):
    run(
        "upsert-registry --log {syslog_lines} --registry {device_registry} --output {tmp}/owners"
    )
    assert "inserted" in capsys.readouterr().out
    run(
        "live-positions --log {syslog_lines} --inbox {tmp}/inbox --registry {tmp}/owners"
        " --access-points {access_points} --output {tmp}/out"
    )
    positions = read_last_positions(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(positions, "user_id", "zone", "connected") == [
        ("bb:01", "C", True),
        ("dd:01", "A", True),
        ("kim", "6", False),
        ("lee", "I", True),
    ]


def test_live_jobs_share_inbox_and_reconcile_with_batch(spark, run, tmp_path):
    common_args = "--access-points {access_points} --output {tmp}/out"
    run("deliver --log {syslog_lines} --inbox {tmp}/other --name monday")
    assert Inbox(spark, f"{tmp_path}/other").has("monday")
    run(
        "live --jobs flows events --log {syslog_lines} --inbox {tmp}/inbox"
        " --registry {device_registry} " + common_args
    )
    assert not read_events(spark, f"{tmp_path}/out").isEmpty()
    run("flows --log {syslog_lines} " + common_args)
    run(
        "reconcile --live-flows {tmp}/out/live_flows --flows {tmp}/out/flows --output {tmp}/out"
    )
    expected = collect_sorted_rows(
        query_duckdb("reconcile_live_flows", str(tmp_path)), "user_id", "status"
    )
    mismatches = spark.read.parquet(f"{tmp_path}/out/disagreeing_flows")
    assert collect_sorted_rows(mismatches, "user_id", "status") == [
        row for row in expected if row[1] != "same"
    ]


def test_builds_report_from_plain_text_with_default_building(run, tmp_path):
    (tmp_path / "syslog").write_text("\n".join(text for _, text in LOG))
    run(
        "text-flows --text {tmp}/syslog --access-points {access_points} --output {tmp}/out"
    )
    run("report --flows {tmp}/out/flows --output {tmp}/out")
    report = json.loads((tmp_path / "out" / "report.json").read_text(encoding="utf-8"))
    assert report["hub_zones"] == {"1층 계단쪽 공간": 2, "화장실 앞 복도": 1}
    assert report["zone_first_visits"][0] == {
        "zone": "1.5층 출입구",
        "first_visit_count": 1,
    }


def test_builtin_query_writes_output_under_query_name(spark, run, tmp_path):
    run("query --query device_identities --tables {tmp} --output {tmp}/out")
    result = spark.read.parquet(f"{tmp_path}/out/device_identities")
    assert collect_sorted_rows(result, "user_id") == [("kim",), ("lee",), ("lee",)]


def test_zone_model_argument_is_required(run):
    with pytest.raises(SystemExit, match="--access-points or --bundle"):
        run("flows --log {syslog_lines} --output {tmp}/out")
