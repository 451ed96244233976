"""Test sessionization and reporting against hand-computed results for a log covering every rule."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from roamtrace import schemas
from roamtrace.config import MEMBER, VISITOR, SiteRules
from roamtrace.plans.events import build_user_events
from roamtrace.plans.flows import flow_name, summarize_flows
from roamtrace.queries.reports import publish_report, usage_report_document
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    make_dataframe,
    make_log_line,
    local_time_at,
    make_log_df,
    on_time_entry,
    write_data_folder,
)

# All accounts and addresses are synthetic.
LOG = [
    on_time_entry(
        0, 1, rssi=15
    ),  # outside; user ID is backfilled from the login a day later
    on_time_entry(5, 2),  # a retry
    on_time_entry(10, 2),  # kept, since retries do not reset the debounce window
    on_time_entry(60, 5),  # an access point spike
    on_time_entry(120, 2),
    on_time_entry(720, 3),  # exactly the session gap
    on_time_entry(727.5, 7),  # exactly the debounce gap
    on_time_entry(1_321, 8, vap="0"),  # 601 seconds after the last kept association
    on_time_entry(
        91_321.5, 4, "disassociation", rssi=35
    ),  # joins the session 25 hours later
    on_time_entry(91_400, 4, "auth", identity="kim@example.org", rssi=None),
    on_time_entry(
        3_500, 1, "disassociation", "bb:01", vap="0"
    ),  # before any association
    on_time_entry(3_600, 1, mac="bb:01", rssi=10, vap="0"),  # at the minimum RSSI
    on_time_entry(3_700, 7, mac="bb:01", rssi=9, vap="0"),  # below the minimum RSSI
    on_time_entry(3_900, 2, mac="bb:01", vap="0"),
    on_time_entry(54_000, 2, mac="cc:01", identity="lee@example.org"),
    on_time_entry(
        54_020, 3, mac="cc:02", identity="lee@example.net"
    ),  # a second device, not a spike
    on_time_entry(54_040, 2, mac="cc:01"),
    on_time_entry(54_060, 7, mac="cc:01", band=2),  # a band spike
    on_time_entry(54_080, 5, mac="cc:01"),
    on_time_entry(100, 1, mac="dd:01", vap="0"),  # a zero-duration visit
    (200, make_log_line(None, 1, mac="dd:01", vap="0")),
]

IN, OUT = "외부 → 내부", "내부 → 외부"
FLOWS = [
    (
        "bb:01_flow01",
        "bb:01",
        local_time_at(3_600),
        local_time_at(3_900),
        VISITOR,
        "1 → C",
        IN,
        "00:05:00",
    ),
    (
        "kim_flow01",
        "kim",
        local_time_at(0),
        local_time_at(720),
        MEMBER,
        "1 → C → E",
        IN,
        "00:12:00",
    ),
    (
        "kim_flow02",
        "kim",
        local_time_at(1_321),
        local_time_at(91_321.5),
        MEMBER,
        "L → 6",
        OUT,
        "01:00:00",
    ),
    (
        "lee_flow01",
        "lee",
        local_time_at(54_000),
        local_time_at(54_080),
        MEMBER,
        "C → E → C → I",
        "내부",
        "00:01:20",
    ),
]


def key_by_zone_label(**values: object) -> dict[str, object]:
    """Key the values by zone or path label; `_1C` denotes the path from zone 1 to zone C."""
    return {
        " → ".join(f"구역 {zone}" for zone in codes.lstrip("_")): value
        for codes, value in values.items()
    }


EXPECTED_REPORT = {
    "duration_distribution": {"0~5분": 1, "5~15분": 2, "15~30분": 0, "30분 이상": 1},
    "zone_avg_duration": key_by_zone_label(_6=90_000.5, C=300.0, E=720.0, I=80.0),
    "zone_hour_flow": {
        "0": key_by_zone_label(_1=0, _6=0, C=2, E=1, I=1, L=0),
        "9": key_by_zone_label(_1=1, _6=1, C=1, E=1, I=0, L=1),
        "10": key_by_zone_label(_1=1, _6=0, C=1, E=0, I=0, L=0),
    },
    "zone_peak_info": {
        "최대 혼잡도": key_by_zone_label(C=2, _1=1, _6=1, E=1, I=1, L=1),
        "혼잡 발생 시간대": key_by_zone_label(C=0, _1=9, _6=9, E=0, I=0, L=9),
    },
    "zone_first_visits": [
        {"zone": group, "first_visit_count": n}
        for group, n in [("north", 1), ("south", 2), ("기타", 1)]
    ],
    "zone_last_visits": [
        {"zone": group, "last_visit_count": 1}
        for group in ["cafe", "north", "side", "기타"]
    ],
    "top_multi_flows": key_by_zone_label(_1C="1회", _1CE="1회", L6="1회", CECI="1회"),
    "zone_appearance": key_by_zone_label(C=4, _1=2, E=2, L=1, _6=1),
    "hub_zones": key_by_zone_label(C=2, E=1),
    "subflows_2": key_by_zone_label(_1C=2, CE=2, L6=1, EC=1, CI=1),
    "subflows_3": key_by_zone_label(_1CE=1, CEC=1, ECI=1),
    "unique_users_by_date": {"2024-01-01": 2, "2024-01-02": 1},
    "avg_duration": 22_775.12,
    "max_duration": 90_000.5,
    "flow_count": 4,
}


def write_and_read_report(flows, zones, output_dir) -> dict:
    publish_report(flows, zones, str(output_dir))
    return json.loads((output_dir / "report.json").read_text(encoding="utf-8"))


def test_summarize_flows(spark, lookup):
    assert (
        collect_sorted_rows(summarize_flows(make_log_df(spark, LOG), lookup)) == FLOWS
    )


def test_min_rssi_debounce_and_session_gap_are_configurable(spark, lookup):
    rules = SiteRules(min_rssi=9, debounce_seconds=2, session_gap_seconds=150)
    paths = dict(
        collect_sorted_rows(
            summarize_flows(make_log_df(spark, LOG), lookup, rules), "flow", "zone_flow"
        )
    )
    assert paths["bb:01_flow01"] == "1 → K"
    assert paths["kim_flow02"] == "E → K"


def test_user_id_resolves_to_latest_device_login(spark):
    identities = ["a@x", None, "anonymous", "b@x"]
    log = [
        on_time_entry(10 * n, identity=identity)
        for n, identity in enumerate(identities)
    ]
    log += [
        on_time_entry(30, identity="loses the tie"),
        (0, make_log_line(None, identity="has no time")),
    ]
    actual = collect_sorted_rows(
        build_user_events(make_log_df(spark, log)), "seq", "user_id"
    )
    assert [user for _, user in actual] == ["a", "b", "b", "b", "loses the tie"]


def test_flow_numbers_are_zero_padded_without_truncation(spark):
    flows = make_dataframe(
        spark, [("u", 9), ("u", 10), ("u", 100)], "user_id string, flow_no bigint"
    )
    names = [name for (name,) in collect_sorted_rows(flows.select(flow_name()))]
    assert names == ["u_flow09", "u_flow10", "u_flow100"]


def test_report_accepts_string_timestamps(spark, zones, tmp_path):
    string_casts = {
        name: F.col(name).cast("string") for name in ("start_time", "end_time")
    }
    flows = make_dataframe(spark, FLOWS, schemas.FLOWS_SCHEMA).withColumns(string_casts)
    assert json.dumps(write_and_read_report(flows, zones, tmp_path)) == json.dumps(
        EXPECTED_REPORT
    )


def test_empty_report_overwrites_previous_report_and_keeps_all_keys(
    spark, zones, tmp_path
):
    (tmp_path / "report.json").write_text("an earlier report")
    report = write_and_read_report(
        make_dataframe(spark, [], schemas.FLOWS_SCHEMA), zones, tmp_path
    )
    assert list(report) == list(EXPECTED_REPORT)
    assert list(report["duration_distribution"].values()) == [0, 0, 0, 0]
    assert (report["avg_duration"], report["flow_count"]) == (None, 0)
    assert (report["hub_zones"], report["zone_last_visits"]) == ({}, [])


def test_report_handles_empty_zone_codes_and_label_collisions(spark, zones, tmp_path):
    flows = make_dataframe(spark, FLOWS[:1], schemas.FLOWS_SCHEMA).withColumn(
        "zone_flow", F.lit("A → 구역 A → ")
    )
    report = write_and_read_report(flows, zones, tmp_path)
    assert report["zone_appearance"] == {"구역 A": 1, "구역 A (2)": 1, "": 1}
    assert report["zone_hour_flow"] == {"10": report["zone_appearance"]}


def test_usage_report_document_returns_single_row(spark, tmp_path):
    input_dir = write_data_folder(
        tmp_path, flow_archive=[(*flow, local_time_at(0).date()) for flow in FLOWS]
    )
    (row,) = usage_report_document(spark, input_dir).collect()
    assert json.loads(row.document) == EXPECTED_REPORT


def test_serialization_failure_preserves_previous_report_rows(
    spark, zones, tmp_path, monkeypatch
):
    publish_report(
        make_dataframe(spark, [], schemas.FLOWS_SCHEMA), zones, str(tmp_path)
    )
    monkeypatch.setattr("roamtrace.queries.reports.report_text", lambda rows: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish_report(
            make_dataframe(spark, FLOWS, schemas.FLOWS_SCHEMA), zones, str(tmp_path)
        )
    assert spark.read.parquet(f"{tmp_path}/report_rows").count() == 7


def test_report_error_lists_missing_columns(spark, zones, tmp_path):
    flows = make_dataframe(spark, FLOWS, schemas.FLOWS_SCHEMA).drop(
        "user_id", "end_time"
    )
    with pytest.raises(ValueError, match="user_id, end_time"):
        publish_report(flows, zones, str(tmp_path))
