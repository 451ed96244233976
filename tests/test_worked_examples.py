"""Test queries on small synthetic datasets against hand-computed results."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from roamtrace import schemas
from roamtrace.config import INSIDE, MEMBER, OUTSIDE, VISITOR
from roamtrace.queries import (
    archive,
    diagnostics,
    habits,
    learning,
    live,
    loading,
    movement,
    occupancy,
    reports,
    usage,
    visits,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    SECONDS_PER_DAY,
    make_dataframe,
    make_log_line,
    local_time_at,
    make_log_rows,
    on_time_entry,
    store_time_ns,
    write_data_folder,
)
from tests.test_visits import FLOWS, LOG

HOUR, WEEK = 3_600, 7 * SECONDS_PER_DAY
TEXT_FLOWS_SCHEMA = schemas.FLOWS_SCHEMA.replace("timestamp_ntz", "string")


def date(days: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days)


def make_visit(
    user="u", path="A", start=0.0, seconds=60.0, kind=MEMBER, sides=INSIDE
) -> tuple:
    start_time = local_time_at(start)
    end_time = local_time_at(start + seconds)
    week_start = start_time.date() - dt.timedelta(start_time.weekday())
    return (
        f"{user}_flow01",
        user,
        start_time,
        end_time,
        kind,
        path,
        sides,
        "",
        week_start,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given input tables and collects sorted rows."""

    def run_query(query, log=(), flows=(), **tables) -> list[tuple]:
        input_dir = write_data_folder(
            tmp_path, syslog_lines=make_log_rows(log), flow_archive=flows, **tables
        )
        return collect_sorted_rows(query(spark, input_dir))

    return run_query


def test_cleaning_funnel(run):
    assert [n for *_, n in run(diagnostics.cleaning_funnel, LOG)] == [
        21,
        19,
        18,
        16,
        15,
        13,
        13,
        5,
        4,
    ]


def test_ap_quality(run):
    log = [
        on_time_entry(0, 2, rssi=10),
        on_time_entry(5, 2, rssi=20),  # a retry
        on_time_entry(20, 5),  # a spike
        on_time_entry(40, 2, "disassociation", rssi=50),
        on_time_entry(40, 2, mac="bb:01", rssi=60),
    ]
    assert run(diagnostics.ap_quality, log) == [
        ("ap2", 5, 4, 2, 3, 1, 0, 35.0, 0.25),
        ("ap5", 5, 1, 1, 1, 0, 1, 40.0, 1.0),
    ]


def test_ap_silences(run):
    silent_ap_log = [
        on_time_entry(seconds, 1, rssi=None) for seconds in (0, HOUR, 2 * HOUR + 0.5)
    ]
    active_ap_log = [
        on_time_entry(seconds, 2)
        for seconds in (HOUR, HOUR + 1, HOUR + 1, 2 * HOUR + 0.5)
    ]
    assert run(diagnostics.ap_silences, silent_ap_log + active_ap_log) == [
        ("ap1", local_time_at(HOUR), local_time_at(2 * HOUR + 0.5), 3_600.5, 2)
    ]


def test_ap_clock_faults_distinguishes_clock_skew_from_late_arrivals(run):
    times = range(0, 3_000, 500)
    fast_clock = [
        (seconds + 0.2, make_log_line(seconds + 900, 1)) for seconds in times
    ] + [(5, make_log_line(-SECONDS_PER_DAY, 1))]
    slow_clock = [(seconds + 0.2, make_log_line(seconds - 300, 2)) for seconds in times]
    late_arrivals = [(seconds, make_log_line(-seconds - 700, 3)) for seconds in times]
    late_batch = [(1_000 + n / 10, make_log_line(n, 4)) for n in range(5)]
    backlog = [
        (seconds, make_log_line(seconds - 4 * HOUR, 5))
        for seconds in range(0, 2 * HOUR, 500)
    ]
    on_time_during_backlog = [on_time_entry(1.5 * HOUR, 5)]
    log = (
        fast_clock
        + slow_clock
        + late_arrivals
        + late_batch
        + backlog
        + on_time_during_backlog
        + [(0, make_log_line(SECONDS_PER_DAY, 6))]
    )
    assert run(diagnostics.ap_clock_faults, log) == [
        ("ap1", local_time_at(0), 7, 6, 900.0),
        ("ap2", local_time_at(0), 6, 6, -300.0),
    ]


def test_sample_log_has_one_ap_with_clock_skew(spark, data_dir):
    faults = collect_sorted_rows(
        diagnostics.ap_clock_faults(spark, data_dir), "ap_name", "offset_seconds"
    )
    assert set(faults) == {("ap15", 1_500.0)}


def test_ap_handovers(run):
    log = [
        on_time_entry(*args) for args in [(0, 1), (5, 2), (35, 1), (66, 2), (667, 3)]
    ]
    log += [on_time_entry(0, 1, mac="bb:01"), on_time_entry(600, 2, mac="bb:01")]
    assert run(diagnostics.ap_handovers, log) == [
        ("ap1", "ap2", 3, 2, 1),
        ("ap2", "ap1", 1, 1, 0),
    ]


def test_session_gap_sweep(run):
    log = [on_time_entry(seconds) for seconds in (0, 120, 125, 421, 2_221)]
    assert run(diagnostics.session_gap_sweep, log) == [
        (120, 3, 2, 40.0, 120.0),
        (300, 3, 2, 40.0, 120.0),
        (600, 2, 1, 210.5, 421.0),
        (1_200, 2, 1, 210.5, 421.0),
        (1_800, 1, 0, 2_221.0, 2_221.0),
    ]


def test_devices_per_user(run):
    log = [
        on_time_entry(0, mac=mac, identity="kim@x") for mac in ("aa:01", "AA:01", None)
    ]
    log += [on_time_entry(SECONDS_PER_DAY), on_time_entry(0, mac="bb:01")]
    assert run(diagnostics.devices_per_user, log) == [
        ("bb:01", 1, 1, 1, 0, 0, 1),
        ("kim", 2, 2, 1, 3, 1, 0),
    ]


def test_busy_users(run):
    log = [on_time_entry(0, mac=mac) for mac in ["aa"] * 197 + ["bb"] * 2 + ["cc"]]
    log += [on_time_entry(SECONDS_PER_DAY, mac="cc")]
    assert run(diagnostics.approx_busy_users, log) == [
        (date(0), "aa", 200, 197),
        (date(0), "bb", 200, 2),
        (date(1), "cc", 1, 1),
    ]


def test_identity_clusters(run):
    logins = [
        ("lee@x", "d1"),
        ("lee", "d2"),
        ("anonymous@x", "d2"),
        ("anonymous", "lee"),
        ("z", "lee"),
    ]
    log = [
        on_time_entry(0, mac=mac, identity=identity, rssi=None)
        for identity, mac in logins
    ]
    assert run(
        diagnostics.identity_clusters, log, device_registry=[("d2", "kim", None)]
    ) == [
        ("account", "kim", "kim", 2, 2),
        ("account", "lee", "kim", 2, 2),
        ("account", "z", "z", 1, 1),
        ("device", "d1", "kim", 2, 2),
        ("device", "d2", "kim", 2, 2),
        ("device", "lee", "z", 1, 1),
    ]


def test_guarded_flows(run):
    log = [
        on_time_entry(0, 2, mac=mac, identity="anonymous@x")
        for mac in ("aa:01", "bb:01")
    ]
    log += [
        on_time_entry(HOUR, 5, "disassociation"),
        on_time_entry(HOUR + 0.5, 5, "disassociation", "bb:01"),
    ]
    assert run(visits.guarded_flow_summary, log) == [
        (
            "aa:01_flow01",
            "aa:01",
            local_time_at(0),
            local_time_at(HOUR),
            MEMBER,
            "C → I",
            INSIDE,
            "01:00:00",
        )
    ]


# Passes through C, E for just under 30 seconds, C again, I for exactly 30 seconds, then K.
WALK_LOG = [
    on_time_entry(*args)
    for args in [(0, 2), (600, 3), (610, 3), (629.5, 2), (970, 5), (1_000, 7)]
]


def test_zone_stays(run):
    assert [(row[1], *row[3:]) for row in run(occupancy.zone_stays, WALK_LOG)] == [
        (1, "C", local_time_at(0), local_time_at(600), 600.0, 1),
        (2, "E", local_time_at(600), local_time_at(629.5), 29.5, 2),
        (3, "C", local_time_at(629.5), local_time_at(970), 340.5, 1),
        (4, "I", local_time_at(970), local_time_at(1_000), 30.0, 1),
        (5, "K", local_time_at(1_000), local_time_at(1_000), 0.0, 1),
    ]


def test_paths_without_short_stays(run):
    assert run(occupancy.short_stay_free_paths, WALK_LOG) == [
        ("aa:01_flow01", "C → E → C → I → K", "C → I → K", 1)
    ]


def test_zone_occupancy(run):
    assert run(occupancy.zone_occupancy, WALK_LOG) == [
        ("C", local_time_at(0), 1, 870.5, 870.5 / 900),
        ("C", local_time_at(900), 1, 70.0, 70 / 900),
        ("E", local_time_at(0), 1, 29.5, 29.5 / 900),
        ("I", local_time_at(900), 1, 30.0, 30 / 900),
    ]


def test_underused_zones(run):
    # Half the mean over the thirteen zones is 38.5 seconds.
    stats_by_zone = {
        row[0]: row[2:] for row in run(occupancy.underused_zones, WALK_LOG)
    }
    assert len(stats_by_zone) == 13
    assert stats_by_zone["C"] == (2, 1, 940.5, 470.25, 0.9405, False)
    assert stats_by_zone["I"] == (1, 1, 30.0, 30.0, 0.03, True)
    assert stats_by_zone["K"] == (1, 1, 0.0, 0.0, 0.0, True)
    assert stats_by_zone["W"] == (0, 0, 0.0, None, 0.0, True)


def test_daily_peak_occupancy(run):
    midnight = 15 * HOUR
    flows = [
        *[make_visit("a", start=0, seconds=100)] * 2,
        make_visit("b", start=100, seconds=midnight),
        make_visit("c", start=200.5, seconds=10),
        make_visit("d", start=300, seconds=10),
        make_visit("e", start=305, seconds=-1),
    ]
    assert run(occupancy.daily_peak_occupancy, flows=flows) == [
        (date(0), 2, local_time_at(200.5)),
        (date(1), 1, local_time_at(midnight)),
    ]


def test_congestion_anomalies(run):
    flows = [make_visit(path="A → C", start=0)] * 12
    flows += [make_visit(path="A → C", start=4 * WEEK + 59)] * 8 + [
        make_visit(start=4 * WEEK)
    ]
    assert run(usage.congestion_anomalies, flows=flows) == [
        ("A", local_time_at(4 * WEEK), 9, 3.0, 3.0)
    ]


def test_weekly_zone_trend(run):
    flows = [
        make_visit(path="A → C → A"),
        make_visit(path="A → E", start=WEEK),
        make_visit(start=3 * WEEK),
    ]
    actual = run(usage.weekly_zone_trend, flows=flows)
    assert len(actual) == 13 * 3
    assert [row for row in actual if row[0] in "AE"] == [
        ("A", date(0), 2, 1, None, None),
        ("A", date(7), 1, 1, 2, -0.5),
        ("A", date(21), 1, 1, None, None),
        ("E", date(0), 0, 0, None, None),
        ("E", date(7), 1, 1, 0, None),
        ("E", date(21), 0, 0, None, None),
    ]


def test_usage_cube(run):
    flows = [
        make_visit(seconds=-10, kind=None),
        make_visit(start=6 * SECONDS_PER_DAY, seconds=30, kind=None),
    ]
    by_day = [(1, 1, 1, -10.0), (7, 1, 1, 30.0)]
    assert run(usage.usage_cube, flows=flows) == sorted(
        [
            (
                type_bit + hour_bit + 2 * (day is None),
                None,
                day,
                None if hour_bit else 9,
                *metrics,
            )
            for type_bit in (0, 4)
            for hour_bit in (0, 1)
            for day, *metrics in [*by_day, (None, 2, 1, 10.0)]
        ],
        key=lambda row: row[0],
    )


def test_passer_by_share(run):
    inout_flows = [OUTSIDE] * 3 + [f"{OUTSIDE} → {INSIDE}", INSIDE, None, "?"]
    flows = [
        *(make_visit(kind=VISITOR, sides=inout_flow) for inout_flow in inout_flows),
        make_visit(kind=None),
    ]
    assert run(usage.passer_by_share, flows=flows) == [
        (date(0), None, 0, 1, 0, 0, None),
        (date(0), VISITOR, 3, 1, 1, 2, 0.25),
    ]


def test_user_retention(run):
    active_days = [("a", 0), ("a", 6), ("a", 14), ("b", 6), ("c", 7)]
    assert run(
        usage.user_retention,
        flows=[
            make_visit(user, start=day * SECONDS_PER_DAY) for user, day in active_days
        ],
    ) == [
        (date(0), 0, 2, 2, 1.0),
        (date(0), 2, 1, 2, 0.5),
        (date(7), 0, 1, 1, 1.0),
    ]


def test_user_profiles(run):
    visit_specs = [(0, "E → C", -5), (2, "E", 10), (3, "C", 20), (3, None, 90)]
    flows = [
        make_visit("a", path, day * SECONDS_PER_DAY, seconds)
        for day, path, seconds in visit_specs
    ]
    assert run(usage.user_profiles, flows=[*flows, make_visit("b", None)]) == [
        ("a", 4, 3, 2, 15.0, "C"),
        ("b", 1, 1, 1, 60.0, None),
    ]


def test_entry_exit_matrix(run):
    routes = [("1 → 6", 10), ("1 → A → L", -4), ("1", 5), ("1 → ?", 7), (None, 9)]
    flows = [make_visit(path=path, seconds=seconds) for path, seconds in routes]
    assert run(movement.entry_exit_matrix, flows=flows) == [
        ("south", "north", 2, 0.5, 3.0),
        ("south", "south", 1, 0.25, 5.0),
        ("south", "기타", 1, 0.25, 7.0),
    ]


def test_zone_transitions(run):
    flows = [make_visit("a", "A → C → A → C"), make_visit("b", "A->A->C →")]
    assert run(movement.zone_transitions, flows=flows) == [
        ("A", "A", 1, 1, 0.25),
        ("A", "C", 3, 2, 0.75),
        ("C", "", 1, 1, 0.5),
        ("C", "A", 1, 1, 0.5),
    ]


def test_frequent_route_patterns(run):
    paths = ["A → C → A → C"] * 2 + ["E → H"] + ["A"] * 37 + [None] * 9
    actual = run(
        movement.frequent_route_patterns,
        flows=[make_visit(path=path) for path in paths],
    )
    patterns = ["AA", "AAC", "AC", "ACA", "ACAC", "ACC", "CA", "CAC", "CC"]
    assert actual == [(" → ".join(codes), len(codes), 2, 0.05) for codes in patterns]


def test_impossible_moves(run):
    paths = ["A → K → A → K", "A → K → K", "E → 6 → E"]
    assert run(
        movement.impossible_moves, flows=[make_visit(path=path) for path in paths]
    ) == [
        ("6", "E", 1, 1, 0),
        ("A", "K", 3, 2, 1),
        ("K", "A", 1, 1, 1),
    ]


def test_next_zone_model(run):
    last_training_second = 8 * WEEK - 9 * HOUR - 1
    flows = [
        make_visit(path=path, start=last_training_second)
        for path in ("A → C → L", "A → C → E")
    ]
    holdout_paths = ["A → C → L"] * 2 + ["1 → A → C → E"]
    flows += [
        make_visit(path=path, start=last_training_second + 1) for path in holdout_paths
    ]
    assert run(habits.next_zone_model, flows=flows) == [("A", "C", "E", 0.5, 2, 3, 1)]


def test_calibrated_thresholds(run):
    readings = [("ap1", "1", 18), ("ap1", "1", 25), ("ap1", "A", 30), ("ap1", "6", 35)]
    readings += [("ap5", "A", 20), ("ap5", "1", 30), ("ap5", "?", 10)]
    samples = [
        (n, zone, ap, 5, float(rssi)) for n, (ap, zone, rssi) in enumerate(readings)
    ]
    assert run(learning.calibrate_outside_thresholds, zone_samples=samples) == [
        ("ap1", 5, 4, 3, 25.0, 1, 2),
        ("ap5", 5, 2, 1, None, 1, 1),
    ]


def test_signal_drift(run):
    log = [on_time_entry(0, rssi=rssi) for rssi in (19, 20, 40, 41)] + [
        on_time_entry(WEEK, 7)
    ]
    samples = [
        (n, "A", "ap2", 5, rssi) for n, rssi in enumerate([9.0, 20.0, 21.0, 22.5, 40.0])
    ]
    assert run(learning.signal_drift, log, zone_samples=samples) == [
        (date(0), "ap2", 5, 4, 4, 2, 8.25, 0.25),
        (date(7), "ap7", 5, 1, 0, 1, None, None),
    ]


def test_stream_log_ingest(run):
    log = [
        (600, make_log_line(0)),
        (1, make_log_line(0)),
        (601, make_log_line(0)),
        (0, make_log_line(600)),
        (0, make_log_line(601)),
        (0, None),
    ]
    assert run(live.stream_log_ingest, log) == [
        (None, "no_time", 1),
        (date(0), "accepted", 2),
        (date(0), "early", 1),
        (date(0), "late", 1),
        (date(0), "repeat", 1),
    ]


def test_stream_active_users(run):
    log = [
        on_time_entry(0),
        on_time_entry(1),
        on_time_entry(300, 21, mac="bb:01"),
        on_time_entry(0, 1, mac="cc:01", rssi=15),
    ]
    actual = run(live.stream_active_users, [*log, (601, make_log_line(0, mac="dd:01"))])
    assert actual == [
        (local_time_at(start), MEMBER, n)
        for start, n in [(-600, 1), (-300, 2), (0, 2), (300, 1)]
    ]


def test_stream_zone_congestion(run):
    log = [
        on_time_entry(0),
        on_time_entry(0),
        on_time_entry(599.5, mac="bb:01"),
        on_time_entry(600),
        on_time_entry(0, 21),
        (601, make_log_line(0)),
    ]
    assert run(live.stream_zone_congestion, log) == [
        (local_time_at(0), "C", 3, 2),
        (local_time_at(600), "C", 1, 1),
    ]


@pytest.mark.parametrize(
    "mapped_zones", [1_000, 2], ids=["labels from a map", "labels by a join"]
)
def test_flow_features(run, monkeypatch, mapped_zones):
    monkeypatch.setattr(archive, "_MAX_MAPPED_ZONES", mapped_zones)
    flows = [
        make_visit(
            "a",
            " 1->A → x ",
            start=15 * HOUR - 0.25,
            seconds=3 * SECONDS_PER_DAY + 0.000001,
        ),
        make_visit("b", None, start=15 * HOUR, seconds=-1.5),
        make_visit(
            "c", "", start=68 * SECONDS_PER_DAY + 17.5 * HOUR, seconds=HOUR
        ),  # in the DST gap of some time zones
    ]
    assert run(archive.flow_features, flows=flows) == [
        (
            "a_flow01",
            date(0),
            259_200.000001,
            23,
            date(0),
            ["1", "A", "x"],
            ["구역 1", "구역 A", "x"],
        ),
        ("b_flow01", date(0), -1.5, 0, date(1), [], []),
        ("c_flow01", date(63), 3_600.0, 2, date(69), [""], [""]),
    ]


def test_flow_features_accepts_string_timestamps(spark, zones):
    times = ("2024-02-28 23:59:59.5", "2024-03-02T00:00:00.75")
    flows = make_dataframe(
        spark, [("f", "u", *times, MEMBER, "A", INSIDE, "")], TEXT_FLOWS_SCHEMA
    )
    features = archive.add_flow_features(flows, zones)
    assert collect_sorted_rows(
        features, "duration_seconds", "start_hour", "start_date"
    ) == [(2 * SECONDS_PER_DAY + 1.25, 23, dt.date(2024, 2, 28))]


def test_repair_zone_paths(run):
    paths = {
        "a": "1->C",
        "b": "6 → E → 6",
        "c": "A → A → W → ?",
        "d": "A → I",
        "e": None,
    }
    actual = run(
        movement.repair_zone_paths,
        flows=[make_visit(*entry) for entry in paths.items()],
    )
    assert [row[2:] for row in actual] == [
        ("1 → A → C", 1, 0),
        ("6 → L → C → E → 6", 2, 0),  # the exit from E is one-way, and C sorts before M
        ("A → A → W → ?", 0, 2),
        ("A → 1 → I", 1, 0),
    ]


def test_saved_pages_flows(run):
    def make_page(entries: list, job: str = "syslog_raw") -> str:
        values = [[str(store_time_ns(seconds)), text] for seconds, text in entries]
        return json.dumps(
            {"data": {"result": [{"stream": {"job": job}, "values": values}]}}
        )

    # Without deduplication, this event would be adjacent to its duplicate and not count as a spike.
    spike = [
        on_time_entry(3_800, 2, "disassociation", "bb:01", vap="0"),
        on_time_entry(3_850, 9, "x", "bb:01"),
    ]
    bodies = [
        make_page(LOG[8:] + spike),
        make_page(LOG[:12] + spike),
        make_page([on_time_entry(30, 9)], "other"),
        "{",
    ]
    assert run(loading.saved_pages_flows, log_pages=enumerate(bodies)) == FLOWS


def test_top_routes_from_log(run):
    repeated_route = [
        on_time_entry(9_000, 8, mac="zz:01"),
        on_time_entry(9_060, 4, mac="zz:01", rssi=35),
    ]
    assert run(reports.top_routes_from_log, LOG + repeated_route) == [
        (1, "구역 L → 구역 6", 2, "2회"),
        (2, "구역 1 → 구역 C", 1, "1회"),
        (3, "구역 1 → 구역 C → 구역 E", 1, "1회"),
        (4, "구역 C → 구역 E → 구역 C → 구역 I", 1, "1회"),
    ]
