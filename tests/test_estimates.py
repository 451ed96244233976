"""Accuracy tests for approximate and model-based queries."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamtrace import schemas
from roamtrace.queries import habits, tracks, usage
from roamtrace.queries.habits import segment_visitors
from roamtrace.queries.usage import forecast_load
from tests import made_up
from tests.comparing import query_duckdb, read_table, collect_sorted_rows
from tests.made_up import make_dataframe, local_time_at


@pytest.fixture(scope="module")
def listed_passes(spark, data_dir) -> list[tuple]:
    """Return `(zone, start_time, user_id)` for each pass through a zone in the `zones` table."""
    known_zones = {
        zone
        for (zone,) in collect_sorted_rows(read_table(spark, data_dir, "zones"), "zone")
    }
    passes = collect_sorted_rows(
        query_duckdb("passes", data_dir), "zone", "start_time", "user_id"
    )
    return [row for row in passes if row[0] in known_zones]


def test_approx_unique_users_are_within_five_percent(spark, data_dir, listed_passes):
    exact_users = defaultdict(set)
    for zone, time, user in listed_passes:
        day = time.date()
        monday = day - dt.timedelta(day.weekday())
        for period, start in {
            "day": day,
            "week": monday,
            "month": day.replace(day=1),
        }.items():
            exact_users[zone, period, start].add(user)
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(usage.approx_unique_users(spark, data_dir))
    }
    assert estimates.keys() == exact_users.keys()
    for key, users in exact_users.items():
        assert abs(estimates[key] - len(users)) <= 0.05 * len(users) + 1


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations = defaultdict(list)
    features = query_duckdb("flow_features", data_dir)
    for codes, seconds in collect_sorted_rows(features, "codes", "duration_seconds"):
        if codes:
            durations[codes[-1]].append(seconds)
    actual = collect_sorted_rows(usage.approx_duration_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(product(durations, (50, 90, 99)))
    for zone, percentile, n, seconds in actual:
        assert n == len(durations[zone])
        ranks = [
            rank
            for rank, value in enumerate(sorted(durations[zone]), 1)
            if value == seconds
        ]
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.005 * n + 1


def test_forecast_beats_previous_week_baseline_without_data_leakage(
    spark, data_dir, listed_passes
):
    hourly = Counter(
        (z, t.replace(minute=0, second=0, microsecond=0)) for z, t, _ in listed_passes
    )
    rows = collect_sorted_rows(usage.zone_load_forecast(spark, data_dir))
    zones = read_table(spark, data_dir, "zones")
    assert len(rows) == zones.count() * 168
    assert all(actual == hourly[zone, hour] for zone, hour, actual, _ in rows)
    squared_error = sum((actual - forecast) ** 2 for *_, actual, forecast in rows)
    assert squared_error < sum(
        (n - hourly[zone, hour - dt.timedelta(7)]) ** 2 for zone, hour, n, _ in rows
    )

    first_day = dt.date(2024, 2, 26)
    history_df = read_table(spark, data_dir, "flow_archive").where(
        F.to_date("start_time") < first_day
    )
    history_only_forecast = collect_sorted_rows(
        forecast_load(history_df, zones, first_day)
    )
    assert [row[3] for row in history_only_forecast] == [row[3] for row in rows]


def test_users_are_assigned_to_the_nearest_centroid(
    spark, data_dir, listed_passes, tmp_path
):
    rows = collect_sorted_rows(habits.visitor_segments(spark, data_dir, str(tmp_path)))
    flows = read_table(spark, data_dir, "flow_archive")
    zones = read_table(spark, data_dir, "zones")
    pass_counts = Counter((user, zone) for zone, _, user in listed_passes)
    codes = [zone for (zone,) in collect_sorted_rows(zones, "zone")]
    counts = np.array(
        [[pass_counts[user, zone] for zone in codes] for user, _, _ in rows]
    )
    shares = np.array([row[1] for row in rows])
    segments = np.array([row[2] for row in rows])
    assert counts.sum() == len(listed_passes)
    assert shares == pytest.approx(counts / counts.sum(axis=1, keepdims=True))

    means = np.array([shares[segments == segment].mean(axis=0) for segment in range(4)])
    nearest = np.linalg.norm(shares[:, None] - means, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.99
    centroids = [
        centroid
        for _, centroid in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/centres")
        )
    ]
    assert np.array(centroids) == pytest.approx(means, abs=0.01)
    assert (
        collect_sorted_rows(
            segment_visitors(flows.repartition(5), zones, str(tmp_path))
        )
        == rows
    )


@pytest.mark.parametrize("people", [[], ["a", "b"]])
def test_users_with_identical_flows_form_one_segment(spark, zones, tmp_path, people):
    flows = make_dataframe(
        spark, [(user, "A → C") for user in people], "user_id string, zone_flow string"
    )
    segmented_df = segment_visitors(flows, zones, str(tmp_path))
    assert collect_sorted_rows(segmented_df, "user_id", "segment") == [
        (user, 0) for user in people
    ]


EVENTS_SCHEMA = (
    "user_id string, flow_no bigint, local_time timestamp_ntz, seq bigint, "
    "ap_name string, band int, rssi double"
)


@pytest.mark.parametrize("block_cells", [2**15, 9], ids=["whole", "in blocks"])
def test_smoothing_finds_the_most_likely_sequence_across_midnight(spark, block_cells):
    rng = np.random.default_rng(1)
    model = tracks.WalkModel(move_share=0.5)
    codes, links = "ABC", ["AB", "BA", "BC", "CB"]
    counts = {f"ap{n}": rng.integers(1, 12, 3) ** 2 for n in range(8)}
    samples = [
        (zone, ap) for ap, row in counts.items() for zone in np.repeat(list(codes), row)
    ]
    visits = {
        str(user): list(
            zip(
                15 * 3_600 - 60 + np.cumsum(rng.integers(0, 40, length)).astype(float),
                aps,
            )
        )
        for user, length in enumerate([1, 2, *[7] * 10])
        for aps in [rng.choice([*counts, "unsampled"], length)]
    }

    def log_likelihood(steps: list[tuple], zones: tuple) -> float:
        times, aps = zip(*steps)
        sample_counts = [counts.get(ap, np.ones(3)) for ap in aps]
        score = sum(
            np.log(0.95 * n[codes.index(z)] / n.sum() + 0.05 / 3)
            for n, z in zip(sample_counts, zones)
        )
        transition_log_probs = model.log_chances(np.diff(times), 3).T
        for (a, b), (stay, move, jump) in zip(pairwise(zones), transition_log_probs):
            out_degree = sum(link[0] == a for link in links)
            score += (
                stay
                if a == b
                else move - np.log(out_degree) if a + b in links else jump
            )
        return score

    events = [
        (user, 1, local_time_at(time), seq, ap, 5, 40.0)
        for user, steps in visits.items()
        for seq, (time, ap) in enumerate(steps)
    ]
    smoothed_rows = tracks.smooth_tracks(
        make_dataframe(spark, events, EVENTS_SCHEMA),
        make_dataframe(
            spark,
            [(n, *row, 5, 40.0) for n, row in enumerate(samples)],
            schemas.ZONE_SAMPLES_SCHEMA,
        ),
        make_dataframe(spark, codes, "zone string"),
        make_dataframe(spark, links, schemas.TABLE_SCHEMAS["zone_links"]),
        model,
        block_cells,
    ).collect()
    assert len(smoothed_rows) == len(visits)
    for row in smoothed_rows:
        steps = visits[row.user_id]
        best_path = "".join(
            max(
                product(codes, repeat=len(steps)),
                key=lambda z: log_likelihood(steps, z),
            )
        )
        filled_path = best_path.replace("AC", "ABC").replace("CA", "CBA")
        assert row.smoothed_flow == " → ".join(zone for zone, _ in groupby(filled_path))
        assert (row.start_time, row.end_time) == (
            local_time_at(steps[0][0]),
            local_time_at(steps[-1][0]),
        )


def test_smoothing_handles_many_zones(spark):
    codes = [f"z{n:03d}" for n in range(600)]
    events = [("u", 1, local_time_at(60 * n), n, codes[n], 5, 40.0) for n in range(3)]
    (row,) = tracks.smooth_tracks(
        make_dataframe(spark, events, EVENTS_SCHEMA),
        make_dataframe(
            spark,
            [(n, z, z, 5, 40.0) for n, z in enumerate(codes)],
            schemas.ZONE_SAMPLES_SCHEMA,
        ),
        make_dataframe(spark, zip(codes), "zone string"),
        make_dataframe(spark, pairwise(codes), schemas.TABLE_SCHEMAS["zone_links"]),
    ).collect()
    assert row.smoothed_flow == "z000 → z001 → z002"


def test_smoothed_visits_include_all_events(spark, data_dir):
    visits = defaultdict(list)
    for flow, time in collect_sorted_rows(
        query_duckdb("attach_events", data_dir), "flow", "local_time"
    ):
        visits[flow].append(time)
    smoothed_df = tracks.smooth_zone_tracks(spark, data_dir)
    assert collect_sorted_rows(
        smoothed_df, "flow", "start_time", "end_time", "steps", "unreachable"
    ) == [(flow, times[0], times[-1], len(times), 0) for flow, times in visits.items()]


def test_smoothing_recovers_simulated_walks(spark, zones):
    rng = random.Random(8)
    ap_by_zone = {zone: ap_name for ap_name, zone, _ in made_up.ACCESS_POINTS}
    links = [link for link in made_up.LINKS if set(link) <= ap_by_zone.keys()]

    def simulate_reading(zone: str) -> tuple:
        if rng.random() < 0.1:
            return ap_by_zone[rng.choice(list(ap_by_zone))], 5, 15.0
        return ap_by_zone[zone], 5, rng.gauss(50, 8)

    samples = [
        (n, zone, *simulate_reading(zone))
        for n, zone in enumerate(list(ap_by_zone) * 200)
    ]
    events, true_paths = [], {}
    for user in range(100):
        walk = [rng.choice(list(ap_by_zone))] * 4
        for _ in range(4):
            walk += [rng.choice([b for a, b in links if a == walk[-1]])] * 4
        events += [
            (str(user), 1, local_time_at(30 * n), n, *simulate_reading(z))
            for n, z in enumerate(walk)
        ]
        true_paths[str(user)] = " → ".join(zone for zone, _ in groupby(walk))

    smoothed_rows = tracks.smooth_tracks(
        make_dataframe(spark, events, EVENTS_SCHEMA),
        make_dataframe(spark, samples, schemas.ZONE_SAMPLES_SCHEMA),
        zones,
        make_dataframe(spark, made_up.LINKS, schemas.TABLE_SCHEMAS["zone_links"]),
    ).collect()
    assert sum(row.raw_flow == true_paths[row.user_id] for row in smoothed_rows) < 30
    assert (
        sum(row.smoothed_flow == true_paths[row.user_id] for row in smoothed_rows) > 90
    )
    for row in smoothed_rows:
        assert set(pairwise(row.smoothed_flow.split(" → "))) <= set(links)
