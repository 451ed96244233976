"""Tests that order-dependent operators match plain Python, with or without hot key splitting."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roamtrace.functions.paths import segment_to_string
from roamtrace.operators import timeline
from roamtrace.operators import debounce as debouncing
from roamtrace.operators.timeline import (
    BLOCK_COLUMN,
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    Timeline,
    asof_join,
    aggregate_block_paths,
    exact_median,
    merge_block_paths,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import make_dataframe, local_time_at

SCHEMA = "key string, time bigint, id bigint, value bigint"


@pytest.fixture(params=[10**9, 3], ids=["whole", "split"])
def layout(request, configure):
    configure(HOT_KEY_ROWS_SETTING, request.param)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return sorted rows skewed to one key, with many tied times and long runs of null values."""
    rng = random.Random(3)
    keys = ["hot"] * 400 + ["warm"] * 30 + ["", "a", "b", "b"]
    return sorted(
        (
            key,
            rng.choice([50, rng.randrange(100)]),
            n,
            rng.choice([None] * 12 + [1, 1, 2]),
        )
        for n, key in enumerate(keys)
    )


def group_by_key(rows) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_window_functions(spark, rows, layout):
    annotated = Timeline.of(
        make_dataframe(spark, rows, SCHEMA), ["key"], ["time", "id"]
    ).annotate(
        position=timeline.row_number(),
        so_far=timeline.running_sum("time"),
        overall=timeline.total("time"),
        latest=timeline.latest(F.col("value")),
        before=timeline.previous_row("id"),
        after=timeline.next_row("id"),
    )
    expected = []
    for group in group_by_key(rows).values():
        _, times, ids, values = zip(*group, strict=True)
        padded_ids = (None, *ids, None)
        for i, row_id in enumerate(ids, 1):
            latest = next(
                (value for value in values[:i][::-1] if value is not None), None
            )
            neighbours = padded_ids[i - 1], padded_ids[i + 1]
            expected.append(
                (row_id, i, sum(times[:i]), sum(times), latest, *neighbours)
            )
    actual_df = annotated.with_columns(
        before=F.col("before.id"), after=F.col("after.id")
    ).rows
    columns = ("id", "position", "so_far", "overall", "latest", "before", "after")
    assert collect_sorted_rows(actual_df, *columns) == sorted(expected)


def test_hot_key_is_split_evenly_despite_tied_timestamps(spark, rows, split_hot_keys):
    timeline_df = Timeline.of(
        make_dataframe(spark, rows, SCHEMA), ["key"], ["time", "id"]
    ).rows
    block_sizes = Counter(collect_sorted_rows(timeline_df, "key", BLOCK_COLUMN))
    assert max(block_sizes.values()) <= 40
    assert block_sizes["warm", 0] == 30


def test_hot_key_count_is_not_capped(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, 1)
    df = spark.range(6 * 12_000 + 5).select(F.floor(F.col("id") / 6).alias("key"))
    assert [part.count() for part in HotKeys.find(df, ["key"]).split(df)] == [5, 72_000]


def test_asof_join_includes_exact_timestamp_matches(spark, rows, layout):
    right_rows = [
        ("hot", 10, "early"),
        ("hot", 50, "tied"),
        ("warm", 0, "only"),
        ("gone", 0, "unused"),
    ]
    right_df = make_dataframe(spark, right_rows, "key string, time bigint, mark string")
    joined = asof_join(
        make_dataframe(spark, rows, SCHEMA), right_df, ["key"], "time", "id"
    )
    expected = {
        row_id: mark
        for right_key, right_time, mark in right_rows
        for key, time, row_id, _ in rows
        if key == right_key and time >= right_time
    }
    assert collect_sorted_rows(joined.rows, "id", "mark") == sorted(expected.items())


def test_paths_collapse_consecutive_duplicates_across_blocks(spark, rows, layout):
    codes_df = make_dataframe(spark, rows, SCHEMA).withColumn(
        "code", (F.col("value") * 11).cast("string")
    )
    block_paths = aggregate_block_paths(
        Timeline.of(codes_df, ["key"], ["time", "id"]), ["code"]
    )
    paths_df = merge_block_paths(block_paths, ["key"], ["code"]).select(
        "key", segment_to_string(F.col("code"))
    )
    expected = []
    for key, group in group_by_key(rows).items():
        codes = [str(value * 11) for *_, value in group if value]
        collapsed_codes = [
            code for i, code in enumerate(codes) if i == 0 or code != codes[i - 1]
        ]
        expected.append((key, " → ".join(collapsed_codes) or None))
    assert collect_sorted_rows(paths_df) == expected


def test_exact_median(spark, rows, layout):
    medians_df = exact_median(
        make_dataframe(spark, rows, SCHEMA), ["key"], "id", "median"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, statistics.median(row[2] for row in group))
        for key, group in group_by_key(rows).items()
    ]


def debounced_indices(times: list[int], gap: int) -> list[int]:
    """Return the indices of the timestamps retained after debouncing."""
    retained_indices = []
    for index, time in enumerate(times):
        if not retained_indices or time - times[retained_indices[-1]] > gap:
            retained_indices.append(index)
    return retained_indices


def test_debounce(spark, layout):
    rng = random.Random(5)
    second_us = 1_000_000
    times_by_key = {
        "anchor stays": [0, 5 * second_us, 10 * second_us],
        "exact gap": [0, 7_500_000, 7_500_001],
        "copies": [0] * 50 + [8 * second_us] * 50,
        "metronome": list(range(0, 9_000 * second_us, 2_500_000)),
        "dense": sorted(rng.randrange(600 * second_us) for _ in range(3_000)),
        "sparse": sorted(rng.randrange(10**7 * second_us) for _ in range(300)),
    }
    rows = [
        (key, local_time_at(t / second_us), n)
        for key, ts in times_by_key.items()
        for n, t in enumerate(ts)
    ]
    rng.shuffle(rows)
    events_df = make_dataframe(spark, rows, "who string, at timestamp_ntz, n bigint")
    assert collect_sorted_rows(
        debouncing.debounce(events_df, "who", "at", "n", 7.5)
    ) == sorted(
        (key, local_time_at(times[n] / second_us), n)
        for key, times in times_by_key.items()
        for n in debounced_indices(times, 7_500_000)
    )


@settings(database=None, deadline=None)
@given(
    st.sets(st.integers(0, 200), min_size=1), st.integers(1, 30), st.integers(-31, -1)
)
def test_span_summary_yields_last_retained_time_for_any_anchor(
    timestamps, gap, anchor_time
):
    times = [anchor_time, *sorted(timestamps)]
    summary = debouncing._summarise_span(
        pa.table({"start": times[1:], "end": times[1:]}), gap
    )
    anchor_table = pa.table({"start": [anchor_time], "end": [anchor_time]})
    debounced = debouncing._walk(pa.concat_tables([anchor_table, summary]), gap)
    assert debounced["end"][-1].as_py() == times[debounced_indices(times, gap)[-1]]
