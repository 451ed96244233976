"""Tests that splitting out hot keys is cheap and preserves results. All users are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamtrace.config import ASSOCIATION
from roamtrace.operators import timeline
from roamtrace.operators.timeline import HotKeys
from roamtrace.plans.flows import build_flow_events
from tests.comparing import collect_sorted_rows


@pytest.fixture
def events(spark) -> DataFrame:
    """Return skewed events where every second row belongs to a shared account (user -1)."""
    seq = F.col("id")
    time = F.timestamp_add("SECOND", seq * 3, F.lit("2024-03-11").cast("timestamp_ntz"))
    return spark.range(600).select(
        seq.alias("seq"),
        F.when(seq % 2 == 0, -1).otherwise(F.floor(seq / 10)).alias("user_id"),
        time.alias("local_time"),
        F.when(seq % 7 > 0, ASSOCIATION).alias("event_type"),
    )


def test_hot_key_filter_is_pushed_below_upstream_windows(events, split_hot_keys):
    position = F.row_number().over(Window.partitionBy("user_id").orderBy("seq"))
    numbered_df = events.withColumn("position", position)
    regular_df, hot_df = HotKeys.find(events, ["user_id"]).split(numbered_df)
    plan = hot_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.index("Window") < plan.index("xxhash64")
    assert collect_sorted_rows(hot_df) == collect_sorted_rows(
        numbered_df.where("user_id < 0")
    )
    assert collect_sorted_rows(regular_df) == collect_sorted_rows(
        numbered_df.where("user_id >= 0")
    )


@pytest.mark.parametrize("listed", [0, 1])
def test_flows_match_with_inlined_and_materialized_hot_keys(
    events, configure, monkeypatch, listed
):
    def collect_flow_events() -> list[tuple]:
        return collect_sorted_rows(
            build_flow_events(events).rows, "seq", "flow_no", "anchor_time"
        )

    expected = collect_flow_events()
    configure(timeline.HOT_KEY_ROWS_SETTING, 40)
    monkeypatch.setattr(timeline, "_MAX_LISTED_KEYS", listed)
    hot_keys = HotKeys.find(events, ["user_id"])
    assert hot_keys and hot_keys.splits_by_filter == bool(listed)
    assert collect_flow_events() == expected
