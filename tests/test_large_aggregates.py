"""Tests that per-user and per-value aggregations scale their task count with input size."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamtrace.operators import timeline
from roamtrace.plans.events import build_user_events
from roamtrace.queries.diagnostics import compute_radio_metrics
from roamtrace.queries.occupancy import zone_usage
from tests.comparing import collect_sorted_rows
from tests.made_up import make_log_df, on_time_entry


@pytest.fixture
def tasks_by(configure, monkeypatch) -> Callable[[str], int]:
    """Look up a column's minimum shuffle partition count in materialized aggregates; 0 if none."""
    configure("spark.sql.shuffle.partitions", 1)
    configure(timeline.ROWS_PER_TASK_SETTING, 50)
    shuffles: list[str] = []
    original_materialize = timeline.materialize

    def record_shuffles(df: DataFrame, name: str) -> DataFrame:
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffles.extend(
            part.split("), ENSURE")[0] for part in plan.split("hashpartitioning")[1:]
        )
        return original_materialize(df, name)

    def get_min_partitions(column: str) -> int:
        return min(
            (int(spec.split()[-1]) for spec in shuffles if f"{column}#" in spec),
            default=0,
        )

    monkeypatch.setattr(timeline, "materialize", record_shuffles)
    return get_min_partitions


def test_zone_user_count_and_median_stay_scale_shuffle_partitions(
    spark, zones, tasks_by
):
    midnight = F.lit("2024-03-11").cast("timestamp_ntz")
    stays_df = spark.range(600).select(
        F.lit("A").alias("zone"),
        (F.col("id") % 400).alias("user_id"),
        midnight.alias("enter_time"),
        F.timestamp_add("SECOND", F.col("id"), midnight).alias("leave_time"),
        F.col("id").cast("double").alias("seconds"),
    )
    usage_df = zone_usage(stays_df, zones).where("stays > 0")
    assert collect_sorted_rows(
        usage_df, "zone", "stays", "users", "median_seconds"
    ) == [("A", 600, 400, 299.5)]
    assert tasks_by("user_id") >= 600 / 50
    assert tasks_by("seconds") >= 600 / 50


def test_radio_user_count_scales_shuffle_partitions(spark, tasks_by):
    # The log lines and their addresses are synthetic.
    log_df = make_log_df(
        spark, [on_time_entry(n, mac=f"aa:{n % 400:04x}") for n in range(600)]
    )
    metrics_df = compute_radio_metrics(build_user_events(log_df))
    assert collect_sorted_rows(metrics_df, "event_count", "users", "median_rssi") == [
        (600, 400, 40)
    ]
    assert tasks_by("user_id") >= 600 / 50
