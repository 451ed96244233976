"""Reconcile the live dashboard's visits with the batch job's output.

The batch job also sees late-arriving lines and the login events in the log, so it may split a visit
differently, find one that the live job missed, or attribute it to a different user.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace import schemas
from roamtrace.operators.timeline import Timeline, running_sum
from roamtrace.queries import live, visits
from roamtrace.session import run_concurrently
from roamtrace.storage.outputs import OutputFolder
from roamtrace.storage.scratch import materialize, create_scratch_dir

_VISIT_KEY = ["user_id", "start_time"]
_COMPARED_COLUMNS = ("end_time", "user_type", "zone_flow", "inout_flow")
_SIDES = ("live", "batch")


def match_flows(live_flows: DataFrame, batch_flows: DataFrame) -> DataFrame:
    """Full outer join live and batch visits on `user_id` and `start_time`, adding a `status`.

    `live` and `batch` are structs of each side's values, or null if that side lacks the visit. The
    status is `same`, `changed`, `live_only` or `batch_only`. For the last two, `overlapping_flows`
    counts the user's overlapping visits on the other side, which distinguishes a visit that was
    split differently from a missing one. Visits that only share an endpoint do not overlap.

    Assumes visits are unique in each table and have a positive duration, as both jobs guarantee.
    """
    side_dfs = []
    for side, flows in zip(_SIDES, (live_flows, batch_flows), strict=True):
        schemas.require_columns(
            flows, [*_VISIT_KEY, *_COMPARED_COLUMNS], f"The {side} flow table"
        )
        side_dfs.append(
            flows.select(*_VISIT_KEY, F.struct(*_COMPARED_COLUMNS).alias(side))
        )
    status = (
        F.when(F.isnull("batch"), "live_only")
        .when(F.isnull("live"), "batch_only")
        .when(F.col("live") == F.col("batch"), "same")
        .otherwise("changed")
    )
    joined = side_dfs[0].join(side_dfs[1], _VISIT_KEY, "full")
    matched = materialize(joined.withColumn("status", status), "matched-flows")
    return matched.join(_count_overlapping_flows(matched), _VISIT_KEY, "left")


def _count_overlapping_flows(matched: DataFrame) -> DataFrame:
    """Compute `overlapping_flows` for unmatched visits using a sweep line instead of a range join.

    The count is the number of visits on the other side that start before this one ends, minus those
    that have ended by its start. Both are running counts over a user's start and end events, so a
    shared account (a hot key) can be spread across tasks. Ends sort before starts at equal times.
    """

    def build_boundary(side: str, is_start: bool) -> Column:
        time = F.col("start_time" if is_start else f"{side}.end_time").alias("time")
        boundary = F.struct(
            time, F.lit(is_start).alias("is_start"), F.lit(side).alias("side")
        )
        return F.when(F.isnotnull(side), boundary)

    def signed_count(side: str) -> Column:
        return F.when(F.col("is_start"), -F.col(f"{side}_ends")).otherwise(
            F.col(f"{side}_starts")
        )

    boundaries = F.array(
        *(
            build_boundary(side, is_start)
            for side in _SIDES
            for is_start in (True, False)
        )
    )
    running_counts = {
        f"{side}_{name}": running_sum(((F.col("side") == side) & condition).cast("int"))
        for side in _SIDES
        for name, condition in (
            ("starts", F.col("is_start")),
            ("ends", ~F.col("is_start")),
        )
    }
    timeline = Timeline.of(
        matched.select(*_VISIT_KEY, "status", F.inline(F.array_compact(boundaries))),
        ["user_id"],
        ["time", "is_start"],
    ).annotate(**running_counts)
    other_side_count = F.when(F.col("side") == "live", signed_count("batch")).otherwise(
        signed_count("live")
    )
    return (
        timeline.rows.where(F.col("status").isin("live_only", "batch_only"))
        .groupBy(*_VISIT_KEY)
        .agg(F.sum(other_side_count).alias("overlapping_flows"))
    )


def reconcile_flows(
    live_flows: DataFrame, batch_flows: DataFrame, output: str
) -> DataFrame:
    """Return each visit's match status and its live and batch end times; see `match_flows`.

    Overwrites `<output>/disagreeing_flows` with both sides' values for visits not marked `same`.
    """
    matched = materialize(match_flows(live_flows, batch_flows), "reconciled-flows")
    value_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in _COMPARED_COLUMNS
        for side in _SIDES
    ]
    OutputFolder(live_flows.sparkSession, output).replace(
        "disagreeing_flows",
        matched.where(F.col("status") != "same").select(
            *_VISIT_KEY, "status", "overlapping_flows", *value_columns
        ),
    )
    end_time_columns = [F.col(side)["end_time"].alias(f"{side}_end") for side in _SIDES]
    return matched.select(*_VISIT_KEY, "status", *end_time_columns, "overlapping_flows")


def reconcile_live_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the live and batch jobs over the full log and reconcile their visits."""
    output = output or create_scratch_dir(spark, "output")
    # Run concurrently so that each job can use the cores the other leaves idle between steps.
    jobs = [
        partial(job, spark, data_dir)
        for job in (live.stream_flows, visits.flow_summary)
    ]
    return reconcile_flows(*run_concurrently(spark, *jobs), output)
