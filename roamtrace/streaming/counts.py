"""Streaming jobs backed by Spark's state store: log ingestion and windowed counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamtrace.config import DEFAULT_RULES, INSIDE, SiteRules
from roamtrace.functions import fields
from roamtrace.functions.times import (
    from_micros,
    seconds_to_micros,
    ingest_delay_micros,
    to_micros,
)
from roamtrace.plans.events import ZoneLookup, assign_zones, parse_lines
from roamtrace.storage.outputs import OutputFolder
from roamtrace.streaming.batches import append_to_table
from roamtrace.streaming.events import build_live_events
from roamtrace.streaming.inbox import is_end_of_input

# Event-time helpers for jobs that use Spark's stateful windows and aggregations.

# Later than any ingest time, which is limited to 64 bits of nanoseconds.
_END_OF_TIME = "TIMESTAMP '9000-01-01 00:00:00Z'"


def with_event_time(
    on_time_df: DataFrame, stream: DataFrame, rules: SiteRules
) -> DataFrame:
    """Add a watermarked `event_time` to the on-time rows derived from `stream`.

    Watermarks need a time-zone-aware timestamp, so local wall time is interpreted as UTC. Clock
    skew can reach the allowed delay in either direction, so the watermark lags by twice that to
    avoid dropping rows. The end-of-input marker advances the watermark to close all windows.
    """
    end_marker = stream.where(is_end_of_input()).select(
        F.expr(_END_OF_TIME).alias("event_time")
    )
    return (
        on_time_df.withColumn("event_time", F.timestamp_micros(to_micros("local_time")))
        .unionByName(end_marker, allowMissingColumns=True)
        .withWatermark(
            "event_time", f"{math.ceil(2 * rules.max_delay_seconds) + 1} seconds"
        )
        .where(F.col("event_time") < F.expr(_END_OF_TIME))
    )


def to_local_time(event_time: Column | str) -> Column:
    """Convert an `event_time` or window boundary back to local wall time."""
    return from_micros(F.unix_micros(event_time))


# Streaming log ingestion: deduplicate resent lines and quarantine late, early or undated ones.


def start_log_ingest(
    stream: DataFrame, output: str, rules: SiteRules = DEFAULT_RULES
) -> list[StreamingQuery]:
    """Append on-time lines to `<output>/accepted` and quarantine the rest in `<output>/set_aside`.

    A line is emitted with its duplicate count (`repeats`) once no more duplicates can arrive on
    time. It is held in the state store only until then, which bounds the state. Duplicates are
    partially aggregated before the shuffle, so a heavily repeated line does not overload one task.
    """
    folder = OutputFolder(stream.sparkSession, output)
    max_delay_micros = seconds_to_micros(rules.max_delay_seconds)
    reject_reason = (
        F.when(F.isnull("local_time"), "no_time")
        .when(ingest_delay_micros(rules) > max_delay_micros, "late")
        .when(ingest_delay_micros(rules) < -max_delay_micros, "early")
    )
    site_logs = stream.where(F.col("job") == rules.job)
    lines = parse_lines(site_logs, rules, only=["local_time"]).withColumns(
        {"outcome": reject_reason, "event_date": F.to_date("local_time")}
    )
    accepted = (
        with_event_time(lines.where(F.isnull("outcome")), stream, rules)
        .groupBy("event_time", "event_date", "line")
        .agg(
            F.min_by("seq", "ingest_ns").alias("seq"),
            F.min("ingest_ns").alias("ingest_ns"),
            (F.count("*") - 1).alias("repeats"),
        )
        .withColumn("local_time", to_local_time("event_time"))
        .drop("event_time")
    )
    return [
        append_to_table(accepted, folder, "accepted", "event_date"),
        append_to_table(lines.where(F.isnotnull("outcome")), folder, "set_aside"),
    ]


def ingest_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Count lines by `event_date` and `outcome` in the output of `start_log_ingest`."""
    folder = OutputFolder(spark, output)
    outcome_counts = F.create_map(
        F.lit("accepted"), F.lit(1), F.lit("repeat"), F.col("repeats")
    )
    accepted = folder.read("accepted", "repeats bigint, event_date date").select(
        "event_date", F.explode(outcome_counts).alias("outcome", "n")
    )
    quarantined = folder.read("set_aside", "event_date date, outcome string")
    return (
        accepted.where(F.col("n") > 0)
        .unionByName(quarantined.withColumn("n", F.lit(1)))
        .groupBy("event_date", "outcome")
        .agg(F.sum("n").alias("n"))
    )


# Streaming distinct user counts per time window.
#
# Each job chains two aggregations: group by window and user, then count those rows. This gives an
# exact distinct count and partially aggregates a high-volume user's events before the shuffle. A
# window is emitted, and its state evicted, once no on-time event can change it.

_CONGESTION_SCHEMA = (
    "window_start timestamp_ntz, zone string, event_count bigint, users bigint"
)
_ACTIVE_USERS_SCHEMA = "window_start timestamp_ntz, user_type string, users bigint"

_MAX_BROADCAST_DEVICES = 1_000_000
_NUM_SALTS = 16


def _on_time_events(
    stream: DataFrame, registry: DataFrame, rules: SiteRules
) -> DataFrame:
    """Return on-time events, broadcasting a small registry and salting a large one.

    Salting is needed because Spark does not split skewed joins in a stateful query.
    """
    if registry.count() <= _MAX_BROADCAST_DEVICES:
        return build_live_events(stream, F.broadcast(registry), rules).where(
            F.col("on_time")
        )
    return build_live_events(stream, registry, rules, _NUM_SALTS).where(
        F.col("on_time")
    )


def start_zone_congestion(
    stream: DataFrame,
    registry: DataFrame,
    zones: ZoneLookup,
    output: str,
    rules: SiteRules = DEFAULT_RULES,
    window: str = "10 minutes",
) -> StreamingQuery:
    """Append event and distinct user counts per zone and window to `<output>/zone_congestion`."""
    zoned_events = assign_zones(
        _on_time_events(stream, registry, rules), zones, rules
    ).dropna(subset="zone")
    counts = (
        with_event_time(
            zoned_events.select("local_time", "zone", "user_id"), stream, rules
        )
        .groupBy(F.window("event_time", window), "zone", "user_id")
        .agg(F.count("*").alias("n"))
        .groupBy("window", "zone")
        .agg(F.sum("n").alias("event_count"), F.count("*").alias("users"))
        .select(
            to_local_time("window.start").alias("window_start"),
            "zone",
            "event_count",
            "users",
        )
    )
    return append_to_table(
        counts, OutputFolder(stream.sparkSession, output), "zone_congestion"
    )


def read_zone_congestion(spark: SparkSession, output: str) -> DataFrame:
    return OutputFolder(spark, output).read("zone_congestion", _CONGESTION_SCHEMA)


def start_active_users(
    stream: DataFrame,
    registry: DataFrame,
    output: str,
    rules: SiteRules = DEFAULT_RULES,
    window: str = "15 minutes",
    refresh: str = "5 minutes",
) -> StreamingQuery:
    """Append counts of users seen inside, by type and sliding window, to `<output>/active_users`."""
    inside_events = _on_time_events(stream, registry, rules).where(
        fields.inout(rules) == INSIDE
    )
    counts = (
        with_event_time(
            inside_events.select("local_time", "user_type", "user_id"), stream, rules
        )
        .groupBy(F.window("event_time", window, refresh), "user_type", "user_id")
        .count()
        .groupBy("window", "user_type")
        .agg(F.count("*").alias("users"))
        .select(
            to_local_time("window.start").alias("window_start"), "user_type", "users"
        )
    )
    return append_to_table(
        counts, OutputFolder(stream.sparkSession, output), "active_users"
    )


def read_active_users(spark: SparkSession, output: str) -> DataFrame:
    return OutputFolder(spark, output).read("active_users", _ACTIVE_USERS_SCHEMA)
