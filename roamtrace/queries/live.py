"""Streaming job entry points. Each replays the stored log as a stream and runs to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamtrace.ml.forests import ZoneBundle
from roamtrace.plans.events import ZoneLookup
from roamtrace.queries.learning import train_zone_bundle
from roamtrace.schemas import (
    ACCESS_POINTS_SCHEMA,
    DEVICE_REGISTRY_SCHEMA,
    LOG_LINES_SCHEMA,
)
from roamtrace.storage.scratch import create_scratch_dir
from roamtrace.streaming.counts import (
    ingest_outcomes,
    read_active_users,
    read_zone_congestion,
    start_active_users,
    start_log_ingest,
    start_zone_congestion,
)
from roamtrace.streaming.events import (
    read_events,
    read_last_positions,
    start_events,
    start_last_positions,
)
from roamtrace.streaming.inbox import Inbox, replay
from roamtrace.streaming.visits import (
    read_flows,
    read_zone_moves,
    start_flows,
    start_zone_moves,
)


def stream_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the lines per date that were accepted, duplicated, late, early or missing a timestamp."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    inbox = Inbox(spark, f"{output}/inbox")
    replay(log, inbox, lambda stream: start_log_ingest(stream, output))
    return ingest_outcomes(spark, output)


def stream_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each event with its user and zone."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    registry = spark.read.schema(DEVICE_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/device_registry.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    inbox = Inbox(spark, f"{output}/inbox")
    replay(log, inbox, lambda stream: start_events(stream, registry, model, output))
    return read_events(spark, output)


def stream_events_learned(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Predict the zone of each event using the saved bundle."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    registry = spark.read.schema(DEVICE_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/device_registry.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    if bundle is None:
        bundle = create_scratch_dir(spark, "bundle")
        train_zone_bundle(spark, data_dir, bundle)
    model = ZoneBundle.load(spark, bundle)
    inbox = Inbox(spark, f"{output}/inbox")
    replay(log, inbox, lambda stream: start_events(stream, registry, model, output))
    predictions = read_events(spark, output).withColumnRenamed("zone", "zone_pred")
    return predictions.select("seq", "local_time", "user_id", "inout", "zone_pred")


def stream_last_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each user's last known position."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    registry = spark.read.schema(DEVICE_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/device_registry.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    inbox = Inbox(spark, f"{output}/inbox")
    replay(
        log, inbox, lambda stream: start_last_positions(stream, registry, model, output)
    )
    return read_last_positions(spark, output)


def stream_zone_congestion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count events and users per zone in ten-minute windows."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    registry = spark.read.schema(DEVICE_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/device_registry.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    inbox = Inbox(spark, f"{output}/inbox")
    replay(
        log,
        inbox,
        lambda stream: start_zone_congestion(stream, registry, model, output),
    )
    return read_zone_congestion(spark, output)


def stream_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count members and visitors seen inside, in 15-minute windows sliding every five minutes."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    registry = spark.read.schema(DEVICE_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/device_registry.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    inbox = Inbox(spark, f"{output}/inbox")
    replay(log, inbox, lambda stream: start_active_users(stream, registry, output))
    return read_active_users(spark, output)


def stream_zone_moves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count user transitions between zones per hour."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    registry = spark.read.schema(DEVICE_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/device_registry.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    inbox = Inbox(spark, f"{output}/inbox")
    replay(log, inbox, lambda stream: start_zone_moves(stream, registry, model, output))
    return read_zone_moves(spark, output)


def stream_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each visit with its zone path once the visit has ended."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    registry = spark.read.schema(DEVICE_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/device_registry.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    inbox = Inbox(spark, f"{output}/inbox")
    replay(log, inbox, lambda stream: start_flows(stream, registry, model, output))
    return read_flows(spark, output)
