"""Streaming jobs for enriched events and each user's last known position.

A streaming job cannot wait for future logins, so device owners are looked up in the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamtrace.config import DEFAULT_RULES, DISASSOCIATION, SiteRules
from roamtrace.functions.times import seconds_to_micros, ingest_delay_micros
from roamtrace.plans.events import (
    ZoneLookup,
    ZoneModel,
    assign_zones,
    resolve_users,
    extract_valid_events,
)
from roamtrace.storage.outputs import LayeredTable, OutputFolder, Snapshot
from roamtrace.storage.scratch import materialize
from roamtrace.streaming.batches import (
    BATCH_NO,
    fold_batches,
    for_each_batch,
    get_job_state,
)

EVENTS_SCHEMA = (
    "seq bigint, local_time timestamp_ntz, user_id string, user_type string, event_type string, "
    "client_mac string, ap_name string, band int, inout string, zone string, on_time boolean"
)
_POSITIONS_SCHEMA = (
    "user_id string, last_seen timestamp_ntz, seq bigint, zone string, ap_name string, "
    "connected boolean"
)


def build_live_events(
    log_df: DataFrame,
    registry: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    num_salts: int = 1,
) -> DataFrame:
    """Extract valid events from a stream or micro-batch, adding the user and an `on_time` flag."""
    lines = log_df.where(F.col("job") == rules.job).select("seq", "ingest_ns", "line")
    is_on_time = F.abs(ingest_delay_micros(rules)) <= seconds_to_micros(
        rules.max_delay_seconds
    )
    events = (
        extract_valid_events(lines, rules)
        .withColumn("on_time", is_on_time)
        .drop("ingest_ns")
    )
    return resolve_users(events, registry, num_salts).drop("named_by")


def start_events(
    stream: DataFrame,
    registry: DataFrame,
    model: ZoneModel,
    output: str,
    rules: SiteRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append every event, enriched with its user and zone, to `<output>/live_events`."""
    folder = OutputFolder(stream.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = build_live_events(batch_df, registry, rules)
        if not isinstance(model, ZoneLookup):
            # A trained model reads its input twice, so materialize to avoid reparsing the lines.
            events = materialize(events, "events")
        folder.replace_partition(
            "live_events", assign_zones(events, model, rules), BATCH_NO, batch_id
        )

    return for_each_batch(stream, folder, "live_events", write_batch)


def read_events(spark: SparkSession, output: str) -> DataFrame:
    return OutputFolder(spark, output).read("live_events", EVENTS_SCHEMA).drop(BATCH_NO)


def start_last_positions(
    stream: DataFrame,
    registry: DataFrame,
    model: ZoneModel,
    output: str,
    rules: SiteRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain one row per user with their latest event that has a zone.

    Late data never overwrites a newer position. Each batch upserts only the users it contains.
    """
    folder = OutputFolder(stream.sparkSession, output)
    positions = LayeredTable(folder / "positions", "user_id", _POSITIONS_SCHEMA)

    def upsert(
        batch_df: DataFrame, prev_state: Snapshot | None, next_state: Snapshot
    ) -> None:
        zoned_events = assign_zones(
            build_live_events(batch_df, registry, rules), model, rules
        )
        updates = _get_latest_per_user(
            zoned_events.where(F.isnotnull("zone"))
            .withColumnRenamed("local_time", "last_seen")
            .withColumn("connected", ~F.col("event_type").eqNullSafe(DISASSOCIATION))
        )
        updates = materialize(updates, "seen")
        layers = prev_state.notes["layers"] if prev_state else []
        existing = positions.read(layers).join(updates, "user_id", "left_semi")
        merged = _get_latest_per_user(existing.unionByName(updates))
        next_state.notes["layers"] = positions.replace_keys(layers, updates, merged)

    return fold_batches(stream, folder, "positions", upsert)


def _get_latest_per_user(positions: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_seen", "seq", "zone", "ap_name", "connected")).alias(
        "newest"
    )
    return positions.groupBy("user_id").agg(latest).select("user_id", "newest.*")


def read_last_positions(spark: SparkSession, output: str) -> DataFrame:
    folder = OutputFolder(spark, output)
    state = get_job_state(folder, "positions").current()
    positions = LayeredTable(folder / "positions", "user_id", _POSITIONS_SCHEMA)
    return positions.read(state.notes["layers"] if state else []).drop("seq")
