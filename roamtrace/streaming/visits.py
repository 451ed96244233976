"""Streaming jobs that depend on event order: zone transitions and completed visits."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamtrace import schemas
from roamtrace.config import DEFAULT_RULES, SiteRules
from roamtrace.functions.times import (
    seconds_to_micros,
    micros_between,
    start_of_hour,
    to_micros,
)
from roamtrace.operators.timeline import (
    BLOCK_COLUMN,
    HotKeys,
    Timeline,
    next_row,
    previous_row,
)
from roamtrace.plans.events import EVENT_ORDER, ZoneModel, assign_zones
from roamtrace.plans.flows import (
    FLOW_KEY,
    attach_to_flows,
    finalize_flows,
    build_flow_segments,
    is_located,
    get_kept_associations,
    mark_spikes,
    merge_segments,
    sessionize,
)
from roamtrace.storage.outputs import OutputFolder, Snapshot
from roamtrace.storage.scratch import materialize
from roamtrace.streaming.batches import BATCH_NO, fold_batches
from roamtrace.streaming.events import build_live_events
from roamtrace.streaming.inbox import is_end_of_input

# Event-time ordering for streaming jobs whose logic depends on earlier events.
#
# Lines arrive in ingestion order, but an on-time line's event time can lag by up to the allowed
# delay. The watermark (`frontier`) is the latest ingestion time minus that delay, so all events
# before it have arrived. A job processes the events before the watermark and buffers the rest for
# the next batch.

# In microseconds; farther from the epoch than any timestamp, with headroom to avoid overflow.
_MAX_TIME_MICROS = 2**62


@dataclass(frozen=True)
class WatermarkAdvance:
    """The watermark update for one batch, with both bounds in microseconds of local wall time.

    Attributes:
        events: The batch's on-time rows from `build_live_events`; none precede `old_frontier`.
        before: State snapshot from the previous batch, or None for the first batch.
        after: State snapshot to write for the next batch.
    """

    events: DataFrame
    old_frontier: int
    frontier: int
    before: Snapshot | None
    after: Snapshot

    @property
    def batch_no(self) -> int:
        return self.after.notes[BATCH_NO]

    def is_known(self, offset_seconds: float = 0) -> Column:
        """Return whether the watermark has passed a row's `local_time` plus `offset_seconds`."""
        return (
            to_micros("local_time") + seconds_to_micros(offset_seconds) < self.frontier
        )

    def with_carried(self, table: str, df: DataFrame) -> DataFrame:
        """Union `df` with the previous batch's state in `table`, read with the same schema."""
        return df.unionByName(self.before.read(table, df.schema)) if self.before else df


def process_in_time_order(
    stream: DataFrame,
    registry: DataFrame,
    output_folder: OutputFolder,
    job_name: str,
    rules: SiteRules,
    on_advance: Callable[[WatermarkAdvance], None],
) -> StreamingQuery:
    """Call `on_advance` for each batch. At the end of input the watermark passes all events.

    If lines arrive out of ingestion order, events behind the watermark are written to `overtaken`.
    """

    def process_batch(
        batch_df: DataFrame, prev_state: Snapshot | None, next_state: Snapshot
    ) -> None:
        def compute_watermark(ingest_ns: int | None) -> int:
            if ingest_ns is None:
                return old_watermark
            return (
                ingest_ns // 1_000
                + rules.utc_offset_micros
                - seconds_to_micros(rules.max_delay_seconds)
            )

        old_watermark = (
            prev_state.notes["frontier"] if prev_state else -_MAX_TIME_MICROS
        )
        min_ingest_ns, max_ingest_ns, input_ended = batch_df.agg(
            F.min("ingest_ns"), F.max("ingest_ns"), F.bool_or(is_end_of_input())
        ).first()
        next_state.notes["frontier"] = new_watermark = (
            _MAX_TIME_MICROS
            if input_ended
            else max(old_watermark, compute_watermark(max_ingest_ns))
        )

        events_df = (
            build_live_events(batch_df, registry, rules)
            .where(F.col("on_time"))
            .drop("on_time")
        )
        if compute_watermark(min_ingest_ns) < old_watermark:
            is_late = to_micros("local_time") < old_watermark
            late_table = f"overtaken/{job_name}"
            output_folder.replace_partition(
                late_table,
                events_df.where(is_late),
                BATCH_NO,
                next_state.notes[BATCH_NO],
            )
            events_df = events_df.where(~is_late)
        on_advance(
            WatermarkAdvance(
                events_df, old_watermark, new_watermark, prev_state, next_state
            )
        )

    return fold_batches(stream, output_folder, job_name, process_batch)


# Streaming zone transitions: hourly counts of users moving from one zone to another.

_MOVES_SCHEMA = (
    "hour_start timestamp_ntz, from_zone string, to_zone string, moves bigint"
)


def start_zone_moves(
    stream: DataFrame,
    registry: DataFrame,
    model: ZoneModel,
    output: str,
    rules: SiteRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each batch's move counts to `<output>/zone_moves`.

    A move is two consecutive events for a user in different zones, within the session gap. State
    holds only events that can still be part of a move, so idle users are evicted.
    """
    output_folder = OutputFolder(stream.sparkSession, output)

    def count_moves(advance: WatermarkAdvance) -> None:
        zoned_df = assign_zones(advance.events, model, rules).select(
            "user_id", *EVENT_ORDER, "zone"
        )
        events_df = materialize(
            advance.with_carried("recent", zoned_df.dropna()), "events"
        )
        advance.after.replace(
            "recent", events_df.where(~advance.is_known(rules.session_gap_seconds))
        )

        timeline = Timeline.of(
            events_df.where(advance.is_known()), ["user_id"], EVENT_ORDER
        )
        gap_micros = micros_between("before.local_time", "local_time")
        moves_df = (
            timeline.annotate(before=previous_row("local_time", "zone"))
            .rows.where(to_micros("local_time") >= advance.old_frontier)
            .where(F.col("zone") != F.col("before.zone"))
            .where(gap_micros <= seconds_to_micros(rules.session_gap_seconds))
            .groupBy(
                start_of_hour("local_time").alias("hour_start"),
                F.col("before.zone").alias("from_zone"),
                F.col("zone").alias("to_zone"),
            )
            .agg(F.count("*").alias("moves"))
        )
        output_folder.replace_partition(
            "zone_moves", moves_df, BATCH_NO, advance.batch_no
        )

    return process_in_time_order(
        stream, registry, output_folder, "zone_moves", rules, count_moves
    )


def read_zone_moves(spark: SparkSession, output: str) -> DataFrame:
    """Return move counts by hour and zone pair, summed over all batches so far."""
    counts_df = OutputFolder(spark, output).read("zone_moves", _MOVES_SCHEMA)
    return counts_df.groupBy("hour_start", "from_zone", "to_zone").agg(
        F.sum("moves").alias("moves")
    )


# Streaming visits, built with the same stages as the batch pipeline.
#
# The state of an open visit has two parts: a summary of its finalized events, and its events from
# the second-to-last retained association onward. That is enough to continue debouncing and to find
# the neighbours of later events. State therefore does not grow with the event count of a visit
# that never ends (e.g. a shared account's), and users without an open visit have no state.

# Streaming visits must eventually close, so limit event attachment to one hour.
LIVE_RULES = replace(DEFAULT_RULES, attach_limit_seconds=3_600)


def start_flows(
    stream: DataFrame,
    registry: DataFrame,
    model: ZoneModel,
    output: str,
    rules: SiteRules = LIVE_RULES,
) -> StreamingQuery:
    """Append each visit to `<output>/live_flows` as soon as it can no longer change."""
    if rules.attach_limit_seconds is None:
        raise ValueError(
            "Live visits need an attach_limit_seconds, or they would never end"
        )
    output_folder = OutputFolder(stream.sparkSession, output)

    def write_completed_flows(advance: WatermarkAdvance) -> None:
        completed_df = _advance_flows(advance, model, rules)
        output_folder.replace_partition(
            "live_flows", completed_df, BATCH_NO, advance.batch_no
        )

    return process_in_time_order(
        stream, registry, output_folder, "live_flows", rules, write_completed_flows
    )


def read_flows(spark: SparkSession, output: str) -> DataFrame:
    """Return completed visits. They are unnumbered and keyed by `user_id` and `start_time`."""
    return (
        OutputFolder(spark, output)
        .read("live_flows", schemas.FLOWS_SCHEMA)
        .drop("flow", BATCH_NO)
    )


def _advance_flows(
    advance: WatermarkAdvance, model: ZoneModel, rules: SiteRules
) -> DataFrame:
    """Write the state for the next batch and return the visits completed in this one."""
    incoming_df = assign_zones(advance.events, model, rules).withColumn(
        "counted", F.lit(False)
    )
    events_df = materialize(advance.with_carried("events", incoming_df), "events")
    ready_df = events_df.where(advance.is_known())
    hot_keys = HotKeys.find(ready_df, ["user_id"])
    anchors_df = materialize(
        _build_flow_anchors(ready_df, advance, rules, hot_keys), "anchors"
    )
    open_flows_df = anchors_df.where(F.col("open")).select(
        *FLOW_KEY, "open", "keep_from", F.col("local_time").alias("settled_before")
    )

    def should_retain(cutoff: Column) -> Column:
        return ~advance.is_known() | (F.col("local_time") >= cutoff)

    # Only the tail of a batch can be retained in state, so filter first to avoid shuffling the rest.
    recent_df = events_df.where(
        should_retain(open_flows_df.agg(F.min("keep_from")).scalar())
    )
    retained_df = recent_df.join(open_flows_df, "user_id", "left").where(
        should_retain(F.col("keep_from"))
    )
    is_counted = F.coalesce(F.col("local_time") < F.col("settled_before"), F.lit(False))
    advance.after.replace(
        "events",
        retained_df.withColumn("counted", is_counted).select(*events_df.columns),
    )

    flagged_df = mark_spikes(
        attach_to_flows(ready_df, anchors_df.drop("keep_from"), rules, hot_keys)
    )
    finalized_df = flagged_df.where(is_located() & ~F.col("counted") & ~F.col("open"))
    merged_df = merge_segments(
        _prepend_carried_segments(build_flow_segments(finalized_df), advance)
    )
    with_status_df = merged_df.join(
        open_flows_df.select(*FLOW_KEY, "open"), list(FLOW_KEY), "left"
    )
    summaries_df = advance.after.replace("summaries", with_status_df)
    return finalize_flows(summaries_df.where(F.isnull("open"))).drop("flow")


def _build_flow_anchors(
    ready_df: DataFrame, advance: WatermarkAdvance, rules: SiteRules, hot_keys: HotKeys
) -> DataFrame:
    """Return retained associations with their flow, marked `open` if more events may still follow.

    `keep_from` is the time of the flow's previous retained association, or else the row's own time.
    """
    sessions = sessionize(get_kept_associations(ready_df, rules, hot_keys), rules)
    timeout_seconds = max(
        rules.attach_limit_seconds, rules.session_gap_seconds, rules.debounce_seconds
    )
    prev_time = F.when(
        F.col("before.flow_no") == F.col("flow_no"), F.col("before.local_time")
    )
    return (
        sessions.annotate(
            before=previous_row("flow_no", "local_time"), after=next_row("flow_no")
        )
        .with_columns(
            open=F.isnull("after") & ~advance.is_known(timeout_seconds),
            keep_from=F.coalesce(prev_time, "local_time"),
        )
        .rows.drop("before", "after")
    )


def _prepend_carried_segments(
    segments_df: DataFrame, advance: WatermarkAdvance
) -> DataFrame:
    """Prepend the stored summary of each previously open visit to the new segments.

    That visit's buffered events are the user's earliest, so it is their first flow in this batch.
    """
    if advance.before is None:
        return segments_df
    state_schema = segments_df.drop(BLOCK_COLUMN).withColumn("open", F.lit(True)).schema
    previous_df = (
        advance.before.read("summaries", state_schema).where(F.col("open")).drop("open")
    )
    return segments_df.unionByName(
        previous_df.withColumns({"flow_no": F.lit(1), BLOCK_COLUMN: F.lit(-1)})
    )
