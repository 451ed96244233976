"""End-to-end pipeline from raw log lines to one row per visit.

Stage order matters: device owners are resolved before incomplete lines are dropped, retries are
removed before spike detection, and events without a zone are filtered out last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamtrace.config import DEFAULT_RULES, MEMBER, VISITOR, SiteRules
from roamtrace.functions.paths import segment_to_string
from roamtrace.functions.times import format_duration, seconds_to_micros, micros_between
from roamtrace.operators.debounce import debounce
from roamtrace.operators.timeline import (
    BLOCK_COLUMN,
    HotKeys,
    Timeline,
    asof_join,
    aggregate_block_paths,
    merge_block_paths,
    next_row,
    previous_row,
    running_sum,
)
from roamtrace.plans.events import (
    ZoneModel,
    is_association,
    assign_zones,
    build_user_events,
)
from roamtrace.storage.scratch import materialize

# Sessionize each user's events into visits, called flows, and flag noisy events.

FLOW_KEY = ("user_id", "flow_no")


def flow_name() -> Column:
    """Format the flow name as `<user_id>_flowNN`, zero-padded to at least two digits."""
    flow_no = F.col("flow_no").cast("string")
    padding = F.when(F.col("flow_no") < 10, "0").otherwise("")
    return F.concat("user_id", F.lit("_flow"), padding, flow_no).alias("flow")


def _debounce_events(
    events: DataFrame, rules: SiteRules, hot_keys: HotKeys | None = None
) -> DataFrame:
    associations = events.where(is_association())
    return debounce(
        associations, "user_id", "local_time", "seq", rules.debounce_seconds, hot_keys
    )


def mark_kept_associations(
    events: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return all associations in materialized `events`; `kept` is false for connection retries."""
    debounced = _debounce_events(events, rules).select("seq", F.lit(True).alias("kept"))
    return (
        events.where(is_association())
        .join(debounced, "seq", "left")
        .fillna({"kept": False})
    )


def get_kept_associations(
    events: DataFrame, rules: SiteRules = DEFAULT_RULES, hot_keys: HotKeys | None = None
) -> Timeline:
    """Return `local_time` and `seq` of each user's associations, excluding connection retries."""
    if hot_keys is None:
        hot_keys = HotKeys.find(events, ["user_id"])
    debounced = _debounce_events(events, rules, hot_keys)
    if hot_keys and not hot_keys.splits_by_filter:
        # Each step that partitions hot keys rereads these rows and would recompute the debounce.
        debounced = materialize(debounced, "kept-associations")
    # Debouncing leaves at most 11,520 rows per user per day, so few hot keys need splitting again.
    return Timeline.of(
        debounced, ["user_id"], ["local_time"], hot_keys.among(debounced)
    )


def sessionize(associations: Timeline, rules: SiteRules = DEFAULT_RULES) -> Timeline:
    """Add `flow_no`, which starts at 1 and increments whenever the session gap is exceeded."""
    gap_micros = micros_between("before.local_time", "local_time")
    is_flow_start = F.isnull("before") | (
        gap_micros > seconds_to_micros(rules.session_gap_seconds)
    )
    return (
        associations.annotate(before=previous_row("local_time"))
        .annotate(flow_no=running_sum(is_flow_start.cast("int")))
        .drop("before")
    )


def attach_to_flows(
    events: DataFrame,
    sessions: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    hot_keys: HotKeys | None = None,
) -> Timeline:
    """Assign debounced associations and the non-association events that follow them to flows.

    Each event is as-of joined to the user's latest debounced association at or before it, whose
    timestamp becomes its `anchor_time`. Any additional columns of `sessions` are passed through.
    """
    anchors = (
        sessions.drop(BLOCK_COLUMN)
        .withColumnRenamed("seq", "anchor_seq")
        .withColumn("anchor_time", F.col("local_time"))
    )
    flow_events = asof_join(
        events, anchors, ["user_id"], "local_time", "seq", hot_keys
    ).where(~is_association() | (F.col("seq") == F.col("anchor_seq")))
    if rules.attach_limit_seconds is not None:
        delay_micros = micros_between("anchor_time", "local_time")
        flow_events = flow_events.where(
            delay_micros <= seconds_to_micros(rules.attach_limit_seconds)
        )
    return flow_events.drop("anchor_seq").within("flow_no")


def mark_spikes(flow_events: Timeline) -> Timeline:
    """Add the `ap_spike`, `band_spike`, `device_switch` and `removed` flags.

    A spike is a single event that differs from two equal neighbours in its flow. It is treated as
    noise unless it came from another of the user's devices. All events are compared with their
    original neighbours in a single pass.
    """
    compare_cols = ("ap_name", "band", "client_mac")

    def is_spike(name: str) -> Column:
        prev_value = F.col("before")[name]
        next_value = F.col("after")[name]
        has_neighbours = F.isnotnull("before") & F.isnotnull("after")
        return (
            has_neighbours
            & prev_value.eqNullSafe(next_value)
            & ~prev_value.eqNullSafe(F.col(name))
        )

    return (
        flow_events.annotate(
            before=previous_row(*compare_cols), after=next_row(*compare_cols)
        )
        .with_columns(
            ap_spike=is_spike("ap_name"),
            band_spike=is_spike("band"),
            device_switch=is_spike("client_mac"),
        )
        .with_columns(
            removed=(F.col("ap_spike") | F.col("band_spike")) & ~F.col("device_switch")
        )
        .drop("before", "after")
    )


def build_flow_events(
    events: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    enrich: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> Timeline:
    """Debounce, sessionize and assign events to flows.

    `events` is scanned three times, so it should be materialized. `enrich` may add output columns
    that are not used for sessionization.
    """
    hot_keys = HotKeys.find(events, ["user_id"])
    sessions = sessionize(get_kept_associations(events, rules, hot_keys), rules)
    return attach_to_flows(enrich(events), sessions.rows, rules, hot_keys)


_PATH_COLUMNS = ("zone", "inout")


def is_located() -> Column:
    """Return whether an event from `build_flagged_events` has a zone and is not noise."""
    return ~F.col("removed") & F.isnotnull("zone")


def build_flagged_events(
    events: DataFrame, model: ZoneModel, rules: SiteRules = DEFAULT_RULES
) -> Timeline:
    """Assign materialized `build_user_events` output to flows, adding zones and spike flags."""
    return mark_spikes(
        build_flow_events(events, rules, lambda rows: assign_zones(rows, model, rules))
    )


def build_clean_events(
    lines: DataFrame, model: ZoneModel, rules: SiteRules = DEFAULT_RULES
) -> Timeline:
    """Return each flow's events, excluding noise and events without a zone."""
    events = materialize(build_user_events(lines, rules), "events")
    return build_flagged_events(events, model, rules).where(is_located())


def build_flow_segments(clean_events: Timeline) -> DataFrame:
    """Compute one partial aggregate per flow and block, to be combined by `merge_segments`.

    `visitor_lead` is the visitor network's event count minus that of the member networks.
    """
    return aggregate_block_paths(
        clean_events,
        _PATH_COLUMNS,
        F.min("local_time").alias("start_time"),
        F.max("local_time").alias("end_time"),
        F.sum(F.when(F.col("user_type") == VISITOR, 1).otherwise(-1)).alias(
            "visitor_lead"
        ),
    )


def merge_segments(segments: DataFrame) -> DataFrame:
    """Merge each flow's segments into one row, in block order."""
    return merge_block_paths(
        segments,
        FLOW_KEY,
        _PATH_COLUMNS,
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("visitor_lead").alias("visitor_lead"),
    )


def finalize_flows(merged_segments: DataFrame) -> DataFrame:
    """Convert merged segments to `schemas.FLOWS_SCHEMA`, dropping zero-duration flows."""
    return merged_segments.where(F.col("end_time") > F.col("start_time")).select(
        flow_name(),
        "user_id",
        "start_time",
        "end_time",
        F.when(F.col("visitor_lead") > 0, VISITOR).otherwise(MEMBER).alias("user_type"),
        segment_to_string(F.col("zone")).alias("zone_flow"),
        segment_to_string(F.col("inout")).alias("inout_flow"),
        format_duration("start_time", "end_time").alias("duration"),
    )


def summarize_located(clean_events: Timeline) -> DataFrame:
    """Aggregate clean events into one row per visit."""
    return finalize_flows(
        merge_segments(clean_events.gather(build_flow_segments(clean_events)))
    )


def summarize_flows(
    lines: DataFrame, model: ZoneModel, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per visit: user, times, majority user type, zone path and in/out path."""
    return summarize_located(build_clean_events(lines, model, rules))
