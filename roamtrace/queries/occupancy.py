"""Occupancy analytics: zone stays, dwell time and concurrent user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.config import DEFAULT_RULES
from roamtrace.functions.paths import segment_to_string
from roamtrace.functions.times import (
    SECONDS_PER_DAY,
    micros_to_seconds,
    floor_to_multiple,
    from_micros,
    seconds_to_micros,
    micros_between,
    seconds_between,
    sum_micros,
    to_micros,
)
from roamtrace.operators.reshape import repeat_rows
from roamtrace.operators.timeline import (
    HotKeys,
    Timeline,
    aggregate_block_paths,
    exact_median,
    merge_block_paths,
    next_row,
    previous_row,
    row_number,
    running_sum,
    aggregate_with_scaled_partitions,
    repartition_by_key,
)
from roamtrace.plans.events import ZoneLookup
from roamtrace.plans.flows import FLOW_KEY, build_clean_events, flow_name
from roamtrace.schemas import (
    ACCESS_POINTS_SCHEMA,
    FLOW_ARCHIVE_SCHEMA,
    LOG_LINES_SCHEMA,
    ZONES_SCHEMA,
)
from roamtrace.storage.scratch import materialize

# Stays: contiguous intervals of a visit spent in a single zone.


def _first_events_of_stays(events: Timeline) -> Timeline:
    """Return each stay's first event with `stay_no`, `leave_time`, `event_count` and `is_last`."""
    boundaries = (
        events.annotate(
            position=row_number(), before=previous_row("zone"), after=next_row("zone")
        )
        .with_columns(enters=~F.col("zone").eqNullSafe(F.col("before.zone")))
        .where(F.col("enters") | F.isnull("after"))
        .annotate(
            stay_no=row_number(), edge=next_row("local_time", "position", "enters")
        )
    )
    # The next boundary is either the first event of the next stay or the last event of the flow.
    last_position = F.col("edge.position") - F.col("edge.enters").cast("int")
    return boundaries.where(F.col("enters")).with_columns(
        leave_time=F.coalesce("edge.local_time", "local_time"),
        event_count=F.coalesce(last_position, "position") - F.col("position") + 1,
        is_last=~F.coalesce("edge.enters", F.lit(False)),
    )


def split_into_stays(events: Timeline) -> DataFrame:
    """Group each flow's consecutive events in the same zone into a stay; a revisit is a new stay.

    A stay lasts from its first event until the next stay begins. The last stay ends at the flow's
    last event, so the stay durations sum to the flow's duration.
    """
    return _first_events_of_stays(events).rows.select(
        flow_name(),
        "stay_no",
        "user_id",
        "zone",
        F.col("local_time").alias("enter_time"),
        "leave_time",
        seconds_between("local_time", "leave_time").alias("seconds"),
        "event_count",
    )


def paths_without_short_stays(events: Timeline, min_seconds: float = 30) -> DataFrame:
    """Return each visit's `zone_flow` and a `clean_flow` without stays shorter than `min_seconds`.

    A device passing an access point can connect briefly, adding a zone that the user never
    visited. The first and last stays of a visit are always kept.
    """
    is_short = micros_between("local_time", "leave_time") < seconds_to_micros(
        min_seconds
    )
    stays = (
        _first_events_of_stays(events)
        .with_columns(short=is_short & (F.col("stay_no") > 1) & ~F.col("is_last"))
        .with_columns(clean_zone=F.when(~F.col("short"), F.col("zone")))
    )
    path_columns = ("zone", "clean_zone")
    blocks = aggregate_block_paths(
        stays,
        path_columns,
        F.count_if("short").alias("removed_stays"),
        F.bool_or(F.col("leave_time") > F.col("local_time")).alias("lasts"),
    )
    flows = merge_block_paths(
        stays.gather(blocks),
        FLOW_KEY,
        path_columns,
        F.sum("removed_stays").alias("removed_stays"),
        F.bool_or("lasts").alias("lasts"),
    )
    return flows.where(F.col("lasts")).select(
        flow_name(),
        segment_to_string(F.col("zone")).alias("zone_flow"),
        segment_to_string(F.col("clean_zone")).alias("clean_flow"),
        "removed_stays",
    )


# Occupancy metrics, based on dwell time rather than event counts.


def _split_into_slots(
    rows: DataFrame, start: str, end: str, slot_seconds: int
) -> DataFrame:
    """Split each interval into one row per overlapping `slot`, with bounds `since` and `until`.

    All three columns are in microseconds. Intervals are end-exclusive, so empty ones yield no rows.
    """
    slot_micros = seconds_to_micros(slot_seconds)
    last_slot = floor_to_multiple(F.col("until") - 1, slot_micros)
    intervals = (
        rows.where(F.col(end) > F.col(start))
        .withColumns({"since": to_micros(start), "until": to_micros(end)})
        .withColumn("slot", floor_to_multiple("since", slot_micros))
        .withColumn("slots", F.round((last_slot - F.col("slot")) / slot_micros) + 1)
    )
    # A disconnect event with an incorrect date can make an interval span millions of slots.
    return (
        repeat_rows(intervals, "slots", "slot_no")
        .withColumn("slot", F.col("slot") + (F.col("slot_no") - 1) * slot_micros)
        .drop("slots", "slot_no")
        .withColumns(
            {
                "since": F.greatest("since", "slot"),
                "until": F.least("until", F.col("slot") + slot_micros),
            }
        )
    )


def occupancy_by_slot(stays: DataFrame, slot_seconds: int = 900) -> DataFrame:
    """Compute distinct users, total dwell time and average occupancy per zone and time slot."""
    partition_key = ("zone", "slot_start", "user_id")
    overlaps = _split_into_slots(
        stays, "enter_time", "leave_time", slot_seconds
    ).withColumns(
        {"slot_start": from_micros("slot"), "length": F.col("until") - F.col("since")}
    )
    return (
        repartition_by_key(
            materialize(overlaps.select(*partition_key, "length"), "overlaps"),
            *partition_key,
        )
        .groupBy("zone", "slot_start")
        .agg(
            F.count_distinct("user_id").alias("users"),
            micros_to_seconds(sum_micros("length")).alias("person_seconds"),
        )
        .withColumn("avg_present", F.col("person_seconds") / slot_seconds)
    )


def compute_peak_occupancy(flows: DataFrame) -> DataFrame:
    """Compute each date's peak concurrent user count and the time it was first reached."""
    minute = floor_to_multiple("time", seconds_to_micros(60))
    # Pre-aggregate deltas by minute so that no single task has to sort a full day of events.
    minute_window = Window.partitionBy("day", "minute").orderBy("time")
    minute_stats = (
        _compute_occupancy_deltas(flows)
        .withColumn("minute", minute)
        .withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("day", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            F.max_by("time", F.struct("rise", -F.col("time"))).alias("time"),
        )
    )
    minute_end_occupancy = F.sum("change").over(
        Window.partitionBy("day").orderBy("minute")
    )
    return (
        minute_stats.withColumn(
            "present", minute_end_occupancy - F.col("change") + F.col("rise")
        )
        .groupBy("day")
        .agg(
            F.max("present").alias("peak_users"),
            F.max_by("time", F.struct("present", -F.col("time"))).alias("time"),
        )
        .select(
            F.to_date(from_micros("day")).alias("local_date"),
            "peak_users",
            from_micros("time").alias("peak_time"),
        )
    )


def _compute_occupancy_deltas(flows: DataFrame) -> DataFrame:
    """Compute the net change in occupancy at each `day` and `time`.

    Visits are split at midnight, so each day is counted independently. A user with overlapping
    visits counts once, from the earliest start to the latest end.
    """
    boundary_deltas = F.create_map("since", F.lit(1), "until", F.lit(-1))
    user_deltas = (
        _split_into_slots(flows, "start_time", "end_time", SECONDS_PER_DAY)
        .select(
            "user_id",
            F.col("slot").alias("day"),
            F.explode(boundary_deltas).alias("time", "step"),
        )
        .groupBy("user_id", "day", "time")
        .agg(F.sum("step").alias("step"))
    )
    timeline = Timeline.of(
        user_deltas, ["user_id"], ["day", "time"], HotKeys.find(flows, ["user_id"])
    )
    present_after = (F.col("open_visits") > 0).cast("int")
    present_before = (F.col("open_visits") > F.col("step")).cast("int")
    return (
        timeline.annotate(open_visits=running_sum("step"))
        .rows.groupBy("day", "time")
        .agg(F.sum(present_after - present_before).alias("change"))
    )


def zone_usage(stays: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute usage per listed zone; a zone is `underused` below half the mean total dwell time."""
    duration_micros = micros_between("enter_time", "leave_time").alias("length")
    stays = materialize(
        stays.select("zone", "user_id", "seconds", duration_micros), "stays"
    )
    zone_totals = stays.groupBy("zone").agg(
        F.count("*").alias("stays"),
        F.count_distinct("user_id").alias("users"),
        sum_micros("length").alias("length"),
    )
    zone_totals = aggregate_with_scaled_partitions(
        zone_totals, stays.count(), "zone-totals"
    )
    # An unpartitioned window is safe here: there is only one row per listed zone.
    global_window = Window.partitionBy()
    total_micros = F.sum("length").over(global_window)
    return (
        zones.join(zone_totals, "zone", "left")
        .join(
            exact_median(stays, ["zone"], "seconds", "median_seconds"), "zone", "left"
        )
        .fillna({"stays": 0, "users": 0, "length": 0})
        .select(
            "zone",
            "label",
            "stays",
            "users",
            micros_to_seconds("length").alias("total_seconds"),
            "median_seconds",
            F.try_divide(
                micros_to_seconds("length"), micros_to_seconds(total_micros)
            ).alias("time_share"),
            (
                2 * F.col("length") * F.count("*").over(global_window) < total_micros
            ).alias("underused"),
        )
    )


# Job entry points. Each reads its input tables from `data_dir`.


def zone_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each visit into single-zone stays."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return split_into_stays(build_clean_events(lines, ZoneLookup(access_points)))


def short_stay_free_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit paths with short stays removed."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return paths_without_short_stays(
        build_clean_events(lines, ZoneLookup(access_points))
    )


def zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's occupancy in 15-minute slots."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return occupancy_by_slot(
        split_into_stays(build_clean_events(lines, ZoneLookup(access_points)))
    )


def underused_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage statistics per zone and flag underused zones."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return zone_usage(
        split_into_stays(build_clean_events(lines, ZoneLookup(access_points))), zones
    )


def daily_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak concurrent user count for each day."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return compute_peak_occupancy(archive)
