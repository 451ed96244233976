"""Diagnostics for log quality, accounts, devices and access points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.config import ANONYMOUS, DEFAULT_RULES, SiteRules
from roamtrace.functions import fields
from roamtrace.functions.times import (
    SECONDS_PER_DAY,
    micros_to_seconds,
    floor_to_multiple,
    from_micros,
    seconds_to_micros,
    micros_between,
    start_of_hour,
    ingest_delay_micros,
    to_ingest_time,
    sum_micros,
    to_micros,
)
from roamtrace.operators.graphs import connected_components
from roamtrace.operators.timeline import (
    Timeline,
    exact_median,
    latest,
    next_row,
    previous_row,
    running_sum,
    aggregate_with_scaled_partitions,
)
from roamtrace.plans.events import (
    BY_ADDRESS,
    BY_DEVICE,
    BY_IDENTITY,
    EVENT_ORDER,
    ZoneLookup,
    ZoneModel,
    is_association,
    extract_logins,
    parse_lines,
    build_user_events,
    extract_valid_events,
)
from roamtrace.plans.flows import (
    FLOW_KEY,
    build_flagged_events,
    build_flow_events,
    is_located,
    get_kept_associations,
    mark_spikes,
)
from roamtrace.schemas import (
    ACCESS_POINTS_SCHEMA,
    DEVICE_REGISTRY_SCHEMA,
    LOG_LINES_SCHEMA,
)
from roamtrace.storage.scratch import materialize

# Impact of the cleaning rules and sensitivity to their parameters.


def count_rows_by_stage(
    lines: DataFrame, model: ZoneModel, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows remaining after each pipeline stage, from raw log lines to visits."""
    events = materialize(build_user_events(lines, rules), "events")
    line_counts = parse_lines(
        lines, rules, only=("local_time", "ap_name", "band", "rssi")
    ).agg(
        F.count("*").alias("parsed"), F.count_if(fields.is_complete()).alias("complete")
    )
    event_counts = events.agg(
        F.count("*").alias("identified"),
        F.count_if(~is_association()).alias("debounced"),
    )
    flagged = build_flagged_events(events, model, rules).rows
    located_time = F.when(is_located(), F.col("local_time"))
    # Every kept association is attached to a flow, so counting them here completes `debounced`.
    flow_counts = flagged.groupBy(*FLOW_KEY).agg(
        F.count_if(is_association()).alias("debounced"),
        F.count("*").alias("attached"),
        F.count_if(~F.col("removed")).alias("despiked"),
        F.count(located_time).alias("located"),
        F.bool_or(is_located()).cast("bigint").alias("flows"),
        (F.max(located_time) > F.min(located_time))
        .cast("bigint")
        .alias("positive_flows"),
    )
    counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (line_counts, event_counts, flow_counts.drop(*FLOW_KEY)),
    )
    stages = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.coalesce(F.sum(stage), F.lit(0)).alias("n"),
        )
        for stage_no, stage in enumerate(counts.columns, start=1)
    ]
    return counts.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def sweep_session_gaps(
    kept: Timeline, gaps: Sequence[int] = (120, 300, 600, 1_200, 1_800)
) -> DataFrame:
    """Compute session counts and durations per gap threshold from `get_kept_associations` output.

    All thresholds are evaluated in a single pass over each user's associations.
    """
    timeline = kept.with_columns(time=to_micros("local_time"))
    timeline = timeline.annotate(before=previous_row("time"), after=next_row("time"))

    def get_boundary_time(neighbour_col: str, gap: int) -> Column:
        idle_micros = F.abs(F.col(neighbour_col)["time"] - F.col("time"))
        return F.when(
            F.isnull(neighbour_col) | (idle_micros > seconds_to_micros(gap)),
            F.col("time"),
        )

    def build_session_stats(gap: int) -> Column:
        span = get_boundary_time("after", gap) - F.col(f"start_{gap}")
        return F.struct(
            F.lit(gap).alias("gap_seconds"),
            F.count(span).alias("sessions"),
            F.count_if(span == 0).alias("single_sessions"),
            F.try_divide(micros_to_seconds(sum_micros(span)), F.count(span)).alias(
                "avg_span_seconds"
            ),
            micros_to_seconds(F.max(span)).alias("max_span_seconds"),
        )

    session_starts = {
        f"start_{gap}": latest(get_boundary_time("before", gap)) for gap in gaps
    }
    return (
        timeline.annotate(**session_starts)
        .rows.agg(F.array(*map(build_session_stats, gaps)).alias("by_gap"))
        .select(F.inline("by_gap"))
    )


# Account-device relationships and outliers that distort the statistics.


def count_devices(events: DataFrame) -> DataFrame:
    """Count each user's MAC addresses, and their events per identity resolution rule.

    Expects the output of `build_user_events`. Addresses seen on only one date are typically
    randomized MACs.
    """
    rules = {f"by_{rule}": rule for rule in (BY_IDENTITY, BY_DEVICE, BY_ADDRESS)}
    date = F.to_date("local_time").alias("date")
    device_days = events.groupBy("user_id", "client_mac", date).agg(
        *(
            F.count_if(F.col("named_by") == rule).alias(name)
            for name, rule in rules.items()
        )
    )
    # `pairs` counts addresses per date or dates per address, depending on the grouping set.
    subtotals = device_days.groupingSets(
        [["user_id", "date"], ["user_id", "client_mac"]],
        "user_id",
        "date",
        "client_mac",
    ).agg(
        F.count("client_mac").alias("pairs"),
        *(F.sum(name).alias(name) for name in rules),
    )
    is_date_group = F.isnotnull("date")
    is_address_group = F.isnotnull("client_mac")
    return subtotals.groupBy("user_id").agg(
        F.count_if(is_address_group).alias("addresses"),
        F.max(F.when(is_date_group, F.col("pairs"))).alias("max_daily_addresses"),
        F.count_if(is_address_group & (F.col("pairs") == 1)).alias("one_day_addresses"),
        *(F.sum(F.when(is_date_group, F.col(name))).alias(name) for name in rules),
    )


def find_heavy_users(events: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find accounts with at least `min_percent` of a day's events from `build_user_events`.

    These heavy hitters are shared accounts and faulty devices. Partial aggregation before the
    shuffle makes exact counts about as cheap as a sketch-based estimate.
    """
    user_counts = materialize(
        events.groupBy(F.to_date("local_time").alias("event_date"), "user_id").agg(
            F.count("*").alias("approx_events")
        ),
        "counts",
    )
    daily_totals = user_counts.groupBy("event_date").agg(
        F.sum("approx_events").alias("day_events")
    )
    return (
        user_counts.join(materialize(daily_totals, "days"), "event_date")
        .where(F.col("approx_events") * 100 >= F.col("day_events") * min_percent)
        .select("event_date", "user_id", "day_events", "approx_events")
    )


def cluster_identities(
    links: DataFrame, shared_accounts: tuple[str, ...] = (ANONYMOUS, "")
) -> DataFrame:
    """Cluster accounts and devices into connected components of `user_id`, `client_mac` links.

    A cluster with several accounts suggests aliases or borrowed devices. The cluster ID is its
    minimum `user_id`. `shared_accounts` are excluded because they would connect unrelated users.
    """
    links = materialize(
        links.select("user_id", "client_mac")
        .dropna()
        .where(~F.col("user_id").isin(*shared_accounts))
        .distinct(),
        "links",
    )
    # Merge each device into its minimum account, so only shared devices link distinct nodes.
    min_account = F.min("user_id").alias("account")
    devices = materialize(links.groupBy("client_mac").agg(min_account), "devices")
    edges = (
        links.join(devices, "client_mac").select("user_id", "account").toDF("a", "b")
    )
    roots = connected_components(edges).withColumnRenamed("node", "account")

    accounts = (
        links.select("user_id")
        .distinct()
        .select(F.lit("account"), "user_id", "user_id")
    )
    members = materialize(
        accounts.toDF("kind", "node", "account")
        .union(devices.select(F.lit("device"), "client_mac", "account"))
        .join(roots, "account", "left")
        .select("kind", "node", F.coalesce("root", "account").alias("cluster_id")),
        "members",
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count_if(F.col("kind") == "account").alias("accounts"),
        F.count_if(F.col("kind") == "device").alias("devices"),
    )
    members_with_sizes = members.join(materialize(cluster_sizes, "sizes"), "cluster_id")
    return members_with_sizes.select(*members.columns, "accounts", "devices")


# Access point health: noise, outages, clock skew and ping-pong roaming.


def compute_radio_metrics(
    events: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize retries, spikes and RSSI per access point and band from `build_user_events`."""
    events = materialize(events, "events")
    radio_key = ["ap_name", "band"]
    totals = events.groupBy(*radio_key).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(is_association()).alias("associations"),
    )
    totals = aggregate_with_scaled_partitions(totals, events.count(), "radio-totals")
    flagged = mark_spikes(build_flow_events(events, rules)).rows
    flow_event_counts = flagged.groupBy(*radio_key).agg(
        F.count_if(is_association()).alias("kept"),
        F.count_if("removed").alias("spikes"),
    )
    debounced = F.col("associations") - F.col("kept")
    return (
        totals.join(exact_median(events, radio_key, "rssi", "median_rssi"), radio_key)
        .join(flow_event_counts, radio_key, "left")
        .fillna({"kept": 0, "spikes": 0})
        .select(
            *totals.columns,
            debounced.alias("debounced"),
            "spikes",
            "median_rssi",
            ((debounced + F.col("spikes")) / F.col("event_count")).alias("noise_share"),
        )
    )


def find_log_gaps(
    lines: DataFrame, min_seconds: float = 3_600, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps longer than `min_seconds` in each access point's log.

    `other_lines` counts the lines logged by other access points during the gap, which distinguishes
    an outage from an empty building.
    """
    parsed = parse_lines(lines, rules, only=("local_time", "ap_name"))
    line_times = materialize(
        parsed.select("ap_name", to_micros("local_time").alias("time")).dropna(),
        "heard",
    )
    # Such a gap cannot fit in a `min_seconds` bucket, so only each bucket's min and max matter.
    buckets = line_times.groupBy(
        "ap_name", floor_to_multiple("time", seconds_to_micros(min_seconds))
    ).agg(F.min("time").alias("until"), F.max("time").alias("last"))
    gaps = materialize(
        buckets.select(
            "ap_name",
            F.lag("last")
            .over(Window.partitionBy("ap_name").orderBy("last"))
            .alias("since"),
            "until",
        ).where(F.col("until") - F.col("since") > seconds_to_micros(min_seconds)),
        "gaps",
    )
    boundaries = gaps.withColumn("time", F.explode(F.array("since", "until")))
    is_start = F.col("time") == F.col("since")
    lines_between = F.sum(
        F.when(is_start, -F.col("up_to")).otherwise(F.col("up_to") - F.col("n"))
    )
    return (
        boundaries.join(_cumulative_line_counts(line_times, boundaries), "time")
        .groupBy("ap_name", "since", "until")
        .agg(lines_between.alias("other_lines"))
        .select(
            "ap_name",
            from_micros("since").alias("silent_from"),
            from_micros("until").alias("silent_until"),
            micros_to_seconds(F.col("until") - F.col("since")).alias("seconds"),
            "other_lines",
        )
    )


def _cumulative_line_counts(
    line_times: DataFrame, lookup_times: DataFrame
) -> DataFrame:
    """Return the line count (`n`) and running total (`up_to`) by `time`, exact at `lookup_times`.

    Lines are counted per minute, or per timestamp in the minutes that contain a lookup time.
    """
    minute = floor_to_multiple("time", seconds_to_micros(60)).alias("minute")
    lookup_minutes = lookup_times.select(minute, F.lit(True).alias("probed")).distinct()
    bucket = F.when(F.col("probed"), F.col("time")).otherwise(F.col("minute"))
    bucket_counts = (
        line_times.select("time", minute)
        .join(materialize(lookup_minutes, "probed"), "minute", "left")
        .groupBy(bucket.alias("time"))
        .agg(F.count("*").alias("n"))
        .withColumn("site", F.lit(0))
    )
    timeline = Timeline.of(materialize(bucket_counts, "cells"), ["site"], ["time"])
    return timeline.annotate(up_to=running_sum("n")).rows


def detect_clock_skew(
    lines: DataFrame,
    tolerance_seconds: float = 60,
    jitter_seconds: int = 5,
    min_lines: int = 3,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the ingest-time hours in which an access point's clock skew exceeded the tolerance.

    Clock skew reorders events and so produces spurious movements. Log shipping can only add delay,
    so the hour's lowest-latency line gives the clock's `offset_seconds` (positive if it is ahead).
    Skew shifts all lines equally, whereas late lines have varying delays or arrive in a batch.
    The lines within the jitter of that offset (`lines_off`) must therefore be the hour's majority,
    number at least `min_lines`, and be ingested over a period longer than the tolerance. An hour
    is also excluded if, within a day of it, lines with that offset arrived interleaved with
    lower-latency lines, as happens with a steady backlog.
    """
    hour_key = ["ap_name", "hour_start"]
    offset_stats = materialize(
        parse_lines(lines, rules, only=("local_time", "ap_name"))
        .dropna(subset=["local_time", "ap_name"])
        .withColumn("stored", to_ingest_time("ingest_ns", rules))
        .groupBy(
            "ap_name",
            start_of_hour("stored").alias("hour_start"),
            F.round(micros_to_seconds(-ingest_delay_micros(rules))).alias("offset"),
        )
        .agg(
            F.count("*").alias("n"),
            F.min("stored").alias("first"),
            F.max("stored").alias("last"),
        ),
        "offsets",
    )
    max_offset = F.max("offset").over(Window.partitionBy(*hour_key))
    within_jitter = F.col("agrees")
    hourly_stats = (
        offset_stats.withColumn(
            "agrees", F.col("offset") >= max_offset - jitter_seconds
        )
        .groupBy(*hour_key)
        .agg(
            F.sum("n").alias("line_count"),
            F.sum(F.when(within_jitter, F.col("n"))).alias("lines_off"),
            F.max("offset").alias("offset_seconds"),
            F.min(F.when(within_jitter, F.col("first"))).alias("since"),
            F.max(F.when(within_jitter, F.col("last"))).alias("until"),
        )
    )
    confirmed_delays = (
        offset_stats.join(hourly_stats, hour_key)
        .where(F.col("offset") < F.col("offset_seconds") - tolerance_seconds)
        .where((F.col("first") < F.col("until")) & (F.col("last") > F.col("since")))
        .select(*hour_key, "offset")
        .toDF("delayed_ap", "delayed_hour", "delay")
    )
    is_backlog = [
        F.col("ap_name") == F.col("delayed_ap"),
        F.col("offset_seconds") == F.col("delay"),
        F.abs(micros_between("hour_start", "delayed_hour"))
        <= seconds_to_micros(SECONDS_PER_DAY),
    ]
    return (
        hourly_stats.where(F.abs("offset_seconds") > tolerance_seconds)
        .where(
            (F.col("lines_off") >= min_lines)
            & (2 * F.col("lines_off") > F.col("line_count"))
        )
        .where(micros_between("since", "until") > seconds_to_micros(tolerance_seconds))
        .join(confirmed_delays, is_backlog, "left_anti")
        .drop("since", "until")
    )


def count_handovers(
    lines: DataFrame, return_seconds: float = 30, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Count handovers per access point pair, and how many are quickly reversed (ping-pong).

    A high `returns` count indicates overlapping coverage, which makes stationary users appear to
    move back and forth. Retries are not debounced first, since they are part of that behaviour.
    """
    associations = extract_valid_events(lines, rules).where(
        is_association() & F.isnotnull("client_mac")
    )
    materialized = materialize(
        associations.select("client_mac", *EVENT_ORDER, "ap_name"), "roaming"
    )
    timeline = Timeline.of(materialized, ["client_mac"], EVENT_ORDER).annotate(
        before=previous_row("ap_name", "local_time"),
        after=next_row("ap_name", "local_time"),
    )
    idle_micros = micros_between("before.local_time", "local_time")
    is_short_dwell = micros_between(
        "local_time", "after.local_time"
    ) <= seconds_to_micros(return_seconds)
    is_ping_pong = is_short_dwell & (F.col("after.ap_name") == F.col("before.ap_name"))
    return (
        timeline.rows.where(F.col("ap_name") != F.col("before.ap_name"))
        .where(idle_micros <= seconds_to_micros(rules.session_gap_seconds))
        .groupBy(
            F.col("before.ap_name").alias("from_ap"), F.col("ap_name").alias("to_ap")
        )
        .agg(
            F.count("*").alias("handovers"),
            F.count_distinct("client_mac").alias("devices"),
            F.count_if(is_ping_pong).alias("returns"),
        )
    )


# Job entry points. Each reads its input tables from `data_dir`.


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return count_rows_by_stage(lines, ZoneLookup(access_points))


def ap_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retries, spikes and signal strength per access point and band."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return compute_radio_metrics(build_user_events(lines))


def ap_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than an hour in each access point's log."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return find_log_gaps(lines)


def ap_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which an access point's clock skew exceeded one minute."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return detect_clock_skew(lines)


def ap_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and ping-pong handovers per access point pair."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return count_handovers(lines)


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visit counts and durations across session gap thresholds."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    associations = build_user_events(lines).where(is_association())
    projected = associations.select("seq", "user_id", "local_time", "event_type")
    return sweep_session_gaps(get_kept_associations(materialize(projected, "events")))


def devices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's MAC addresses, and their events per identity resolution rule."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return count_devices(build_user_events(lines))


def approx_busy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that generate at least 1% of a day's events."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    return find_heavy_users(build_user_events(lines))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts and devices linked by logins and the device registry."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    registry = spark.read.schema(DEVICE_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/device_registry.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    logins = extract_logins(lines).drop("seq")
    return cluster_identities(registry.unionByName(logins))
