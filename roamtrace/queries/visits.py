"""Build visits from raw log lines: individual stages and end-to-end pipelines for each source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace.config import ANONYMOUS, DEFAULT_RULES, SiteRules
from roamtrace.functions import fields
from roamtrace.plans.events import (
    ZoneLookup,
    ZoneModel,
    get_device_owners,
    number_events,
    parse_lines,
    build_user_events,
    with_order_key,
)
from roamtrace.plans.flows import (
    build_clean_events,
    build_flow_events,
    flow_name,
    get_kept_associations,
    mark_kept_associations,
    mark_spikes,
    sessionize,
    summarize_flows,
)
from roamtrace.schemas import ACCESS_POINTS_SCHEMA, LOG_LINES_SCHEMA
from roamtrace.sources.saved_logs import (
    extract_export_lines,
    find_files_without_line_column,
    extract_page_entries,
    find_unreadable_pages,
)
from roamtrace.storage.outputs import OutputFolder
from roamtrace.storage.scratch import materialize, create_scratch_dir, scratch_scope

# Pipelines that build the visits table from each type of log source.


def write_flows(
    lines: DataFrame, model: ZoneModel, output: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Build visits from `lines`, write them to `<output>/flows` and return them."""
    with scratch_scope():
        flows = summarize_flows(lines, model, rules)
        return OutputFolder(lines.sparkSession, output).replace("flows", flows)


def flows_from_text(
    text: DataFrame, model: ZoneModel, output: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Run `write_flows` on a single column of raw lines, such as plain syslog files."""
    with scratch_scope():
        lines = with_order_key(text.toDF("line"), F.xxhash64("line"))
        return write_flows(lines, model, output, rules)


def read_saved_pages(pages: DataFrame, output: str) -> DataFrame:
    """Parse log entries from saved responses, quarantining invalid pages in `unreadable_pages`."""
    output_folder = OutputFolder(pages.sparkSession, output)
    output_folder.replace("unreadable_pages", find_unreadable_pages(pages))
    return extract_page_entries(pages)


def flows_from_saved_pages(
    pages: DataFrame, model: ZoneModel, output: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Run `write_flows` on saved responses, deduplicating entries across pages."""
    entries = (
        read_saved_pages(pages, output)
        .where(F.col("job") == rules.job)
        .where(F.isnotnull("ingest_ns") & F.isnotnull("line"))
        .select("ingest_ns", "host", "line")
        .distinct()
    )
    with scratch_scope():
        return write_flows(
            with_order_key(entries, "ingest_ns", "line"), model, output, rules
        )


def read_exports(files: DataFrame, output: str) -> DataFrame:
    """Extract log lines from CSV exports, listing files with no line column in `skipped_files`."""
    output_folder = OutputFolder(files.sparkSession, output)
    output_folder.replace("skipped_files", find_files_without_line_column(files))
    return extract_export_lines(files)


def flows_from_exports(
    files: DataFrame, model: ZoneModel, output: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Run `write_flows` on CSV exports, treating all files as a single log."""
    # Each file is read by a single task, so rebalance to parse its lines in parallel.
    lines = read_exports(files, output).hint("rebalance")
    with scratch_scope():
        return write_flows(with_order_key(lines, "line"), model, output, rules)


# Job entry points. Each reads its input tables from `data_dir`.

# Columns from `build_user_events` required for sessionization.
_SESSIONIZATION_COLUMNS = ("seq", "user_id", "local_time", "event_type")


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw access point log line into eight typed fields."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    return parse_lines(lines.select("seq", "line")).drop("line")


def device_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each device to the user who most recently logged in on it."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    return get_device_owners(lines)


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete events with sufficient signal, resolved to users and numbered per user."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    numbered_events = number_events(build_user_events(lines))
    return numbered_events.select(
        "seq",
        "user_id",
        "position",
        "user_type",
        "local_time",
        "event_type",
        "client_mac",
        *fields.READING_COLUMNS,
    )


def classify_inout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each log line's signal reading as inside or outside the building."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    readings = parse_lines(
        lines.select("seq", "line"), only=fields.READING_COLUMNS
    ).drop("line")
    return readings.withColumn("inout", fields.inout(DEFAULT_RULES))


def debounce_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each association as either kept or a retry of the previous one."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    events = materialize(
        build_user_events(lines).select(*_SESSIONIZATION_COLUMNS), "events"
    )
    return mark_kept_associations(events).select("seq", "user_id", "local_time", "kept")


def sessionize_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize debounced associations into numbered visits per user."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    events = materialize(
        build_user_events(lines).select(*_SESSIONIZATION_COLUMNS), "events"
    )
    sessionized = sessionize(get_kept_associations(events))
    return sessionized.rows.select(
        "seq", "user_id", "local_time", "flow_no", flow_name()
    )


def attach_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to visits, including the time of each event's anchor association."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    events = materialize(
        build_user_events(lines).select(*_SESSIONIZATION_COLUMNS), "events"
    )
    flow_events = build_flow_events(events).rows
    return flow_events.select(
        "seq", "user_id", "local_time", "event_type", flow_name(), "anchor_time"
    )


def flag_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag single-event switches to another access point, band or device within a visit."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    events = build_user_events(lines).select(
        *_SESSIONIZATION_COLUMNS, "ap_name", "band", "client_mac"
    )
    flagged = mark_spikes(build_flow_events(materialize(events, "events"))).rows
    return flagged.select(
        "seq", flow_name(), "ap_spike", "band_spike", "device_switch", "removed"
    )


def located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean event table: denoised events enriched with user, visit and zone."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    return build_clean_events(lines, ZoneLookup(access_points)).rows.select(
        "seq",
        "user_id",
        flow_name(),
        "user_type",
        "local_time",
        "ap_name",
        "inout",
        "zone",
    )


def flow_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return one row per visit with its user, times, zone path and in/out path."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    return write_flows(lines, model, output)


def guarded_flow_summary(
    spark: SparkSession,
    data_dir: str,
    ignored_accounts: tuple[str, ...] = (ANONYMOUS,),
    attach_limit_seconds: float | None = 3_600,
) -> DataFrame:
    """Summarize visits without merging users of a shared account or attaching stale disconnects."""
    raw_logs = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    lines = raw_logs.where(F.col("job") == DEFAULT_RULES.job)
    rules = SiteRules(
        ignored_accounts=ignored_accounts, attach_limit_seconds=attach_limit_seconds
    )
    return summarize_flows(lines, ZoneLookup(access_points), rules)
