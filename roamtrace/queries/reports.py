"""Space-usage report: metric computation, JSON serialization and publishing jobs."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace import schemas
from roamtrace.config import DEFAULT_RULES, REPORT_TIME, SiteRules
from roamtrace.functions.times import start_of_week, to_ingest_date
from roamtrace.plans.events import ZoneLookup, ZoneModel, with_order_key
from roamtrace.plans.flows import summarize_flows
from roamtrace.queries.movement import (
    COUNT_SUFFIX,
    TopKSpec,
    count_visits_by_entrance,
    count_visits_by_exit,
    mean_duration_by_last_zone,
    build_route_table,
    compute_top_k_lists,
    top_routes,
)
from roamtrace.queries.usage import (
    bucket_aggregate,
    count_daily_users,
    total_aggregates,
    zone_hour_matrix,
    zone_peaks,
)
from roamtrace.queries.visits import flows_from_exports, write_flows
from roamtrace.schemas import (
    ACCESS_POINTS_SCHEMA,
    FLOW_ARCHIVE_SCHEMA,
    LOG_EXPORTS_SCHEMA,
    LOG_LINES_SCHEMA,
    ZONES_SCHEMA,
)
from roamtrace.session import run_concurrently
from roamtrace.sources.log_store import HttpLogStore, IngestTimeRange, scan_log_range
from roamtrace.storage.files import Location
from roamtrace.storage.outputs import OutputFolder
from roamtrace.storage.scratch import materialize, create_scratch_dir, scratch_scope

# The space-usage report: fifteen statistics over a table of visits.

# Report labels for a zone's peak hourly count and the hour in which it occurs.
PEAK_COUNT = "최대 혼잡도"
PEAK_HOUR = "혼잡 발생 시간대"

# Top-level keys of the JSON report, in output order.
SECTIONS = (
    "duration_distribution",
    "zone_avg_duration",
    "zone_hour_flow",
    "zone_peak_info",
    "zone_first_visits",
    "zone_last_visits",
    "top_multi_flows",
    "zone_appearance",
    "hub_zones",
    "subflows_2",
    "subflows_3",
    "unique_users_by_date",
    "avg_duration",
    "max_duration",
    "flow_count",
)

# Most sections serialize as item-to-value objects. The exceptions below are scalars, nested objects
# keyed by `detail`, and arrays of records (mapped here to the name of their count field).
_TOTAL_SECTIONS = ("avg_duration", "max_duration", "flow_count")
_NESTED_SECTIONS = ("zone_hour_flow", "zone_peak_info")
_RECORD_SECTIONS = {
    "zone_first_visits": "first_visit_count",
    "zone_last_visits": "last_visit_count",
}

TOP_LISTS = {
    "top_multi_flows": TopKSpec(k=5),
    "zone_appearance": TopKSpec(k=5, length=1),
    "hub_zones": TopKSpec(k=3, length=1, margin=1),
    "subflows_2": TopKSpec(k=5, length=2),
    "subflows_3": TopKSpec(k=5, length=3),
}


def prepare_report_flows(flows: DataFrame) -> DataFrame:
    """Validate required columns and cast timestamp or string time columns to `timestamp_ntz`."""
    time_cols = ("start_time", "end_time")
    schemas.require_columns(
        flows, ("flow", "user_id", *time_cols, "zone_flow"), "The flow table"
    )
    return flows.withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in time_cols}
    )


def report_rows(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the report metrics in long format: `section`, `item`, `detail` and `value`.

    `position` orders rows within a section, and `code` disambiguates zones with the same label.
    `flows` should be materialized: it is scanned three times, or four if a top-k list has a tie.
    """
    flows = prepare_report_flows(flows)
    start_hour = F.hour("start_time").alias("start_hour")

    def compute_route_stats() -> tuple[DataFrame, DataFrame, DataFrame]:
        routes = materialize(build_route_table(flows, start_hour), "routes")
        zone_hour_counts = (
            routes.withColumn("zone", F.explode("codes"))
            .groupBy("zone", "start_hour")
            .agg(F.sum("flows").alias("n"))
        )
        return routes, *run_concurrently(
            flows.sparkSession,
            lambda: materialize(zone_hour_counts, "hourly"),
            lambda: compute_top_k_lists(flows, routes, zones, TOP_LISTS),
        )

    duration_stats = flows.agg(bucket_aggregate(), *total_aggregates())
    (routes, hourly_counts, top_k), duration_stats, daily_users = run_concurrently(
        flows.sparkSession,
        compute_route_stats,
        lambda: materialize(duration_stats, "lengths"),
        lambda: materialize(count_daily_users(flows), "users"),
    )

    def section_columns(
        name: str | Column, item: str | Column, value: str, **overrides: str | Column
    ) -> list[Column]:
        """Return the columns that project a metric onto the common report schema."""
        fields = {
            "section": F.lit(name),
            "item": item,
            "detail": F.lit(""),
            "value": value,
        }
        fields |= {"position": F.lit(0), "code": F.lit(""), **overrides}
        types = {"value": "double", "position": "bigint"}
        columns = {
            key: F.col(c) if isinstance(c, str) else c for key, c in fields.items()
        }
        return [
            column.cast(types.get(key, "string")).alias(key)
            for key, column in columns.items()
        ]

    peak_metrics = F.create_map(
        F.lit(PEAK_COUNT), "peak_count", F.lit(PEAK_HOUR), "peak_hour"
    )
    peaks = zone_peaks(hourly_counts, zones).select("*", F.explode(peak_metrics))
    peak_overrides = {"detail": "key", "position": -F.col("peak_count"), "code": "zone"}
    hourly_overrides = {"detail": "start_hour", "code": "zone"}
    sections = (
        duration_stats.select(F.inline("buckets")).select(
            section_columns(
                "duration_distribution", "bucket", "n", position="bucket_no"
            )
        ),
        mean_duration_by_last_zone(routes, zones).select(
            section_columns("zone_avg_duration", "label", "avg_seconds", code="zone")
        ),
        zone_hour_matrix(hourly_counts, zones).select(
            section_columns("zone_hour_flow", "label", "n", **hourly_overrides)
        ),
        peaks.select(
            section_columns("zone_peak_info", "label", "value", **peak_overrides)
        ),
        count_visits_by_entrance(routes, zones).select(
            section_columns("zone_first_visits", "zone", "first_visit_count")
        ),
        count_visits_by_exit(routes, zones).select(
            section_columns("zone_last_visits", "zone", "last_visit_count")
        ),
        top_k.select(
            section_columns(F.col("name"), "path", "n", position="rank", code="codes")
        ),
        daily_users.select(
            section_columns("unique_users_by_date", "start_date", "users")
        ),
        duration_stats.unpivot([], list(_TOTAL_SECTIONS), "name", "total").select(
            section_columns(F.col("name"), F.lit(""), "total")
        ),
    )
    return reduce(DataFrame.union, sections)


def report_text(rows: DataFrame) -> Iterator[str]:
    """Stream materialized `report_rows` as one JSON document, keeping null and empty sections.

    Rows are sorted in Spark and serialized incrementally, so the document can be any size.
    An unknown zone code can collide with another zone's label. Object keys must be unique, so the
    duplicate is written as `<label> (2)`.
    """
    occurrence = F.row_number().over(
        Window.partitionBy("section", "detail", "item").orderBy("code")
    )
    suffixed_key = F.format_string("%s (%d)", "item", occurrence)
    key = F.when(occurrence > 1, suffixed_key).otherwise(F.col("item"))
    sorted_rows = rows.withColumn("key", key).orderBy(
        F.array_position(F.lit(list(SECTIONS)), F.col("section")),
        F.col("detail").try_cast("int"),
        F.col("detail") == PEAK_HOUR,
        "position",
        "key",
    )
    section_groups = groupby(sorted_rows.toLocalIterator(), lambda row: row.section)
    next_section, entries = next(section_groups, (None, ()))
    for index, name in enumerate(SECTIONS):
        yield f'{"," if index else "{"}"{name}":'
        yield from _serialize_section(
            name, entries if name == next_section else iter(())
        )
        if name == next_section:
            next_section, entries = next(section_groups, (None, ()))
    yield "}"


def _serialize_section(name: str, entries: Iterator[Row]) -> Iterator[str]:
    def to_json(value: object) -> str:
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    def format_value(entry: Row) -> object:
        if name.endswith("_duration"):
            return entry.value
        return (
            f"{entry.value:.0f}{COUNT_SUFFIX}"
            if name == "top_multi_flows"
            else int(entry.value)
        )

    def serialize_rows(rows: Iterator[Row]) -> Iterator[str]:
        yield "[" if name in _RECORD_SECTIONS else "{"
        for index, row in enumerate(rows):
            if name in _RECORD_SECTIONS:
                member = to_json(
                    {"zone": row.item, _RECORD_SECTIONS[name]: format_value(row)}
                )
            else:
                member = f"{to_json(str(row.key))}:{to_json(format_value(row))}"
            yield f",{member}" if index else member
        yield "]" if name in _RECORD_SECTIONS else "}"

    if name in _TOTAL_SECTIONS:
        yield to_json(format_value(next(entries)))
    elif name in _NESTED_SECTIONS:
        yield "{"
        for index, (detail, rows) in enumerate(
            groupby(entries, lambda row: row.detail)
        ):
            yield f"{',' if index else ''}{to_json(detail)}:"
            yield from serialize_rows(rows)
        yield "}"
    else:
        yield from serialize_rows(entries)


# Publishing the space-usage report: for a flow table, for last week, or as a weekly backfill.

logger = logging.getLogger(__name__)

REPORT_FILE = "report.json"


def publish_report(flows: DataFrame, zones: DataFrame, output: str) -> DataFrame:
    """Write the report for materialized `flows` to `report.json` and the `report_rows` table.

    Both outputs are fully staged before either replaces an existing version. Returns the table.
    """
    spark = flows.sparkSession
    table, document = (
        Location(spark, output) / name for name in ("report_rows", REPORT_FILE)
    )
    with scratch_scope(), table.drafted() as staged_table, document.drafted() as staged_document:
        rows = report_rows(flows, zones)
        rows.write.parquet(staged_table.path)
        staged_rows = spark.read.schema(rows.schema).parquet(staged_table.path)
        staged_document.write_pieces(report_text(staged_rows))
    return spark.read.schema(rows.schema).parquet(table.path).drop("position", "code")


def report_last_week(
    log: DataFrame | HttpLogStore,
    model: ZoneModel,
    zones: DataFrame,
    as_of: dt.datetime,
    output: str,
    rules: SiteRules = DEFAULT_RULES,
    days: int = 7,
) -> DataFrame:
    """Write the flows and report for log lines ingested in the `days` full days before `as_of`.

    `log` is either a log server or a table matching `schemas.LOG_LINES_SCHEMA`, from which only
    that date range is read.
    """
    time_range = IngestTimeRange.before(as_of, days, rules)
    with scratch_scope():
        lines = scan_log_range(zones.sparkSession, log, rules.job, time_range)
        if isinstance(log, HttpLogStore):
            lines = with_order_key(lines, "ingest_ns", F.xxhash64("line"))
        flows = write_flows(lines, model, output, rules)
    return publish_report(flows, zones, output)


def export_report(
    files: DataFrame,
    model: ZoneModel,
    zones: DataFrame,
    output: str,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the flows and report for exported CSV files."""
    return publish_report(
        flows_from_exports(files, model, output, rules), zones, output
    )


def backfill_weeks(
    log: DataFrame,
    model: ZoneModel,
    zones: DataFrame,
    output: str,
    rules: SiteRules = DEFAULT_RULES,
    max_concurrent_weeks: int = 4,
) -> DataFrame:
    """Run the weekly job for every week of the log, and return one summary row per week.

    Each week writes a `weekly_flows` partition, a directory in `reports` and finally a completion
    marker in `finished`. Reruns skip weeks whose marker matches their current line count.
    """
    spark = log.sparkSession
    folder = OutputFolder(spark, output)
    lines = log.where(F.col("job") == rules.job)
    week_start = start_of_week(to_ingest_date("ingest_ns", rules)).alias("week_start")
    weeks = folder.replace(
        "weeks", lines.groupBy(week_start).agg(F.count("*").alias("line_count"))
    )

    def process_week(monday: dt.date, line_count: int) -> None:
        marker = folder / "finished" / f"{monday}.json"
        marker_json = json.dumps({"week_start": str(monday), "line_count": line_count})
        if marker.exists() and marker.read_text() == marker_json:
            logger.info("The week of %s is already finished", monday)
            return
        with scratch_scope():
            week_lines = lines.where(
                IngestTimeRange.of_days(monday, 7, rules).condition
            )
            flows = summarize_flows(week_lines, model, rules)
            stored_flows = folder.replace_partition(
                "weekly_flows", flows, "week_start", monday
            )
            publish_report(stored_flows, zones, (folder / "reports" / str(monday)).path)
        marker.write_text(marker_json)

    tasks = [partial(process_week, *week) for week in sorted(weeks.collect())]
    run_concurrently(spark, *tasks, at_once=max_concurrent_weeks)

    (folder / "weekly_flows").make_folder()
    all_flows = folder.read("weekly_flows", schemas.FLOW_ARCHIVE_SCHEMA)
    totals = all_flows.groupBy("week_start").agg(
        F.count_distinct("user_id").alias("users"), *total_aggregates()
    )
    return (
        weeks.join(totals, "week_start", "left")
        .fillna({"flow_count": 0, "users": 0})
        .select(*weeks.columns, "flow_count", "users", "avg_duration", "max_duration")
    )


# Job entry points. Each reads its input tables from `data_dir`.


def usage_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report for the full visit archive and return one row per metric value."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    return publish_report(archive, zones, output)


def usage_report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-archive report as a single row of nested JSON for downstream consumers."""
    output = create_scratch_dir(spark, "output")
    usage_report(spark, data_dir, output)
    return spark.read.text(f"{output}/{REPORT_FILE}").toDF("document")


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: dt.datetime = REPORT_TIME,
) -> DataFrame:
    """Publish the report for last week's log lines and return one row per metric value."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    return report_last_week(log, model, zones, as_of, output)


def csv_export_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report for the exported CSV files and return one row per metric value."""
    files = spark.read.schema(LOG_EXPORTS_SCHEMA).parquet(
        f"{data_dir}/log_exports.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    return export_report(files, model, zones, output)


def weekly_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill flows and reports for every week in the log and return one summary row per week."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    return backfill_weeks(log, model, zones, output)


def top_routes_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five most frequent routes through the building directly from the raw log."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    flows = summarize_flows(lines, ZoneLookup(access_points))
    return top_routes(materialize(flows, "flows"), zones)
