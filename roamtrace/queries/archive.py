"""Feature extraction, validation and loading for the visit archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace import schemas
from roamtrace.config import DEFAULT_RULES, SiteRules
from roamtrace.functions.paths import split_path
from roamtrace.functions.times import format_duration, seconds_between
from roamtrace.operators.reshape import with_columns_no_pushdown, translate
from roamtrace.plans.events import ZoneLookup, ZoneModel
from roamtrace.plans.flows import summarize_flows
from roamtrace.queries.reports import prepare_report_flows
from roamtrace.schemas import (
    ACCESS_POINTS_SCHEMA,
    FLOW_ARCHIVE_SCHEMA,
    LOG_LINES_SCHEMA,
    ZONES_SCHEMA,
)
from roamtrace.sources.log_store import IngestTimeRange
from roamtrace.storage.outputs import OutputFolder
from roamtrace.storage.scratch import materialize, create_scratch_dir, scratch_scope

# Validation and feature extraction for archived visits.

_ROW_DEFECTS = (
    "not_positive",
    "wrong_duration",
    "missing_path",
    "unknown_zone",
    "repeated_zone",
)

# Spark map lookups are linear scans, so a join is faster above this size.
_MAX_MAPPED_ZONES = 1_000


def _with_codes(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each path's zone `codes` and their `labels` (null for unknown codes).

    A building's zones are sent to every task as a single map to avoid shuffling the visits. Falls
    back to a join if the zone table is too large.
    """
    labels = zones.select(F.col("zone").alias("key"), F.col("label").alias("value"))
    flows_with_codes = flows.withColumn("codes", split_path("zone_flow"))
    if len(labels.take(_MAX_MAPPED_ZONES + 1)) > _MAX_MAPPED_ZONES:
        return translate(flows_with_codes, "codes", labels, "labels")
    label_map = labels.agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value")))
    ).scalar()
    path_labels = F.transform("codes", lambda code: F.try_element_at("labels", code))
    return flows_with_codes.withColumn("labels", label_map).withColumn(
        "labels", path_labels
    )


def add_flow_features(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `duration_seconds`, `start_hour`, `start_date`, and the path as `codes` and `labels`."""
    return _with_codes(prepare_report_flows(flows), zones).select(
        *flows.columns,
        seconds_between("start_time", "end_time").alias("duration_seconds"),
        F.hour("start_time").alias("start_hour"),
        F.to_date("start_time").alias("start_date"),
        "codes",
        F.zip_with(
            "labels", "codes", lambda label, code: F.coalesce(label, code)
        ).alias("labels"),
    )


def find_invalid_rows(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the archive rows that fail validation, with the failed checks in `reasons`.

    If a flow was loaded more than once in a week, all of its rows are flagged as `repeated_flow`,
    since the archive does not indicate which duplicate is correct.
    """
    duplicates = (
        archive.groupBy("week_start", "flow")
        .agg((F.count("*") > 1).alias("repeated_flow"))
        .where(F.col("repeated_flow"))
    )
    has_positive_duration = F.col("end_time") > F.col("start_time")
    duration_matches = F.col("duration").eqNullSafe(
        format_duration("start_time", "end_time")
    )
    repeated_codes = F.filter(
        "codes", lambda code, index: code == F.get("codes", index - 1)
    )
    checks = {
        "repeated_flow": F.col("repeated_flow"),
        "not_positive": ~has_positive_duration,
        "wrong_duration": has_positive_duration & ~duration_matches,
        "missing_path": F.isnull("zone_flow"),
        "unknown_zone": F.exists("labels", lambda label: label.isNull()),
        "repeated_zone": F.size(repeated_codes) > 0,
    }
    reasons = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    enriched = _with_codes(archive, zones).join(
        materialize(duplicates, "repeats"), ["week_start", "flow"], "left"
    )
    return (
        with_columns_no_pushdown(enriched, reasons=reasons)
        .where(F.size("reasons") > 0)
        .select(*archive.columns, "reasons")
    )


def count_defects(archive: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Count archive rows per week, along with each defect reported by `find_invalid_rows`."""
    row_counts = archive.groupBy("week_start").agg(
        F.count("*").alias("n"),
        (F.count("*") - F.count_distinct("flow")).alias("extra_rows"),
    )
    defect_counts = invalid_rows.groupBy("week_start").agg(
        *(
            F.count_if(F.array_contains("reasons", name)).alias(name)
            for name in _ROW_DEFECTS
        )
    )
    return row_counts.join(defect_counts, "week_start", "left").fillna(0)


# Maintenance of the visit archive, a table partitioned by `week_start`.


def load_week(
    log: DataFrame,
    model: ZoneModel,
    week_start: dt.date,
    initial: DataFrame,
    output: str,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Load one week of visits into `<output>/flow_archive` and return the full archive.

    A missing archive is initialized from `initial`. The week's partition is overwritten even if
    there are no visits, so the load is idempotent and can be rerun to recover from a failure.
    """
    folder = OutputFolder(log.sparkSession, output)
    folder.create_if_missing("flow_archive", initial, "week_start")
    week = IngestTimeRange.of_days(week_start, 7, rules)
    lines = log.where((F.col("job") == rules.job) & week.condition)
    with scratch_scope():
        flows = summarize_flows(lines, model, rules)
        folder.replace_partition("flow_archive", flows, "week_start", week_start)
    return folder.read("flow_archive", schemas.FLOW_ARCHIVE_SCHEMA)


def audit_archive(archive: DataFrame, zones: DataFrame, output: str) -> DataFrame:
    """Write invalid archive rows to `<output>/quarantine` and return weekly defect counts."""
    folder = OutputFolder(archive.sparkSession, output)
    with scratch_scope():
        quarantine = folder.replace("quarantine", find_invalid_rows(archive, zones))
    return count_defects(archive, quarantine)


# Job entry points. Each reads its input tables from `data_dir`.


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's exact duration, start hour and date, and path as codes and labels."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return add_flow_features(archive, zones).select(
        "flow",
        "week_start",
        "duration_seconds",
        "start_hour",
        "start_date",
        "codes",
        "labels",
    )


def flow_archive_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the archived visits and return weekly defect counts."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    return audit_archive(archive, zones, output)


def flow_archive_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    week_start: dt.date = dt.date(2024, 3, 4),
) -> DataFrame:
    """Load one week of visits from the log and return the updated archive."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    return load_week(log, model, week_start, archive, output)
