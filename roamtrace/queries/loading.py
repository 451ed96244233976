"""Ingestion from each log source and incremental updates to stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace import schemas
from roamtrace.config import DEFAULT_RULES, REPORT_TIME, SiteRules
from roamtrace.functions.times import to_ingest_date, to_ingest_ns
from roamtrace.operators.timeline import Timeline, row_number
from roamtrace.plans.events import ZoneLookup, get_device_owners, parse_lines
from roamtrace.plans.incremental import IncrementalFlows
from roamtrace.queries.visits import (
    flows_from_saved_pages,
    read_exports,
    read_saved_pages,
)
from roamtrace.schemas import (
    ACCESS_POINTS_SCHEMA,
    DEVICE_REGISTRY_SCHEMA,
    LOG_EXPORTS_SCHEMA,
    LOG_LINES_SCHEMA,
    LOG_PAGES_SCHEMA,
)
from roamtrace.sources.log_store import (
    HttpLogStore,
    IngestTimeRange,
    scan_log_range,
    ingested_between,
)
from roamtrace.storage.outputs import OutputFolder, Snapshots
from roamtrace.storage.scratch import materialize, create_scratch_dir

# Raw log ingestion: validate lines into an event table and merge saved pages into a log table.

ACCEPTED = "accepted"

MERGED_LOG_SCHEMA = (
    f"{schemas.LOG_LINES_SCHEMA}, from_saved_page boolean, store_date date"
)
_ENTRY_KEY = ("ingest_ns", "job", "host", "line")


def line_outcome(rules: SiteRules) -> Column:
    """Return the first validation failure for a parsed line, or `ACCEPTED` if there is none."""
    return (
        F.when(F.isnull("line") | (F.col("line") == ""), "empty_line")
        .when(F.isnull("local_time"), "bad_time")
        .when(F.isnull("ap_name"), "no_ap")
        .when(F.isnull("band"), "no_band")
        .when(F.isnull("rssi"), "no_rssi")
        .when(F.col("rssi") < rules.min_rssi, "weak_signal")
        .otherwise(ACCEPTED)
    )


def write_event_table(
    log: DataFrame, output: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Write valid log lines to `events` and the rest to `quarantine`, and return outcome counts.

    Both tables have the typed fields and are partitioned by `store_date`; only `quarantine` keeps
    the raw `line`. Pass complete days: partitions for the dates in `log` are overwritten, and all
    others are left unchanged.
    """
    folder = OutputFolder(log.sparkSession, output)
    is_accepted = F.col("outcome") == ACCEPTED
    validated = (
        parse_lines(
            log.where(F.col("job") == rules.job).select("seq", "ingest_ns", "line"),
            rules,
        )
        .withColumns(
            {
                "outcome": line_outcome(rules),
                "store_date": to_ingest_date("ingest_ns", rules),
            }
        )
        .withColumn("line", F.when(~is_accepted, F.col("line")))
    )
    tables = ("events", "quarantine")
    routed = validated.withColumn(
        "table", F.when(is_accepted, "events").otherwise("quarantine")
    )
    written_dates = folder.replace_partitions(tables, routed, "store_date")

    events, quarantine = (folder.read(table, validated.schema) for table in tables)
    return (
        events.union(quarantine)
        .where(F.col("store_date").cast("string").isin(written_dates))
        .groupBy("store_date", "outcome")
        .agg(F.count("*").alias("n"), F.count("identity").alias("with_identity"))
    )


def insert_saved_entries(
    log: DataFrame, pages: DataFrame, output: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Insert new entries from saved `pages` into `<output>/log` and count its rows by date and job.

    The target table is append-only and starts as a copy of `log`. Each run deduplicates against
    its current contents, so the merge is idempotent across reruns and restarts.
    """
    folder = OutputFolder(log.sparkSession, output)

    def to_target_schema(df: DataFrame, from_saved_page: bool) -> DataFrame:
        source_flag = F.lit(from_saved_page).alias("from_saved_page")
        ingest_date = to_ingest_date("ingest_ns", rules).alias("store_date")
        return df.select("seq", *_ENTRY_KEY, source_flag, ingest_date)

    folder.create_if_missing("log", to_target_schema(log, False), "store_date")
    target = folder.read("log", MERGED_LOG_SCHEMA)

    entries = materialize(read_saved_pages(pages, output), "entries")
    has_required_fields = (
        F.isnotnull("ingest_ns") & F.isnotnull("job") & F.isnotnull("line")
    )
    folder.replace("rejected_entries", entries.where(~has_required_fields))
    new_entries = materialize(
        _find_missing_entries(entries.where(has_required_fields), target), "missing"
    )
    folder.append(
        "log",
        to_target_schema(_with_unused_seq(new_entries, target), True),
        "store_date",
    )

    merged = folder.read("log", MERGED_LOG_SCHEMA)
    return merged.groupBy("store_date", "job").agg(
        F.count_if(~F.col("from_saved_page")).alias("existing"),
        F.count_if("from_saved_page").alias("inserted"),
    )


def _find_missing_entries(entries: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct entries that are not in `target`.

    A semi join on the key hash prefilters the large target table to candidate matches. This avoids
    shuffling the table as long as the set of hashes is small enough to broadcast.
    """
    entry_hash = F.xxhash64(*_ENTRY_KEY).alias("entry_hash")
    incoming_hashes = entries.select(entry_hash).distinct()
    candidates = target.select(*_ENTRY_KEY, entry_hash).join(
        materialize(incoming_hashes, "offered"), "entry_hash", "left_semi"
    )
    # A struct join key is null-safe, so entries with a null host still match.
    join_key = F.struct(*_ENTRY_KEY).alias("entry")
    existing_keys = candidates.select(join_key).distinct()
    return (
        entries.select(join_key)
        .distinct()
        .join(existing_keys, "entry", "left_anti")
        .select("entry.*")
    )


def _with_unused_seq(entries: DataFrame, target: DataFrame) -> DataFrame:
    """Assign the entries consecutive `seq` values not used in `target`, in ingestion order."""
    seq_offset = _find_unused_seq_start(target, entries.count()) - 1
    timeline = Timeline.of(entries.withColumn("log", F.lit(0)), ["log"], _ENTRY_KEY)
    numbered = timeline.annotate(position=row_number()).rows
    return numbered.withColumn("seq", F.col("position") + seq_offset)


def _find_unused_seq_start(target: DataFrame, length: int) -> int:
    """Find the start of `length` unused `seq` values, after the maximum unless int64 overflows."""
    # Grouping by the top 12 bits yields at most 4,096 buckets.
    used_ranges = (
        target.groupBy(F.shiftright("seq", 52))
        .agg(F.min("seq"), F.max("seq"))
        .collect()
    )
    upper_bound = 2**63
    for _, min_seq, max_seq in sorted(used_ranges, reverse=True):
        if upper_bound - max_seq > length:
            return max_seq + 1
        upper_bound = min_seq
    if used_ranges and upper_bound - length <= -(2**63):
        raise ValueError(f"The log has no run of {length} unused seq values")
    return upper_bound - length if used_ranges else 1


# Upserts to the device-to-user registry used by the streaming jobs.


def merge_owners(registry: DataFrame, owners: DataFrame) -> DataFrame:
    """Upsert newer `get_device_owners` rows into the registry, recording each device's `action`.

    Devices are never deleted, and `seen_at` never decreases.
    """
    existing = registry.select(
        "client_mac", F.struct("user_id", "seen_at").alias("stored")
    )
    incoming = owners.where(F.isnotnull("client_mac")).select(
        "client_mac", F.struct("user_id", "seen_at").alias("found")
    )
    is_newer = F.isnotnull("found.seen_at") & (
        F.isnull("stored.seen_at") | (F.col("stored.seen_at") < F.col("found.seen_at"))
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(is_newer, "updated")
        .otherwise("kept")
    )
    return (
        existing.join(incoming, "client_mac", "full")
        .withColumn("action", action)
        .withColumn(
            "winner",
            F.when(action == "kept", F.col("stored")).otherwise(F.col("found")),
        )
        .withColumn("previous_user_id", F.col("stored.user_id"))
        .select("client_mac", "winner.*", "previous_user_id", "action")
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the registry `upsert_registry` wrote to `path`, or return None before its first run."""
    snapshot = Snapshots(spark, path).current()
    return (
        snapshot.read("registry", schemas.DEVICE_REGISTRY_SCHEMA) if snapshot else None
    )


def upsert_registry(
    lines: DataFrame, initial: DataFrame, output: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the logins in `lines` into the registry at `output`, seeded from `initial`.

    The result is published as a new snapshot, so an interrupted run leaves the previous one active.
    """
    spark = lines.sparkSession
    existing = read_registry(spark, output)
    merged = merge_owners(
        initial if existing is None else existing, get_device_owners(lines, rules)
    )
    with Snapshots(spark, output).publish() as snapshot:
        return snapshot.replace("registry", merged)


# Job entry points. Each reads its input tables from `data_dir`.

# Batch boundaries for `incremental_flows`, in local ingestion time.
LOAD_CUTOFFS = (dt.datetime(2024, 3, 11, 12), dt.datetime(2024, 3, 14, 15))


def log_range_scan(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_RULES.job,
    as_of: dt.datetime = REPORT_TIME,
    days: int = 7,
    page_size: int = 4_000,
    server: HttpLogStore | None = None,
) -> DataFrame:
    """Read a job's entries for the reporting period from the log table or by paginating `server`."""
    source = server or spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    return scan_log_range(
        spark, source, job, IngestTimeRange.before(as_of, days), page_size
    )


def log_page_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the saved log store responses into one row per entry."""
    pages = spark.read.schema(LOG_PAGES_SCHEMA).parquet(f"{data_dir}/log_pages.parquet")
    output = output or create_scratch_dir(spark, "output")
    return read_saved_pages(pages, output)


def csv_log_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the `Line` column from the exported CSV files."""
    files = spark.read.schema(LOG_EXPORTS_SCHEMA).parquet(
        f"{data_dir}/log_exports.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    return read_exports(files, output)


def saved_pages_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build visits directly from the saved log store responses."""
    pages = spark.read.schema(LOG_PAGES_SCHEMA).parquet(f"{data_dir}/log_pages.parquet")
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    model = ZoneLookup(access_points)
    return flows_from_saved_pages(pages, model, output)


def ingest_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the log, write the event and quarantine tables, and return daily outcome counts."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    output = output or create_scratch_dir(spark, "output")
    return write_event_table(log, output)


def merge_saved_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge saved responses into a copy of the log and count existing and inserted rows per day."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    pages = spark.read.schema(LOG_PAGES_SCHEMA).parquet(f"{data_dir}/log_pages.parquet")
    output = output or create_scratch_dir(spark, "output")
    return insert_saved_entries(log, pages, output)


def device_registry_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the log's latest logins into the device registry and return the result."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    registry = spark.read.schema(DEVICE_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/device_registry.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    output = output or create_scratch_dir(spark, "output")
    return upsert_registry(lines, registry, output)


def incremental_flows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[dt.datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load the log incrementally in batches split at `cuts` and return the flow table."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    output = output or create_scratch_dir(spark, "output")
    table = IncrementalFlows(spark, output, ZoneLookup(access_points))
    bounds = [None, *(to_ingest_ns(cutoff, DEFAULT_RULES) for cutoff in cuts), None]
    for start_ns, end_ns in pairwise(bounds):
        table.load(
            f"{start_ns}..{end_ns}", lines.where(ingested_between(start_ns, end_ns))
        )
    return table.flows()
