"""Time range scans over a log store, backed by either a table or a paginated HTTP API.

Tables are read by Spark with the job and time range predicates pushed down. For an HTTP API, the
range is split into shards and each Spark task paginates through its own. A failed read or request
fails the task, which Spark retries from the start, so a scan never returns partial results.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace.config import DEFAULT_RULES, DEFAULT_ZONES, SiteRules
from roamtrace.functions.times import to_ingest_ns

# Parquet tables, read with explicit schemas.


def default_zones(spark: SparkSession) -> DataFrame:
    """Return the `zones` table for the default building."""
    # Build from Arrow so that Spark knows the table's size and broadcasts it automatically.
    columns = [pa.array(values) for values in zip(*DEFAULT_ZONES, strict=True)]
    return spark.createDataFrame(pa.table(columns, ["zone", "label", "entrance_group"]))


def ingested_between(start_ns: int | None, end_ns: int | None) -> Column:
    """Return a predicate for `start_ns <= ingest_ns < end_ns`, where None means unbounded.

    Spark pushes the predicate down to the scan.
    """
    after_start = F.lit(True) if start_ns is None else F.col("ingest_ns") >= start_ns
    before_end = F.lit(True) if end_ns is None else F.col("ingest_ns") < end_ns
    return after_start & before_end


@dataclass(frozen=True)
class IngestTimeRange:
    """An ingest time range from `start_ns` (inclusive) to `end_ns` (exclusive)."""

    start_ns: int
    end_ns: int

    @classmethod
    def of_days(
        cls, first_day: dt.date, days: int, rules: SiteRules = DEFAULT_RULES
    ) -> IngestTimeRange:
        """Return the range covering `days` full local days, starting on `first_day`."""
        midnight = dt.datetime.combine(first_day, dt.time())
        return cls(
            to_ingest_ns(midnight, rules),
            to_ingest_ns(midnight + dt.timedelta(days), rules),
        )

    @classmethod
    def before(
        cls, as_of: dt.datetime, days: int = 7, rules: SiteRules = DEFAULT_RULES
    ) -> IngestTimeRange:
        """Return the range covering the `days` full local days before the date of `as_of`.

        A timezone-aware `as_of` is converted to site-local time; a naive one is treated as local.
        """
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(
                dt.timezone(dt.timedelta(hours=rules.utc_offset_hours))
            )
        return cls.of_days(as_of.date() - dt.timedelta(days), days, rules)

    @property
    def condition(self) -> Column:
        return ingested_between(self.start_ns, self.end_ns)


ENTRIES_SCHEMA = "seq bigint, ingest_ns bigint, host string, line string"
_ENTRIES_ARROW_SCHEMA = pa.schema(
    [
        ("seq", pa.int64()),
        ("ingest_ns", pa.int64()),
        ("host", pa.string()),
        ("line", pa.string()),
    ]
)

# Takes (start_ns, limit) and returns a shard's first `limit` entries ingested at or after
# `start_ns`, oldest first.
FetchPage = Callable[[int, int], pa.Table]


def scan_log_range(
    spark: SparkSession,
    store: DataFrame | HttpLogStore,
    job: str,
    time_range: IngestTimeRange,
    page_size: int = 4_000,
) -> DataFrame:
    """Return every entry for `job` within `time_range` exactly once, with `ENTRIES_SCHEMA`.

    An HTTP store is queried for `page_size` entries at a time. A DataFrame with
    `schemas.LOG_LINES_SCHEMA` is scanned directly, using its file format's own paging.
    """
    if page_size < 1:
        raise ValueError("page_size must be positive")
    if isinstance(store, DataFrame):
        return store.where((F.col("job") == job) & time_range.condition).select(
            *_ENTRIES_ARROW_SCHEMA.names
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                for page in _iter_pages(
                    store.open(shard, job), shard["start_ns"], page_size
                ):
                    yield from page.to_batches()

    return store.shards(spark, time_range).mapInArrow(read_shards, ENTRIES_SCHEMA)


def _iter_pages(
    fetch_page: FetchPage, cursor: int, page_size: int
) -> Iterator[pa.Table]:
    """Paginate forward by ingest time, the only cursor a log store supports.

    A full page may end partway through entries that share a timestamp, so those are deferred to
    the next page. If they fill an entire page, it is refetched with double the limit.
    """
    limit = page_size
    while len(page := fetch_page(cursor, limit)) >= limit:
        cursor = page["ingest_ns"][-1].as_py()
        entries_before_cursor = page.filter(pc.field("ingest_ns") < cursor)
        limit = page_size if len(entries_before_cursor) else 2 * limit
        yield entries_before_cursor
    if len(page) and len(fetch_page(page["ingest_ns"][-1].as_py() + 1, 1)):
        raise OSError(
            f"The log store cut a page of {limit} entries short at {len(page)}"
        )
    yield page


def http_get(url: str) -> bytes:
    """Send a GET request and return the response body, raising on a non-success status."""
    with urllib.request.urlopen(url, timeout=60) as response:
        return response.read()


@dataclass(frozen=True)
class HttpLogStore:
    """A client for a Loki-style `query_range` endpoint that reads in time-based shards.

    The store provides no ordering key, so `seq` is set to the ingest time.

    Attributes:
        endpoint: The full URL of the range query.
        connections: The number of tasks that query the server concurrently.
        get: The function used to fetch a URL. Override it to add authentication.
    """

    endpoint: str
    slice_seconds: int = 900
    connections: int = 16
    get: Callable[[str], bytes] = http_get

    def shards(self, spark: SparkSession, time_range: IngestTimeRange) -> DataFrame:
        """Split `time_range` into contiguous, non-overlapping [`start_ns`, `end_ns`) shards."""
        step_ns = self.slice_seconds * 1_000_000_000
        return spark.range(
            time_range.start_ns, time_range.end_ns, step_ns, self.connections
        ).select(
            F.col("id").alias("start_ns"),
            F.least(F.col("id") + step_ns, F.lit(time_range.end_ns)).alias("end_ns"),
        )

    def open(self, shard: dict[str, Any], job: str) -> FetchPage:
        """Return a function that fetches pages from one shard. This runs on an executor."""

        def fetch_page(start_ns: int, limit: int) -> pa.Table:
            if start_ns >= shard["end_ns"]:
                return _ENTRIES_ARROW_SCHEMA.empty_table()
            params = {
                "query": f"{{job={json.dumps(job, ensure_ascii=False)}}}",
                "start": start_ns,
                "end": shard["end_ns"],
                "limit": limit,
                "direction": "forward",
            }
            response = json.loads(
                self.get(f"{self.endpoint}?{urllib.parse.urlencode(params)}")
            )
            if response.get("status") != "success":
                raise OSError(
                    f"The log store refused {params}: {response.get('error', response)}"
                )
            entries = [
                entry
                for stream in response["data"]["result"]
                for entry in _entries(stream)
            ]
            return pa.Table.from_pylist(entries, _ENTRIES_ARROW_SCHEMA).sort_by(
                "ingest_ns"
            )

        return fetch_page


def _entries(stream: dict[str, Any]) -> Iterator[dict[str, Any]]:
    host = stream.get("stream", {}).get("host")
    for ingest_ns, line, *_ in stream.get("values", []):
        yield {
            "seq": int(ingest_ns),
            "ingest_ns": int(ingest_ns),
            "host": host,
            "line": line,
        }
