"""Explicit schemas for the stored tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

LOG_LINES_SCHEMA = "seq bigint, ingest_ns bigint, job string, host string, line string"

FLOWS_SCHEMA = (
    "flow string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "user_type string, zone_flow string, inout_flow string, duration string"
)

FLOW_ARCHIVE_SCHEMA = f"{FLOWS_SCHEMA}, week_start date"

ZONE_SAMPLES_SCHEMA = (
    "sample_id bigint, zone string, ap_name string, band int, rssi double"
)

DEVICE_REGISTRY_SCHEMA = "client_mac string, user_id string, seen_at timestamp_ntz"

LOG_PAGES_SCHEMA = "page_id bigint, body string"

LOG_EXPORTS_SCHEMA = "file_id bigint, file_name string, content string"

ACCESS_POINTS_SCHEMA = "ap_name string, inside_zone string, outside_zone string"

ZONES_SCHEMA = "zone string, label string, entrance_group string"

ZONE_LINKS_SCHEMA = "from_zone string, to_zone string"

# Each table is stored in the data directory as `<name>.parquet`.
TABLE_SCHEMAS = {
    "syslog_lines": LOG_LINES_SCHEMA,
    "log_pages": LOG_PAGES_SCHEMA,
    "log_exports": LOG_EXPORTS_SCHEMA,
    "flow_archive": FLOW_ARCHIVE_SCHEMA,
    "zone_samples": ZONE_SAMPLES_SCHEMA,
    "device_registry": DEVICE_REGISTRY_SCHEMA,
    "access_points": ACCESS_POINTS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "zone_links": ZONE_LINKS_SCHEMA,
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    """Fail fast with a `ValueError` listing any required columns missing from `df`."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns: {', '.join(missing)}")
