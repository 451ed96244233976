"""Constants used in the output tables, and per-site configuration."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

# Stored values of the `inout` and `user_type` columns.
INSIDE = "내부"
OUTSIDE = "외부"
MEMBER = "내부인"
VISITOR = "외부인"

# Special field values in access point log lines.
ASSOCIATION = "association"
DISASSOCIATION = "disassociation"
ANONYMOUS = "anonymous"
GUEST_NETWORK = "0"

# Zones of the default building as (code, label, entrance the zone is attributed to).
DEFAULT_ZONES = (
    ("1", "1층 출입구", "1층 출입구"),
    ("6", "1.5층 출입구", "1.5층 출입구"),
    ("A", "1층 문쪽 공간", None),
    ("C", "1층 계단쪽 공간", None),
    ("E", "화장실 앞 복도", "화장실 앞 복도"),
    ("H", "1층 내 쇼파석", None),
    ("I", "1층 카페 앞", "카페 앞 출입구"),
    ("J", "2층 전시장 앞 공간", None),
    ("K", "2층 전시장 내 공간", None),
    ("L", "1.5층 내부 공간", "1.5층 출입구"),
    ("M", "1층 바깥쪽 회의실 공간", None),
    ("N", "1층 안쪽 회의실 공간", None),
)

# The zones in front of the entrances; every other zone is inside the building.
OUTSIDE_ZONES = ("1", "6")

# Access points report signal strength on a scale from zero to this value.
MAX_RSSI = 100

# Access point -> band -> maximum RSSI classified as outside.
OUTSIDE_THRESHOLDS = {
    "ap1": {2: 38.71, 5: 19.44, 6: 17.22},
    "ap2": {6: 15.46},
    "ap3": {5: 28.5, 6: 17.02},
    "ap4": {2: 48.37, 5: 35.14, 6: 32.6},
    "ap6": {5: 16.14, 6: 16.54},
    "ap9": {2: 32.29, 5: 19.44, 6: 32.06},
}


@dataclass(frozen=True)
class SiteRules:
    """Per-site settings for parsing log lines and sessionizing them into visits.

    Attributes:
        job: Stream label of the access point lines in the log store.
        host_prefix: Prefix of the site's access point host names.
        utc_offset_hours: Offset of local time from UTC.
        min_rssi: Events with a weaker signal are discarded.
        debounce_seconds: An association within this interval of the last retained one is a retry.
        session_gap_seconds: A longer gap between retained associations starts a new visit.
        attach_limit_seconds: Maximum time after a user's last retained association for an event
            to be assigned to a visit. None disables the limit.
        ignored_accounts: Shared accounts whose logins do not identify a user.
        max_delay_seconds: In streaming jobs, a line is on time if its ingest time is within this
            many seconds of its event time.
        outside_thresholds: See `OUTSIDE_THRESHOLDS`.
    """

    job: str = "syslog_raw"
    host_prefix: str = "site"
    utc_offset_hours: float = 9
    min_rssi: float = 10
    debounce_seconds: float = 7.5
    session_gap_seconds: float = 600
    attach_limit_seconds: float | None = None
    ignored_accounts: tuple[str, ...] = ()
    max_delay_seconds: float = 600
    outside_thresholds: Mapping[str, Mapping[int, float]] = field(
        default_factory=lambda: OUTSIDE_THRESHOLDS
    )

    def __post_init__(self) -> None:
        for name in ("debounce_seconds", "session_gap_seconds", "max_delay_seconds"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        if self.attach_limit_seconds is not None and self.attach_limit_seconds < 0:
            raise ValueError("attach_limit_seconds must not be negative")

    @property
    def utc_offset_micros(self) -> int:
        return round(self.utc_offset_hours * 3_600_000_000)


DEFAULT_RULES = SiteRules()

# Default as-of time for the weekly queries, in local time.
REPORT_TIME = dt.datetime(2024, 3, 18, 9)
