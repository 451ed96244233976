"""Local timestamp arithmetic that is independent of the session time zone.

`timestamp_diff`, `date_trunc` and `unix_micros` convert a `timestamp_ntz` through the session
time zone, which shifts timestamps that fall in a DST gap. These helpers avoid that conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamtrace.config import SiteRules

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def seconds_to_micros(seconds: float) -> int:
    """Convert seconds to integer microseconds, the unit used for time comparisons."""
    return round(seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr(_MICROSECOND)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def to_micros(timestamp: Column | str) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01 00:00 local time."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds to a local timestamp; the inverse of `to_micros`."""
    return F.timestamp_add("MICROSECOND", _to_column(micros), F.expr(_EPOCH))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return _to_column(value) - F.pmod(_to_column(value), F.lit(step))


def start_of_hour(timestamp: Column | str) -> Column:
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def start_of_week(date: Column | str) -> Column:
    return F.date_sub(date, F.weekday(date))


def to_ingest_time(ingest_ns: Column | str, rules: SiteRules) -> Column:
    """Convert the log store's ingest time to a local timestamp, floored to microseconds."""
    utc_micros = F.call_function(
        "div", floor_to_multiple(ingest_ns, 1_000), F.lit(1_000)
    )
    return from_micros(utc_micros + rules.utc_offset_micros)


def to_ingest_date(ingest_ns: Column | str, rules: SiteRules) -> Column:
    return F.to_date(to_ingest_time(ingest_ns, rules))


def ingest_delay_micros(rules: SiteRules) -> Column:
    """Return the lag from `local_time` to ingest time; negative if the source clock is ahead."""
    return micros_between("local_time", to_ingest_time("ingest_ns", rules))


def to_ingest_ns(local_time: dt.datetime, rules: SiteRules) -> int:
    """Convert a local datetime to the log store's format, nanoseconds since the Unix epoch."""
    local_micros = (local_time - dt.datetime(1970, 1, 1)) // dt.timedelta(
        microseconds=1
    )
    return (local_micros - rules.utc_offset_micros) * 1_000


def format_duration(start: Column | str, end: Column | str) -> Column:
    """Format a duration as `HH:MM:SS`. For display only: drops days and fractional seconds."""
    total_seconds = F.call_function(
        "div", micros_between(start, end), F.lit(MICROS_PER_SECOND)
    )
    seconds = total_seconds % SECONDS_PER_DAY
    parts = (seconds / SECONDS_PER_HOUR, seconds / 60 % 60, seconds % 60)
    return F.concat_ws(
        ":", *(F.lpad(F.floor(part).cast("string"), 2, "0") for part in parts)
    )


def sum_micros(durations: Column | str) -> Column:
    """Sum microseconds as exact decimals; a bigint would overflow after a few billion visits."""
    return F.sum(_to_column(durations).cast("decimal(28,0)"))


def micros_to_seconds(micros: Column | str) -> Column:
    """Convert microseconds of any numeric type to fractional seconds."""
    return _to_column(micros).cast("double") / MICROS_PER_SECOND


def round_hundredths(value: Column) -> Column:
    """Round half to even at two decimal places, matching how reports display seconds."""
    return F.rint(value * 100) / 100
