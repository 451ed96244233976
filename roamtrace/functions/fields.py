"""Column expressions that parse access point log lines into typed and derived fields."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamtrace.config import (
    ANONYMOUS,
    GUEST_NETWORK,
    INSIDE,
    MEMBER,
    OUTSIDE,
    VISITOR,
    SiteRules,
)

# Unicode letters and digits, since host names may be Korean.
_WORD_CHARS = r"\p{L}\p{N}_"

# Each field is capture group 1 of its pattern's first match. Year 0000 is rejected as invalid.
_UTC_TIME_PATTERN = r"\A(?!0000)(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6})\+00:00"
_AP_SUFFIX_PATTERN = rf"_[{_WORD_CHARS}]+_(ap\d+)"
_EVENT_TYPE_PATTERN = rf"type=([{_WORD_CHARS}]+)"
_CLIENT_MAC_PATTERN = rf"client_mac='([{_WORD_CHARS}:]+)'"
_IDENTITY_PATTERN = r"identity='([^']+)'"
_BAND_PATTERN = r"band='?(\d+)"
_RSSI_PATTERN = r"rssi='?(\d+)"
_VAP_PATTERN = r"vap='?(\d+)"

# Columns used to estimate a position.
READING_COLUMNS = ("ap_name", "band", "rssi")

# Every line with an identity contains this substring, which is much cheaper to match than a regex.
IDENTITY_TOKEN = "identity='"


def _extract_first_match(line: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(line, pattern, 1), F.lit(""))


def _parse_local_time(line: Column, rules: SiteRules) -> Column:
    """Parse the line's timestamp into local time; null if the result is outside years 1 to 9999."""
    utc_time = _extract_first_match(line, _UTC_TIME_PATTERN).try_cast("timestamp_ntz")
    local_time = F.timestamp_add(
        "MICROSECOND", F.lit(rules.utc_offset_micros), utc_time
    )
    # Clamping references the timestamp only once, which avoids evaluating the regex twice.
    if rules.utc_offset_micros >= 0:
        upper_bound = F.lit("10000-01-01").cast("timestamp_ntz")
        return F.nullif(F.least(local_time, upper_bound), upper_bound)
    lower_bound = F.lit("0000-12-31 23:59:59.999999").cast("timestamp_ntz")
    return F.nullif(F.greatest(local_time, lower_bound), lower_bound)


def parse_line_fields(line: Column, rules: SiteRules) -> dict[str, Column]:
    """Return a line's eight fields by name. Each is parsed independently and null if malformed."""
    return {
        "local_time": _parse_local_time(line, rules),
        "ap_name": _extract_first_match(
            line, re.escape(rules.host_prefix) + _AP_SUFFIX_PATTERN
        ),
        "event_type": _extract_first_match(line, _EVENT_TYPE_PATTERN),
        "client_mac": _extract_first_match(line, _CLIENT_MAC_PATTERN),
        "identity": _extract_first_match(line, _IDENTITY_PATTERN),
        "band": _extract_first_match(line, _BAND_PATTERN).try_cast("int"),
        "rssi": _extract_first_match(line, _RSSI_PATTERN).try_cast("double"),
        "vap": _extract_first_match(line, _VAP_PATTERN),
    }


def is_complete() -> Column:
    """Check that a parsed line has a non-null timestamp, access point, band and RSSI."""
    return (
        F.isnotnull("local_time")
        & F.isnotnull("ap_name")
        & F.isnotnull("band")
        & F.isnotnull("rssi")
    )


def is_usable(rules: SiteRules) -> Column:
    """Check that a parsed line is complete and meets the minimum RSSI for positioning."""
    return is_complete() & (F.col("rssi") >= rules.min_rssi)


def extract_login_account(rules: SiteRules) -> Column:
    """Return `identity` without its realm, or null for ignored accounts."""
    account = F.substring_index("identity", "@", 1)
    if rules.ignored_accounts:
        return F.when(~account.isin(*rules.ignored_accounts), account)
    return account


def extract_named_account(rules: SiteRules) -> Column:
    """Return the event's login account, or null if `identity` is `anonymous` with no realm."""
    return F.when(F.col("identity") != ANONYMOUS, extract_login_account(rules))


def user_type() -> Column:
    """Return `VISITOR` for the guest network and `MEMBER` for any other `vap`, including null."""
    return F.when(F.col("vap") == GUEST_NETWORK, VISITOR).otherwise(MEMBER)


def inout(rules: SiteRules) -> Column:
    """Classify a reading as inside or outside; null if `ap_name`, `band` or `rssi` is null.

    A reading is outside if its RSSI is at or below the threshold for its access point and band.
    Readings with no configured threshold are classified as inside.
    """
    json_str = json.dumps(
        {name: dict(bands) for name, bands in rules.outside_thresholds.items()}
    )
    thresholds = F.from_json(F.lit(json_str), "map<string,map<string,double>>")
    band_thresholds = F.try_element_at(thresholds, "ap_name")
    threshold = F.try_element_at(band_thresholds, F.col("band").cast("string"))
    has_nulls = F.isnull("ap_name") | F.isnull("band") | F.isnull("rssi")
    return (
        F.when(has_nulls, None)
        .when(F.col("rssi") <= threshold, OUTSIDE)
        .otherwise(INSIDE)
    )
