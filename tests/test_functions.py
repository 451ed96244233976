from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roamtrace.config import DEFAULT_RULES, INSIDE, MEMBER, OUTSIDE, VISITOR, SiteRules
from roamtrace.functions import fields, times
from roamtrace.functions.paths import split_path
from roamtrace.sources.log_store import IngestTimeRange
from tests.made_up import make_dataframe


def evaluate(spark, expression, rows, schema: str) -> list:
    return (
        make_dataframe(spark, rows, schema).select(expression).toArrow()[0].to_pylist()
    )


# Synthetic log lines, most deliberately malformed, mapped to each field's expected value.
FIELD_CASES = {
    "local_time": {
        "2024-03-09T17:30:00.5+00:00 x": dt.datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-03-10T02:30:00.000001+00:00": dt.datetime(2024, 3, 10, 11, 30, 0, 1),
        "2024-03-05T01:02:03+00:00": None,
        "2024-03-05T01:02:03.1Z": None,
        "2024-03-05T01:02:03.1+09:00": None,
        "2024-03-05T01:02:03.1234567+00:00": None,
        "2024-02-30T01:02:03.1+00:00": None,
        "2024-03-05T24:00:00.0+00:00": None,
        "2024-03-05T23:59:60.0+00:00": None,
        "0000-03-05T01:02:03.1+00:00": None,
        "9999-12-31T14:59:59.999999+00:00": dt.datetime.max,
        "9999-12-31T15:00:00.0+00:00": None,
        "9999-12-31T23:00:00.0+00:00": None,
        " 2024-03-05T01:02:03.1+00:00": None,
        "x\n2024-03-05T01:02:03.1+00:00": None,
    },
    "ap_name": {
        "site_1f_ap90_ap4 ": "ap4",
        "site_별관_ap12x": "ap12",
        "site_ap1": None,
        "depot_1f_ap3": None,
    },
    "event_type": {
        "auth_type=psk type=association": "psk",
        "type='a' type=b": "b",
        "type=": None,
    },
    "client_mac": {"client_mac='AA:0b'": "AA:0b", "client_mac='aa-0b'": None},
    "identity": {"identity=' a\n@b'": " a\n@b", "identity=''": None},
    "band": {"band='2.4'": 2, "band=005": 5, "band='2147483648'": None},
    "rssi": {"rssi=30": 30.0, "rssi='-60'": None, "min_rssi='12' rssi='50'": 12.0},
    "vap": {"vap='00'": "00", "vap=٣": None},
}


@pytest.mark.parametrize("name", FIELD_CASES)
def test_fields_are_parsed_or_null(spark, name):
    cases = {**FIELD_CASES[name], "": None, None: None}
    field = fields.parse_line_fields(F.col("line"), DEFAULT_RULES)[name]
    assert evaluate(spark, field, zip(cases), "line string") == list(cases.values())


def test_parsing_uses_site_host_prefix_and_utc_offset(spark):
    parsed = fields.parse_line_fields(
        F.col("line"), SiteRules(host_prefix="a.b", utc_offset_hours=-3.5)
    )
    lines = [("2024-01-01T00:00:00.0+00:00 aXb_1_ap1 a.b_1_ap2",)]
    assert evaluate(spark, parsed["ap_name"], lines, "line string") == ["ap2"]
    assert evaluate(spark, parsed["local_time"], lines, "line string") == [
        dt.datetime(2023, 12, 31, 20, 30)
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_rssi_at_threshold_is_classified_as_outside(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = {
        ("ap3", 5, 28.5): OUTSIDE,
        ("ap3", 5, 28.6): INSIDE,
        ("ap3", 2, 0.0): INSIDE,
        ("ap03", 5, 0.0): INSIDE,
        ("ap5", None, 0.0): None,
        (None, 5, 0.0): None,
        ("ap5", 5, None): None,
    }
    schema = "ap_name string, band int, rssi double"
    assert evaluate(spark, fields.inout(DEFAULT_RULES), cases, schema) == list(
        cases.values()
    )
    without_thresholds = fields.inout(SiteRules(outside_thresholds={}))
    assert OUTSIDE not in evaluate(spark, without_thresholds, cases, schema)


def test_only_guest_network_users_are_classified_as_visitors(spark):
    actual = evaluate(
        spark, fields.user_type(), zip(["0", "00", "1", None]), "vap string"
    )
    assert actual == [VISITOR, MEMBER, MEMBER, MEMBER]


def test_paths_split_on_either_arrow_and_keep_empty_codes(spark):
    cases = {
        None: [],
        "": [""],
        " A->B → C ": ["A", "B", "C"],
        "\tA\u3000→\u00a0b c\n": ["A", "b c"],
        "A → → ": ["A", "", ""],
        "A- >B-->C": ["A- >B-", "C"],
    }
    assert evaluate(spark, split_path("path"), zip(cases), "path string") == list(
        cases.values()
    )


def test_format_duration_drops_fractional_seconds_and_days(spark):
    start = dt.datetime(2024, 3, 10, 1, 30)
    cases = {
        0.5: "00:00:00",
        3_599.999999: "00:59:59",
        7_200: "02:00:00",
        90_061: "01:01:01",
    }
    rows = [(start, start + dt.timedelta(seconds=seconds)) for seconds in cases]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, times.format_duration("a", "b"), rows, schema) == list(
        cases.values()
    )


def test_round_hundredths_rounds_half_to_even(spark):
    actual = evaluate(
        spark, times.round_hundredths(F.col("x")), zip([22775.125, 0.375]), "x double"
    )
    assert actual == [22775.12, 0.38]


def test_ingest_time_is_floored_to_microseconds(spark):
    actual = evaluate(
        spark, times.to_ingest_time("ns", DEFAULT_RULES), zip([1_999, -1]), "ns bigint"
    )
    assert list(map(str, actual)) == [
        "1970-01-01 09:00:00.000001",
        "1970-01-01 08:59:59.999999",
    ]


def test_reporting_week_ends_at_local_midnight():
    week = IngestTimeRange(1_710_082_800 * 10**9, 1_710_687_600 * 10**9)
    assert IngestTimeRange.before(dt.datetime(2024, 3, 18, 9)) == week
    assert (
        IngestTimeRange.before(dt.datetime(2024, 3, 17, 15, tzinfo=dt.timezone.utc))
        == week
    )


def test_site_rules_reject_zero_debounce_seconds():
    with pytest.raises(ValueError, match="debounce_seconds"):
        SiteRules(debounce_seconds=0)
