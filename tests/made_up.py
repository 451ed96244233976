"""Test data for a building and its logs. All accounts, addresses and malformed lines are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roamtrace import schemas
from roamtrace.config import INSIDE, MEMBER, OUTSIDE, VISITOR

# Test times are offsets in seconds from this instant, which is Monday 09:00 local time.
ORIGIN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SECONDS_PER_DAY = 86_400

INSIDE_ZONES = "ACEHIJKLMN"
ACCESS_POINTS = [
    (f"ap{n}", zone, "1" if n <= 3 else "6") for n, zone in enumerate(INSIDE_ZONES, 1)
]
_ENTRANCES = {"1": "south", "6": "north", "L": "north", "E": "side", "I": "cafe"}
ZONES = [(zone, f"구역 {zone}", _ENTRANCES.get(zone)) for zone in f"16{INSIDE_ZONES}W"]
_DOORS = [
    "1A",
    "1I",
    "AC",
    "AH",
    "CE",
    "CL",
    "HI",
    "HC",
    "JK",
    "JL",
    "LM",
    "MN",
    "ME",
    "L6",
]
LINKS = [
    *(tuple(door) for door in _DOORS),
    *(tuple(door[::-1]) for door in _DOORS),
    ("E", "6"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = dict(field.split() for field in schema.split(","))
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    types = {name: _ARROW_TYPES[type_name] for name, type_name in fields.items()}
    return pa.Table.from_pylist(records, pa.schema(types))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the default building tables and `tables` as Parquet; all others are written empty."""
    tables = {
        "access_points": ACCESS_POINTS,
        "zones": ZONES,
        "zone_links": LINKS,
        **tables,
    }
    for name, schema in schemas.TABLE_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)
    return str(folder)


def local_time_at(seconds: float) -> dt.datetime:
    return ORIGIN.replace(tzinfo=None) + dt.timedelta(hours=9, seconds=seconds)


def store_time_ns(seconds: float) -> int:
    return (int(ORIGIN.timestamp()) * 1_000_000 + round(seconds * 1_000_000)) * 1_000


def make_log_line(
    seconds: float | None,
    ap: int = 2,
    kind: str = "association",
    mac: str | None = "aa:01",
    identity: str | None = None,
    band: int | None = 5,
    rssi: int | None = 40,
    vap: str | None = "1",
) -> str:
    """Build a log line, omitting fields that are None."""
    timestamp = ""
    if seconds is not None:
        timestamp = (ORIGIN + dt.timedelta(seconds=seconds)).isoformat(
            timespec="microseconds"
        )
    fields = {
        "vap": vap,
        "client_mac": mac,
        "band": band,
        "rssi": rssi,
        "identity": identity,
    }
    payload = " ".join(
        f"{name}='{value}'" for name, value in fields.items() if value is not None
    )
    return f"{timestamp} site_1f_ap{ap} type={kind} {payload}"


def make_log_rows(entries: Iterable[tuple[float, str | None]]) -> list[tuple]:
    """Build `schemas.LOG_LINES_SCHEMA` rows from (store time, line) pairs."""
    return [
        (seq, store_time_ns(seconds), "syslog_raw", "host", text)
        for seq, (seconds, text) in enumerate(entries, 1)
    ]


def make_log_df(
    spark: SparkSession, entries: Iterable[tuple[float, str | None]]
) -> DataFrame:
    return make_dataframe(spark, make_log_rows(entries), schemas.LOG_LINES_SCHEMA)


def on_time_entry(seconds: float, *args: object, **kwargs: object) -> tuple[float, str]:
    """Build a (store time, line) pair via `make_log_line`, with no ingestion delay."""
    return seconds, make_log_line(seconds, *args, **kwargs)


def edge_case_log(start: float = 68.7 * SECONDS_PER_DAY) -> list[tuple]:
    """Generate log rows with ties, boundary values and late arrivals, half from one account.

    By default the log spans the daylight saving gap in the test session's time zone.
    """
    rng = random.Random(7)
    entries = []

    def append_events(
        count: int, gaps: Sequence[float], macs: Sequence, identities: Sequence
    ) -> None:
        seconds = start + rng.randrange(600)
        for _ in range(count):
            seconds += rng.choice(gaps)
            text = make_log_line(
                seconds if rng.random() > 0.01 else None,
                ap=rng.choice([1, 1, 2, 2, 4, 21]),
                kind=rng.choice(
                    ["association"] * 4 + ["disassociation", "8021x_auth", "'quoted'"]
                ),
                mac=rng.choice(macs),
                identity=rng.choice(identities),
                band=rng.choice([2, 5, 5, 5, 6]),
                rssi=rng.choice([None, 9, 10, 19, 20, *range(30, 50)]),
                vap=rng.choice(["0", "0", "0", "00", "1", None]),
            )
            for _ in range(rng.choice([1] * 20 + [2])):
                delay = rng.choice(
                    [0.1] * 20
                    + [300, 600, -600, 600.000001, -600.000001, 2 * SECONDS_PER_DAY]
                )
                entries.append((seconds + delay, text))

    shared_devices = [f"ff:{number}" for number in range(3)]
    append_events(
        1_200,
        [0, 0.000001, 1, 2.5, 5, 7.5],
        shared_devices,
        ["anonymous@x"] * 5 + ["anonymous"],
    )
    for person in range(25):
        gaps = [
            0,
            4,
            7.5,
            7.500001,
            20,
            29.5,
            30,
            45,
            90,
            200,
            600,
            600.000001,
            3_600,
            3_601,
        ]
        macs = [f"aa:{person}"] * 9 + [f"AA:{person}", f"aa:{person + 1}", None]
        identities = [None] * 5 + [
            f"사람{person}@a",
            f"사람{person}@b",
            f"사람{person}",
            "@a",
        ]
        append_events(45, gaps, macs, identities if person % 3 else [None])
    entries += [
        (start + 900, make_log_line(start + 900, mac="ff:0", kind="disassociation"))
    ] * 150
    entries += [(start, None), (start, ""), (start, "no fields at all")]
    rng.shuffle(entries)
    return make_log_rows(entries)


def edge_case_archive() -> list[tuple]:
    """Generate six weeks of visits with edge-case paths, overlaps, ties and duplicates, a third from one account."""
    rng = random.Random(11)
    edge_case_paths = [
        None,
        "",
        " ",
        "A →",
        "→",
        "a → Z",
        " A->C → E\u3000",
        "A → A → A",
        "K → 1 → K",
    ]
    durations = [
        -5,
        0,
        0.5,
        299.999999,
        300,
        900,
        1_800,
        3_600,
        SECONDS_PER_DAY,
        2.5 * SECONDS_PER_DAY,
    ]
    rows = []
    for _ in range(600):
        user = rng.choice(["anonymous"] * 8 + ["", "Kim", "kim ", *map(str, range(12))])
        start = local_time_at(
            rng.choice([*range(35, 56), *range(63, 77)]) * SECONDS_PER_DAY
            + rng.randrange(4) * 900
        )
        start = rng.choice([start] * 12 + [dt.datetime(2024, 3, 10, 2, 30)])
        path = rng.choice([" → ", "->"]).join(
            rng.choices("1AACEHL6", k=rng.randint(1, 7))
        )
        row = (
            f"{user}_flow{rng.randrange(30):02d}",
            user,
            start,
            start
            + dt.timedelta(seconds=rng.choice([*durations, rng.random() * 1_000])),
            rng.choice([MEMBER, VISITOR, None]),
            rng.choice(edge_case_paths) if rng.random() < 0.25 else path,
            rng.choice([INSIDE, OUTSIDE, f"{OUTSIDE} → {INSIDE}", "", None]),
            rng.choice(["00:05:00", "00:00:00", "12:00:00", None]),
            start.date() - dt.timedelta(start.weekday()),
        )
        rows += [row] * rng.choice([1] * 15 + [2])
    return rows


def edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "syslog_lines": edge_case_log(),
        "flow_archive": edge_case_archive(),
        "device_registry": [
            ("ff:0", "anonymous", None),
            ("aa:1", "old", local_time_at(0)),
            ("aa:2", "", local_time_at(99 * SECONDS_PER_DAY)),
        ],
    }


def boundary_value_tables() -> dict[str, list[tuple]]:
    """Build small tables with date, numeric and Unicode boundary values."""
    lines = [
        make_log_line(9, identity="😀@x", band=2**31 - 1),
        make_log_line(20, identity="\uffff", rssi=10**30),
    ]
    dates = ("0001-01-01", "1582-10-10", "1969-12-31", "9999-12-29")
    lines += [
        date + make_log_line(seconds)[10:]
        for date in dates
        for seconds in range(0, 75, 5)
    ]
    store_times = (-5, store_time_ns(0), 9 * 10**18)
    start_times = (
        dt.datetime(1, 1, 8),
        dt.datetime(1969, 12, 31, 23),
        dt.datetime(9999, 1, 1),
    )
    path = "😀 → \uffff → A"
    return {
        "syslog_lines": [
            (-(2**63) + n, store_times[n % 3], "syslog_raw", None, text)
            for n, text in enumerate(lines)
        ],
        "flow_archive": [
            (
                "z",
                "z",
                start,
                start + dt.timedelta(hours=30),
                None,
                path,
                None,
                None,
                start.date(),
            )
            for start in start_times
        ],
    }
