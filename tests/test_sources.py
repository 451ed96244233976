from __future__ import annotations

import csv
import io
import json
import random
from pathlib import Path
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark.errors import PythonException

from roamtrace import schemas
from roamtrace.ml.samples import read_samples
from roamtrace.sources.log_store import HttpLogStore, IngestTimeRange, scan_log_range
from roamtrace.sources.saved_logs import (
    extract_export_lines,
    find_files_without_line_column,
    extract_page_entries,
    read_export_folder,
    find_unreadable_pages,
)
from tests.comparing import query_duckdb, read_table, collect_sorted_rows
from tests.made_up import make_dataframe

SECOND = 10**9

# Many entries share an ingest timestamp, and one timestamp spans several pages.
ENTRIES = [
    (seq, second * SECOND, job, f"host{seq % 3}", f"line {seq % 40}")
    for seq, second in enumerate([*range(12), *range(12), *[5] * 30, *range(12)])
    for job in [("syslog_raw", "syslog_raw ", "other")[seq % 7 % 3]]
]
STORE_RANGE = IngestTimeRange(2 * SECOND, 10 * SECOND)
EXPECTED_ROWS = [
    (seq, ingest_ns, host, text)
    for seq, ingest_ns, job, host, text in ENTRIES
    if job == "syslog_raw" and STORE_RANGE.start_ns <= ingest_ns < STORE_RANGE.end_ns
]


def make_fake_log_server(entries: list[tuple]):
    """Return a fake HTTP GET function that serves the given log entries."""

    def get(url: str) -> bytes:
        params = {
            name: value for name, (value,) in parse_qs(urlparse(url).query).items()
        }
        matching_entries = sorted(
            (ingest_ns, host, text)
            for _, ingest_ns, job, host, text in entries
            if params["query"] == f'{{job="{job}"}}'
            if int(params["start"]) <= ingest_ns < int(params["end"])
        )
        streams: dict[str, list] = {}
        for ingest_ns, host, text in matching_entries[: int(params["limit"])]:
            streams.setdefault(host, []).append([str(ingest_ns), text])
        result = [
            {"stream": {"host": host}, "values": values}
            for host, values in streams.items()
        ]
        return json.dumps({"status": "success", "data": {"result": result}}).encode()

    return get


@pytest.mark.parametrize("partition_by", [[], ["job"]])
def test_table_scan_returns_each_entry_once(spark, tmp_path, partition_by):
    path = str(tmp_path / "log store")
    make_dataframe(spark, ENTRIES, schemas.LOG_LINES_SCHEMA).write.parquet(
        path, partitionBy=partition_by
    )
    scanned_df = scan_log_range(
        spark, spark.read.parquet(path), "syslog_raw", STORE_RANGE
    )
    assert collect_sorted_rows(scanned_df) == EXPECTED_ROWS


@pytest.mark.parametrize("page_size", [1, 3, 4_000])
def test_http_scan_returns_each_entry_once(spark, page_size):
    store = HttpLogStore(
        "http://logs.invalid", 3, connections=2, get=make_fake_log_server(ENTRIES)
    )
    scanned_df = scan_log_range(spark, store, "syslog_raw", STORE_RANGE, page_size)
    assert collect_sorted_rows(scanned_df.drop("seq")) == sorted(
        entry[1:] for entry in EXPECTED_ROWS
    )


def test_http_scan_fails_on_error_response(spark):
    fake_get = make_fake_log_server(ENTRIES)

    def get(url: str) -> bytes:
        return (
            fake_get(url) if f"start={2 * SECOND}&" in url else b'{"status": "error"}'
        )

    store = HttpLogStore("http://logs.invalid", connections=1, get=get)
    with pytest.raises(PythonException, match="refused"):
        scan_log_range(spark, store, "syslog_raw", STORE_RANGE, page_size=3).collect()


def test_http_scan_fails_on_silently_truncated_pages(spark):
    fake_get = make_fake_log_server(ENTRIES)

    def get(url: str) -> bytes:
        return fake_get(url.replace("limit=4000", "limit=3"))

    store = HttpLogStore("http://logs.invalid", connections=1, get=get)
    with pytest.raises(PythonException, match="short at 3"):
        scan_log_range(spark, store, "syslog_raw", STORE_RANGE).collect()


def test_parses_saved_pages_and_reports_malformed_json(spark):
    def make_page(*streams: dict) -> str:
        return json.dumps({"status": "success", "data": {"result": streams}})

    values = [
        ["7", 'a "b"\n\u2028한'],
        ["007"],
        ["+7", "x"],
        ["7\n", "x"],
        [str(2**63), "x"],
        [],
    ]
    valid_body = make_page(
        {"stream": {"job": "j"}, "values": values},
        {"stream": {}},
        {"values": [["8", ""]]},
    )
    # Synthetic response bodies, intentionally malformed.
    malformed_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
        "<html>",
    ]
    malformed_bodies += [
        valid_body + ',"status":"success"',
        valid_body + ',"whole":true}<html>',
        valid_body + "]",
    ]
    bodies = [valid_body, "{}", make_page(), *malformed_bodies]
    pages_df = make_dataframe(
        spark, enumerate(bodies), schemas.TABLE_SCHEMAS["log_pages"]
    )

    assert collect_sorted_rows(extract_page_entries(pages_df)) == [
        (0, None, None, 8, ""),
        (0, "j", None, None, None),
        *[(0, "j", None, None, "x")] * 3,
        (0, "j", None, 7, None),
        (0, "j", None, 7, 'a "b"\n\u2028한'),
    ]
    assert [
        body for _, body in collect_sorted_rows(find_unreadable_pages(pages_df))
    ] == malformed_bodies


def random_exports() -> tuple[list[tuple], list[tuple]]:
    """Return synthetic CSV exports with embedded quotes and newlines, and their expected lines."""
    rng = random.Random(2)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r\n",
        "한",
        "\u2028",
        "\ufeff",
        "x" * 9_000,
    ]
    files, expected = [], []
    for file_id in range(60):
        header = [
            *rng.sample(["Time", "line", " Line", "a,b"], rng.randrange(4)),
            "Line",
        ]
        rng.shuffle(header)
        records = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randrange(6))
            ]
            for _ in range(rng.randrange(8))
        ]
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header * 2, *records]
        )
        content = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
        files.append((file_id, "export.csv", rng.choice(["", "\ufeff"]) + content))
        column_index = header.index("Line")
        expected += [
            (file_id, r[column_index])
            for r in records
            if len(r) > column_index and r[column_index]
        ]
    return files, sorted(expected)


def write_exports(export_dir, files) -> str:
    for file_id, _, content in files:
        (export_dir / f"{file_id}.csv").write_bytes((content or "").encode())
    return str(export_dir)


def collect_with_file_numbers(lines_df) -> list[tuple]:
    return sorted(
        (int(Path(path).stem), line) for path, line in collect_sorted_rows(lines_df)
    )


def test_csv_files_round_trip(spark):
    files, expected = random_exports()
    assert (
        collect_sorted_rows(
            extract_export_lines(
                make_dataframe(spark, files, schemas.TABLE_SCHEMAS["log_exports"])
            )
        )
        == expected
    )


def test_csv_files_on_disk_round_trip(spark, tmp_path):
    files, expected = random_exports()
    exports_df = read_export_folder(spark, write_exports(tmp_path, files))
    assert collect_with_file_numbers(extract_export_lines(exports_df)) == expected


def test_sample_exports_on_disk_match_duckdb(spark, data_dir, tmp_path):
    export_dir = write_exports(
        tmp_path, collect_sorted_rows(read_table(spark, data_dir, "log_exports"))
    )
    lines_df = extract_export_lines(read_export_folder(spark, export_dir))
    assert collect_with_file_numbers(lines_df) == collect_sorted_rows(
        query_duckdb("csv_log_scan", data_dir)
    )


def test_parses_csv_records_spanning_input_splits(
    spark, tmp_path, configure, split_hot_keys
):
    rng = random.Random(3)
    tokens = ["text", ",", '"', "\n", "\r\n", "\n\n", "한"]
    lines = [
        f"{n}" + "".join(rng.choices(tokens, k=rng.randrange(12))) for n in range(1_500)
    ]
    lines.insert(700, "one record over several splits\n" * 500)
    buffer = io.StringIO()
    records = [(rng.choice(lines[:9]), line) for line in lines]
    csv.writer(buffer).writerows([("two\nlines", "Line"), *records])
    configure("spark.sql.files.maxPartitionBytes", 4_000)
    export_dir = write_exports(tmp_path, [(1, "", "\ufeff" + buffer.getvalue())])
    exports_df = read_export_folder(spark, export_dir)
    assert spark.read.text(export_dir).rdd.getNumPartitions() > 10
    assert exports_df.count() == len(lines) + 1
    assert collect_with_file_numbers(extract_export_lines(exports_df)) == sorted(
        (1, line) for line in lines
    )


def test_malformed_quoting_does_not_corrupt_other_records(spark, tmp_path):
    content = 'Line,n\na 5" disk,1\n"two\nlines",2\nanother 5",3\n"cut off,4\nlast,5\n'
    exports_df = read_export_folder(spark, write_exports(tmp_path, [(1, "", content)]))
    lines = ['a 5" disk', "two\nlines", 'another 5"', "last"]
    assert set(collect_with_file_numbers(extract_export_lines(exports_df))) >= {
        (1, line) for line in lines
    }


def test_reports_csv_files_missing_line_column(spark, tmp_path):
    contents = {
        "a.csv": '\ufeffn,Line\r\n1,"x\ny"\r\n',
        "b.csv": "Text\nz\n",
        "c.txt": "Line\nq\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    exports_df = read_export_folder(spark, str(tmp_path))
    assert collect_sorted_rows(extract_export_lines(exports_df), "line") == [("x\ny",)]
    skipped_df = find_files_without_line_column(exports_df)
    assert collect_sorted_rows(skipped_df, "file_name", "reason") == [
        ("b.csv", "no_line_column")
    ]


def test_read_samples_preserves_string_zone_codes_and_assigns_stable_ids(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "rssi,zone,ap_name,band\n40,01,ap1,5\n40,01,ap1,5\nx,6,ap2,2\n"
    )
    samples_df = read_samples(spark, str(tmp_path), "csv")
    readings = collect_sorted_rows(samples_df.drop("sample_id"))
    assert readings == [*[("01", "ap1", 5, 40.0)] * 2, ("6", "ap2", 2, None)]
    assert len(set(collect_sorted_rows(samples_df, "sample_id"))) == 3
    assert collect_sorted_rows(samples_df) == collect_sorted_rows(
        read_samples(spark, str(tmp_path), "csv")
    )
