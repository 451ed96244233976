"""Readers for logs exported from the log store as JSON responses or CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.operators.reshape import with_columns_no_pushdown
from roamtrace.operators.timeline import Timeline, latest, next_row, row_number
from roamtrace.storage.scratch import materialize

# Saved JSON responses from the log store, as rows of `page_id` and `body`.

_STREAM_SCHEMA = (
    "struct<stream: struct<job: string, host: string>, values: array<array<string>>>"
)
_RESPONSE_SCHEMA = f"struct<data: struct<result: array<{_STREAM_SCHEMA}>>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page, adding `readable` and `streams` (null if truncated or malformed)."""
    # `from_json` ignores trailing content, so add a sentinel field after the body to detect it.
    # Trailing content that looks like extra fields passes that check, but fails the array check.
    wrapped = F.concat(F.lit('{"response":'), "body", F.lit(',"whole":true}'))
    schema = f"response {_RESPONSE_SCHEMA}, whole boolean, damage string"
    parsed = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    is_single_value = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    is_readable = F.isnotnull("parsed.whole") & F.isnull("parsed.damage")
    return with_columns_no_pushdown(
        pages, parsed=F.when(is_single_value, parsed)
    ).select(
        *pages.columns,
        is_readable.alias("readable"),
        F.when(is_readable, F.col("parsed.response.data.result")).alias("streams"),
    )


def find_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return pages that are null, truncated or not valid JSON, such as proxy error pages."""
    return parse_pages(pages).where(~F.col("readable")).select(*pages.columns)


def extract_page_entries(pages: DataFrame) -> DataFrame:
    """Explode readable pages into log entries: `page_id`, `job`, `host`, `ingest_ns`, `line`."""
    raw_ingest_ns = F.get("entry", 0)
    return (
        parse_pages(pages)
        .select("page_id", F.inline("streams"))
        .select(
            "page_id", "stream.job", "stream.host", F.explode("values").alias("entry")
        )
        .withColumns(
            {
                "ingest_ns": F.when(
                    raw_ingest_ns.rlike(r"\A\d+\z"), raw_ingest_ns.try_cast("bigint")
                ),
                "line": F.get("entry", 1),
            }
        )
        .drop("entry")
    )


# Log lines from manually exported CSV files.
#
# Spark's CSV reader applies one header to all files, but columns and their order vary between
# exports. It also reads a file with quoted line breaks in a single task. Exports are therefore
# processed as *pieces*: rows whose `content` holds complete records, split into fields in the JVM.
# A file on disk yields one piece per record; a file stored as one table value is a single piece.

LINE_HEADER = "Line"

# RFC 4180, with LF or CRLF. Possessive quantifiers avoid backtracking on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"\G({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_HEADER_PATTERN = rf"\A\uFEFF?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"

# Matches the first line of a record if it ends inside a quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under `path` as one piece per record, so no task loads a whole file.

    Returns `file_id` (the file path), `file_name`, `piece_no`, `content` and the file's
    `line_column`. Files are split across tasks like any text input. Only the lines of multiline
    records are shuffled, in order to reassemble them.
    """
    lines = _read_numbered_lines(spark, path)
    join_keys = ["file_id", "line_no"]
    multiline_index = materialize(_find_multiline_records(lines), "long-records")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "content")))[
        "content"
    ]
    multiline_records = (
        lines.join(multiline_index, join_keys)
        .groupBy("file_id", "file_name", "piece_no")
        .agg(F.array_join(sorted_lines, "\n").alias("content"))
    )
    records = (
        lines.join(multiline_index, join_keys, "left_anti")
        .withColumnRenamed("line_no", "piece_no")
        .unionByName(materialize(multiline_records, "joined-records"))
        .withColumn("content", F.concat("content", F.lit("\n")))
    )
    headers = records.where(F.col("piece_no") == 0).select(
        "file_id", _line_column_index()
    )
    return records.join(materialize(headers, "headers"), "file_id")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-delimited line as `content`, with its zero-based `line_no` in the file.

    Each task numbers the lines of its own split; only per-split counts are aggregated per file.
    """
    text_df = spark.read.text(
        path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    lines = materialize(
        text_df.select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("content"),
        ),
        "export-lines",
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("file_id").orderBy("split"))
    split_offsets = (
        lines.groupBy("file_id", "split")
        .agg(F.count("*").alias("n"), F.max("row_id").alias("last_id"))
        .select(
            "file_id", "split", (cumulative_count - 1 - F.col("last_id")).alias("shift")
        )
    )
    return lines.join(
        materialize(split_offsets, "splits"), ["file_id", "split"]
    ).select(
        "file_id",
        "file_name",
        (F.col("row_id") + F.col("shift")).alias("line_no"),
        "content",
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each `line_no` of a multiline record to the record's first line number, `piece_no`.

    The first and last lines of such a record have an odd number of quotes, so only those few lines
    are examined. A line that cannot open a quoted field resets the state to closed; subsequent
    lines alternate between opening and closing. As a result, a stray quote does not affect other
    lines, and an unterminated field does not merge any.
    """
    quote_count = F.length("content") - F.length(F.replace("content", F.lit('"')))
    odd_quote_lines = lines.where(quote_count % 2 == 1).select(
        "file_id",
        "line_no",
        F.col("content").rlike(_UNCLOSED_QUOTE_PATTERN).alias("can_open"),
    )
    timeline = (
        Timeline.of(
            materialize(odd_quote_lines, "uneven-lines"), ["file_id"], ["line_no"]
        )
        .annotate(number=row_number(), closing=next_row("line_no"))
        .annotate(closed_at=latest(F.when(~F.col("can_open"), F.col("number"))))
    )
    is_record_start = (F.col("number") - F.coalesce("closed_at", F.lit(0))) % 2 == 1
    return timeline.rows.where(is_record_start).select(
        "file_id",
        F.col("line_no").alias("piece_no"),
        F.explode(F.sequence("line_no", "closing.line_no")).alias("line_no"),
    )


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _line_column_index() -> Column:
    """Return the 1-based index of `Line` in the header row of `content`, or 0 if it is missing."""
    header = F.transform(
        _split_raw_fields(F.regexp_extract("content", _HEADER_PATTERN, 1)), _unquote
    )
    position = F.coalesce(F.array_position(header, LINE_HEADER), F.lit(0))
    return position.cast("int").alias("line_column")


def _as_pieces(files: DataFrame) -> DataFrame:
    """Convert whole-file rows to one piece each; pass `read_export_folder` output through."""
    if "piece_no" in files.columns:
        return files
    return files.withColumns(
        {"piece_no": F.lit(0), "line_column": _line_column_index()}
    )


def find_files_without_line_column(files: DataFrame) -> DataFrame:
    """Return `file_id`, `file_name` and `reason` for files that have no `Line` column."""
    reason = F.when(F.col("content") != "", "no_line_column").otherwise("empty_file")
    return (
        _as_pieces(files)
        .where((F.col("piece_no") == 0) & (F.col("line_column") == 0))
        .select("file_id", "file_name", reason.alias("reason"))
    )


def extract_export_lines(files: DataFrame) -> DataFrame:
    """Return `file_id` and `line` for every record with a non-empty `Line` column."""
    without_header = F.when(
        F.col("piece_no") == 0, F.regexp_replace("content", _HEADER_PATTERN, "")
    )
    records = F.regexp_extract_all(
        without_header.otherwise(F.col("content")), F.lit(_RECORD_PATTERN), 1
    )
    field = F.slice(_split_raw_fields(F.col("record")), "line_column", 1)
    return (
        _as_pieces(files)
        .where(F.col("line_column") > 0)
        .select("file_id", "line_column", F.explode(records).alias("record"))
        .select("file_id", F.explode(field).alias("field"))
        .where(~F.col("field").isin("", '""'))
        .select("file_id", _unquote(F.col("field")).alias("line"))
    )
