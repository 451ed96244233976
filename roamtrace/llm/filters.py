"""Rule-based filters: adaptive text quality thresholds and effective-dated URL allow/blocklists."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.llm.words import (
    WordBatch,
    slice_by_byte_size,
    expand_ranges,
    lengths_to_offsets,
)
from roamtrace.storage.scratch import materialize

# Quality rules

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Each metric is a count column normalized by the number of words.
METRICS = {
    "word_length": "word_chars",
    "symbols_per_word": "n_symbols",
    "repeated_lines": "n_dup_lines",
    "repeated_words": "n_repeat_words",
    "capitals": "n_capitals",
}

# Metrics with both a lower and an upper bound. For the others, a count of zero is normal.
TWO_SIDED_METRICS = ("word_length",)

# Ratio between consecutive sketch bucket boundaries; bounds the relative quantile error at 0.5%.
BUCKET_GROWTH = 1.005

_SYMBOL_LOOKUP = bytes(byte in b"#*$%&|<>" for byte in range(256))


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    """Compute the `COUNT_COLUMNS` for each text."""
    words = WordBatch.split(texts)
    text_bounds = np.append(words.text_starts, len(words.data))

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), text_bounds))

    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])

    shingle_hashes, offsets = words.shingles(3)
    shingle_starts = expand_ranges(words.offsets[:-1], np.diff(offsets))
    keys = shingle_hashes + words.text_numbers[shingle_starts].view(np.uint64)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        shingle_starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(3)
    ] = True

    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_ids, minlength=len(texts))
    n_distinct_lines = np.bincount(
        np.unique(text_ids << 32 | line_ids) >> 32, minlength=len(texts)
    )

    counts = {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(words.data & 0xC0 == 0x80),
        "n_symbols": count_bytes(
            np.frombuffer(words.data.tobytes().translate(_SYMBOL_LOOKUP), bool)
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": np.diff(lengths_to_offsets(is_repeated)[words.offsets]),
        "n_lines": n_lines,
        "n_capitals": count_bytes((words.data >= ord("A")) & (words.data <= ord("Z"))),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def add_text_stats(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over the full `text`, and a `base_failed` flag.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters `#*$%&|<>` and `n_capitals` the letters A-Z. `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by
    repeated word trigrams. `base_failed` marks texts that are too short or too repetitive,
    regardless of their group's thresholds.

    Null or empty text gets zero counts and fails. All rows, including duplicates, and all other
    columns are preserved. Existing columns with the same names as the new ones are overwritten.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def text_counts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_byte_size(texts):
                yield _compute_text_counts(texts[row_slice])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    with_counts = docs.withColumn(
        "base_failed", text_counts_udf.asNondeterministic()("text")
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_counts.withColumns(
        {name: F.col("base_failed")[name] for name in COUNT_COLUMNS}
    ).withColumn("base_failed", failed)


def _compute_metric(name: str) -> Column:
    """Compute a per-word rate with add-one smoothing.

    Smoothing makes a zero count more significant in a longer text. It also gives the metric a
    nonzero scale in groups where the count is almost always zero.
    """
    return F.try_divide(F.col(METRICS[name]) + 1, "n_words")


def sketch_metrics(doc_stats: DataFrame) -> DataFrame:
    """Build a quantile sketch of each metric per `lang` and `source`, excluding `base_failed` rows.

    This is DDSketch (Masson, Rim and Lee, 2019), stored as rows of `bucket` and `n`. Its size does
    not grow with the group, it is independent of row order, and sketches from separate batches can
    be merged with a union.
    """
    bucket = F.ceil(F.log("value") / math.log(BUCKET_GROWTH))
    metrics = F.map_from_arrays(
        F.lit(list(METRICS)), F.array(*map(_compute_metric, METRICS))
    )
    return (
        doc_stats.where(~F.col("base_failed"))
        .select("lang", "source", F.explode(metrics).alias("metric", "value"))
        .groupBy("lang", "source", "metric", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def compute_adaptive_thresholds(
    sketches: DataFrame,
    multiplier: float = 3.0,
    max_gap_fraction: float = 0.005,
    min_group_docs: int = 30,
) -> DataFrame:
    """Return one row per `lang` and `source`, with `limits` mapping metrics to `low` and `high`.

    Thresholds are derived from each group's sketch; there is no fixed cutoff or margin.

    - `TWO_SIDED_METRICS` use Tukey's fences: `multiplier` times the interquartile range beyond the
      quartiles.
    - For other metrics the quartiles are uninformative, so the upper tail is scanned for a gap,
      starting at the third quartile. The tail ends at the first value `v` with at most
      `max_gap_fraction` of the group in `(v, v * multiplier**2]`. The threshold is
      `v * multiplier`, the geometric midpoint of the gap. A long tail therefore raises the
      threshold, but isolated outliers do not.

    Groups with fewer than `min_group_docs` documents fall back to their language's thresholds, or
    to corpus-wide thresholds if the language is also too small. A null language or source is
    treated as a regular grouping value.
    """
    group_cols = ["metric", "lang", "source", "level"]
    cumulative_window = Window.partitionBy(*group_cols).orderBy("bucket")
    gap_buckets = round(math.log(multiplier**2, BUCKET_GROWTH))
    gap_window = cumulative_window.rangeBetween(Window.unboundedPreceding, gap_buckets)
    cumulative_count = F.col("reached")
    total = F.col("total")

    def find_bucket_bound(condition: Column) -> Column:
        """Return the upper bound of the first bucket that satisfies the condition."""
        return F.pow(F.lit(BUCKET_GROWTH), F.min(F.when(condition, F.col("bucket"))))

    q1 = find_bucket_bound(4 * cumulative_count >= total) / BUCKET_GROWTH
    q3 = find_bucket_bound(4 * cumulative_count >= 3 * total)
    precedes_gap = F.col("through_gap") - cumulative_count <= max_gap_fraction * total
    tail_end = find_bucket_bound((4 * cumulative_count >= 3 * total) & precedes_gap)
    is_two_sided = F.col("metric").isin(*TWO_SIDED_METRICS)
    fence = F.struct(
        F.when(is_two_sided, q1 - multiplier * (q3 - q1)).otherwise(0.0).alias("low"),
        F.when(is_two_sided, q3 + multiplier * (q3 - q1))
        .otherwise(multiplier * tail_end)
        .alias("high"),
    )
    is_reliable = (F.sum("n") >= min_group_docs) | (F.col("level") == 2)
    fences = materialize(
        sketches.groupingSets(
            [
                ["metric", "bucket", *keys]
                for keys in (["lang", "source"], ["lang"], [])
            ],
            "metric",
            "bucket",
            "lang",
            "source",
        )
        .agg(
            F.sum("n").alias("n"),
            (F.grouping("lang") + F.grouping("source")).alias("level"),
        )
        .withColumns(
            {
                "reached": F.sum("n").over(cumulative_window),
                "through_gap": F.sum("n").over(gap_window),
                "total": F.sum("n").over(Window.partitionBy(*group_cols)),
            }
        )
        .groupBy(*group_cols)
        .agg(F.when(is_reliable, fence).alias("fence")),
        "fences",
    )

    group_fences, lang_fences, corpus_fences = (
        fences.where(F.col("level") == level).alias(name)
        for level, name in enumerate(["own", "language", "corpus"])
    )
    same_lang = F.col("own.lang").eqNullSafe(F.col("language.lang"))
    limit = F.struct(
        "own.metric", F.coalesce("own.fence", "language.fence", "corpus.fence")
    )
    return (
        group_fences.join(
            lang_fences, (F.col("own.metric") == F.col("language.metric")) & same_lang
        )
        .join(corpus_fences, F.col("own.metric") == F.col("corpus.metric"))
        .groupBy("own.lang", "own.source")
        .agg(F.map_from_entries(F.collect_list(limit)).alias("limits"))
    )


def apply_thresholds(doc_stats: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `outliers`, the metrics outside the thresholds of the row's group, and a `kept` flag.

    If a group has no thresholds, `kept` depends only on `base_failed`. The thresholds are
    materialized first, so Spark broadcasts them only if they are small and can otherwise split
    skewed join partitions.
    """
    limits = materialize(thresholds, "thresholds").alias("group")
    join_conditions = [
        F.col(f"doc.{key}").eqNullSafe(F.col(f"group.{key}"))
        for key in ("lang", "source")
    ]
    outlier_exprs = []
    for name in METRICS:
        limit = F.col("group.limits")[name]
        outlier_exprs.append(
            F.when(~_compute_metric(name).between(limit.low, limit.high), name)
        )
    return (
        doc_stats.drop("outliers")
        .alias("doc")
        .join(limits, join_conditions, "left")
        .select("doc.*", F.array_compact(F.array(*outlier_exprs)).alias("outliers"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that pass the quality rules, with all columns unchanged.

    Null and empty texts are dropped, and duplicate rows get the same outcome. Text statistics are
    computed twice, which is cheaper than shuffling the texts to join them with the results.
    """
    packed_docs = docs.select("text", "lang", "source", F.struct("*").alias("row"))
    doc_stats = add_text_stats(packed_docs)
    thresholds = compute_adaptive_thresholds(sketch_metrics(doc_stats))
    return (
        apply_thresholds(doc_stats.drop("text"), thresholds)
        .where(F.col("kept"))
        .select("row.*")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules for its language and source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    doc_stats = materialize(
        add_text_stats(docs).select(
            "doc_id", "lang", "source", *COUNT_COLUMNS, "base_failed"
        ),
        "measured",
    )
    thresholds = compute_adaptive_thresholds(sketch_metrics(doc_stats))
    return apply_thresholds(doc_stats, thresholds).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


# Effective-dated URL lists

# List actions in ascending priority, which breaks ties between entries with the same timestamp.
ACTIONS = ["remove", "allow", "block"]

_MAX_HOST_LENGTH = 253


def _parse_url(url_col: str) -> dict[str, Column]:
    """Parse a URL or list pattern into a lowercase `host` and `path` segments.

    Strips the scheme, credentials, port, query and fragment, decodes percent-encoding and resolves
    dot segments. The host is null if it is not a valid hostname or IP address.
    """
    without_scheme = F.regexp_replace(
        url_col, r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?", ""
    )
    authority = F.substring_index(
        F.regexp_extract(without_scheme, r"^[^/\\?#]*", 0), "@", -1
    )
    host_regex = r"(?U)^((?:[\w-]+\.)*[\w-]+|\[[0-9a-f:.]+\])\.?(?::[0-9]*)?\s*$"
    host = F.when(
        F.length(authority) <= _MAX_HOST_LENGTH + len(".:65535"),
        F.nullif(F.regexp_extract(F.lower(authority), host_regex, 1), F.lit("")),
    )
    raw_path = F.rtrim(F.regexp_extract(without_scheme, r"^[^/\\?#]*([^?#]*)", 1))
    decoded_path = F.try_url_decode(F.replace(raw_path, F.lit("+"), F.lit("%2B")))

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    raw_segments = F.split(F.lower(F.coalesce(decoded_path, raw_path)), r"[/\\]")
    segments = F.array_remove(F.array_remove(raw_segments, ""), ".")
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    path = F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)
    return {"host": host, "path": path}


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert effective-dated list entries into validity intervals (SCD Type 2).

    Each entry has a `list_name`, a `pattern`, one of the `ACTIONS` and an `effective_at` timestamp.
    A pattern is a domain, which also matches its subdomains, and an optional path, which also
    matches its subpaths. An entry is valid from its timestamp (inclusive) until the list next
    changes the action for that pattern (exclusive); `valid_to` is null if it never does. Entries
    are deduplicated, and those with a null timestamp, unknown action or invalid host are ignored.
    """
    priority = F.array_position(F.lit(ACTIONS), F.col("action"))
    history_window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    return (
        entries.select("list_name", "action", "effective_at", "pattern")
        .withColumns(_parse_url("pattern"))
        .where(
            F.col("host").isNotNull()
            & F.col("effective_at").isNotNull()
            & (priority > 0)
        )
        .groupBy(
            "list_name",
            F.concat_ws("/", "host", "path").alias("pattern"),
            F.col("effective_at").alias("valid_from"),
        )
        .agg(F.max_by("action", priority).alias("action"))
        .withColumn("before", F.lag("action").over(history_window))
        .where(~F.col("action").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
        .where(F.col("action") != "remove")
        .select("list_name", "pattern", "action", "valid_from", "valid_to")
    )


def evaluate_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each capture's `url` against the list entries in effect at its `fetched_at` time.

    Adds `verdict` (block, allow, unlisted or invalid), `kept`, and the best match's `list_name`,
    `pattern` and `valid_from`. Matches are ranked by longest domain, then longest path, then block
    over allow. Captures with a null timestamp are matched against open-ended intervals. Null or
    malformed URLs are invalid, with `kept` set to false. All rows, including duplicates, and all
    other columns are preserved. Existing columns with the same names as the new ones are
    overwritten.
    """
    intervals = materialize(intervals, "intervals")
    max_depth = (
        intervals.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    )

    # Binned range join: split each pattern's history into as many periods as it has intervals.
    # Joining on the period leaves few candidate intervals per capture, even for a heavily crawled
    # site whose listing changed often.
    span_days = F.datediff(
        F.max(F.coalesce("valid_to", "valid_from")), F.min("valid_from")
    )
    period_specs = materialize(
        intervals.groupBy("pattern").agg(
            F.min("valid_from").alias("since"),
            F.ceil((span_days + 1) / F.count("*")).alias("period_days"),
            (F.count("*") - 1).alias("last_period"),
        ),
        "histories",
    )

    def get_period(time_col: str) -> Column:
        return F.least(
            F.floor(F.datediff(time_col, "since") / F.col("period_days")), "last_period"
        )

    binned_intervals = intervals.join(period_specs, "pattern").select(
        *intervals.columns,
        F.explode(F.sequence(get_period("valid_from"), get_period("valid_to"))).alias(
            "period"
        ),
    )

    host_labels = F.split("host", r"\.")
    domain = F.array_join(
        F.slice(host_labels, -F.col("n_labels"), F.col("n_labels")), "."
    )
    depths = F.sequence(F.lit(0), F.least(F.size("path"), F.lit(max_depth)))
    candidate_patterns = (
        captures.select("url", "fetched_at")
        .withColumns(_parse_url("url"))
        .where(F.col("host").isNotNull())
        .withColumn("n_labels", F.explode(F.sequence(F.lit(1), F.size(host_labels))))
        .withColumn("depth", F.explode(depths))
        .withColumn(
            "pattern", F.concat_ws("/", domain, F.slice("path", 1, F.col("depth")))
        )
    )
    fetched_at = F.col("fetched_at")
    is_active = (fetched_at.isNull() | (F.col("valid_from") <= fetched_at)) & (
        F.col("valid_to").isNull() | (fetched_at < F.col("valid_to"))
    )
    precedence = F.struct(
        "n_labels", "depth", "action", "valid_from", "list_name", "pattern"
    )
    decisions = materialize(
        candidate_patterns.join(period_specs, "pattern")
        .withColumn("period", get_period("fetched_at"))
        .join(materialize(binned_intervals, "periods"), ["pattern", "period"])
        .where(is_active)
        .groupBy("url", "fetched_at")
        .agg(F.max(precedence).alias("entry")),
        "decisions",
    )

    join_conditions = [
        F.col("capture.url") == F.col("decision.url"),
        F.col("capture.fetched_at").eqNullSafe(F.col("decision.fetched_at")),
    ]
    entry = F.col("decision.entry")
    is_malformed = _parse_url("capture.url")["host"].isNull()
    verdict = F.coalesce(
        entry["action"], F.when(is_malformed, "invalid"), F.lit("unlisted")
    )
    new_cols = {
        "verdict": verdict,
        "kept": verdict.isin("allow", "unlisted"),
        **{name: entry[name] for name in ("list_name", "pattern", "valid_from")},
    }
    return (
        captures.drop(*new_cols)
        .alias("capture")
        .join(decisions.alias("decision"), join_conditions, "left")
        .select("capture.*", *(column.alias(name) for name, column in new_cols.items()))
    )


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a crawl's `captures` against the effective-dated entries in `url_lists`."""
    captures = spark.read.parquet(f"{data_dir}/captures.parquet")
    entries = spark.read.parquet(f"{data_dir}/url_lists.parquet")
    return evaluate_captures(captures, build_validity_intervals(entries))
