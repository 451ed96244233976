"""Helpers for paths: time-ordered zone codes stored as strings such as `1 → A → C`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = " → "

_CODE_PADDING_PATTERN = r"(?<![^→])\p{IsWhite_Space}++|\p{IsWhite_Space}++(?![^→])"


def split_path(path: Column | str) -> Column:
    """Split a path into zone codes, accepting ASCII or Unicode arrows with any spacing.

    Null yields an empty array. Empty elements are kept so that malformed paths show up in reports.
    """
    compact = F.replace(path, F.lit(PATH_SEPARATOR), F.lit("→"))
    cleaned = F.regexp_replace(
        F.replace(path, F.lit("->"), F.lit("→")), _CODE_PADDING_PATTERN, ""
    )
    # Nearly all paths are in canonical form, and checking that is cheaper than the regex cleanup.
    normalized = F.when(compact.rlike(r"\A[\w→]*+\z"), compact).otherwise(cleaned)
    return F.coalesce(F.split(normalized, "→"), F.array().cast("array<string>"))


def join_path(codes: Column | str) -> Column:
    return F.array_join(codes, PATH_SEPARATOR)


def drop_consecutive_duplicates(codes: Column) -> Column:
    """Remove array elements that equal the previous element."""
    return F.filter(
        codes, lambda code, index: ~code.eqNullSafe(F.get(codes, index - 1))
    )


def ngram_start_positions(codes: Column | str, n: int) -> Column:
    """Return the 1-based start position of each n-gram in `codes`, or null if there are none."""
    last_start = F.size(codes) - (n - 1)
    return F.when(last_start >= 1, F.sequence(F.lit(1), last_start))


def build_path_segment(codes: Column) -> Column:
    """Build a path segment struct from a non-empty array of zone codes.

    The first and last codes get their own fields for use by `merge_path_segments`.
    """
    first_code = F.element_at(codes, 1)
    return F.struct(
        first_code.alias("first"),
        F.substr(join_path(codes), F.length(first_code) + 1).alias("rest"),
        F.element_at(codes, -1).alias("last"),
    )


def merge_path_segments(segments: Column) -> Column:
    """Merge consecutive path segments, deduplicating codes repeated across segment boundaries."""

    def build_suffix(segment: Column, index: Column) -> Column:
        prev_code = F.coalesce(F.get(segments, index - 1)["last"], segment["first"])
        return F.when(prev_code == segment["first"], segment["rest"]).otherwise(
            F.concat(F.lit(PATH_SEPARATOR), segment_to_string(segment))
        )

    return F.struct(
        F.element_at(segments, 1)["first"].alias("first"),
        F.array_join(F.transform(segments, build_suffix), "").alias("rest"),
        F.element_at(segments, -1)["last"].alias("last"),
    )


def segment_to_string(segment: Column) -> Column:
    return F.concat(segment["first"], segment["rest"])
