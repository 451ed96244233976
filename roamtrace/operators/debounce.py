"""Debouncing: keep each key's first row, then every row more than a gap after the last *kept* row.

The last kept row is the *anchor*. Dropped rows do not advance it, so this is a recurrence that no
window function can express: given times 0, 5 and 10 and a gap of 7.5, both 0 and 10 are kept.

A row that follows inactivity longer than the gap is always kept, so regular keys are sessionized
into *bursts* at those points. A burst's first row suppresses the rows within one gap of it, and
only the remaining rows need a sequential fold.

A hot key may never be inactive for that long, so it cannot be sessionized. Instead, each time span
is summarised independently as a few *links*: "if the traversal enters this span at `start`, the
last row it keeps there is at `end`". A single row is a link with `start` equal to `end`, so links
are traversed the same way as rows. Traversing the summaries, recursively summarising them if
needed, gives the entry point for each span.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamtrace.functions.times import (
    floor_to_multiple,
    from_micros,
    seconds_to_micros,
    to_micros,
)
from roamtrace.operators.timeline import HotKeys, get_hot_key_threshold
from roamtrace.storage.scratch import materialize

# Minimum span length, in gaps or in spans of the level below. Even at peak event density, a task
# therefore holds only a few minutes' worth of a key's distinct timestamps.
_FAN_IN = 32

# A span length, in microseconds, that exceeds any timestamp.
_INFINITY = 2**60

# Bits used per long. A fold copies its accumulator at every step, so bitmasks track the kept rows.
_MASK_BITS = 63


def debounce(
    rows: DataFrame,
    key: str,
    time: str,
    tiebreaker: str,
    gap_seconds: float,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Debounce `rows` per key and return the `key`, `time` and `tiebreaker` of the kept rows.

    Among rows with the same timestamp, only the one with the lowest `tiebreaker` can be kept.
    """
    if hot_keys is None:
        hot_keys = HotKeys.find(rows, [key])
    gap = seconds_to_micros(gap_seconds)

    # Use the absolute threshold: any large key could be a single burst, even if it is not skewed.
    large_keys = replace(hot_keys, limit=get_hot_key_threshold(rows.sparkSession))
    regular_events, large_key_events = (
        df.select(key, to_micros(time), tiebreaker).toDF("key", "start", "tie")
        for df in large_keys.split(rows)
    )
    debounced = _debounce_bursts(hot_keys.spread(regular_events, "key"), gap)
    if large_keys:
        debounced = debounced.unionByName(_debounce_by_spans(large_key_events, gap))
    return debounced.select(
        F.col("key").alias(key),
        from_micros("start").alias(time),
        F.col("tie").alias(tiebreaker),
    )


def _debounce_bursts(events: DataFrame, gap: int) -> DataFrame:
    """Sessionize each key into bursts, then fold the rows more than `gap` after the burst start.

    Most bursts are short, and one group per burst would dominate the cost. The first rows of a
    key's bursts are always kept, so they share a single group that skips the fold.
    """
    key_window = Window.partitionBy("key").orderBy("start", "tie")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_burst_start = F.coalesce(
        F.col("start") - F.lag("start").over(key_window) > gap, F.lit(True)
    )
    burst_start = F.max(F.when(F.col("opens"), F.col("start"))).over(running_window)
    burst = F.col("burst")
    needs_fold = F.isnotnull("opened_at")

    def append_mask(state: Column, offset: Column) -> Column:
        def keep_if_gap_elapsed(acc: Column, bit: Column) -> Column:
            start = burst[offset + bit]["start"]
            mask = acc["mask"] + F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), bit
            )
            updated_acc = F.struct(start.alias("anchor"), mask.alias("mask"))
            return F.when(start > acc["anchor"] + gap, updated_acc).otherwise(acc)

        return F.aggregate(
            F.sequence(
                F.lit(0), F.least(F.size(burst) - offset, F.lit(_MASK_BITS)) - 1
            ),
            F.struct(
                state["anchor"].alias("anchor"), F.lit(0).cast("bigint").alias("mask")
            ),
            keep_if_gap_elapsed,
            lambda acc: F.struct(
                acc["anchor"].alias("anchor"),
                F.concat(state["masks"], F.array(acc["mask"])).alias("masks"),
            ),
        )

    initial_state = F.struct(
        (burst[0]["start"] - gap - 1).alias("anchor"),
        F.array().cast("array<bigint>").alias("masks"),
    )
    offsets = F.sequence(F.lit(0), F.size(burst) - 1, F.lit(_MASK_BITS))
    masks = F.when(
        needs_fold, F.aggregate(offsets, initial_state, append_mask)["masks"]
    )

    def is_kept(_: Column, position: Column) -> Column:
        mask = F.col("masks")[(position / _MASK_BITS).cast("int")]
        return F.getbit(mask, position % _MASK_BITS) == 1

    return (
        events.withColumn("opens", is_burst_start)
        .withColumn("opened_at", burst_start)
        .where(F.col("opens") | (F.col("start") > F.col("opened_at") + gap))
        .groupBy("key", F.when(~F.col("opens"), F.col("opened_at")).alias("opened_at"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "tie"))).alias("burst"))
        .select("key", "opened_at", "burst", F.explode(F.array(masks)).alias("masks"))
        .select(
            "key",
            F.inline(F.when(needs_fold, F.filter(burst, is_kept)).otherwise(burst)),
        )
    )


def _debounce_by_spans(events: DataFrame, gap: int) -> DataFrame:
    deduplicated = events.groupBy("key", "start").agg(F.min("tie").alias("tie"))
    links = materialize(deduplicated, "instants").withColumn("end", F.col("start"))
    return materialize(_walk_by_spans(links, gap, gap * _FAN_IN).drop("end"), "kept")


def _walk_by_spans(links: DataFrame, gap: int, min_span: int) -> DataFrame:
    """Return the links visited by each key's traversal, recursively partitioning by time span."""
    span = _choose_span(links, min_span)
    if span is None:
        return links.groupBy("key").applyInArrow(
            lambda group: _walk(group, gap), links.schema
        )

    bucketed = links.withColumn("span", floor_to_multiple("start", span))
    bounds = bucketed.select("key", "span", "start", "end")
    summaries = bounds.groupBy("key", "span").applyInArrow(
        lambda group: _summarise_span(group, gap), bounds.schema
    )
    visited = _walk_by_spans(
        materialize(summaries.drop("span"), "spans"), gap, span * _FAN_IN
    )

    # Carry a span's last kept row into the next span as its anchor if it can suppress rows there.
    anchors = visited.select(
        "key",
        F.col("end").alias("start"),
        "end",
        floor_to_multiple(F.col("end") + gap, span).alias("span"),
    ).where(F.col("start") < F.col("span"))
    with_anchors = bucketed.unionByName(anchors, allowMissingColumns=True)
    return (
        with_anchors.groupBy("key", "span")
        .applyInArrow(lambda group: _walk(group, gap), with_anchors.schema)
        .where(F.col("start") >= F.col("span"))
        .drop("span")
    )


def _choose_span(links: DataFrame, min_span: int) -> int | None:
    """Return the longest span that keeps all groups within the hot key threshold, else `min_span`.

    Returns None if splitting the keys has no benefit.
    """
    spans = [
        span for power in range(0, 60, 2) if (span := min_span << power) < _INFINITY
    ]
    if not spans:
        return None
    max_group_sizes = dict(
        links.groupBy("key", floor_to_multiple("start", min_span).alias("start"))
        .agg(F.count("*").alias("n"))
        .withColumn("span", F.explode(F.lit([*spans, None])))
        .groupBy("span", "key", F.col("start") - F.pmod("start", "span"))
        .agg(F.sum("n").alias("n"))
        .groupBy("span")
        .agg(F.max("n"))
        .collect()
    )
    threshold = get_hot_key_threshold(links.sparkSession)
    if max_group_sizes.get(None, 0) <= max(threshold, max_group_sizes.get(min_span, 0)):
        return None
    return max(
        (span for span in spans if max_group_sizes[span] <= threshold), default=min_span
    )


def _find_successors(links: pa.Table, gap: int) -> np.ndarray:
    """Return the index of each link's successor in the traversal. Links must be sorted by start."""
    return np.searchsorted(
        links["start"].to_numpy(), links["end"].to_numpy() + gap, side="right"
    )


def _walk(links: pa.Table, gap: int) -> pa.Table:
    """Return the links visited by following successors from the earliest link."""
    links = links.sort_by("start")
    successors = _find_successors(links, gap)
    visited = [0]
    while (next_index := successors[visited[-1]]) < len(links):
        visited.append(next_index)
    return links.take(visited)


def _summarise_span(links: pa.Table, gap: int) -> pa.Table:
    """Return one summary link for each distinct point at which a traversal can exit this span."""
    links = links.sort_by("start")
    starts = links["start"].to_numpy()
    successors = _find_successors(links, gap)
    farthest = np.where(successors < len(links), successors, np.arange(len(links)))
    while not np.array_equal(next_farthest := farthest[farthest], farthest):
        farthest = next_farthest

    # An earlier span can only suppress rows within the first gap of this span.
    exits = farthest[: np.searchsorted(starts, starts[0] + gap, side="right") + 1]

    # Consecutive entry points with the same exit are all covered by the last one.
    entries = np.flatnonzero(np.diff(exits, append=-1))
    ends = links["end"].take(exits[entries])
    return links.take(entries).drop_columns("end").append_column("end", ends)
