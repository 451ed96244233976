"""Skew-safe ordered window functions that never send a whole hot key to one task.

A plain `Window.partitionBy(key)` sorts all rows of a key in a single task, and adaptive execution
cannot split it. A `Timeline` splits the rows of hot keys into consecutive, equally sized *blocks*,
evaluates the window within each block, and combines the result with a carry-over from the other
blocks. The carry-over is computed from one partial aggregate row per block. Non-hot keys stay in
one block, and without hot keys the plan is just the plain window.

    totals = Timeline.of(rows, ["user_id"], ["time"]).annotate(total=running_sum("amount")).rows
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from roamtrace.functions.paths import merge_path_segments, build_path_segment
from roamtrace.session import rebind_to_session, create_isolated_session
from roamtrace.storage.scratch import materialize

# Hot key detection: find the keys with too many rows for one task.

HOT_KEY_ROWS_SETTING = "spark.roamtrace.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000

# Keys above this multiple of the hot key threshold are split regardless of partition size.
_ALWAYS_HOT_FACTOR = 5

# Maximum number of large keys to inline in a filter; beyond it they are materialized and joined.
_MAX_LISTED_KEYS = 1_000

ROWS_PER_TASK_SETTING = "spark.roamtrace.sortRowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def _estimate_sort_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return a sort's partition count as a multiple of the cores, or None if one task suffices."""
    rows_per_task = _get_rows_per_task(spark)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * math.ceil(row_count / rows_per_task / cores)
        if row_count > rows_per_task
        else None
    )


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition materialized `rows` for a high-cardinality aggregation, sized as for a sort.

    A task holds all of its groups in memory, so the partition count must scale with the row count.
    """
    num_partitions = _estimate_sort_partitions(rows.sparkSession, rows.count())
    return rows.repartition(num_partitions, *key) if num_partitions else rows


def aggregate_with_scaled_partitions(
    agg_df: DataFrame, row_count: int, name: str
) -> DataFrame:
    """Compute `agg_df` with shuffle partitions scaled to its input `row_count`.

    Unlike `repartition_by_key`, this keeps partial aggregation before the shuffle, so a very common
    value does not cause skew. The result is materialized, unless one task suffices.
    """
    spark = agg_df.sparkSession
    num_partitions = _estimate_sort_partitions(spark, row_count)
    if not num_partitions:
        return agg_df
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return rebind_to_session(
        spark,
        materialize(
            rebind_to_session(create_isolated_session(spark, settings), agg_df), name
        ),
    )


@dataclass(frozen=True)
class HotKeys:
    """The key values with more than `limit` rows; falsy if there are none.

    Treating a key as hot affects only partitioning, never results, so keys are identified by their
    hashes alone.

    Attributes:
        sizes: `key_hash` and row count `n` for every key above `get_hot_key_threshold`: a list if
            there are few, otherwise a materialized DataFrame.
        largest: Row count of the largest key.
        large_rows: Total row count of the keys in `sizes`.
        all_rows: Total row count of all keys.
    """

    key: tuple[str, ...]
    limit: int
    sizes: list[Row] | DataFrame
    largest: int
    large_rows: int
    all_rows: int

    @classmethod
    def find(cls, rows: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect the keys with more than twice the expected rows per partition.

        Scans the key columns once, or twice if there are too many large keys to collect.
        """
        spark = rows.sparkSession
        threshold = get_hot_key_threshold(spark)
        counts = rows.groupBy(F.xxhash64(*key).alias("key_hash")).agg(
            F.count("*").alias("n")
        )
        is_large = F.col("n") > threshold
        large_keys = F.collect_list(F.when(is_large, F.struct("key_hash", "n")))
        *stats, sizes = counts.agg(
            F.sum("n"),
            F.max("n"),
            F.sum(F.when(is_large, F.col("n"))),
            F.slice(large_keys, 1, _MAX_LISTED_KEYS + 1),
        ).first()
        all_rows, largest, large_rows = (value or 0 for value in stats)
        rows_per_partition = min(
            all_rows // get_shuffle_partitions(spark), _get_rows_per_task(spark)
        )
        limit = min(
            max(2 * rows_per_partition, threshold), _ALWAYS_HOT_FACTOR * threshold
        )
        if len(sizes) > _MAX_LISTED_KEYS:
            sizes = materialize(counts.where(is_large), "large-keys")
        return cls(tuple(key), limit, sizes, largest, large_rows, all_rows)

    def among(self, rows: DataFrame) -> HotKeys:
        """Return the keys that remain hot in the filtered or aggregated `rows`."""
        if not self:
            return self
        remaining = HotKeys.find(self.split(rows)[1], self.key)
        all_rows = self.all_rows - self.large_rows + remaining.all_rows
        return replace(remaining, limit=self.limit, all_rows=all_rows)

    def doubled(self, spark: SparkSession) -> HotKeys:
        """Return a copy adjusted for up to twice as many rows as were counted."""
        limit = min(self.limit, max(self.limit // 2, get_hot_key_threshold(spark)))
        return replace(self, limit=limit, all_rows=2 * self.all_rows)

    def __bool__(self) -> bool:
        return self.largest > self.limit

    @property
    def splits_by_filter(self) -> bool:
        """Whether `split` uses a filter, which Spark can push down through upstream steps."""
        return isinstance(self.sizes, list)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with non-hot keys and those with hot keys."""
        if not self:
            return rows, rows.limit(0)
        if self.splits_by_filter:
            hashes = sorted(key_hash for key_hash, n in self.sizes if n > self.limit)
            is_hot = F.xxhash64(*self.key).isin(hashes)
            return rows.where(~is_hot), rows.where(is_hot)
        hot_hashes = self.sizes.where(F.col("n") > self.limit).select("key_hash")
        join_condition = F.xxhash64(*self.key) == F.col("key_hash")
        return rows.join(hot_hashes, join_condition, "left_anti"), rows.join(
            hot_hashes, join_condition, "left_semi"
        )

    def spread(self, rows: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition `rows` for windows over `partition_cols`, scaling with the row count.

        By default Spark caps tasks at the session's shuffle partitions and coalesces them by
        compressed size, but a task holds its rows uncompressed, once for each of its sorts.
        """
        num_partitions = _estimate_sort_partitions(rows.sparkSession, self.all_rows)
        return (
            rows.repartition(num_partitions, *partition_cols)
            if num_partitions
            else rows
        )


BLOCK_COLUMN = "_block"

# Beyond this many blocks the block size grows, to keep the table of partial aggregates small.
_MAX_BLOCKS = 100_000


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed for block-wise evaluation.

    Attributes:
        within: Evaluates the function over the ordered rows of one block.
        summary: Computes a block's partial aggregate, given the rows' sort key.
        across: Computes the carry-over from other blocks, using partial aggregates in block order.
        combine: Merges the results of `within` and `across` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_sum(value: Column | str) -> WindowFunction:
    """Return the cumulative sum of a non-null value per key, including the current row."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(_up_to(window, 0)),
        summary=lambda _: F.sum(value),
        across=lambda block_sum, window: F.sum(block_sum).over(_up_to(window, -1)),
        combine=lambda local_sum, preceding_sum: local_sum
        + F.coalesce(preceding_sum, F.lit(0)),
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within each key, as a bigint."""
    return running_sum(F.lit(1))


def total(value: Column | str) -> WindowFunction:
    """Return the sum of a value over all rows of each key."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(
            _up_to(window, Window.unboundedFollowing)
        ),
        summary=lambda _: F.sum(value),
        across=lambda block_sum, window: F.sum(block_sum).over(
            _up_to(window, Window.unboundedFollowing)
        ),
        combine=lambda local_sum, total_sum: F.coalesce(total_sum, local_sum),
    )


def latest(value: Column) -> WindowFunction:
    """Forward-fill: return the last non-null value at or before the current row."""
    return WindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(_up_to(window, 0)),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda block_last, window: F.last(block_last, ignorenulls=True).over(
            _up_to(window, -1)
        ),
    )


def previous_row(*columns: str) -> WindowFunction:
    """Return a struct of `columns` from the previous row (lag); null for a key's first row."""
    value = F.struct(*columns)
    return WindowFunction(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda block_last, window: F.lag(block_last).over(window),
    )


def next_row(*columns: str) -> WindowFunction:
    """Return a struct of `columns` from the next row (lead); null for a key's last row."""
    value = F.struct(*columns)
    return WindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda block_first, window: F.lead(block_first).over(window),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within a non-null key. Chained transformations share one shuffle.

    Attributes:
        rows: The data, with a `BLOCK_COLUMN` that is non-decreasing in each key's sort order.
        split: Whether any key has more than one block.
        tasks: The number of partitions, or None to let Spark decide.
    """

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    split: bool
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order_cols: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> Timeline:
        """Partition `rows` into blocks. Omitting `hot_keys` costs an extra scan to detect them."""
        if hot_keys is None:
            hot_keys = HotKeys.find(rows, key)
        non_hot_rows, hot_rows = hot_keys.split(rows)
        partitioned = non_hot_rows.withColumn(BLOCK_COLUMN, F.lit(0))
        if hot_keys:
            partitioned = partitioned.unionByName(
                _partition_into_blocks(hot_rows, [*key, *order_cols], hot_keys)
            )
        partitioned = hot_keys.spread(
            partitioned, *key, *([BLOCK_COLUMN] if hot_keys else [])
        )
        num_partitions = _estimate_sort_partitions(rows.sparkSession, hot_keys.all_rows)
        return cls(
            partitioned,
            tuple(key),
            tuple(order_cols),
            split=bool(hot_keys),
            tasks=num_partitions,
        )

    @property
    def block_window(self) -> WindowSpec:
        """The ordered window over one block. Callers must handle block boundaries themselves."""
        partition_cols = (*self.key, BLOCK_COLUMN) if self.split else self.key
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a transformation, which must preserve the key, order and block columns."""
        return replace(self, rows=step(self.rows))

    def where(self, condition: Column) -> Timeline:
        return self.transform(lambda rows: rows.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        return self.transform(lambda rows: rows.withColumns(columns))

    def drop(self, *columns: str) -> Timeline:
        return self.transform(lambda rows: rows.drop(*columns))

    def within(self, *columns: str) -> Timeline:
        """Append `columns` to the key, reusing the existing blocks and shuffle."""
        return replace(self, key=(*self.key, *columns))

    def gather(self, summaries: DataFrame) -> DataFrame:
        """Repartition per-block `summaries` by key, using this timeline's partition count.

        By default Spark caps tasks at the session's shuffle partitions, regardless of key count.
        """
        if self.split and self.tasks:
            return summaries.repartition(self.tasks, *self.key)
        return summaries

    def annotate(self, **functions: WindowFunction) -> Timeline:
        """Add one column per window function, evaluated across all blocks of each key."""
        local_cols = {
            name: function.within(self.block_window)
            for name, function in functions.items()
        }
        if not self.split:
            return self.with_columns(**local_cols)
        carryover_names = {name: f"_carried_{name}" for name in functions}
        carryovers = self._contributions(functions).withColumnsRenamed(carryover_names)
        combined_cols = {
            name: function.combine(F.col(name), F.col(carryover_names[name]))
            for name, function in functions.items()
        }
        return self.transform(
            lambda rows: rows.withColumns(local_cols)
            .join(carryovers, [*self.key, BLOCK_COLUMN], "left")
            .withColumns(combined_cols)
            .drop(*carryover_names.values())
        )

    def _contributions(self, functions: dict[str, WindowFunction]) -> DataFrame:
        """Return one row per hot key and block, with the carry-over from the key's other blocks."""
        sort_key = F.struct(*self.order)
        summaries = (
            self.rows.where(F.col(BLOCK_COLUMN) > 0)
            .groupBy(*self.key, BLOCK_COLUMN)
            .agg(
                *(
                    function.summary(sort_key).alias(name)
                    for name, function in functions.items()
                )
            )
        )
        window = Window.partitionBy(*self.key).orderBy(BLOCK_COLUMN)
        carryover_cols = {
            name: functions[name].across(F.col(name), window) for name in functions
        }
        return materialize(summaries.withColumns(carryover_cols), "contributions")


def _partition_into_blocks(
    rows: DataFrame, order_cols: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Globally sort the rows of hot keys and split them into blocks, with IDs starting at 1."""
    block_size = max(
        get_hot_key_threshold(rows.sparkSession) // 8,
        hot_keys.large_rows // _MAX_BLOCKS,
        1,
    )
    block_id = (
        F.call_function("div", F.monotonically_increasing_id(), F.lit(block_size)) + 1
    )
    if num_partitions := _estimate_sort_partitions(
        rows.sparkSession, hot_keys.large_rows
    ):
        sorted_rows = rows.repartitionByRange(
            num_partitions, *order_cols
        ).sortWithinPartitions(*order_cols)
    else:
        sorted_rows = rows.orderBy(*order_cols)
    # Every job resamples the range boundaries, so materialize to keep the block IDs stable.
    return materialize(sorted_rows.withColumn(BLOCK_COLUMN, block_id), "blocks")


# Backward as-of join, implemented as a single sort instead of a range join.


def asof_join(
    rows: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    time: str,
    tiebreak_col: str,
    hot_keys: HotKeys | None = None,
) -> Timeline:
    """Join each row to the latest `right` row with the same key at or before its time.

    Unmatched rows are dropped. `right` must have at most one row per key and timestamp, and
    `tiebreak_col` must be a non-null column of `rows`. The result is ordered by `time` and
    `tiebreak_col`, so further transformations need no additional shuffle.

    `hot_keys` describes `rows` only. Both sides are sorted together, so partitions are sized for
    twice as many rows.
    """
    if hot_keys is not None:
        hot_keys = hot_keys.doubled(rows.sparkSession)
    payload_cols = [name for name in right.columns if name not in (*key, time)]
    packed_right = right.select(*key, time, F.struct(*payload_cols).alias("_mark"))
    # Right rows have a null tiebreaker, so they sort before left rows with the same timestamp.
    unioned = rows.unionByName(packed_right, allowMissingColumns=True)
    return (
        Timeline.of(unioned, key, (time, tiebreak_col), hot_keys)
        .annotate(_match=latest(F.col("_mark")))
        .where(F.isnull("_mark") & F.isnotnull("_match"))
        .transform(
            lambda matched: matched.select("*", "_match.*").drop("_mark", "_match")
        )
    )


# Exact medians for groups of any size.


def exact_median(
    rows: DataFrame, key: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return the median of `value` per key, averaging the two middle values for an even count.

    Spark's `median` holds a group's distinct values in the memory of one task. This instead counts
    each distinct value and locates the median from the cumulative counts.
    """
    counts = (
        rows.where(F.isnotnull(value)).groupBy(*key, value).agg(F.count("*").alias("n"))
    )
    hot_keys = HotKeys.find(rows, key)
    counts = aggregate_with_scaled_partitions(counts, hot_keys.all_rows, "value-counts")
    timeline = Timeline.of(counts, key, [value], hot_keys.among(counts))
    ranked = timeline.annotate(up_to=running_sum("n"), size=total("n"))
    midpoint = F.col("size") / 2
    spans_midpoint = (F.col("up_to") >= midpoint) & (
        F.col("up_to") - F.col("n") <= midpoint
    )
    return ranked.rows.where(spans_midpoint).groupBy(*key).agg(F.avg(value).alias(name))


# Path aggregation: concatenate a timeline's values, collapsing consecutive duplicates.
#
# This runs in two phases so that no task ever collects all rows of a hot key: each block is reduced
# to a path segment, and only the segments are merged per key.


def aggregate_block_paths(
    timeline: Timeline, path_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` and a path segment for each of `path_cols`, per key and block.

    Null values are skipped, and a block with only nulls gets a null segment.
    """
    window = timeline.block_window
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    def build_transition(name: str) -> Column:
        has_changed = ~F.col(name).eqNullSafe(
            F.last(name, ignorenulls=True).over(preceding_window)
        )
        transition = F.struct(
            F.row_number().over(window).alias("position"), F.col(name).alias("code")
        )
        return F.when(F.isnotnull(name) & has_changed, transition)

    return (
        timeline.rows.withColumns({name: build_transition(name) for name in path_cols})
        .groupBy(*timeline.key, BLOCK_COLUMN)
        .agg(
            *aggregates,
            *(
                F.sort_array(F.collect_list(name))["code"].alias(name)
                for name in path_cols
            ),
        )
        .withColumns(
            {
                name: F.when(F.size(name) > 0, build_path_segment(F.col(name)))
                for name in path_cols
            }
        )
    )


def merge_block_paths(
    blocks: DataFrame, key: Sequence[str], path_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge each key's `aggregate_block_paths` segments in block order and compute `aggregates`."""

    def collect_segments(name: str) -> Column:
        indexed_segment = F.when(F.isnotnull(name), F.struct(BLOCK_COLUMN, name))
        return F.sort_array(F.collect_list(indexed_segment))[name].alias(name)

    return (
        blocks.groupBy(*key)
        .agg(*aggregates, *(collect_segments(name) for name in path_cols))
        .withColumns(
            {
                name: F.when(F.size(name) > 0, merge_path_segments(F.col(name)))
                for name in path_cols
            }
        )
    )
