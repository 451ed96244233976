"""Row and array reshaping helpers that avoid recomputation and bound the work per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamtrace.operators.timeline import get_shuffle_partitions
from roamtrace.storage.scratch import materialize

# Optimizer barrier to avoid re-evaluating expensive expressions.


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns while blocking predicate pushdown, so downstream filters do not recompute them.

    Spark pushes a filter below a plain projection by inlining the projection's expressions, once
    per reference. It cannot do that with a generator, so this uses one that yields exactly one row.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))


def make_temp_column_names(rows: DataFrame, *names: str) -> list[str]:
    """Prefix `names` with enough underscores to avoid collisions with any column of `rows`."""
    max_underscores = max(
        (len(column) - len(column.lstrip("_")) for column in rows.columns), default=0
    )
    return ["_" * (max_underscores + 1) + name for name in names]


# Row replication that scales to billions of copies of a single row.

_REPEAT_CHUNK_SIZE = 10_000


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Rows are first exploded into chunks, which are repartitioned to spread the work across tasks.
    """
    count = F.col(count_col).cast("bigint")
    chunk_starts = F.sequence(F.lit(1).cast("bigint"), count, F.lit(_REPEAT_CHUNK_SIZE))
    chunk = F.sequence(
        index_col, F.least(F.col(index_col) + (_REPEAT_CHUNK_SIZE - 1), count)
    )
    return (
        rows.where(count > 0)
        .withColumn(index_col, F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(rows.sparkSession))
        .withColumn(index_col, F.explode(chunk))
    )


# Mapping array elements through a lookup table.


def translate(
    rows: DataFrame, keys_col: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the array `output_col` with the lookup value, or null, for each element of `keys_col`.

    `lookup_df` has a unique `key` column and a `value` column. Each distinct array is exploded
    and looked up only once, using a temporary surrogate key.
    """
    distinct_arrays = materialize(
        rows.select(keys_col)
        .dropna()
        .distinct()
        .withColumn("_id", F.monotonically_increasing_id()),
        "arrays",
    )
    values = (
        distinct_arrays.select("_id", F.posexplode(keys_col).alias("position", "key"))
        .join(lookup_df.select("key", "value"), "key", "left")
        .groupBy("_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "value")))["value"].alias(
                output_col
            )
        )
    )
    translated = distinct_arrays.join(values, "_id", "left").select(
        keys_col, F.coalesce(output_col, F.array()).alias(output_col)
    )
    joined = rows.join(materialize(translated, "translated"), keys_col, "left")
    return joined.select(*rows.columns, output_col)


# Collecting the low-cardinality values that define a model's dimensions.

MAX_DIMENSIONS_SETTING = "spark.roamtrace.maxModelDimensions"


def collect_sorted_distinct(rows: DataFrame, column: str) -> tuple:
    """Collect a column's sorted distinct non-null values. Strings are sorted by code point.

    Each value becomes a vector element and is sent to every task, so the count is limited by
    `spark.roamtrace.maxModelDimensions` (default 100,000). Exceeding the limit raises
    `ValueError` rather than truncating the result.
    """
    limit = int(rows.sparkSession.conf.get(MAX_DIMENSIONS_SETTING, "100000"))
    distinct_rows = rows.select(column).dropna().distinct().take(limit + 1)
    if len(distinct_rows) > limit:
        raise ValueError(
            f"{column} has more than {limit} values; raise {MAX_DIMENSIONS_SETTING}"
        )
    return tuple(sorted(value for (value,) in distinct_rows))
