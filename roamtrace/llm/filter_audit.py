"""Filter overlap analysis: removal counts for every filter order, and Shapley attribution.

A filter chain attributes a document to the first filter it fails, so the usual funnel report
depends as much on the order as on the filters. This module models the filters as players in a
cooperative game, where the worth of a *coalition* is the number of documents that fail at least
one of its filters.

1. A single aggregation over the documents computes the worth of every coalition.
2. Each count, for any step of any order, is the difference between two entries of that table.
3. The Shapley values are the least-squares fit of an additive game to the table, weighted by the
   Shapley kernel and constrained to sum to the total removals (Charnes, Golany, Keane and Rousseau,
   1988; Lundberg and Lee, 2017). The normal equations are solved exactly in rational arithmetic.

A coalition is encoded as an integer bitmask in which bit `i` represents filter `i`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.storage.scratch import materialize

# Seven filters have 5,040 permutations, which produce 35,280 rows per `part` value.
MAX_FILTERS = 7

_STEPS_SCHEMA = (
    "array<struct<filter_order: array<string>, step: int, number: int, earlier: int>>"
)
_NUM_COPY_SALTS = 256


def count_coalition_removals(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    classes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the `documents` (total), `removed` and `<class>_lost` counts per part and coalition.

    Documents are pre-aggregated by the set of filters they fail, so each task shuffles at most one
    row per `part` value and failure set, regardless of group size.
    """
    fail_mask = sum(
        F.when(cond, 1 << bit).otherwise(0) for bit, cond in enumerate(filters.values())
    )
    predicates = {"removed": F.lit(True)}
    predicates |= {f"{name}_lost": cond for name, cond in (classes or {}).items()}
    is_removed = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    return (
        docs.groupBy(part.alias("part"), fail_mask.alias("failed"))
        .agg(*(F.count_if(cond).alias(name) for name, cond in predicates.items()))
        .withColumn(
            "coalition", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(filters) - 1)))
        )
        .groupBy("part", "coalition")
        .agg(
            F.sum("removed").alias("documents"),
            *(
                F.sum(F.when(is_removed, F.col(name)).otherwise(0)).alias(name)
                for name in predicates
            ),
        )
    )


def shapley_values(worth: Sequence[int]) -> list[Fraction]:
    """Compute each player's Shapley value from the `worth` of every coalition.

    `worth` is indexed by coalition bitmask, and the empty coalition must be worth 0. With Z as the
    coalition membership matrix and W as the kernel weights, this solves

        | Z'WZ  1 | | values     |   | Z'W worth   |
        | 1'    0 | | multiplier | = | total worth |
    """
    n_players = len(worth).bit_length() - 1
    matrix = [
        [Fraction(0)] * n_players + [Fraction(1), Fraction(0)] for _ in range(n_players)
    ]
    for coalition in range(1, len(worth) - 1):
        members = [player for player in range(n_players) if coalition >> player & 1]
        size = len(members)
        weight = Fraction(
            n_players - 1, math.comb(n_players, size) * size * (n_players - size)
        )
        for member in members:
            matrix[member][-1] += weight * worth[coalition]
            for other in members:
                matrix[member][other] += weight
    matrix.append([Fraction(1)] * n_players + [Fraction(0), Fraction(worth[-1])])
    return _solve_linear_system(matrix)[:n_players]


def _solve_linear_system(matrix: list[list[Fraction]]) -> list[Fraction]:
    """Solve a linear system, given as an augmented matrix, by Gauss-Jordan elimination."""
    for column in range(len(matrix)):
        pivot_index = next(
            row for row in range(column, len(matrix)) if matrix[row][column]
        )
        pivot_row = [
            entry / matrix[pivot_index][column] for entry in matrix[pivot_index]
        ]
        matrix[pivot_index] = matrix[column]
        matrix = [
            [a - row[column] * b for a, b in zip(row, pivot_row)] for row in matrix
        ]
        matrix[column] = pivot_row
    return [row[-1] for row in matrix]


def _enumerate_filter_steps(filter_names: Sequence[str]) -> Column:
    """Build an array column with one struct for each step of each filter order.

    `number` is the index of the step's filter, and `earlier` is the bitmask of preceding filters.
    """
    steps = [
        {
            "filter_order": [filter_names[index] for index in order],
            "step": step + 1,
            "number": order[step],
            "earlier": sum(1 << index for index in order[:step]),
        }
        for order in permutations(range(len(filter_names)))
        for step in range(len(filter_names))
    ]
    return F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA)


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    classes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per `part`, `filter_order` and `step`, with the step's `filter` and counts.

    `filters` maps filter names to failure conditions, and `classes` defines the document classes
    whose removals are counted separately. These counts are reported, even when zero:

        kept          documents remaining after the step
        removed       documents removed by the step; `<class>_lost` counts those in each class
        redundant     documents that fail this filter but were removed by an earlier step
        unique_fails  documents that fail only this filter
        shapley       the filter's Shapley value times the number of orders (always an integer)

    Null conditions are treated as false, and a null `part` forms its own group. Duplicate rows are
    each counted, and empty input returns no rows. `docs` is read only through the given
    expressions, so its column names cannot collide with internal ones.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters")
    n_orders = math.factorial(len(filters))
    full_mask = F.lit(2 ** len(filters) - 1)
    lost_cols = [f"{name}_lost" for name in classes or {}]

    @F.arrow_udf("array<long>")
    def shapley_udf(worth_tables: pa.Array) -> pa.Array:
        values = map(shapley_values, worth_tables.to_pylist())
        return pa.array(
            [[int(v * n_orders) for v in row] for row in values], pa.list_(pa.int64())
        )

    def get_count(coalition: Column, field: str = "removed") -> Column:
        return F.col("table")[coalition][field]

    filter_mask = F.call_function("shiftleft", F.lit(1), F.col("number"))
    before = F.col("earlier")
    after = F.col("earlier") + filter_mask
    removed = get_count(after) - get_count(before)
    return (
        count_coalition_removals(docs, filters, part, classes)
        .groupBy("part", "documents")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("coalition", "removed", *lost_cols))
            ).alias("table")
        )
        .withColumn("credits", shapley_udf("table.removed"))
        .select("*", F.inline(_enumerate_filter_steps(list(filters))))
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("documents") - get_count(after)).alias("kept"),
            removed.alias("removed"),
            (get_count(filter_mask) - removed).alias("redundant"),
            (get_count(full_mask) - get_count(full_mask - filter_mask)).alias(
                "unique_fails"
            ),
            *(
                (get_count(after, name) - get_count(before, name)).alias(name)
                for name in lost_cols
            ),
            F.get("credits", "number").alias("shapley"),
            F.element_at("filter_order", F.col("step")).alias("filter"),
        )
    )


def evaluate_standard_filters(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang` and failure flags for five common filters on its full text.

        A  Fewer than 100 words, split on ASCII whitespace.
        B  Fewer than 80% of the words are distinct.
        C  More than 10% of the characters are uppercase A-Z.
        D  Contains any of the symbols `#$%&*|`.
        E  Exact duplicate of the text of a row with a smaller `doc_id`.

    Null `text` is treated as empty. Identical rows get the same flags, rows with a null `doc_id`
    are excluded from duplicate detection, and other columns are ignored. Texts are compared by
    SHA-256 digest, and the key is salted to avoid skew from heavily duplicated texts.
    """
    text, words = F.col("text"), F.col("words")
    n_uppercase = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    flagged_docs = materialize(
        docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0))
        .select(
            "doc_id",
            "lang",
            (F.size(words) < 100).alias("A"),
            (F.size(F.array_distinct(words)) * 100.0 < F.size(words) * 80.0).alias("B"),
            (n_uppercase * 100.0 > F.length(text) * 10.0).alias("C"),
            text.rlike(r"[#$%&*|]").alias("D"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.pmod(F.hash("doc_id"), F.lit(_NUM_COPY_SALTS)).alias("salt"),
        ),
        "filter-failures",
    )
    digest_window = Window.partitionBy("digest")
    canonical_ids = materialize(
        flagged_docs.groupBy("digest", "salt")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
        .withColumn("original", F.min("original").over(digest_window))
        .withColumn("n", F.sum("n").over(digest_window))
        .where(F.col("n") > 1),
        "originals",
    )
    is_duplicate = F.coalesce(F.col("original") < F.col("doc_id"), F.lit(False))
    return flagged_docs.join(canonical_ids, ["digest", "salt"], "left").select(
        "doc_id", "lang", "A", "B", "C", "D", is_duplicate.alias("E")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit `evaluate_standard_filters` per language, counting good and toxic documents removed.

    A document is good or toxic if any of its rows in `labels` marks it as such. A null language is
    reported as an empty string, and each filter order as its concatenated filter letters.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .groupBy("doc_id")
        .agg(
            *(F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
        )
    )
    return audit_filters(
        evaluate_standard_filters(docs).join(labels, "doc_id", "left"),
        filters={name: F.col(name) for name in "ABCDE"},
        part=F.coalesce("lang", F.lit("")),
        classes={"good": F.col("quality"), "toxic": F.col("toxic")},
    ).withColumn("filter_order", F.array_join("filter_order", ""))


# DuckDB reference implementation for the tests. It evaluates every filter order by brute force.
FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS own
    FROM orders, range(1, 6) AS numbers (step)
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            if(len(words) < 100, 'A', ''),
            if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), applied AS (
    SELECT *, list_position([contains(failed, filter_order[n]) FOR n IN range(1, 6)], true) AS stop
    FROM (SELECT *, count(*) AS n_docs FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, filter_order, step,
        sum(if(stop <= step, 0, n_docs))::BIGINT AS kept,
        sum(if(stop = step, n_docs, 0))::BIGINT AS removed,
        sum(if(stop < step AND contains(failed, own), n_docs, 0))::BIGINT AS redundant,
        sum(if(failed = own, n_docs, 0))::BIGINT AS unique_fails,
        sum(if(stop = step AND good, n_docs, 0))::BIGINT AS good_lost,
        sum(if(stop = step AND toxic, n_docs, 0))::BIGINT AS toxic_lost,
        own
    FROM applied
    GROUP BY part, filter_order, step, own
)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley,
    own AS "filter"
FROM counted
"""
