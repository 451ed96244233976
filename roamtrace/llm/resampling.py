"""Select documents that resemble a target corpus using importance resampling (DSIR).

Implements Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance
Resampling" (2023). The source and target corpora are each modeled as a bag of hashed word n-grams.
A document's weight is its target-to-source log-likelihood ratio. Adding Gumbel noise and taking the
top k samples without replacement in proportion to the likelihood ratios.

Weights and noise are fixed-point integers in thousandths. This makes sums order-independent and
allows ranking by radix sort, which needs no sampled range bounds and is not skewed by tied scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.llm.words import (
    ALPHANUMERIC_TABLE,
    WordBatch,
    slice_by_byte_size,
    expand_ranges,
    lengths_to_offsets,
)
from roamtrace.operators.timeline import get_shuffle_partitions
from roamtrace.storage.scratch import materialize

_UNITS_PER_NAT = 1000
_BATCH_BYTES = 4 * 2**20
_WEIGHT_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class ResamplingRules:
    """Parameters for feature extraction and sampling.

    Attributes:
        longest_gram: Maximum n-gram length. All word n-grams up to this length are features.
        buckets: Number of feature hash buckets, which bounds the model size.
        min_words: Minimum word count. Shorter documents are weighted but never sampled.
        percent: Percentage of eligible documents to sample. The sample size is rounded down.
        seed: Random seed. The noise depends only on the seed and the `doc_id`.
    """

    longest_gram: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024


def _hash_features(
    words: WordBatch, rules: ResamplingRules
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the feature bucket indices and per-text feature counts for each n-gram length."""
    tokens = words.strings().cast(pa.binary())
    for length in range(1, rules.longest_gram + 1):
        counts = np.maximum(words.counts - length + 1, 0)
        ngrams = tokens
        if length > 1:
            starts = expand_ranges(words.offsets[:-1], counts)
            parts = (tokens.take(starts + offset) for offset in range(length))
            ngrams = pc.binary_join_element_wise(*parts, b" ")
        encoded = ngrams.dictionary_encode()
        hashes = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(False)), np.int64
        )
        yield (hashes % rules.buckets)[encoded.indices.to_numpy()], counts


def _iter_word_batches(texts: pa.Array) -> Iterator[WordBatch]:
    """Tokenize texts in batches into runs of alphanumeric or non-ASCII bytes, lowercasing A-Z."""
    for row_slice in slice_by_byte_size(texts, _BATCH_BYTES):
        yield WordBatch.split(texts[row_slice], ALPHANUMERIC_TABLE.lower())


def count_buckets(
    texts: DataFrame, rules: ResamplingRules = ResamplingRules()
) -> np.ndarray:
    """Count the features in `text` per hash bucket. Each task emits one partial count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(rules.buckets, np.int64)
        for batch in batches:
            for words in _iter_word_batches(batch["text"]):
                for buckets, _ in _hash_features(words, rules):
                    counts += np.bincount(buckets, minlength=rules.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(rules.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's Laplace-smoothed target/source log ratio, floored to thousandths."""
    numerator = (target_counts + 1.0) * float(source_counts.sum() + len(source_counts))
    denominator = (source_counts + 1.0) * float(
        target_counts.sum() + len(target_counts)
    )
    return np.floor(_UNITS_PER_NAT * np.log(numerator / denominator)).astype(np.int64)


def add_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, rules: ResamplingRules = ResamplingRules()
) -> DataFrame:
    """Add `n_words`, `n_features`, `weight` (summed log ratios) and `score` (weight plus noise).

    Null or empty texts have no features and a weight of 0. A null `doc_id` gives a null score. All
    rows and other columns are preserved; existing columns with these names are overwritten.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in _WEIGHT_COLUMNS))
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for words in _iter_word_batches(texts):
                n_features = weight = np.zeros(len(words.counts), np.int64)
                for buckets, counts in _hash_features(words, rules):
                    n_features = n_features + counts
                    weight = weight + np.diff(
                        lengths_to_offsets(log_ratios[buckets])[
                            lengths_to_offsets(counts)
                        ]
                    )
                yield pa.StructArray.from_arrays(
                    [words.counts, n_features, weight], _WEIGHT_COLUMNS
                )

    digest = F.sha2(
        F.concat(F.lit(f"{rules.seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    gumbel_noise = F.floor(-_UNITS_PER_NAT * F.log(-F.log(uniform)))
    return (
        docs.withColumn("score", compute_weights("text"))
        .withColumns({name: F.col("score")[name] for name in _WEIGHT_COLUMNS})
        .withColumn("score", F.col("weight") + gumbel_noise)
    )


def _extract_radix_digits(
    bounds: Sequence[tuple[int, int]], bits_per_digit: int
) -> list[Column]:
    """Return the radix digits of the `key` array column, least significant first.

    Each element is offset by its minimum and uses only the bits its range requires. The elements
    are bit-packed, so one digit may span several elements.
    """
    digit_parts: dict[int, list[Column]] = {}
    packed_bits = 0
    for index, (low, high) in reversed(list(enumerate(bounds))):
        element = F.col("key")[index]
        bit_width = (high - low).bit_length()
        unsigned = (
            element - low if bit_width < 64 else element.bitwiseXOR(F.lit(-(2**63)))
        )
        bit_offset = 0
        while bit_offset < bit_width:
            digit_index, shift = divmod(packed_bits + bit_offset, bits_per_digit)
            n_bits = min(bits_per_digit - shift, bit_width - bit_offset)
            part = F.shiftrightunsigned(unsigned, bit_offset).bitwiseAND(2**n_bits - 1)
            digit_parts.setdefault(digit_index, []).append(F.shiftleft(part, shift))
            bit_offset += n_bits
        packed_bits += bit_width
    return [sum(parts) for parts in digit_parts.values()] or [F.lit(0)]


def radix_rank(
    df: DataFrame,
    keys: Sequence[Column],
    digit_bits: int = 12,
    block_rows: int = 500_000,
) -> DataFrame:
    """Add a 1-based `rank` column, ordered by the integer `keys` ascending.

    Uses a least-significant-digit (LSD) radix sort. Each pass is a stable counting sort that
    reassigns row positions and is materialized, so losing an executor recomputes only part of one
    pass. To avoid skew from duplicate keys, rows are grouped into blocks of at most `block_rows` or
    a quarter of the average shuffle partition, whichever is smaller.

    Ties keep their input order. Rows with a null key get a null rank. All rows and other columns
    are preserved, and an existing `rank` column is overwritten.
    """
    keyed_df = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.array(*keys).cast("array<long>").alias("key"),
            F.monotonically_increasing_id().alias("position"),
        ),
        "radix-input",
    )
    has_null_key = F.exists("key", F.isnull)
    valid_df = keyed_df.where(~has_null_key)
    key_columns = [F.col("key")[index] for index in range(len(keys))]
    key_ranges = (F.array(F.min(key), F.max(key)) for key in key_columns)
    n_rows, *bounds = valid_df.agg(F.count("*"), *key_ranges).first()
    block_rows = min(
        block_rows, n_rows // (4 * get_shuffle_partitions(df.sparkSession)) + 1
    )
    digits = _extract_radix_digits(
        [(low or 0, high or 0) for low, high in bounds], digit_bits
    )

    # Digit start offsets do not depend on row order, so compute them for all passes in one scan.
    digit_window = Window.partitionBy("pass_no").orderBy("digit")
    digit_offsets = materialize(
        valid_df.select(F.posexplode(F.array(*digits)).alias("pass_no", "digit"))
        .groupBy("pass_no", "digit")
        .count()
        .withColumn("start", F.sum("count").over(digit_window) - F.col("count")),
        "radix-starts",
    )
    for pass_no, digit in enumerate(digits):
        pass_offsets = digit_offsets.where(F.col("pass_no") == pass_no).select(
            "digit", "start"
        )
        valid_df = materialize(
            _counting_sort_pass(valid_df, digit, pass_offsets, block_rows), "radix-pass"
        )

    ranked_df = valid_df.select("row", (F.col("position") + 1).alias("rank"))
    unranked_df = keyed_df.where(has_null_key).select("row", F.lit(None))
    row_with_rank = F.col("row").withField("rank", F.col("rank"))
    return (
        ranked_df.union(unranked_df).select(row_with_rank.alias("row")).select("row.*")
    )


def _counting_sort_pass(
    df: DataFrame, digit: Column, digit_offsets: DataFrame, block_rows: int
) -> DataFrame:
    """Recompute each row's `position` with a stable counting sort on `digit`.

    The new position is the number of rows with a smaller digit, plus the rows with the same digit
    in earlier blocks or earlier in the same block. `digit_offsets` has one row per digit.
    """
    block = F.call_function("div", F.col("position"), F.lit(block_rows))
    df = df.withColumns({"digit": digit, "block": block})
    cumulative_count = F.sum("count").over(Window.partitionBy("digit").orderBy("block"))
    block_offsets = (
        df.groupBy("digit", "block")
        .count()
        .join(F.broadcast(digit_offsets), "digit")
        .withColumn("offset", F.col("start") + cumulative_count - F.col("count"))
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy("digit", "block").orderBy("position"))
        - 1
    )
    return df.join(block_offsets, ["digit", "block"]).select(
        "row", "key", (F.col("offset") + index_in_block).alias("position")
    )


def resample(
    docs: DataFrame, target: DataFrame, rules: ResamplingRules = ResamplingRules()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` if sampled.

    Feature counts use the full `text` of every row in both DataFrames. Rows are ranked by
    descending score, with ties broken by ascending `doc_id`. Null, empty or short texts and rows
    with a null `doc_id` are never sampled. Duplicate rows are counted separately and get
    consecutive ranks. An empty target is treated as a uniform distribution, empty `docs` gives an
    empty result, and other columns are ignored.
    """
    log_ratios = compute_bucket_log_ratios(
        count_buckets(docs, rules), count_buckets(target, rules)
    )
    scored_df = materialize(
        add_importance_weights(docs, log_ratios, rules).select(
            "doc_id", *_WEIGHT_COLUMNS, "score"
        ),
        "scored",
    )
    is_eligible = (F.col("n_words") >= rules.min_words) & F.col("score").isNotNull()
    sample_size = rules.percent * scored_df.where(is_eligible).count() // 100
    ranked_df = radix_rank(
        scored_df.where(is_eligible), [-F.col("score"), F.col("doc_id")]
    )
    return ranked_df.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    ).unionByName(scored_df.where(~is_eligible), allowMissingColumns=True)


def resampling_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weight against the benchmark, and its rank if in the 10% sample."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resample(docs, benchmark).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled documents with all their columns."""
    sampled_ids = (
        resampling_ranks(spark, data_dir)
        .where(F.col("rank").isNotNull())
        .select("doc_id")
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.join(materialize(sampled_ids, "drawn"), "doc_id", "left_semi")


# DuckDB reference query for the tests. It produces the same result with a regular sort.
RESAMPLING_RANKS_SQL = r"""
WITH RECURSIVE features AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (
        SELECT doc_id, false AS is_target, text FROM documents
        UNION ALL SELECT NULL, true, text FROM benchmark
    )
), shifted AS (
    SELECT byte, byte AS entry, 0 AS shifts FROM range(256) AS bytes (byte)
    UNION ALL
    SELECT byte, xor(entry >> 1, (entry & 1) * 3988292384), shifts + 1 FROM shifted WHERE shifts < 8
), hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(word), '..')],
        lambda crc, byte: xor(crc >> 8, entries[xor(crc & 255, byte) + 1])
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM features),
        (SELECT list(entry ORDER BY byte) AS entries FROM shifted WHERE shifts = 8)
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM features JOIN hashed USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM counts
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296
        )))::BIGINT AS score
    FROM documents
    LEFT JOIN (FROM features JOIN hashed USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place FROM scored
)
SELECT * EXCLUDE (place),
    CASE WHEN place <= 10 * count_if(n_features >= 20) OVER () // 100 THEN place END AS rank
FROM placed
"""
