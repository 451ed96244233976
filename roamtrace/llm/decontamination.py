"""Benchmark decontamination: detect benchmark items that have leaked into training documents.

An item is *contained* in a document if most of its word shingles occur there. MinHash estimates
Jaccard similarity rather than containment, and a short item has low similarity to a long document.
Following LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), items are therefore partitioned by
size, and documents are split into windows sized for each partition. The containment threshold then
gives a lower bound on the MinHash collision probability, which determines the signature length.

An item shorter than the shingle width is treated as a single shingle of its own length, with one
partition per length. In scripts without spaces, each character counts as a word.

Documents are never shuffled. The benchmark is sent to the executors in size-bounded blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace.llm.words import (
    UNSPACED_SCRIPT_PATTERN,
    PostingsIndex,
    WordBatch,
    slice_by_byte_size,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    segment_unspaced_scripts,
)
from roamtrace.storage.scratch import materialize

_MAX_WINDOW = 256
_MATCH_COLUMNS = ["doc_id", "item_id", "n_shared", "n_shingles"]
_MATCH_SCHEMA = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)


@dataclass(frozen=True)
class ContainmentRules:
    """Matching thresholds and sizing parameters for the containment search.

    Attributes:
        shingle_words: Number of words per shingle. Case, punctuation and spacing are ignored.
        containment: Minimum fraction of an item's distinct shingles that a document must contain.
        miss_rate: Maximum probability that candidate generation misses a contained item.
        block_bytes: Target size of a benchmark block in bytes, exceeded by at most one item.
            The documents are scanned once per block.
    """

    shingle_words: int = 5
    containment: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 16 * 2**20


class _SizePartition:
    """MinHash index of the items whose shingle count is in `[min_size, 2 * min_size)`."""

    def __init__(
        self,
        min_size: int,
        items: np.ndarray,
        shingle_sets: list,
        rules: ContainmentRules,
    ):
        self.items = items
        self.window = min(2 * min_size, _MAX_WINDOW)

        # MinHash values collide when a shared shingle is the minimum of both the item and its window.
        # This bound holds regardless of how the shared shingles are distributed in the document.
        collision_prob = rules.containment * min_size / (min_size + self.window)
        num_hashes = math.ceil(math.log(rules.miss_rate) / math.log1p(-collision_prob))
        self.multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        self.labels = np.arange(num_hashes, dtype=np.int64)[:, None] << 32

        shingles = np.concatenate([shingle_sets[item] for item in items]).astype(
            np.uint32
        )
        starts = lengths_to_offsets([len(shingle_sets[item]) for item in items])[:-1]
        minhashes = [
            np.minimum.reduceat(shingles * factor, starts)
            for factor in self.multipliers
        ]
        self.postings = PostingsIndex((self.labels | np.array(minhashes)).ravel())

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) for documents with a MinHash match in any window."""
        counts = -(-np.diff(offsets) // self.window)
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        starts = offsets[doc_indices] + self.window * expand_ranges(
            np.zeros_like(counts), counts
        )

        # One window per column. Pad each document's last window with its last shingle.
        positions = np.minimum(
            starts + np.arange(self.window)[:, None], offsets[doc_indices + 1] - 1
        )
        windows = shingles.astype(np.uint32)[positions]
        minhashes = [(windows * factor).min(axis=0) for factor in self.multipliers]

        hits, slots = self.postings.find((self.labels | np.array(minhashes)).T.ravel())
        hit_docs, hit_starts = np.unique(
            doc_indices[hits // len(self.multipliers)], return_index=True
        )
        for doc_index, doc_slots in zip(hit_docs, np.split(slots, hit_starts[1:])):
            entries, _ = self.postings.entries(np.unique(doc_slots))
            yield doc_index, self.items[np.unique(entries % len(self.items))]


class _ItemIndex:
    """Index of one benchmark block, with size partitions for lookup and shingles for verification."""

    def __init__(
        self, item_ids: list[int | None], texts: list[str], rules: ContainmentRules
    ):
        self.rules = rules
        self.item_ids = pa.array(item_ids, pa.int64())
        words = WordBatch.folded(segment_unspaced_scripts(pa.array(texts, pa.string())))
        widths = np.minimum(words.counts, rules.shingle_words)
        shingle_sets = [np.empty(0, np.uint64)] * len(texts)
        self.partitions: dict[int, list[_SizePartition]] = {}
        for width in np.unique(widths[widths > 0]).tolist():
            items, (shingles, offsets) = np.flatnonzero(
                widths == width
            ), words.shingles(width)
            for item in items:
                shingle_sets[item] = np.unique(
                    shingles[offsets[item] : offsets[item + 1]]
                )
            size_classes = np.frexp([len(shingle_sets[item]) for item in items])[1]
            self.partitions[width] = [
                _SizePartition(
                    2 ** (bits - 1), items[size_classes == bits], shingle_sets, rules
                )
                for bits in np.unique(size_classes).tolist()
            ]
        self.sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        self.shingles, self.offsets = np.concatenate(shingle_sets), lengths_to_offsets(
            self.sizes
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_byte_size(batch["text"]):
                doc_indices, items, n_shared = self._contained(batch["text"][rows])
                columns = [
                    batch["doc_id"][rows].take(doc_indices),
                    self.item_ids.take(items),
                    n_shared,
                ]
                yield pa.record_batch([*columns, self.sizes[items]], _MATCH_COLUMNS)

    def _contained(self, texts: pa.Array) -> np.ndarray:
        """Return verified matches as three rows: document index, item index, shared shingle count."""
        words = WordBatch.folded(segment_unspaced_scripts(texts))
        matches = [np.empty((3, 0), np.int64)]
        for width, partitions in self.partitions.items():
            shingles, offsets = words.shingles(width)
            for doc_index, items in chain(
                *(part.candidates(shingles, offsets) for part in partitions)
            ):
                sizes = self.sizes[items]
                item_shingles = self.shingles[expand_ranges(self.offsets[items], sizes)]
                is_shared = np.isin(
                    item_shingles, shingles[offsets[doc_index] : offsets[doc_index + 1]]
                )
                n_shared = np.diff(
                    lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
                )
                is_match = n_shared / sizes >= self.rules.containment
                matches.append(
                    np.array([np.full(len(items), doc_index), items, n_shared])[
                        :, is_match
                    ]
                )
        return np.hstack(matches)


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[list, list]]:
    """Stream distinct benchmark items to the driver as size-bounded blocks of IDs and texts."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    item_ids, texts, size_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        item_ids.append(item_id)
        texts.append(text)
        size_bytes += len(text.encode()) + 8
        if size_bytes >= block_bytes:
            yield item_ids, texts
            item_ids, texts, size_bytes = [], [], 0
    if texts:
        yield item_ids, texts


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, rules: ContainmentRules = ContainmentRules()
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it contains.

    The output columns are `doc_id`, `item_id`, `n_shared`, `n_shingles` and `containment`, the
    exact fraction of the item's distinct shingles that occur anywhere in the document.

    Null texts and texts with no words never match. All other items are searched for, including
    single-word items. Duplicate rows in either input count once, null IDs are preserved, and other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    matches = docs.sparkSession.range(0).select(
        *(F.col("id").alias(c) for c in _MATCH_COLUMNS)
    )
    for item_ids, item_texts in _iter_item_blocks(benchmark, rules.block_bytes):
        index = _ItemIndex(item_ids, item_texts, rules)
        block_matches = texts.mapInArrow(index.search, _MATCH_SCHEMA)
        matches = matches.unionByName(materialize(block_matches, "contained"))
    return matches.distinct().withColumn(
        "containment", F.col("n_shared") / F.col("n_shingles")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: ContainmentRules = ContainmentRules()
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark item, preserving all columns.

    Each row is checked independently, even if its `doc_id` is null or shared with another text.
    The join key is a hash of `doc_id` and `text` to avoid skew from duplicate texts or null IDs.
    """
    keyed_docs = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    contaminated_keys = (
        find_contained_items(keyed_docs, benchmark, rules).select("doc_id").distinct()
    )
    join_condition = F.xxhash64("doc.doc_id", "doc.text") == F.col("found.doc_id")
    return docs.alias("doc").join(
        materialize(contaminated_keys, "contaminated").alias("found"),
        join_condition,
        "left_anti",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contained_items(docs, benchmark)


# DuckDB reference query for the tests. It computes the same result by joining on all shingles.
CONTAINED_ITEMS_SQL = rf"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        lower(regexp_replace(text, '{UNSPACED_SCRIPT_PATTERN}', ' \0 ', 'g')), '[\pL\pM\pN]+'
    ) AS words
    FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(
        [array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words) - width + 1)]
    ) AS shingle
    FROM split, (SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item)
    WHERE width > 0 AND (NOT is_item OR width = least(len(words), 5))
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) AS n_shared, n_shingles, n_shared / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, n_shingles
HAVING containment >= 0.8
"""
