"""Near-duplicate document clustering with SimHash (Charikar, 2002).

Pairs of exact duplicates are never enumerated, so the job scales even if one text dominates the
corpus. Intermediate tables are written to the shared checkpoint directory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roamtrace.llm.words import (
    WHITESPACE_TABLE,
    SPACE,
    WordBatch,
    slice_by_byte_size,
    expand_ranges,
    lengths_to_offsets,
)
from roamtrace.operators.graphs import connected_components
from roamtrace.storage.scratch import materialize

_SHINGLE_SEED = 42
_TILES_PER_CELL = 4


def add_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add `fingerprint`, the 64-bit SimHash of `text`, as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of `shingle_words` words
    (or the whole text, if shorter) is joined with spaces and hashed with XXH64. A bit is set if it
    is set in more than half of the hashes. Null texts and texts with no words get fingerprint zero.
    """
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)

    @F.arrow_udf("long")
    def compute_simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_byte_size(texts):
                words = WordBatch.split(texts[rows], WHITESPACE_TABLE.lower())
                keep_mask = words.data != SPACE
                keep_mask[words.ends] = True
                normalized = words.data[keep_mask].tobytes()
                word_starts = lengths_to_offsets(words.ends - words.starts + 1)

                counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
                starts = expand_ranges(words.offsets[:-1], counts)
                stops = np.minimum(
                    starts + shingle_words, np.repeat(words.offsets[1:], counts)
                )
                spans = zip(
                    word_starts[starts].tolist(), (word_starts[stops] - 1).tolist()
                )
                hashes = np.array(
                    [
                        xxh64_intdigest(normalized[start:end], _SHINGLE_SEED)
                        for start, end in spans
                    ],
                    "<u8",
                )

                # Build a per-document histogram of each hash byte, then convert it to bit counts.
                bins = 256 * np.repeat(np.arange(len(counts)), counts)
                bit_counts = np.hstack(
                    [
                        np.bincount(bins + byte, minlength=256 * len(counts)).reshape(
                            -1, 256
                        )
                        @ byte_to_bits
                        for byte in hashes.view(np.uint8).reshape(-1, 8).T
                    ]
                )
                majority = np.packbits(
                    2 * bit_counts > counts[:, None], axis=1, bitorder="little"
                )
                yield pa.array(majority.view("<i8").ravel())

    return docs.withColumn("fingerprint", compute_simhash("text"))


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_rows: int = 1024
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    Two documents share an edge if the Hamming distance between their fingerprints is at most
    `radius`. The search is exact. Each connected component is identified by its smallest `doc_id`.

    Null and empty texts have fingerprint zero, which is matched like any other. Duplicate rows are
    preserved. Rows with a null `doc_id` are excluded from the graph and get a null `component_id`.
    Other columns are ignored.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must be from 0 to 31 bits")
    fingerprints = materialize(
        add_fingerprints(docs, shingle_words).select("doc_id", "fingerprint"),
        "fingerprints",
    )
    nodes = materialize(
        fingerprints.where(F.col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node")),
        "distinct-fingerprints",
    )
    edges = _build_candidate_tile_pairs(nodes, radius, tile_rows).mapInArrow(
        lambda batches: _compare_tiles(batches, radius), "a long, b long"
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "node"))
    return (
        fingerprints.join(
            nodes.join(connected_components(edges), "node", "left"),
            "fingerprint",
            "left",
        )
    ).select("doc_id", "fingerprint", component_id.alias("component_id"))


def _build_blocking_masks(num_cells: int, radius: int) -> list[int]:
    """Build bit masks such that fingerprints within `radius` bits match under at least one mask.

    Bits are assigned round-robin to `radius + blocks_per_mask` blocks, so at least `blocks_per_mask`
    blocks must match exactly. Masks use the fewest blocks needed to distinguish `num_cells` cells.
    """
    blocks_per_mask = next(
        n for n in range(1, 65 - radius) if 2 ** (64 * n // (radius + n)) >= num_cells
    )
    num_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_candidate_tile_pairs(
    nodes: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return the (`left`, `right`) tile pairs that may contain near-duplicate fingerprints.

    To avoid a quadratic all-pairs comparison, fingerprints are first hashed into buckets (cells) so
    that any two within `radius` share a cell. Each cell is split into tiles of about `tile_rows`
    rows, ordered by popcount. Fingerprints whose popcounts differ by more than `radius` cannot
    match, so a tile is paired only with tiles up to index `reach`. A skewed cell produces more
    tiles, whose pairs are distributed across tasks.
    """
    num_cells = math.ceil(max(nodes.count(), 1) / (_TILES_PER_CELL * tile_rows))
    cell_ids = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(num_cells))
        + i * num_cells
        for i, mask in enumerate(_build_blocking_masks(num_cells, radius))
    ]
    bucketed = nodes.select(
        "fingerprint",
        "node",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*cell_ids)).alias("cell"),
    )

    # Derive ranks from a 65-bin popcount histogram to avoid sorting a whole cell in one task.
    popcount_window = Window.partitionBy("cell").orderBy("ones")
    radius_window = popcount_window.rangeBetween(Window.unboundedPreceding, radius)
    popcount_histogram = materialize(
        bucketed.groupBy("cell", "ones")
        .agg(F.count("*").alias("n"))
        .withColumn("lower", F.sum("n").over(popcount_window) - F.col("n"))
        .withColumn("reach", F.floor((F.sum("n").over(radius_window) - 1) / tile_rows)),
        "populations",
    )
    rank = F.col("lower") + F.pmod(F.xxhash64("fingerprint"), F.col("n"))
    tiles = materialize(
        bucketed.join(popcount_histogram, ["cell", "ones"])
        .groupBy("cell", F.floor(rank / tile_rows).alias("tile"))
        .agg(
            F.collect_list(F.struct("ones", "fingerprint", "node")).alias("members"),
            F.max("reach").alias("reach"),
        ),
        "tiles",
    )
    left_tiles = tiles.select(
        "cell",
        F.col("tile").alias("left_tile"),
        F.col("members").alias("left"),
        F.explode(F.sequence("tile", "reach")).alias("tile"),
    )
    right_tiles = tiles.select("cell", "tile", F.sort_array("members").alias("right"))
    return (
        left_tiles.join(right_tiles, ["cell", "tile"])
        .repartition("cell", "left_tile", "tile")
        .select("left", "right")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs by exact Hamming distance and yield a spanning forest for each batch."""
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for left, right in zip(batch["left"], batch["right"]):
            left_popcounts, left_bits, left_nodes = map(
                np.asarray, left.values.flatten()
            )
            right_popcounts, right_bits, right_nodes = map(
                np.asarray, right.values.flatten()
            )
            edges = []
            for popcount in np.unique(left_popcounts):
                rows = np.flatnonzero(left_popcounts == popcount)
                start, stop = np.searchsorted(
                    right_popcounts, [popcount - radius, popcount + radius + 1]
                )
                diff_bits = (left_bits[rows, None] ^ right_bits[start:stop]).view(
                    np.uint64
                )
                i, j = np.nonzero(np.bitwise_count(diff_bits) <= radius)
                edges.append([left_nodes[rows[i]], right_nodes[start + j]])
            forests.append(_reduce_to_star_edges(np.hstack(edges)))
        yield pa.record_batch(
            list(_reduce_to_star_edges(np.hstack(forests))), ["a", "b"]
        )


def _reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges from each non-root node to its component's minimum."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        a, b = roots[a], roots[b]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each near-duplicate cluster.

    All columns are preserved. If the retained row has exact duplicates, one copy is kept. Rows with
    a null `doc_id` belong to no cluster and are always kept. Null texts, empty texts and texts with
    no words share a fingerprint, so only one of them is kept.
    """
    components = simhash_components(docs, shingle_words, radius)
    duplicate_ids = materialize(
        components.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads"),
            F.count("*").alias("n"),
        )
        .where(~F.col("leads") | (F.col("n") > 1)),
        "surplus",
    )
    deduplicated = docs.join(duplicate_ids.select("doc_id"), "doc_id", "left_anti")
    repeated_root_ids = duplicate_ids.where(F.col("leads")).select("doc_id")
    if not repeated_root_ids.isEmpty():
        root_docs = docs.join(repeated_root_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
        deduplicated = deduplicated.unionByName(root_docs)
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster ID."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash_components(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
