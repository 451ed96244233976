"""Detect exact and near-duplicate passages across and within documents.

This uses the compact windows of Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for
Large Language Model Memorization Evaluation" (2023).

1. A Cartesian tree over a text's token hashes groups its subsequences by their min-hash.
2. Intersecting the intervals of several trees gives windows with a *compound signature*: passages
   starting in a window share all those min-hashes. Windows with the same signature are paired.
3. Paired windows are merged into candidates, and only then are their texts fetched and compared.

Many distinct windows with the same signature form a *collision group*, where pairing them all
would be quadratic. Identical windows are deduplicated and the rest are compared with the earliest.
Passages that remain unmatched, although nearly all their tokens occurred before, are looked up by
more selective keys until a source is found or the candidates are exhausted.

Intermediate tables are written to the shared checkpoint directory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.llm.words import (
    WordBatch,
    slice_by_byte_size,
    expand_ranges,
    mix64,
    replace_spans,
    hash_token_ranges,
    lengths_to_offsets,
)
from roamtrace.operators.timeline import get_shuffle_partitions
from roamtrace.session import (
    SHUFFLE_SETTINGS,
    rebind_to_session,
    create_isolated_session,
)
from roamtrace.storage.scratch import materialize, create_scratch_dir, scratch_scope


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds and MinHash LSH parameters for duplicate passage detection.

    Attributes:
        min_words: Minimum passage length in words.
        shingle_words: Number of words per shingle. Each shingle is one token.
        similarity: Minimum Jaccard similarity between two passages' tokens.
        hashes: Number of min-hashes per compound signature.
        bands: Number of independent signatures per passage. Two passages at the similarity
            threshold share one with probability `1 - (1 - similarity ** hashes) ** bands`, 95% by
            default. Recall is higher for longer or more similar passages, and 100% for exact ones.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 2
    bands: int = 3

    @property
    def width(self) -> int:
        """The number of tokens in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def core(self) -> int:
        """The number of tokens two minimum-length passages must share to be similar."""
        return math.ceil(2 * self.width * self.similarity / (1 + self.similarity))

    @property
    def unbroken(self) -> int:
        """The guaranteed run length of shared tokens, as an edit changes all tokens spanning it."""
        max_edits = (self.width - self.core) // max(self.shingle_words - 1, 1)
        return math.ceil(self.core / (max_edits + 1))


_WINDOW_COLUMNS = ("doc_id", "start", "end")
_SOURCE_COLUMNS = tuple(f"first_{name}" for name in _WINDOW_COLUMNS)

_PACKED_WINDOW_DTYPE = np.dtype(
    {
        "names": ["signature", "content", "doc_id", "in_many", "start", "end"],
        "formats": ["<i8", "<i8", "<i8", "?", "<i4", "<i4"],
    }
)
_SHARED_WINDOW_SCHEMA = (
    "doc_id long, start int, end int, source struct<doc_id: long, start: int, end: int>, "
    "signature long, content long"
)
_TOKEN_SCHEMA = "token long, doc_id long, place int, n long"
_ENTRY_SCHEMA = (
    "key long, doc_id long, place int, last_place int, start int, end int, content long"
)
_PASSAGE_SCHEMA = (
    "doc_id long, start int, end int, n_words int, "
    "first_doc_id long, first_start int, first_end int, similarity double"
)

# With at least this many distinct windows in a group, the earliest is not the only possible source.
_COLLISION_GROUP_THRESHOLD = 3
_LOOP_CHARS = 10_000

# Pad windows by this many tokens so that verification reaches a passage's true boundaries.
_MARGIN = 16

# The low bits of a signature store its band index.
_BAND_BITS = 5

# Limits for the first pass over a collision group: postings read per key, and top-ranked documents
# verified. Passages that remain unmatched are then checked against all postings.
_FIRST_HOLDERS, _FIRST_CHOICES = 32, 10

_POSTINGS_PER_TASK = 1_000
_CANDIDATES_PER_TASK = 1_000
_SLICE_BYTES = 2**21
_TEXT_BYTES_PER_BUCKET = 2**21

# Multiplying by this odd number permutes 32-bit positions, and its modular inverse restores them.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_INVERSE_PERMUTATION_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 2**32)


def find_duplicate_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Find exact or near duplicates of passages that come earlier by document ID and position.

    Returns one row per duplicate: `doc_id`, `start`, `end` and `n_words`; the earlier occurrence as
    `first_doc_id`, `first_start` and `first_end`; and their verified `similarity`. Offsets are
    zero-based, end-exclusive code points. Case, punctuation and whitespace are ignored. Unmatched
    words at either end lower the similarity but are not reported, so by default a row has at least
    45 words. A document's spans may overlap but are never nested. If several sources were verified
    for one span, the earliest is returned.

    Within a document, each minimum-length passage must start after its source ends, so periodic
    text keeps its beginning. Null, empty and short texts, and rows without a `doc_id`, produce no
    passages. Duplicate input rows count once, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    texts = rebind_to_session(create_isolated_session(spark, SHUFFLE_SETTINGS), texts)
    output_path = create_scratch_dir(spark, "repeats")
    with scratch_scope():
        pairs, collision_windows = _pair_windows(
            materialize(_find_shared_windows(texts, rules), "windows")
        )
        candidates = materialize(
            _merge_candidate_spans(pairs.repartition("doc_id")), "candidates"
        )
        passages = materialize(_verify_candidates(texts, candidates, rules), "passages")
        passages = _search_collision_groups(texts, collision_windows, passages, rules)
        max_prev_end = _max_preceding_end(
            ["doc_id"], F.desc("end"), *_SOURCE_COLUMNS, "similarity"
        )
        flagged = passages.withColumn("outermost", F.col("end") > max_prev_end)
        flagged.where("outermost").drop("outermost").write.parquet(
            output_path, mode="append"
        )
    return spark.read.schema(_PASSAGE_SCHEMA).parquet(output_path)


def _max_preceding_end(
    partition_cols: list[str], *tie_breakers: Column | str
) -> Column:
    """Return the maximum `end` of the partition's preceding rows by `start`, or -1 if none."""
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", *tie_breakers)
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.max("end").over(preceding_rows), F.lit(-1))


def _group_overlapping_spans(spans: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add `stretch`, a group ID shared by overlapping spans in a partition (gaps and islands)."""
    window_spec = Window.partitionBy(*partition_cols).orderBy("start")
    flagged = spans.withColumn(
        "stretch", F.col("start") > _max_preceding_end(partition_cols)
    )
    return flagged.withColumn("stretch", F.count_if("stretch").over(window_spec))


# Compact windows


@dataclass(frozen=True)
class _TokenBatch:
    """The tokens of a batch of excerpts.

    Attributes:
        values: The hash of each token.
        offsets: The index of each excerpt's first token, followed by the total token count.
        starts, ends: Each token's start and end offsets in its document, in code points.
    """

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, excerpts: pa.Array, excerpt_starts: np.ndarray, rules: PassageRules
    ) -> _TokenBatch:
        words = WordBatch.folded(excerpts)
        values, offsets = words.shingles(rules.shingle_words)
        first_words = expand_ranges(words.offsets[:-1], np.diff(offsets))
        base_offsets = np.repeat(excerpt_starts, np.diff(offsets))
        starts, ends = words.code_point_spans()
        spans = starts[first_words], ends[first_words + rules.shingle_words - 1]
        return cls(
            values,
            offsets,
            *((positions + base_offsets).astype(np.int32) for positions in spans),
        )

    def widened(
        self, starts: np.ndarray, stops: np.ndarray, padding: np.ndarray | int
    ) -> tuple:
        """Pad token ranges within excerpt bounds, and return starts, stops and excerpt indices."""
        excerpt_idx = np.searchsorted(self.offsets, starts, "right") - 1
        starts = np.maximum(starts - padding, self.offsets[excerpt_idx])
        return (
            starts,
            np.minimum(stops + padding, self.offsets[excerpt_idx + 1]),
            excerpt_idx,
        )

    def count_ahead(self, mask: np.ndarray, length: int) -> np.ndarray:
        """Sum `mask` over `length` tokens from each position; 0 if the excerpt ends sooner."""
        starts = expand_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
        )
        prefix_sums = lengths_to_offsets(mask)
        counts = np.zeros(len(mask), np.int64)
        counts[starts] = prefix_sums[starts + length] - prefix_sums[starts]
        return counts


def _find_cartesian_tree_nodes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the nodes of each text's Cartesian tree that span at least `width` tokens.

    A node is a compact window: its `pivot` has the smallest hash in `[left, stop)`, and so is the
    min-hash of every subsequence in that range that contains it. All trees in the batch are built
    together, level by level. Ties are broken by permuted position, which keeps the tree of a
    repetitive text shallow. Returns the text index, left, pivot and stop of each node.
    """
    counts = np.diff(offsets)
    positions = np.arange(len(hashes), dtype=np.uint32) - np.repeat(
        np.uint32(offsets[:-1]), counts
    )
    keys = np.append(hashes, np.uint64(0)).astype("<u8", copy=False)
    keys.view("<u4")[:-2:2] = positions * np.uint32(_PERMUTATION_MULTIPLIER)
    nodes = [np.empty((4, 0), np.int64)]
    text_idx = np.arange(len(counts))
    ranges = np.column_stack([offsets[:-1], offsets[1:]])
    while (wide_enough := ranges[:, 1] - ranges[:, 0] >= width).any():
        text_idx = text_idx[wide_enough]
        ranges = ranges[wide_enough]
        left, stop = ranges.T
        min_keys = np.minimum.reduceat(keys[: stop[-1] + 1], ranges.ravel())[::2]
        pivot = offsets[text_idx] + min_keys.astype(np.uint32) * np.uint32(
            _INVERSE_PERMUTATION_MULTIPLIER
        )
        nodes.append([text_idx, left, pivot, stop])
        text_idx = np.repeat(text_idx, 2)
        ranges = np.column_stack([left, pivot, pivot + 1, stop]).reshape(-1, 2)
    return tuple(np.hstack(nodes))


def _intersect_band_intervals(
    tokens: _TokenBatch, band: int, rules: PassageRules
) -> tuple[np.ndarray, ...]:
    """Intersect the compact windows of a band's hash functions.

    A longer passage is a chain of minimum-length ones, so a window is represented by the interval
    of their start positions. These intervals tile the text for each hash function, and so do their
    intersections. Returns each intersection's compound signature and first and last start position.
    """
    trees = []
    for hash_idx in range(band * rules.hashes, (band + 1) * rules.hashes):
        hashes = tokens.values * (mix64(np.uint64([hash_idx + 1])) | 1)
        _, left, pivot, stop = _find_cartesian_tree_nodes(
            hashes, tokens.offsets, rules.width
        )
        starts = np.sort(np.maximum(left, pivot - rules.width + 1))
        trees.append(
            (starts, np.minimum(pivot, stop - rules.width), hashes[np.sort(pivot)])
        )
    first, last = (np.sort(np.concatenate([tree[n] for tree in trees])) for n in (0, 1))
    first, last = (bounds[np.diff(bounds, prepend=-1) > 0] for bounds in (first, last))
    hash_sum = sum(
        min_hashes[np.searchsorted(starts, first, "right") - 1]
        for starts, _, min_hashes in trees
    )
    return (hash_sum << _BAND_BITS | band).view(np.int64), first, last


def _build_compound_windows(batch: pa.RecordBatch, rules: PassageRules) -> np.ndarray:
    """Build the windows for all bands, each with a `signature` and a span from `start` to `end`.

    Windows with identical tokens have the same `content` hash.
    """
    tokens = _TokenBatch.of(batch["text"], np.zeros(len(batch), int), rules)
    bands = (
        _intersect_band_intervals(tokens, band, rules) for band in range(rules.bands)
    )
    signatures, first, last = map(np.concatenate, zip(*bands))
    low, high, text_idx = tokens.widened(first, last + rules.width, _MARGIN)
    windows = np.zeros(len(signatures), _PACKED_WINDOW_DTYPE)
    windows["signature"], windows["doc_id"] = (
        signatures,
        batch["doc_id"].to_numpy()[text_idx],
    )
    windows["start"], windows["end"] = tokens.starts[low], tokens.ends[high - 1]
    windows["content"] = hash_token_ranges(tokens.values, first, last + rules.width)
    return windows


def _pack_windows_by_bucket(
    batches: Iterator[pa.RecordBatch], rules: PassageRules, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition windows by signature, and pack each bucket into one binary value.

    Windows beyond the first few of a signature are flagged `in_many`. They are already known to
    collide and need not be colocated, so they are salted across buckets to avoid skew.
    """
    for batch in batches:
        for rows in slice_by_byte_size(batch["text"], 8 * _SLICE_BYTES):
            slices = slice_by_byte_size(batch["text"][rows], _SLICE_BYTES)
            windows = np.concatenate(
                [_build_compound_windows(batch[rows][s], rules) for s in slices]
            )
            order = np.argsort(windows["signature"])
            sorted_signatures = windows["signature"][order]
            windows["in_many"][order[_COLLISION_GROUP_THRESHOLD:]] = (
                sorted_signatures[_COLLISION_GROUP_THRESHOLD:]
                == sorted_signatures[:-_COLLISION_GROUP_THRESHOLD]
            )
            salts = windows["in_many"] * (windows["doc_id"] + windows["start"])
            buckets = mix64((windows["signature"] + salts).view(np.uint64)) % n_buckets
            order = np.argsort(
                buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            bucket_ids, counts = np.unique(buckets.view(np.int64), return_counts=True)
            buffers = np.int32(
                lengths_to_offsets(counts) * windows.itemsize
            ), windows.take(order)
            packed = pa.Array.from_buffers(
                pa.binary(), len(bucket_ids), [None, *map(pa.py_buffer, buffers)]
            )
            yield pa.record_batch({"bucket": bucket_ids, "windows": packed})


def _find_bucket_collisions(bucket: pa.Table) -> pa.Table:
    """Return the windows that share their signature with another window.

    For a group of two, the later window is returned with the earlier as its source. For larger
    groups, all windows are returned with their `signature` and `content`.
    """
    windows = np.frombuffer(
        b"".join(bucket["windows"].to_pylist()), _PACKED_WINDOW_DTYPE
    )
    codes = pa.array(windows["signature"]).dictionary_encode().indices.to_numpy()
    group_sizes = np.bincount(codes)[codes]
    in_large_group = (group_sizes >= _COLLISION_GROUP_THRESHOLD) | windows["in_many"]
    large_group_windows, pairs = (
        windows[in_large_group],
        windows[(group_sizes == 2) & ~in_large_group],
    )
    pairs = pairs[
        np.lexsort([pairs[name] for name in (*_WINDOW_COLUMNS[::-1], "signature")])
    ]
    paired = {name: pairs[name][1::2] for name in _WINDOW_COLUMNS}
    paired["source"] = pa.StructArray.from_arrays(
        [pairs[name][::2] for name in _WINDOW_COLUMNS], _WINDOW_COLUMNS
    )
    unpaired = {
        name: large_group_windows[name]
        for name in (*_WINDOW_COLUMNS, "signature", "content")
    }
    return pa.concat_tables(
        map(pa.table, (paired, unpaired)), promote_options="default"
    )


def _find_shared_windows(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Find windows with a shared signature, dropping the rest before they become Spark rows."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = n_bytes // _TEXT_BYTES_PER_BUCKET + 1
    packed = texts.mapInArrow(
        lambda batches: _pack_windows_by_bucket(batches, rules, n_buckets),
        "bucket long, windows binary",
    )
    return packed.groupBy("bucket").applyInArrow(
        _find_bucket_collisions, _SHARED_WINDOW_SCHEMA
    )


def _pair_windows(shared_windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair each window with its most likely source, and also return those that may have others.

    A window is paired with an earlier exact duplicate if it has one, and otherwise with the
    earliest window of its signature. Outside a collision group that is the only option. Inside one
    it is a heuristic, so the pair sets only its own band's bit in `bands` and needs a second band
    to confirm it. All other pairs have every bit set.
    """
    window = F.struct(*_WINDOW_COLUMNS)
    unpaired = shared_windows.where(F.isnotnull("signature")).drop("source")
    variants = materialize(
        unpaired.groupBy("signature", "content").agg(F.min(window).alias("twin")),
        "variants",
    )

    # The variants in periodic text are close together, so they are verified as a single source.
    earliest = F.min("twin")
    max_end = F.max("twin.end")
    is_single_doc = F.max("twin.doc_id") == earliest["doc_id"]
    is_periodic = is_single_doc & (max_end - earliest["start"] < _LOOP_CHARS)
    groups = variants.groupBy("signature").agg(
        F.when(is_periodic, earliest.withField("end", max_end))
        .otherwise(earliest)
        .alias("earliest"),
        ((F.count("*") >= _COLLISION_GROUP_THRESHOLD) & ~is_periodic).alias("is_crowd"),
    )

    # An exact duplicate that overlaps the window does not count as its source.
    has_exact_source = (F.col("twin.doc_id") < F.col("doc_id")) | (
        F.col("twin.end") < F.col("start")
    )
    band = F.col("signature").bitwiseAND(2**_BAND_BITS - 1).cast("int")
    paired = materialize(
        unpaired.join(materialize(groups, "groups"), "signature")
        .join(variants, ["signature", "content"])
        .select(
            *_WINDOW_COLUMNS,
            F.when(has_exact_source, F.col("twin"))
            .otherwise(F.col("earliest"))
            .alias("source"),
            F.when(F.col("is_crowd") & ~has_exact_source, band).alias("band"),
        ),
        "paired-windows",
    )
    direct_pairs = shared_windows.where(F.isnull("signature")).select(
        *_WINDOW_COLUMNS, "source"
    )
    pairs = (
        paired.unionByName(direct_pairs, allowMissingColumns=True)
        .where(F.col("source") < window)
        .select(
            *_WINDOW_COLUMNS,
            *(F.col("source")[name].alias(f"first_{name}") for name in _WINDOW_COLUMNS),
            F.coalesce(F.call_function("shiftleft", F.lit(1), "band"), F.lit(-1)).alias(
                "bands"
            ),
        )
    )
    return pairs, paired.where(F.isnotnull("band")).select(*_WINDOW_COLUMNS)


# Collision group search


def _search_collision_groups(
    texts: DataFrame,
    collision_windows: DataFrame,
    passages: DataFrame,
    rules: PassageRules,
) -> DataFrame:
    """Extend `passages` with duplicates whose source is not first in their collision group.

    Most windows in a group share only boilerplate. They are pruned without pairwise comparison
    because too many of their tokens are first occurrences. The rest probe an inverted index with
    the keys that reach their source through the fewest postings; see `_CollisionGroupTexts`.
    """
    spans = (
        _group_overlapping_spans(collision_windows, ["doc_id"])
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    texts = materialize(
        texts.join(spans, "doc_id")
        .dropDuplicates(["doc_id"])
        .withColumns(
            {
                "origins": F.col("spans.start"),
                "excerpts": F.transform("spans", _extract_excerpt),
            }
        ),
        "crowded-texts",
    )
    excerpts = texts.select("doc_id", "origins", "excerpts")
    texts = texts.select("doc_id", "text")

    def map_excerpts(
        df: DataFrame, func: Callable, schema: str = _ENTRY_SCHEMA
    ) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slice_by_byte_size(
                    pc.binary_join(batch["excerpts"], ""), _SLICE_BYTES
                ):
                    yield func(_CollisionGroupTexts(batch[rows], rules))

        return df.mapInArrow(process_batches, schema)

    def with_matched_spans(df: DataFrame) -> DataFrame:
        matched_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
            "found"
        )
        return df.join(passages.groupBy("doc_id").agg(matched_spans), "doc_id", "left")

    novelty = (
        map_excerpts(excerpts, _CollisionGroupTexts.first_occurrences, _TOKEN_SCHEMA)
        .groupBy("token")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("place", "doc_id").alias("place"),
            F.sum("n").alias("n"),
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list("place").alias("novel"),
            F.collect_list(F.when(F.col("n") == 1, F.col("place"))).alias("unique"),
        )
    )
    excerpts = materialize(
        with_matched_spans(excerpts.join(novelty, "doc_id", "left")), "novelty"
    )
    probe_keys = map_excerpts(excerpts, _CollisionGroupTexts.possible_probes).select(
        "key", "doc_id"
    )
    probe_keys = materialize(probe_keys, "asked-keys")
    if probe_keys.isEmpty():
        return passages

    postings = materialize(
        map_excerpts(excerpts, _CollisionGroupTexts.held_keys)
        .join(probe_keys, "key", "left_semi")
        .groupBy("key", "content")
        .agg(F.min(F.struct("doc_id", "place", "start", "end")).alias("holder"))
        .select("key", "holder.*")
        .toDF("key", "first_doc_id", "first_place", "first_start", "first_end"),
        "holders",
    )
    posting_counts = materialize(postings.groupBy("key").count(), "holder-counts")
    costs = probe_keys.join(posting_counts, "key").groupBy("doc_id")
    costs = costs.agg(F.collect_list(F.struct("key", "count")).alias("costs"))
    pending = materialize(
        excerpts.drop("unique", "found").join(costs, "doc_id"), "waiting-texts"
    )

    def build_probes() -> DataFrame:
        return materialize(
            map_excerpts(
                with_matched_spans(pending), _CollisionGroupTexts.cheapest_probes
            ),
            "probes",
        )

    rank_aggs = F.min("choice").alias("choice"), F.max("turn").alias("turn")
    ranked = materialize(
        _merge_candidate_spans(
            _build_ranked_pairs(build_probes(), postings), *rank_aggs
        ),
        "candidates",
    )
    top_candidates = ranked.where(F.col("choice") <= _FIRST_CHOICES).drop(
        "choice", "turn"
    )
    verified = materialize(_verify_candidates(texts, top_candidates, rules), "passages")
    passages = passages.unionByName(verified)

    over_limit = ranked.where(
        (F.col("turn") > _FIRST_HOLDERS) | (F.col("choice") > _FIRST_CHOICES)
    )
    if over_limit.isEmpty():
        return passages
    pending = pending.join(over_limit, "doc_id", "left_semi")
    remaining = _merge_candidate_spans(
        _build_remaining_pairs(build_probes(), postings, posting_counts)
    )
    remaining = materialize(
        remaining.join(top_candidates, top_candidates.columns, "left_anti"),
        "candidates",
    )
    return passages.unionByName(_verify_candidates(texts, remaining, rules))


def _is_source_earlier() -> Column:
    return (F.col("first_doc_id") < F.col("doc_id")) | (
        (F.col("first_doc_id") == F.col("doc_id"))
        & (F.col("first_place") < F.col("last_place"))
    )


def _build_ranked_pairs(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each probe with its key's earliest postings, numbered in order by `turn`.

    Within each group of overlapping probes, `choice` ranks source documents by their key matches.
    """
    posting_rank = F.row_number().over(
        Window.partitionBy("key").orderBy("first_doc_id", "first_place")
    )
    probed = postings.join(probes, "key", "left_semi")
    earliest = probed.withColumn("turn", posting_rank).where(
        F.col("turn") <= _FIRST_HOLDERS + 1
    )
    votes = F.count("*").over(Window.partitionBy("doc_id", "stretch", "first_doc_id"))
    by_votes = Window.partitionBy("doc_id", "stretch").orderBy(
        F.desc("votes"), F.xxhash64("first_doc_id")
    )
    return (
        _group_overlapping_spans(
            probes.join(earliest, "key").where(_is_source_earlier()), ["doc_id"]
        )
        .withColumn("votes", votes)
        .withColumns({"choice": F.dense_rank().over(by_votes), "bands": F.lit(-1)})
    )


def _build_remaining_pairs(
    probes: DataFrame, postings: DataFrame, posting_counts: DataFrame
) -> DataFrame:
    """Pair each probe with all earlier postings of its key, salting the join to limit skew."""
    block_counts = posting_counts.select(
        "key", F.ceil(F.col("count") / _POSTINGS_PER_TASK).alias("blocks")
    )
    block_counts = block_counts.join(probes, "key", "left_semi")
    salt = F.pmod(F.xxhash64("first_doc_id", "first_place"), "blocks")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    salted_postings = postings.join(block_counts, "key").withColumn("block", salt)
    return (
        probes.join(block_counts, "key")
        .withColumn("block", all_salts)
        .join(salted_postings, ["key", "block"])
        .where(_is_source_earlier())
        .withColumn("bands", F.lit(-1))
    )


def _expand_marked_positions(mask: np.ndarray, length: int) -> np.ndarray:
    """Extend each true value in `mask` forward to cover `length` positions."""
    prefix_sums = lengths_to_offsets(mask)
    return (
        prefix_sums[1:]
        > prefix_sums[np.maximum(np.arange(1, len(prefix_sums)) - length, 0)]
    )


class _CollisionGroupTexts:
    """A batch of tokenized `excerpts` that generates inverted index postings and probes.

    A key is a single token, or the compound signature of `rules.unbroken` consecutive tokens. A
    minimum-length passage is *unresolved* if it has enough previously seen tokens to be a duplicate
    and some of them are not yet in a `found` span. Any of three key sets can locate its source:

    - If it has `n` more seen tokens than required, any `n + 1` of them, so the rarest are used.
    - Its unmatched tokens, since a source without any of them adds no coverage.
    - Its contiguous runs, if it repeats no token. These separate texts that reorder the same
      sentences, where no token is rare. Only a source that repeats its own words can lack them all.
    """

    def __init__(self, batch: pa.RecordBatch, rules: PassageRules):
        self.batch, self.rules = batch, rules
        excerpt_starts = batch["origins"].flatten().to_numpy()
        self.tokens = _TokenBatch.of(batch["excerpts"].flatten(), excerpt_starts, rules)
        self.rows = np.repeat(self._rows_of("excerpts"), np.diff(self.tokens.offsets))
        self.doc_ids = batch["doc_id"].to_numpy()[self.rows]

    def first_occurrences(self) -> pa.RecordBatch:
        """Return each distinct token with its first occurrence and frequency in this batch."""
        order = np.argsort(self.doc_ids, kind="stable")
        tokens, first_idx, counts = np.unique(
            self.tokens.values[order].view(np.int64),
            return_index=True,
            return_counts=True,
        )
        columns = [
            tokens,
            self.doc_ids[order[first_idx]],
            self.tokens.starts[order[first_idx]],
            counts,
        ]
        return pa.record_batch(columns, ["token", "doc_id", "place", "n"])

    def held_keys(self) -> pa.RecordBatch:
        """Return postings for the passages that have enough recurring tokens to be a source."""
        recurring = ~self._is_listed("unique")
        indexable = recurring & _expand_marked_positions(
            self._spare_distinct(recurring) >= 0, self.rules.width
        )
        return self._entries(indexable, self._begins_run(indexable))

    def possible_probes(self) -> pa.RecordBatch:
        """Return the keys that `cheapest_probes` chooses from once their `costs` are known."""
        seen, _, slack = self._open_passages()
        eligible = seen & _expand_marked_positions(slack >= 0, self.rules.width)
        return self._entries(eligible, self._begins_run(eligible))

    def cheapest_probes(self) -> pa.RecordBatch:
        """Select the key set with the fewest other postings for each unresolved passage."""
        rules, (seen, unmatched, slack) = self.rules, self._open_passages()
        is_run_start = self._begins_run(seen)
        previous = self._previous()
        token_costs = self._costs(seen, 1)
        run_costs = self._costs(is_run_start, rules.unbroken)
        token_mask = np.zeros_like(seen)
        run_mask = np.zeros_like(seen)
        offsets = np.arange(rules.width)
        for starts in np.array_split(
            np.flatnonzero(slack >= 0), np.sum(slack >= 0) // 10_000 + 1
        ):
            positions = starts[:, None] + offsets
            distinct = previous[positions] < starts[:, None]
            sort_keys = np.where(
                seen[positions] & distinct, token_costs[positions], np.inf
            )
            rarest = sort_keys.argsort(kind="stable").argsort() <= slack[starts, None]
            strategies = [
                (token_mask, token_costs, unmatched[positions] & distinct),
                (token_mask, token_costs, rarest),
                (
                    run_mask,
                    run_costs,
                    is_run_start[positions] & (offsets + rules.unbroken <= rules.width),
                ),
            ]
            total_costs = [
                (costs[positions] * selected).sum(axis=1)
                for _, costs, selected in strategies
            ]
            total_costs[-1][~distinct.all(axis=1)] = np.inf
            best = np.argmin(total_costs, axis=0)
            for strategy_idx, (output_mask, _, selected) in enumerate(strategies):
                output_mask[positions[selected & (best == strategy_idx)[:, None]]] = (
                    True
                )
        return self._entries(token_mask, run_mask)

    def _open_passages(self) -> tuple[np.ndarray, ...]:
        """Return masks of the seen tokens and the seen but unmatched tokens, and the slack.

        At the start of an unresolved passage, slack is the number of seen tokens a source may lack.
        It is negative elsewhere.
        """
        rules = self.rules
        tokens = self.tokens
        seen = ~self._is_listed("novel")
        matched_spans = self.batch["found"].flatten()
        span_rows = self._rows_of("found")
        starts, ends = (
            span_rows << 32 | np.asarray(positions)
            for positions in matched_spans.flatten()
        )
        n_started = np.searchsorted(starts, self.rows << 32 | tokens.starts, "right")
        max_end = np.append(0, np.maximum.accumulate(ends))[n_started]
        unmatched = seen & (max_end < (self.rows << 32 | tokens.ends))
        n_seen, n_unmatched = (
            tokens.count_ahead(mask, rules.width) for mask in (seen, unmatched)
        )
        slack = np.minimum(n_seen - rules.core, self._spare_distinct(seen))
        return seen, unmatched, np.where(n_unmatched > 0, slack, -1)

    def _previous(self) -> np.ndarray:
        """Return the index of each token's previous occurrence, or -1 if there is none."""
        codes = np.int64(pa.array(self.tokens.values).dictionary_encode().indices)
        codes, order = np.divmod(np.sort(codes << 32 | np.arange(len(codes))), 2**32)
        repeat_idx = np.flatnonzero(np.diff(codes) == 0)
        previous = np.full(len(order), -1)
        previous[order[repeat_idx + 1]] = order[repeat_idx]
        return previous

    def _spare_distinct(self, mask: np.ndarray) -> np.ndarray:
        """Count each passage's distinct tokens in `mask` beyond what the similarity requires."""
        positions = np.arange(len(mask))
        counted_from = np.maximum(self._previous(), positions - self.rules.width) + 1
        n_selected, n_total = (
            np.cumsum(np.bincount(counted_from[subset], minlength=len(subset)) - subset)
            + subset
            for subset in (mask, positions >= 0)
        )
        slack = n_selected - np.ceil(np.round(self.rules.similarity * n_total, 9))
        return np.where(
            self.tokens.count_ahead(positions >= 0, self.rules.width) > 0, slack, -1
        )

    def _rows_of(self, column: str) -> np.ndarray:
        """Return the parent row index of each element in a list column."""
        lengths = self.batch[column].value_lengths().fill_null(0).to_numpy()
        return np.repeat(np.arange(len(self.batch)), lengths)

    def _is_listed(self, column: str) -> np.ndarray:
        positions = (
            self._rows_of(column) << 32 | self.batch[column].flatten().to_numpy()
        )
        mask = np.zeros(len(self.rows), bool)
        mask[np.searchsorted(self.rows << 32 | self.tokens.starts, positions)] = True
        return mask

    def _begins_run(self, mask: np.ndarray) -> np.ndarray:
        return self.tokens.count_ahead(mask, self.rules.unbroken) == self.rules.unbroken

    def _costs(self, mask: np.ndarray, length: int) -> np.ndarray:
        """Count the other postings for the key of `length` tokens at each position in `mask`."""
        keys, counts = self.batch["costs"].flatten().flatten()
        starts = np.flatnonzero(mask)
        costs = np.zeros(len(mask))
        key_idx = pc.index_in(
            hash_token_ranges(self.tokens.values, starts, starts + length), keys
        )
        costs[starts] = counts.take(key_idx).fill_null(1).to_numpy() - 1
        return costs

    def _entries(self, token_mask: np.ndarray, run_mask: np.ndarray) -> pa.RecordBatch:
        """Return the selected keys, each with the span and content hash of its enclosing passages.

        In periodic text, one entry covers all occurrences from `place` to `last_place`.
        """
        starts = np.concatenate([np.flatnonzero(token_mask), np.flatnonzero(run_mask)])
        lengths = np.repeat(
            [1, self.rules.unbroken], [token_mask.sum(), run_mask.sum()]
        )
        low, high, _ = self.tokens.widened(
            starts, starts + lengths, self.rules.width - lengths
        )
        keys = hash_token_ranges(self.tokens.values, starts, starts + lengths)
        order = np.argsort(keys, kind="stable")
        is_new = np.ones(len(keys), bool)
        is_new[1:] = (np.diff(keys[order]) != 0) | (low[order[1:]] >= high[order[:-1]])
        first = order[is_new]
        last = order[np.roll(is_new, -1)]
        return pa.record_batch(
            {
                "key": keys[first],
                "doc_id": self.doc_ids[starts[first]],
                "place": self.tokens.starts[starts[first]],
                "last_place": self.tokens.starts[starts[last]],
                "start": self.tokens.starts[low[first]],
                "end": self.tokens.ends[high[last] - 1],
                "content": hash_token_ranges(
                    self.tokens.values, low[first], high[last]
                ),
            }
        )


# Verification


def _merge_candidate_spans(pairs: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each document pair's windows into candidate spans matched by at least two `bands`.

    Pairs are clustered by alignment diagonal (the offset between the windows) so that a span is
    compact in both documents. Nearby pairs are pre-aggregated to reduce the rows to sort.
    """
    doc_pair_cols = ["doc_id", "first_doc_id"]
    offset = F.col("start") - F.col("first_start")
    merge_aggs = [
        *(F.min(name).alias(name) for name in ("start", "first_start")),
        *(F.max(name).alias(name) for name in ("end", "first_end")),
        F.bit_or("bands").alias("bands"),
        *aggregates,
    ]
    by_offset = Window.partitionBy(*doc_pair_cols).orderBy(offset, "start", "end")
    is_new_diagonal = offset - F.lag(offset).over(by_offset) > F.col("end") - F.col(
        "start"
    )
    diagonals = (
        pairs.groupBy(*doc_pair_cols, F.shiftright("start", 8), F.shiftright(offset, 8))
        .agg(*merge_aggs)
        .withColumn("jumps", is_new_diagonal)
        .withColumn("lane", F.count_if("jumps").over(by_offset))
    )
    return (
        _group_overlapping_spans(diagonals, [*doc_pair_cols, "lane"])
        .groupBy(*doc_pair_cols, "lane", "stretch")
        .agg(*merge_aggs)
        .where(F.bit_count("bands") > 1)
        .drop("lane", "stretch", "bands")
    )


def _extract_excerpt(span: Column) -> Column:
    return F.substring("text", span["start"] + 1, span["end"] - span["start"])


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, rules: PassageRules
) -> DataFrame:
    """Fetch and compare the target and source excerpts of the materialized `candidates`."""
    spark = texts.sparkSession

    # Comparison is expensive relative to its input bytes, so size the tasks by row count.
    max_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    n_tasks = min(math.ceil(candidates.count() / _CANDIDATES_PER_TASK), max_tasks)
    if not n_tasks:
        return spark.createDataFrame([], _PASSAGE_SCHEMA).limit(0)

    # Extract both sides of all candidates in a single join, so the texts are shuffled only once.
    target = F.struct(*_WINDOW_COLUMNS)
    source = F.struct(*(F.col(f"first_{name}").alias(name) for name in _WINDOW_COLUMNS))
    sides = candidates.select(
        "*", F.posexplode(F.array(target, source)).alias("number", "side")
    )
    side = F.col("side")
    is_target = F.col("number") == 0
    return (
        sides.join(
            texts.withColumnRenamed("doc_id", "text_id"),
            side["doc_id"] == F.col("text_id"),
        )
        .select(
            *candidates.columns,
            is_target.alias("is_ours"),
            _extract_excerpt(side).alias("excerpt"),
        )
        .repartition(n_tasks, *candidates.columns)
        .groupBy(*candidates.columns)
        .agg(
            F.max(F.when(F.col("is_ours"), F.col("excerpt"))).alias("ours"),
            F.max(F.when(~F.col("is_ours"), F.col("excerpt"))).alias("theirs"),
        )
        .mapInArrow(lambda batches: _verify_batches(batches, rules), _PASSAGE_SCHEMA)
    )


def _verify_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Compare each target (`ours`) with its source (`theirs`), and yield the verified passages."""
    for batch in batches:
        for rows in slice_by_byte_size(batch["ours"], _SLICE_BYTES):
            chunk = batch[rows]
            target_ids, source_ids, target_starts, source_starts, source_ends = (
                chunk[name].to_numpy()
                for name in (
                    "doc_id",
                    "first_doc_id",
                    "start",
                    "first_start",
                    "first_end",
                )
            )
            target = _TokenBatch.of(chunk["ours"], target_starts, rules)
            source = _TokenBatch.of(chunk["theirs"], source_starts, rules)
            overlapping = (target_ids == source_ids) & (source_ends > target_starts)
            runs, fallback_indices = _find_aligned_runs(
                target, source, overlapping, rules
            )
            for idx in fallback_indices:
                target_slice, source_slice = (
                    slice(*side.offsets[idx : idx + 2]) for side in (target, source)
                )
                tokens = target.values[target_slice].view(np.int64), source.values[
                    source_slice
                ].view(np.int64)
                source_limits = np.searchsorted(
                    source.ends[source_slice], target.starts[target_slice]
                )
                offsets = np.array(
                    [
                        target_slice.start,
                        target_slice.start,
                        source_slice.start,
                        source_slice.start,
                        0,
                    ]
                )
                matches = _find_similar_runs(
                    *tokens, rules, source_limits if overlapping[idx] else None
                )
                runs += [offsets + run for run in matches]

            *positions, similarity = np.reshape(runs, (-1, 5)).T
            first, last, source_first, source_last = np.int64(positions)
            candidate_idx = np.searchsorted(target.offsets, first, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": target_ids[candidate_idx],
                    "start": target.starts[first],
                    "end": target.ends[last],
                    "n_words": np.int32(last - first + rules.shingle_words),
                    "first_doc_id": source_ids[candidate_idx],
                    "first_start": source.starts[source_first],
                    "first_end": source.ends[source_last],
                    "similarity": similarity,
                }
            )


def _find_aligned_runs(
    target: _TokenBatch,
    source: _TokenBatch,
    overlapping: np.ndarray,
    rules: PassageRules,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the similar runs of aligned candidates, and the indices of those needing a fallback.

    This is a vectorized fast path for `_find_similar_runs`. A candidate is aligned if its shared
    tokens occur once on each side and in the same order. Two of its windows are then similar if and
    only if `rules.core` successive shared tokens fit into both.
    """
    token_candidates = [
        np.repeat(np.arange(len(overlapping)), np.diff(s.offsets))
        for s in (target, source)
    ]
    keys = np.append(source.values, target.values).view(np.int64) + np.append(
        token_candidates[1], token_candidates[0]
    )
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    source_codes, target_codes = np.split(codes, [len(source.values)])
    source_counts = np.bincount(source_codes, minlength=len(keys))
    source_positions = np.zeros(len(keys), np.int64)
    source_positions[source_codes] = np.arange(len(source_codes))
    i = np.flatnonzero(source_counts[target_codes])
    j = source_positions[target_codes[i]]
    candidate_idx = token_candidates[0][i]

    needs_fallback = overlapping.copy()
    needs_fallback[
        candidate_idx[
            (source_counts[target_codes[i]] > 1) | (np.diff(j, prepend=-1) <= 0)
        ]
    ] = True
    long_enough = (
        np.minimum(np.diff(target.offsets), np.diff(source.offsets)) >= rules.width
    )
    a = np.arange(max(len(i) - rules.core + 1, 0))
    b = a + rules.core - 1
    dense = (
        (candidate_idx[a] == candidate_idx[b])
        & long_enough[candidate_idx[a]]
        & (i[b] - i[a] < rules.width)
    )
    may_match = np.bincount(candidate_idx[a[dense]], minlength=len(overlapping)) > 0
    similar = dense & (j[b] - j[a] < rules.width) & ~needs_fallback[candidate_idx[a]]
    a, b = a[similar], b[similar]

    is_run_start = np.ones(len(a), bool)
    is_run_start[1:] = (candidate_idx[a[1:]] != candidate_idx[a[:-1]]) | (
        i[a[1:]] > i[b[:-1]] + 1
    )
    a = a[is_run_start]
    b = b[np.roll(is_run_start, -1)]
    lengths = np.maximum([i[b] - i[a] + 1, j[b] - j[a] + 1], rules.width).sum(axis=0)
    similarity = (b - a + 1) / (lengths - (b - a + 1))
    needs_fallback[candidate_idx[a[similarity < rules.similarity]]] = True
    runs = np.column_stack([i[a], i[b], j[a], j[b], similarity])[
        ~needs_fallback[candidate_idx[a]]
    ]
    return list(runs), np.flatnonzero(needs_fallback & may_match)


def _find_similar_windows(
    target: np.ndarray,
    source: np.ndarray,
    rules: PassageRules,
    source_limits: np.ndarray,
) -> np.ndarray:
    """Slide a minimum-length window over the target tokens, and find similar source windows.

    Two windows match if they share `rules.core` target tokens and meet the similarity threshold.
    Returns the matches in order: the first and last shared position in the target and the source,
    and the similarity as numerator and denominator. Redundant matches are omitted.
    """
    width = rules.width
    matches = [np.empty((0, 6), np.int64)]
    source_order = np.argsort(source)
    lows, highs = (
        np.searchsorted(source[source_order], target, side)
        for side in ("left", "right")
    )
    shared = np.flatnonzero(highs > lows)
    if len(shared) < rules.core or min(len(target), len(source)) < width:
        return matches[0]

    # Look up exact duplicates by hash.
    starts, source_starts = (
        np.arange(len(tokens) - width + 1) for tokens in (target, source)
    )
    target_hashes = hash_token_ranges(target, starts, starts + width)
    source_hashes, earliest = np.unique(
        hash_token_ranges(source, source_starts, source_starts + width),
        return_index=True,
    )
    hash_idx = np.searchsorted(source_hashes, target_hashes) % len(source_hashes)
    exact = (source_hashes[hash_idx] == target_hashes) & (
        earliest[hash_idx] + width <= source_limits[starts]
    )
    i, j = starts[exact], earliest[hash_idx[exact]]
    matches.append(
        np.column_stack([i, i + width - 1, j, j + width - 1, np.ones((len(i), 2), int)])
    )

    # Other windows need enough shared tokens, not all covered by one run of exact duplicates.
    positions = np.arange(len(target))
    covered_cumsum = lengths_to_offsets(
        np.searchsorted(i, positions + 1) > np.searchsorted(i, positions - width + 1)
    )
    shared_low = np.searchsorted(shared, starts)
    shared_high = np.searchsorted(shared, starts + width)
    pending = np.flatnonzero(
        (shared_high - shared_low >= rules.core) & (source_limits[starts] >= width)
    )
    first = shared[shared_low[pending]]
    stop = shared[shared_high[pending] - 1] + 1
    pending = pending[covered_cumsum[stop] - covered_cumsum[first] < stop - first]

    # Compare nearby windows in batches against each distinct source window with enough overlap.
    is_distinct = np.bincount(earliest, minlength=len(source)) > 0
    while len(pending):
        batch_size = pending.searchsorted(pending[0] + 2 * width)
        i = pending[:batch_size]
        pending = pending[batch_size:]
        vocabulary, first_idx, codes = np.unique(
            target[i[0] : i[-1] + width], return_index=True, return_inverse=True
        )
        target_codes = codes[i[:, None] - i[0] + np.arange(width)]
        flat_idx = target_codes + len(vocabulary) * np.arange(len(i))[:, None]
        target_counts = np.bincount(
            flat_idx.ravel(), minlength=len(i) * len(vocabulary)
        )
        target_counts = target_counts.reshape(len(i), -1).astype(np.float64)
        target_presence = np.minimum(target_counts, 1)
        target_sizes = target_presence.sum(axis=1)

        first_idx += i[0]
        hits = np.sort(
            source_order[
                expand_ranges(lows[first_idx], highs[first_idx] - lows[first_idx])
            ]
        )
        lengths = np.minimum(hits - np.append(-1, hits[:-1]), width)
        j = expand_ranges(hits - lengths + 1, lengths)
        n_hits = hits.searchsorted(j + width) - hits.searchsorted(j)
        may_match = (n_hits / target_sizes.min() >= rules.similarity) & (
            j + width <= source_limits[i[-1]]
        )
        j = j[is_distinct[j] & may_match]
        if not len(j):
            continue

        source_tokens = source[j[:, None] + np.arange(width)]
        source_codes = np.searchsorted(vocabulary, source_tokens) % len(vocabulary)
        in_vocabulary = vocabulary[source_codes] == source_tokens
        source_presence = np.zeros((len(j), len(vocabulary)))
        source_presence[np.nonzero(in_vocabulary)[0], source_codes[in_vocabulary]] = 1

        intersection = target_presence @ source_presence.T
        source_sizes = 1 + np.count_nonzero(np.diff(np.sort(source_tokens)), axis=1)
        union = target_sizes[:, None] + source_sizes - intersection
        similarity = np.where(
            target_counts @ source_presence.T >= rules.core, intersection / union, 0
        )
        similar = (similarity >= rules.similarity) & (
            j + width <= source_limits[i, None]
        )
        if not similar.any():
            continue

        # If several source windows match, keep the one that best covers each end of the target.
        left_trim, right_trim = (
            (source_presence > 0)[:, edge[:, : width - rules.core + 1]].argmax(axis=2).T
            for edge in (target_codes, target_codes[:, ::-1])
        )
        selected = np.zeros_like(similar)
        for trim in (left_trim, right_trim):
            score = np.where(similar, similarity - trim, -np.inf)
            selected[np.arange(len(i)), score.argmax(axis=1)] = True
        rows, best = np.nonzero(selected & similar)
        source_shared = (
            target_presence[rows[:, None], source_codes[best]] * in_vocabulary[best]
        )
        columns = [
            i[rows] + left_trim[rows, best],
            i[rows] + width - 1 - right_trim[rows, best],
            j[best] + source_shared.argmax(axis=1),
            j[best] + width - 1 - source_shared[:, ::-1].argmax(axis=1),
            intersection[rows, best],
            union[rows, best],
        ]
        matches.append(np.column_stack(columns).astype(np.int64))
    windows = np.vstack(matches)
    return windows[np.argsort(windows[:, 0], kind="stable")]


def _find_similar_runs(
    target: ArrayLike,
    source: ArrayLike,
    rules: PassageRules,
    source_limits: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield similar token runs as first and last positions in target and source, plus similarity.

    Adjacent or overlapping matches are merged. A merged run below the similarity threshold is split
    into two runs, which may overlap, so no window is lost. A run shorter than the minimum passage
    length is scored as if both sides were padded with non-matching tokens.

    If both sides come from one document, `source_limits` gives the number of source tokens that end
    before each target token.
    """
    target = np.asarray(target, np.int64)
    source = np.asarray(source, np.int64)
    if source_limits is None:
        if len(target) >= rules.width and np.array_equal(target, source):
            yield 0, len(target) - 1, 0, len(target) - 1, 1.0
            return
        source_limits = np.full(len(target), len(source))
    windows = _find_similar_windows(target, source, rules, source_limits)
    if not len(windows):
        return
    max_end = np.maximum.accumulate(windows[:, 1])
    pending = np.split(windows, np.flatnonzero(windows[1:, 0] > max_end[:-1] + 1) + 1)
    while pending:
        run = pending.pop()
        first, source_first = run[:, [0, 2]].min(axis=0).tolist()
        last, source_last = run[:, [1, 3]].max(axis=0).tolist()
        intersection, union = run[0, 4:].tolist()
        if len(run) > 1:
            target_tokens = set(target[first : last + 1].tolist())
            source_tokens = set(source[source_first : source_last + 1].tolist())
            padding = 2 * max(rules.width - (last - first + 1), 0)
            intersection = len(target_tokens & source_tokens)
            union = len(target_tokens) + len(source_tokens) - intersection + padding
        if intersection / union >= rules.similarity:
            yield first, last, source_first, source_last, intersection / union
        else:
            offset_deltas = np.abs(np.diff(run[:, 0] - run[:, 2]))
            split_points = np.flatnonzero(offset_deltas == offset_deltas.max()) + 1
            pending += np.split(run, [split_points[len(split_points) // 2]])


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the spans found by `find_duplicate_passages` from `text`, keeping first occurrences.

    All rows, including duplicates, and all other columns are preserved. Null text stays null.
    """
    deletion = F.struct("start", "end", F.lit("").alias("replacement"))
    deletions = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(deletion)).alias("cuts")
    )
    joined = docs.alias("doc").join(
        materialize(deletions, "cuts").alias("cut"), "doc_id", "left"
    )
    text = F.arrow_udf(replace_spans, "string")("doc.text", "cut.cuts").alias("text")
    return joined.select(
        *(text if name == "text" else f"doc.`{name}`" for name in docs.columns)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact and near duplicates of earlier passages, using the default 50-word minimum."""
    return find_duplicate_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with passages deduplicated, keeping the first occurrence of each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated = remove_passages(docs, find_duplicate_passages(docs))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))
