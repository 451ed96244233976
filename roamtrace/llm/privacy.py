"""Detect and mask personal data (PII).

Regex rules detect email addresses, IP addresses, card numbers and international phone numbers. They
miss other formats, such as local phone numbers or usernames. Those tend to appear in the same
contexts, so the rule matches also serve as *seeds* for Snowball-style bootstrapping (Agichtein and
Gravano, 2000):

1. Extract context *patterns*, such as `call me on _`, around each *mention* of a known *instance*.
2. Trust a pattern if most instances it matches across the corpus are known and of the same kind.
3. Add the other matches of trusted patterns to the known instances, and repeat until convergence.

The pattern-instance graph is stored as an edge table that holds only hashes of both. Any token
could be an instance, so the graph is never fully materialized: each step scans the corpus for the
subgraph it needs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace.llm.words import (
    WHITESPACE_TABLE,
    WordBatch,
    slice_by_byte_size,
    expand_ranges,
    hash_ranges,
    mix64,
    replace_spans,
    hash_token_ranges,
    lengths_to_offsets,
)
from roamtrace.operators.reshape import collect_sorted_distinct
from roamtrace.storage.scratch import materialize

# Each rule finds leftmost non-overlapping matches. To keep matching linear on long inputs, the email
# regex consumes the local part even without a domain, and the IP regex never starts mid-number.
BASE_RULES = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Common access key formats, used as seeds of kind `secret`.
SECRET_SEED_PATTERN = re.compile(
    r"AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|(?=.*[a-f])[0-9a-f]{32,64}"
)

# Matches grouped digits, or an identifier containing a digit or an at sign.
_IDENTIFIER_PATTERN = re.compile(
    r"(?<![\w.@+/-])(?:"
    r"[+(]?[0-9]+(?:(?:[ ./-]|\) ?| ?\()[0-9]+)*(?![\w@]|[./-]\w)"
    r"|(?=[\w.+/-]*?[0-9@])\w+(?:[.@+/-]\w+)*)"
)

# Cheap prefilter: a text with no digit or at sign yields no spans from the regexes above.
_PREFILTER_PATTERN = "[0-9@]"

# Keep slices small: the slots and patterns of a text take about 80x its size in memory.
_SLICE_BYTES = 2**18

# Registers per HyperLogLog sketch, and the approximate number of sketches a task buffers.
_HLL_REGISTERS = 128
_SKETCHES_PER_TASK = 50_000

_MASK_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "replacement": pa.string()}
)
_EDGE_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, instance long, is_plain boolean, "
    "seed_kind string, pattern long"
)

# Byte classes for tokenization; 0 is the space. A joiner can connect the parts of an identifier.
_LETTER, _DIGIT, _JOINER = 1, 2, 3
_BYTE_CLASS_PATTERN = re.compile(
    rb"( )|([A-Za-z_\x80-\xff])|([0-9])|([.@+/-])|(.)", re.DOTALL
)
_BYTE_CLASSES = bytes(
    match.lastindex - 1 for match in _BYTE_CLASS_PATTERN.finditer(bytes(range(256)))
)


def _is_valid_match(kind: str, match: re.Match) -> bool:
    if kind == "email":
        return match[1] is not None
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = [int(char) for char in match[0] if char.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int, str | None]]:
    """Yield `(start, end, kind)` for valid rule matches, then for other identifier-like spans."""
    covered = bytearray(len(text))
    for kind, regex in BASE_RULES.items():
        if kind == "email" and "@" not in text:
            continue
        for match in regex.finditer(text):
            if _is_valid_match(kind, match):
                covered[match.start() : match.end()] = b"\1" * len(match[0])
                yield *match.span(), kind
    for match in _IDENTIFIER_PATTERN.finditer(text):
        if covered.find(1, *match.span()) < 0:
            yield *match.span(), (
                "secret" if SECRET_SEED_PATTERN.fullmatch(match[0]) else None
            )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return `(index, text)` for each text that may contain candidate spans."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


class _CandidateSlots:
    """The token ranges (*slots*) that could hold an identifier in a batch of texts, with hashes.

    Texts are split into *tokens*: runs of letters, runs of digits, and single other characters. A
    slot is either a span from `_find_candidate_spans` or a token plus any tokens joined to it, as
    in `kim.lee` or `kim84`. Token n-grams of the given `lengths` are also slots, so user-supplied
    seeds are found regardless of format. Matching ignores case and whitespace.
    """

    def __init__(self, texts: pa.Array, lengths: Sequence[int] = ()):
        normalized = WordBatch.folded(texts, WHITESPACE_TABLE)
        self.data = normalized.data
        self.text_starts = normalized.text_starts
        byte_classes = np.frombuffer(
            self.data.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        boundaries = np.flatnonzero(
            (np.diff(byte_classes, prepend=np.uint8(0)) != 0) | (byte_classes > _DIGIT)
        )
        token_runs = np.flatnonzero(byte_classes[boundaries])
        self.starts = boundaries[token_runs]
        self.ends = boundaries[token_runs + 1]
        self.token_kinds = byte_classes[self.starts]
        self.tokens = hash_ranges(self.data, self.starts, self.ends)
        self.offsets = np.searchsorted(
            self.starts, np.append(self.text_starts, len(self.data))
        )
        self.text_of_token = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.continuations = np.flatnonzero(self.data & 0xC0 == 0x80)

        span_ranges, self.seed_kinds = self._matched_ranges(texts)
        seed_ranges = span_ranges[:, self.seed_kinds.is_valid().to_numpy(False)]
        ranges = [span_ranges, self._beside(span_ranges, self._joined_ranges())]
        for length in lengths:
            ngram_counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
            ngram_starts = expand_ranges(self.offsets[:-1], ngram_counts)
            ranges.append(
                self._beside(
                    seed_ranges, np.array([ngram_starts, ngram_starts + length])
                )
            )
        self.firsts, self.stops = np.hstack(ranges)
        self.instances = hash_token_ranges(self.tokens, self.firsts, self.stops)

    def _code_points(self, positions: np.ndarray) -> np.ndarray:
        return positions - np.searchsorted(self.continuations, positions)

    def _matched_ranges(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each candidate span's token range and kind; store exact offsets in `self.spans`."""
        candidates = [
            (i, *span)
            for i, text in _prefilter_texts(texts)
            for span in _find_candidate_spans(text)
        ]
        text_indices, *self.spans = (
            np.array([row[:3] for row in candidates], np.int64).reshape(-1, 3).T
        )
        char_offsets = self._code_points(self.text_starts)[text_indices] + self.spans
        continuation_char_offsets = self.continuations - np.arange(
            len(self.continuations)
        )
        starts, ends = char_offsets + np.searchsorted(
            continuation_char_offsets, char_offsets, "right"
        )
        ranges = [
            np.searchsorted(self.ends, starts, "right"),
            np.searchsorted(self.starts, ends),
        ]
        return np.array(ranges), pa.array([row[3] for row in candidates], pa.string())

    def _joined_ranges(self) -> np.ndarray:
        is_word = self.token_kinds <= _DIGIT
        adjoins_prev = self.starts == np.roll(self.ends, 1)
        between_words = (
            adjoins_prev & np.roll(is_word, 1) & np.roll(adjoins_prev & is_word, -1)
        )
        in_slot = is_word | (self.token_kinds == _JOINER) & between_words
        continues_slot = in_slot & adjoins_prev & np.roll(in_slot, 1)
        last_tokens = np.flatnonzero(in_slot & ~np.roll(continues_slot, -1))
        return np.array([np.flatnonzero(in_slot & ~continues_slot), last_tokens + 1])

    def _beside(self, excluded: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Return the token `ranges` that do not overlap any `excluded` range."""
        is_excluded = np.zeros(len(self.tokens), bool)
        is_excluded[expand_ranges(excluded[0], excluded[1] - excluded[0])] = True
        count_at_start, count_at_stop = lengths_to_offsets(is_excluded)[ranges]
        return ranges[:, count_at_start == count_at_stop]

    def contexts(self, slot_indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build four patterns per slot: one word before, two before, one on each side, two after.

        A pattern includes any punctuation between the slot and those words, treats all numbers as
        equal, and encodes whether the slot contains a letter. Returns the pattern hashes (0 if the
        text has too few words) and their start and stop token indices, each as an array with one
        row per pattern type.
        """
        starts = self.firsts[slot_indices]
        stops = self.stops[slot_indices]
        is_word = self.token_kinds == _LETTER
        words = np.concatenate([[-1, -1], np.flatnonzero(is_word), [len(is_word)] * 2])
        start_word, stop_word = lengths_to_offsets(is_word)[[starts, stops]]
        context_starts = np.array(
            [words[start_word + 1], words[start_word], words[start_word + 1], starts]
        )
        context_stops = np.array(
            [stops, stops, words[stop_word + 2] + 1, words[stop_word + 3] + 1]
        )
        text_indices = self.text_of_token[starts]
        in_bounds = (context_starts >= self.offsets[text_indices]) & (
            context_stops <= self.offsets[text_indices + 1]
        )

        normalized = np.append(
            np.where(self.token_kinds == _DIGIT, 1, self.tokens), np.uint64([0, 0])
        )
        left_hashes = mix64(
            hash_token_ranges(normalized, context_starts, starts).view(np.uint64)
            + (stop_word > start_word)
            + 1
        )
        patterns = mix64(
            left_hashes
            + hash_token_ranges(normalized, stops, context_stops).view(np.uint64)
        )
        return patterns.view(np.int64) * in_bounds, context_starts, context_stops

    def edges(
        self, batch: pa.RecordBatch, slot_indices: np.ndarray, patterns: np.ndarray
    ) -> dict:
        """Build the `_EDGE_SCHEMA` columns for the given (slot, pattern) pairs."""
        starts = self.firsts[slot_indices]
        stops = self.stops[slot_indices]
        text_indices = self.text_of_token[starts]
        is_span = slot_indices < len(self.seed_kinds)
        bounds = self._code_points(
            np.array([self.starts[starts], self.ends[stops - 1]])
        )
        bounds -= self._code_points(self.text_starts)[text_indices]
        bounds[:, is_span] = np.array(self.spans)[:, slot_indices[is_span]]
        return {
            "doc_id": batch["doc_id"].take(text_indices),
            "text_hash": batch["text_hash"].take(text_indices),
            "start": bounds[0].astype(np.int32),
            "end": bounds[1].astype(np.int32),
            "instance": self.instances[slot_indices],
            "is_plain": stops - starts == 1,
            "seed_kind": self.seed_kinds.take(pa.array(slot_indices, mask=~is_span)),
            "pattern": pa.array(patterns, mask=patterns == 0),
        }


class _BloomFilter:
    """A Bloom filter over a DataFrame's key column; falsy if there are no keys.

    Its size is capped at 16 MB regardless of key count, so it can be shipped to every task. It is
    only a prefilter: a later join with the DataFrame removes false positives.
    """

    # A key's high bits select a word, and each 6-bit group of its low bits selects a bit in it.
    _BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18, 24), 30

    def __init__(self, rows: DataFrame, key: str):
        self.n_keys = rows.count()
        self.words = np.zeros(min(16 << self.n_keys.bit_length(), 2**21), np.int64)
        if self.n_keys:
            word_index = F.shiftright(key, self._WORD_SHIFT).bitwiseAND(
                len(self.words) - 1
            )
            bitmask_sql = " | ".join(
                f"shiftleft(1L, int({key} >> {n} & 63))" for n in self._BIT_SHIFTS
            )
            indices, words = (
                rows.groupBy(word_index)
                .agg(F.bit_or(F.expr(bitmask_sql)))
                .toArrow()
                .columns
            )
            self.words[indices.to_numpy()] = words.to_numpy()

    def __bool__(self) -> bool:
        return self.n_keys > 0

    def passes(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[keys >> self._WORD_SHIFT & len(self.words) - 1]
        might_contain = words != 0
        words, keys = words[might_contain], keys[might_contain]
        might_contain[might_contain] = np.all(
            [words >> (keys >> n & 63) & 1 for n in self._BIT_SHIFTS], axis=0
        )
        return might_contain


class _HyperLogLogSketches:
    """HyperLogLog sketches (Flajolet et al., 2007) for counting distinct instances per pattern."""

    def __init__(self):
        self.rows: dict[int, int] = {}
        self.ranks = np.zeros((0, _HLL_REGISTERS), np.int8)

    def add(self, patterns: np.ndarray, instances: np.ndarray) -> None:
        unique_patterns, inverse = np.unique(patterns, return_inverse=True)
        rows = [
            self.rows.setdefault(pattern, len(self.rows))
            for pattern in unique_patterns.tolist()
        ]
        if len(self.rows) > len(self.ranks):
            self.ranks = np.vstack(
                [self.ranks, np.zeros((len(self.rows), _HLL_REGISTERS), np.int8)]
            )
        # A hash's low bits select a register, which stores the max rank (first set bit position).
        hashes = mix64(instances.view(np.uint64))
        ranks = 54 - np.frexp((hashes >> 11).astype(np.float64))[1]
        registers = np.array(rows, np.int64)[inverse], (hashes % _HLL_REGISTERS).astype(
            np.int64
        )
        np.maximum.at(self.ranks, registers, ranks.astype(np.int8))

    def batch(self) -> pa.RecordBatch:
        offsets = np.arange(len(self.rows) + 1, dtype=np.int32) * _HLL_REGISTERS
        ranks = pa.ListArray.from_arrays(offsets, self.ranks[: len(self.rows)].ravel())
        return pa.record_batch(
            {"pattern": pa.array(list(self.rows), pa.int64()), "ranks": ranks}
        )


# Corpus scans. An *edge* pairs a mention with one of its patterns, which may be null.


def _scan_texts(
    texts: DataFrame,
    build_columns: Callable[[_CandidateSlots, pa.RecordBatch], dict],
    schema: str = _EDGE_SCHEMA,
    lengths: Sequence[int] = (),
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_byte_size(batch["text"], _SLICE_BYTES):
                yield pa.record_batch(
                    build_columns(
                        _CandidateSlots(batch["text"][row_slice], lengths),
                        batch[row_slice],
                    )
                )

    return texts.mapInArrow(scan_partition, schema)


def _build_slot_edges(
    slots: _CandidateSlots, batch: pa.RecordBatch, selected: np.ndarray
) -> dict:
    patterns, *_ = slots.contexts(selected := np.flatnonzero(selected))
    return slots.edges(batch, np.tile(selected, len(patterns)), patterns.ravel())


def _find_rule_matches(texts: DataFrame) -> DataFrame:
    """Return the edges for all regex rule matches."""
    return _scan_texts(
        texts.where(F.col("text").rlike(_PREFILTER_PATTERN)),
        lambda slots, batch: _build_slot_edges(
            slots, batch, slots.seed_kinds.is_valid().to_numpy(False)
        ),
    )


def _find_mentions(
    texts: DataFrame, instances: DataFrame, lengths: Sequence[int] = ()
) -> DataFrame:
    """Return the edges for mentions of the materialized `instances`, with `kind` and `score`."""
    bloom_filter = _BloomFilter(instances, "instance")

    def build_edges(slots: _CandidateSlots, batch: pa.RecordBatch) -> dict:
        return _build_slot_edges(slots, batch, bloom_filter.passes(slots.instances))

    candidates = _scan_texts(texts, build_edges, lengths=lengths).where(
        F.isnull("seed_kind")
    )
    return materialize(candidates.join(instances, "instance"), "mentions")


def _build_pattern_sketches(texts: DataFrame, wanted: _BloomFilter) -> DataFrame:
    """Build per-task HyperLogLog sketches (`ranks`) for the patterns in `wanted`.

    Occurrences are pre-aggregated into one row per sketch. As a corpus grows, more of its frequent
    words appear next to a few seeds by chance, so emitting a row per occurrence would approach a
    row per word.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = _HyperLogLogSketches()
        for batch in batches:
            for row_slice in slice_by_byte_size(batch["text"], _SLICE_BYTES):
                slots = _CandidateSlots(batch["text"][row_slice])
                patterns, *_ = slots.contexts(np.arange(len(slots.instances)))
                pattern_types, slot_indices = np.nonzero(
                    wanted.passes(patterns) & (patterns != 0)
                )
                sketches.add(
                    patterns[pattern_types, slot_indices], slots.instances[slot_indices]
                )
                if len(sketches.rows) >= _SKETCHES_PER_TASK:
                    yield sketches.batch()
                    sketches = _HyperLogLogSketches()
        if sketches.rows:
            yield sketches.batch()

    return texts.select("text").mapInArrow(
        sketch_partition, "pattern long, ranks array<tinyint>"
    )


def _estimate_pattern_cardinality(texts: DataFrame, wanted: _BloomFilter) -> DataFrame:
    """Estimate the number of distinct instances per pattern by merging its HyperLogLog sketches."""
    ranks = F.expr(
        f"array({', '.join(f'max(ranks[{n}])' for n in range(_HLL_REGISTERS))})"
    )
    merged = (
        _build_pattern_sketches(texts, wanted)
        .groupBy("pattern")
        .agg(ranks.alias("ranks"))
    )
    harmonic_sum = F.aggregate(
        "ranks", F.lit(0.0), lambda acc, rank: acc + F.pow(0.5, rank)
    )
    raw_estimate = (
        0.7213 / (1 + 1.079 / _HLL_REGISTERS) * _HLL_REGISTERS**2 / harmonic_sum
    )
    # Small-range correction: linear counting is more accurate at low cardinality.
    n_empty = _HLL_REGISTERS - F.size(F.array_remove("ranks", 0))
    linear_estimate = _HLL_REGISTERS * F.log(
        F.try_divide(F.lit(_HLL_REGISTERS), n_empty)
    )
    estimate = F.coalesce(
        F.when(raw_estimate <= 2.5 * _HLL_REGISTERS, linear_estimate), raw_estimate
    )
    return merged.select("pattern", estimate.alias("estimate"))


def _find_pattern_matches(texts: DataFrame, wanted: _BloomFilter) -> DataFrame:
    """Return the edges for all slots that match a pattern in `wanted`."""

    def build_edges(slots: _CandidateSlots, batch: pa.RecordBatch) -> dict:
        patterns, *_ = slots.contexts(np.arange(len(slots.instances)))
        pattern_types, slot_indices = np.nonzero(
            wanted.passes(patterns) & (patterns != 0)
        )
        return slots.edges(batch, slot_indices, patterns[pattern_types, slot_indices])

    return _scan_texts(texts, build_edges)


class _PatternScanCache:
    """Cache of a scan's results by pattern, so that each pattern is scanned for only once."""

    def __init__(
        self, texts: DataFrame, scan: Callable[[DataFrame, _BloomFilter], DataFrame]
    ):
        self.texts = texts
        self.scan = scan
        self.rows = None

    def covering(self, patterns: DataFrame) -> DataFrame | None:
        """Scan for any uncached `patterns` and return all cached results.

        `patterns` should be materialized. Returns None if no pattern has been requested yet.
        """
        if self.rows is not None:
            patterns = patterns.join(
                self.rows.select("pattern").distinct(), "pattern", "left_anti"
            )
        if bloom_filter := _BloomFilter(patterns, "pattern"):
            new_rows = self.scan(self.texts, bloom_filter).join(
                patterns, "pattern", "left_semi"
            )
            new_rows = materialize(new_rows, "pattern-scan")
            self.rows = (
                new_rows if self.rows is None else self.rows.unionByName(new_rows)
            )
        return self.rows


def _find_seed_mentions(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the edges for token sequences that match a seed's `value`."""

    def hash_seeds(slots: _CandidateSlots, batch: pa.RecordBatch) -> dict:
        starts = slots.offsets[:-1]
        stops = slots.offsets[1:]
        instances = hash_token_ranges(
            np.append(slots.tokens, np.uint64(0)), starts, stops
        )
        return {"instance": instances, "length": stops - starts, "kind": batch["kind"]}

    seed_texts = seeds.select(F.col("value").alias("text"), "kind").dropna()
    hashed_seeds = _scan_texts(
        seed_texts, hash_seeds, "instance long, length long, kind string"
    ).where("length > 0")
    hashed_seeds = hashed_seeds.groupBy("instance", "length").agg(
        F.min("kind").alias("kind")
    )
    hashed_seeds = materialize(hashed_seeds.withColumn("score", F.lit(1.0)), "seeds")
    return _find_mentions(
        texts,
        hashed_seeds.drop("length"),
        collect_sorted_distinct(hashed_seeds, "length"),
    )


# Bootstrapping


@dataclass(frozen=True)
class BootstrapRules:
    """Parameters for trusting patterns and scoring the instances they extract.

    Attributes:
        min_confidence: Minimum confidence for a pattern to be trusted. Confidence is the top kind's
            share of the scores of all distinct instances the pattern matches in the corpus. Unknown
            instances count as negatives with half weight, so a common word is not trusted no matter
            how many seeds follow it.
        doubt: Smoothing pseudocount of full-weight negatives, so that a few chance matches are not
            enough to trust a pattern.
        decay: Caps the score of an instance found in round `n` at `decay ** n`, so bootstrapping
            converges before semantic drift sets in.
        min_trusted_share: Minimum fraction of a single word's or number's patterns that must be
            trusted for it to count as an identifier. For example, `me` is flagged in `write to me`
            but nowhere else.
        max_rounds: Maximum number of rounds. By default, runs until no new instances are found.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    decay: float = 0.95
    min_trusted_share: float = 0.05
    max_rounds: int | None = None

    def confidence(self, n_instances: Column) -> Column:
        return F.round(
            F.col("support") / ((F.col("total") + n_instances) / 2 + self.doubt), 9
        )

    def trusts(self, n_instances: Column) -> Column:
        return self.confidence(n_instances) >= self.min_confidence


def _best_kind(score: str) -> Column:
    """Return an aggregate that selects the highest-scoring kind, breaking ties alphabetically."""
    return F.min(F.struct(-F.round(score, 9), "kind"))["kind"].alias("kind")


def _find_supported_patterns(mentions: DataFrame, rules: BootstrapRules) -> DataFrame:
    """Return the patterns that meet the confidence threshold when only known instances count."""
    return (
        mentions.dropna(subset="pattern")
        .select("pattern", "instance", "kind", "score")
        .distinct()
        .groupBy("pattern", "kind")
        .agg(F.sum("score").alias("score"), F.count("*").alias("n_known"))
        .groupBy("pattern")
        .agg(
            _best_kind("score"),
            F.max("score").alias("support"),
            F.sum("score").alias("total"),
            F.sum("n_known").alias("n_known"),
        )
        .where(rules.trusts(F.col("n_known")))
    )


def _score_instances(extracted: DataFrame, max_score: float) -> DataFrame:
    """Assign each instance a `kind` and `score`, the capped noisy-OR of its pattern confidences."""
    return (
        extracted.select("instance", "pattern", "kind", "confidence")
        .distinct()
        .groupBy("instance", "kind")
        .agg(F.round(1 - F.product(1 - F.col("confidence")), 9).alias("chance"))
        .groupBy("instance")
        .agg(
            _best_kind("chance"),
            F.least(F.max("chance"), F.lit(max_score)).alias("score"),
        )
    )


def _drop_common_words(
    mentions: DataFrame, trusted_patterns: DataFrame, rules: BootstrapRules
) -> DataFrame:
    common_words = (
        mentions.where(F.col("is_plain") & F.isnotnull("pattern"))
        .select("instance", "pattern")
        .distinct()
        .join(trusted_patterns, "pattern", "left")
        .groupBy("instance")
        .agg((F.count("confidence") / F.count("*")).alias("share"))
        .where(F.col("share") < rules.min_trusted_share)
    )
    common_words = materialize(common_words, "ordinary-words")
    return materialize(mentions.join(common_words, "instance", "left_anti"), "mentions")


def bootstrap_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rules: BootstrapRules = BootstrapRules(),
) -> DataFrame:
    """Return one row per personal data span, with `start`, `end`, `kind`, `score` and `seed_kind`.

    Texts are keyed by `doc_id` and `text_hash`. Seeds have a score of 1 and consist of the rule
    matches plus any `seeds` supplied as `value` and `kind` columns. Only rule matches have a
    non-null `seed_kind`. The spans cover all seed mentions, all matches of trusted patterns, and
    the other mentions of those matched instances. Ties between kinds are broken alphabetically.
    """
    texts = docs.where(F.isnotnull("text")).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    mentions = materialize(_find_rule_matches(texts), "matches")
    mentions = mentions.withColumns({"kind": F.col("seed_kind"), "score": F.lit(1.0)})
    if seeds is not None:
        mentions = mentions.unionByName(_find_seed_mentions(texts, seeds))

    cardinality_cache = _PatternScanCache(texts, _estimate_pattern_cardinality)
    match_cache = _PatternScanCache(texts, _find_pattern_matches)
    pattern_matches = mentions.limit(0)
    for round_no in islice(count(1), rules.max_rounds):
        supported_patterns = materialize(
            _find_supported_patterns(mentions, rules), "supported-patterns"
        )
        if (estimates := cardinality_cache.covering(supported_patterns)) is None:
            break
        # Estimates have about 9% error, so halving them avoids pruning a trustworthy pattern.
        candidate_patterns = supported_patterns.join(estimates, "pattern").where(
            rules.trusts(F.col("estimate") / 2)
        )
        if (
            edges := match_cache.covering(
                materialize(candidate_patterns, "plausible-patterns")
            )
        ) is None:
            break
        cardinalities = edges.groupBy("pattern").agg(
            F.count_distinct("instance").alias("n")
        )
        trusted_patterns = materialize(
            supported_patterns.join(cardinalities, "pattern")
            .where(rules.trusts(F.col("n")))
            .select(
                "pattern", "kind", rules.confidence(F.col("n")).alias("confidence")
            ),
            "trusted-patterns",
        )
        seen_instances = (
            mentions.select("instance")
            .union(pattern_matches.select("instance"))
            .distinct()
        )
        extracted = materialize(
            edges.join(trusted_patterns, "pattern").join(
                seen_instances, "instance", "left_anti"
            ),
            "extracted",
        )
        if extracted.isEmpty():
            break
        new_instances = materialize(
            _score_instances(extracted, rules.decay**round_no), "discovered"
        )
        new_matches = extracted.drop("kind", "confidence").join(
            new_instances, "instance"
        )
        pattern_matches = pattern_matches.unionByName(new_matches)
        new_mentions = _drop_common_words(
            _find_mentions(texts, new_instances), trusted_patterns, rules
        )
        mentions = mentions.unionByName(new_mentions)
    span_columns = ["doc_id", "text_hash", "start", "end", "kind", "score", "seed_kind"]
    return mentions.unionByName(pattern_matches).select(*span_columns).distinct()


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rules: BootstrapRules = BootstrapRules(),
) -> DataFrame:
    """Add `spans`, a sorted array of personal data spans (`start`, `end`, `kind`, `is_base`).

    Offsets are zero-based code point positions with an exclusive end. Base spans are `BASE_RULES`
    matches, and those of different kinds may overlap. The rest come from `bootstrap_personal_data`.

    Null or empty texts have no spans. All rows and other columns are preserved, including duplicate
    rows and rows with a null `doc_id`. An existing `spans` column is overwritten.
    """
    is_base = F.coalesce(F.col("seed_kind").isin(*BASE_RULES), F.lit(False)).alias(
        "is_base"
    )
    doc_spans = materialize(
        bootstrap_personal_data(docs, seeds, rules)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "end", "kind", is_base))
            ).alias("spans")
        ),
        "spans",
    )
    # Put the hash in its own column so Spark can prune `text` from the join if it is unused later.
    hashed_docs = docs.withColumn("spans", F.xxhash64("text")).alias("doc")
    join_condition = [
        F.col("doc.doc_id").eqNullSafe(F.col("found.doc_id")),
        F.col("doc.spans") == F.col("found.text_hash"),
    ]
    return hashed_docs.join(doc_spans.alias("found"), join_condition, "left").select(
        *(f"doc.`{name}`" for name in docs.drop("spans").columns),
        F.coalesce("found.spans", F.array()).alias("spans"),
    )


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rules: BootstrapRules = BootstrapRules(),
) -> DataFrame:
    """Replace personal data in `text` with a placeholder for its kind, such as `[EMAIL]`.

    All rows and other columns are preserved, and null texts stay null. Overlapping spans are merged
    and masked with the kind of the first span.

    Shuffling text is expensive, so the regex rules are reapplied map-side. Only texts that may have
    learned spans are joined with the bootstrap results.
    """
    doc_spans = materialize(
        bootstrap_personal_data(docs, seeds, rules)
        .where(F.isnull("seed_kind"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "end", "kind")).alias("spans")),
        "learned-spans",
    )
    bloom_filter = _BloomFilter(doc_spans, "text_hash")

    @F.arrow_udf("text string, is_suspect boolean")
    def mask_texts(
        texts: pa.Array, text_hashes: pa.Array, learned_spans: pa.Array
    ) -> pa.Array:
        spans = [
            [tuple(span.values()) for span in row or []]
            for row in learned_spans.to_pylist()
        ]
        for index, text in _prefilter_texts(texts):
            spans[index] += [span for span in _find_candidate_spans(text) if span[2]]
        replacements = [
            [(*span, f"[{kind.upper()}]") for *span, kind in sorted(row)]
            for row in spans
        ]
        masked_texts = replace_spans(
            texts, pa.array(replacements, pa.list_(_MASK_TYPE))
        )
        needs_join = bloom_filter.passes(text_hashes.to_numpy())
        return pa.StructArray.from_arrays(
            [masked_texts, needs_join], ["text", "is_suspect"]
        )

    # Mark the UDF nondeterministic so it runs once for both fields, in one Python worker per task.
    row = F.col("row")
    mask_texts = mask_texts.asNondeterministic()
    null_spans = F.lit(None).cast(doc_spans.schema["spans"].dataType)
    rows = docs.select(F.struct("*").alias("row"))
    text_hash = F.xxhash64(row["text"])
    rows = rows.withColumn("masked", mask_texts(row["text"], text_hash, null_spans))
    if bloom_filter:
        join_condition = [
            row["doc_id"].eqNullSafe(F.col("doc_id")),
            text_hash == F.col("text_hash"),
        ]
        rows = (
            materialize(rows.where("masked.is_suspect").select("row"), "suspects")
            .join(doc_spans, join_condition, "left")
            .select("row", mask_texts(row["text"], text_hash, "spans").alias("masked"))
            .union(rows.where(~F.col("masked.is_suspect")))
        )
    return rows.select(row.withField("text", F.col("masked.text")).alias("row")).select(
        "row.*"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule match counts by kind, a checksum of the matches, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def build_sort_key(span: Column) -> Column:
        rule_order = F.array_position(F.lit(list(BASE_RULES)), span["kind"])
        label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return F.struct(rule_order == 0, rule_order, span["kind"], span["start"], label)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, build_sort_key))["text"], ","
        )

    return find_personal_data(docs).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in BASE_RULES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
