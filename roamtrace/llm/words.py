"""Vectorised word splitting and hashing for Arrow string arrays.

Everything here runs on executors. A batch of texts is a single UTF-8 buffer, and its words are
arrays of start and end offsets into that buffer. Null texts are treated as empty strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# `bytes.translate` tables that map word delimiters to spaces.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LETTERS_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)

# Unicode scripts written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE = 0xD1342543DE82EF95
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_byte_size(texts: pa.Array, max_bytes: int = 2**20) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes` of text. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(sizes + 1)
    start = 0
    while start < len(texts):
        candidate_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(candidate_stop, start + 1)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.asarray(lengths).cumsum(dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets, including the final end offset."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Pad each `UNSPACED_SCRIPT_PATTERN` character with spaces to make it a separate word."""
    return pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    positions = 8 * np.arange(offsets[-1]) + np.repeat(
        starts - 8 * offsets[:-1], block_counts
    )
    remaining = np.repeat(ends, block_counts) - positions
    values = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        mix64(values + remaining.view(np.uint64) * _GOLDEN_RATIO), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[offsets])


def hash_token_ranges(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each token range."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(tokens), base, np.uint64))
        for base in (_HASH_BASE, _INVERSE_HASH_BASE)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(tokens.view(np.uint64) * powers))
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts split into words.

    Attributes:
        data: UTF-8 bytes, with delimiters replaced by spaces and a space appended to each text.
        text_starts: Start offset of each text in `data`.
        starts, ends: Start and end offsets of each word in `data`.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> WordBatch:
        """Translate the texts' bytes with `table` and split on spaces."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        raw, byte_offsets = to_utf8_buffer(terminated)
        data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_offsets[:-1], starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @classmethod
    def folded(cls, texts: pa.Array, table: bytes = ALPHANUMERIC_TABLE) -> WordBatch:
        """Split texts in any script into lowercase words, stripping punctuation and symbols."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
        return cls.split(pc.utf8_lower(cleaned), table)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        offsets = pa.py_buffer(lengths_to_offsets(self.ends - self.starts))
        content = pa.py_buffer(self.data[self.data != SPACE])
        return pa.LargeStringArray.from_buffers(len(self.starts), offsets, content)

    def code_point_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        continuations = np.flatnonzero(self.data.view(np.int8) < -64)
        word_indices = np.searchsorted(self.starts, continuations) - 1
        prior_continuations = lengths_to_offsets(
            np.bincount(word_indices, minlength=len(self.starts))
        )
        base_offsets = np.repeat(
            self.text_starts - prior_continuations[self.offsets[:-1]], self.counts
        )
        return (
            self.starts - prior_continuations[:-1] - base_offsets,
            self.ends - prior_continuations[1:] - base_offsets,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every `width`-word shingle and each text's offset into the hashes."""
        word_hashes = hash_ranges(self.data, self.starts, self.ends)
        hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes = hashes * _GOLDEN_RATIO + word_hashes[offset : offset + len(hashes)]
        counts = np.maximum(self.counts - width + 1, 0)
        return mix64(
            hashes[expand_ranges(self.offsets[:-1], counts)]
        ), lengths_to_offsets(counts)


class PostingsIndex:
    """A hash index over entries that may share a key."""

    def __init__(self, keys: np.ndarray):
        self._entries = np.argsort(keys, kind="stable")
        unique_keys, self._counts = np.unique(keys, return_counts=True)
        self._keys, self._offsets = pd.Index(unique_keys), lengths_to_offsets(
            self._counts
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching `keys` and their slots in the index."""
        slots = self._keys.get_indexer(keys)
        match_positions = np.flatnonzero(slots >= 0)
        return match_positions, slots[match_positions]

    def entries(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry indices for `slots` and the entry count per slot."""
        counts = self._counts[slots]
        return self._entries[expand_ranges(self._offsets[slots], counts)], counts


def replace_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Replace spans in each text, given as sorted (`start`, `end`, `replacement`) structs.

    Overlapping spans are merged and use the first span's replacement.
    """
    needs_edit = pc.and_(
        texts.is_valid(), pc.greater(span_lists.value_lengths().fill_null(0), 0)
    )
    edited = []
    for text, spans in zip(texts.filter(needs_edit), span_lists.filter(needs_edit)):
        text, parts, cursor = text.as_py(), [], 0
        for span in spans.as_py():
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        edited.append("".join(parts) + text[cursor:])
    return pc.replace_with_mask(texts, needs_edit, pa.array(edited, texts.type))
