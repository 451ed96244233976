"""Byte-pair encoding (BPE), decoding and token counting with a pretrained vocabulary.

All three run as row-wise Arrow UDFs, so no shuffle is needed. Each task processes texts in batches
of similar byte size and splits them into *segments* at boundaries that no token crosses. Most
segments are single words, so they are deduplicated and tokenized once per batch.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Replace
from tokenizers.pre_tokenizers import ByteLevel, Split

from roamtrace.llm.words import (
    SPACE,
    slice_by_byte_size,
    expand_ranges,
    lengths_to_offsets,
    to_utf8_buffer,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Cap the tokenizer file size, since the tokenizer is sent to every task.
MAX_TOKENIZER_BYTES = 64 * 2**20

# Code points for non-ASCII whitespace, zero-width characters and the SentencePiece whitespace
# marker.
_INVISIBLE_CODE_POINTS = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x2010),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
    0xFEFF,
]

# Default pre-tokenization regex for byte-level tokenizers that do not define their own.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# This byte never occurs in valid UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"

_NO_MERGE = np.iinfo(np.int32).max

_ENCODE_BYTES = 8 * 2**20
_MERGE_BYTES = 2**16
_PART_BYTES = 64
_DECODE_ROWS = 256


def _resolve_tokenizer_path(tokenizer_path: str | None) -> Path:
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return path


def _detect_word_delimiters(tokenizer: Tokenizer) -> bytes:
    """Return which of tab, line feed and carriage return the tokenizer treats as word delimiters.

    Some tokenizers attach a line feed to preceding punctuation, so each candidate is tested after
    a letter, a digit and a punctuation mark.
    """
    if tokenizer.pre_tokenizer is None:
        return b""

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    return "".join(
        sep
        for sep in "\t\n\r"
        if all(
            pre_tokenize(f"{char}{sep}a")
            == pre_tokenize(char) + pre_tokenize(f"{sep}a")
            for char in "a1."
        )
    ).encode()


def _visible_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes in visible characters, right-padded with two False values."""
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    lead_positions = np.flatnonzero(padded >= 0xC0)
    first, second, third = (
        padded[lead_positions + n].astype(np.int32) for n in range(3)
    )
    is_two_byte = first < 0xE0
    high_bits = (first & 0x1F) << 6 | second & 0x3F
    invisible = np.isin(
        np.where(is_two_byte, high_bits, high_bits << 6 | third & 0x3F),
        _INVISIBLE_CODE_POINTS,
    )
    visible = padded > SPACE
    visible[expand_ranges(lead_positions[invisible], 3 - is_two_byte[invisible])] = (
        False
    )
    return visible


def _split_at_word_boundaries(
    texts: pa.Array, delimiters: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts wherever a visible character is followed by a delimiter or a single space.

    These boundaries start a new word and normalisation does not cross them, so segments can be
    tokenized independently. A text with no boundary is a single segment. Returns the unique
    segments, each segment's dictionary index, and the offset of each text's first segment.
    """
    data, byte_offsets = to_utf8_buffer(texts)
    visible = _visible_byte_mask(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[byte_offsets] = True
    candidates = np.flatnonzero(data <= SPACE)
    is_single_space = (
        (data[candidates] == SPACE)
        & visible[candidates + 1]
        & ~is_boundary[candidates + 1]
    )
    is_boundary[
        candidates[
            visible[candidates - 1]
            & (is_single_space | np.isin(data[candidates], list(delimiters)))
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    dict_encoded = segments.dictionary_encode()
    return (
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        np.searchsorted(boundaries, byte_offsets),
    )


def _build_byte_alphabet() -> str:
    """Map all 256 bytes to vocabulary characters: visible bytes as is, the rest from U+0100 up."""
    visible = set(ByteLevel.alphabet())
    substitutes = map(chr, count(256))
    return "".join(
        chr(byte) if chr(byte) in visible else next(substitutes) for byte in range(256)
    )


class _PreTokenizer:
    """Normalises segments and splits them into words and special tokens by a tokenizer's rules."""

    def __init__(self, tokenizer: Tokenizer, description: dict):
        config = description["pre_tokenizer"] or {}
        match config.get("pretokenizers", [config]):
            case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
                pattern = _BYTE_LEVEL_SPLIT_PATTERN
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ]:
                pass
            case _:
                raise ValueError(
                    "Only byte-level tokenizers with a word pattern are supported"
                )
        self.normalizer = tokenizer.normalizer
        self.pattern = regex.compile(pattern)
        special_tokens = sorted(
            (token["content"] for token in description["added_tokens"]), reverse=True
        )
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        # Find letters and digits missing from the older Unicode tables used by `tokenizers`.
        known_char_remover = Replace(Regex(r"[\p{L}\p{N}]+"), "")
        all_chars = "".join(map(chr, range(0x40000)))
        self.too_new = set(
            known_char_remover.normalize_str(
                regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
            )
        )

    def __call__(self, segments: list[str]) -> list[list[bytes]]:
        """Split each segment into words, prefixing special tokens with `_SPECIAL_TOKEN_MARKER`."""
        joined = "\0".join(segments)
        if joined.count("\0") >= len(segments) or self.specials.search(joined):
            return [self._split_unusual(segment) for segment in segments]
        find_words = self._word_finder(joined)
        normalised = self._normalise(joined).split("\0")
        return [list(map(str.encode, find_words(segment))) for segment in normalised]

    def _split_unusual(self, segment: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self.specials.split(segment)):
            if index % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                words += map(str.encode, self._word_finder(part)(self._normalise(part)))
        return words

    def _normalise(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def _word_finder(self, text: str) -> Callable[[str], list[str]]:
        """Return the faster `regex` splitter, or the `tokenizers` one if they differ on `text`."""
        if self.too_new.isdisjoint(text):
            return self.pattern.findall
        splitter = Split(Regex(self.pattern.pattern), "removed", invert=True)
        return lambda segment: [word for word, _ in splitter.pre_tokenize_str(segment)]


class _BytePairModel:
    """A byte-level BPE model with its vocabulary and merge rules stored as arrays."""

    def __init__(self, path: Path):
        tokenizer = Tokenizer.from_file(str(path))
        description = json.loads(tokenizer.to_str())
        model = description["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(f"{path} is not a plain BPE tokenizer")
        self.split = _PreTokenizer(tokenizer, description)
        self.breaks = _detect_word_delimiters(tokenizer)
        self.special_ids = {
            _SPECIAL_TOKEN_MARKER + token["content"].encode(): token["id"]
            for token in description["added_tokens"]
        }

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _build_byte_alphabet()
        self.inner_ids = np.array([vocabulary[byte] for byte in alphabet], np.int32)
        self.final_ids = np.array(
            [vocabulary[byte + suffix] for byte in alphabet], np.int32
        )
        left_ids, right_ids, self.merged_ids = np.array(
            [
                (vocabulary[a], vocabulary[b], vocabulary[a + b])
                for a, b in model["merges"]
            ]
        ).T
        ranks = np.arange(len(left_ids))
        creation_ranks = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_ranks, self.merged_ids, ranks)
        if np.any(
            np.maximum(creation_ranks[left_ids], creation_ranks[right_ids]) >= ranks
        ):
            raise ValueError(f"{path} has merges that use a symbol before it is made")
        keys = left_ids << 32 | right_ids
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = order.astype(np.int32)

    def encode(self, texts: pa.Array, merge_bytes: int) -> pa.ListArray:
        """Return the token ids for each text."""
        segments, indices, segment_offsets = _split_at_word_boundaries(
            texts, self.breaks
        )
        ids = self._encode_pieces(segments, merge_bytes).take(indices)
        return pa.ListArray.from_arrays(ids.offsets.take(segment_offsets), ids.values)

    def _encode_pieces(self, segments: pa.Array, merge_bytes: int) -> pa.ListArray:
        """Return the token ids for each segment, encoding each unique word only once."""
        word_batches = [
            pa.array(
                self.split(segments[batch_slice].to_numpy(False).tolist()),
                pa.list_(pa.binary()),
            )
            for batch_slice in slice_by_byte_size(segments, merge_bytes)
        ]
        words = pa.chunked_array(word_batches, pa.list_(pa.binary())).combine_chunks()
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary
        encoded = [
            self._encode_words(unique_words[batch_slice])
            for batch_slice in slice_by_byte_size(unique_words, merge_bytes)
        ]
        ids_by_word = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        ids = ids_by_word.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(words)
        symbols = self.inner_ids[data]
        symbols[offsets[1:] - 1] = self.final_ids[data[offsets[1:] - 1]]
        token_mask = self._merge_in_parts(symbols, offsets)
        for word_index in np.flatnonzero(
            data[offsets[:-1]] == _SPECIAL_TOKEN_MARKER[0]
        ):
            symbols[offsets[word_index]] = self.special_ids[words[word_index].as_py()]
            token_mask[offsets[word_index] + 1 : offsets[word_index + 1]] = False
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_mask)[offsets], symbols[token_mask]
        )

    def _merge_in_parts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply `_merge` in chunks, avoiding thousands of full passes over a very long word.

        Long words are split into chunks that are merged independently. The result matches merging
        the whole word if the two tokens at each split stay separate when re-encoded as a pair.
        Otherwise the split is dropped and the adjacent chunks are re-merged as one. In a run like
        "baaaa" this just invalidates the next split, so each retry drops splits in a wider `radius`.
        """
        n_splits = (np.diff(offsets) - 1) // _PART_BYTES
        split_indices = expand_ranges(np.ones_like(n_splits), n_splits)
        splits = np.repeat(offsets[:-1], n_splits) + _PART_BYTES * split_indices
        unmerged, radius = symbols.copy(), 0
        token_mask = self._merge(symbols, np.diff(np.sort(np.append(offsets, splits))))
        while len(splits) and len(
            invalid_splits := self._crossed_cuts(unmerged, token_mask, splits)
        ):
            lower, upper = np.searchsorted(
                invalid_splits, [splits - radius, splits + radius + 1]
            )
            dropped_splits = splits[lower < upper]
            splits = splits[lower == upper]
            chunk_offsets = np.sort(np.append(offsets, splits))
            chunk_indices = (
                np.unique(np.searchsorted(chunk_offsets, dropped_splits)) - 1
            )
            lengths = np.diff(chunk_offsets)[chunk_indices]
            positions = expand_ranges(chunk_offsets[chunk_indices], lengths)
            retry_symbols = unmerged[positions]
            token_mask[positions] = self._merge(retry_symbols, lengths)
            symbols[positions] = retry_symbols
            radius = 4 * radius + _PART_BYTES
        return token_mask

    def _crossed_cuts(
        self, unmerged: np.ndarray, token_mask: np.ndarray, splits: np.ndarray
    ) -> np.ndarray:
        """Return the splits that a merge would cross if the two adjacent tokens were re-encoded."""
        token_starts = np.flatnonzero(np.append(token_mask, True))
        right_indices = np.searchsorted(token_starts, splits)
        starts = token_starts[right_indices - 1]
        lengths = token_starts[right_indices + 1] - starts
        pair_token_mask = self._merge(unmerged[expand_ranges(starts, lengths)], lengths)
        return splits[
            ~pair_token_mask[lengths_to_offsets(lengths)[:-1] + splits - starts]
        ]

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up each symbol pair's merge rank by binary search over the sorted pair keys."""
        keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.minimum(
            np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1
        )
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge the flattened `symbols` of many words in place and return a mask of token starts.

        Each iteration merges all occurrences of the lowest-ranked pair in each word. `positions`
        indexes the symbols of unfinished words; `ranks` holds the rank of the pair starting at each.
        """
        token_mask = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(positions):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != _NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            pair_starts = np.flatnonzero(
                (ranks == np.repeat(min_ranks, lengths)) & is_active
            )

            # When pairs overlap, as in "aaaa", merge every other pair starting from the left.
            run_starts = np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
            pair_starts = pair_starts[
                (pair_starts - np.maximum.accumulate(run_starts)) % 2 == 0
            ]

            symbols[positions[pair_starts]] = self.merged_ids[ranks[pair_starts]]
            token_mask[positions[pair_starts + 1]] = is_active[pair_starts + 1] = False
            ranks[pair_starts] = ranks[pair_starts - 1] = -1
            lengths = (lengths - np.diff(np.searchsorted(pair_starts, offsets)))[
                has_merge
            ]
            positions = positions[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale] = self._ranks(
                symbols[positions[stale]], symbols[positions[stale + 1]]
            )
        return token_mask


class _Decoder:
    """Decodes token ids to text using a tokenizer's vocabulary."""

    def __init__(self, path: Path):
        description = json.loads(path.read_bytes())
        decoder_type = (description.get("decoder") or {}).get("type")
        vocabulary = description["model"]["vocab"]
        if decoder_type == "ByteLevel":
            char_to_byte = {
                ord(character): byte
                for byte, character in enumerate(_build_byte_alphabet())
            }
            tokens_by_id = {
                token_id: text.translate(char_to_byte).encode("latin-1")
                for text, token_id in vocabulary.items()
            }
        elif decoder_type is None:
            tokens_by_id = {
                token_id: text.encode() for text, token_id in vocabulary.items()
            }
        else:
            raise ValueError(f"The decoder {decoder_type} is not supported")
        tokens_by_id |= {
            token["id"]: token["content"].encode()
            for token in description["added_tokens"]
        }
        # The last entry is a null sentinel for all out-of-vocabulary ids.
        self.spellings = pa.array(
            [tokens_by_id.get(token_id) for token_id in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )
        self.is_known = self.spellings.is_valid().to_numpy(zero_copy_only=False)
        self.separator = b"" if decoder_type else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = np.clip(
            id_lists.flatten().fill_null(-1).to_numpy(), -1, len(self.spellings) - 1
        )
        is_known = self.is_known[ids]
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        ]
        tokens = pa.ListArray.from_arrays(offsets, self.spellings.take(ids[is_known]))
        joined = pc.binary_join(tokens, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    batch_bytes: int = _ENCODE_BYTES,
    merge_bytes: int = _MERGE_BYTES,
) -> DataFrame:
    """Add a `token_ids` column with the BPE encoding of `text`, matching `tokenizers` output.

    The tokenizer must be a byte-level `.json` file that splits words at spaces. It defaults to
    `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`. No tokens are added, and there is no truncation or
    padding. Special token strings in the text map to their ids. Each task processes `batch_bytes`
    of text at a time and merges `merge_bytes` of unique words in one flat array.

    Null or empty text yields an empty list. All rows, including duplicates, and all other columns
    are preserved. An existing `token_ids` column is overwritten.
    """
    model = _BytePairModel(_resolve_tokenizer_path(tokenizer_path))

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_byte_size(texts, batch_bytes):
                yield model.encode(texts[row_slice], merge_bytes)

    return docs.withColumn("token_ids", encode_udf("text"))


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a `decoded` column with the text of `token_ids`, including special tokens.

    A byte-level decoder restores the original text, replacing invalid UTF-8 with U+FFFD. If the
    tokenizer has no decoder, the raw tokens are joined with spaces. Null and unknown ids are
    skipped, and a null list yields an empty string. All rows and other columns are preserved. An
    existing `decoded` column is overwritten.
    """
    decoder = _Decoder(_resolve_tokenizer_path(tokenizer_path))

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_ROWS):
                yield decoder.decode(id_lists[start : start + _DECODE_ROWS])

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Combine `encode` and `decode` in one UDF, using one Python worker per task instead of two."""
    path = _resolve_tokenizer_path(tokenizer_path)
    model = _BytePairModel(path)
    decoder = _Decoder(path)

    @F.arrow_udf("ids array<int>, text string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_byte_size(texts, _ENCODE_BYTES):
                id_lists = model.encode(texts[row_slice], _MERGE_BYTES)
                for start in range(0, len(id_lists), _DECODE_ROWS):
                    ids = id_lists[start : start + _DECODE_ROWS]
                    yield pa.StructArray.from_arrays(
                        [ids, decoder.decode(ids)], ["ids", "text"]
                    )

    result_struct = F.col("token_ids")
    return docs.withColumn("token_ids", round_trip_udf("text")).withColumns(
        {"token_ids": result_struct["ids"], "decoded": result_struct["text"]}
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    batch_bytes: int = 16 * 2**20,
    call_bytes: int = 2**15,
) -> DataFrame:
    """Add an `n_tokens` column with the token count of `text`, without storing the tokens.

    The tokenizer must be a `tokenizers` `.json` file or a SentencePiece `.model` file that splits
    words at spaces. It defaults to `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`. No tokens are added, and
    there is no truncation or padding. Each task processes `batch_bytes` of text at a time and
    passes `call_bytes` of unique segments per tokenizer call, so memory use does not depend on the
    distribution of text lengths.

    Null or empty text has a count of 0. All rows, including duplicates, and all other columns are
    preserved. An existing `n_tokens` column is overwritten.
    """
    path = _resolve_tokenizer_path(tokenizer_path)
    is_sentencepiece = path.suffix == ".model"
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if is_sentencepiece:
            processor = SentencePieceProcessor(model_proto=tokenizer_broadcast.value)
            delimiters = b""
        else:
            # Disable tokenizer parallelism by default, since Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(tokenizer_broadcast.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            delimiters = _detect_word_delimiters(tokenizer)

        def count_segment_tokens(segments: pa.Array) -> np.ndarray:
            lengths = np.zeros(len(segments), np.int64)
            for batch_slice in slice_by_byte_size(segments, call_bytes):
                strings = segments[batch_slice].to_numpy(zero_copy_only=False).tolist()
                if is_sentencepiece:
                    encodings = processor.encode(strings, num_threads=1)
                else:
                    encodings = tokenizer.encode_batch_fast(
                        strings, add_special_tokens=False
                    )
                lengths[batch_slice] = [len(encoding) for encoding in encodings]
            return lengths

        for texts in batches:
            for row_slice in slice_by_byte_size(texts, batch_bytes):
                segments, indices, segment_offsets = _split_at_word_boundaries(
                    texts[row_slice], delimiters
                )
                if is_sentencepiece:
                    # SentencePiece prepends a space, so drop the leading space left by each split.
                    lengths = count_segment_tokens(
                        pc.utf8_slice_codeunits(segments, 1)
                    )[indices]
                    first_segments = segment_offsets[segment_offsets < len(indices)]
                    lengths[first_segments] = count_segment_tokens(
                        segments.take(indices[first_segments])
                    )
                else:
                    lengths = count_segment_tokens(segments)[indices]
                yield pa.array(np.diff(lengths_to_offsets(lengths)[segment_offsets]))

    return docs.withColumn("n_tokens", count_tokens_udf("text"))


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document and return checksums for comparing runs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    round_trip_df = encode_and_decode(docs, tokenizer_path)
    id_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(id_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context `limit`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, tokenizer_path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
