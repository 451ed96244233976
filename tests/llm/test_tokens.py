"""Check encoding, decoding and counting against the tokenizer libraries run on unsplit texts."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from string import ascii_lowercase

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from roamtrace.llm import tokens
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return edge-case texts plus random mixes of their characters, whitespace and Unicode."""
    rng = random.Random(1)
    whitespace = " " * 90 + "\n\r\t" * 10 + "\u180e\u2028\ufeff"
    fragments = [
        *"".join(EDGE_CASE_TEXTS[2:-2]),
        *whitespace,
        "<|endoftext|>",
        "the",
        "ing",
        "'s",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_500)
    ]
    code_points = [*range(1, 0xD800), *range(0xE000, 0x20000)]
    unicode_texts = [
        "a ".join(map(chr, rng.choices(code_points, k=40))) for _ in range(300)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *unicode_texts,
        "".join(rng.choices("etaoin", k=5_000)),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("merge_bytes", [60, 2**16])
def test_encoding_and_decoding_match_reference(spark, texts, name, merge_bytes):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoded = tokens.encode(
        make_documents(spark, texts), get_tokenizer_path(name), 20_000, merge_bytes
    )
    actual = collect_sorted_rows(
        tokens.decode(encoded, get_tokenizer_path(name)),
        "doc_id",
        "token_ids",
        "decoded",
    )
    for text, (_, ids, decoded) in zip(texts, actual, strict=True):
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(
            text
        )
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert name.startswith("word") or decoded == (text or "")


def test_encode_and_decode_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(random.Random(3).choices(ascii_lowercase, k=100_000)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "token_ids", "decoded"
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokens.DEFAULT_TOKENIZER))
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (n, ids, tokenizer.decode(ids, False), "theirs")
        for n, ids in enumerate(encoded)
    ]
    result = tokens.encode_and_decode(docs.union(docs))
    assert collect_sorted_rows(
        result, "doc_id", "token_ids", "decoded", "a.b c"
    ) == sorted(expected * 2)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_very_long_words_match_unsplit_encoding(spark, name):
    rng = random.Random(2)
    alphabets = [
        "ab",
        "aaah",
        "=-",
        "!?.",
        "日本語の한",
        ascii_lowercase,
        ["the", "ing", "nation"],
    ]
    words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (*range(20, 200, 3), 5_000)
    ]
    words += [
        prefix + unit * 20_000
        for prefix in ("", "b", "qzb")
        for unit in ("a", "ha", "abc")
    ]
    words.append("".join(rng.choices(ascii_lowercase, k=500_000)))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    actual = collect_sorted_rows(
        tokens.encode(make_documents(spark, words), get_tokenizer_path(name)),
        "doc_id",
        "token_ids",
    )
    for word, (_, ids) in zip(words, actual, strict=True):
        assert ids == tokenizer.encode(word, add_special_tokens=False).ids, word[:200]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference(spark, texts, name):
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    else:
        encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    result = tokens.count_tokens(
        make_documents(spark, texts), get_tokenizer_path(name), 20_000, 500
    )
    expected = [(n, len(encode(text or ""))) for n, text in enumerate(texts)]
    assert collect_sorted_rows(result, "doc_id", "n_tokens") == expected


def test_texts_without_spaces_are_split_at_safe_delimiters():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))

    def split_text(text: str) -> list[str]:
        delimiters = tokens._detect_word_delimiters(tokenizer)
        unique_segments, indices, _ = tokens._split_at_word_boundaries(
            pa.array([text]), delimiters
        )
        return unique_segments.take(indices).to_pylist()

    text = "句読点。\n日本語\u3000\none\ttwo"
    assert split_text(text) == ["句読点。", "\n日本語\u3000\none", "\ttwo"]
    tokenizer.pre_tokenizer = Split(Regex(r"\w+|[^\w\s]+[\r\n]*|\s+"), "isolated")
    assert split_text(text) == ["句読点。\n日本語\u3000\none", "\ttwo"]


def test_decoding_skips_invalid_token_ids(spark):
    df = spark.createDataFrame(
        [([64, None, -1, 10**9, 65],), (None,)], "token_ids array<int>"
    )
    assert collect_sorted_rows(tokens.decode(df), "decoded") == [("",), ("a b",)]


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a b"]), "token_ids", "decoded", "n_tokens"
    )
    result = tokens.count_tokens(tokens.decode(tokens.encode(docs.union(docs))))
    assert result.columns == docs.columns
    assert (
        collect_sorted_rows(result, "n_tokens", "decoded", "a.b c")
        == [(2, "a</w> b</w>", "theirs")] * 2
    )


@pytest.mark.parametrize("texts", [[], [None, ""], [" "]])
def test_handles_inputs_without_tokens(spark, texts):
    result = tokens.count_tokens(
        tokens.decode(tokens.encode(make_documents(spark, texts)))
    )
    assert collect_sorted_rows(result, "n_tokens", "token_ids", "decoded") == [
        (0, [], "")
    ] * len(texts)


def test_jobs_match_reference_on_sample_documents(spark, data_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokens.DEFAULT_TOKENIZER))
    digests, counts = [], []
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for doc_id, text in collect_sorted_rows(docs, "doc_id", "text"):
        ids = tokenizer.encode(text).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
    assert collect_sorted_rows(tokens.encoding_digests(spark, data_dir)) == digests
    assert collect_sorted_rows(tokens.token_counts(spark, data_dir)) == counts
