from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roamtrace.llm import resampling
from roamtrace.llm.resampling import ResamplingRules
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    run_duckdb_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.made_up import make_dataframe


def reference_resample(
    rows: list[tuple], targets: list, rules: ResamplingRules
) -> Counter:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        sizes = range(1, rules.longest_gram + 1)
        ngrams = [
            words[n : n + size] for size in sizes for n in range(len(words) - size + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % rules.buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total, target_total = (
        counts.total() + rules.buckets for counts in (source_counts, target_counts)
    )
    scored = []
    for doc_id, text in rows:
        buckets = hash_ngrams(text)
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in buckets
        ]
        log_weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(
            hashlib.sha256(f"{rules.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        score = None if doc_id is None else log_weight + gumbel_noise
        scored.append((doc_id, len(tokenize(text)), len(ratios), log_weight, score))
    eligible = [
        row for row in scored if row[0] is not None and row[1] >= rules.min_words
    ]
    eligible.sort(key=lambda row: (-row[4], row[0]))
    selected = eligible[: rules.percent * len(eligible) // 100]
    unselected = [
        (*row, None) for row in (Counter(scored) - Counter(selected)).elements()
    ]
    return Counter([(*row, rank) for rank, row in enumerate(selected, 1)] + unselected)


def test_ranks_match_sql_on_sample_documents(spark, data_dir):
    expected = run_duckdb_sql(resampling.RESAMPLING_RANKS_SQL, data_dir)
    assert_same_rows(resampling.resampling_ranks(spark, data_dir), expected)


@pytest.mark.parametrize(
    "rules",
    [
        ResamplingRules(),
        ResamplingRules(3, buckets=97, min_words=0, percent=70, seed=1),
    ],
)
def test_resample_matches_reference_on_edge_case_rows(spark, rules):
    rng = random.Random(1)
    texts = [
        " ".join(generate_words(rng, rng.choice([19, 20, 21, 60]), "abcD_é9"))
        for _ in range(80)
    ]
    rows = [(n - 7, text) for n, text in enumerate(texts + EDGE_CASE_TEXTS)]
    rows += [*rows[:40], (None, texts[0] * 2)]
    targets = [*texts[:5], texts[0], None, ""]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows, "doc_id bigint, text string"),
        "rank",
        "score",
        "key",
    )
    result = resampling.resample(docs, make_documents(spark, targets), rules)
    assert Counter(collect_sorted_rows(result)) == reference_resample(
        rows, targets, rules
    )


def test_radix_sort_is_stable_across_blocks_ties_and_full_key_range(spark):
    rng = random.Random(2)
    leading_keys = [-(2**63), 2**63 - 1, -1, 0, 0, 0, 0, 0, 2**40, None]
    rows = [(n, rng.choice(leading_keys), rng.randrange(-3, 4)) for n in range(600)]
    df = with_conflicting_columns(
        make_dataframe(spark, rows, "n int, a bigint, b int"), "position", "row", "rank"
    )
    ranked = resampling.radix_rank(
        df, [F.col("a"), -F.col("b")], digit_bits=14, block_rows=37
    )
    sorted_rows = sorted(
        (row for row in rows if row[1] is not None), key=lambda r: (r[1], -r[2])
    )
    ranks = {row[0]: rank for rank, row in enumerate(sorted_rows, 1)}
    assert ranked.columns == df.columns
    assert collect_sorted_rows(ranked, "n", "rank") == [
        (n, ranks.get(n)) for n in range(600)
    ]


def test_equal_keys_get_consecutive_ranks(spark):
    ranked = resampling.radix_rank(spark.range(0, 9, 1, 3), [F.lit(5)], block_rows=2)
    assert collect_sorted_rows(ranked) == [(n, n + 1) for n in range(9)]


def test_samples_documents_similar_to_target(spark, tmp_path):
    rng = random.Random(3)
    topics = [generate_words(rng, 50) for _ in range(10)]
    docs = make_documents(
        spark, [rng.choices(topics[n % 10], k=40) for n in range(109)]
    )
    benchmark = make_documents(spark, [rng.choices(topics[9], k=400)])
    folder = write_corpus(tmp_path, documents=docs, benchmark=benchmark)
    sampled = resampling.resampled_documents(spark, folder)
    assert_same_rows(sampled, docs.where(F.col("doc_id") % 10 == 9))


def test_handles_empty_inputs(spark):
    empty_df = make_documents(spark, [])
    text = "word " * 30
    assert resampling.resample(empty_df, empty_df).isEmpty()
    result = resampling.resample(make_documents(spark, [text]), empty_df)
    assert Counter(collect_sorted_rows(result)) == reference_resample(
        [(0, text)], [], ResamplingRules()
    )
