"""All addresses, numbers and keys in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import count

import pytest
from pyspark.sql import functions as F

from roamtrace.llm import privacy
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + n % 2)) for n, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_matches(text: str) -> list[str]:
    rules = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, regex in rules.items()
        for match in re.finditer(regex, text)
        if is_valid(kind, match[0])
    ]


def check_report(spark, folder: str) -> None:
    texts = collect_sorted_rows(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"
    )
    report = collect_sorted_rows(privacy.personal_data_report(spark, folder))
    for (doc_id, text), (*actual, spans) in zip(texts, report, strict=True):
        expected_spans = reference_matches(text or "")
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in privacy.BASE_RULES
        ]
        assert actual == [
            doc_id,
            *counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        ], text
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans


def test_report_matches_reference_on_sample_documents(spark, data_dir):
    check_report(spark, data_dir)


def test_rules_match_reference_on_fuzzed_identifiers(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"..  --@@+(_%é😀\n٣",
        "a",
        "b.c",
        "1",
        "255",
        "256",
        "007",
        "1.2",
        "4111 1111",
        "+1 555",
    ]
    fragments += ["4111111111111111", "x@y.z", "10.0.0.1", "+4111111111119"]
    texts = [None, "", *("".join(rng.choices(fragments, k=14)) for _ in range(3_000))]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    check_report(spark, str(tmp_path))


def collect_discovered_identifiers(
    spark, texts: list[str], seeds=None, **options
) -> dict[str, str]:
    """Map each identifier found by bootstrapping, but not by the rules, to its kind."""
    matches = privacy.bootstrap_personal_data(
        make_documents(spark, texts), seeds, privacy.BootstrapRules(**options)
    )
    spans = collect_sorted_rows(
        matches.where(F.col("seed_kind").isNull()), "doc_id", "start", "end", "kind"
    )
    return {texts[doc_id][start:end]: kind for doc_id, start, end, kind in spans}


def test_bootstrap_discovers_identifiers_iteratively_from_seeds(spark):
    rng = random.Random(2)

    def pad_with_random_words(phrase: str) -> str:
        return " ".join([*generate_words(rng, 5), phrase, *generate_words(rng, 5)])

    local_numbers = [f"555-01{n:02d}" for n in range(10)]
    texts = [
        pad_with_random_words(f"Ring me on +44 20 7946 0{n:03d}") for n in range(60)
    ]
    texts += [pad_with_random_words(f"ring me on {number}") for number in local_numbers]
    texts += [
        pad_with_random_words(f"Tel: {number}")
        for number in [*local_numbers, "(030) 90 18 20"]
    ]
    texts += [
        pad_with_random_words(f"write to user{n}@mail.example") for n in range(20)
    ]
    texts += [
        pad_with_random_words("write to kim_1984"),
        pad_with_random_words("write to 221400"),
        pad_with_random_words("order +44 20 7946 0999"),
    ]
    texts += [pad_with_random_words(f"order {100_000 + n}") for n in range(30)]
    # Duplicate texts count only once toward a pattern's support.
    texts += ["lucky +44 20 7946 0998"] * 50 + ["lucky 123456"]

    first_round = {**dict.fromkeys(local_numbers, "phone"), "kim_1984": "email"}
    assert collect_discovered_identifiers(spark, texts, max_rounds=1) == first_round
    assert collect_discovered_identifiers(spark, texts) == {
        **first_round,
        "(030) 90 18 20": "phone",
    }


def test_custom_seeds_bootstrap_new_kind(spark):
    texts = [f"patient no. P-{1_000 + n}" for n in range(12)]
    seeds = [(text.split()[-1], "patient") for text in texts[:9]] + [
        (None, "x"),
        ("P-1011", None),
    ]
    actual = collect_discovered_identifiers(
        spark, texts, seeds=make_dataframe(spark, seeds, "value string, kind string")
    )
    assert actual == {text.split()[-1]: "patient" for text in texts}


def test_discovered_identifiers_are_masked_in_any_context(spark):
    texts = [f"write to user{n}@mail.example" for n in range(20)]
    docs = make_documents(
        spark, ["write to kim_1984", "KIM_1984 at 10.0.0.1, lee_1990", *texts]
    )
    masked = collect_sorted_rows(privacy.mask_personal_data(docs), "doc_id", "text")
    assert masked[:2] == [(0, "write to [EMAIL]"), (1, "[EMAIL] at [IP], lee_1990")]


def test_custom_seeds_match_regardless_of_format(spark):
    values = ["kim84", "kimberly_lee", "Émile  O'Neil", "42", "", "twice", "twice"]
    kinds = ["user", "user", "name", "room", "none", "b", "a"]
    seeds = make_dataframe(spark, zip(values, kinds), "value string, kind string")
    docs = make_documents(
        spark, ["😀 Kim84, (kimberly_lee) «ÉMILE O'NEIL» 42 421 twice", "kimberly"]
    )
    assert collect_sorted_rows(
        privacy.mask_personal_data(docs, seeds), "doc_id", "text"
    ) == [
        (0, "😀 [USER], ([USER]) «[NAME]» [ROOM] 421 [A]"),
        (1, "kimberly"),
    ]


def test_trusted_pattern_matches_any_token_without_propagating_common_words(spark):
    rng = random.Random(3)
    texts = ["write to kim84", "write to kimberly_lee", "write to zoe", "write to me"]
    texts += [
        "ask kimberly_lee or Zoe for me",
        " me ".join(generate_words(rng, 100, "xyz")),
    ]
    docs = make_documents(
        spark, texts + [f"write to user{n}@mail.example" for n in range(20)]
    )
    masked = [
        text
        for _, text in collect_sorted_rows(
            privacy.mask_personal_data(docs), "doc_id", "text"
        )
    ]
    assert masked[:6] == [
        *["write to [EMAIL]"] * 4,
        "ask [EMAIL] or [EMAIL] for me",
        texts[5],
    ]


def test_common_context_is_untrusted_regardless_of_seed_count(spark):
    seed_texts = [f"the user{n}@mail.example" for n in range(30)] + ["the model_x1234"]
    assert collect_discovered_identifiers(spark, seed_texts, max_rounds=1) == {
        "model_x1234": "email"
    }
    assert (
        collect_discovered_identifiers(
            spark, [*seed_texts, " the ".join(generate_words(random.Random(4), 500))]
        )
        == {}
    )


@pytest.mark.parametrize(("sketches_per_task", "rows_per_task"), [(50_000, 1), (1, 2)])
def test_pattern_sketches_bound_rows_per_task_and_estimate_cardinality(
    spark, monkeypatch, sketches_per_task, rows_per_task
):
    """A task that exceeds its sketch limit flushes after each of its two batches."""
    monkeypatch.setattr(privacy, "_SKETCHES_PER_TASK", sketches_per_task)
    cardinalities = {"at": 1, "by": 12, "of": 300, "the": 20_000}
    texts = [
        f"{word} {n}"
        for word, cardinality in cardinalities.items()
        for n in range(cardinality)
    ] * 2
    docs = (
        make_documents(spark, texts)
        .repartition(3)
        .withColumn("text_hash", F.xxhash64("text"))
    )
    seed_docs = make_documents(spark, [f"{word} 10.0.0.1" for word in cardinalities])
    edges = privacy._find_rule_matches(
        seed_docs.withColumn("text_hash", F.xxhash64("text"))
    )
    patterns = edges.dropna(subset="pattern")
    pattern_filter = privacy._BloomFilter(patterns, "pattern")
    assert privacy._build_pattern_sketches(
        docs, pattern_filter
    ).count() <= 3 * rows_per_task * len(cardinalities)
    estimates = (
        privacy._estimate_pattern_cardinality(docs, pattern_filter)
        .join(patterns, "pattern")
        .orderBy("doc_id")
    )
    assert [row.estimate for row in estimates.collect()] == pytest.approx(
        list(cardinalities.values()), rel=0.3
    )


def reference_bootstrap(
    pairs: list[tuple[str, str]], scores: dict[str, float]
) -> dict[str, float]:
    """Compute all instance scores, assuming one pattern per mention and a single kind."""
    for round_no in count(1):
        error_probs = defaultdict(lambda: 1.0)
        for pattern in {pattern for pattern, _ in pairs}:
            instances = {
                instance for pair_pattern, instance in pairs if pair_pattern == pattern
            }
            support = sum(scores.get(instance, 0) for instance in instances)
            if (confidence := support / ((support + len(instances)) / 2 + 2)) >= 0.7:
                for instance in instances - scores.keys():
                    error_probs[instance] *= 1 - confidence
        if not error_probs:
            return scores
        scores = scores | {
            candidate: min(1 - error_prob, 0.95**round_no)
            for candidate, error_prob in error_probs.items()
        }


def test_bootstrap_converges_on_long_chain_with_decaying_scores(spark):
    generations = [[f"u{n}@mail.example" for n in range(1_200)]]
    generations += [
        [f"id{size}x{n}" for n in range(size)] for size in (400, 120, 30, 3, 1)
    ]
    words = ["first", "second", "third", "fourth", "unsupported"]
    links = zip(words, generations, generations[1:])
    pairs = [
        (word, instance)
        for word, known, candidates in links
        for instance in known + candidates
    ]
    pairs += [
        ("also", instance) for instance in generations[0][:20] + generations[1][:2]
    ]
    expected = reference_bootstrap(pairs, dict.fromkeys(generations[0], 1.0))
    assert expected["id400x9"] > expected["id120x0"] > expected["id30x0"] > 0.7
    assert "id3x0" in expected and "id1x0" not in expected

    actual = collect_sorted_rows(
        privacy.bootstrap_personal_data(make_documents(spark, map(list, pairs))),
        "doc_id",
        "score",
    )
    assert {pairs[doc_id][1]: score for doc_id, score in actual} == pytest.approx(
        expected
    )


def test_kind_ties_are_broken_by_name(spark):
    texts = [f"host 10.0.0.{n}" for n in range(9)] + [
        f"call +44 20 7946 000{n}" for n in range(9)
    ]
    assert collect_discovered_identifiers(spark, [*texts, "host 777", "call 777"]) == {
        "777": "ip"
    }


def test_span_detection_handles_edge_case_rows(spark):
    texts = [
        "é a@b.example +4111111111119",
        "word " * 200_000 + "10.0.0.1",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "spans", "text_hash", "kind", "start"
    )
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    result = privacy.find_personal_data(docs)
    assert set(result.columns) == set(docs.columns) and result.count() == 3 * len(texts)
    spans = [
        (2, 13, "email"),
        (14, 28, "phone"),
        (15, 28, "card"),
        (10**6, 10**6 + 8, "ip"),
    ]
    assert collect_sorted_rows(
        result.select(F.inline("spans")), "start", "end", "kind"
    ) == sorted(spans * 3)


def test_masking_handles_edge_case_rows(spark):
    long_runs = [
        "1" * 300_000,
        "a." * 150_000 + "@",
        "+1 " * 100_000,
        "1 " * 150_000 + "x",
    ]
    texts = [
        "é a@b.example, 10.0.0.1 or +4111111111119 key=" + "ab12" * 10,
        *EDGE_CASE_TEXTS,
        *long_runs,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "spans", "row", "text_hash"
    )
    masked = privacy.mask_personal_data(
        docs.union(docs.withColumn("doc_id", F.lit(None)))
    )
    assert masked.columns == docs.columns
    expected = make_documents(
        spark, ["é [EMAIL], [IP] or [PHONE] key=[SECRET]", *texts[1:]] * 2
    )
    assert collect_sorted_rows(masked, "text") == collect_sorted_rows(expected, "text")
    assert set(collect_sorted_rows(masked, "spans", "row", "a.b c")) == {
        ("theirs",) * 3
    }


def test_handles_empty_input(spark):
    assert privacy.mask_personal_data(make_documents(spark, [])).isEmpty()
    assert privacy.find_personal_data(make_documents(spark, [])).isEmpty()
