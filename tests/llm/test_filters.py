from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamtrace.llm import filters
from roamtrace.llm.__main__ import main
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.made_up import make_dataframe

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)
CAPTURES_SCHEMA = "id bigint, url string, fetched_at timestamp_ntz"


def reference_text_stats(text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_text_stats_match_reference_on_edge_cases_and_boundaries(spark):
    rng = random.Random(1)
    repeated_words = generate_words(rng, 15) * 2
    texts = [*EDGE_CASE_TEXTS, "a\n \n \na\r\na\n#|<\n#|<", "a a a a", "a b c a b"]
    texts += [
        " ".join(words) for words in (generate_words(rng, 49), generate_words(rng, 50))
    ]
    texts += [" ".join(repeated_words + generate_words(rng, n)) for n in (29, 30)]
    stats_df = filters.add_text_stats(make_documents(spark, texts))
    actual = collect_sorted_rows(
        stats_df, "doc_id", *filters.COUNT_COLUMNS[:5], "base_failed"
    )
    assert actual == [
        (doc_id, *reference_text_stats(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-4:]] == [True, False, True, False]


def test_quality_verdicts_on_sample_documents(spark, data_dir):
    texts = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    actual = collect_sorted_rows(filters.quality_verdicts(spark, data_dir))
    assert [row[:7] for row in actual] == [
        (doc_id, *reference_text_stats(text)) for doc_id, text in texts
    ]
    assert not any(row[6] and row[7] for row in actual)
    labels = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    is_correct = [
        row[7] == labels[row[0]] for row in actual if row[0] in labels and not row[6]
    ]
    assert np.mean(is_correct) > 0.98


def test_thresholds_adapt_to_language_and_source(spark):
    rng = random.Random(2)

    def make_text(suffix: str = "") -> str:
        return " ".join(word + suffix for word in generate_words(rng, 200))

    groups = [
        ("en", "news", ""),
        ("en", "code", "#"),
        ("fi", "news", "llainen"),
        (None, None, ""),
    ]
    baseline_rows = [
        (make_text(suffix), lang, source)
        for lang, source, suffix in [*groups, groups[0]] * 40
    ]
    probe_rows = [
        (make_text("#"), "en", "news"),
        (make_text("llainen"), "en", "news"),
        (make_text(), "fi", "news"),
        (make_text("llainen"), "fi", "tiny source"),
        (make_text("llainen"), "tiny language", "news"),
        (make_text().upper(), None, None),
    ]
    docs_df = make_dataframe(
        spark,
        [(i, *row, 0) for i, row in enumerate(probe_rows + baseline_rows)],
        DOCUMENTS_SCHEMA,
    )
    stats_df = filters.add_text_stats(docs_df)
    verdicts_df = filters.apply_thresholds(
        stats_df, filters.compute_adaptive_thresholds(filters.sketch_metrics(stats_df))
    )
    assert collect_sorted_rows(
        verdicts_df.where(~F.col("kept")), "doc_id", "outliers"
    ) == [
        (0, ["word_length", "symbols_per_word"]),
        (1, ["word_length"]),
        (2, ["word_length"]),
        (4, ["word_length"]),
        (5, ["capitals"]),
    ]


def exact_limits(values: np.ndarray, two_sided: bool) -> tuple[float, float]:
    q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
    if two_sided:
        return q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
    tail_cutoffs = [
        x
        for x in values
        if x >= q3 and np.mean((values > x) & (values <= 9 * x)) <= 0.005
    ]
    return 0, 3 * min(tail_cutoffs)


def test_verdicts_match_exact_quantiles_within_sketch_error(spark, data_dir):
    stats_pdf = filters.add_text_stats(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).toPandas()
    stats_pdf = stats_pdf[~stats_pdf.base_failed].set_index("doc_id")
    kept_by_id = dict(
        collect_sorted_rows(filters.quality_verdicts(spark, data_dir), "doc_id", "kept")
    )
    verified_counts = Counter()
    for (lang, _), group in stats_pdf.groupby(["lang", "source"]):
        baseline = next(
            pdf
            for pdf in (group, stats_pdf[stats_pdf.lang == lang], stats_pdf)
            if len(pdf) >= 30
        )
        within_exact_limits = within_tolerance = True
        for name, column in filters.METRICS.items():
            values, baseline_values = (
                (pdf[column] + 1) / pdf.n_words for pdf in (group, baseline)
            )
            low, high = exact_limits(
                baseline_values.to_numpy(), name in filters.TWO_SIDED_METRICS
            )
            within_exact_limits &= values.between(low, high)
            within_tolerance &= values.between(0.96 * low, 1.04 * high)
        for doc_id in group.index[within_exact_limits == within_tolerance]:
            assert kept_by_id[doc_id] == within_exact_limits[doc_id]
            verified_counts[kept_by_id[doc_id]] += 1
    assert verified_counts[False] > 30 and verified_counts.total() > 0.98 * len(
        stats_pdf
    )


def test_equal_medians_with_different_tails_get_different_thresholds(spark):
    rng = random.Random(3)
    tails = {
        "none": [0] * 80,
        "short": [1, 2, 3, 4] * 20,
        "long": range(1, 81),
        "junk": [200] * 80,
    }
    rows = [
        (
            len(source) * 1_000 + i,
            " ".join(generate_words(rng, 100)) + "#" * n_symbols,
            "en",
            source,
            0,
        )
        for source, tail in tails.items()
        for i, n_symbols in enumerate([*[0] * 320, *tail])
    ]
    stats_df = filters.add_text_stats(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    partial_sketches = [
        filters.sketch_metrics(stats_df.where(F.col("doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    thresholds = sorted(
        filters.compute_adaptive_thresholds(
            partial_sketches[0].union(partial_sketches[1])
        ).collect()
    )
    assert thresholds == sorted(
        filters.compute_adaptive_thresholds(filters.sketch_metrics(stats_df)).collect()
    )
    assert {
        row.source: row.limits["symbols_per_word"].high for row in thresholds
    } == pytest.approx(
        {"none": 0.03, "short": 0.15, "long": 2.37, "junk": 0.03}, rel=0.005
    )


def test_drop_low_quality_leaves_passing_rows_unchanged(spark):
    docs_df = make_documents(
        spark, [generate_words(random.Random(4), 80), *EDGE_CASE_TEXTS]
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "n_words", "limits", "row", "outliers"
    )
    duplicated_df = docs_df.union(docs_df.withColumn("doc_id", F.lit(None)))
    expected_df = duplicated_df.where(F.col("text") == docs_df.first().text)
    assert collect_sorted_rows(
        filters.drop_low_quality(duplicated_df)
    ) == collect_sorted_rows(expected_df)
    assert filters.drop_low_quality(docs_df.limit(0)).isEmpty()


def day(offset: float | None) -> dt.datetime | None:
    return None if offset is None else dt.datetime(2024, 3, 1) + dt.timedelta(offset)


def collect_verdicts(spark, entries: list[tuple], captures: list[tuple]) -> list[str]:
    entries_df = make_dataframe(
        spark, [(*entry[:3], day(entry[3])) for entry in entries], ENTRIES_SCHEMA
    )
    captures_df = make_dataframe(
        spark,
        [(i, url, day(fetched_at)) for i, (url, fetched_at) in enumerate(captures)],
        CAPTURES_SCHEMA,
    )
    captures_df = with_conflicting_columns(
        captures_df, "verdict", "pattern", "host", "entry"
    )
    verdicts_df = filters.evaluate_captures(
        captures_df, filters.build_validity_intervals(entries_df)
    )
    assert len(set(verdicts_df.columns)) == len(verdicts_df.columns)
    return [verdict for _, verdict in collect_sorted_rows(verdicts_df, "id", "verdict")]


def test_captures_are_evaluated_as_of_fetch_time(spark):
    entries = [
        *[("spam", "Bad.example", "block", 10)] * 2,
        ("spam", "bad.example", "block", 15),
        ("spam", "bad.example", "remove", 20),
        ("spam", "bad.example", "block", 30),
        ("spam", "bad.example", "remove", 30),
        ("spam", "http://bad.example/docs/", "allow", 12),
        (None, "cdn.bad.example", "allow", 0),
        ("other", "cdn.bad.example", "block", 40),
        ("x", None, "block", 0),
        ("x", "ok.example", None, 0),
        ("x", "ok.example", "block", None),
    ]
    cases = [
        ("http://bad.example/", 9.999, "unlisted"),
        *[("http://bad.example/", 10, "block")] * 2,
        ("http://bad.example/", 19.999, "block"),
        ("http://bad.example/", 20, "unlisted"),
        ("http://bad.example/", 2_000_000, "block"),
        ("http://bad.example/", None, "block"),
        ("HTTPS://ok.example:pw@WWW.Bad.Example.:8080?q", 11, "block"),
        ("http://notbad.example/bad.example", 11, "unlisted"),
        ("http://bad.example@ok.example/", 11, "unlisted"),
        ("http://bad.example/docs/a", 11, "block"),
        ("http://bad.example//%64ocs/a#x", 13, "allow"),
        ("http://bad.example/docs/../%zz", 13, "block"),
        ("http://bad.example/docsx", 13, "block"),
        ("bad.example/docs" + "/a" * 200_000, 13, "allow"),
        ("http://cdn.bad.example/", 35, "allow"),
        ("http://cdn.bad.example/docs", 45, "block"),
        ("http://[::1]:80/", 11, "unlisted"),
        *(
            (url, 11, "invalid")
            for url in (None, "", "http://", "a b", "http://" + "a." * 50_000)
        ),
    ]
    assert collect_verdicts(spark, entries, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_frequently_updated_entry_matches_changelog_replay(spark):
    rng = random.Random(5)
    change_times = sorted(
        {rng.choice([rng.randrange(40) / 4, rng.randrange(900)]) for _ in range(200)}
    )
    entries = [
        ("list", "a.example", rng.choice(filters.ACTIONS), effective_at)
        for effective_at in change_times
    ]
    captures = [
        ("http://a.example", rng.choice([*change_times, -1, 999]) + i % 3 / 8)
        for i in range(900)
    ]

    def replay_changelog(as_of: float) -> str:
        actions = [
            "remove",
            *(
                action
                for _, _, action, effective_at in entries
                if effective_at <= as_of
            ),
        ]
        return actions[-1].replace("remove", "unlisted")

    assert collect_verdicts(spark, entries, captures) == [
        replay_changelog(fetched_at) for _, fetched_at in captures
    ]


def test_multiple_lists_and_nested_patterns_match_changelog_replay(spark, tmp_path):
    rng = random.Random(6)
    hosts = ["a.example", "x.a.example", "xa.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    addresses = list(product(hosts, paths))
    entries = rng.sample(
        list(product(["ads", "spam"], addresses, filters.ACTIONS, range(20))), 120
    )
    captures = list(product(addresses, range(-1, 21)))

    def replay_changelog(host: str, path: str, as_of: int) -> str:
        changelog = sorted(
            entries, key=lambda entry: (entry[3], filters.ACTIONS.index(entry[2]))
        )
        state = {
            (name, address): action
            for name, address, action, effective_at in changelog
            if effective_at <= as_of
        }
        matching_rules = [
            (len(domain), len(path_prefix), action)
            for (_, (domain, path_prefix)), action in state.items()
            if f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{path_prefix}/")
            if action != "remove"
        ]
        return max(matching_rules, default=["unlisted"])[-1]

    entry_rows = [
        (name, "".join(address), action, day(effective_at))
        for name, address, action, effective_at in entries
    ]
    capture_rows = [
        (i, "http://" + "".join(address), day(fetched_at))
        for i, (address, fetched_at) in enumerate(captures)
    ]
    corpus_dir = write_corpus(
        tmp_path,
        url_lists=make_dataframe(spark, entry_rows, ENTRIES_SCHEMA),
        captures=make_dataframe(spark, capture_rows, CAPTURES_SCHEMA),
    )
    assert collect_sorted_rows(
        filters.capture_verdicts(spark, corpus_dir), "id", "verdict"
    ) == [
        (i, replay_changelog(*address, fetched_at))
        for i, (address, fetched_at) in enumerate(captures)
    ]


def test_empty_lists_and_captures(spark):
    assert collect_verdicts(spark, [], [("http://a.example", 0)]) == ["unlisted"]
    assert collect_verdicts(spark, [("list", "a.example", "block", 0)], []) == []


def test_cli_writes_capture_verdicts(spark, tmp_path):
    entries_df = make_dataframe(
        spark, [("list", "a.example", "block", day(1))], ENTRIES_SCHEMA
    )
    entries_df.write.parquet(f"{tmp_path}/url_lists.parquet")
    captures_df = make_dataframe(
        spark, [(i, "http://a.example", day(i)) for i in range(2)], CAPTURES_SCHEMA
    )
    captures_df.write.parquet(f"{tmp_path}/captures.parquet")
    main(["url-lists", str(tmp_path), f"{tmp_path}/out"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "id", "kept") == [
        (0, True),
        (1, False),
    ]
