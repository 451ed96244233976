from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roamtrace.llm.passages import (
    PassageRules,
    _find_cartesian_tree_nodes,
    _find_similar_runs,
    _verify_batches,
    find_duplicate_passages,
    remove_passages,
    repeated_passages,
)
from roamtrace.storage.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)


def test_each_long_subsequence_maps_to_one_cartesian_node_with_its_min_hash():
    rng = np.random.default_rng(5)
    hashes = rng.integers(12, size=140).astype(np.uint64) << 32
    offsets = np.array([0, 60, 60, 64, 69, 140])
    nodes = list(zip(*_find_cartesian_tree_nodes(hashes, offsets, 5)))
    for text_index, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        for a in range(start, stop):
            for b in range(a + 5, stop + 1):
                (pivot,) = [
                    p
                    for t, left, p, end in nodes
                    if t == text_index and left <= a <= p < b <= end
                ]
                assert hashes[pivot] == hashes[a:b].min()


def find_words(text: str) -> list[re.Match]:
    return list(re.finditer(r"[^\W_]+", text.lower()))


def jaccard(first: str, second: str) -> float:
    a, b = (
        set(
            zip(
                *(
                    [word[0] for word in find_words(text)][offset:]
                    for offset in range(5)
                )
            )
        )
        for text in (first, second)
    )
    return len(a & b) / len(a | b)


def check_against_all_windows(texts: dict[int, str], passages: list[tuple]) -> None:
    """Assert that passages are similar to their sources and cover all but the ends of every exact duplicate."""
    covered = {doc_id: np.zeros(len(text), bool) for doc_id, text in texts.items()}
    for (
        doc_id,
        start,
        end,
        n_words,
        first_id,
        first_start,
        first_end,
        similarity,
    ) in passages:
        copy = texts[doc_id][start:end]
        source = texts[first_id][first_start:first_end]
        assert (first_id, first_start) < (doc_id, start) and n_words == len(
            find_words(copy)
        ) >= 45
        assert 0.8 <= similarity <= jaccard(copy, source)
        covered[doc_id][start:end] = True
    first_occurrences = {}
    for doc_id, text in sorted(texts.items()):
        matches = find_words(text)
        words = [word[0] for word in matches]
        starts = [word.start() for word in matches]
        for i in range(len(words) - 49):
            source_end = first_occurrences.setdefault(
                hash(tuple(words[i : i + 50])), (doc_id, i + 50)
            )
            if source_end <= (doc_id, i):
                assert covered[doc_id][starts[i : i + 50]].sum() >= 45, (doc_id, i)


def test_finds_duplicate_passages_in_sample_documents(spark, data_dir):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    check_against_all_windows(
        texts, collect_sorted_rows(repeated_passages(spark, data_dir))
    )


def test_finds_duplicates_despite_boilerplate_periodic_text_and_reordering(spark):
    rng = random.Random(6)
    passages = [generate_words(rng, rng.randint(50, 56)) for _ in range(40)]
    partial_copies = [
        part for passage in passages for part in (passage[:38], passage[-38:])
    ]
    periodic_texts = [
        generate_words(rng, period) * (300 // period)
        for period in (1, 2, 7, 30, 44, 60)
    ]
    texts = [
        generate_words(rng, 70) + part + generate_words(rng, 70)
        for part in partial_copies + passages + partial_copies + passages
    ]
    texts += [
        *periodic_texts,
        *periodic_texts,
        *(words[3:120] for words in periodic_texts),
    ]
    texts += [sum(rng.sample(passages, 40), []) for _ in range(3)]
    duplicates = collect_sorted_rows(
        find_duplicate_passages(make_documents(spark, texts))
    )
    check_against_all_windows(
        {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}, duplicates
    )
    assert min(row[0] for row in duplicates) == 200
    assert (
        collect_sorted_rows(
            find_duplicate_passages(make_documents(spark, texts).coalesce(1))
        )
        == duplicates
    )


def test_finds_near_duplicates_and_ignores_dissimilar_copies(spark):
    rng = random.Random(7)
    passages = [generate_words(rng, 90) for _ in range(60)]
    edited = [[*passage[:45], "changed", *passage[46:]] for passage in passages]
    heavily_edited = [
        [word * (1 + (i % 12 == 0)) for i, word in enumerate(p)] for p in passages
    ]
    texts = [
        generate_words(rng, 60) + part + generate_words(rng, 60)
        for part in passages + edited + heavily_edited
    ]
    duplicates = collect_sorted_rows(
        find_duplicate_passages(make_documents(spark, texts))
    )
    assert {row[0] for row in duplicates} == set(range(60, 120))
    assert all(row[4] == row[0] - 60 for row in duplicates)
    assert np.median([row[3] for row in duplicates]) == 90


def test_verifies_long_text_with_many_insertions_as_separate_runs():
    source_tokens = list(range(300_000))
    copy_tokens = [
        token
        for start in source_tokens[::60]
        for token in [*range(start, start + 60), *[-1] * 50]
    ]
    runs = list(_find_similar_runs(copy_tokens, source_tokens, PassageRules()))
    assert sorted(run[2:] for run in runs) == [
        (start, start + 59, 1.0) for start in range(0, len(source_tokens), 60)
    ]


def find_similar_window_positions(tokens: list, source_tokens: list) -> set[int]:
    """Compare all window pairs and return the positions in `tokens` shared with a similar source window."""
    source_windows = [
        set(source_tokens[i : i + 46]) for i in range(len(source_tokens) - 45)
    ]
    positions = set()
    for start in range(len(tokens) - 45):
        window = set(tokens[start : start + 46])
        for source_window in source_windows:
            if 5 * len(window & source_window) >= 4 * len(window | source_window):
                shared = [
                    i for i in range(start, start + 46) if tokens[i] in source_window
                ]
                positions.update(shared if len(shared) >= 41 else [])
    return positions


def tokens_of(words: list[str]) -> list[int]:
    shingles = (" ".join(words[i : i + 5]) for i in range(len(words) - 4))
    return [xxh64_intdigest(shingle.encode()) >> 1 for shingle in shingles]


def test_verifies_similar_passage_within_heavily_edited_copy():
    source = generate_words(random.Random(10), 84)
    copy = ["changed" if i in (14, 39, 69) else word for i, word in enumerate(source)]
    runs = _find_similar_runs(tokens_of(copy), tokens_of(source), PassageRules())
    assert list(runs) == [(15, 64, 15, 64, 45 / 55)]


def test_verification_matches_brute_force():
    rng = random.Random(11)
    for _ in range(300):
        source = (generate_words(rng, rng.choice([3, 20, 70, 150, 150, 150])) * 50)[
            :150
        ]
        copy = list(source)
        for _ in range(rng.randint(1, 8)):
            position = rng.randrange(len(copy))
            copy[position : position + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 1)
            )
        copy_tokens = tokens_of(copy)
        source_tokens = tokens_of(source)
        covered = set()
        for start, last, source_start, source_last, score in _find_similar_runs(
            copy_tokens, source_tokens, PassageRules()
        ):
            copy_run = set(copy_tokens[start : last + 1])
            source_run = set(source_tokens[source_start : source_last + 1])
            assert (
                0.8 <= score <= len(copy_run & source_run) / len(copy_run | source_run)
            )
            covered.update(range(start, last + 1))
        expected = find_similar_window_positions(copy_tokens, source_tokens)
        assert expected <= covered and bool(expected) == bool(covered)


def test_batch_verification_matches_brute_force():
    rng, pairs = random.Random(16), []
    for _ in range(400):
        period = rng.choice([20, 70, *[150] * 6])
        length = rng.choice([49, 50, 150, 150])
        source = (generate_words(rng, period) * 9)[:length]
        copy = source[(rotation := rng.choice([0, 0, 0, 60])) :] + source[:rotation]
        for _ in range(rng.randint(0, 6)):
            position = rng.randrange(len(copy))
            copy[position : position + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 1)
            )
        pairs.append((copy, source))
    copy_texts, source_texts = (
        [" ".join(words) for words in side] for side in zip(*pairs)
    )
    position_columns = dict.fromkeys(
        ["first_doc_id", "start", "first_start", "first_end"], [0] * 400
    )
    batch = pa.record_batch(
        {
            "doc_id": range(1, 401),
            "ours": copy_texts,
            "theirs": source_texts,
            **position_columns,
        }
    )

    covered = [set() for _ in pairs]
    for row in pa.Table.from_batches(
        _verify_batches([batch], PassageRules())
    ).to_pylist():
        doc_id, start, end, n_words, _, first_start, first_end, similarity = (
            row.values()
        )
        text, source = copy_texts[doc_id - 1], source_texts[doc_id - 1]
        assert (
            0.8 <= similarity <= jaccard(text[start:end], source[first_start:first_end])
        )
        covered[doc_id - 1].update(
            text[:start].count(" ") + offset for offset in range(n_words - 4)
        )
    for pair, actual in zip(pairs, covered):
        expected = find_similar_window_positions(*map(tokens_of, pair))
        assert expected <= actual and bool(expected) == bool(actual)


def test_finds_near_duplicates_despite_boilerplate(spark):
    rng = random.Random(12)
    passages = [generate_words(rng, 60) for _ in range(40)]
    edited = [[*passage[:30], "changed", *passage[31:]] for passage in passages]
    partial_copies = [
        part for passage in passages for part in (passage[:38], passage[-38:])
    ] * 3
    texts = [
        generate_words(rng, 60) + part + generate_words(rng, 60)
        for part in partial_copies + passages + edited
    ]
    duplicates_df = find_duplicate_passages(make_documents(spark, texts))
    assert collect_sorted_rows(
        duplicates_df, "doc_id", "first_doc_id", "n_words", "similarity"
    ) == [(doc_id, doc_id - 40, 60, 51 / 61) for doc_id in range(280, 320)]


def test_finds_duplicates_within_document_unless_they_overlap(spark):
    rng = random.Random(13)
    exact = generate_words(rng, 60)
    near = generate_words(rng, 90)
    adjacent = generate_words(rng, 50)
    texts = [
        exact + generate_words(rng, 100) + exact,
        near + generate_words(rng, 100) + [*near[:45], "changed", *near[46:]],
        adjacent * 2,
        generate_words(rng, 10) * 9,
    ]
    duplicates_df = find_duplicate_passages(make_documents(spark, texts))
    assert collect_sorted_rows(
        duplicates_df, "doc_id", "end", "n_words", "first_doc_id", "first_start"
    ) == [
        (doc_id, len(" ".join(texts[doc_id])), n_words, doc_id, 0)
        for doc_id, n_words in enumerate([60, 90, 50])
    ]


def test_large_duplicate_cluster_links_only_to_first_occurrence(spark):
    text = generate_words(random.Random(8), 120)
    duplicates_df = find_duplicate_passages(make_documents(spark, [text] * 2_000))
    assert collect_sorted_rows(duplicates_df, "doc_id", "first_doc_id", "n_words") == [
        (doc_id, 0, 120) for doc_id in range(1, 2_000)
    ]


def test_remove_passages_handles_edge_cases(spark):
    shared = " ".join(generate_words(random.Random(9), 50, "aéßoü한"))
    texts = [
        f"Érst: {shared}",
        f"😀 «{shared.replace('é', 'É')}» end",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "start", "end", "cuts", "signature"
    )
    null_id_df = docs_df.where(F.col("doc_id") == 0).withColumn("doc_id", F.lit(None))
    docs_df = docs_df.union(docs_df).union(null_id_df)
    duplicates_df = find_duplicate_passages(docs_df)
    periodic_doc_id = len(texts) - 1
    fifty_words = "the same line\n" * 16 + "the same "
    cross_doc_match, intra_doc_match = collect_sorted_rows(duplicates_df)
    assert cross_doc_match == (1, 3, 3 + len(shared), 50, 0, 6, 6 + len(shared), 1.0)
    assert intra_doc_match[:6] == (
        periodic_doc_id,
        len(fifty_words),
        len(texts[-1]) - 1,
        59_950,
        periodic_doc_id,
        0,
    )
    deduplicated_df = remove_passages(docs_df, duplicates_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = list(
        enumerate([texts[0], "😀 «» end", *EDGE_CASE_TEXTS[:-1], fifty_words + "\n"])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, texts[0]),
        *sorted(expected * 2),
    ]


def test_recall_at_minimum_length_and_similarity(spark):
    rng = random.Random(14)
    sources = [generate_words(rng, 50) for _ in range(600)]
    copies = [list(source) for source in sources]
    for copy in copies:
        copy[rng.randrange(5, 45)] = "changed"
    assert all(
        find_similar_window_positions(*map(tokens_of, pair))
        for pair in zip(copies, sources)
    )
    duplicates = collect_sorted_rows(
        find_duplicate_passages(make_documents(spark, sources + copies)),
        "doc_id",
        "first_doc_id",
    )
    assert all(doc_id == first_id + 600 for doc_id, first_id in duplicates)
    assert len(duplicates) / 600 > 0.93


def brute_force_repeats(texts: list[list[str]]) -> set[tuple[int, int]]:
    """Return (doc_id, word position) for each word shared with a similar window in an earlier document."""
    tokens_by_doc = [tokens_of(words) for words in texts]
    token_sets = [set(doc_tokens) for doc_tokens in tokens_by_doc]
    return {
        (doc_id, position + offset)
        for doc_id, tokens in enumerate(tokens_by_doc)
        for source_tokens, source_token_set in zip(tokens_by_doc[:doc_id], token_sets)
        if sum(token in source_token_set for token in tokens) >= 41
        for position in find_similar_window_positions(tokens, source_tokens)
        for offset in range(5)
    }


def collect_reported_words(spark, texts: list[list[str]]) -> set[tuple[int, int]]:
    return {
        (doc_id, " ".join(texts[doc_id])[:start].count(" ") + offset)
        for doc_id, start, _, n_words, *_ in collect_sorted_rows(
            find_duplicate_passages(make_documents(spark, texts))
        )
        for offset in range(n_words)
    }


def test_splits_large_boilerplate_cluster_without_missing_duplicates(
    spark, monkeypatch
):
    rng, candidate_counts = random.Random(15), []

    def materialize_spy(df, name: str):
        materialized_df = materialize(df, name)
        candidate_counts.append(materialized_df.count() if name == "candidates" else 0)
        return materialized_df

    monkeypatch.setattr("roamtrace.llm.passages.materialize", materialize_spy)
    boilerplate = [generate_words(rng, 12) for _ in range(16)]
    texts = [sum(rng.sample(boilerplate, 6), []) for _ in range(900)]
    for words in texts[::3]:
        words[rng.randrange(len(words))] = "changed"
    expected = brute_force_repeats(texts)
    assert len({doc_id for doc_id, _ in expected}) > 40
    assert expected <= collect_reported_words(spark, texts)
    assert sum(candidate_counts) < 6 * len(texts)


def test_finds_all_duplicates_in_texts_with_repeated_word_runs(spark):
    rng = random.Random(17)
    words = generate_words(rng, 7)
    texts = [
        [w for w in rng.sample(words, 4) for _ in range(run_length)]
        for run_length in [14, 20, 30, 47] * 15
    ]
    expected = brute_force_repeats(texts)
    assert len(expected) > 2_000 and expected <= collect_reported_words(spark, texts)


def test_caller_session_config_is_unchanged_during_execution(
    spark, configure, monkeypatch
):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    observed_values = set()

    def materialize_spy(df, name: str):
        observed_values.add(
            (spark.conf.get(config_key), df.sparkSession.conf.get(config_key))
        )
        return materialize(df, name)

    configure(config_key, "false")
    monkeypatch.setattr("roamtrace.llm.passages.materialize", materialize_spy)
    assert (
        find_duplicate_passages(make_documents(spark, ["short"])).sparkSession is spark
    )
    assert observed_values == {("false", "true")}


def test_empty_input_returns_no_passages(spark):
    docs_df = make_documents(spark, [])
    duplicates_df = find_duplicate_passages(docs_df)
    assert duplicates_df.isEmpty() and remove_passages(docs_df, duplicates_df).isEmpty()
