from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from roamtrace.llm import filter_audit
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    run_duckdb_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.made_up import make_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def get_failed_checks(doc_id: int | None, text: str, rows: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id for other_id, other_text, *_ in rows if (other_text or "") == text
    ]
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": any(
            None not in (other_id, doc_id) and other_id < doc_id
            for other_id in same_text_ids
        ),
    }
    return {name for name, failed in checks.items() if failed}


def evaluate_all_filter_orders(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    checked_docs = [
        (lang or "", doc_id, get_failed_checks(doc_id, text or "", rows))
        for doc_id, text, lang, *_ in rows
    ]
    steps, removal_totals = [], Counter()
    for group in {group for group, *_ in checked_docs}:
        docs = [doc[1:] for doc in checked_docs if doc[0] == group]
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                removal_totals[group, name] += len(removed_ids)
                n_redundant = sum(name in failed for _, failed in docs) - len(
                    removed_ids
                )
                n_unique = sum(failed == {name} for _, failed in docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (quality_ids, toxic_ids)
                ]
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                    )
                )
    named_steps = [(row, row[1][row[2] - 1]) for row in steps]
    return sorted(
        (*row, removal_totals[row[0], name], name) for row, name in named_steps
    )


def test_filter_interactions_match_sql_on_sample_documents(spark, data_dir):
    expected = run_duckdb_sql(filter_audit.FILTER_INTERACTIONS_SQL, data_dir)
    assert_same_rows(filter_audit.filter_interactions(spark, data_dir), expected)


def test_filter_interactions_match_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    vocab = [f"w{n}" for n in range(100)]
    boundary_cases = [
        vocab,
        vocab[:99],
        vocab[:80] + ["w0"] * 20,
        vocab[:79] + ["w0"] * 21,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "A" + "😀" * 9,
        "A" + "😀" * 8,
    ]
    for _ in range(60):
        words = generate_words(rng, rng.choice([30, 150])) * rng.choice([1, 1, 2])
        texts.append(
            rng.choice([str, str, str.upper])(" ".join(words)) + rng.choice("  .#|")
        )
    texts += rng.sample(texts, 30)
    langs = ["en", "de", "", None]
    rows = [(i - 5, text, rng.choice(langs), None, 0) for i, text in enumerate(texts)]
    rows += [rows[20], rows[-1], (None, texts[30], "fr", "web", 0)]
    labels = [
        (rng.randrange(100), rng.choice([0, 1, None]), rng.choice([0, 1]))
        for _ in range(90)
    ]
    labels.append((None, 1, 1))
    docs_df = with_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "A",
        "part",
        "words",
        "digest",
        "quality",
    )
    corpus_dir = write_corpus(
        tmp_path, documents=docs_df, labels=make_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        filter_audit.filter_interactions(spark, corpus_dir)
    ) == evaluate_all_filter_orders(rows, labels)


@pytest.mark.parametrize("players", range(1, 7))
def test_shapley_values_equal_mean_marginal_contributions(players):
    rng = random.Random(players)
    payoffs = [0, *(rng.randrange(10**18) for _ in range(2**players - 1))]
    marginal_sums = [0] * players
    for order in permutations(range(players)):
        coalition = 0
        for player in order:
            marginal_sums[player] += (
                payoffs[coalition | 1 << player] - payoffs[coalition]
            )
            coalition |= 1 << player
    expected = [Fraction(total, math.factorial(players)) for total in marginal_sums]
    assert filter_audit.shapley_values(payoffs) == expected


def test_audit_supports_arbitrary_predicates(spark):
    df = make_dataframe(spark, [(1,), (2,), (3,), (4,), (6,), (None,)], "removed int")
    filters = {"even": F.col("removed") % 2 == 0, "big": F.col("removed") > 2}
    audit_df = filter_audit.audit_filters(df, filters, F.lit(None).cast("string"))
    assert collect_sorted_rows(audit_df) == [
        (None, ["big", "even"], 1, 3, 3, 0, 1, 4, "big"),
        (None, ["big", "even"], 2, 2, 1, 2, 1, 4, "even"),
        (None, ["even", "big"], 1, 3, 3, 0, 1, 4, "even"),
        (None, ["even", "big"], 2, 2, 1, 2, 1, 4, "big"),
    ]
    with pytest.raises(ValueError):
        filter_audit.audit_filters(df, {}, F.lit(""))


def test_empty_input_returns_empty_audit(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_documents(spark, []),
        labels=make_dataframe(spark, [], LABELS_SCHEMA),
    )
    assert filter_audit.filter_interactions(spark, corpus_dir).isEmpty()
