from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roamtrace.llm import decontamination
from roamtrace.llm.decontamination import (
    ContainmentRules,
    drop_contaminated,
    find_contained_items,
)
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

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(words: list[str]) -> set[tuple]:
    return set(zip(*(words[i:] for i in range(5))))


def test_sample_document_contamination_matches_duckdb(spark, data_dir):
    expected = run_duckdb_sql(decontamination.CONTAINED_ITEMS_SQL, data_dir)
    assert len(expected) > 0
    assert_same_rows(decontamination.contaminated_documents(spark, data_dir), expected)


@pytest.mark.parametrize("block_bytes", [2**20, 20_000])
def test_containment_matches_brute_force_across_item_sizes(spark, block_bytes):
    rng = random.Random(1)
    template = generate_words(rng, 8)
    items = [
        generate_words(rng, size)
        for size in (5, 6, 9, 14, 20, 35, 36, 70, 300, 2_000)
        for _ in range(3)
    ]
    items += [template + generate_words(rng, 12) for _ in range(30)]
    texts = [generate_words(rng, 20_000) + items[0], template]
    for item in items:
        midpoint = len(item) // 2
        for prefix in (item, item[: round(0.85 * len(item))], item[:midpoint]):
            texts.append(
                generate_words(rng, rng.randrange(200))
                + prefix
                + generate_words(rng, rng.randrange(200))
            )
        texts.append(
            item[midpoint - 2 :] + generate_words(rng, 900) + item[: midpoint + 2]
        )

    expected = []
    shingles_by_item = [shingles(item) for item in items]
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item_shingles in enumerate(shingles_by_item):
            if 5 * (overlap := len(item_shingles & doc_shingles)) >= 4 * len(
                item_shingles
            ):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        overlap,
                        len(item_shingles),
                        overlap / len(item_shingles),
                    )
                )
    assert any(row[-1] == 0.8 for row in expected)
    benchmark_df = make_dataframe(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    rules = ContainmentRules(block_bytes=block_bytes)
    assert (
        collect_sorted_rows(
            find_contained_items(make_documents(spark, texts), benchmark_df, rules)
        )
        == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    question = "Which river flows through the city of Orléans?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "the same line"),
        (None, question),
    ]
    benchmark_df = with_conflicting_columns(
        make_dataframe(spark, items, ITEMS_SCHEMA), "doc_id"
    )
    docs_df = make_documents(
        spark,
        [f"Quiz:\n{question.upper()[:-1].replace(' ', ',  ')}!", *EDGE_CASE_TEXTS],
    )
    docs_df = with_conflicting_columns(docs_df.union(docs_df), "item_id", "containment")
    repetitive_doc_id = len(EDGE_CASE_TEXTS)
    expected = [(0, None, 4, 4, 1), (0, 1, 4, 4, 1), (repetitive_doc_id, 4, 1, 1, 1)]
    assert collect_sorted_rows(find_contained_items(docs_df, benchmark_df)) == expected
    clean_df = docs_df.where(~F.col("doc_id").isin(0, repetitive_doc_id))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(clean_df)


def test_detects_short_and_cjk_items(spark, tmp_path):
    chinese_question = "中国最长的河流是哪一条？它流入哪个海？"
    items = [
        "Who painted the Guernica?",
        "Define entropy",
        "Quetzalcoatl",
        chinese_question,
        "東京タワー",
        "?!",
    ]
    texts = [
        "Quiz: who painted the guernica, and when?",
        "Who painted the fence in Guernica? We define no entropy.",
        "Please define\nentropy, Quetzalcoatl.",
        f"今天的问题{chinese_question}请回答",
        "中国最长的河流是长江。",
        "昨日東京タワーに行った",
    ]
    benchmark_df = make_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    corpus_dir = write_corpus(
        tmp_path, documents=make_documents(spark, texts), benchmark=benchmark_df
    )
    actual_df = decontamination.contaminated_documents(spark, corpus_dir)
    assert collect_sorted_rows(actual_df, "doc_id", "item_id") == [
        (0, 0),
        (2, 1),
        (2, 2),
        (3, 3),
        (5, 4),
    ]
    assert_same_rows(
        actual_df, run_duckdb_sql(decontamination.CONTAINED_ITEMS_SQL, corpus_dir)
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_keeps_clean_documents_sharing_id_with_contaminated_document(spark, doc_id):
    docs_df = make_documents(spark, ["so a b c d e", "f g h i j k", None])
    docs_df = docs_df.withColumn("doc_id", F.lit(doc_id).cast("long"))
    clean_df = drop_contaminated(
        docs_df, make_dataframe(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(clean_df, "text") == [(None,), ("f g h i j k",)]


def test_handles_empty_inputs(spark):
    docs_df = make_documents(spark, ["a b c d e"])
    benchmark_df = make_dataframe(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert drop_contaminated(docs_df.limit(0), benchmark_df).isEmpty()
