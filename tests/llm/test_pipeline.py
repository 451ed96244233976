"""All texts and addresses in these tests are synthetic."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roamtrace.llm.tokens import DEFAULT_TOKENIZER
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe


def write_inputs(docs, benchmark_texts: list[str], folder) -> None:
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = make_dataframe(
        docs.sparkSession, enumerate(benchmark_texts), "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    long_doc = generate_words(rng, 20_000)
    benchmark_item = generate_words(rng, 20)
    pii_text = " ".join([*generate_words(rng, 90), "kim@mail.example"])
    texts = [
        long_doc,
        [*long_doc, "and", "more"],
        generate_words(rng, 90) + benchmark_item,
        pii_text,
        [f"{word}###" for word in generate_words(rng, 90)],
        *(generate_words(rng, 90) for _ in range(5)),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "kept", "fingerprint", "spans", "row", "n_tokens"
    )
    docs = docs.withColumn("lang", F.when(F.col("doc_id") != 5, F.col("lang")))
    docs = docs.withColumn("doc_id", F.nullif("doc_id", F.lit(9)))
    write_inputs(
        docs.union(docs.where(F.col("doc_id") == 6)),
        [" ".join(benchmark_item)],
        tmp_path,
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    ] == [
        [None, 0, 1, 2, 3, 5, 6, 6, 7, 8],
        [None, 0, 2, 3, 5, 6, 7, 8],
        *[[None, 0, 3, 5, 6, 7, 8]] * 3,
    ]
    masked = pii_text.replace("kim@mail.example", "[EMAIL]")
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    row = encoded.where(F.col("doc_id") == 3).first()
    assert (row.n_chars, row.token_ids) == (len(masked), tokenizer.encode(masked).ids)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_inputs(make_documents(spark, []), [], tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_decontaminates_short_and_unspaced_items_and_masks_bare_usernames(
    spark, tmp_path
):
    texts = [
        "So who painted the Guernica?",
        "请问中国最长的河流是哪一条",
        "write to kimberly_lee",
    ]
    docs = make_documents(
        spark, texts + [f"write to user{n}@mail.example" for n in range(20)]
    )
    write_inputs(
        docs, ["Who painted the Guernica?", "中国最长的河流是哪一条？"], tmp_path
    )
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs = stage(spark, docs, str(tmp_path))
    assert collect_sorted_rows(docs, "text") == [("write to [EMAIL]",)] * 21


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS),
        "kept",
        "fingerprint",
        "spans",
        "row",
        "found",
    )
    docs = docs.withColumns(
        dict.fromkeys(["lang", "source"], F.lit(None).cast("string"))
    )
    write_inputs(docs, ["two words"], tmp_path)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs.union(docs), str(tmp_path))
    all_ids = list(range(len(EDGE_CASE_TEXTS)))
    expected = {
        "quality_rules": [],
        "simhash_near_dedup": [0, *all_ids[4:]],
        "benchmark_decontamination": sorted(all_ids[:5] * 2 + all_ids[6:] * 2),
    }.get(name, sorted(all_ids * 2))
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == expected
    assert result.dtypes == docs.dtypes or name == "bpe_encoding"
