from __future__ import annotations

import random
import re
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roamtrace.llm import classifiers, languages
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int"


def held_out_accuracy(predictions: list[tuple], labels: dict) -> float:
    """Verify the holdout split and return its accuracy, given (doc_id, held_out, prediction) rows."""
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _ in predictions
    )
    return np.mean(
        [
            predicted == labels[doc_id]
            for doc_id, held_out, predicted in predictions
            if held_out and doc_id in labels
        ]
    )


def test_quality_scores_on_sample_documents(spark, data_dir):
    labels = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    actual = collect_sorted_rows(classifiers.quality_scores(spark, data_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    predictions = [
        (doc_id, held_out, predicted) for doc_id, held_out, _, predicted in actual
    ]
    assert held_out_accuracy(predictions, labels) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    for table, column, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "quality", 0),
    ):
        df = spark.read.parquet(f"{data_dir}/{table}.parquet").repartition(3)
        corrupted_col = F.when(classifiers.is_held_out(), wrong_label).otherwise(
            F.col(column)
        )
        df.withColumn(column, corrupted_col).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    for job in (languages.document_languages, classifiers.quality_scores):
        assert collect_sorted_rows(job(spark, str(tmp_path))) == collect_sorted_rows(
            job(spark, data_dir)
        )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    rng = random.Random(1)
    pet_words = generate_words(rng, 6)
    tool_words = generate_words(rng, 6)
    contexts = {"cat": pet_words, "dog": pet_words, "saw": tool_words}
    texts = [
        [rng.choice(context), word, rng.choice(context)]
        for word, context in [*contexts.items()] * 100
    ]
    vectors = classifiers.train_word_vectors(make_documents(spark, texts))
    cat, dog, saw = vectors[
        classifiers._hash_tokens_to_slots(pa.array(list(contexts)), len(vectors))[0]
    ]
    assert cat @ dog > 0.9 > 0.4 > cat @ saw


def test_vectors_pooling_and_scores_match_reference_implementation(spark):
    rng, n_slots = random.Random(5), 101
    texts = [
        " ".join(generate_words(rng, 30, "abé1!,"[: 4 + 2 * (i % 2)]))
        for i in range(30)
    ] + [None, ""]
    labels_df = make_dataframe(spark, [(i, i % 2) for i in range(30)], LABELS_SCHEMA)
    model = classifiers.train_quality_model(
        make_documents(spark, texts), labels_df, n_slots=n_slots
    )

    tokens = [re.findall(r"[^ !,]+|[!,]+", text or "") for text in texts]
    slots = [
        classifiers._hash_tokens_to_slots(pa.array(doc_tokens, pa.string()), n_slots)[0]
        for doc_tokens in tokens
    ]
    projection_dims = np.random.default_rng(0).integers(
        64, size=(4, n_slots), dtype=np.int16
    )
    vectors = np.zeros((n_slots, 64))
    for doc_slots in slots:
        for pos, slot in enumerate(doc_slots):
            for context_slot in [
                *doc_slots[max(pos - 2, 0) : pos],
                *doc_slots[pos + 1 : pos + 3],
            ]:
                for dim, sign in zip(projection_dims[:, context_slot], (1, -1, 1, -1)):
                    vectors[slot, dim] += sign
    vectors = np.array([vector / (np.linalg.norm(vector) or 1) for vector in vectors])
    assert model.word_vectors == pytest.approx(vectors, abs=1e-6)

    def compute_score(
        doc_slots: np.ndarray, network: classifiers.MLPClassifier = model.network
    ) -> float:
        vector_sums = [
            sum(vectors[slot] for slot in pooled_slots)
            for pooled_slots in (doc_slots, set(doc_slots))
        ]
        pre_activations = (
            np.concatenate(vector_sums) / len(doc_slots) @ network.hidden_weights
            + network.hidden_bias
        )
        logit = (
            np.maximum(pre_activations, 0) @ network.output_weights
            + network.output_bias[0]
        )
        return 1 / (1 + np.exp(-logit / network.temperature))

    actual = collect_sorted_rows(
        classifiers.score_quality(make_documents(spark, texts), model),
        "doc_id",
        "score",
    )
    assert [row[1] for row in actual] == pytest.approx(
        [*map(compute_score, slots[:30]), 0, 0], abs=1e-4
    )


def test_mlp_learns_nonlinear_decision_boundary():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(2_000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = classifiers.fit_mlp(5 + features[:1_500], labels[:1_500])
    assert np.mean((network.logits(5 + features[1_500:]) > 0) == labels[1_500:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(12_000, 1))
    labels = (rng.random(len(features)) < 1 / (1 + np.exp(-2 * features[:, 0]))).astype(
        int
    )
    network = classifiers.fit_mlp(features[:6_000], labels[:6_000])
    overconfident = replace(
        network,
        output_weights=4 * network.output_weights,
        output_bias=4 * network.output_bias,
    )
    calibrated = classifiers.calibrate_temperature(
        overconfident, features[6_000:], labels[6_000:]
    )
    assert calibrated.temperature == pytest.approx(4, rel=0.15)


def test_quality_model_handles_edge_case_rows(spark):
    rng = random.Random(4)
    vocabulary = generate_words(rng, 300)
    texts = [
        [word + "!!" * (i % 2) for word in rng.sample(vocabulary, 40)]
        for i in range(60)
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS]), "score", "label", "quality"
    )
    labels = [(i, 1 - i % 2) for i in range(40)] * 2 + [
        (None, 1),
        (41, None),
        (60, 1),
        (999, 0),
    ]
    model = classifiers.train_quality_model(
        docs_df.union(docs_df), make_dataframe(spark, labels, LABELS_SCHEMA), 30
    )
    scored_df = classifiers.score_quality(docs_df, model)
    assert scored_df.columns == docs_df.columns
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert [score > 0.5 for score in scores[:60]] == [True, False] * 30
    assert scores[60:64] == [0] * 4 and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_quality_model_handles_insufficient_labels(spark, labels, expected):
    docs_df = make_documents(spark, ["some words"])
    model = classifiers.train_quality_model(
        docs_df, make_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert classifiers.score_quality(docs_df, model).first().score == pytest.approx(
        expected, abs=0.05
    )


def test_quality_model_handles_empty_input(spark):
    docs_df = make_documents(spark, [])
    model = classifiers.train_quality_model(
        docs_df, make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert classifiers.score_quality(docs_df, model).isEmpty()
