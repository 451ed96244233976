from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from roamtrace.llm import languages
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import held_out_accuracy
from tests.made_up import make_dataframe

LABELLED_SCHEMA = "lang string, text string"


def test_identifies_languages_of_sample_documents(spark, data_dir):
    true_labels = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "lang"
        )
    )
    predictions = collect_sorted_rows(languages.document_languages(spark, data_dir))
    assert len(predictions) == len(true_labels)
    assert held_out_accuracy([row[:3] for row in predictions], true_labels) > 0.97


def test_word_scoring_backs_off_to_first_matching_level(spark):
    rows = [
        ("x", "abc abc ABC, de"),
        ("y", "abd"),
        (None, "qq"),
        ("z", None),
        ("z", "12"),
    ]
    model = languages.train_language_model(make_dataframe(spark, rows, LABELLED_SCHEMA))
    assert model.languages == ["x", "y"]

    def compute_gain(frequency: float, max_total: int) -> float:
        return math.log(frequency / (0.1 / max_total))

    expected = {
        "abc": [compute_gain(3 / 4, 4), 0],
        "abdq": [0, compute_gain(1 / 2, 7)],
        "abq": [compute_gain(3 / 11, 11), compute_gain(1 / 3, 11)],
        "qe": [compute_gain(1 / 15, 15), 0],
        "q": [compute_gain(8 / 19, 19), compute_gain(2 / 5, 19)],
    }
    words_df = make_dataframe(spark, enumerate(expected), "word_id bigint, word string")
    scored_df = languages.score_words(words_df, model).select(
        "word_id", F.inline("gains")
    )
    scores = np.zeros((len(expected), 2))
    for word_id, lang_index, scaled_gain in collect_sorted_rows(scored_df):
        scores[word_id, lang_index] = scaled_gain / languages.GAIN_SCALE
    assert scores == pytest.approx(np.array(list(expected.values())), abs=2e-6)


def reference_identify_language(
    training_rows: list[tuple[str, str]], text: str
) -> tuple[str, float]:
    def extract_features(word: str, level: int) -> list[str]:
        ngrams = [f" {word} "[i : i + level] for i in range(len(word) + 3 - level)]
        return ngrams if level else [word]

    counts = {level: defaultdict(Counter) for level in (0, 4, 3, 2, 1)}
    for lang, training_text in training_rows:
        for level, by_language in counts.items():
            by_language[lang].update(
                f
                for word in training_text.split()
                for f in extract_features(word, level)
            )
    scores = Counter()
    words = regex.findall(r"\pL+", text.lower())
    for word in words:
        for level, by_language in counts.items():
            unseen_prob = 0.1 / max(
                lang_counts.total() for lang_counts in by_language.values()
            )
            known_features = [
                f
                for f in extract_features(word, level)
                if any(f in c for c in by_language.values())
            ]
            for lang, lang_counts in by_language.items():
                gains = [
                    math.log(lang_counts[f] / lang_counts.total() / unseen_prob)
                    for f in known_features
                    if f in lang_counts
                ]
                scores[lang] += sum(gains) / max(len(known_features), 1)
            if known_features:
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, 1 / sum(
        math.exp((s - scores[best_lang]) / math.sqrt(len(words)))
        for s in scores.values()
    )


def test_predictions_match_reference_regardless_of_broadcast_limit(spark):
    rng = random.Random(1)
    alphabets = {"a": "abcde", "b": "cdefgé", "c": "aeg한"}
    vocabularies = {
        lang: generate_words(rng, 150, alphabet) for lang, alphabet in alphabets.items()
    }
    weights = [1 / rank for rank in range(1, 151)]
    samples = [
        (lang, rng.choices(vocabularies[lang], weights, k=80)) for lang in "aaabbc"
    ]
    training_rows = [(lang, " ".join(words)) for lang, words in samples]
    texts = [
        " ".join(rng.sample(vocabularies[lang], rng.randint(1, 4)))
        for lang in "abc" * 15
    ]
    texts += ["xyz", "Ax, ax!"]

    results = []
    for broadcast_limit, min_common_words in ((0, 0), (60, 10), (10_000, 61)):
        model = languages.train_language_model(
            make_dataframe(spark, training_rows, LABELLED_SCHEMA), 4, broadcast_limit
        )
        assert min_common_words <= len(model.common_words) <= broadcast_limit
        predictions_df = languages.identify_language(
            make_documents(spark, texts), model
        )
        results.append(
            [
                row[1:]
                for row in collect_sorted_rows(
                    predictions_df, "doc_id", "lang_pred", "score"
                )
            ]
        )
    assert results[0] == results[1] == results[2]
    expected = [reference_identify_language(training_rows, text) for text in texts]
    assert results[0] == [
        (lang, pytest.approx(score, abs=1e-5)) for lang, score in expected
    ]


def test_rare_word_is_retained_in_vocabulary(spark):
    rows = [("big", "the " * 1_000_000 + "zorro"), ("small", "zorra zorros porro")]
    model = languages.train_language_model(
        make_dataframe(spark, rows, LABELLED_SCHEMA), max_broadcast_entries=1
    )
    predictions_df = languages.identify_language(
        make_documents(spark, ["zorro"]), model
    )
    assert predictions_df.first().lang_pred == "big"


def test_breaks_ties_by_training_size_then_language_name(spark):
    rows = [("a", "x one"), ("c", "x x two two"), ("b", "x x six six")]
    model = languages.train_language_model(make_dataframe(spark, rows, LABELLED_SCHEMA))
    null_id_df = make_documents(spark, ["x", "x", "one"]).withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    predictions = collect_sorted_rows(
        languages.identify_language(null_id_df, model), "text", "lang_pred", "score"
    )
    assert predictions[0][1] == "a" and predictions[1:] == [("x", "b", 1 / 3)] * 2


def test_identify_language_handles_edge_cases(spark):
    rows = [
        ("en", "one two words the same line"),
        ("ko", "한국어 문장"),
        ("el", "οδος"),
    ]
    model = languages.train_language_model(make_dataframe(spark, rows, LABELLED_SCHEMA))
    docs_df = with_conflicting_columns(
        make_documents(spark, ["한국말", "́ ½", *EDGE_CASE_TEXTS]), "score", "lang_pred"
    )
    predictions_df = languages.identify_language(docs_df.union(docs_df), model)
    assert predictions_df.columns == docs_df.columns
    rows = collect_sorted_rows(predictions_df, "doc_id", "text", "lang_pred", "score")
    assert rows[::2] == rows[1::2] and rows[0][2] == "ko" and rows[-1][2] == "en"
    for _, text, lang, score in rows:
        assert (lang != "und") == any(map(str.isalpha, text or "")) == (0 < score <= 1)


def test_model_without_training_data_predicts_undetermined(spark):
    model = languages.train_language_model(make_documents(spark, []))
    predictions_df = languages.identify_language(make_documents(spark, ["word"]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert languages.identify_language(make_documents(spark, []), model).isEmpty()
