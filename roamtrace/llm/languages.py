"""Language identification using the HeLI method (Jauhiainen et al., 2016).

Words seen in training are scored by their log frequency in each language. Out-of-vocabulary words
back off to character n-grams, using the largest n for which at least one n-gram was seen.

The model is an unpruned table of all training features. Only the most frequent words are broadcast,
which is enough to score most of a text map-side; the remaining words are joined with the table.
Gains are integers, so predictions are identical whichever path scores a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.llm.classifiers import is_held_out
from roamtrace.llm.words import (
    LETTERS_TABLE,
    PostingsIndex,
    WordBatch,
    slice_by_byte_size,
    expand_ranges,
    hash_ranges,
    to_utf8_buffer,
)
from roamtrace.operators.reshape import make_temp_column_names
from roamtrace.storage.scratch import materialize_with_shuffle_cleanup

UNDETERMINED = "und"

# Gains are stored as fixed-point integers, in millionths.
GAIN_SCALE = 1_000_000

# Pseudocount for features unseen in a language, relative to the largest language's total count.
_SMOOTHING_COUNT = 0.1

# Backoff level for whole words. All other levels are character n-gram lengths.
_WORD_LEVEL = 0
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Word and character n-gram frequencies for each language.

    Attributes:
        languages: Language names, in descending order of training data size.
        levels: A materialized table of feature hash `key` and `gains` per level, in backoff order.
            `gains` lists the `lang_no` of each language in which the feature occurs, with its
            `gain`: the feature's log frequency relative to that of an unseen feature.
        common_words: The `key`, `lang_no` and `gain` of the broadcast words.
    """

    languages: list[str]
    levels: dict[int, DataFrame]
    common_words: pa.Table


def _hash_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words or their space-padded n-grams, and the word index of each hash."""
    if level == _WORD_LEVEL:
        data, offsets = to_utf8_buffer(words)
        return hash_ranges(data, offsets[:-1], offsets[1:]).view(np.int64), np.arange(
            len(words)
        )
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    word_starts = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_starts) - level + 1, 0)
    ngram_starts = expand_ranges(word_starts[:-1], counts)
    keys = hash_ranges(
        data, char_offsets[ngram_starts], char_offsets[ngram_starts + level]
    )
    return keys.view(np.int64), np.repeat(np.arange(len(words)), counts)


def count_language_features(
    labelled_docs: DataFrame, max_ngram_length: int = 4
) -> DataFrame:
    """Count words and n-grams per language, returning `lang`, `level`, `key` and `n`.

    Words are lowercased runs of letters. Rows with a null `lang` or `text` are dropped. Words are
    aggregated first, so n-grams are extracted only from the distinct words.
    """

    def split_by_language(
        batches: Iterator[pa.RecordBatch], column: str
    ) -> Iterator[tuple]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for row_slice in slice_by_byte_size(lang_batch[column], _BATCH_BYTES):
                    yield lang, lang_batch[row_slice]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in split_by_language(batches, "text"):
            words = WordBatch.folded(batch["text"], LETTERS_TABLE).strings()
            distinct_words, counts = words.cast(pa.string()).value_counts().flatten()
            langs = pa.repeat(lang, len(distinct_words))
            yield pa.record_batch(
                [langs, distinct_words, counts], ["lang", "word", "n"]
            )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in split_by_language(batches, "word"):
            for level in range(max_ngram_length + 1):
                keys, word_indices = _hash_features(batch["word"], level)
                encoded = pa.array(keys).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), batch["n"].to_numpy()[word_indices]
                )
                labels = [pa.repeat(label, len(counts)) for label in (lang, level)]
                columns = [*labels, encoded.dictionary, counts.astype(np.int64)]
                yield pa.record_batch(columns, ["lang", "level", "key", "n"])

    return (
        labelled_docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(count_features, "lang string, level long, key long, n long")
        .groupBy("lang", "level", "key")
        .agg(F.sum("n").alias("n"))
    )


def train_language_model(
    labelled_docs: DataFrame,
    max_ngram_length: int = 4,
    max_broadcast_entries: int = 1_000_000,
) -> LanguageModel:
    """Train a model on all `text` labelled with a `lang`, without pruning words or n-grams.

    At most `max_broadcast_entries` (word, language) pairs are broadcast. This affects only shuffle
    volume, not predictions.
    """
    counts = materialize_with_shuffle_cleanup(
        count_language_features(labelled_docs, max_ngram_length), "feature-counts"
    )
    totals = materialize_with_shuffle_cleanup(
        counts.groupBy("lang", "level")
        .agg(F.sum("n").alias("total"))
        .withColumn("largest", F.max("total").over(Window.partitionBy("level"))),
        "totals",
    )
    lang_sort_keys = totals.where(F.col("level") == _WORD_LEVEL).select(
        -F.col("total"), "lang"
    )
    languages = [lang for _, lang in sorted(lang_sort_keys.collect())]

    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    ratio_to_unseen = F.col("n") / F.col("total") * F.col("largest") / _SMOOTHING_COUNT
    gain = F.rint(GAIN_SCALE * F.log(ratio_to_unseen))
    entry = F.struct(
        lang_index.cast("int").alias("lang_no"), gain.cast("int").alias("gain")
    )
    features = materialize_with_shuffle_cleanup(
        counts.join(totals, ["lang", "level"])
        .groupBy("level", "key")
        .agg(
            F.floor(F.log2(F.sum("n"))).alias("magnitude"),
            F.collect_list(entry).alias("gains"),
        ),
        "language-model",
    )
    levels = {
        level: features.where(F.col("level") == level).drop("level")
        for level in (_WORD_LEVEL, *range(max_ngram_length, 0, -1))
    }
    return LanguageModel(
        languages,
        levels,
        _select_most_frequent(levels[_WORD_LEVEL], max_broadcast_entries),
    )


def _select_most_frequent(words: DataFrame, max_entries: int) -> pa.Table:
    """Collect entries from the highest frequency buckets (`magnitude`) that fit in `max_entries`.

    Words seen only once are always excluded, because they are cheaper to join than to broadcast.
    """
    words = words.where(F.col("magnitude") > 0)
    sizes = sorted(
        words.groupBy("magnitude").agg(F.sum(F.size("gains"))).collect(), reverse=True
    )
    totals = np.cumsum([size for _, size in sizes])
    top_buckets = [
        magnitude
        for (magnitude, _), total in zip(sizes, totals)
        if total <= max_entries
    ]
    return (
        words.where(F.col("magnitude").isin(top_buckets))
        .select("key", F.inline("gains"))
        .toArrow()
    )


def score_words(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the mean `gains` per `word_id` at the first backoff level that matches its `word`.

    Languages with none of the matched features are omitted. `word_id` must be unique.
    """

    def extract_features(
        batches: Iterator[pa.RecordBatch], level: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_byte_size(batch["word"]):
                keys, word_indices = _hash_features(batch["word"][row_slice], level)
                yield pa.record_batch(
                    {
                        "word_id": batch["word_id"][row_slice].take(word_indices),
                        "key": keys,
                    }
                )

    mean_gain = F.call_function("div", F.col("total"), F.col("n_found")).cast("int")
    unscored = words.select("word_id", "word")
    scored = None
    for level, table in model.levels.items():
        features = unscored.mapInArrow(
            partial(extract_features, level=level), "word_id long, key long"
        )
        matches = features.join(table, "key").select("word_id", "gains")
        if level != _WORD_LEVEL:
            matches = (
                matches.withColumn(
                    "n_found", F.count("*").over(Window.partitionBy("word_id"))
                )
                .select("word_id", "n_found", F.inline("gains"))
                .groupBy("word_id", "n_found", "lang_no")
                .agg(F.sum("gain").alias("total"))
                .groupBy("word_id")
                .agg(
                    F.collect_list(F.struct("lang_no", mean_gain.alias("gain"))).alias(
                        "gains"
                    )
                )
            )
        joined = materialize_with_shuffle_cleanup(
            unscored.join(matches, "word_id", "left"), "word-scores"
        )
        level_scores = joined.where(F.isnotnull("gains")).select("word_id", "gains")
        scored = level_scores if scored is None else scored.unionByName(level_scores)
        unscored = joined.where(F.isnull("gains")).select("word_id", "word")
        if unscored.isEmpty():
            break
    return scored


def _score_common_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return common-word gain `sums` and the `rare` words per distinct `doc_id` and `text_hash`.

    `n_words` counts both common and rare words, and is 0 for texts with no letters.
    """
    n_languages = len(model.languages)
    keys, lang_indices, gains = (
        column.to_numpy() for column in model.common_words.columns
    )

    def score_batch(texts: pa.Array, common_index: PostingsIndex) -> pa.StructArray:
        words = WordBatch.folded(texts, LETTERS_TABLE)
        encoded = words.strings().cast(pa.string()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        text_ids = words.text_numbers
        matched_ids, slots = common_index.find(
            _hash_features(encoded.dictionary, _WORD_LEVEL)[0]
        )
        entries, counts = common_index.entries(slots)
        gain_matrix = np.zeros((n_languages, len(encoded.dictionary)), np.int32)
        gain_matrix[lang_indices[entries], np.repeat(matched_ids, counts)] = gains[
            entries
        ]
        sums = [
            np.bincount(text_ids, lang_gains[word_ids], len(texts))
            for lang_gains in gain_matrix
        ]

        is_rare = ~gain_matrix.any(axis=0)[word_ids]
        pairs, pair_counts = np.unique(
            text_ids[is_rare] << 32 | word_ids[is_rare], return_counts=True
        )
        rare_words = pa.StructArray.from_arrays(
            [encoded.dictionary.take(pairs & 0xFFFFFFFF), pair_counts],
            ["word", "times"],
        )
        has_letter = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(
            False
        )
        offsets = np.arange(len(texts) + 1)
        columns = [
            words.counts * has_letter,
            pa.ListArray.from_arrays(
                offsets * n_languages, np.array(sums, np.int64).T.ravel()
            ),
            pa.ListArray.from_arrays(np.searchsorted(pairs >> 32, offsets), rare_words),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "sums", "rare"])

    @F.arrow_udf(
        "n_words long, sums array<long>, rare array<struct<word: string, times: long>>"
    )
    def scores_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common_index = PostingsIndex(keys)
        for texts in batches:
            for row_slice in slice_by_byte_size(texts, _BATCH_BYTES):
                yield score_batch(texts[row_slice], common_index)

    return (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            scores_udf("text").alias("scores"),
        )
        .select("doc_id", "text_hash", "scores.*")
        .dropDuplicates(["doc_id", "text_hash"])
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the highest-scoring language for `text`, and its confidence `score`.

    The score, from 0 to 1, is a softmax over the languages. Summed gains are divided by the square
    root of the word count, because the words in a text are not independent. Ties are broken by most
    training data, then by name. The prediction is `und` with score 0 if the text is null or has no
    letters, or if the model has no languages.

    All rows, including duplicates, and all other columns are preserved. Existing columns with the
    same names as the new ones are overwritten. `doc_id` may be null; it is used only to spread
    duplicate texts across partitions and avoid skew.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    key_cols = ["doc_id", "text_hash"]
    common_scores = materialize_with_shuffle_cleanup(
        _score_common_words(docs, model), "common-scores"
    )
    rare_counts = common_scores.select(*key_cols, F.inline("rare")).withColumn(
        "word_id", F.xxhash64("word")
    )
    rare_words = materialize_with_shuffle_cleanup(
        rare_counts.select("word_id", "word").distinct(), "rare-words"
    )
    rare_scores = (
        rare_counts.join(score_words(rare_words, model), "word_id")
        .select(*key_cols, "times", F.inline("gains"))
        .select(*key_cols, "lang_no", (F.col("times") * F.col("gain")).alias("gain"))
    )
    sums = F.col("sums")
    has_letter = F.col("n_words") > 0
    scale = GAIN_SCALE * F.sqrt("n_words")
    exp_sum = F.aggregate(
        sums, F.lit(0.0), lambda acc, x: acc + F.exp((x - F.col("best")) / scale)
    )
    best_lang = F.element_at(
        F.lit(model.languages), F.array_position(sums, F.col("best")).cast("int")
    )
    id_col, hash_col, lang_col, score_col, input_hash_col = make_temp_column_names(
        docs, *key_cols, "lang", "score", "hash"
    )
    predictions = materialize_with_shuffle_cleanup(
        common_scores.select(
            *key_cols, "n_words", F.posexplode("sums").alias("lang_no", "gain")
        )
        .unionByName(rare_scores, allowMissingColumns=True)
        .groupBy(*key_cols, "lang_no")
        .agg(F.sum("gain").alias("gain"), F.max("n_words").alias("n_words"))
        .groupBy(*key_cols, "n_words")
        .agg(
            F.sort_array(F.collect_list(F.struct("lang_no", "gain")))["gain"].alias(
                "sums"
            ),
            F.max("gain").alias("best"),
        )
        .select(
            *key_cols,
            F.when(has_letter, best_lang).otherwise(UNDETERMINED),
            F.when(has_letter, 1 / exp_sum).otherwise(0.0),
        )
        .toDF(id_col, hash_col, lang_col, score_col),
        "languages",
    )
    # Compute the hash as a separate column so Spark can prune `text` before the join if unused.
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        F.col(input_hash_col) == F.col(hash_col)
    )
    return (
        docs.withColumn(input_hash_col, F.xxhash64("text"))
        .join(predictions, join_condition, "left")
        .withColumns({"lang_pred": F.col(lang_col), "score": F.col(score_col)})
        .drop(input_hash_col, *predictions.columns)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", is_held_out()
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
