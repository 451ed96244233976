"""A quality classifier based on random indexing (Kanerva, Kristoferson and Holst, 2000).

Builds word vectors from the full corpus with Spark, fits a small MLP on labelled documents, and
then scores each row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace.llm.words import (
    SPACE,
    WordBatch,
    slice_by_byte_size,
    expand_ranges,
    hash_ranges,
)


def is_held_out() -> Column:
    """Check whether a row is in the test split, a deterministic third of all `doc_id`s."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


# Byte classes: 0 = space, 1 = word, 2 = punctuation. A token is a run of class 1 or of class 2.
_BYTE_CLASSES = bytes(
    0 if byte == SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)

# The non-zero entries of an index vector.
_INDEX_SIGNS = (1, -1, 1, -1)


def _hash_tokens_to_slots(
    texts: pa.Array, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row in the word vector matrix and the offset of each text's first token.

    Case and punctuation are preserved because they are strong quality signals.
    """
    words = WordBatch.split(texts)
    classes = np.frombuffer(words.data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(np.diff(classes, prepend=np.uint8(0)) != 0)
    token_runs = np.flatnonzero(classes[boundaries] != 0)
    starts = boundaries[token_runs]
    slots = hash_ranges(words.data, starts, boundaries[token_runs + 1]) % np.uint64(
        n_slots
    )
    return slots.view(np.int64), np.searchsorted(
        starts, np.append(words.text_starts, len(classes))
    )


def train_word_vectors(
    docs: DataFrame,
    n_slots: int = 2**15,
    dimensions: int = 64,
    window: int = 2,
    seed: int = 0,
) -> np.ndarray:
    """Train L2-normalized word vectors on `text` and return a matrix with `n_slots` rows.

    Each token has a sparse random *index vector*. Its word vector is the sum of the index vectors
    of the tokens within `window` positions of it, over the whole corpus. Tokens are hashed to rows,
    so the matrix has a fixed size. The sums are integers and do not depend on partitioning.
    """
    rng = np.random.default_rng(seed)
    index_columns = rng.integers(
        dimensions, size=(len(_INDEX_SIGNS), n_slots), dtype=np.int16
    )

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_slots * dimensions, np.int64)
        for batch in batches:
            for rows in slice_by_byte_size(batch["text"]):
                slots, offsets = _hash_tokens_to_slots(batch["text"][rows], n_slots)
                for distance in range(1, window + 1):
                    idx = expand_ranges(
                        offsets[:-1], np.maximum(np.diff(offsets) - distance, 0)
                    )
                    left, right = slots[idx], slots[idx + distance]
                    for token, context in ((left, right), (right, left)):
                        row_starts = token * dimensions
                        for columns, sign in zip(index_columns, _INDEX_SIGNS):
                            np.add.at(sums, row_starts + columns[context], sign)
        matrix = sums.reshape(n_slots, dimensions)
        used_slots = np.flatnonzero(matrix.any(axis=1))
        vectors = pa.FixedSizeListArray.from_arrays(
            matrix[used_slots].ravel(), dimensions
        )
        yield pa.record_batch(
            [used_slots, vectors.cast(pa.list_(pa.int64()))], ["slot", "vector"]
        )

    slot_sums = (
        docs.select("text")
        .mapInArrow(sum_context_vectors, "slot long, vector array<long>")
        .groupBy("slot")
        .agg(
            F.array(*(F.sum(F.col("vector")[i]) for i in range(dimensions))).alias(
                "vector"
            )
        )
        .toArrow()
    )
    vectors = np.zeros((n_slots, dimensions))
    sums = pc.list_flatten(slot_sums["vector"]).to_numpy().reshape(-1, dimensions)
    vectors[slot_sums["slot"].to_numpy()] = sums
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype("f4")


def _pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into two concatenated sums, both divided by its token count.

    One sums over all tokens and the other over distinct tokens, so the pair captures repetition.
    """
    slots, offsets = _hash_tokens_to_slots(texts, len(word_vectors))
    pooled = np.zeros((len(texts), 2, word_vectors.shape[1]))
    for i in np.flatnonzero(np.diff(offsets)):
        unique_slots, counts = np.unique(
            slots[offsets[i] : offsets[i + 1]], return_counts=True
        )
        weights = np.array([counts, counts > 0], np.float32)
        pooled[i] = weights @ word_vectors[unique_slots] / counts.sum()
    return pooled.reshape(len(texts), -1)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with one ReLU hidden layer and a temperature-scaled output logit."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            self.hidden(features) @ self.output_weights + self.output_bias
        ) / self.temperature


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 1500,
    batch_size: int = 256,
    learning_rate: float = 0.01,
    weight_decay: float = 1e-3,
    seed: int = 0,
) -> MLPClassifier:
    """Fit an MLP by minimizing log loss with Adam. With no training rows it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_rows, n_features = features.shape
    weights = rng.normal(0, n_features**-0.5, (n_features, hidden_units))
    parameters = [weights, np.zeros(hidden_units), np.zeros(hidden_units), np.zeros(1)]
    mlp = MLPClassifier(*parameters)
    if not n_rows:
        return mlp

    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    scaled_features = (features - mean) / scale
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1):
        batch_idx = rng.integers(n_rows, size=batch_size)
        inputs = scaled_features[batch_idx]
        hidden = mlp.hidden(inputs)
        logit_grad = (_sigmoid(mlp.logits(inputs)) - labels[batch_idx]) / batch_size
        hidden_grad = np.outer(logit_grad, mlp.output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_grad + weight_decay * mlp.hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + weight_decay * mlp.output_weights,
            logit_grad.sum(),
        ]
        step_size = (
            learning_rate
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    # Fold feature standardization into the first layer.
    weights = mlp.hidden_weights / scale[:, None]
    bias = mlp.hidden_bias - mean @ weights
    return replace(mlp, hidden_weights=weights, hidden_bias=bias)


def calibrate_temperature(
    mlp: MLPClassifier, features: np.ndarray, labels: np.ndarray
) -> MLPClassifier:
    """Select the temperature that minimizes log loss on a held-out calibration set.

    Labels are smoothed as in Platt (1999), so a small, perfectly classified set does not make the
    model overconfident. The temperature is unchanged unless both classes are present.
    """
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    if not (n_pos and n_neg):
        return mlp
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    factors = np.geomspace(0.05, 20, 241)
    logits = mlp.logits(features) / factors[:, None]
    losses = (np.logaddexp(0, logits) - targets * logits).mean(axis=1)
    return replace(mlp, temperature=mlp.temperature * factors[losses.argmin()])


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: MLPClassifier


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 20_000,
    n_slots: int = 2**15,
) -> QualityModel:
    """Train word vectors on all `docs`, and an MLP on `labels` (`doc_id`, `quality`).

    The MLP is fitted in memory on at most `max_labelled_rows` documents, sampled by a hash of
    their id. Every fifth example of each class is held out for calibration. Labels other than 0
    and 1, and texts without tokens, are excluded. If a document has several labels, the lowest is
    used. Tokens are hashed into `n_slots` vectors, which take 256 bytes each in every task.
    """
    word_vectors = train_word_vectors(docs, n_slots=n_slots)

    @F.arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_byte_size(texts):
                yield pa.array(
                    list(_pool_word_vectors(texts[rows], word_vectors)),
                    pa.list_(pa.float64()),
                )

    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .groupBy(F.xxhash64("doc_id").alias("draw"), "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
    features = pc.list_flatten(examples["features"]).to_numpy()
    features = features.reshape(-1, 2 * word_vectors.shape[1])
    has_tokens = features.any(axis=1)
    features = features[has_tokens]
    targets = examples["label"].to_numpy()[has_tokens]
    calib_mask = (np.arange(len(targets)) - np.searchsorted(targets, targets)) % 5 == 4
    mlp = fit_mlp(features[~calib_mask], targets[~calib_mask])
    return QualityModel(
        word_vectors,
        calibrate_temperature(mlp, features[calib_mask], targets[calib_mask]),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the calibrated probability that the full `text` is high quality.

    Null and empty texts, and texts with no tokens known to the model, score 0. All rows, including
    duplicates, and all other columns are preserved; an existing `score` column is overwritten.
    """

    @F.arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_byte_size(texts):
                features = _pool_word_vectors(texts[rows], model.word_vectors)
                probabilities = _sigmoid(model.network.logits(features)).round(9)
                yield pa.array(probabilities * features.any(axis=1))

    return docs.withColumn("score", predict_quality("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_quality_model(docs, labels.where(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
