"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed word features scores each text, and ordered thresholds separate the grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.llm.batches import WordCache, map_texts, split_words
from tillhouse.llm.sampling import sampling_key, sample_documents

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
REPEATED_WORD_FEATURE = 0  # Feature index for a word that repeats the previous word.
WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)

BATCH_SIZE = 128
TRAINING_STEPS = 1_500
WEIGHT_LEARNING_RATE = 8.0
THRESHOLD_LEARNING_RATE = 0.3


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, n_rows)


def _hash_word_features(words: list[bytes]) -> pa.Array:
    """Pack two feature hashes per word into one integer: the normalised word and its prefix and suffix shape."""

    def hash_word(word: bytes) -> int:
        normalised = word.decode().lower().strip(string.punctuation)
        shape = word.translate(WORD_SHAPE_TABLE)
        return (crc32(normalised.encode()) % NUM_FEATURES) << FEATURE_BITS | crc32(
            shape[:2] + shape[-2:], 1
        ) % NUM_FEATURES

    return pa.array([hash_word(word) for word in words], pa.int64())


class Featurizer:
    """Converts texts to square-rooted relative feature frequencies, which are largely independent of text length."""

    def __init__(self):
        self._of_words = WordCache(_hash_word_features)

    def __call__(self, texts: pa.Array) -> SparseFeatures:
        words, rows = split_words(texts)
        hashes = self._of_words(words).to_numpy()
        keys = rows << FEATURE_BITS
        repeated_word_keys = (
            keys[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]
            | REPEATED_WORD_FEATURE
        )
        all_keys = np.concatenate(
            [
                keys | hashes >> FEATURE_BITS,
                keys | hashes & (NUM_FEATURES - 1),
                repeated_word_keys,
            ]
        )
        keys, counts = np.unique(all_keys, return_counts=True)
        lengths = np.bincount(rows, minlength=len(texts))
        return SparseFeatures(
            keys >> FEATURE_BITS,
            keys & (NUM_FEATURES - 1),
            np.sqrt(counts / lengths[keys >> FEATURE_BITS]),
        )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


@dataclass(frozen=True)
class OrdinalModel:
    grades: np.ndarray
    """Distinct grades seen in training, in ascending order."""
    thresholds: np.ndarray
    """Cut points between adjacent grades, in ascending order."""
    weights: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return probabilities with one row per score and one column per grade."""
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(_sigmoid(edges - scores[:, None]), axis=1)


def ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Build thresholds from an unconstrained first value followed by log gaps, which guarantees they stay ordered."""
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def loss_gradients(
    scores: np.ndarray, labels: np.ndarray, threshold_params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to ``scores`` and ``threshold_params``."""
    edges = np.concatenate([[-np.inf], ordered_thresholds(threshold_params), [np.inf]])
    prob_below = _sigmoid(edges[labels] - scores)
    prob_above = _sigmoid(scores - edges[labels + 1])
    gap_term = 1 / np.expm1(np.diff(edges))[labels]
    edge_grad = np.bincount(labels, prob_below + gap_term, len(edges))
    edge_grad -= np.bincount(labels + 1, prob_above + gap_term, len(edges))
    threshold_grad = np.cumsum(edge_grad[-2:0:-1])[::-1]
    threshold_grad[1:] *= np.exp(threshold_params[1:])
    return prob_above - prob_below, threshold_grad


def fit(features: SparseFeatures, grades: np.ndarray, penalty: float) -> OrdinalModel:
    """Fit pre-shuffled rows using adaptive dual averaging with an L1 ``penalty`` (Duchi et al., 2011).

    Only a few words are predictive of the grade, and the penalty prevents overfitting to the many rare ones.
    """
    unique_grades, labels = np.unique(grades, return_inverse=True)
    active_features, columns = np.unique(features.columns, return_inverse=True)
    weights, weight_grad_sum, weight_grad_sq_sum = np.zeros((3, len(active_features)))
    threshold_params, threshold_grad_sq_sum = np.zeros(
        (2, max(len(unique_grades) - 1, 0))
    )
    batch_starts = range(0, len(grades), BATCH_SIZE)
    n_seen = 0
    for step in range(TRAINING_STEPS if len(unique_grades) > 1 else 0):
        start = batch_starts[step % len(batch_starts)]
        batch_slice = slice(
            *np.searchsorted(features.rows, [start, start + BATCH_SIZE])
        )
        batch = SparseFeatures(
            features.rows[batch_slice] - start,
            columns[batch_slice],
            features.values[batch_slice],
        )
        batch_labels = labels[start : start + BATCH_SIZE]
        score_grad, threshold_grad = loss_gradients(
            batch.scores(weights, len(batch_labels)), batch_labels, threshold_params
        )
        weight_grad = np.bincount(
            batch.columns, score_grad[batch.rows] * batch.values, len(active_features)
        )
        n_seen += len(batch_labels)
        weight_grad_sum += weight_grad
        weight_grad_sq_sum += weight_grad**2
        weights = (
            WEIGHT_LEARNING_RATE
            * (
                np.clip(weight_grad_sum, -penalty * n_seen, penalty * n_seen)
                - weight_grad_sum
            )
            / np.sqrt(weight_grad_sq_sum + 1)
        )
        threshold_grad_sq_sum += threshold_grad**2
        threshold_params -= (
            THRESHOLD_LEARNING_RATE
            * threshold_grad
            / np.sqrt(threshold_grad_sq_sum + 1)
        )
    all_weights = np.zeros(NUM_FEATURES)
    all_weights[active_features] = weights
    return OrdinalModel(
        unique_grades, ordered_thresholds(threshold_params), all_weights
    )


def train(
    docs: DataFrame,
    ratings: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 << 20,
    penalty: float = 1e-4,
) -> OrdinalModel:
    """Train a model on ``ratings``, which has ``doc_id`` and a numeric ``grade`` (higher is better).

    A single task fits the model on a random sample capped at ``max_documents`` rated documents and ``max_bytes``
    of text. Ratings with a null id or grade are ignored, and documents with multiple ratings use the lowest grade.
    """
    min_grades = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sample = sample_documents(
        docs.select("doc_id", "text").join(min_grades, "doc_id"),
        max_documents,
        max_bytes,
    )

    def init_task():
        featurize = Featurizer()

        def featurize_batch(texts: pa.Array) -> list[pa.Array]:
            rows, columns, values = featurize(texts)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            return [
                pa.ListArray.from_arrays(offsets, columns),
                pa.ListArray.from_arrays(offsets, values),
            ]

        return featurize_batch

    def fit_examples(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("lot")
        columns = examples["columns"].combine_chunks()
        values = examples["values"].combine_chunks()
        coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
        model = fit(
            SparseFeatures(*(array.to_numpy() for array in coo_arrays)),
            examples["grade"].to_numpy(),
            penalty,
        )
        return pa.table(
            {
                name: [array.astype(np.float64).tobytes()]
                for name, array in vars(model).items()
            }
        )

    sample_grades = sample.select(
        "doc_id", col("grade").cast("double"), sampling_key().alias("lot")
    )
    examples = map_texts(
        sample, init_task, "columns array<int>, values array<float>"
    ).join(sample_grades, "doc_id")
    model_rows = (
        examples.groupBy()
        .applyInArrow(fit_examples, "grades binary, thresholds binary, weights binary")
        .collect()
    )
    return OrdinalModel(*map(np.frombuffer, model_rows[0] if model_rows else [b""] * 3))


def score_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row, without a shuffle.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true when it is at least
    ``min_probability``. Duplicate rows and null ids are scored normally. Texts without words have no features
    and get the lowest grade. A model trained on no ratings keeps every row and returns null scores.
    """
    output_schema = "expected_grade double, tail_probability double"
    if not len(model.grades):
        null_columns = (
            f"double(NULL) AS {name}" for name in ("expected_grade", "tail_probability")
        )
        return docs.selectExpr(
            "bigint(doc_id) AS doc_id", *null_columns, "true AS kept"
        )

    def init_task():
        featurize = Featurizer()

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            features = featurize(texts)
            probabilities = model.probabilities(
                features.scores(model.weights, len(texts))
            )
            probabilities[np.bincount(features.rows, minlength=len(texts)) == 0] = (
                model.grades == model.grades[0]
            )
            return [
                probabilities @ model.grades,
                np.clip(probabilities @ (model.grades >= min_grade), 0, 1),
            ]

        return score_batch

    return map_texts(docs, init_task, output_schema).withColumn(
        "kept", col("tail_probability") >= min_probability
    )
