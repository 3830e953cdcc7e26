"""A quality classifier: a factorisation machine over words, text structure and metadata.

Each feature has a linear weight and a vector of latent factors. Pairwise interactions are the inner
products of those vectors (Rendle, "Factorization Machines", 2010). Their total is half the
difference between the squared sum and the sum of squares, so scoring is linear in the feature count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import to_column
from wardline.llm.frames import with_working_columns, restore_columns
from wardline.llm.text_profile import TextProfile
from wardline.llm.training import TrainingSchedule, fit_by_parameter_mixing
from wardline.llm.workers import apply_row_udf
from wardline.runtime import materialize

MAX_LABELS = 32_768

_WORD_SLOTS = 1 << 15
_METADATA_SLOTS = 1 << 10
_DENSE_SLOTS = 16
# L2 norm of the bag-of-words vector. Kept small to avoid overfitting when there are few labels.
_WORD_NORM = 0.5
_METADATA_VALUE = 0.25
_PENALTY = 0.01

Features = tuple[np.ndarray, np.ndarray]


def features(text: bytes, metadata_hashes: Sequence[int]) -> Features:
    """Return a sparse feature vector as distinct slots and values. Slot 0 is the bias, always 1."""
    profile = TextProfile(text)
    hashes = np.fromiter(map(crc32, profile.words), np.int64, profile.n_words)
    word_slots, counts = np.unique(hashes % _WORD_SLOTS, return_counts=True)
    metadata_slots = np.array(
        sorted({value % _METADATA_SLOTS for value in metadata_hashes}), np.int64
    )
    dense = [1.0, *_structure_features(profile, counts)]
    slots = [
        np.arange(len(dense)),
        _DENSE_SLOTS + metadata_slots,
        _DENSE_SLOTS + _METADATA_SLOTS + word_slots,
    ]
    word_values = _WORD_NORM * np.sqrt(counts / max(profile.n_words, 1))
    values = [dense, np.full(len(metadata_slots), _METADATA_VALUE), word_values]
    return np.concatenate(slots).astype(np.uint16), np.concatenate(values).astype(
        np.float16
    )


def logit(weights: np.ndarray, slots: np.ndarray, values: np.ndarray) -> float:
    """Compute a document's logit. Column 0 of ``weights`` is linear; the rest are latent factors."""
    terms = weights[slots] * values.astype(np.float64)[:, None]
    sums, factors = terms.sum(axis=0), terms[:, 1:]
    return float(sums[0] + (sums[1:] @ sums[1:] - np.vdot(factors, factors)) / 2)


def log_loss_gradient(
    weights: np.ndarray, examples: list
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient of the regularised log loss over ``(slots, values, label)`` examples."""
    grads = []
    for slots, values, label in examples:
        error = _sigmoid(logit(weights, slots, values)) - label
        values = values.astype(np.float64)[:, None]
        terms = weights[slots] * values
        logit_grad = terms.sum(axis=0) - terms
        logit_grad[:, 0] = 1
        terms[:, 0] = 0
        grads.append(values * (error * logit_grad + _PENALTY * terms))
    return np.concatenate([slots for slots, _, _ in examples]), np.concatenate(grads)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and its input columns."""

    weights: np.ndarray
    text_col: str
    metadata: Sequence[Column]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``: the probability of label 1. Null and empty texts are scored too."""
        spark = docs.sparkSession
        weights_bc = spark.sparkContext.broadcast(self.weights)

        def predict_proba(text: bytes, metadata_hashes: list[int]) -> float:
            return _sigmoid(logit(weights_bc.value, *features(text, metadata_hashes)))

        score = apply_row_udf(
            spark, self.text_col, predict_proba, "double", _hash_metadata(self.metadata)
        )
        return restore_columns(
            with_working_columns(docs, score=score), docs, score=F.col("score")
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: Sequence[Column] = (),
    rank: int = 8,
    max_labels: int = MAX_LABELS,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> QualityModel:
    """Fit a factorisation machine with ``rank`` latent factors on documents labelled 0 or 1.

    At most ``max_labels`` labelled ids are sampled by hash, so they can be broadcast to avoid
    shuffling the text. ``metadata`` lists categorical columns of ``docs``; null is its own category.
    Non-binary labels and null ids are ignored, multiple labels for an id are averaged, and
    identical rows are deduplicated. With no labels, every score is close to 0.5.
    """
    doc_labels = labels.select(
        to_column(id_col).alias("id"), to_column(label_col).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label in (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    inputs = docs.select(
        to_column(id_col), to_column(text_col), _hash_metadata(metadata)
    )
    inputs = inputs.toDF("id", "text", "metadata")
    matched_labels = doc_labels.join(inputs.select("id").distinct(), "id")
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("id"), "id").limit(max_labels)
    )
    return_type = "slots binary, values binary"
    serialized = apply_row_udf(
        docs.sparkSession, "text", _serialize_features, return_type, F.col("metadata")
    )
    examples = inputs.join(F.broadcast(sampled_labels), "id").select(
        "id", "label", serialized.alias("packed")
    )

    shape = (_DENSE_SLOTS + _METADATA_SLOTS + _WORD_SLOTS, 1 + rank)
    weights = np.random.default_rng(0).normal(0, 0.02, shape)
    weights[:, 0] = 0
    examples = examples.select("id", "label", "packed.*").distinct()
    weights = fit_by_parameter_mixing(
        examples, weights, _deserialize_example, log_loss_gradient, schedule
    )
    return QualityModel(weights, text_col, metadata)


def _structure_features(profile: TextProfile, word_counts: np.ndarray) -> list[float]:
    """Compute text structure statistics, each scaled to roughly [0, 1]."""
    n_words = max(profile.n_words, 1)
    n_chars = max(profile.word_chars, 1)
    n_lines = max(profile.n_lines, 1)
    return [
        min(math.log(n_words) / 10, 1),
        min(math.log(n_chars / n_words) / 3, 1),
        min(math.log(n_words / n_lines) / 8, 1),
        math.sqrt(min(profile.n_symbols / n_words, 1)),
        min(profile.count_of(b"!?") / n_words, 1),
        min(profile.count_of(b".,;:") / n_words, 1),
        profile.count_of(b"0123456789") / n_chars,
        profile.n_capitals / n_chars,
        1 - profile.n_letters / n_chars,
        profile.n_dup_lines / n_lines,
        profile.n_repeat_words / n_words,
        float(word_counts.max(initial=1) - 1) / n_words,
    ]


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (
        F.xxhash64(F.lit(i), value.cast("string")) for i, value in enumerate(metadata)
    )
    return F.array(*hashes).cast("array<long>")


def _serialize_features(text: bytes, metadata_hashes: list[int]) -> tuple[bytes, ...]:
    return tuple(array.tobytes() for array in features(text, metadata_hashes))


def _deserialize_example(row: dict) -> tuple[np.ndarray, np.ndarray, float]:
    slots = np.frombuffer(row["slots"], np.uint16)
    values = np.frombuffer(row["values"], np.float16)
    return slots, values, row["label"]


def _sigmoid(value: float) -> float:
    return (1 + math.tanh(value / 2)) / 2
