"""Finding and redacting personal data with a semi-Markov conditional random field.

The field scores each candidate segment by features of the whole span, such as its sequence of
shapes, its number of digits, its checksum and the words before it, and then chooses boundaries and
kinds together. It finds what patterns cannot: numbers that run into one another, national phone
forms, spelt-out addresses, secrets, and names and birth dates after a cue. The spans of the
patterns are always kept besides. Tagging is a map over the texts, without any shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardline.functions.columns import to_column
from wardline.llm.frames import with_working_columns, restore_columns
from wardline.llm.pii_examples import SPANS_TYPE, generate_synthetic_examples
from wardline.llm.pii_features import ANCHOR_PATTERN, FEATURE_BITS, Candidates
from wardline.llm.pii_patterns import KINDS, Span, sort_spans, pattern_spans
from wardline.llm.semi_markov import (
    Segments,
    viterbi_decode,
    compute_marginals,
    viable_mask,
)
from wardline.llm.training import TrainingSchedule, fit_by_parameter_mixing
from wardline.llm.workers import apply_batch_udf

SCHEDULE = TrainingSchedule(
    rounds=2, steps=192, batch_rows=24, shard_rows=1536, learning_rate=0.7
)
SYNTHETIC_EXAMPLES = 6144

# Label 0 is outside any entity. The weights have a row for each label, then one for each feature.
_LABEL_COUNT = 1 + len(KINDS)
# Candidates whose probabilities are off by less than this are left out of a gradient.
_NEGLIGIBLE = 1e-4


class _Example(NamedTuple):
    segments: Segments
    features: np.ndarray
    labels: np.ndarray
    moves: np.ndarray


@dataclass(frozen=True)
class PiiTagger:
    """A trained field. Null and empty texts hold no spans, and all others are read whole."""

    weights: np.ndarray

    def tag(self, text: str) -> list[Span]:
        """The entities of the most probable labelling of ``text``."""
        transitions, weights = np.split(self.weights, [_LABEL_COUNT])
        candidates, kept = Candidates(text), []
        for (starts, ends), features in candidates:
            scores = weights.take(features.T, axis=0).sum(axis=0)
            worthwhile = viable_mask(scores, transitions).any(axis=1)
            kept.append((starts[worthwhile], ends[worthwhile], scores[worthwhile]))
        if not kept:
            return []
        starts, ends, scores = map(np.concatenate, zip(*kept))
        return [
            Span(KINDS[label - 1], *candidates.characters(start, end))
            for start, end, label in viterbi_decode(
                Segments(starts, ends), scores, transitions
            )
        ]

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The spans of the patterns, and these with every entity that they do not cover."""
        matched = pattern_spans(text)
        covered = np.zeros(len(text), bool)
        for span in matched:
            covered[span.start : span.end] = True
        added = [
            span for span in self.tag(text) if not covered[span.start : span.end].all()
        ]
        return matched, sort_spans(matched + added)

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``pattern_spans`` and ``spans``: arrays of ``(kind, start, end)`` in code points."""
        names = ("pattern_spans", "spans")
        returns = ", ".join(f"{name} {SPANS_TYPE}" for name in names)
        found = self._where_anchored(
            docs.sparkSession, text_col, PiiTagger.spans, returns
        )
        none = F.array().cast(SPANS_TYPE)
        added = {name: F.coalesce(F.col("found")[name], none) for name in names}
        return restore_columns(with_working_columns(docs, found=found), docs, **added)

    def redact(
        self, docs: DataFrame, text_col: str = "text", length_col: str | None = None
    ) -> DataFrame:
        """Replace each span by its kind, as in ``[EMAIL]``. A row without any stays as it is.

        If ``docs`` have the column ``length_col``, it gets the new length of each changed text.
        """
        redacted = self._where_anchored(
            docs.sparkSession, text_col, _redact_text, "string"
        )
        changes = {text_col: redacted, length_col: F.length(redacted)}
        names = [text_col, length_col] if length_col in docs.columns else [text_col]
        return docs.withColumns(
            {name: F.coalesce(changes[name], to_column(name)) for name in names}
        )

    def _where_anchored(
        self, spark: SparkSession, text_col: str, function: Callable, returns: str
    ) -> Column:
        """``function(tagger, text)`` for the texts that hold an anchor, and null for the others."""
        tagger = spark.sparkContext.broadcast(self)
        result_type = to_arrow_type(DataType.fromDDL(returns))

        def apply(texts: pa.Array) -> pa.Array:
            results = [None] * len(texts)
            for row in np.flatnonzero(pc.match_substring_regex(texts, ANCHOR_PATTERN)):
                results[row] = function(
                    tagger.value, texts[row].as_py().decode(errors="replace")
                )
            return pa.array(results, result_type)

        return apply_batch_udf(spark, text_col, apply, returns)


def fit_tagger(examples: DataFrame, schedule: TrainingSchedule = SCHEDULE) -> PiiTagger:
    """Maximise the conditional likelihood of short ``text`` rows with their true ``spans``.

    A span that is no candidate segment, or whose kind is not in ``KINDS``, counts as unlabelled.
    """
    examples = examples.select("text", "spans").where(F.col("text").isNotNull())
    weights = np.zeros((_LABEL_COUNT + (1 << FEATURE_BITS), _LABEL_COUNT))
    weights = fit_by_parameter_mixing(
        examples, weights, _prepare_example, _gradient, schedule
    )
    return PiiTagger(weights.astype(np.float32))


@lru_cache(maxsize=1)
def default_tagger(spark: SparkSession) -> PiiTagger:
    """A tagger trained on made-up lines. It suits any corpus, so a session trains it only once."""
    return fit_tagger(generate_synthetic_examples(spark, SYNTHETIC_EXAMPLES))


def _redact_text(tagger: PiiTagger, text: str) -> str | None:
    """Spans that overlap become one mark. None if there is nothing to replace."""
    parts, done = [], 0
    for span in tagger.spans(text)[1]:
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]]) if parts else None


def _prepare_example(row: dict) -> _Example | None:
    candidates = Candidates(row["text"])
    runs = [(*segments, features) for segments, features in candidates if len(features)]
    if not runs:
        return None
    starts, ends, features = map(np.concatenate, zip(*runs))
    spans = (span for span in row["spans"] or [] if span["kind"] in KINDS)
    truth = {
        (span["start"], span["end"]): 1 + KINDS.index(span["kind"]) for span in spans
    }
    labels = np.array(
        [truth.get(candidates.characters(*pair), 0) for pair in zip(starts, ends)]
    )
    path, reached = [0], 0
    for entity in np.flatnonzero(labels):
        path += [labels[entity]] if starts[entity] == reached else [0, labels[entity]]
        reached = ends[entity]
    moves = np.zeros((_LABEL_COUNT, _LABEL_COUNT))
    np.add.at(moves, (path, [*path[1:], 0]), 1)
    moves[0, 0] = 0
    return _Example(Segments(starts, ends), features, labels, moves)


def _gradient(weights: np.ndarray, examples: list) -> tuple[np.ndarray, np.ndarray]:
    """Expected less observed counts: the gradient of the negative conditional log-likelihood."""
    examples = [example for example in examples if example]
    if not examples:
        return np.arange(_LABEL_COUNT), np.zeros((_LABEL_COUNT, _LABEL_COUNT))
    segments, features, labels, moves = zip(*examples)
    sequence = np.repeat(np.arange(len(examples)), list(map(len, labels)))
    rows = _LABEL_COUNT + np.concatenate(features)
    scores = weights.take(rows.T, axis=0).sum(axis=0)
    segments = Segments(*map(np.concatenate, zip(*segments)))
    errors, expected_moves = compute_marginals(
        sequence, segments, scores, weights[:_LABEL_COUNT]
    )
    errors[np.arange(len(errors)), np.concatenate(labels)] -= 1
    errors[:, 0] = 0
    wrong = np.abs(errors).max(axis=1) > _NEGLIGIBLE
    parts = [
        expected_moves - sum(moves),
        np.repeat(errors[wrong], rows.shape[1], axis=0),
    ]
    return np.concatenate(
        [np.arange(_LABEL_COUNT), rows[wrong].ravel()]
    ), np.concatenate(parts)
