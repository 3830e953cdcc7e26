"""Quality rules, applied as a cascade that short-circuits at a document's first rejection.

Each rule's cost and rejections are profiled on a sample. The rules are then ordered greedily by
rejections per unit cost on the remaining documents. The order affects runtime and which rule is
reported, but never which documents pass.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.frames import expand_struct
from wardline.llm.text_profile import TextProfile
from wardline.llm.workers import Batches, take_first_texts, map_batches, apply_row_udf

MIN_WORDS = 50
SAMPLE_DOCS = 2000


class Rule(NamedTuple):
    """A named predicate that returns True for texts to reject."""

    name: str
    rejects: Callable[[TextProfile], bool]


class SampleOutcome(NamedTuple):
    """The count and total per-rule cost of sampled documents rejected by the same set of rules."""

    rejected: Sequence[bool]
    documents: int
    costs: Sequence[float]


DEFAULT_RULES = (
    Rule("too_few_words", lambda profile: profile.n_words < MIN_WORDS),
    Rule(
        "repeated_words", lambda profile: 2 * profile.n_repeat_words > profile.n_words
    ),
    Rule("repeated_lines", lambda profile: 2 * profile.n_dup_lines > profile.n_lines),
    Rule("many_symbols", lambda profile: 10 * profile.n_symbols > profile.n_words),
    Rule("few_letters", lambda profile: 2 * profile.n_letters < profile.word_chars),
    Rule("mostly_capitals", lambda profile: 2 * profile.n_capitals > profile.n_letters),
    Rule("short_words", lambda profile: profile.word_chars < 2 * profile.n_words),
    Rule("long_words", lambda profile: profile.word_chars > 15 * profile.n_words),
)


@dataclass(frozen=True)
class RuleCascade:
    """Rules in evaluation order. Null and empty texts are treated as having no words."""

    rules: Sequence[Rule]

    def first_rejection(self, profile: TextProfile) -> str | None:
        """Return the name of the first rule to reject the text, or None. Later rules are skipped."""
        return next((rule.name for rule in self.rules if rule.rejects(profile)), None)

    def judge(
        self, docs: DataFrame, text_col: str = "text", measures: Sequence[str] = ()
    ) -> DataFrame:
        """Add the ``TextProfile`` metrics named in ``measures``, ``rejected_by`` and ``kept``."""

        def evaluate_text(text: bytes) -> tuple:
            profile = TextProfile(text)
            rejected_by = self.first_rejection(profile)
            return (
                *(getattr(profile, measure) for measure in measures),
                rejected_by,
                rejected_by is None,
            )

        fields = [
            *(f"{measure} long" for measure in measures),
            "rejected_by string, kept boolean",
        ]
        return expand_struct(
            docs,
            apply_row_udf(docs.sparkSession, text_col, evaluate_text, ",".join(fields)),
        )

    def filter(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that pass every rule, with their columns unchanged."""

        def passes_all_rules(text: bytes) -> bool:
            return self.first_rejection(TextProfile(text)) is None

        return docs.filter(
            apply_row_udf(docs.sparkSession, text_col, passes_all_rules, "boolean")
        )


def calibrate_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text_col: str = "text",
    sample_docs: int = SAMPLE_DOCS,
) -> RuleCascade:
    """Order ``rules`` by profiling each on the first ``sample_docs`` documents.

    This avoids a full scan. If the corpus is sorted by text type, pass a random sample instead.
    Costs are measured in CPU time, so similarly ranked rules may swap between runs. Empty input
    preserves the given order.
    """

    def profile_rules(text: bytes) -> dict:
        rejected, costs = [], []
        for rule in rules:
            start_ns = time.thread_time_ns()
            rejected.append(bool(rule.rejects(TextProfile(text))))
            costs.append(time.thread_time_ns() - start_ns)
        return {"rejected": rejected, "costs": costs}

    def profile_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [profile_rules(text.as_py()) for text in batch["text"]]
            )

    if not rules:
        return RuleCascade(rules)
    sample = take_first_texts(docs, text_col, sample_docs)
    rule_stats = map_batches(
        sample, profile_batches, "rejected array<boolean>, costs array<long>"
    )
    costs = F.array(*(F.sum(F.col("costs")[idx]) for idx in range(len(rules))))
    outcomes = rule_stats.groupBy("rejected").agg(F.count("*"), costs).collect()
    order = rank_rules([SampleOutcome(*row) for row in outcomes], len(rules))
    return RuleCascade([rules[idx] for idx in order])


def rank_rules(outcomes: Sequence[SampleOutcome], rule_count: int) -> list[int]:
    """Rank rule indices by descending rejections per cost on documents that pass earlier rules."""

    def rejections_per_cost(idx: int) -> float:
        rejections = sum(
            outcome.documents for outcome in outcomes if outcome.rejected[idx]
        )
        # Smooth the count by 0.5 so that rules with no rejections are ordered cheapest first.
        return (rejections + 0.5) / (
            sum(outcome.costs[idx] for outcome in outcomes) + 1
        )

    order: list[int] = []
    while remaining := [idx for idx in range(rule_count) if idx not in order]:
        order.append(max(remaining, key=rejections_per_cost))
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[order[-1]]]
    return order
