"""Test PII detection and redaction. All names, numbers, addresses and secrets are synthetic."""

import hashlib
import re
import time
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import DOCUMENT_SCHEMA, get_physical_plan
from tests.support import sort_rows
from wardline.llm import queries
from wardline.llm.model_files import load_tagger, save_weights
from wardline.llm.pii import default_tagger
from wardline.llm.pii_examples import generate_labelled_line
from wardline.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from wardline.llm.semi_markov import Segments, viterbi_decode, compute_marginals
from wardline.runtime import create_local_df
from wardline.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- ()_é\n0",
    "1.2",
    ".255",
    ".256",
    "b.c",
    "@b.c",
    "+1 555",
    "4111111111111111",
]


def reference_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(
                sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, tmp_path_factory):
    """Return the default tagger after a save/load round trip."""
    model_dir = str(tmp_path_factory.mktemp("tagger"))
    save_weights(spark, default_tagger(spark), model_dir)
    return load_tagger(spark, model_dir)


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


def test_tags_long_repetitive_input_in_linear_time(tagger):
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "+1(", "a:", "7 "):
        assert tagger.spans(fragment * 30_000 + " x@y.zz")[0][-1].kind == "email"
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize("seed", range(8))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (a, b) for a, b in combinations(range(7), 2) if b - a < 4 and rng.random() < 0.7
    ]
    scores = rng.normal(-0.5, 2, (len(spans), 3))
    transitions = rng.normal(size=(3, 3))
    transitions[0, 0] = 0

    def enumerate_paths(pos, prev):
        if pos == 7:
            return [(0.0, [], [])]
        steps = [(pos + 1, 0, 0.0, [])]
        for row in (row for row, span in enumerate(spans) if span[0] == pos):
            steps += [(spans[row][1], y, scores[row, y], [(row, y)]) for y in (1, 2)]
        return [
            (
                transitions[prev, label] + score + tail_score,
                tags + tail_tags,
                [(prev, label), *edges],
            )
            for end, label, score, tags in steps
            for tail_score, tail_tags, edges in enumerate_paths(end, label)
        ]

    paths = enumerate_paths(0, 0)
    log_partition = np.logaddexp.reduce([score for score, _, _ in paths])
    marginals = np.zeros_like(scores)
    counts = np.zeros_like(transitions)
    for score, tags, edges in paths:
        for matrix, indices in ((marginals, tags), (counts, edges)):
            for index in indices:
                matrix[index] += np.exp(score - log_partition)
    counts[0, 0] = 0
    segments = Segments(*np.array(spans).T)
    actual = compute_marginals(np.zeros(len(spans), int), segments, scores, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(counts)
    best_path = [(*spans[row], label) for row, label in max(paths)[1]]
    assert viterbi_decode(segments, scores, transitions) == best_path


def test_held_out_lines_are_tagged_with_exact_boundaries(tagger):
    lines = [generate_labelled_line(Random(f"held out {i}")) for i in range(500)]
    expected = {(i, span) for i, (_, spans) in enumerate(lines) for span in spans}
    predicted = {
        (i, span) for i, (text, _) in enumerate(lines) for span in tagger.tag(text)
    }
    assert len(expected & predicted) > 0.97 * max(len(expected), len(predicted))


def test_crf_detects_pii_missed_by_patterns_without_false_positives(spark, tagger):
    redactions = {
        "é ann@mail.example.com é": "é [EMAIL] é",
        "at +1 (202) 555-0147 192.0.2.17 now": "at [PHONE] [IP] now",
        "use 4111111111111111 5555555555554444.": "use [CARD] [CARD].",
        "ask Dr. Zora Quill, call (202) 555-0147": "ask Dr. [NAME], call [PHONE]",
        "write to ann [at] example [dot] org soon": "write to [EMAIL] soon",
        'one\ntoken = "0123456789abcdef0123456789abcdef01234567"\n': 'one\ntoken = "[SECRET]"\n',
        "born on 1984-03-12, lives at 12 Quill Street.": "born on [BIRTHDATE], lives at [ADDRESS].",
    }
    non_pii = [
        "Version 2.0 of 2019-03-12 costs $1,299.00",
        "4111111111111112 or 10.300.2.1",
        "",
    ]
    rows = [
        (doc_id, text, None, None, -1)
        for doc_id, text in enumerate([*redactions, *non_pii])
    ]
    docs = create_local_df(spark, rows, DOCUMENT_SCHEMA)
    redacted = (
        tagger.redact(docs, length_col="n_chars")
        .orderBy("doc_id")
        .select("text", "n_chars")
    )
    expected = [(text, len(text)) for text in redactions.values()] + [
        (t, -1) for t in non_pii
    ]
    assert redacted.collect() == expected


def test_edge_case_rows_without_pii_are_unchanged(tagger, odd_docs, odd_rows, no_docs):
    redacted = tagger.redact(odd_docs, length_col="n_chars")
    assert sort_rows(row[:5] for row in redacted.collect()) == sort_rows(odd_rows)
    assert "Exchange" not in get_physical_plan(redacted)
    detections = tagger.find(odd_docs).select("found", "pattern_spans", "spans")
    assert detections.collect() == [("mine", [], [])] * len(odd_rows)
    assert tagger.find(no_docs).collect() == []


def test_personal_data_query_preserves_pattern_spans_and_detects_secrets(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents")
    n_secrets = 0
    for row in queries.personal_data(spark, sample_dir).join(docs, "doc_id").collect():
        expected = reference_spans(row.text)
        base_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            [span[0] for span in expected].count(kind) for kind in PATTERN_KINDS
        ]
        secret_matches = re.finditer('(?i)(?<=")[0-9a-f]{40}(?=")', row.text)
        secret_spans = [
            f"secret:{match.start()}:{match.end()}" for match in secret_matches
        ]
        actual = set(filter(None, row.spans.split(",")))
        assert actual >= {*base_spans, *secret_spans}
        # Any extra span must be a value the patterns missed only because it is adjacent to another.
        for kind, start, end in (
            span.split(":") for span in actual - {*base_spans, *secret_spans}
        ):
            value = row.text[int(start) : int(end)]
            assert reference_spans(value) == [(kind, 0, len(value))]
        n_secrets += len(secret_spans)
    assert n_secrets
