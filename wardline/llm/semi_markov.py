"""Forward-backward and Viterbi inference for a semi-Markov CRF (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. Each segment is either a single token with label
0 (outside any entity) or a candidate span with a non-zero label. A labelling's score is the sum of
its candidate scores and its ``transitions[label, next label]`` scores. Sequences are treated as
padded with an outside token at each end, and ``transitions[0, 0]`` must be 0.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

_LOG_ZERO = -1e30


class Segments(NamedTuple):
    """Candidate segments as token ranges from ``starts`` (inclusive) to ``ends`` (exclusive)."""

    starts: np.ndarray
    ends: np.ndarray


def compute_marginals(
    sequence_ids: np.ndarray,
    segments: Segments,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each (candidate, label) and expected transition counts.

    Sequences are processed as a batch; ``sequence_ids`` maps each candidate to its sequence.
    Column 0 of ``scores`` is ignored. The 0-to-0 transition count is reported as 0.
    """
    starts, ends = segments
    n_sequences = sequence_ids.max() + 1
    n_labels = len(transitions)
    n_tokens = ends.max() + 1
    max_length = (ends - starts).max()
    # Indexed by (start, length - 1, sequence, label).
    lattice = np.full((n_tokens, max_length, n_sequences, n_labels), _LOG_ZERO)
    lattice[starts, ends - starts - 1, sequence_ids, 1:] = scores[:, 1:]
    lattice[:, 0, :, 0] = 0

    alpha_end, alpha_start, beta_start, beta_end = np.full(
        (4, n_tokens + 1, n_sequences, n_labels), _LOG_ZERO
    )
    alpha_end[0, :, 0] = beta_end[n_tokens] = 0
    for pos in range(n_tokens):
        alpha_start[pos] = _logsumexp(
            alpha_end[pos].T[:, :, None] + transitions[:, None, :]
        )
        offsets = np.arange(min(max_length, pos + 1))
        alpha_end[pos + 1] = _logsumexp(
            alpha_start[pos - offsets] + lattice[pos - offsets, offsets]
        )
    for pos in reversed(range(n_tokens)):
        next_betas = beta_end[pos + 1 : pos + 1 + max_length]
        beta_start[pos] = _logsumexp(lattice[pos, : len(next_betas)] + next_betas)
        beta_end[pos] = _logsumexp(
            beta_start[pos].T[:, :, None] + transitions.T[:, None, :]
        )

    log_z = beta_end[0, :, :1]
    context_scores = (
        alpha_start[starts, sequence_ids]
        + beta_end[ends, sequence_ids]
        - log_z[sequence_ids]
    )
    marginals = np.zeros_like(scores)
    marginals[:, 1:] = np.exp(context_scores[:, 1:] + scores[:, 1:])
    transition_counts = np.exp(
        (alpha_end - log_z)[..., None] + transitions + beta_start[:, :, None, :]
    ).sum((0, 1))
    transition_counts[0, 0] = 0
    return marginals, transition_counts


def viterbi_decode(
    segments: Segments, scores: np.ndarray, transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return ``(start, end, label)`` for each entity in a sequence's highest-scoring labelling.

    The Viterbi recursion only visits positions where a viable entity starts or ends.
    """
    candidates_by_start = defaultdict(list)
    paths_by_end = defaultdict(list)
    for row, label in np.argwhere(viable_mask(scores, transitions)).tolist():
        end = int(segments.ends[row])
        candidates_by_start[int(segments.starts[row])].append(
            (end, label, scores[row, label])
        )
        candidates_by_start.setdefault(end, [])
    # A path is (score, last label, backpointer); a backpointer is (entity, previous backpointer).
    outside_path = (0.0, 0, None)

    def find_best_predecessor(paths: list[tuple], label: int) -> tuple:
        options = (
            (score + transitions[prev_label, label], backpointer)
            for score, prev_label, backpointer in paths
        )
        return max(options, key=lambda option: option[0])

    for pos in sorted(candidates_by_start):
        paths = [outside_path, *paths_by_end.pop(pos, [])]
        for end, label, score in candidates_by_start[pos]:
            prefix_score, backpointer = find_best_predecessor(paths, label)
            paths_by_end[end].append(
                (prefix_score + score, label, ((pos, end, label), backpointer))
            )
        score, backpointer = find_best_predecessor(paths, 0)
        outside_path = (score, 0, backpointer)

    entities, backpointer = [], outside_path[2]
    while backpointer:
        entity, backpointer = backpointer
        entities.append(entity)
    return entities[::-1]


def viable_mask(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Flag the (candidate, label) pairs that could outscore the outside label in some context."""
    max_gain = (transitions - transitions[:, :1]).max(axis=0)
    max_gain += (transitions - transitions[0]).max(axis=1)
    max_gain[0] = _LOG_ZERO
    return scores + max_gain > 0


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(np.maximum(terms - max_term, -50)).sum(axis=0))
