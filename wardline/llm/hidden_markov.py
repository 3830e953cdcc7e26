"""The forward-backward algorithm for a hidden Markov model, vectorised across sequences."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Weight of the background distribution in each state's emissions, to avoid zero probabilities.
_BACKGROUND_WEIGHT = 0.02
_TRANSITION_PRIOR = 0.01
_INITIAL_SELF_TRANSITION_PROB = 0.9


class Sequences(NamedTuple):
    """A batch of non-empty sequences, stored as slices of a flat ``symbols`` array."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, background: np.ndarray, states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise a model with sticky states and randomly perturbed ``background`` emissions."""
        noise = np.random.default_rng(seed).exponential(size=(len(background), states))
        emission = background[:, None] * noise
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
        )
        return cls(
            np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, background: np.ndarray
    ) -> "HiddenMarkovModel":
        """Re-estimate the model from summed ``expected_counts``, with smoothing (the M-step)."""
        transitions, emission_counts = np.split(counts, [1 + counts.shape[1]])
        transitions = (transitions + _TRANSITION_PRIOR) / (
            transitions + _TRANSITION_PRIOR
        ).sum(axis=1, keepdims=True)
        emission_counts = emission_counts + background[:, None]
        emission = (
            (1 - _BACKGROUND_WEIGHT) * emission_counts / emission_counts.sum(axis=0)
        )
        return cls(
            transitions[0],
            transitions[1:],
            emission + _BACKGROUND_WEIGHT * background[:, None],
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        n_symbols, n_states = self.emission.shape
        return 1 + n_states + n_symbols, n_states

    def in_single_precision(self) -> "HiddenMarkovModel":
        params = (self.start, self.transition, self.emission)
        return HiddenMarkovModel(*(param.astype(np.float32) for param in params))

    def log10_likelihoods(self, sequences: Sequences) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        totals = np.zeros(len(sequences.starts))
        for active, _, _, scale in self._forward(sequences):
            totals[active] += np.log10(scale[:, 0])
        return totals

    def expected_counts(self, sequences: Sequences) -> np.ndarray:
        """Return the expected start, transition and emission counts (the E-step).

        The result stacks one start row, a transition row per state and an emission row per symbol.
        """
        transitions = np.zeros(self.transition.shape)
        emissions = np.zeros_like(self.emission, order="C")
        flat_indices = np.arange(emissions.size).reshape(emissions.shape)
        transition_t = self.transition.T.copy()
        weighted_beta = emissions[:0]
        for _, observed, state_probs, scale in reversed(list(self._forward(sequences))):
            beta = weighted_beta @ transition_t
            transitions += state_probs[: len(beta)].T @ weighted_beta
            weighted_beta = self.emission.take(observed, axis=0)
            weighted_beta /= scale
            # Sequences past len(beta) end at this step, so their backward value is 1.
            weighted_beta[: len(beta)] *= beta
            state_probs[: len(beta)] *= beta
            np.add.at(
                emissions.ravel(),
                flat_indices.take(observed, axis=0).ravel(),
                state_probs.ravel(),
            )
        return np.vstack(
            [state_probs.sum(axis=0), transitions * self.transition, emissions]
        )

    def _forward(self, sequences: Sequences) -> Iterator[tuple]:
        """Yield the active sequence indices, observed symbols, alphas and scales for each step.

        Alphas are normalised to sum to 1, so each scale is the probability of the observed symbol
        given all previous symbols.
        """
        symbols, starts, lengths = sequences
        longest_first = np.argsort(-lengths, kind="stable")
        starts = starts[longest_first]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        predicted = self.start[None, :]
        ones = np.ones_like(self.start)[:, None]
        for step, n_active in enumerate(active_counts.tolist()):
            observed = symbols.take(starts[:n_active] + step)
            alpha = self.emission.take(observed, axis=0)
            alpha *= predicted[:n_active]
            scale = alpha @ ones
            alpha /= scale
            predicted = alpha @ self.transition
            yield longest_first[:n_active], observed, alpha, scale
