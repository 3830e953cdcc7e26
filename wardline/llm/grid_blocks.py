"""Task-local part of the epsilon grid order join, operating on one or two blocks."""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardline.llm.components import merge_components

# Intervals of at most this many vectors are compared in a single matrix multiplication.
_LEAF_ROWS = 256
# Widens the search radius well beyond floating-point error, so rounding cannot drop a match.
_MARGIN = 1e-9


class Block(NamedTuple):
    """Distinct vectors of the same dimension that are contiguous in grid order."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Block":
        return cls(**np.load(io.BytesIO(content)))


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group ``vectors`` by dimension and yield ``(indices, matrix)`` for each group."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, vectors.take(indices).flatten().to_numpy().reshape(-1, dim)


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``vectors`` as doubles, scaled losslessly so squaring cannot overflow, and their norms."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    return vectors, np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Grid:
    """A grid with cells of width epsilon along the orthonormal columns of ``axes``.

    Two unit vectors meet the cosine similarity ``threshold`` if and only if they are within epsilon
    of each other. Projecting them onto the axes never increases their distance.
    """

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold + _MARGIN)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        vectors, norms = rescale_vectors(vectors)
        return vectors[:, : len(self.axes)] @ self.axes[: vectors.shape[1]] / norms

    def cells(self, vectors: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), self.axes.shape[1]), np.int32)
        for indices, matrix in group_by_dimension(vectors):
            cells[indices] = np.floor(self.project(matrix) / self.epsilon)
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
        )

    def join(self, blocks: list[Block]) -> pa.Table:
        """Join two blocks or self-join one, counting and merging matches without emitting pairs.

        Returns one row per matched ``node``, with its match count ``links`` and component ``root``.
        """
        nodes, copies, vectors = map(np.concatenate, zip(*blocks))
        points, (vectors, norms) = np.asfortranarray(
            self.project(vectors)
        ), rescale_vectors(vectors)
        half_sq_norms = (points**2).sum(axis=1) / 2
        ones = np.ones(len(points))
        # The dot product of a left and a right row is half the squared distance between the points.
        left_augmented = np.column_stack([-points, half_sq_norms, ones])
        right_augmented = np.column_stack([points, ones, half_sq_norms])
        match_counts = np.zeros(len(nodes), np.int64)
        labels = np.arange(len(nodes))
        left_block = slice(0, len(blocks[0].nodes))
        right_block = slice(len(nodes) - len(blocks[-1].nodes), len(nodes))
        for left, right in self.close_intervals(points, left_block, right_block):
            is_candidate = (
                left_augmented[left] @ right_augmented[right].T <= self.epsilon**2 / 2
            )
            if not is_candidate.any():
                continue
            left_idx = left.start + np.flatnonzero(is_candidate.any(axis=1))
            right_idx = right.start + np.flatnonzero(is_candidate.any(axis=0))
            cosines = (
                vectors[left_idx]
                @ vectors[right_idx].T
                / (norms[left_idx] * norms[right_idx].T)
            )
            is_match = (cosines >= self.threshold) & (left_idx[:, None] < right_idx)
            if is_match.any():
                match_counts[left_idx] += is_match @ copies[right_idx]
                match_counts[right_idx] += copies[left_idx] @ is_match
                left_matches, right_matches = np.nonzero(is_match)
                labels = merge_components(
                    labels, left_idx[left_matches], right_idx[right_matches]
                )
        return pa.table(
            {"node": nodes, "links": match_counts, "root": nodes[labels]}
        ).filter(match_counts > 0)

    def close_intervals(
        self, points: np.ndarray, left: slice, right: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Bisect two intervals into leaf pairs, pruning those with bounding boxes over epsilon apart."""
        gap_above = points[left].min(axis=0) - points[right].max(axis=0)
        gap_below = points[right].min(axis=0) - points[left].max(axis=0)
        if np.linalg.norm(np.maximum(gap_above, gap_below).clip(0)) > self.epsilon:
            return
        pairs = [
            (a, b)
            for a in _split_interval(left)
            for b in _split_interval(right)
            if a.start <= b.start
        ]
        if len(pairs) == 1:
            yield left, right
            return
        for pair in pairs:
            yield from self.close_intervals(points, *pair)


def _split_interval(interval: slice) -> list[slice]:
    """Bisect ``interval`` at a leaf boundary, so that only the last leaf can be partial."""
    num_leaves = math.ceil((interval.stop - interval.start) / _LEAF_ROWS)
    if num_leaves == 1:
        return [interval]
    middle = interval.start + num_leaves // 2 * _LEAF_ROWS
    return [slice(interval.start, middle), slice(middle, interval.stop)]
