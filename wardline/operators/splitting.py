"""Deterministic, exact-size train/test splits and cross-validation folds.

Within each stratum, rows are assigned to splits in order of a seeded hash of their key. Only the
hashes at the split boundaries are looked up, so the full table is never sorted or shuffled and
the assignment is a plain column expression.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import to_column

# Hashes are counted in 2^12 range buckets, so a boundary lookup searches 1/4096 of a stratum.
_RANGE_BITS = 12


def with_split(
    df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split_name``: 'test' for a ``test_size`` fraction of rows (rounded up), else 'train'.

    The split is stratified if there are exactly two label values. ``key`` must be unique.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    splitter = _StratifiedShuffle(df, label, key, seed)
    if len(splitter.sizes) == 2 and min(splitter.sizes.values()) < 2:
        raise ValueError(
            f"Each value of {label} needs at least two rows for a stratified split"
        )
    test_count = math.ceil(Fraction(str(test_size)) * sum(splitter.sizes.values()))
    split_index = splitter.cut(
        {
            stratum: [quota]
            for stratum, quota in _allocate_proportionally(
                test_count, splitter.sizes
            ).items()
        }
    )
    return df.withColumn(
        "split_name", F.when(split_index == 0, "test").otherwise("train")
    )


def with_folds(
    df: DataFrame, label: str, key: str, num_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``fold``. For a binary label, per-class fold sizes differ by at most 1."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    splitter = _StratifiedShuffle(df, label, key, seed)
    boundaries = {
        stratum: [size * fold // num_folds for fold in range(1, num_folds)]
        for stratum, size in splitter.sizes.items()
    }
    return df.withColumn("fold", splitter.cut(boundaries))


def _allocate_proportionally(
    total: int, sizes: Mapping[Hashable, int]
) -> dict[Hashable, int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    quotas = {
        key: Fraction(total * size, sum(sizes.values())) for key, size in sizes.items()
    }
    allocations = {key: math.floor(quota) for key, quota in quotas.items()}
    by_remainder = sorted(quotas, key=lambda key: allocations[key] - quotas[key])
    for key in by_remainder[: total - sum(allocations.values())]:
        allocations[key] += 1
    return allocations


class _StratifiedShuffle:
    """Hash-based row ordering, with one stratum per class for a binary label, else one in total."""

    def __init__(self, df: DataFrame, label: str, key: str, seed: int):
        self._rows = df
        self._key = key
        self._draw = F.xxhash64(F.lit(seed), to_column(key)).alias("draw")
        self._range = F.shiftright(self._draw, 64 - _RANGE_BITS).alias("range")
        self._stratum = to_column(label).alias("stratum")
        self._histograms = self._count_draws()
        if len(self._histograms) > 2:
            self._stratum = F.lit(0).alias("stratum")
            self._histograms = self._count_draws()
        self.sizes = {
            stratum: sum(h.values()) for stratum, h in self._histograms.items()
        }

    def cut(self, boundaries: Mapping[Hashable, Sequence[int]]) -> Column:
        """Return the zero-based split index, given the end rank of every split but the last."""
        past_boundary = [
            self._is_in(stratum)
            for stratum in boundaries
            for rank in boundaries[stratum]
            if rank == 0
        ]
        for stratum, key_hash, key in self._rows_at(boundaries):
            is_after = (self._draw > key_hash) | (
                (self._draw == key_hash) & (to_column(self._key) > key)
            )
            past_boundary.append(self._is_in(stratum) & is_after)
        return sum((flag.cast("int") for flag in past_boundary), F.lit(0))

    def _is_in(self, stratum: Hashable) -> Column:
        return self._stratum.eqNullSafe(stratum)

    def _count_draws(self) -> dict[Hashable, dict[int, int]]:
        """Count rows per stratum and hash bucket. May be truncated with more than two strata."""
        counts = (
            self._rows.select(self._stratum, self._range)
            .groupBy("stratum", "range")
            .count()
        )
        histograms = defaultdict(dict)
        for row in counts.orderBy("stratum", "range").take(2 * 2**_RANGE_BITS + 1):
            histograms[row.stratum][row.range] = row["count"]
        return histograms

    def _rows_at(self, ranks: Mapping[Hashable, Sequence[int]]) -> list[tuple]:
        """Return the stratum, hash and key of the row at each positive rank."""
        positions = []
        for stratum, histogram in self._histograms.items():
            buckets = list(histogram)
            offsets = [0, *accumulate(histogram.values())]
            for rank in filter(None, ranks[stratum]):
                index = bisect_left(offsets, rank) - 1
                positions.append((stratum, buckets[index], rank - offsets[index]))
        bucket_window = Window.partitionBy("stratum", "range").orderBy("draw", "key")
        candidates = (
            self._rows.filter(self._range.isin([bucket for _, bucket, _ in positions]))
            .select(
                self._stratum,
                self._range,
                self._draw,
                to_column(self._key).alias("key"),
            )
            .withColumn("rank", F.row_number().over(bucket_window))
            .withColumn("next_key", F.lead("key").over(bucket_window))
            .filter(F.col("rank").isin([rank for _, _, rank in positions]))
        )
        rows_by_position = {
            (row.stratum, row.range, row.rank): row for row in candidates.collect()
        }
        boundary_rows = [rows_by_position[position] for position in positions]
        if any(row.key is None or row.key == row.next_key for row in boundary_rows):
            raise ValueError(
                f"An exact split needs {self._key} to be unique and never null"
            )
        return [(row.stratum, row.draw, row.key) for row in boundary_rows]
