"""Entropy balancing (Hainmueller, 2012) via Newton's method on the dual, using the DataFrame API.

The most uniform sampling rates that satisfy the token constraints have the form
``min(cap, exp(tilt))``. A document's tilt is the sum of the Lagrange multipliers for its source and
its traits. Documents with the same source and traits form a cell, and the solver only scans cells.

Given the trait multipliers, each source multiplier is computed in closed form on the executors,
regardless of the number of sources. Newton's method runs on the remaining convex dual, so each
iteration only collects a gradient and a Hessian with one row per trait. Source targets are hard
constraints. Trait totals use a strong penalty instead, as source targets may make them infeasible.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import literal

# Each iteration evaluates all these fractions of the Newton step in one pass and picks the best.
_LINE_SEARCH_FRACTIONS = 0.5 ** np.arange(12)
_MAX_STEP_SIZE = 16
_TOLERANCE = 1e-6
# Tilts are clamped to at most this far below their source's maximum to prevent underflow.
_TILT_RANGE = 500


class _DualPoint(NamedTuple):
    """The dual objective and its derivatives at given trait multipliers, per budgeted token."""

    multipliers: np.ndarray
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def compute_balanced_rates(
    cells: DataFrame,
    trait_count: int,
    cap: float,
    softness: float,
    max_iterations: int = 100,
) -> DataFrame:
    """Add a sampling ``rate`` to ``cells`` of ``(source, traits, tokens, source_size, target)``.

    ``traits`` is a bitmask. At these rates, each source's token count equals its target, which must
    not exceed ``cap`` times its size. Each trait retains its share of all tokens, minus ``softness``
    times its multiplier. Raises ``ArithmeticError`` if the solver does not converge.
    """
    traits = [
        F.getbit("traits", F.lit(bit)).cast("double") for bit in range(trait_count)
    ]
    total_tokens, budget, *trait_tokens = cells.agg(
        F.sum("tokens"),
        F.sum(F.try_divide(F.col("target") * F.col("tokens"), "source_size")),
        *(F.sum(F.col("tokens") * trait) for trait in traits),
    ).first()
    if not budget:
        return cells.withColumn("rate", F.lit(0.0))
    target_shares = np.array(trait_tokens) / total_tokens

    def find_best_trial(trials: np.ndarray) -> _DualPoint:
        points = []
        for trial, *sums in _aggregate_dual_terms(
            _with_trial_rates(cells, traits, trials, cap), traits, cap
        ).collect():
            multipliers = trials[trial]
            [value], shares, covariance = np.split(
                np.array(sums) / budget, [1, 1 + trait_count]
            )
            value += (
                softness * multipliers @ multipliers / 2 - target_shares @ multipliers
            )
            hessian = covariance.reshape(trait_count, trait_count) + softness * np.eye(
                trait_count
            )
            points.append(
                _DualPoint(
                    multipliers,
                    value,
                    shares - target_shares + softness * multipliers,
                    hessian,
                )
            )
        return min(points, key=lambda point: point.value)

    point = find_best_trial(np.zeros((1, trait_count)))
    for _ in range(max_iterations):
        if np.all(np.abs(point.gradient) <= _TOLERANCE):
            rates_df = _with_trial_rates(cells, traits, point.multipliers[None, :], cap)
            return rates_df.select(*cells.columns, F.round("rate", 9).alias("rate"))
        step = np.linalg.solve(point.hessian, -point.gradient)
        step *= min(1, _MAX_STEP_SIZE / np.abs(step).max())
        point = find_best_trial(
            point.multipliers + np.outer(_LINE_SEARCH_FRACTIONS, step)
        )
    raise ArithmeticError(
        f"Entropy balancing did not converge in {max_iterations} iterations"
    )


def _with_trial_rates(
    cells: DataFrame, traits: list[Column], trials: np.ndarray, cap: float
) -> DataFrame:
    """Compute each cell's trait ``tilt`` and ``rate`` for every row of multipliers in ``trials``.

    Within a source, the capped cells are those with the highest tilt. Each candidate number of
    capped cells gives a lower bound on the scale of the rest, and the largest bound is exact.
    """
    exploded_trials = F.posexplode(
        literal(trials.tolist(), "array<array<double>>")
    ).alias("trial", "at")
    tilt = sum(
        (F.col("at")[bit] * trait for bit, trait in enumerate(traits)), F.lit(0.0)
    )
    source_window = Window.partitionBy("trial", "source")
    tilt_window = source_window.orderBy(F.desc("tilt"), "traits")
    weight = F.exp(
        F.greatest(
            F.col("tilt") - F.max("tilt").over(source_window), F.lit(-_TILT_RANGE)
        )
    )
    capped_tokens = F.sum("tokens").over(tilt_window) - F.col("tokens")
    remaining_window = tilt_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    uncapped_weight = F.sum(F.col("tokens") * F.col("weight")).over(remaining_window)
    scale = F.zeroifnull(F.max("scale").over(source_window))
    return (
        cells.select("*", exploded_trials)
        .withColumn("tilt", tilt)
        .withColumn("weight", weight)
        .withColumn(
            "scale",
            F.try_divide(F.col("target") - cap * capped_tokens, uncapped_weight),
        )
        .withColumn("rate", F.least(scale * F.col("weight"), F.lit(float(cap))))
    )


def _aggregate_dual_terms(
    rates_df: DataFrame, traits: list[Column], cap: float
) -> DataFrame:
    """Sum the cells' contributions to the dual objective, gradient and Hessian for each trial.

    The Hessian term is the within-source covariance of the traits over uncapped cells.
    """
    window = Window.partitionBy("trial", "source")
    sampled_tokens = F.col("tokens") * F.col("rate")
    uncapped = F.when(F.col("rate") < cap, sampled_tokens).otherwise(0.0)
    means = [
        F.try_divide(F.sum(uncapped * x).over(window), F.sum(uncapped).over(window))
        for x in traits
    ]
    centred = {
        f"centred_{bit}": traits[bit] - F.zeroifnull(mean)
        for bit, mean in enumerate(means)
    }
    return (
        rates_df.withColumns(centred)
        .groupBy("trial")
        .agg(
            F.sum(sampled_tokens * (F.col("tilt") - F.log("rate"))),
            *(F.sum(sampled_tokens * trait) for trait in traits),
            *(F.sum(uncapped * F.col(x) * F.col(y)) for x in centred for y in centred),
        )
    )
