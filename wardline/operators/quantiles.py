"""Exact medians and approximate quantiles of numeric columns. Null and NaN count as missing."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardline.functions.columns import quoted

# Maximum number of distinct values per column that the final median aggregation may hold.
MAX_MEDIAN_CANDIDATES = 250_000

# Cap the number of input partitions, because a single task merges all of their sketches.
_MAX_SKETCHES = 2048

# The sketch's rank error is at most one tenth of a grid step.
_SKETCH_ACCURACY = 10_000
_GRID_STEPS = 1_000
_STEPS_PER_BRACKET = 5
_GRID = f"from_json('{[step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]}', 'array<double>')"


class ColumnProfile(NamedTuple):
    """Exact statistics of non-missing values. If there are none, all but the counts are None."""

    known: int
    missing: int
    least: float | None
    most: float | None
    mean: float | None
    variance: float | None
    median: float | None


def known_value(name: str) -> Column:
    """Cast a column to double and replace NaN with null."""
    return F.expr(f"nanvl(double({quoted(name)}), NULL)")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnProfile]:
    """Profile each column. For an even count, the median is the mean of the two middle values.

    Spark's ``median`` holds every distinct value in one task, so quantile sketches first narrow
    the bounds around the median, 200-fold per pass. Clamping the column to those bounds preserves
    the median while reducing cardinality. No pass shuffles the input rows.
    """
    if not columns:
        return {}
    values_df = (
        df.select(*map(known_value, columns)).toDF(*columns).coalesce(_MAX_SKETCHES)
    )
    bounds = dict.fromkeys(columns, (-math.inf, math.inf))
    refine_threshold = MAX_MEDIAN_CANDIDATES * _GRID_STEPS / _STEPS_PER_BRACKET
    pending_cols = list(columns)
    while pending_cols:
        sketches = values_df.agg(
            *(_sketch_expr(name, *bounds[name]) for name in pending_cols)
        ).first()
        for name, sketch in zip(pending_cols, sketches):
            bounds[name] = _narrow_median_bounds(sketch, *bounds[name])
        pending_cols = [
            name
            for name, sketch in zip(pending_cols, sketches)
            if sketch.inside > refine_threshold
        ]
    profiles = values_df.agg(
        *(_profile_expr(name, *bounds[name]) for name in columns)
    ).first()
    return {name: ColumnProfile(*profile) for name, profile in zip(columns, profiles)}


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate a quantile per ``feature`` and ``pct``, with a rank error of at most 0.01%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(known_value(name)).alias("value_count"),
            F.percentile_approx(
                known_value(name), probabilities, _SKETCH_ACCURACY
            ).alias("estimates"),
        )
        for name in columns
    )
    return (
        df.coalesce(_MAX_SKETCHES)
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct"))
        .select(
            "feature",
            "pct",
            "value_count",
            F.get("estimates", "index").alias("estimate"),
        )
    )


def _sketch_expr(name: str, low: float, high: float) -> Column:
    value = quoted(name)
    in_range_value = f"if({value} > {_double_literal(low)} AND {value} < {_double_literal(high)}, {value}, NULL)"
    return F.expr(
        f"""struct(count({value}) AS total, count_if({value} <= {_double_literal(low)}) AS below,
                   count({in_range_value}) AS inside,
                   percentile_approx({in_range_value}, {_GRID}, {_SKETCH_ACCURACY}) AS grid)"""
    )


def _profile_expr(name: str, low: float, high: float) -> Column:
    value = quoted(name)
    clamped = f"""CASE WHEN {value} < {_double_literal(low)} THEN {_double_literal(low)}
                       WHEN {value} > {_double_literal(high)} THEN {_double_literal(high)} ELSE {value} END"""
    return F.expr(
        f"""struct(count({value}), count(*) - count({value}), min({value}), max({value}),
                   avg({value}), var_pop({value}), median({clamped}))"""
    )


def _narrow_median_bounds(sketch: Row, low: float, high: float) -> tuple[float, float]:
    """Narrow the bounds to the middle values, with a margin of one grid step on each side."""
    if not sketch.inside:
        return low, high
    median_rank = (sketch.total + 1) / 2 - sketch.below
    low_index = math.floor((median_rank - 1) / sketch.inside * _GRID_STEPS) - 1
    high_index = math.ceil((median_rank + 1) / sketch.inside * _GRID_STEPS) + 1
    return (
        sketch.grid[min(low_index, _GRID_STEPS)] if low_index >= 0 else low,
        sketch.grid[max(high_index, 0)] if high_index <= _GRID_STEPS else high,
    )


def _double_literal(value: float) -> str:
    return f"double('{value!r}')"
