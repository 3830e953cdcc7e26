"""Distributed matrix aggregation and stochastic gradient descent with parameter mixing."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.workers import Batches, map_batches
from wardline.runtime import materialize

# Maps (weights, examples) to a sparse gradient (row indices, values). Indices may repeat.
GradientFn = Callable[[np.ndarray, list], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters: each round runs ``steps`` steps per shard of about ``shard_rows`` rows."""

    rounds: int = 4
    steps: int = 128
    batch_rows: int = 32
    shard_rows: int = 4096
    learning_rate: float = 0.2


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition of ``df`` and sum the resulting matrices.

    Matrices are aggregated with a shuffle on the row index, so only the total is collected.
    """

    def emit_nonzero_rows(batches: Batches) -> Batches:
        matrix = partition_fn(batches)
        row_indices = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [row_indices, *matrix[row_indices].T.astype(np.float64)],
            ["row", *value_cols],
        )

    value_cols = [f"value_{index}" for index in range(shape[1])]
    schema = ", ".join(["row long", *(f"{name} double" for name in value_cols)])
    sums = (
        map_batches(df, emit_nonzero_rows, schema)
        .groupBy("row")
        .sum(*value_cols)
        .toArrow()
    )
    row_indices, *values = (column.to_numpy() for column in sums.columns)
    total = np.zeros(shape)
    total[row_indices] = np.column_stack(values)
    return total


def scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> np.ndarray:
    """Scatter-add ``values`` at ``row_indices`` into a zero matrix with ``n_rows`` rows."""
    return np.column_stack(
        [np.bincount(row_indices, column, n_rows) for column in values.T]
    )


def fit_by_parameter_mixing(
    examples: DataFrame,
    weights: np.ndarray,
    preprocess_fn: Callable[[dict], Any],
    gradient_fn: GradientFn,
    schedule: TrainingSchedule,
) -> np.ndarray:
    """Train ``weights`` with AdaGrad on each shard of ``examples``, averaging after each round.

    See McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010.
    Examples are sharded by content hash, so the fit is independent of partitioning or task retries.
    """
    examples = materialize(examples.withColumn("order", F.xxhash64(*examples.columns)))
    n_shards = math.ceil(examples.count() / schedule.shard_rows)
    if not n_shards:
        return weights
    sharded_df = examples.withColumn("shard", F.pmod("order", F.lit(n_shards)))
    sharded_df = materialize(
        sharded_df.repartitionByRange(n_shards, "shard").sortWithinPartitions(
            "shard", "order"
        )
    )

    def sum_weight_deltas(
        batches: Batches, weights_bc: Broadcast, seed: int
    ) -> np.ndarray:
        total = np.zeros_like(weights_bc.value)
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for _, shard in groupby(rows, itemgetter("shard")):
            shard_examples = [preprocess_fn(row) for row in shard]
            total += (
                run_adagrad_round(
                    weights_bc.value, shard_examples, gradient_fn, schedule, seed
                )
                - weights_bc.value
            )
        return total

    for round_number in range(schedule.rounds):
        weights_bc = examples.sparkSession.sparkContext.broadcast(weights)
        partition_fn = partial(
            sum_weight_deltas, weights_bc=weights_bc, seed=round_number
        )
        weights = (
            weights
            + sum_over_partitions(sharded_df, partition_fn, weights.shape) / n_shards
        )
        weights_bc.destroy()
    return weights


def run_adagrad_round(
    weights: np.ndarray,
    examples: list,
    gradient_fn: GradientFn,
    schedule: TrainingSchedule,
    round_number: int,
) -> np.ndarray:
    """Return the weights after one AdaGrad round on a shard. The learning rate decays by round."""
    weights, squared_grad_sums = weights.copy(), np.ones_like(weights)
    learning_rate = schedule.learning_rate / math.sqrt(1 + round_number)
    shuffled_indices = np.random.default_rng(round_number).permutation(len(examples))
    for batch in np.resize(shuffled_indices, (schedule.steps, schedule.batch_rows)):
        row_indices, grad_values = gradient_fn(
            weights, [examples[index] for index in batch]
        )
        active_rows, inverse_indices = np.unique(row_indices, return_inverse=True)
        grad = scatter_add_rows(inverse_indices, grad_values, len(active_rows))
        squared_grad_sums[active_rows] += grad**2
        weights[active_rows] -= (
            learning_rate * grad / np.sqrt(squared_grad_sums[active_rows])
        )
    return weights
