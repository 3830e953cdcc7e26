"""Near-duplicate detection for embeddings via epsilon grid order join (Böhm et al., SIGMOD 2001).

Distinct vectors are sorted by grid cell on the top principal axes and split into equal-sized
blocks, regardless of cell skew. Intervals of the sorted sequence are then joined recursively: a
pair of intervals is pruned if its bounding boxes are too far apart, and is otherwise split into
pairs of subintervals. Spark recurses down to block pairs, and each task continues the recursion
within its pair. The result is exact.

Pruning depends on the data. When variance is concentrated on a few axes, most interval pairs are
pruned. Uniformly distributed embeddings allow almost no pruning, so the cost is quadratic.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import to_column
from wardline.llm.components import with_component_ids
from wardline.llm.grid_blocks import Block, Grid, group_by_dimension, rescale_vectors
from wardline.llm.training import sum_over_partitions
from wardline.llm.workers import Batches
from wardline.operators.ordered import range_chunks, with_running
from wardline.operators.skew import LookupTable
from wardline.runtime import materialize

COSINE_THRESHOLD = 0.95

# Number of subintervals each block interval is split into.
_FANOUT = 8
_PAIRS_PER_CORE = 4
# PCA uses only this many leading vector components, to bound the covariance matrix size.
_MAX_FITTED_COMPONENTS = 1024
_PAIR_KEYS = ["dims", "left", "right"]
_BLOCK_SCHEMA = (
    "dims int, block long, low array<double>, high array<double>, content binary"
)


def cluster_embeddings(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = COSINE_THRESHOLD,
    grid_axes: int = 16,
    max_block_values: int = 1 << 22,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts the other directly linked rows, including duplicates. ``component_id`` is
    the smallest id in the connected component (null if all ids are null), and ``kept`` is true if
    that is the row's own id.

    Vectors that are null, empty or zero, or that contain a null, NaN or infinity, have no links.
    Vectors of different dimensions are never linked. ``grid_axes`` and ``max_block_values`` only
    affect performance: a task holds two blocks of at most ``max_block_values`` values, and larger
    blocks reduce shuffling.
    """
    if not -1 < threshold < 1:
        raise ValueError("The threshold must lie between -1 and 1")
    rows = vectors.select(
        to_column(id_col).alias("id"), to_column(vector_col).alias("vector")
    )
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), "vector")) for salt in (1, 2))
    )
    rows = rows.withColumn("digest", F.when(_is_valid_vector(F.col("vector")), digest))
    distinct = rows.dropna(subset="digest").groupBy("digest", "vector")
    distinct = distinct.agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    grid = Grid(principal_axes(nodes.select("vector"), grid_axes), threshold)
    blocks = build_sorted_blocks(
        nodes, grid, _choose_block_size(nodes, max_block_values)
    )
    matches = materialize(_join_blocks(blocks, grid))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    linked = nodes.join(link_counts, "node", "left").select(
        "node", "digest", "first_id", n_links
    )
    components = with_component_ids(linked, matches).select(
        "digest", "n_links", "component_id"
    )

    component_id = F.coalesce("component_id", "id")
    return (
        LookupTable(components, ["digest"])
        .join(rows.drop("vector"))
        .select(
            F.col("id").alias(id_col),
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def principal_axes(vectors: DataFrame, max_axes: int) -> np.ndarray:
    """Return up to ``max_axes`` top principal axes of the normalised vectors, as matrix columns."""
    max_dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = min(max_dims, _MAX_FITTED_COMPONENTS)

    def compute_gram(batches: Batches) -> np.ndarray:
        # Append a constant 1 so the Gram matrix also holds the sums and the row count.
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            for _, matrix in group_by_dimension(batch["vector"]):
                normalised = np.divide(*rescale_vectors(matrix))[:, :width]
                normalised = np.pad(
                    normalised, ((0, 0), (0, width + 1 - normalised.shape[1]))
                )
                normalised[:, -1] = 1
                gram += normalised.T @ normalised
        return gram.reshape(-1, 1)

    sums = sum_over_partitions(vectors, compute_gram, ((width + 1) ** 2, 1)).reshape(
        width + 1, -1
    )
    moments = sums / max(sums[-1, -1], 1)
    _, axes = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    )
    return axes[:, ::-1][:, :max_axes].copy()


def build_sorted_blocks(nodes: DataFrame, grid: Grid, block_values: int) -> DataFrame:
    """Return one row per grid-ordered block for each ``dims``, with bounding box and content."""
    cell = F.arrow_udf(grid.cells, "array<int>")("vector").alias("cell")
    with_cells = nodes.select(
        "node", "copies", "vector", F.size("vector").alias("dims"), cell
    )
    chunks = range_chunks(with_cells, ["dims", "cell", "node"])
    ranked = with_running(chunks, ["dims"], ["cell", "node"], sums={"rank": F.lit(1)})
    block_id = F.expr(f"(rank - 1) div greatest({block_values} div dims, 1)")
    with_block_ids = ranked.withColumn("block", block_id).drop("cell")

    def pack_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        [(_, matrix)] = group_by_dimension(group["vector"].combine_chunks())
        block = Block(group["node"].to_numpy(), group["copies"].to_numpy(), matrix)
        points = grid.project(matrix)
        keys = {name: group[name][:1] for name in ("dims", "block")}
        bounding_box = {"low": [points.min(axis=0)], "high": [points.max(axis=0)]}
        return pa.table({**keys, **bounding_box, "content": [block.to_bytes()]})

    return materialize(
        with_block_ids.groupBy("dims", "block").applyInArrow(pack_block, _BLOCK_SCHEMA)
    )


def find_candidate_block_pairs(blocks: DataFrame, grid: Grid) -> DataFrame:
    """Return the block pairs (``left <= right``) that pass bounding-box pruning at every level."""
    boxes = materialize(blocks.drop("content"))
    block_count = (boxes.agg(F.max("block")).first()[0] or 0) + 1
    axes = range(grid.axes.shape[1])
    low = F.array(*(F.min(F.col("low")[axis]) for axis in axes))
    high = F.array(*(F.max(F.col("high")[axis]) for axis in axes))
    gaps = (
        F.expr(
            f"greatest(left_low[{i}] - right_high[{i}], right_low[{i}] - left_high[{i}], 0)"
        )
        for i in axes
    )
    within_epsilon = sum(gap**2 for gap in gaps) <= grid.epsilon**2

    pairs = (
        boxes.filter(F.col("block") == 0)
        .select("dims", "block", "block")
        .toDF(*_PAIR_KEYS)
    )
    for level in reversed(range(math.ceil(math.log(block_count + 0.5, _FANOUT)))):
        interval = F.expr(f"block div {_FANOUT**level}")
        intervals = materialize(boxes.groupBy("dims", interval).agg(low, high))
        for side in ("left", "right"):
            subintervals = F.sequence(
                F.col(side) * _FANOUT, (F.col(side) + 1) * _FANOUT - 1
            )
            side_boxes = intervals.toDF("dims", side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, F.explode(subintervals)).join(
                side_boxes, ["dims", side]
            )
        pairs = pairs.filter((F.col("left") <= F.col("right")) & within_epsilon).select(
            *_PAIR_KEYS
        )
    return pairs


def _choose_block_size(nodes: DataFrame, max_block_values: int) -> int:
    """Aim for just enough pairs to occupy all cores, since a block is shuffled once per pair."""
    total_values = nodes.agg(F.sum(F.size("vector"))).first()[0] or 0
    target_pairs = _PAIRS_PER_CORE * nodes.sparkSession.sparkContext.defaultParallelism
    return min(total_values // math.isqrt(2 * target_pairs) + 1, max_block_values)


def _join_blocks(blocks: DataFrame, grid: Grid) -> DataFrame:
    def join_pair(pair: pa.Table) -> pa.Table:
        return grid.join(
            [Block.from_bytes(content.as_py()) for content in pair["content"]]
        )

    block_id = F.explode(F.array_distinct(F.array("left", "right"))).alias("block")
    pair_blocks = find_candidate_block_pairs(blocks, grid).select(*_PAIR_KEYS, block_id)
    with_content = pair_blocks.join(blocks.drop("low", "high"), ["dims", "block"])
    return with_content.groupBy(*_PAIR_KEYS).applyInArrow(
        join_pair, "node long, links long, root long"
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so the single comparison with infinity excludes both.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
