"""Distributed connected components.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The small-star step runs union-find over a bounded buffer of edges, merging all of
them at once, which eliminates most of the iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.frames import estimate_task_count
from wardline.llm.workers import Batches, map_batches
from wardline.operators.skew import LookupTable
from wardline.runtime import materialize

EDGE_SCHEMA = "node long, root long"


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of ``left`` and ``right`` pairwise, labelling each by its lowest index."""
    while True:
        left, right = labels[left], labels[right]
        unmerged = left != right
        if not unmerged.any():
            return labels
        left = left[unmerged]
        right = right[unmerged]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def connected_components(
    edges: DataFrame, num_tasks: int, buffer_size: int = 1 << 20
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is its component's minimum.

    ``edges`` holds ``(node, root)`` pairs of longs. Direction does not affect the result, but edges
    are partitioned by ``node``, so put high-degree nodes in ``root`` to avoid skew. Each of up to
    ``num_tasks`` tasks buffers about ``buffer_size`` edges, regardless of component size.
    """

    def run_small_star(batches: Batches) -> Batches:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += len(batch)
            if edge_count >= buffer_size:
                # Keep the last node's edge buffered to merge it with any more in the next batch.
                star_edges = _to_star_edges(pa.concat_batches(buffer))
                is_last_node = (
                    star_edges["node"].to_numpy() == batch["node"][-1].as_py()
                )
                yield star_edges.filter(~is_last_node)
                buffer = [star_edges.filter(is_last_node).cast(batch.schema)]
                edge_count = 0
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    while True:
        partitioned_edges = (
            edges.select("node", "root").repartition("node").coalesce(num_tasks)
        )
        sorted_edges = partitioned_edges.sortWithinPartitions("node")
        edges = materialize(map_batches(sorted_edges, run_small_star, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy(F.col("node").alias("via")).agg(
            F.min("root").alias("parent")
        )
        parents = materialize(parents.coalesce(num_tasks))
        joined_df = LookupTable(parents, ["via"]).join(edges.toDF("node", "via"))
        edges = joined_df.select("node", F.coalesce("parent", "via").alias("root"))


def with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``, the minimum ``node`` in each component. An isolated node is its own root."""
    num_tasks = estimate_task_count(nodes)
    joined_df = nodes.join(connected_components(edges, num_tasks), "node", "left")
    return materialize(
        joined_df.withColumn("root", F.coalesce("root", "node")).coalesce(num_tasks)
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component."""
    nodes_with_roots = with_roots(nodes, edges)
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids = materialize(
        component_ids.coalesce(estimate_task_count(nodes_with_roots))
    )
    return materialize(LookupTable(component_ids, ["root"]).join(nodes_with_roots))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[merge_components(np.arange(len(nodes)), *np.split(indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
