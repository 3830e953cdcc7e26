"""Test connected components against a set-merging reference implementation."""

from random import Random

import pytest

from tests.llm.support import reference_components
from tests.support import SHUFFLE_ONLY, collect_rows, session_settings
from wardline.llm.components import EDGE_SCHEMA, connected_components, with_roots
from wardline.llm.frames import estimate_task_count
from wardline.runtime import create_local_df


@pytest.mark.parametrize("edges_at_once", [40, 1 << 20])
def test_handles_chains_stars_and_duplicate_edges_across_tasks(spark, edges_at_once):
    rng = Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (70, 70),
    ]
    edges += [(80, 81), (81, 80)] * 30
    small_batch_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    edges_df = create_local_df(spark, edges, EDGE_SCHEMA)
    with session_settings(spark, SHUFFLE_ONLY | small_batch_conf):
        actual = collect_rows(connected_components(edges_df, 2, edges_at_once))
    roots = map(min, reference_components(200, edges))
    assert actual == [(node, root) for node, root in enumerate(roots) if node != root]


def test_small_graph_does_not_write_one_file_per_shuffle_partition(spark):
    cores = spark.sparkContext.defaultParallelism
    nodes = spark.range(300).toDF("node")
    edges = nodes.filter("node % 100 > 0").selectExpr("node", "node - 1 as root")
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": str(4 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, SHUFFLE_ONLY | many_partitions_conf):
        result = with_roots(nodes, edges)
    assert result.rdd.getNumPartitions() == cores
    assert collect_rows(result) == [(node, node - node % 100) for node in range(300)]


def test_task_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert estimate_task_count(spark.range(0)) == cores
    assert (
        estimate_task_count(spark.range(100 * cores + 1), rows_per_task=10)
        == 10 * cores + 1
    )
