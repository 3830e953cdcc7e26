"""Test the grid order join against brute-force pairwise cosine similarity."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import reference_components, min_id
from tests.support import (
    SHUFFLE_ONLY,
    assert_matches_sql,
    sort_rows,
    collect_rows,
    session_settings,
)
from wardline.llm import grid_join, queries
from wardline.llm.grid_blocks import Grid
from wardline.llm.queries_sql import EMBEDDING_CLASSES
from wardline.runtime import create_local_df

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count, dims, noise):
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(count // 4, dims))[
        rng.integers(count // 4, size=count)
    ]
    return (centroids + noise * rng.normal(size=(count, dims))).astype(np.float32)


def expected_rows(ids, vectors, threshold=0.95):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(ids), dtype=bool
    )
    components = reference_components(len(ids), np.argwhere(adjacency).tolist())
    roots = [min_id(ids[member] for member in members) for members in components]
    return [
        (i, int(n), root, i == root) for i, n, root in zip(ids, adjacency.sum(1), roots)
    ]


def test_embedding_duplicates_query_matches_sql(spark, tmp_path):
    rows = [
        *enumerate(make_clustered_vectors(700, 64, 0.22).tolist()),
        (700, None),
        (701, [0.0] * 64),
    ]
    create_local_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result, EMBEDDING_CLASSES, tmp_path)
    assert 200 < result.filter("kept").count() < 600


def test_multi_block_join_matches_brute_force_with_duplicates_and_edge_cases(spark):
    vectors = make_clustered_vectors(400, 6, 0.15)
    vectors = np.concatenate(
        [vectors, vectors[:1].repeat(200, axis=0), 3 * vectors[:20]]
    )
    ids = [*range(len(vectors) - 3), 5, None, None]
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan] * 6,
        [-math.inf] * 6,
    ] * 2
    # This pair's cosine similarity is exactly the 0.95 threshold.
    boundary_pair = [(900, [1.0, 0, 0, 0, 0]), (901, [19.0, 6, 1, 1, 1])]
    rows = [
        *zip(ids, vectors.tolist()),
        *enumerate(invalid_vectors, 800),
        *boundary_pair,
    ]
    df = create_local_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["id", "node"], F.lit("x"))
    )
    with session_settings(spark, SHUFFLE_ONLY):
        actual = collect_rows(grid_join.cluster_embeddings(df, max_block_values=200))
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(invalid_vectors, 800)
    ]
    at_threshold = [(900, 1, 900, True), (901, 1, 900, False)]
    assert actual == sort_rows(expected_rows(ids, vectors) + singletons + at_threshold)


def test_prunes_distant_intervals(spark):
    angles = np.linspace(0, 2 * math.pi, 4096, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles), np.zeros(4096)])
    nodes = create_local_df(
        spark, enumerate(circle.tolist()), "node long, vector array<double>"
    )
    grid = Grid(grid_join.principal_axes(nodes.select("vector"), 2), 0.999)
    assert np.allclose(grid.axes[2], 0)
    blocks = grid_join.build_sorted_blocks(
        nodes.withColumn("copies", F.lit(1)), grid, 64 * 3
    )
    assert (
        64
        <= grid_join.find_candidate_block_pairs(blocks, grid).count()
        < 64 * 65 / 2 / 5
    )
    full_range = slice(0, 4096)
    assert (
        len(list(grid.close_intervals(grid.project(circle), full_range, full_range)))
        == 2 * 16
    )


def test_empty_input_produces_no_clusters(spark):
    assert (
        grid_join.cluster_embeddings(create_local_df(spark, [], SCHEMA)).collect() == []
    )
