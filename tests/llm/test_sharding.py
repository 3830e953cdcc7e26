"""Test extendible hashing against a recursive bucket-splitting reference implementation."""

from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.support import get_physical_plan
from tests.support import SHUFFLE_ONLY, assert_same_rows, collect_rows, session_settings
from wardline.llm import queries
from wardline.llm.sharding import assign_shards, key_hash_prefix, write_shards
from wardline.runtime import create_local_df
from wardline.sources.tables import read_table


def split(rows, limit, prefix=""):
    """Assign each ``(id, size, hash bits)`` row to a shard by splitting oversized buckets."""
    if len(rows) < 2 or sum(size for _, size, _ in rows) <= limit:
        return [(doc_id, f"b{prefix}", len(prefix)) for doc_id, _, _ in rows]
    children = (prefix + "0", prefix + "1")
    return [
        x
        for p in children
        for x in split([r for r in rows if r[2].startswith(p)], limit, p)
    ]


@pytest.mark.parametrize("limit, settings", [(900, SHUFFLE_ONLY), (20_000, {})])
def test_only_oversized_buckets_split(spark, limit, settings):
    rng = Random(6)
    rows = [(doc_id, int(20 * rng.paretovariate(1))) for doc_id in range(1500)]
    docs = create_local_df(spark, rows, "doc_id long, weight long")
    hashed = docs.withColumn(
        "bits", F.substring(F.bin(key_hash_prefix(F.col("doc_id"))), 2, 99)
    )
    with session_settings(spark, settings):
        assigned = assign_shards(docs, n_bytes=F.col("weight"), max_bytes=limit)
        actual = collect_rows(assigned.select("doc_id", "shard", "local_depth"))
    assert actual == sorted(split(hashed.collect(), limit))
    assert len({depth for _, _, depth in actual}) > 1
    assert "Python" not in get_physical_plan(
        assigned
    ) and "Arrow" not in get_physical_plan(assigned)


def test_unsplittable_hot_key_spills_into_overflow_shards(spark):
    docs = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'0123456789' AS text"
    )
    shards = (
        assign_shards(docs, max_bytes=700).groupBy("shard").sum("n_bytes").collect()
    )
    assert (
        sum(size for _, size in shards) == 9000
        and max(size for _, size in shards) <= 700
    )
    assert sorted(size for name, size in shards if "-" in name) == [
        200,
        700,
        700,
        700,
        700,
    ]


def test_edge_case_rows_are_written_as_one_file_per_shard(odd_docs, tmp_path):
    assigned = assign_shards(odd_docs, max_bytes=30_000)
    written = write_shards(assigned, f"{tmp_path}/shards")
    ignored_cols = ("a.b", "shard", "n_bytes", "local_depth")
    assert_same_rows(written.drop(*ignored_cols), odd_docs.drop(*ignored_cols))
    shards = (
        written.groupBy("shard")
        .agg(F.sum(F.octet_length("text")), F.count("*"))
        .collect()
    )
    assert all((size or 0) <= 30_000 or n_rows == 1 for _, size, n_rows in shards)
    assert len(list(tmp_path.rglob("*.parquet"))) == len(shards) > 4
    with pytest.raises(AnalysisException, match="exists"):
        write_shards(assigned, f"{tmp_path}/shards")


def test_hash_shards_query_returns_every_document(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    expected = docs.selectExpr("doc_id", "octet_length(text)", "'b'", "0")
    assert collect_rows(queries.hash_shards(spark, tiny_dir)) == collect_rows(expected)


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    assert write_shards(assign_shards(no_docs), f"{tmp_path}/shards").collect() == []
