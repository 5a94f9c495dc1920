import random

import pytest
from pyspark.sql import functions as F

from cartwise.llm import vector_search
from cartwise.llm.vector_search import similar_embeddings, top_inner_products

SCHEMA = "vec_id long, vector array<long>, score string, query_id int"


def plain_search(rows, is_query, k):
    found = []
    for q, a in rows.items():
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows.items() if i != q)[:k]
            found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    return sorted(found)


@pytest.mark.parametrize("tree,part,block,size", [(64, 8, 7, 9), (5000, 16, 50, 3), (40, 100, 1000, 3000)])
def test_matches_all_pairs(spark, monkeypatch, tree, part, block, size):
    for name, value in (("TREE", tree), ("PART", part), ("BLOCK", block)):
        monkeypatch.setattr(vector_search, name, value)
    rng = random.Random(tree)
    rows = {i * 3: [rng.randint(-size, size) for _ in range(6)] for i in range(300)}
    rows.update({2000 + i: [size] * 6 for i in range(90)})
    rows[5000] = [1, 2]
    data = [(i, v, "clash", 1) for i, v in rows.items()] + [(0, rows[0], "", 2), (7001, None, "", 1), (7002, [1, None], "", 1), (None, [9], "", 1)]
    docs = spark.createDataFrame(data, SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in top_inner_products(docs, F.col("vec_id") % 10 == 0, 5).collect())
    assert got == plain_search(rows, lambda i: i % 10 == 0, 5)


def test_few_vectors_and_none(spark, scratch):
    docs = spark.createDataFrame([(0, [1, 2], "", 1), (4, [-1, 0], "", 1)], SCHEMA)
    assert [tuple(r) for r in top_inner_products(docs, F.col("vec_id") == 0).collect()] == [(0, 1, 4, -1)]
    assert top_inner_products(docs.where("vec_id > 9"), F.lit(True)).collect() == []
    rows = [(0, [0.5, -0.001]), (50, [float("nan"), 1.0]), (1, [1.0, 1.0]), (2, [float("inf"), 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert [tuple(r) for r in similar_embeddings(spark, scratch).collect()] == [(0, 1, 1, 128 * 256 - 256)]


def test_blocks_are_not_broadcast(spark):
    trees = spark.createDataFrame([], "tree long, ids binary, rows binary")
    blocks = spark.createDataFrame([], "tree long, block long, query_ids binary, queries binary, floors binary")
    assert "Broadcast" not in vector_search._search(trees, blocks, 5)._jdf.queryExecution().executedPlan().toString()
