"""Exact search for the vectors with the highest inner products, with a KD-tree per shard.

Each tree halves its vectors at the median of their widest component and keeps a tight box
around every part. The corner of a box that suits a query best bounds all scores in it, so
parts are visited from the highest bound down until none can reach the k-th best score. A
first round over one tree per block of queries gives that score to the search of all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.staging import stage
from cartwise.sources.tables import read_table

#: Vectors in a tree, in its last parts, and queries in a block; they fix the size of each task's work.
TREE, PART, BLOCK = 16384, 512, 1024


def _matrix(values: pa.Array) -> np.ndarray:
    """Lists as rows; shorter ones end in zeros."""
    lengths = np.diff(np.asarray(values.offsets))
    filled = np.arange(lengths.max(initial=1)) < lengths[:, None]
    rows = np.zeros(filled.shape, np.int64)
    rows[filled] = np.asarray(values.flatten())
    return rows


def _bytes_of(rows: np.ndarray) -> bytes:
    return rows.astype(np.int64).tobytes()


class Tree:
    """A KD-tree over the rows of a matrix, as arrays: node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order, self.spans, self.low, self.high = np.arange(len(ids)), [(0, len(ids))], [], []
        for node in range(2 ** (1 + max(0, int(np.ceil(np.log2(len(ids) / PART))))) - 1):
            start, end = self.spans[node]
            own = rows[order[start:end]]
            self.low.append(own.min(axis=0))
            self.high.append(own.max(axis=0))
            middle = (start + end) // 2
            widest = np.argmax(self.high[-1] - self.low[-1])
            order[start:end] = order[start:end][np.argpartition(own[:, widest], middle - start)]
            self.spans += [(start, middle), (middle, end)]
        self.ids, self.rows, self.low, self.high = ids[order], rows[order], np.array(self.low), np.array(self.high)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each query the rows that may be among its ``k`` best: query, vector and score."""
        most = max(np.abs(self.low).max(), np.abs(self.high).max(), np.abs(queries).max(initial=0))
        kind = np.float32 if queries.shape[1] * float(most) ** 2 < 2**24 else np.float64  # whole numbers stay exact
        rows, queries = self.rows.astype(kind), queries.astype(kind)
        bounds = np.maximum(queries, 0) @ self.high.T.astype(kind) + np.minimum(queries, 0) @ self.low.T.astype(kind)
        for own, query, floor, bound in zip(query_ids.tolist(), queries, floors.tolist(), bounds.tolist()):
            ids, scores = self.ids[:0], np.zeros(0, np.int64)
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= floor:
                node = heapq.heappop(heap)[1]
                if 2 * node + 2 < len(bound):
                    for child in (2 * node + 1, 2 * node + 2):
                        heapq.heappush(heap, (-bound[child], child))
                    continue
                start, end = self.spans[node]
                found = rows[start:end] @ query
                good = np.flatnonzero((found >= floor) & (self.ids[start:end] != own))
                if len(good):
                    ids = np.append(ids, self.ids[start:end][good])
                    scores = np.append(scores, found[good].astype(np.int64))
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    floor = max(floor, int(scores[-1])) if len(ids) == k else floor
            yield np.full(len(ids), own), ids, scores


def _search(trees: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Search the tree that each block names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in ("ids", "rows", "query_ids", "queries", "floors")}
                ids, rows, query_ids, queries, floors = (np.frombuffer(v, np.int64) for v in one.values())
                rows, queries = rows.reshape(len(ids), -1), queries.reshape(len(query_ids), -1)
                width = max(rows.shape[1], queries.shape[1])
                rows, queries = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (rows, queries))
                found = zip(*Tree(ids, rows).search(query_ids, queries, floors, k))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in found], ["query_id", "vec_id", "score"])

    # Each tree meets all blocks, which Spark takes for small and would gather in one place.
    return blocks.hint("merge").join(trees, "tree").mapInArrow(run, "query_id long, vec_id long, score long")


def _pack_trees(points: DataFrame, trees: int) -> DataFrame:
    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        return pa.table({"tree": table["tree"][:1], "ids": [_bytes_of(np.asarray(table["vec_id"]))], "rows": [_bytes_of(_matrix(table["vector"].chunk(0)))]})

    numbered = points.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)))
    return numbered.groupBy("tree").applyInArrow(pack, "tree long, ids binary, rows binary")


def _pack_queries(queries: DataFrame, blocks: int) -> DataFrame:
    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        return pa.table({
            "block": table["block"][:1], "query_ids": [_bytes_of(np.asarray(table["vec_id"]))],
            "queries": [_bytes_of(_matrix(table["vector"].chunk(0)))], "floors": [_bytes_of(np.asarray(table["floor"]))]})

    numbered = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return numbered.groupBy("block").applyInArrow(pack, "block long, query_ids binary, queries binary, floors binary")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    ``vectors`` needs ``vec_id`` and ``vector`` (whole numbers); ``is_query`` picks the
    queries by ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller ``vec_id``. Null vectors, vectors with nulls and rows without an
    id take no part; shorter vectors count as ending in zeros. Of rows that repeat an id the
    smallest vector counts. Scores are exact up to 2^53.
    """
    known = vectors.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    points = known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("vector").cast("array<long>")).alias("vector"))
    points = stage(points, "points")
    queries = points.where(is_query)
    trees, blocks = -(-points.count() // TREE) or 1, -(-queries.count() // BLOCK) or 1
    packed = stage(_pack_trees(points, trees), "trees")
    home = F.pmod("block", F.lit(trees))
    first = _pack_queries(queries.withColumn("floor", F.lit(-(2**62))), blocks).withColumn("tree", home)
    found = stage(_search(packed, first, k), "first-scores")
    floors = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    floor = F.when(F.col("n") == k, F.col("least")).otherwise(-(2**62)).alias("floor")
    known_floors = queries.join(floors, queries["vec_id"] == floors["query_id"], "left").select("vec_id", "vector", floor)
    others = _pack_queries(known_floors, blocks).withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).where(F.col("tree") != home)
    scores = found.unionByName(_search(packed, others.withColumn("tree", F.col("tree").cast("long")), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar embeddings for every fiftieth one, on components in steps of 1/256."""
    table = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_inner_products(table.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)
