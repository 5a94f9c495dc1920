"""Vectors in a few bytes: every part of a vector becomes the number of its nearest codebook entry.

The distances of a part to all entries are sums over its components. The distinct parts of a
batch, in lexicographic order, are the leaves of a trie whose nodes are their common
beginnings; each node adds one component to the sums of its parent, so parts that begin
alike share that work. Leaves count for as many parts as are equal to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.staging import stage
from cartwise.sources.tables import read_table

#: Leaves whose sums are held at once.
LEAVES = 1024


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each leaf, the first at ties, and its squared distance.

    ``leaves`` are distinct rows in lexicographic order. Their trie is walked depth first, a
    run of ``LEAVES`` neighbours at a time, and level by level within the run.
    """
    codes, errors = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
    for first in range(0, len(leaves), LEAVES):
        rows = leaves[first : first + LEAVES]
        begins = np.ones(rows.shape, bool)
        np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1, out=begins[1:])
        sums, node = np.zeros((1, len(entries)), np.int64), np.zeros(len(rows), np.int64)
        for level in range(rows.shape[1]):
            nodes = np.flatnonzero(begins[:, level])
            sums = sums[node[nodes]] + (rows[nodes, level, None] - entries[:, level]) ** 2
            node = np.cumsum(begins[:, level]) - 1
        codes[first : first + LEAVES], errors[first : first + LEAVES] = sums.argmin(axis=1), sums.min(axis=1)
    return codes, errors


def _rows(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors of a batch as vector, part and component."""
    return np.asarray(batch.column("vector").flatten()).reshape(batch.num_rows, parts, -1)


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """A codebook for each part: part, entry and component, all whole numbers.

    ``vectors`` needs ``vec_id`` and ``vector`` (whole numbers, all of one length that
    ``parts`` divides). The entries start as the parts of the vectors with the smallest ids
    (rows without an id come last, equal ids by vector) and move to the mean of their parts,
    rounded down, in each round. Only sums by entry reach the driver.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    books = _rows(first.combine_chunks().to_batches()[0], parts).transpose(1, 0, 2)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(books)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = shared.value
            totals = np.zeros((*held.shape[:2], held.shape[2] + 1), np.int64)
            for batch in batches:
                rows = _rows(batch, parts)
                for part in range(parts):
                    leaves, alike = np.unique(rows[:, part], axis=0, return_counts=True)
                    codes, _ = nearest_entries(leaves, held[part])
                    np.add.at(totals[part], codes, np.column_stack([leaves, np.ones_like(alike)]) * alike[:, None])
            place = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])

        sums = vectors.select("vector").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        totals.ravel()[np.asarray(sums["place"])] = np.asarray(sums["total"])
        used = totals[:, :, -1] > 0
        books = books.copy()
        books[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``code`` of each vector, a byte for each part, and its ``error``.

    ``vectors`` is as for :func:`learn_codebooks`. Returns ``vec_id``, the columns named in
    ``keep``, ``code`` and ``error``, the squared distances of all parts to their entries.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            rows = _rows(batch, len(held))
            codes, errors = np.zeros(rows.shape[:2], np.uint8), np.zeros(len(rows), np.int64)
            for part, entries in enumerate(held):
                leaves, back = np.unique(rows[:, part], axis=0, return_inverse=True)
                nearest, distance = nearest_entries(leaves, entries)
                codes[:, part], errors = nearest[back.ravel()], errors + distance[back.ravel()]
            arrays = [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:-1], "code", "error"])

    inputs = vectors.select("vec_id", *keep, "vector")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in inputs.schema if f.name != "vector")
    return inputs.mapInArrow(run, f"{schema}, code binary, error long")


def whole_vectors(table: DataFrame, column: str, scale: int, parts: int) -> DataFrame:
    """``table`` with ``vector``: the components times ``scale``, rounded down.

    Rows whose vector is null or holds null or non-finite components are dropped. Shorter
    vectors end in zeros, and so do all where ``parts`` does not divide the longest.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.where(finite)
    width = -(-max(kept.agg(F.max(F.size(column))).first()[0] or 0, 1) // parts) * parts
    steps = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    return kept.withColumn("vector", F.concat(steps, F.array_repeat(F.lit(0).cast("long"), width - F.size(column))))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in four bytes each, with the errors that this leaves by label.

    ``label_error`` is the error summed over all vectors of the label. The codebooks' own
    checksum is the same on every row.
    """
    table = whole_vectors(read_table(spark, root, "embeddings"), "embedding", 1024, 4)
    vectors = stage(table.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "vector"), "vectors")
    books = learn_codebooks(vectors)
    coded = stage(encode_vectors(vectors, books, keep=("label",)), "vector-codes")
    by_label = stage(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
