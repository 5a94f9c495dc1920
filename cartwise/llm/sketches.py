"""How often hashes occur in a corpus, counted in a fixed number of buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwise.llm.staging import slices

BLOCKS = 64


def bucket_counts(docs: DataFrame, hashes: Callable[[pa.Array], np.ndarray], log2_buckets: int) -> np.ndarray:
    """Count the 64-bit hashes of all texts by their highest bits.

    ``docs`` needs ``text``; ``hashes`` gives the hashes of a block of texts. The counts are
    added up on the executors; only the finished table, whose size ``log2_buckets`` fixes,
    comes to the driver.
    """
    size = 1 << log2_buckets

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint32)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                np.add.at(total, (hashes(part.column("text")) >> np.uint64(64 - log2_buckets)).astype(np.int64), np.uint32(1))
        if total.any():
            rows = total.astype(np.min_scalar_type(total.max())).reshape(BLOCKS, -1)  # few bytes cross the network
            yield pa.RecordBatch.from_pydict({"block": np.arange(BLOCKS, dtype=np.int32), "counts": [r.tobytes() for r in rows]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                kind = f"u{len(counts.as_py()) * BLOCKS // size}"
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_py(), kind).astype(np.int64)
        for block, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"block": np.array([block], np.int32), "counts": [counts.tobytes()]})

    schema = "block int, counts binary"
    table = np.zeros((BLOCKS, size // BLOCKS), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toLocalIterator():
        table[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return table.ravel()
