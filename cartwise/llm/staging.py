"""Cutting lineage, bounding batches and fixed-size filters for the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import new_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs its own tasks and nothing upstream.
    """
    path = new_work_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` bytes together.

    One longer text makes a run of its own, so working memory follows the longest text.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    filled = np.cumsum(np.asarray(sizes, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        done = filled[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(filled, done + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # or else every worker keeps the most that it ever held


def _slot(ids: Column, log2_bits: int) -> Column:
    return F.xxhash64(ids).bitwiseAND((1 << log2_bits) - 1)


def slot_bitmap(slots: DataFrame, log2_bits: int) -> np.ndarray:
    """A bitmap with a bit for each value of the column ``slot``, all below 2^log2_bits."""
    words = (
        slots.groupBy(F.shiftright("slot", 5).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 31 AS INT))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (log2_bits - 5), np.uint32)
    table[np.asarray(words["word"])] = np.asarray(words["bits"]).astype(np.uint32)
    return table


class IdFilter:
    """A bitmap of fixed size over hashed ids: no member is missed, few others pass.

    It thins a large table before a join with a small one; the join stays exact. Its size
    depends on ``log2_bits`` alone, so it may be broadcast whatever the tables hold.
    """

    def __init__(self, ids: DataFrame, log2_bits: int = 22):
        """``ids`` has one column of integer ids."""
        self.log2_bits = log2_bits
        table = slot_bitmap(ids.select(_slot(ids[0], log2_bits).alias("slot")), log2_bits)
        self.bitmap = ids.sparkSession.sparkContext.broadcast(table.tobytes())

    def slot(self, ids: Column) -> Column:
        """What :meth:`members` needs as the last column of a batch."""
        return _slot(ids, self.log2_bits).alias("__slot")

    def members(self, batch: pa.RecordBatch, wanted: bool = True) -> pa.RecordBatch:
        """The rows whose id may be a member (or surely isn't one), without the last column."""
        table = np.frombuffer(self.bitmap.value, np.uint32)
        slot = np.asarray(batch.column(batch.num_columns - 1))
        hit = (table[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1
        return batch.select(list(range(batch.num_columns - 1))).filter(pa.array(hit == wanted))

    def apply(self, df: DataFrame, column: str, wanted: bool = True) -> DataFrame:
        """The rows of ``df`` whose id may be a member (or surely isn't one)."""

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (self.members(batch, wanted) for batch in batches)

        return df.select("*", self.slot(df[column])).mapInArrow(keep, df.schema)
