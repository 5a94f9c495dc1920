"""Packing documents into training sequences of one length with next to no padding.

Every document gives as many full sequences as it can; what remains is shorter than a
sequence and is packed by length alone. The histogram of these lengths is small whatever
the corpus holds, so it is packed on the driver: the longest length first, always into the
shortest open sequences, where a pattern stands for all sequences that are filled alike.
Documents then find their places by their rank among those of their length.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.staging import slices, stage
from cartwise.llm.word_ids import load_word_ids
from cartwise.sources.tables import read_table

#: Bits for the rank among documents of one length, and for the full sequences of one input partition.
RANK_BITS, FULL_BITS = 39, 36


class Places(NamedTuple):
    """Where the documents of each length go, as sorted arrays with one entry per run of ranks.

    The documents of a run put ``size`` tokens at ``offset`` into sequences that follow one
    another from ``sequence`` on, in order of rank. ``key`` holds their length, the token at
    which the piece starts and the first rank.
    """

    key: np.ndarray
    size: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _key(length: np.ndarray, start: np.ndarray, rank: np.ndarray, capacity: int) -> np.ndarray:
    return (length * capacity + start << RANK_BITS) + rank


def place_lengths(counts: np.ndarray, capacity: int) -> Places:
    """Pack ``counts[n]`` documents of each length ``n`` below ``capacity``.

    There are just enough sequences for all tokens: full ones, and for the last tokens one
    for each power of two in their number. A length that fits nowhere is cut where its
    sequence ends, and its remainder waits among the shorter ones. So every sequence is
    filled. The number of runs depends on the lengths that occur, not on the documents.
    """
    full, last = divmod(int(counts @ np.arange(len(counts))), capacity)
    short = [1 << bit for bit in range(last.bit_length()) if last >> bit & 1]
    # An open pattern: tokens up to its end are filled, first sequence, sequences, where they begin.
    patterns = [(0, 0, full, 0)] * (full > 0) + [(capacity - size, full + i, 1, capacity - size) for i, size in enumerate(short)]
    heapq.heapify(patterns)
    waiting = [[(length, 0, 0, int(n))] if n else [] for length, n in enumerate(counts)]
    runs = []
    for length in range(len(counts) - 1, 0, -1):
        for own, start, rank, left in waiting[length]:
            while left:
                filled, sequence, alike, base = heapq.heappop(patterns)
                n, size = min(left, alike), min(length, capacity - filled)
                runs.append((own, start, rank, size, sequence, filled - base))
                if size < length:
                    waiting[length - size].append((own, start + size, rank, n))
                if filled + size < capacity:
                    heapq.heappush(patterns, (filled + size, sequence, n, base))
                if n < alike:
                    heapq.heappush(patterns, (filled, sequence + n, alike - n, base))
                rank, left = rank + n, left - n
    own, start, rank, size, sequence, offset = np.array(runs, np.int64).reshape(-1, 6).T
    key = _key(own, start, rank, capacity)
    order = np.argsort(key)
    return Places(key[order], size[order], sequence[order], offset[order], full + len(short))


def _encode(docs: DataFrame, path: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids, each with its remaining length and its rank among those seen in its partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = load_word_ids(path), TaskContext.get().partitionId()
        seen, sequences = np.zeros(capacity, np.int64), task << FULL_BITS
        for batch in batches:
            for part in slices(batch, "text", 32 << 20):
                ids, starts = encoder.texts(part.column("text"))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(len(starts))
                full, rest = np.divmod(np.diff(starts), capacity)
                order = np.argsort(rest, kind="stable")
                rank = seen[rest]
                rank[order] += np.arange(len(rest)) - np.searchsorted(rest[order], rest[order])
                seen += np.bincount(rest, minlength=capacity)
                before = sequences + np.cumsum(full) - full
                sequences += int(full.sum())
                coded = [ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rest), task)), pa.array(rest), pa.array(rank), pa.array(before), part.column("doc_id"), pa.array(coded, pa.binary())],
                    ["task", "rest", "rank", "full", "doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "task long, rest long, rank long, full long, doc_id long, ids binary")


def pack_documents(docs: DataFrame, path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Encode whole texts and pack them into sequences of ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``path`` is the
    vocabulary file, which every executor must be able to open; each document ends with
    ``end_id``, so a null or empty text has one token. Rows that repeat an id are packed
    each; a null id stays null.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens before it in the sequence). All sequences are full
    but for at most one of each power of two, which needs no padding at its own length.
    """
    encoded = stage(_encode(docs, path, end_id, capacity), "packing-ids")
    counts = encoded.groupBy("rest", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stage(counts.select("rest", "task", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "packing-ranks")
    lengths = before.groupBy("rest").agg(F.sum("n").alias("n")).toArrow()
    histogram = np.zeros(capacity, np.int64)
    histogram[np.asarray(lengths["rest"])] = np.asarray(lengths["n"])
    shared = docs.sparkSession.sparkContext.broadcast(tuple(place_lengths(histogram, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(*shared.value)
        for batch in (part for batch in batches for part in slices(batch, "ids", 32 << 20)):
            rest, rank, full = (np.asarray(batch.column(c)) for c in ("rest", "rank", "full"))
            tokens = np.asarray(pc.binary_length(batch.column("ids")), np.int64) // 4
            whole = tokens // capacity
            row = np.repeat(np.arange(len(rest)), whole)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(whole) - whole, whole)
            pieces = [(row, nth * capacity, np.full(len(row), capacity), places.sequences + full[row] + nth, np.zeros(len(row), np.int64))]
            row, start = np.flatnonzero(rest), np.zeros(np.count_nonzero(rest), np.int64)
            while len(row):
                wanted = _key(rest[row], start, rank[row], capacity)
                run = np.searchsorted(places.key, wanted, side="right") - 1
                size = places.size[run]
                pieces.append((row, whole[row] * capacity + start, size, places.sequence[run] + wanted - places.key[run], places.offset[run]))
                left = start + size < rest[row]
                row, start = row[left], (start + size)[left]
            row, start, size, sequence, offset = map(np.concatenate, zip(*pieces))
            ids = batch.column("ids").to_pylist()
            cut = [ids[r][4 * a : 4 * (a + n)] for r, a, n in zip(row.tolist(), start.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(size), pa.array(cut, pa.binary()), pa.array(tokens[row]), pa.array(sequence), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    ranked = encoded.join(before.drop("n"), ["rest", "task"]).select("doc_id", "rest", (F.col("rank") + F.col("before")).alias("rank"), "full", "ids")
    return ranked.mapInArrow(place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens of the 49,000-word vocabulary."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, root, "documents"), vocabulary, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
