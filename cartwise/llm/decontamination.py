"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes the words at the offsets of a fixed mask and ignores those between, so a
passage with single words replaced still shares seeds with its original. Each shared seed
places a benchmark item over a document; the words there are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.staging import IdFilter, slices, slot_bitmap, stage
from cartwise.llm.words import hash_words, ngram_hashes, split_words
from cartwise.sources.tables import read_table

#: Offsets of the five words that each seed reads.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 7), (0, 1, 4, 6, 7), (0, 3, 4, 7, 8))
#: Fixes the size of the broadcast bitmap of benchmark seeds (2 MB).
SEED_BITS = 24
#: Stretches of text in one batch.
SPOTS = 1000
#: Sign characters that don't count at the edges of a word.
SIGNS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
OVERLAP = "doc_id long, item_id long, first_word long, n_words long, n_equal long"


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word in lower case without outer signs, and where each text starts."""
    codes, distinct, starts = split_words(texts)
    return hash_words(pc.utf8_trim(pc.utf8_lower(distinct), characters=SIGNS))[codes], starts


def _seeds(hashes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each mask: seeds, the texts they lie in and their places there."""
    for number, mask in enumerate(MASKS):
        seeds = ngram_hashes(hashes, mask) + np.uint64(number)
        first = np.arange(len(seeds))
        text = np.searchsorted(starts, first, side="right") - 1
        whole = first + mask[-1] < starts[text + 1] if len(seeds) else first > 0
        yield seeds[whole], text[whole], (first - starts[text])[whole]


def _benchmark_words(benchmark: DataFrame) -> DataFrame:
    """The word hashes of every item, with its seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts = _word_hashes(part.column("text"))
                words = [hashes[a:b].view(np.int64) for a, b in zip(starts[:-1], starts[1:])]
                found: list[list[dict]] = [[] for _ in words]
                for seeds, texts, places in _seeds(hashes, starts):
                    for seed, text, place in zip(seeds.view(np.int64).tolist(), texts.tolist(), places.tolist()):
                        found[text].append({"seed": seed, "place": place})
                seed_type = pa.list_(pa.struct([("seed", pa.int64()), ("place", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), pa.array(words, pa.list_(pa.int64())), pa.array(found, seed_type)], ["item_id", "words", "seeds"])

    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    return items.mapInArrow(run, "item_id long, words array<long>, seeds array<struct<seed:long,place:long>>")


def _seed_hits(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The seeds of all documents that may be among the benchmark's."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(shared.value, np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts = _word_hashes(part.column("text"))
                for seeds, texts, places in _seeds(hashes, starts):
                    slots = (seeds & np.uint64((1 << SEED_BITS) - 1)).astype(np.int64)
                    hit = (table[slots >> 5] >> (slots & 31).astype(np.uint32) & 1).astype(bool)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(texts[hit])), pa.array(seeds[hit].view(np.int64)), pa.array(places[hit])], ["doc_id", "seed", "at"])

    return docs.mapInArrow(run, "doc_id long, seed long, at long")


def _longest_stretch(equal: np.ndarray, percent: int) -> tuple[int, int]:
    """The longest stretch of which at least ``percent`` per cent are equal words."""
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 100 - percent, -percent))])
    # A stretch has enough equal words if the sum at its start is no higher than at its end.
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    end = int(np.argmax(np.arange(len(sums)) - starts))
    return int(starts[end]), end


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of each text wherever a benchmark item may lie over it."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, starts = _word_hashes(part.column("text"))
            lists = part.column("spots")
            spots, text = lists.flatten(), np.asarray(pc.list_parent_indices(lists))
            item, shift, size = (spots.field(i) for i in range(3))
            # A repeated id may bring the places of a longer text.
            begin = np.minimum(starts[text] + np.maximum(np.asarray(shift), 0), starts[text + 1])
            end = np.clip(starts[text] + np.asarray(shift) + np.asarray(size), begin, starts[text + 1])
            filled = np.append(0, np.cumsum(end - begin))
            for low in range(0, len(text), SPOTS):
                high = min(low + SPOTS, len(text))
                offsets = filled[low : high + 1] - filled[low]
                places = np.arange(offsets[-1]) + np.repeat(begin[low:high] - offsets[:-1], np.diff(offsets))
                there = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes[places].view(np.int64)))
                run = slice(low, high)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text[run])), item[run], shift[run], size[run], there], ["doc_id", "item_id", "shift", "size", "there"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, percent: int = 80, least: int = 13) -> DataFrame:
    """Where documents repeat benchmark items, replaced words tolerated.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. Words are compared in lower case and without signs at their
    edges. An overlap is a stretch of at least ``least`` words (or the whole item, if
    shorter) of which at least ``percent`` per cent are equal at equal distance.

    Returns one row for each document and item that overlap: ``doc_id``, ``item_id``,
    ``first_word`` (a place in the document), ``n_words`` and ``n_equal`` of the longest
    overlap, which is all of the item or a stretch of it, given without replaced words at its
    edges. Null and empty texts, rows without an id and items of fewer than five words
    overlap with nothing; rows that repeat an id count as one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = stage(_benchmark_words(benchmark.where("item_id IS NOT NULL")), "benchmark")
    seeds = items.select("item_id", F.inline("seeds"))
    bitmap = slot_bitmap(seeds.select(F.col("seed").bitwiseAND((1 << SEED_BITS) - 1).alias("slot")), SEED_BITS)
    hits = _seed_hits(docs, bitmap).join(seeds, "seed")
    placed = stage(hits.select("doc_id", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct(), "placed")

    # Each text travels once, with all places to look at; only those stretches meet the items.
    spots = placed.join(items.select("item_id", F.size("words").alias("size")).distinct(), "item_id")
    spots = spots.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "size")).alias("spots"))
    # Written tables keep the Python steps apart; in one task each would hold a worker of its own.
    near = stage(IdFilter(placed.select("doc_id")).apply(docs, "doc_id"), "near").join(spots, "doc_id")
    there = near.select("doc_id", "text", "spots").mapInArrow(_stretches, "doc_id long, item_id long, shift long, size int, there array<long>")
    pairs = stage(there, "stretches").join(items.select("item_id", F.size("words").alias("size"), "words"), ["item_id", "size"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, item_id, shift, there, item in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "item_id", "shift")), batch.column("there"), batch.column("words")):
                skip = max(0, -shift)
                there, item = np.asarray(there.values), np.asarray(item.values)
                equal = there == item[skip : skip + len(there)]
                start, end = 0, len(equal)
                if 100 * int(equal.sum()) < percent * len(item):
                    start, end = _longest_stretch(equal, percent)
                    if end - start < least:
                        continue
                    inside = start + np.flatnonzero(equal[start:end])
                    start, end = int(inside[0]), int(inside[-1]) + 1
                rows.append((doc_id, item_id, shift + skip + start, end - start, int(equal[start:end].sum())))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

    overlaps = pairs.select("doc_id", "item_id", "shift", "there", "words").mapInArrow(compare, OVERLAP)
    best = F.max(F.struct("n_words", "n_equal", (-F.col("first_word")).alias("before"))).alias("best")
    return overlaps.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.n_equal")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold passages of the benchmark, with those passages."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
