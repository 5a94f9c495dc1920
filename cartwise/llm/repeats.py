"""Removal of byte strings that occur more than once in a corpus.

Every string of the given length has one anchor: its rarest gram. Equal strings have equal
anchors, so strings meet in the task of their anchor and nowhere else. Neighbouring strings
with the same anchor travel together as a slice. Most slices are unique or copied whole,
which their anchors and checksums show; suffix arrays decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.sketches import bucket_counts
from cartwise.llm.staging import IdFilter, slices, stage
from cartwise.llm.suffixes import common_prefixes, suffix_array
from cartwise.llm.words import MIX, finish
from cartwise.sources.tables import read_table

#: Bytes in a gram: enough that chance hardly repeats one. Strings must be longer.
GRAM = 64
#: Fixes the size of the broadcast gram counts (1 MB).
COUNT_BITS = 18
#: Bytes that one suffix array takes before the next begins; slices with one anchor stay together.
ARRAY_BYTES = 2 << 20


def _joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each text starts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the gram at each place where one fits."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    size = len(data) - GRAM + 1
    total = words[:size] * MIX
    for k in range(8, GRAM, 8):
        total ^= total >> np.uint64(31)
        total += words[k : k + size]
        total *= MIX
    return finish(total)


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest key in each window of ``width`` places."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[: len(keys) - (width - span)], keys[width - span :])


def _slices(data: np.ndarray, starts: np.ndarray, level: np.ndarray, length: int):
    """Text number, start, number of strings, anchor and checksum of all slices."""
    grams = _grams(data)
    keys = level[(grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] << np.uint64(58) | grams >> np.uint64(6)
    anchors = _lowest(keys, length - GRAM + 1)
    # A slice also ends where its anchor does, even if an equal gram follows.
    ends = (anchors[1:] != anchors[:-1]) | (keys[: len(anchors) - 1] == anchors[:-1])
    last = starts[1:] - length
    first = starts[:-1][last >= starts[:-1]]
    at = np.union1d(np.flatnonzero(ends) + 1, first)
    text = np.searchsorted(starts, at, side="right") - 1
    at, text = at[at <= last[text]], text[at <= last[text]]
    count = np.minimum(np.append(at[1:], len(data)), last[text] + 1) - at
    end = at + count + length - 1 - GRAM
    check = count.astype(np.uint64)
    for step in range(0, 2 * length - GRAM, GRAM):
        check = (check + grams[np.minimum(at + step, end)]) * MIX
        check ^= check >> np.uint64(29)
    return text, at - starts[text], count, anchors[at], finish(check)


def _all_slices(docs: DataFrame, length: int) -> DataFrame:
    """The slices of all texts of ``docs`` (``row`` and ``text``)."""
    counts = bucket_counts(docs, lambda texts: _grams(_joined_bytes(texts)[0]), COUNT_BITS)
    usual = max(1.0, counts.mean())
    level = np.ceil(np.log2(np.maximum(counts / usual, 1))).clip(0, 63).astype(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(level.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.frombuffer(shared.value, np.uint8).astype(np.uint64)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                data, starts = _joined_bytes(part.column("text"))
                if len(data) >= length:
                    text, at, count, anchor, check = _slices(data, starts, levels, length)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row").take(pa.array(text)), pa.array(at.astype(np.int32)), pa.array(count.astype(np.int32)),
                         pa.array(anchor.view(np.int64)), pa.array(check.view(np.int64))], ["row", "at", "count", "anchor", "check"])

    return docs.mapInArrow(run, "row long, at int, count int, anchor long, check long")


def _by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Gather rows until they hold enough bytes, and cut only where the anchor changes."""
    parts, held, last = [], 0, None
    for batch in batches:
        anchors = np.asarray(batch.column("anchor"))
        if not len(anchors):
            continue
        changes = np.flatnonzero(np.append(anchors[0] != last, anchors[1:] != anchors[:-1]))
        filled = np.append(0, np.cumsum(np.asarray(pc.binary_length(batch.column("bytes")), dtype=np.int64)))
        begin, last = 0, anchors[-1]
        while True:
            cut = np.searchsorted(filled[changes], filled[begin] + max(ARRAY_BYTES - held, 0))
            if cut == len(changes):
                break
            parts.append(batch.slice(begin, changes[cut] - begin))
            yield parts
            parts, held, begin = [], 0, int(changes[cut])
        parts.append(batch.slice(begin))
        held += int(filled[-1] - filled[begin])
    if held:
        yield parts


def _sorted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """The repeated stretches in slices that share anchors but differ (``anchor``, ``row``, ``at``, ``bytes``)."""

    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        data, starts = _joined_bytes(table["bytes"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
        row, at = np.asarray(table["row"]), np.asarray(table["at"])
        fences = starts[1:] + np.arange(len(row))
        text = np.append(np.insert(data.astype(np.int16) + 2, starts[1:], 1), 0).astype(np.int16)
        fresh = np.zeros(len(text), bool)
        fresh[fences + 1] = True
        found = common_prefixes(text, suffix_array(text), fresh, length)
        start, size = np.concatenate([found[0], found[1]]), np.concatenate([found[2], found[2]])
        piece = np.searchsorted(fences, start)
        size = np.minimum(size, fences[piece] - start)
        keep = size >= length
        start, size, piece = start[keep], size[keep], piece[keep]
        begin = at[piece] + start - (fences[piece] - np.diff(starts)[piece])
        return pa.RecordBatch.from_arrays([pa.array(row[piece]), pa.array(begin.astype(np.int32)), pa.array((begin + size).astype(np.int32))], ["row", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(solve, _by_anchor(batches))

    return texts.mapInArrow(run, "row long, start int, end int")


def _cut_slices(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted slices (``row``, ``at``, ``size``, ``anchor``)."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("at", "size", "anchor")).alias("slices"))
    near = IdFilter(wanted.select("row")).apply(docs, "row")
    cut = near.select("row", F.encode("text", "UTF-8").alias("data")).join(lists, "row").select("row", "data", F.inline("slices"))
    return cut.select("row", "at", "anchor", F.substring("data", F.col("at") + 1, F.col("size")).alias("bytes"))


def repeated_stretches(docs: DataFrame, length: int = 200) -> DataFrame:
    """All stretches of bytes covered by strings of ``length`` bytes that occur again.

    ``docs`` has ``row``, a key of its own for each different row, and ``text``. Returns
    ``row``, ``start`` and ``end`` in bytes; stretches may overlap.
    """
    found = stage(_all_slices(docs, length), "slices")
    kinds = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("check").alias("low"), F.max("check").alias("high")).where("n > 1")
    shared = stage(found.join(kinds.select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchor"), "shared-slices")
    size = F.col("count") + (length - 1)
    mixed = shared.where("mixed").groupBy("anchor", "check").agg(F.count("*").alias("n"), F.min(F.struct("row", "at", size.alias("size"))).alias("one"))
    mixed = stage(mixed, "mixed-slices")
    cut = stage(_cut_slices(docs, mixed.select("one.*", "anchor")), "slice-bytes")
    partly = _sorted_repeats(cut.repartition("anchor").sortWithinPartitions("anchor"), length)
    copied = shared.join(mixed.where("n > 1").select("anchor", "check"), ["anchor", "check"], "left_semi")
    whole = shared.where("NOT mixed").unionByName(copied).select("row", F.col("at").alias("start"), (F.col("at") + size).alias("end"))
    return whole.unionByName(partly)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes found more than once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Strings start anywhere
    in any text, may overlap and never cross texts; all their copies go. Returns ``doc_id``,
    ``n_bytes`` of the text (0 if null), ``n_removed``, ``n_spans`` (removed stretches) and
    the bytes ``kept``. Each repeated row is a text of its own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    stretches = repeated_stretches(docs.select("row", "text"), length)
    by_row = stretches.distinct().groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, cuts in zip(part.column("text"), part.column("cuts")):
                    data, kept, done, removed, spans = text.as_buffer(), [], 0, 0, 0
                    if cuts.is_valid:
                        start, end = (np.asarray(cuts.values.field(i)).astype(np.int64) for i in (0, 1))
                        reach = np.maximum.accumulate(end)
                        new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                        for a, b in zip(start[new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist()):
                            kept.append(data[done:a].to_pybytes())
                            done, removed, spans = b, removed + b - a, spans + 1
                    kept.append(data[done:].to_pybytes())
                    rows.append((data.size, removed, spans, b"".join(kept)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(by_row, "row", "left").select("doc_id", "text", "cuts")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without repeated 200-byte strings."""
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
