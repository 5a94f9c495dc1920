"""Compact files of token ids.

A file holds one record per document in ascending order of ``doc_id``. Ids are replaced by
their frequency rank in the corpus, so common ones are small, and each rank takes one to
four bytes. The lengths stand apart in control bytes, two bits for each rank (0 is one
byte), the first rank in the lowest bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.staging import slices, stage
from cartwise.llm.word_ids import load_word_ids
from cartwise.session import new_work_dir
from cartwise.sources.tables import read_table

#: The four lengths that each control byte states.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of the ranks."""
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.concatenate([lengths - 1, np.zeros(-len(ranks) % 4, lengths.dtype)]).reshape(-1, 4)
    control = (padded << np.array([0, 2, 4, 6])).sum(axis=1).astype(np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that :func:`pack` wrote, by table lookup of their lengths."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    filled = np.zeros((count, 4), np.uint8)
    filled[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return filled.view("<u4").ravel()


def encode_ids(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Token ids of every whole text as little-endian 32-bit integers, each with the end id.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty. ``path`` is the
    vocabulary file, which every executor must be able to open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_word_ids(path)
        for batch in batches:
            for part in slices(batch, "text", 32 << 20):
                ids, starts = encoder.texts(part.column("text"))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(len(starts))
                coded = [ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(coded, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def rank_ids(encoded: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first; no longer than the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                more = np.bincount(np.frombuffer(ids.as_py(), "<u4"), minlength=len(total))
                more[: len(total)] += total
                total = more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = counts.orderBy(F.desc("n"), "id").select("id").toArrow()
    return np.asarray(table["id"].combine_chunks(), dtype=np.uint32)


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int) -> None:
    """Encode all documents and write them in ascending ``doc_id`` order.

    ``folder`` gets two Parquet tables: ``ids`` (rank and id) and ``documents`` (``part``,
    ``row``, ``doc_id``, ``n_tokens``, ``control``, ``data``), whose files follow one another
    in order. Rows that repeat an id are kept as they are; a null id comes first.
    """
    encoded = stage(encode_ids(docs, path, end_id), "token-ids")
    ids = rank_ids(encoded)
    spark = docs.sparkSession
    spark.createDataFrame(pa.table({"rank": np.arange(len(ids)), "id": ids.astype(np.int64)})).write.parquet(f"{folder}/ids")
    ranks = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [ranks[np.frombuffer(i.as_py(), "<u4")] for i in batch.column("ids")]
            control, data = zip(*map(pack, texts)) if texts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                ["doc_id", "n_tokens", "control", "data"])

    coded = encoded.mapInArrow(run, "doc_id long, n_tokens long, control binary, data binary")
    ordered = coded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    placed = ordered.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"), "*")
    placed.write.parquet(f"{folder}/documents")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents back: ``part``, ``row``, ``doc_id`` and ``ids`` as 32-bit integers."""
    table = spark.read.parquet(f"{folder}/ids").orderBy("rank").toArrow()
    ids = np.asarray(table["id"].combine_chunks()).astype("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = zip(*(batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")))
            texts = [ids[unpack(*record)].tobytes() for record in coded]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("part", "row", "doc_id")), pa.array(texts, pa.binary())], ["part", "row", "doc_id", "ids"])

    records = spark.read.parquet(f"{folder}/documents")
    return records.mapInArrow(run, "part int, row long, doc_id long, ids binary")


def index_documents(records: DataFrame) -> DataFrame:
    """Where each document starts in the whole sequence of ids, its length and checksum.

    Starts are summed within each file and moved on by what earlier files hold.
    """
    short = stage(records.select("part", "row", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")), "token-index")
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = short.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    sums = sums.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = short.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(sums, "part")
    return placed.select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files with the 49,000-word vocabulary and index what they hold."""
    folder = new_work_dir(spark, "llm/token-files")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, root, "documents"), folder, vocabulary, end_id=2)
    return index_documents(read_token_files(spark, folder))
