"""Byte-pair encoding of whole texts, with long unsplit stretches encoded by halves."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.staging import slices
from cartwise.sources.tables import read_table

#: How a text is split before merging: contractions, words, numbers, signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Places where a split always falls, whatever stands around them.
SURE = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=\S)(?=[ \t-\r])")
KINDS = regex.compile(r"\p{L}+|\p{N}+|\s+|[^\s\p{L}\p{N}]+")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict[str, int], dict[str, int]]:
    """Ordinary and special tokens of a tokenizer file, with their ids."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    return {t: i for t, i in saved["model"]["vocab"].items() if t not in special}, special


class ByteBpe:
    """Encode and decode with a byte-level BPE vocabulary.

    Special tokens that a text spells out become their ids, as the vocabulary's own
    library does by default.
    """

    def __init__(self, path: str, leaf: int = 8192):
        vocabulary, self.special = read_vocabulary(path)
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items()}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.leaf = leaf
        self.long = regex.compile(r"\S{%d,}|\s{%d,}" % (leaf, leaf))

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text."""
        if len(text) < self.leaf or not self.long.search(text):
            return self.encoding.encode(text, allowed_special="all")
        ids: list[int] = []
        start = 0
        for mark in regex.finditer("|".join(map(regex.escape, self.special)) or "(?!)", text):
            ids += self._section(text[start : mark.start()]) + [self.special[mark[0]]]
            start = mark.end()
        return ids + self._section(text[start:])

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return self.encoding.decode_bytes(ids).decode("utf-8", errors="replace")

    def _section(self, text: str) -> list[int]:
        """Cut by halves down to leaves, encode those in parallel, then join neighbours pairwise."""
        leaves, sure = [], []

        def cut(part: str) -> None:
            if len(part) <= self.leaf:
                leaves.append(part)
                return
            at, certain = self._middle(part)
            cut(part[:at])
            sure.append(certain)
            cut(part[at:])

        cut(text)
        parts = self.encoding.encode_ordinary_batch(leaves, num_threads=4)
        while len(parts) > 1:
            pairs = [a + b if s else self._join(a, b) for a, b, s in zip(parts[::2], parts[1::2], sure[::2])]
            parts, sure = pairs + parts[len(pairs) * 2 :], sure[1::2]
        return parts[0]

    def _middle(self, part: str) -> tuple[int, bool]:
        """Where to cut near the middle, and whether a split is sure to fall there.

        Without a sure place within a quarter of a leaf, the cut goes inside the longest run
        of one kind of character, which the split pattern keeps whole.
        """
        half, reach = len(part) // 2, self.leaf // 4
        low = half - reach
        around = part[low : half + reach]
        places = [m.start() for m in SURE.finditer(around) if 0 < m.start() < len(around)]
        if places:
            return low + min(places, key=lambda p: abs(p - reach)), True
        run = max(KINDS.finditer(around), key=lambda m: m.end() - m.start())
        return low + (run.start() + run.end()) // 2, False

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """Join two encodings that meet inside one run.

        A window around the join is encoded anew and grows until its first and last tokens
        are those that the two sides have there. Every neighbouring pair of tokens then
        occurs in a true encoding, which makes the whole one true as well.
        """
        width = 8
        while True:
            a, b = left[-width:], right[:width]
            text = self.encoding.decode_bytes(a + b)
            whole = len(a) == len(left) and len(b) == len(right)
            try:
                window = self.encoding.encode_ordinary(text.decode("utf-8"))
            except UnicodeDecodeError:  # the window starts or ends inside a character
                width += 1
                continue
            if whole or (len(window) > 1 and (window[0] == a[0] or len(a) == len(left)) and (window[-1] == b[-1] or len(b) == len(right))):
                return left[: len(left) - len(a)] + window + right[len(b) :]
            width *= 2


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """One encoder per Python process and file."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, repeated rows are
    encoded each. ``path`` is a byte-level BPE tokenizer file that every executor can open.
    Returns ``doc_id``, ``ids`` and ``decoded``; a null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [bpe.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def digest_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document.

    Takes what :func:`encode_documents` takes. The digests are made beside the encoder, so
    ids and texts don't travel between processes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        names = [str(i) for i in range(bpe.encoding.n_vocab)]
        digest = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_digests.append(digest(",".join(map(names.__getitem__, ids))))
                text_digests.append(digest(bpe.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token digests of all documents with the 50,000-merge byte vocabulary."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return digest_documents(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
