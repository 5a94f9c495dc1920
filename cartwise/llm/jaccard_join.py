"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets form one class, and classes whose prefixes and sizes
agree form one group. Groups that share a prefix n-gram and pass the size and position
filters are expanded to classes, and each class pair is verified on its whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.sketches import bucket_counts
from cartwise.llm.staging import IdFilter, slices, stage
from cartwise.llm.words import finish, hash_words, ngram_hashes, split_words
from cartwise.sources.tables import read_table

#: Counters of the n-gram frequency sketch; at a byte each they fix the size of what is broadcast (4 MB).
SKETCH_BITS = 22


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    codes, distinct, starts = split_words(pc.ascii_lower(texts))
    hashes = hash_words(distinct)[codes]
    grams = ngram_hashes(hashes, tuple(range(words)))
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        elif b > a:
            yield finish(ngram_hashes(hashes[a:b], tuple(range(b - a))) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def _ngrams(texts: pa.Array, words: int) -> np.ndarray:
    """The n-gram hashes of a block of texts."""
    codes, distinct, _ = split_words(pc.ascii_lower(texts))
    return ngram_hashes(hash_words(distinct)[codes], tuple(range(words)))


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: size and signature of its set, its rarest n-grams and theirs, and how common all are."""
    counts = bucket_counts(docs, lambda texts: _ngrams(texts, words), SKETCH_BITS)
    # Five steps for each doubling keep the order of counts up to 2^50 in one byte.
    sketch = docs.sparkSession.sparkContext.broadcast(np.minimum(5 * np.log2(1 + counts), 255).astype(np.uint8).tobytes())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.frombuffer(sketch.value, np.uint8)
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, signs, groups, prefixes, common = [], [], [], [], []
                for grams in _shingle_sets(part.column("text"), words):
                    n = len(grams)
                    counts = frequency[(grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                    keep = n - -(-percent * n // 100) + 1 if n else 0
                    sizes.append(n)
                    signs.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                    prefix = grams[np.argsort(counts, kind="stable")[:keep]]
                    groups.append(hashlib.blake2b(prefix.tobytes(), digest_size=16, salt=n.to_bytes(8, "little")).digest())
                    prefixes.append(prefix.view(np.int64))
                    common.append(round(100 * float(counts.mean())) if n else 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(signs, pa.binary()), pa.array(groups, pa.binary()),
                     pa.array(prefixes, pa.list_(pa.int64())), pa.array(common, pa.int32())],
                    ["doc_id", "n_shingles", "sign", "group", "prefix", "common"],
                )

    schema = "doc_id long, n_shingles long, sign binary, group binary, prefix array<long>, common int"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, schema)


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose whole sets are similar enough."""
    pairs = stage(pairs, "pairs")
    linked = IdFilter(pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(linked.members, batches):
            for part in slices(batch, "text"):
                sets = [s.view(np.int64) for s in _shingle_sets(part.column("text"), words)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "grams"])

    doc_id = F.col("doc_id").cast("long")
    sets = docs.select(doc_id.alias("doc_id"), "text", linked.slot(doc_id)).mapInArrow(build, "id long, grams array<long>")
    both = pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Assign every document to its component of near duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    characters other than ASCII white space, with A-Z in lower case. Two documents link
    when their sets of distinct ``words``-word n-grams have a Jaccard similarity of at
    least ``percent`` per cent. A text of fewer words counts as one n-gram; a null, empty
    or blank text has none and links with nothing. Rows that repeat an id are one document.

    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the smallest id
    reachable by links (the row's own id where there is none; null for a null id).

    Work stays near the number of documents: equal sets are one class; each class is first
    compared with the most typical class of every n-gram list it is in, which joins most of
    a large family in one step; then only pairs from different components remain.
    """
    described = stage(_prefixes(docs, words, percent), "prefixes")
    known = described.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = known.groupBy("sign").agg(F.min("doc_id").alias("class_id"), F.first("group").alias("group"))
    classes = stage(classes, "classes")
    heads = classes.groupBy("group").agg(F.min("class_id").alias("head"))
    classes = stage(classes.join(heads, "group").select("sign", "class_id", "head"), "groups")
    first = known.join(heads, (F.col("doc_id") == F.col("head")) & (known["group"] == heads["group"]))
    # One shuffle by n-gram serves both the count and the join with it.
    entries = first.select("head", F.col("n_shingles").alias("n"), "common", F.posexplode("prefix").alias("pos", "gram")).repartition("gram")
    shared = entries.groupBy("gram").agg(F.count("*").alias("size"), F.min(F.struct(-F.col("common"), "head", "n", "pos")).alias("top")).where("size > 1")
    entries = stage(entries.join(shared, "gram"), "entries")

    def near(n, i, m, j) -> str:
        """Whether sets of sizes n and m can be similar if their first shared n-gram is at i and j."""
        return f"least({n} - {i}, {m} - {j}) * {100 + percent} >= {percent} * ({n} + {m})"

    to_top = entries.where(f"head != top.head AND {near('n', 'pos', 'top.n', 'top.pos')}").select(F.col("head").alias("a"), F.col("top.head").alias("b"))
    to_head = classes.where("class_id != head").select(F.col("class_id").alias("a"), F.col("head").alias("b"))
    links = stage(_verified(to_top.unionByName(to_head).distinct(), docs, words, percent), "links")
    first = connected_components(links)

    labelled = classes.join(first, classes["class_id"] == first["id"], "left").select("class_id", "head", F.coalesce("component", "class_id").alias("component"))
    labelled = stage(labelled, "labelled")
    spread = labelled.groupBy("head").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_entries = entries.join(spread, "head")
    mixed = open_entries.groupBy("gram").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l < h").select("gram")
    open_entries = stage(open_entries.join(mixed, "gram").select("gram", "head", "n", "pos", "low", "high"), "open")
    # The smaller set of a pair can only meet the other within about half of its prefix.
    left = open_entries.where(near("n", "pos", "n", "0")).alias("x")
    right = open_entries.alias("y")
    meet = (F.col("x.n") < F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.head") < F.col("y.head")))
    apart = (F.col("x.low") != F.col("y.low")) | (F.col("x.high") != F.col("y.high")) | (F.col("x.low") != F.col("x.high"))
    group_pairs = left.join(right, (F.col("x.gram") == F.col("y.gram")) & meet & apart & F.expr(near("x.n", "x.pos", "y.n", "y.pos")))
    group_pairs = group_pairs.select(F.col("x.head").alias("g"), F.col("y.head").alias("h")).distinct()
    within = spread.where("low < high").select(F.col("head").alias("g"), F.col("head").alias("h"))
    members_a = labelled.select(F.col("head").alias("g"), F.col("class_id").alias("a"), F.col("component").alias("ca"))
    members_b = labelled.select(F.col("head").alias("h"), F.col("class_id").alias("b"), F.col("component").alias("cb"))
    rest = group_pairs.unionByName(within).join(members_a, "g").join(members_b, "h").where("ca != cb")
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    late = _verified(rest, docs, words, percent)
    final = connected_components(links.unionByName(late))

    members = classes.join(final, classes["class_id"] == final["id"], "left").select("sign", F.coalesce("component", "class_id").alias("component"))
    own = described.select("doc_id", "n_shingles", "sign")
    linked = own.join(members, "sign", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word n-grams."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, percent=90)
