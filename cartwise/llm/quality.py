"""A quality classifier for graded ratings: one score per text and ordered thresholds.

The score adds the weights of the hashed words and word shapes in a text. The chance of a
grade above ``k`` is the logistic function of score minus threshold ``k``, so all grades
share the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.staging import IdFilter, slices, stage
from cartwise.llm.words import hash_words, split_words
from cartwise.sources.tables import read_table

#: Weights in the model.
BUCKETS = 1 << 18
#: Rated texts that the model learns from, about.
SAMPLE = 15000
#: How much the share of a word shape counts against one word.
SHAPE_SCALE = 20.0
#: Pull of each weight towards 0, which leaves the words that matter.
PENALTY = 5e-4
SIGNS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of all features, by text.

    Each different word counts once; each shape (signs around letters, and their case)
    counts by its share of the words.
    """
    codes, distinct, starts = split_words(texts)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    words = hash_words(pc.utf8_trim(pc.utf8_lower(distinct), characters=SIGNS)) % np.uint64(BUCKETS)
    capitals = pc.if_else(pc.and_(pc.utf8_is_upper(distinct), pc.greater(pc.utf8_length(distinct), 3)), "A", "a").cast(distinct.type)
    signs = pc.replace_substring_regex(distinct, r"[\p{L}\p{N}]+", "x")
    shapes = pc.binary_join_element_wise(capitals, signs, pa.scalar("", distinct.type)).dictionary_encode()
    shape_buckets = (hash_words(shapes.dictionary) % np.uint64(BUCKETS)).astype(np.int64)
    text, total = np.repeat(np.arange(len(texts)), np.diff(starts)), np.diff(starts)
    word_keys = np.unique(text * BUCKETS + words.astype(np.int64)[codes])
    shape_keys, times = np.unique(text * BUCKETS + shape_buckets[np.asarray(shapes.indices)[codes]], return_counts=True)
    keys = np.concatenate([word_keys, shape_keys])
    values = np.concatenate([np.ones(len(word_keys)), SHAPE_SCALE * times / total[shape_keys // BUCKETS]])
    order = np.argsort(keys, kind="stable")
    return keys[order] // BUCKETS, keys[order] % BUCKETS, values[order]


class GradeModel(NamedTuple):
    """Weights by bucket, and the rising thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """For each text the chance of a grade above 0, above 1, and so on."""
        text, bucket, value = _features(texts)
        score = np.bincount(text, self.weights[bucket] * value, len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def _fit(starts: np.ndarray, buckets: np.ndarray, values: np.ndarray, grades: np.ndarray, passes: int = 12, batch: int = 64) -> GradeModel:
    """Gradient descent on the likelihood of the grades, with a step size for each weight."""
    rng, top = np.random.default_rng(0), int(grades.max(initial=1))
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-3)
    share = np.array([(np.count_nonzero(grades <= k) + 1) / (len(grades) + 2) for k in range(top)])
    thresholds = np.log(share / (1 - share))
    sizes = np.diff(starts)
    for _ in range(passes):
        order = rng.permutation(len(grades))
        for first in range(0, len(order), batch):
            rows = order[first : first + batch]
            text = np.repeat(np.arange(len(rows)), sizes[rows])
            at = np.repeat(starts[rows] - np.cumsum(sizes[rows]) + sizes[rows], sizes[rows]) + np.arange(len(text))
            own, value = buckets[at], values[at]
            score = np.bincount(text, weights[own] * value, len(rows))
            grade = grades[rows]
            chance = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
            bounds = np.column_stack([np.ones(len(rows)), chance, np.zeros(len(rows))])
            low, high = bounds[np.arange(len(rows)), grade], bounds[np.arange(len(rows)), grade + 1]
            # The chance of a grade is low - high; its logarithm grows with the score by 1 - low - high.
            slope = (1 - low - high) / len(rows)
            used, place = np.unique(own, return_inverse=True)
            step = np.bincount(place, slope[text] * value)
            squares[used] += step**2
            rate = 0.1 / np.sqrt(squares[used])
            moved = weights[used] + rate * step
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - rate * PENALTY, 0)
            part = np.maximum(low - high, 1e-6)
            for k in range(top):
                change = chance[:, k] * (1 - chance[:, k]) / part
                thresholds[k] += 0.05 * float(np.mean(np.where(grade == k, change, 0) - np.where(grade == k + 1, change, 0)))
            thresholds = np.maximum.accumulate(thresholds + np.arange(top) * 1e-6)
    return GradeModel(weights, thresholds)


def learn_grades(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit the model to about ``sample`` rated texts.

    ``docs`` needs ``doc_id`` and ``text``; ``ratings`` needs ``doc_id`` and ``grade``, a
    whole number from 0 (worst). Rows without an id or grade teach nothing. The sample is
    chosen by a hash of the id.
    """
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
    size = rated.count()
    chosen = stage(rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(size, 1))) < sample), "rated")
    near = IdFilter(chosen.select("doc_id")).apply(docs.select("doc_id", "text"), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, bucket, value = _features(part.column("text"))
                starts = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(starts, pa.array(v)) for v in (bucket.astype(np.int32), value.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([part.column("grade"), *lists], ["grade", "buckets", "values"])

    table = near.join(chosen, "doc_id").select("grade", "text").mapInArrow(run, "grade int, buckets array<int>, values array<float>").toArrow().combine_chunks()
    if not table.num_rows:
        return GradeModel(np.zeros(BUCKETS), np.zeros(1))
    buckets, values = (table[c].chunk(0) for c in ("buckets", "values"))
    starts = np.asarray(buckets.offsets).astype(np.int64)
    return _fit(starts - starts[0], np.asarray(buckets.flatten()), np.asarray(values.flatten()), np.asarray(table["grade"]))


def grade_documents(docs: DataFrame, model: GradeModel, keep_above: float = 0.5) -> DataFrame:
    """Expected grade and selection of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows are
    graded each. Returns ``doc_id``, ``expected_grade``, ``top_probability`` (the chance of
    the highest grade) and ``keep``, whether that exceeds ``keep_above``. A text without
    words has the lowest grade.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                filled = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"[^\s]"), False))
                above = shared.value.above(texts) * filled[:, None]
                columns = [part.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, -1]), pa.array(above[:, -1] > keep_above)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "top_probability", "keep"])

    schema = "doc_id long, expected_grade double, top_probability double, keep boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grades of all documents: 0 for toxic ones, 1 for poor and 2 for good text."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    return grade_documents(docs, learn_grades(docs, labels.select("doc_id", grade.alias("grade"))))
