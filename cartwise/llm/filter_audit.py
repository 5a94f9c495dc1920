"""What text filters remove in every order of applying them, and where they overlap.

A document is removed by the first filter that it fails, so the step at which it goes is the
least position of its failed filters in an order. Documents that fail the same filters go
together: they are counted once per set of filters, and all orders follow from these counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.staging import stage
from cartwise.sources.tables import read_table


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text is too short (A), repeats its words (B), shouts (C) or holds code signs (D)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, str]:
    """Documents by source and by the set of filters that they fail, and the filters' letters.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``. Besides the filters of :func:`text_filters` there is one for
    copies: of all equal texts, one with the smallest id passes, so repeated rows fail, and
    ids come before null. A null text is empty, a null source an empty string. Of repeated
    labels the highest counts; a document without labels is neither good nor toxic.

    Returns ``part``, ``fails`` (bit ``n`` for the filter with letter ``n``), ``docs``,
    ``good`` and ``toxic``. Copies are counted from one row per distinct text, so texts that
    many documents share cost no more than others.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(text)
    fails = sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(filters.values())), F.lit(0))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    checked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), F.md5(text).alias("text_md5"), fails.alias("fails"))
    checked = stage(checked.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-failures")
    one = checked.groupBy("text_md5").agg(
        F.min_by(F.struct("part", "fails", "good", "toxic"), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("one")).select("one.*")
    copy = 1 << len(filters)
    # All documents count as copies at first; the one of each text then moves to the others.
    signed = [(checked, copy, 1), (one, copy, -1), (one, 0, 1)]
    counts = None
    for rows, bit, sign in signed:
        part = rows.groupBy("part", (F.col("fails") + bit).alias("fails")).agg(
            (sign * F.count("*")).alias("docs"), (sign * F.sum("good")).alias("good"), (sign * F.sum("toxic")).alias("toxic"))
        counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic"))), "".join(filters) + "E"


def removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """At which step each set of failed filters is removed, for every order.

    ``failed`` has a row for each set and ``positions`` a row for each order, with a column
    for each filter. This is a matrix product with minimum for sum and sum for product; a
    set without failures gets the number of filters.
    """
    filters = positions.shape[1]
    return np.minimum((np.where(failed, 0, filters)[:, None] + positions).min(axis=2), filters)


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """What each filter removes from each part in every order.

    ``counts`` is as :func:`count_failures` returns it, ``filters`` their letters. A row for
    each ``part``, ``filter_order`` and ``step`` (from 1) tells how many documents are
    ``kept`` after it and ``removed`` by it, how many its filter fails that were gone before
    (``redundant``) or that no other filter fails (``unique_fails``), how many good and toxic
    ones go, and ``shapley``, what the filter removes in all orders together. Rows grow with
    the factorial of the filters.
    """
    orders = np.array(list(permutations(range(len(filters)))))
    positions = np.argsort(orders, axis=1)
    names = ["".join(filters[f] for f in order) for order in orders.tolist()]

    def audit(table: pa.Table) -> pa.Table:
        bits = np.asarray(table["fails"])
        failed = (bits[:, None] >> np.arange(len(filters)) & 1).astype(bool)
        steps = removal_steps(failed, positions)

        def scatter(column: str) -> np.ndarray:
            lost = np.zeros((len(orders), len(filters) + 1), np.int64)
            np.add.at(lost, (np.arange(len(orders)), steps), np.asarray(table[column])[:, None])
            return lost[:, :-1]

        docs, removed = np.asarray(table["docs"]), scatter("docs")
        shapley = np.bincount(orders.ravel(), removed.ravel(), len(filters)).astype(np.int64)
        alone = np.array([docs[bits == 1 << f].sum() for f in range(len(filters))])
        values = {
            "kept": docs.sum() - np.cumsum(removed, axis=1), "removed": removed, "redundant": (docs @ failed)[orders] - removed,
            "unique_fails": alone[orders], "good_lost": scatter("good"), "toxic_lost": scatter("toxic"), "shapley": shapley[orders]}
        rows = {"part": np.repeat(table["part"][0].as_py(), removed.size), "filter_order": np.repeat(names, len(filters)), "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))}
        return pa.table(rows | {name: value.ravel() for name, value in values.items()})

    longs = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return counts.groupBy("part").applyInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in longs))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five text filters over all documents by source, in all 120 orders."""
    return audit_orders(*count_failures(read_table(spark, root, "documents"), read_table(spark, root, "labels")))
