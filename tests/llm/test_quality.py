import random

import pytest
from pyspark.sql import functions as F

from cartwise.llm.quality import document_grades, grade_documents, learn_grades


@pytest.fixture(scope="module")
def graded(spark):
    """Invented texts: bad ones hold a rude word, poor ones are shouted, the rest is plain."""
    rng = random.Random(9)
    words = ["".join(rng.choice("abdeilnorst") for _ in range(6)) for _ in range(300)]

    def text(grade):
        own = [rng.choice(words) for _ in range(rng.randrange(20, 300))]
        if grade == 0:
            own[rng.randrange(len(own))] = rng.choice(["grumblefish", "toadface"]) + rng.choice(["", ",", "."])
        return " ".join(w.upper() + "!!" for w in own) if grade == 1 else " ".join(own)

    rows = [(i, text(g), g) for i, g in enumerate([0, 1, 2, 2, 2] * 700)]
    return spark.createDataFrame(rows, "doc_id long, text string, grade int").repartition(4)


def test_held_out_grades(graded):
    docs, held_out = graded.select("doc_id", "text", F.lit("clash").alias("keep")), F.col("doc_id") % 4 == 1
    model = learn_grades(docs, graded.where(~held_out).select("doc_id", "grade"))
    assert list(model.thresholds) == sorted(model.thresholds)
    rows = grade_documents(docs, model).join(graded.select("doc_id", "grade"), "doc_id").where(held_out).collect()
    assert sum(r.keep == (r.grade == 2) for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.top_probability <= r.expected_grade / 2 + 1e-9 <= 1 + 1e-8 for r in rows)


def test_odd_rows(spark, graded):
    model = learn_grades(graded, graded.select("doc_id", "grade").limit(0))
    docs = spark.createDataFrame([(1, None), (1, ""), (None, " \n"), (2, "word " * 50000)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.expected_grade) for r in grade_documents(docs, model).collect()) == [(0, 0.0), (1, 0.0), (1, 0.0), (2, 0.5)]
    assert grade_documents(docs.limit(0), model).collect() == []


def test_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = document_grades(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").toPandas()
    good = (rows.quality == 1) & (rows.toxic == 0)
    assert (rows.keep == good).mean() > 0.95
