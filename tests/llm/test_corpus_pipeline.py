import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice(["th", "on", "er", "ing", "st", "a"]) for _ in range(rng.randrange(1, 5)))
    texts = {i: [word() for _ in range(rng.randrange(40, 120))] for i in range(100, 160)}
    items = [[word() for _ in range(30)] for _ in range(3)]
    texts[7] = texts[100][:-1]  # a near copy with a smaller id
    texts[200] = texts[101][:20] + items[1] + texts[102][:20]
    texts[201] = [word() for _ in range(50)] + ["password=abcdefgh12"]  # made up for the test
    rows = [(i, " ".join(t), "en", "s", 1) for i, t in texts.items()] + [(300, None, "en", None, None), (301, "", None, "s", 0), (302, "!! 12 ##", "en", "s", 8)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_acts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, folder), "test")
        assert docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == {7, *range(100, 160), 200, 201}
    assert kept[0] - kept[1] == {100} and kept[1] - kept[2] == {200} and kept[3] == kept[2]
    changed = docs.where("doc_id = 201").first()
    assert changed.text.endswith(" [assign]") and changed.n_chars == len(changed.text)


def test_whole_run_and_empty_table(spark, folder, scratch):
    texts = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(texts) == 61 and texts[201].endswith(" [assign]")
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
