import hashlib
import math
import random

import numpy as np

from cartwise.llm import vector_codes
from cartwise.llm.vector_codes import embedding_codes, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def brute(rows, parts=4, entries=256, rounds=4):
    """All distances, in plain Python: code, error and label error by id, and the codebooks' checksum."""
    kept = {i: ([math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))[0]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(kept[i][0], p) for i in sorted(kept)[:entries]] for p in range(parts)]

    def nearest(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(cut(v, p), entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for v, _ in kept.values():
            for p in range(parts):
                groups[p][nearest(v, p)[1]].append(cut(v, p))
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(gs, book)] for gs, book in zip(groups, books)]
    found = {i: ("".join(f"{nearest(v, p)[1]:02x}" for p in range(parts)), sum(nearest(v, p)[0] for p in range(parts)), label) for i, (v, label) in kept.items()}
    by_label = {}
    for _, error, label in found.values():
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {(i, code, error, by_label[label], digest) for i, (code, error, label) in found.items()}


def test_matches_all_distances(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES", 37)
    rng = random.Random(12)
    some = [[rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(8)] for _ in range(330)]
    odd = [None, [None] * 8, [1.0] * 7 + [float("nan")], [float("-inf")] + [0.0] * 7]
    vectors = some + odd + [some[3]] * 60
    rows = [(i * 5 + 2, v, rng.choice([None, 1, 2]), "clash", 0) for i, v in enumerate(vectors)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    assert {tuple(r) for r in embedding_codes(spark, scratch).collect()} == brute([r[:3] for r in rows])


def test_odd_tables(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert embedding_codes(spark, f"{scratch}/none").collect() == []
    rows = [(1, [0.5, 0.5, 0.5, 0.5, 0.5], 1), (1, [0.5, 0.5, 0.5, 0.5, 0.5], 1), (2, [], 1), (None, [0.5], None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/few/embeddings.parquet")
    assert [(r.error, r.label_error) for r in embedding_codes(spark, f"{scratch}/few").collect()] == [(0, 0)] * 4


def test_ties_go_to_the_first_entry():
    codes, errors = nearest_entries(np.array([[0, 0], [0, 2], [3, 0]]), np.array([[0, 1], [0, 1], [4, 0], [2, 0]]))
    assert codes.tolist() == [0, 0, 2] and errors.tolist() == [1, 1, 1]
