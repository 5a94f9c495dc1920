import random
from collections import Counter

import numpy as np
import pytest

from cartwise.llm import repeats
from cartwise.llm.repeats import remove_repeats
from cartwise.llm.suffixes import suffix_array


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = True
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        result.append((len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
    return result


def test_suffixes_in_order():
    rng = random.Random(6)
    for _ in range(400):
        letters = [rng.randrange(1, rng.choice([2, 3, 6])) for _ in range(rng.randrange(30))]
        text = letters * rng.randrange(1, 4) + [0]
        assert suffix_array(np.array(text, np.int16)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("length,array_bytes", [(70, 1 << 20), (97, 300), (200, 5000)])
def test_matches_plain_counting(spark, monkeypatch, length, array_bytes):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", array_bytes)
    rng = random.Random(length)
    some = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    lines = [some(rng.choice([20, length - 1, length, length + 1, 3 * length])) for _ in range(6)]
    texts = [None, "", "a" * length, "a" * (3 * length + 1), "ab" * length, some(length), lines[0]]
    for _ in range(60):
        parts = [rng.choice(lines) if rng.random() < 0.4 else some(rng.randrange(2 * length)) for _ in range(rng.randrange(5))]
        texts.append("".join(parts))
        if rng.random() < 0.3:
            text = list(texts[-1])
            for _ in range(min(len(text), 2)):
                text[rng.randrange(len(text))] = "x"
            texts += ["".join(text)] * rng.randrange(1, 3)
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, row string, start int").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length).collect()}
    assert got == dict(enumerate(plain_removal(texts, length)))


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "xy" * 150), (1, "xy" * 150), (None, "short"), (None, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, bytes(r.kept)) for r in got) == [(0, 0, b""), (0, 0, b"short"), (1, 300, b""), (1, 300, b"")]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
