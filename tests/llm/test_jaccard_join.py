import random
import re

import pytest

from cartwise.llm.components import connected_components
from cartwise.llm.jaccard_join import near_duplicates

SCHEMA = "doc_id long, text string, sign string, id int"


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words)} if 0 < len(words) < n else {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def brute(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {(i, len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, words, percent):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)]
    line = " ".join(rng.choice(vocabulary) for _ in range(30))
    rows = [None, "", " \n\t ", "One", "one", "one two", "ONE\ttwo", "ein Wort Ä", "ein wort Ä"]
    for size in (20, 60, 150):
        for _ in range(4):
            base = [rng.choice(vocabulary) for _ in range(size)]
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.randrange(5)):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                rows.append(" ".join(copy))
            rows += [" ".join(base) + " " + line, line + " " + " ".join(base[: size // 2])]
    rows = [(i * 3 + 1, t) for i, t in enumerate(rows)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], SCHEMA).repartition(5)
    got = {tuple(r) for r in near_duplicates(docs, words, percent).collect()}
    assert got == brute(rows, words, percent)


def test_empty_table_and_null_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame([(None, "a b c d e f", None, None), (4, "a b c d e f", None, None)], SCHEMA)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {(None, 2, None), (4, 2, 4)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (2, 3)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}, 2: 2, 3: 2}
