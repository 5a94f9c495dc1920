import random

import pytest

from cartwise.llm.decontamination import benchmark_overlaps

DOCS = "doc_id long, text string, item_id string, words int"
ITEMS = "item_id int, text string, doc_id string"


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abdeghilmnoprstu") for _ in range(5))
    some = lambda n: [word() for _ in range(n)]
    items = {i: some(n) for i, n in enumerate([60, 40, 30, 13, 8, 5, 4])}
    replaced = list(items[1])
    for i in range(3, 40, 6):
        replaced[i] = word()
    half = [w if i % 2 else word() for i, w in enumerate(items[0])]
    docs = {
        1: some(500) + items[0] + some(80), 2: some(20) + replaced + some(5), 3: some(10) + half + some(30), 4: [w.upper() + "," for w in items[2]],
        5: some(9) + items[0][20:40] + some(70), 6: some(40) + items[0][20:30] + some(40), 7: items[3] + some(2), 8: some(2) + items[4], 9: items[5], 10: items[6] + some(9),
        11: some(30000) + items[1] + items[2] + items[1], 12: some(300), 13: items[0][:-3],
    }
    rows = [(i, " ".join(w), "clash", 1) for i, w in docs.items()] + [(12, None, None, None), (14, "", None, None), (15, " \n", "", 0), (1, " ".join(docs[1]), "", 2), (None, " ".join(items[0]), "", 2)]
    tests = [(i, " \n".join(w), "clash") for i, w in items.items()] + [(90, None, None), (91, "", ""), (None, "x", "")]
    result = benchmark_overlaps(spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(tests, ITEMS))
    return {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in result.collect()}


def test_finds_whole_partial_and_altered_passages(found):
    assert found == {
        (1, 0): (500, 60, 60), (2, 1): (20, 40, 33), (4, 2): (0, 30, 30), (5, 0): (9, 20, 20), (7, 3): (0, 13, 13), (8, 4): (2, 8, 8), (9, 5): (0, 5, 5),
        (11, 1): (30000, 40, 40), (11, 2): (30040, 30, 30), (13, 0): (0, 57, 57)}


def test_finds_parts_with_replaced_words(spark):
    rng = random.Random(6)
    item = [f"w{i}" for i in range(200)]
    some = lambda n: [f"x{rng.randrange(10**9)}" for _ in range(n)]
    docs = {0: some(20) + [f"y{i}" if i % 5 == 2 else item[i] for i in range(50, 150)] + some(20)}
    for i in range(1, 60):
        size, first = rng.randrange(13, 40), rng.randrange(150)
        part = item[first : first + size]
        for at in rng.sample(range(size), size // 5):
            part[at] = "y"
        docs[i] = some(30) + part + some(30)
    docs[60] = some(30) + item[40:50] + some(30)
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlaps(rows, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()}
    assert (found[0].first_word, found[0].n_words, found[0].n_equal) == (20, 100, 80)
    assert set(found) == set(range(60))


def test_short_items_need_most_of_their_words(spark):
    item = "a b c d e f g h"
    docs = spark.createDataFrame([(1, "x a b c d e f y z x"), (2, "x a b c d e f g z x"), (3, "b c d e f g h")], "doc_id long, text string")
    found = benchmark_overlaps(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.n_words, r.n_equal) for r in found.collect()} == {(2, 8, 7), (3, 7, 7)}


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b c d e f", None)], ITEMS)
    assert benchmark_overlaps(none, one).collect() == []
    assert benchmark_overlaps(spark.createDataFrame([(1, "a b c d e f", "", 1)], DOCS), one.where("item_id < 0")).collect() == []
