import random
import re
from itertools import permutations

from cartwise.llm.filter_audit import audit_orders, count_failures

LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    """The filters that each row fails, from their definitions."""
    least = {}
    for i, text, _ in rows:
        least[text or ""] = min(least.get(text or "", i), i)
    found = []
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": i > least[text]}
        found.append((part or "", i, {f for f, bad in fails.items() if bad}))
    return found


def brute(rows, labels):
    """Apply every order to every row, one filter after another."""
    labels, found, result = {i: (q == 1, t == 1) for i, q, t in labels}, failures(rows), set()
    for part in {p for p, *_ in found}:
        own, total, table = [(i, fails) for p, i, fails in found if p == part], {}, []
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if name in fails]
                left = [d for d in left if name not in d[1]]
                total[name] = total.get(name, 0) + len(gone)
                table.append((name, "".join(order), step, len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                              sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone)))
        result |= {(part, *row, total[name]) for name, *row in table}
    return result


def test_matches_every_order(spark):
    rng = random.Random(5)
    pieces = ["word ", "Word ", "a b ", "x\x0b", "# ", "LOUD "] + [f"w{i} " for i in range(80)]
    texts = [None, "", " \n", "é" * 30 + "AB"] + ["".join(rng.choices(pieces[rng.choice([0, 6]):], k=rng.choice([5, 49, 50, 51, 120]))) for _ in range(150)]
    texts += rng.choices(texts, k=80)
    rows = [(i, t, rng.choice([None, "", "web", "books"])) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    labels = [(i, rng.choice([None, 0, 1]), rng.choice([None, 0, 1])) for i in range(0, 300, 2)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, source string, part string, good int").repartition(4)
    got = {tuple(r) for r in audit_orders(*count_failures(docs, spark.createDataFrame(labels, LABELS))).collect()}
    assert got == brute(rows, labels)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, "b")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 0, 0), (1, 1, 0)], LABELS)
    found = audit_orders(*count_failures(docs, labels)).where("filter_order = 'ABCDE' AND step = 5").orderBy("part").collect()
    assert [(r.part, r.kept, r.removed, r.good_lost) for r in found] == [("a", 1, 1, 1), ("b", 0, 1, 0)]
    assert audit_orders(*count_failures(docs.where("doc_id = 9"), labels)).collect() == []
