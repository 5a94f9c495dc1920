import random

import numpy as np
import pytest

from cartwise.llm.language import LanguageModels, _gram_counts, document_languages, identify_languages, learn_languages

# Invented languages: each has syllables of its own and some that all share.
SYLLABLES = {"aa": ["tho", "ing", "er", "st"], "bb": ["ção", "er", "que", "lo"], "cc": ["sch", "er", "ung", "ü"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [(text(rng, lang, rng.randrange(5, 80)), lang, 1) for lang in SYLLABLES for _ in range(80)] + [(None, "aa", 1), ("text", None, 1), ("", "bb", 1), ("1 2", "cc", 1)]
    return spark.createDataFrame(rows, "text string, lang string, lang_count int").repartition(3)


def test_chances_add_up(labelled):
    counts = _gram_counts(labelled.where("lang IS NOT NULL AND text IS NOT NULL"))
    models = LanguageModels(counts)
    letters = [*sorted({int(g) & 0xFFFF for g in counts["gram"]}), 0xFFFE]
    for context in ("", "t", "th", "tho", "zzz", "ção"):
        base = sum(ord(c) << 16 * (i + 1) for i, c in enumerate(reversed(context)))
        chance = np.exp2(-models.bits(np.array([base + c for c in letters], np.uint64))).sum(axis=0)
        assert np.all((chance > 0.9) & (chance < 1.1)), (context, chance)


def test_held_out_texts_and_rejection(spark, labelled):
    rng = random.Random(8)
    rows = [(i, text(rng, lang, 12), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    odd = [(900, None, "x"), (901, "", "x"), (902, " 12 -- !", "x"), (903, "xkqz wvjx " * 80, "x"), (904, "𝒜" * 3, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, learn_languages(labelled)).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 0.99 * len(rows)
    assert not any(found[i].lang_rejected for i, *_ in rows) and all(0 <= r.lang_score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and all(found[i].lang_rejected for i in (900, 901, 902, 903))
    assert found[904].lang_pred in SYLLABLES


def test_copies_of_a_text_count_once(spark, labelled):
    copies = labelled.where("lang = 'aa' AND text != ''").limit(1).crossJoin(spark.range(300)).select(labelled.columns)
    for sample in (40, 1000):
        once, often = learn_languages(labelled, sample), learn_languages(labelled.union(copies), sample)
        assert np.allclose(once.usual, often.usual) and np.allclose(once.spread, often.spread)


def test_nothing_to_learn_from(spark, labelled):
    docs = labelled.select("text", "lang")
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs.where("false"))).collect()} == {"und"}


def test_documents(spark, data_dir):
    rows = document_languages(spark, f"{data_dir}/sf0.001").toPandas()
    want = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "lang").toPandas()
    both = rows.merge(want, on="doc_id")
    held = both[both.held_out]
    assert len(both) == len(want) and (held.lang_pred == held.lang).mean() > 0.95 and both.rejected.mean() < 0.05


def test_replaces_columns_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "one two three", 9), (2, None, 8)], "doc_id long, text string, lang_pred long")
    labelled = spark.createDataFrame([("one two three four", "en"), ("eins zwei drei vier", "de")], "text string, lang string")
    found = identify_languages(docs, learn_languages(labelled)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "und"]
