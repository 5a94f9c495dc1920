import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwise.functions.text import clean_label, strip_ws, title_case

_PAD = " \t\n  　\x1c\x1f"
_ALPHABET = "aBcDéÉßxYz- '3_" + _PAD


def py_strip(s):
    return s.strip()


def py_title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=12), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    assert _apply(spark, values, strip_ws) == [py_strip(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aBcDéxYz- '3", max_size=12), min_size=1, max_size=20))
def test_title_case_matches_rule(spark, values):
    assert _apply(spark, values, title_case) == [py_title(v) for v in values]


def test_examples(spark):
    values = ["home-office", "BOOKS", "  clothing\t", " Men's wear ", None, "   ", "e-READER 3d"]
    got = _apply(spark, values, clean_label)
    assert got == ["Home-Office", "Books", "Clothing", "Men'S Wear", None, "", "E-Reader 3D"]


def test_idempotent(spark):
    values = [" home-office ", "MALE", "fEmAlE\t"]
    once = _apply(spark, values, clean_label)
    assert _apply(spark, once, clean_label) == once
