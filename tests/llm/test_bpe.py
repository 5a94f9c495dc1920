import os
import random

import pytest
from tokenizers import Tokenizer

from cartwise.llm.bpe import ByteBpe, digest_documents, encode_documents

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def odd_texts():
    rng = random.Random(3)
    texts = ["", " ", "a", "Don't  stop\n\n it's\t2024  ", "<|endoftext|>x<|endoftext|>", "日本語 😀é", "x" * 300, " " * 300, "\n" * 77 + "a"]
    for alphabet in ("ab", "theoning", "é日😀", "0123456789", "!?-=", "ab \n", "a1!é ", "'stremlvd"):
        for size in (63, 64, 65, 200, 1000, 3000):
            texts.append("".join(rng.choice(alphabet) for _ in range(size)))
    return texts


@pytest.mark.parametrize("leaf", [16, 64, 8192])
def test_joined_halves_match_the_library(library, leaf):
    bpe = ByteBpe(VOCABULARY, leaf)
    for text in odd_texts():
        ids = bpe.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_documents_round_trip(spark, library):
    rows = [(i, t, "clash") for i, t in enumerate([None, *odd_texts(), "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = {r.doc_id: r for r in encode_documents(docs, VOCABULARY).collect()}
    assert all(got[i].ids == library.encode(t or "", add_special_tokens=False).ids and got[i].decoded == (t or "") for i, t, _ in rows)
    assert {r.doc_id: r.n_tokens for r in digest_documents(docs, VOCABULARY).collect()} == {i: len(r.ids) for i, r in got.items()}
    assert encode_documents(docs.where("doc_id < 0"), VOCABULARY).collect() == []
