import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwise.llm.packing import pack_documents, place_lengths

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def check_pieces(pieces, want, capacity):
    """Every token of ``want`` (ids by document) lies in one piece, and every sequence is filled."""
    documents, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0 and p.doc_tokens == len(want[p.doc_id])
        documents.setdefault(p.doc_id, []).append((p.start, ids))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {d: sum((ids for _, ids in sorted(own)), []) for d, own in documents.items()} == want
    assert all(start == sum(len(i) for s, i in own if s < start) for own in documents.values() for start, _ in own)
    filled = [sum(length for _, length in own) for own in sequences.values()]
    assert all(offset == sum(n for o, n in own if o < offset) for own in sequences.values() for offset, _ in own)
    short = [n for n in filled if n != capacity]
    assert all(n & (n - 1) == 0 for n in short) and len(set(short)) == len(short)


@pytest.mark.parametrize("capacity", [16, 4096])
def test_every_token_lies_in_one_piece(spark, capacity):
    rng = random.Random(capacity)
    texts = [None, "", " \n", "Don't STOP", "word " * 10000, "ΣΑΣ 😀"] + ["same text here"] * 40
    texts += [" ".join(rng.choice(["th", "on", "7", "ér"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [(i * 3 - 5, t, "clash", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, rank int").repartition(5)
    library = Tokenizer.from_file(VOCABULARY)
    want = {r[0]: library.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows}
    check_pieces(pack_documents(docs, VOCABULARY, 2, capacity).collect(), want, capacity)


def test_repeated_rows_null_id_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "one two"), (5, "one two"), (None, "three")], "doc_id long, text string")
    got = pack_documents(docs, VOCABULARY, 2).collect()
    assert sum(p.length for p in got) == 8 and {p.doc_id for p in got} == {5, None}
    assert len({(p.sequence_id, p.offset) for p in got}) == len(got)
    assert pack_documents(docs.where("doc_id = 0"), VOCABULARY, 2).collect() == []


def test_patterns_stand_for_any_number_of_documents():
    rng = np.random.default_rng(3)
    counts = np.append(0, rng.integers(0, 50, 255))
    few, many = place_lengths(counts, 256), place_lengths(counts * 10**7, 256)
    tokens = int(counts @ np.arange(256))
    assert few.sequences == tokens // 256 + (tokens % 256).bit_count()
    assert len(many.key) < 3 * len(few.key)
