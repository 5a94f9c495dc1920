import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from cartwise.llm.token_files import index_documents, pack, read_token_files, unpack, write_token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_packed_ranks_come_back():
    rng = np.random.default_rng(1)
    for size in (0, 1, 3, 4, 5, 1000):
        ranks = (rng.integers(0, 2**32, size) >> rng.integers(0, 32, size)).astype(np.uint32)
        control, data = pack(ranks)
        assert len(control) == -(-size // 4)
        assert unpack(control, data, size).tolist() == ranks.tolist()


def test_files_hold_what_the_library_encodes(spark, scratch):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "Don't STOP, it's 2024!", "ΣΑΣ İx ﬁ é  nb", "<|endoftext|>a b<|startoftext|>", "x\0y \0", "日本語 😀", "a" * 5000]
    texts += [" ".join("".join(rng.choice(["th", "ér", "on", "'s", ".", "7"]) for _ in range(rng.randrange(1, 6))) for _ in range(rng.randrange(90))) for _ in range(200)]
    rows = [(i * 7 - 3, t, "clash", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(6)
    write_token_files(docs, f"{scratch}/tokens", VOCABULARY, end_id=2)
    got = sorted(tuple(r) for r in index_documents(read_token_files(spark, f"{scratch}/tokens")).collect())
    library, start, want = Tokenizer.from_file(VOCABULARY), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_repeated_rows_and_empty_table(spark, scratch):
    rows = [(5, "one two"), (5, "one two"), (None, "three"), (4, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/some", VOCABULARY, end_id=2)
    got = index_documents(read_token_files(spark, f"{scratch}/some")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 2), (4, 2, 1), (5, 3, 3), (5, 6, 3)]
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", VOCABULARY, end_id=2)
    assert index_documents(read_token_files(spark, f"{scratch}/none")).collect() == []
