import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cartwise.llm.sharding import assign_shards, jump_shards


def jump(key, shards):
    b, j = -1, 0
    key %= 2**64
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2.0**31 / ((key >> 33) + 1)))
    return b


def test_jump_matches_the_plain_loop(spark):
    rng = random.Random(0)
    keys = [0, 1, -1, 2**63 - 1, -(2**63)] + [rng.randrange(-(2**63), 2**63) for _ in range(500)] + list(range(500))
    for shards in (1, 7, 40):
        rows = spark.createDataFrame([(k,) for k in keys], "k long").select("k", jump_shards(F.col("k"), shards).alias("s")).collect()
        assert all((r.s.shard, r.s.grown_shard) == (jump(r.k, shards), jump(r.k, shards + 1)) for r in rows)


def test_slots_have_no_gaps(spark):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 30), "x", 1) for i in range(3000)] + [(5, "again", "x", 1)] * 700 + [(None, "", None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int").repartition(7)
    got = assign_shards(docs, 40).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40) and r.law == "key"
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 40).collect() == []
