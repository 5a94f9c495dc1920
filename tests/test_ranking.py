from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwise.operators.ranking import RankSpec, add_ranks, quantile_bucket, quantile_starts


def reference_bucket(r, n, k=5):
    if n == 1:
        return 1
    return max(1, (k * (r - 1) + n - 2) // (n - 1))


def test_quantile_bucket_formula(spark):
    rows = [(n, r) for n in range(1, 40) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n int, r int")
    got = df.select("n", "r", quantile_bucket(F.col("r"), F.col("n")).alias("b")).collect()
    for row in got:
        assert row.b == reference_bucket(row.r, row.n)
    seven = [reference_bucket(r, 7) for r in range(1, 8)]
    assert seven == [1, 1, 2, 3, 4, 5, 5]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=60),
    st.integers(1, 9),
    st.booleans(),
)
def test_ranks_match_sorted_order(spark, metrics, per_bucket, descending):
    rows = [(1000 - i * 7, m) for i, m in enumerate(metrics)]
    df = spark.createDataFrame(rows, "customer_id bigint, m int")
    ranked, ns = add_ranks(df, [RankSpec("m", "rk", descending)], rows_per_bucket=per_bucket)
    got = {r.customer_id: r.rk for r in ranked.collect()}
    present = [(m, cid) for cid, m in rows if m is not None]
    order = sorted(present, key=lambda t: ((-t[0]) if descending else t[0], t[1]))
    want = {cid: i + 1 for i, (_, cid) in enumerate(order)}
    want.update({cid: None for cid, m in rows if m is None})
    assert got == want
    assert ns["rk"] == len(present)


def test_hot_value_split_across_buckets(spark):
    # A third of the rows share one metric value; ties still rank by id.
    rows = [(i, 1 if i % 3 == 0 else i) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "customer_id bigint, m bigint")
    ranked, _ = add_ranks(df, [RankSpec("m", "rk")], rows_per_bucket=20)
    got = sorted((r.rk, r.customer_id) for r in ranked.collect())
    want = sorted(rows, key=lambda t: (t[1], t[0]))
    assert [cid for _, cid in got] == [cid for cid, _ in want]


def test_quantile_starts_are_the_lowest_rows_of_their_buckets(spark):
    # Groups of 1 to 300 rows with many equal keys, negative ones and ids far apart.
    rows = [(g, (i * 7919 % 23 - 5) * (g % 3) * 1000 + i % 2, i * 10**9 * (-1) ** i) for g in (1, 2, 3, 6, 7, 40, 300) for i in range(g)]
    want = set()
    for g in {r[0] for r in rows}:
        buckets = {}
        for rank, (_, key, ident) in enumerate(sorted(r for r in rows if r[0] == g), 1):
            buckets.setdefault(reference_bucket(rank, g), (key, ident))
        # A bucket without rows starts where the next one does.
        want |= {(g, b, *buckets[min(x for x in buckets if x >= b)]) for b in range(2, 6) if g > 1}
    df = spark.createDataFrame(rows, "g int, key bigint, customer_id bigint")
    for rows_per_cell in (1, 10, 10**6):
        got = quantile_starts(df, ["g"], rows_per_cell=rows_per_cell).collect()
        assert sorted(tuple(r) for r in got) == sorted(want)
