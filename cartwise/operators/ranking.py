"""Exact global ranking without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition key sends every row to
one task. Instead, rows are cut into range buckets on ``(metric, id)``: a bounded,
deterministic sample of keys (chosen by a hash of the id) places the bucket bounds,
each row finds its bucket by a binary search compiled into a ``CASE`` tree,
``row_number`` runs inside each bucket, and each bucket's offset is the cumulative
count of the buckets before it. The id takes part in the bounds, so a metric value
shared by a third of all rows is still split across buckets.

Plan building collects only bounded data: one row of counts, at most
``MAX_BUCKETS * SAMPLES_PER_BUCKET`` sampled keys per metric and at most
``MAX_BUCKETS`` bucket counts per metric. Every step is deterministic, so the plan
gives the same ranks however often it is evaluated.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.sources.store import stored

ROWS_PER_BUCKET = 1_000_000
ROWS_PER_CELL = 100_000
MAX_BUCKETS = 4096
SAMPLES_PER_BUCKET = 64


@dataclass(frozen=True)
class RankSpec:
    """Rank ``metric`` into ``rank_col``; ``descending`` reverses the metric, never the id."""

    metric: str
    rank_col: str
    descending: bool = False


def _key(spec: RankSpec) -> Column:
    c = F.col(spec.metric)
    return -c if spec.descending else c


def _lit(v, dtype: str) -> Column:
    return F.lit(Decimal(v) if isinstance(v, Decimal) else v).cast(dtype)


def _bucket_expr(key: Column, ident: Column, bounds: list, key_type: str, id_type: str) -> Column:
    """Number of bounds <= (key, id), as a balanced CASE tree over sorted bounds."""

    def ge(b) -> Column:
        kl, il = _lit(b[0], key_type), _lit(b[1], id_type)
        return (key > kl) | ((key == kl) & (ident >= il))

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(ge(bounds[mid]), tree(mid + 1, hi)).otherwise(tree(lo, mid))

    return tree(0, len(bounds))


def add_ranks(
    df: DataFrame,
    specs: list[RankSpec],
    id_col: str = "customer_id",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, dict[str, int]]:
    """Add one rank column per spec: 1..n over rows with a non-null metric, ties by id.

    Rows with a null metric get a null rank. Returns the frame and n per rank column.
    Ids must be unique and non-null. The whole row is carried through each ranking.
    """
    counts = df.agg(*[F.count(s.metric).alias(s.rank_col) for s in specs]).first()
    ns = {s.rank_col: int(counts[s.rank_col]) for s in specs}
    id_type = df.schema[id_col].dataType.simpleString()
    nb = {s.rank_col: max(1, min(MAX_BUCKETS, -(-ns[s.rank_col] // max(1, rows_per_bucket)))) for s in specs}

    bucket_exprs: dict[str, Column] = {}
    multi = [s for s in specs if nb[s.rank_col] > 1]
    if multi:
        # One bounded sampling job for every metric that needs more than one bucket.
        strides = {s.rank_col: max(1, ns[s.rank_col] // (nb[s.rank_col] * SAMPLES_PER_BUCKET)) for s in multi}
        h = F.xxhash64(F.col(id_col))
        picked = [F.pmod(h, F.lit(strides[s.rank_col])) == 0 for s in multi]
        cond = picked[0]
        for p in picked[1:]:
            cond = cond | p
        sample_cols = [F.col(id_col).alias("__i")] + [
            F.when(p & F.col(s.metric).isNotNull(), _key(s)).alias(s.rank_col) for s, p in zip(multi, picked)
        ] + [(p & F.col(s.metric).isNotNull()).alias(f"{s.rank_col}__in") for s, p in zip(multi, picked)]
        rows = df.where(cond).select(*sample_cols).collect()
        for s in multi:
            key_type = df.select(_key(s).alias("k")).schema["k"].dataType.simpleString()
            keys = sorted((r[s.rank_col], r["__i"]) for r in rows if r[f"{s.rank_col}__in"])
            b = nb[s.rank_col]
            step = len(keys) / b
            bounds = sorted({keys[int(j * step)] for j in range(1, b) if int(j * step) < len(keys)})
            bucket_exprs[s.rank_col] = _bucket_expr(_key(s), F.col(id_col), bounds, key_type, id_type)
    for s in specs:
        expr = bucket_exprs.get(s.rank_col, F.lit(0))
        bucket_exprs[s.rank_col] = F.when(F.col(s.metric).isNotNull(), expr)

    offsets: dict[str, list[int]] = {}
    if multi:
        # Bucket sizes: at most MAX_BUCKETS rows per metric, from the input frame.
        parts = [
            df.select(F.lit(s.rank_col).alias("r"), bucket_exprs[s.rank_col].alias("b")).where(F.col("b").isNotNull())
            for s in multi
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        sizes = union.groupBy("r", "b").count().collect()
        for s in multi:
            per = {r["b"]: r["count"] for r in sizes if r["r"] == s.rank_col}
            acc, offs = 0, []
            for b in range(max(per) + 1 if per else 1):
                offs.append(acc)
                acc += per.get(b, 0)
            offsets[s.rank_col] = offs

    out = df
    for s in specs:
        bcol = f"__{s.rank_col}_bucket"
        out = out.withColumn(bcol, bucket_exprs[s.rank_col])
        within = Window.partitionBy(bcol).orderBy(_key(s), F.col(id_col))
        if s.rank_col in offsets:
            offs = F.array(*[F.lit(o).cast("bigint") for o in offsets[s.rank_col]])
            base = F.element_at(offs, F.col(bcol) + 1)
        else:
            base = F.lit(0).cast("bigint")
        out = out.withColumn(
            s.rank_col, F.when(F.col(bcol).isNotNull(), base + F.row_number().over(within)).cast("bigint")
        ).drop(bcol)
    return out, ns


def add_rank(
    df: DataFrame,
    metric: str,
    rank_col: str = "rank",
    id_col: str = "customer_id",
    descending: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, int]:
    """Add a single rank column; see ``add_ranks``."""
    out, ns = add_ranks(df, [RankSpec(metric, rank_col, descending)], id_col, rows_per_bucket)
    return out, ns[rank_col]


def quantile_bucket(rank: Column | str, n: int | Column, k: int = 5) -> Column:
    """Bucket 1..k of rank r among n: 1 if n = 1, else max(1, floor((k(r-1) + n - 2) / (n - 1))).

    This is the equal-as-possible cut of ranks 1..n into k quantiles (``ntile`` places
    the remainder differently: for n = 7 it gives 1 1 2 2 3 4 5, this gives
    1 1 2 3 4 5 5). A null rank gives a null bucket.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    nn = F.lit(n) if isinstance(n, int) else n
    num = (F.lit(k) * (r - F.lit(1)) + nn - F.lit(2)).cast("long")
    den = (nn - F.lit(1)).cast("long")
    q = F.floor(num.cast("double") / den.cast("double"))
    return (
        F.when(r.isNull(), F.lit(None).cast("int"))
        .when(nn == F.lit(1), F.lit(1))
        .otherwise(F.greatest(F.lit(1), q).cast("int"))
    )


def quantile_starts(rows: DataFrame, by: list[str], k: int = 5, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """The lowest row of each bucket 2..k of ``quantile_bucket``, in every group ``by`` of ``rows``.

    ``rows`` holds the groups, an ascending whole ``key`` (never null) and ``customer_id``, which
    breaks ties. Returns the groups, ``bucket``, ``key`` and ``customer_id``. Nothing is ranked as a
    whole: rows are counted in cells of like keys, and only the cells in which a bucket starts are
    looked at further. Cells of over ``rows_per_cell`` rows are cut by key and then by id before
    their rows are sorted.
    """
    size, width = F.col("key").cast("double"), "greatest(1, high div 1024 - low div 1024)"
    steps = {
        "key_cell": F.floor(F.signum(size) * F.log2(F.abs(size) + 1) * 256).cast("smallint"),
        "key_value": F.col("key"),
        "id_cell": F.expr(f"customer_id div {width} - low div {width}"),
    }
    on, starts = list(by), None
    for name, cell in steps.items():
        rows = rows.withColumn(name, cell).drop("low", "high")
        counts = rows.groupBy(*on, name).agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("low"), F.max("customer_id").alias("high"))
        group = Window.partitionBy(*on)
        counts = counts.withColumns({"total": F.sum("n").over(group), "until": F.sum("n").over(group.orderBy(name))})
        if starts is None:
            # The least rank r for which quantile_bucket(r, total) is the bucket.
            counts = counts.withColumn("bucket", F.explode(F.sequence(F.lit(2), F.lit(k)))).where("total > 1")
            found = counts.withColumn("rank", F.expr(f"2 + (bucket - 1) * (total - 1) div {k}"))
        else:
            found = counts.join(starts.select(*on, "bucket", "rank"), on)
        on = [*on, name]
        found = found.where("rank > until - n AND rank <= until").withColumn("rank", F.expr("rank - until + n"))
        starts = stored(found.select(*on, "bucket", "rank", "n", "low", "high"), "quantile-cells")
        rows = rows.join(F.broadcast(starts.select(*on, "low", "high").distinct()), on)
        if (starts.agg(F.max("n")).first()[0] or 0) <= rows_per_cell:
            break
    rank = F.row_number().over(Window.partitionBy(*on).orderBy("key", "customer_id")).cast("long")
    ranked = rows.select(*on, "key", "customer_id", rank.alias("rank"))
    return ranked.join(F.broadcast(starts.select(*on, "bucket", "rank")), [*on, "rank"]).select(*by, "bucket", "key", "customer_id")
