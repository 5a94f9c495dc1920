"""Approximate statistics for very large tables: sketches instead of sorts.

Each operator is a few aggregate passes with bounded outputs, no window and no
sort of the rows. Quantiles come from ``percentile_approx`` (rank error at most
n / ``ACCURACY``); distinct counts from HyperLogLog++.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.time import month_start
from cartwise.operators import stats
from cartwise.operators.segments import SCORE_SPECS, assign_segment, _with_exact_clv

ACCURACY = 10_000
EXACT_BELOW = 1_000


def approx_distinct_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month and overall (month_start null), from HLL++ sketches.

    Groups whose estimate is small get an exact count in a second pass restricted to
    those groups, so small counts are exact and large ones within the sketch error.
    """
    tx = clean.select(month_start("purchase_ts").alias("month_start"), "customer_id")
    per_month = tx.where(F.col("month_start").isNotNull()).groupBy("month_start").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx"), F.count(F.lit(1)).alias("purchases")
    )
    overall = tx.agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx"), F.count(F.lit(1)).alias("purchases")
    ).select(F.lit(None).cast("timestamp_ntz").alias("month_start"), "approx", "purchases")
    est = per_month.unionByName(overall)
    limit = int(EXACT_BELOW * 1.1)  # what the sketch may make of a smaller count
    small = est.where(F.col("approx") < limit).select("month_start")
    # Exact counts only for the small groups (at most one row per month, broadcast).
    small_rows = tx.join(F.broadcast(small), tx.month_start.eqNullSafe(small.month_start), "left_semi")
    exact_m = small_rows.where(F.col("month_start").isNotNull()).groupBy("month_start").agg(
        F.count_distinct("customer_id").alias("exact")
    )
    exact_all = (
        tx.where(overall.select("approx").scalar() < limit)
        .agg(F.count_distinct("customer_id").alias("exact"))
        .select(F.lit(None).cast("timestamp_ntz").alias("month_start"), "exact")
    )
    exact = exact_m.unionByName(exact_all)
    return est.join(exact, est.month_start.eqNullSafe(exact.month_start), "left").select(
        est.month_start, F.when(F.col("approx") < limit, F.col("exact")).otherwise(F.col("approx")).alias("customers"), "purchases"
    )


def _approx_quartiles(c: Column) -> Column:
    return F.percentile_approx(c, F.array(*[F.lit(p) for p in stats.QUARTILES]), ACCURACY).cast("array<double>")


def approx_describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """As ``stats.describe`` with sketch quartiles: each a value of the column whose rank
    is within n / ACCURACY of the exact quantile's rank."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"), _approx_quartiles(v).alias(f"q{i}"), F.max(v).alias(f"max{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("p25"),
            F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"), F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def approx_box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Box-plot numbers from sketch quartiles; whiskers and outliers are exact against them."""
    fences = stats.box_fences(df, key, value, _approx_quartiles(F.col(value).cast("double")))
    return stats.box_stats(df, fences, key, value)


def _thresholds(n: int, k: int) -> list[int]:
    """Smallest rank reaching each bucket 2..k under the rank-quintile rule."""
    out = []
    for j in range(2, k + 1):
        if n <= 1:
            out.append(n + 1)
            continue
        # floor((k(r-1) + n - 2) / (n-1)) >= j  <=>  r >= 1 + ceil((j(n-1) - n + 2) / k)
        r = 1 + max(0, -(-(j * (n - 1) - n + 2) // k))
        out.append(r)
    return out


def approx_rfm_segments(cust: DataFrame, k: int = 5) -> DataFrame:
    """RFM scores from sketched quintile boundaries on (metric, customer id).

    Bucket boundaries are ranks; each boundary's metric value comes from
    ``percentile_approx``, and where many customers share that value, the customer
    id at the boundary inside the tie group comes from a second sketch, so ties
    split by ascending id as in the exact scores. Four aggregate passes in all.
    """
    df = _with_exact_clv(cust)
    keys = {score: (-F.col(m).cast("double") if desc else F.col(m).cast("double")) for score, m, desc in SCORE_SPECS}
    exact_keys = {score: (-F.col(m) if desc else F.col(m)) for score, m, desc in SCORE_SPECS}
    counts = df.agg(*[F.count(keys[s]).alias(s) for s in keys]).first()
    thresholds = {s: _thresholds(int(counts[s]), k) for s in keys}
    qs = []
    for s in keys:
        n = max(1, int(counts[s]))
        probs = [min(1.0, max(0.0, t / n)) for t in thresholds[s]]
        qs.append(F.percentile_approx(keys[s], F.array(*[F.lit(p) for p in probs]), ACCURACY).alias(s))
    values = df.agg(*qs).first()
    bound_vals = {s: [Decimal(str(v)) if s == "m_score" else v for v in (values[s] or [])] for s in keys}
    stats_aggs = []
    for s in keys:
        for j, v in enumerate(bound_vals[s]):
            lit = F.lit(v)
            stats_aggs += [
                F.count_if(exact_keys[s] < lit).alias(f"{s}_lt{j}"),
                F.count_if(exact_keys[s] == lit).alias(f"{s}_eq{j}"),
            ]
    tie = df.agg(*stats_aggs).first() if stats_aggs else None
    id_aggs, plans = [], {}
    for s in keys:
        for j, v in enumerate(bound_vals[s]):
            lt, eq, t = tie[f"{s}_lt{j}"], tie[f"{s}_eq{j}"], thresholds[s][j]
            if t <= lt + 1 or eq == 0:
                plans[(s, j)] = ("value", v)
            elif t > lt + eq:
                plans[(s, j)] = ("after", v)
            else:
                frac = (t - lt) / eq
                plans[(s, j)] = ("id", v)
                id_aggs.append(
                    F.percentile_approx(
                        F.when(exact_keys[s] == F.lit(v), F.col("customer_id")), F.lit(frac), ACCURACY
                    ).alias(f"{s}_id{j}")
                )
    ids = df.agg(*id_aggs).first() if id_aggs else None
    scores = {}
    for s in keys:
        expr = F.lit(1)
        for j, _ in enumerate(bound_vals[s]):
            kind, v = plans[(s, j)]
            lit = F.lit(v)
            if kind == "value":
                reached = exact_keys[s] >= lit
            elif kind == "after":
                reached = exact_keys[s] > lit
            else:
                reached = (exact_keys[s] > lit) | ((exact_keys[s] == lit) & (F.col("customer_id") >= F.lit(ids[f"{s}_id{j}"])))
            expr = expr + F.coalesce(reached.cast("int"), F.lit(0))
        scores[s] = F.when(exact_keys[s].isNotNull(), expr.cast("int"))
    scored = df.withColumns(scores)
    return scored.withColumn("segment", assign_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))
