"""RFM scoring, segment rules and segment profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.money import to_money
from cartwise.operators.ranking import ROWS_PER_BUCKET, RankSpec, add_ranks, quantile_bucket

CHAMPIONS = "High Value (Champions)"
LOYAL = "Loyal Customers"
NEW = "New Customers"
AT_RISK = "At Risk"
LOST = "Lost Customers"
SEGMENTS = (CHAMPIONS, LOYAL, NEW, AT_RISK, LOST)

# The segment rules in priority order; the first that holds wins, else Lost Customers.
SEGMENT_RULES = (
    (CHAMPIONS, lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    (LOYAL, lambda r, f, m: (r >= 3) & (f >= 3)),
    (NEW, lambda r, f, m: (r >= 4) & (f <= 2)),
    (AT_RISK, lambda r, f, m: (r <= 2) & (f >= 3)),
)

# (score column, metric column, rank descending?) -- 5 is always best.
SCORE_SPECS = (
    ("r_score", "recency", True),
    ("f_score", "frequency", False),
    ("m_score", "clv_exact", False),
)


def assign_segment(r: Column, f: Column, m: Column, rules=SEGMENT_RULES, default: str = LOST) -> Column:
    """First matching rule's label; a null condition (null score) does not match."""
    expr = None
    for label, rule in rules:
        cond = F.coalesce(rule(r, f, m), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def _with_exact_clv(cust: DataFrame) -> DataFrame:
    if "clv_exact" in cust.columns:
        return cust
    return cust.withColumn("clv_exact", to_money("clv"))


def rfm_scores(cust: DataFrame, k: int = 5, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``r_score``, ``f_score``, ``m_score`` (1..k, k best) by exact rank quantiles.

    Recency ranks descending (oldest first, so the most recent score k), frequency and
    the exact clv ascending; ties break by ascending customer id, so equal values can
    get different scores. The whole customer row is carried through each ranking, so no
    join is needed to attach the scores.
    """
    df = _with_exact_clv(cust)
    specs = [RankSpec(metric, f"__rank_{score}", desc) for score, metric, desc in SCORE_SPECS]
    ranked, ns = add_ranks(df, specs, rows_per_bucket=rows_per_bucket)
    scores = {score: quantile_bucket(s.rank_col, ns[s.rank_col], k) for (score, _, _), s in zip(SCORE_SPECS, specs)}
    return ranked.withColumns(scores).drop(*[s.rank_col for s in specs])


def rfm_segments(cust: DataFrame, k: int = 5, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Scored customers with their ``segment``; all feature columns are kept."""
    scored = rfm_scores(cust, k, rows_per_bucket)
    return scored.withColumn("segment", assign_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def segment_counts(seg: DataFrame) -> DataFrame:
    """Customers per segment that has any."""
    return seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_profiles(seg: DataFrame) -> DataFrame:
    """Per segment: size, mean recency, frequency, clv, aov, age, return rate and churn.

    Means skip nulls. aov and return rate are per-customer means, so these are means of
    means. clv is averaged from its exact decimal sum.
    """
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        (F.sum("clv_exact").cast("double") / F.count("clv_exact")).alias("avg_clv"),
        F.avg("aov").alias("avg_aov"),
        F.avg("age").alias("avg_age"),
        F.avg("return_rate").alias("avg_return_rate"),
        F.avg("churn").alias("churn_rate"),
    )


def segment_contribution(seg: DataFrame) -> DataFrame:
    """Each segment's share of customers and of total lifetime revenue.

    Every customer has a segment, so the totals are sums over the (at most five)
    per-segment rows; they are read as one scalar subquery, and the segmented table
    is aggregated once.
    """
    per = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("clv_exact").alias("revenue_exact")
    )
    totals = per.agg(F.struct(F.sum("customers").alias("n"), F.sum("revenue_exact").alias("rev"))).scalar()
    return per.select(
        "segment",
        "customers",
        (F.col("customers") / totals["n"]).alias("customer_share"),
        F.coalesce(F.col("revenue_exact"), F.lit(0)).cast("double").alias("revenue"),
        F.try_divide(F.col("revenue_exact").cast("double"), totals["rev"].cast("double")).alias("revenue_share"),
    )


def lost_segment_metrics(seg: DataFrame, segment: str = LOST) -> DataFrame:
    """Exactly one row: the segment's size, mean return rate and mean recency.

    Without customers the size is 0 and both means are null.
    """
    is_seg = F.col("segment") == F.lit(segment)
    return seg.agg(
        F.count_if(is_seg).alias("customer_count"),
        F.avg(F.when(is_seg, F.col("return_rate"))).alias("avg_return_rate"),
        F.avg(F.when(is_seg, F.col("recency"))).alias("avg_recency"),
    )
