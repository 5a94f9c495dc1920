"""The numbers behind the business insights, and the display form of segment profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.operators import breakdowns, segments


def _metrics(df: DataFrame, insight: int | dict[str, int], values: dict[str, Column]) -> DataFrame:
    """Rows (insight_id, metric, value) from one aggregate over ``df``, one per metric.

    ``insight`` is one id for all metrics, or an id per metric name.
    """
    ids = insight if isinstance(insight, dict) else {n: insight for n in values}
    row = df.agg(*[v.cast("double").alias(f"m{k}") for k, v in enumerate(values.values())])
    named = F.array(
        *[
            F.struct(F.lit(ids[n]).cast("int").alias("insight_id"), F.lit(n).alias("metric"), F.col(f"m{k}").alias("value"))
            for k, n in enumerate(values)
        ]
    )
    return row.select(F.explode(named).alias("m")).select("m.insight_id", "m.metric", "m.value")


def _pick(key: str, match, col: str, missing: float | None) -> Column:
    # A lookup in a small grouped result: the value of the matching row, else ``missing``.
    v = F.max(F.when(F.col(key) == F.lit(match), F.col(col)))
    return v if missing is None else F.coalesce(v, F.lit(missing))


def _champion_metrics(champ: str) -> dict[str, Column]:
    """Segment shares and means of one segment as conditional aggregates over customers.

    The same values as the segment's row of ``segment_contribution`` and
    ``segment_profiles``: null when the segment has no customers.
    """
    is_seg = F.col("segment") == F.lit(champ)
    n = F.count_if(is_seg)
    rev = F.sum(F.when(is_seg, F.col("clv_exact")))
    return {
        "champions_customer_share": F.when(n > 0, n / F.count(F.lit(1))),
        "champions_revenue_share": F.try_divide(rev.cast("double"), F.sum("clv_exact").cast("double")),
        "champions_avg_frequency": F.avg(F.when(is_seg, F.col("frequency"))),
        "champions_avg_aov": F.avg(F.when(is_seg, F.col("aov"))),
    }


def _lost_metrics(lost: str) -> dict[str, Column]:
    """Mean return rate and recency of one segment (``lost_segment_metrics``)."""
    is_seg = F.col("segment") == F.lit(lost)
    return {
        "lost_avg_return_rate": F.avg(F.when(is_seg, F.col("return_rate"))),
        "lost_avg_recency": F.avg(F.when(is_seg, F.col("recency"))),
    }


def insight_metrics(clean: DataFrame, cust: DataFrame, seg: DataFrame) -> DataFrame:
    """One row per (insight, metric); a missing churn group gives 0, a missing segment null.

    Metrics read from the same grouped frame share one aggregate over it.
    """
    seg_champ, seg_lost = _champion_metrics(segments.CHAMPIONS), _lost_metrics(segments.LOST)
    parts = [
        _metrics(breakdowns.churn_rate(cust), 1, {"churn_rate": F.max("churn_rate")}),
        _metrics(
            breakdowns.churn_by_return(clean),
            2,
            {
                "churn_returned_0": _pick("returned", 0, "churn_rate", 0.0),
                "churn_returned_1": _pick("returned", 1, "churn_rate", 0.0),
            },
        ),
        # Every segment-based metric in one aggregate over the segmented customers.
        _metrics(seg, {**{n: 3 for n in seg_champ}, **{n: 9 for n in seg_lost}}, {**seg_champ, **seg_lost}),
        _metrics(
            breakdowns.churn_by_payment_method(clean),
            4,
            {
                "churn_crypto": _pick("payment_method", "Crypto", "churn_rate", 0.0),
                "churn_credit_card": _pick("payment_method", "Credit Card", "churn_rate", 0.0),
            },
        ),
        _metrics(
            breakdowns.category_revenue_share(clean),
            5,
            {"clothing_revenue_share": _pick("product_category", "Clothing", "revenue_share", None)},
        ),
        _metrics(breakdowns.repeat_customer_rate(cust), 7, {"repeat_rate": F.max("repeat_rate")}),
        _metrics(breakdowns.mean_order_value(cust), 10, {"mean_aov": F.max("mean_aov")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fmt(c: Column, pattern: str, prefix: str = "", suffix: str = "") -> Column:
    # format_number rounds the double's exact value half-to-even (0.125 -> 0.12).
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit(prefix), F.call_function("format_number", c, F.lit(pattern)), F.lit(suffix)))


def segment_profiles_formatted(profiles: DataFrame) -> DataFrame:
    """Segment profiles as display text: separators, fixed decimals, '$' and '%'."""
    label = F.replace(F.replace(F.col("segment"), F.lit(" Customers"), F.lit("")), F.lit(" (Champions)"), F.lit(""))
    return profiles.select(
        "segment",
        label.alias("segment_label"),
        _fmt(F.col("customer_count").cast("double"), "#,##0").alias("customers"),
        _fmt(F.col("avg_recency"), "0.0").alias("recency"),
        _fmt(F.col("avg_frequency"), "0.00").alias("frequency"),
        _fmt(F.col("avg_clv"), "#,##0.00", "$").alias("clv"),
        _fmt(F.col("avg_aov"), "#,##0.00", "$").alias("aov"),
        _fmt(F.col("avg_age"), "0.0").alias("age"),
        _fmt(F.col("avg_return_rate") * 100, "0.0", suffix="%").alias("return_rate"),
        _fmt(F.col("churn_rate") * 100, "0.0", suffix="%").alias("churn_rate"),
    )
