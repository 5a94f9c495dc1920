"""Grouped breakdowns: revenue, shares, counts and churn rates.

Grain matters: transaction-grain rates weigh a customer once per purchase row,
customer-grain rates once per customer. Null group keys are left out everywhere.
All aggregates here are partial-aggregated before the shuffle, so a hot key (a
wholesale account, a dominant category) costs one row per executor, not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.bands import AGE_LABELS, label_order
from cartwise.functions.money import money_sum, money_total
from cartwise.functions.time import month_start


def revenue_by(tx: DataFrame, key: str, key_expr: Column | None = None, count_name: str = "transactions") -> DataFrame:
    """Exact revenue and row count per non-null key."""
    k = (key_expr if key_expr is not None else F.col(key)).alias(key)
    return (
        tx.select(k, "total_amount")
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(money_total("total_amount").alias("revenue"), F.count(F.lit(1)).alias(count_name))
    )


def revenue_by_category(clean: DataFrame) -> DataFrame:
    return revenue_by(clean, "product_category")


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue and rows per calendar month; months without rows are absent."""
    return revenue_by(clean, "month_start", month_start("purchase_ts"))


def count_by(df: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Rows per combination of non-null keys."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def share_by(df: DataFrame, key: str, count_name: str = "transactions", share_name: str = "share") -> DataFrame:
    """Rows per non-null key and their share of all rows with a non-null key."""
    counts = count_by(df, [key], count_name)
    # The total is a one-row aggregate, attached as a scalar subquery (run once).
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.select(key, count_name, (F.col(count_name) / total).alias(share_name))


def payment_method_share(clean: DataFrame) -> DataFrame:
    return share_by(clean, "payment_method")


def gender_counts(clean: DataFrame) -> DataFrame:
    return count_by(clean, ["gender"], "transactions")


def category_by_gender(clean: DataFrame) -> DataFrame:
    """Long-form gender x category matrix; absent pairs are absent, not zero."""
    return count_by(clean, ["gender", "product_category"], "transactions")


def frequency_distribution(cust: DataFrame) -> DataFrame:
    return cust.groupBy("frequency").agg(F.count(F.lit(1)).alias("customers"))


def repeat_customer_rate(cust: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    rep = F.count_if(F.col("frequency") > 1)
    return cust.agg(n.alias("customers"), rep.alias("repeat_customers"), F.try_divide(rep, n).alias("repeat_rate"))


def churn_rate(cust: DataFrame) -> DataFrame:
    """Overall churn over customers (each customer once)."""
    return cust.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churn") == 1).alias("churned"),
        F.avg("churn").alias("churn_rate"),
    )


def rate_by(df: DataFrame, key: str, flag: str = "churn", count_name: str = "rows", rate_name: str = "churn_rate"):
    """Mean of ``flag`` and row count per non-null key, at the frame's own grain."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name), F.avg(flag).alias(rate_name))
    )


def churn_by_category(clean: DataFrame) -> DataFrame:
    return rate_by(clean, "product_category")


def churn_by_return(clean: DataFrame) -> DataFrame:
    return rate_by(clean, "returned")


def churn_by_payment_method(clean: DataFrame) -> DataFrame:
    return rate_by(clean, "payment_method")


def churn_by_age_group(cust: DataFrame) -> DataFrame:
    """Churn over customers per age band present, with the band's order 1-6."""
    return rate_by(cust, "age_group", count_name="customers").select(
        "age_group", label_order("age_group", AGE_LABELS).alias("band_order"), "customers", "churn_rate"
    )


def churn_driver_table(clean: DataFrame, seg: DataFrame) -> DataFrame:
    """All churn breakdowns in one long table: transaction and customer grain."""
    parts = [
        ("category", "transaction", clean, "product_category"),
        ("return", "transaction", clean, "returned"),
        ("payment_method", "transaction", clean, "payment_method"),
        ("age_group", "customer", seg, "age_group"),
        ("gender", "customer", seg, "gender"),
        ("segment", "customer", seg, "segment"),
    ]
    out = None
    for dim, grain, df, key in parts:
        part = rate_by(df, key, count_name="n").select(
            F.lit(dim).alias("dimension"),
            F.col(key).cast("string").alias("value"),
            F.lit(grain).alias("grain"),
            "n",
            "churn_rate",
        )
        out = part if out is None else out.unionByName(part)
    return out


def category_revenue_share(clean: DataFrame) -> DataFrame:
    """Revenue per category over total revenue of all rows (null category included)."""
    per = (
        clean.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(money_sum("total_amount").alias("__rev"))
    )
    total = clean.agg(money_sum("total_amount")).scalar()
    return per.select(
        "product_category",
        F.coalesce(F.col("__rev").cast("double"), F.lit(0.0)).alias("revenue"),
        F.try_divide(F.coalesce(F.col("__rev"), F.lit(0)).cast("double"), total.cast("double")).alias(
            "revenue_share"
        ),
    )


def mean_order_value(cust: DataFrame) -> DataFrame:
    """Unweighted mean of per-customer aov."""
    return cust.agg(F.avg("aov").alias("mean_aov"), F.count("aov").alias("customers_used"))


def category_monthly_revenue(enriched: DataFrame) -> DataFrame:
    tx = enriched.select(month_start("purchase_ts").alias("month_start"), "product_category", "total_amount")
    return (
        tx.where(F.col("month_start").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("month_start", "product_category")
        .agg(money_total("total_amount").alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    )


def segment_monthly_revenue(enriched: DataFrame, seg: DataFrame) -> DataFrame:
    """Revenue, rows and active customers per month and segment.

    Rows are first rolled up per (customer, month), which bounds a hot customer to one
    row per month before the join to the segments; the join is then on customer keys
    of similar size on both sides.
    """
    per_cm = (
        enriched.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
        .groupBy("customer_id", month_start("purchase_ts").alias("month_start"))
        .agg(money_sum("total_amount").alias("rev"), F.count(F.lit(1)).alias("rows"))
    )
    joined = per_cm.join(seg.select("customer_id", "segment"), "customer_id")
    return joined.groupBy("month_start", "segment").agg(
        F.coalesce(F.sum("rev").cast("double"), F.lit(0.0)).alias("revenue"),
        F.sum("rows").alias("purchases"),
        F.count(F.lit(1)).alias("customers"),
    )


def segment_category_mix(clean: DataFrame, seg: DataFrame) -> DataFrame:
    """How each segment's revenue splits over categories (null category in the total)."""
    per_cc = (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_category")
        .agg(money_sum("total_amount").alias("rev"), F.count(F.lit(1)).alias("rows"))
    )
    joined = per_cc.join(seg.select("customer_id", "segment"), "customer_id")
    per_sc = joined.groupBy("segment", "product_category").agg(
        F.sum("rev").alias("rev"), F.sum("rows").alias("purchases")
    )
    # At most (segments x categories) rows: the per-segment window is small.
    seg_total = F.sum("rev").over(Window.partitionBy("segment"))
    return (
        per_sc.withColumn("__seg_total", seg_total)
        .where(F.col("product_category").isNotNull())
        .select(
            "segment",
            "product_category",
            F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("revenue"),
            "purchases",
            F.try_divide(F.coalesce(F.col("rev"), F.lit(0)).cast("double"), F.col("__seg_total").cast("double")).alias(
                "share"
            ),
        )
    )

