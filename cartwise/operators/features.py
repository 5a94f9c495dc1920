"""Per-customer roll-up: recency, frequency, lifetime value, order value, attributes.

The roll-up is split in two so it can be maintained incrementally:

* ``customer_partials`` aggregates purchase rows into mergeable per-customer partial
  sums (counts, exact decimal sums, latest time, first attributes in a given order);
* ``finalize_features`` turns partials plus the global anchor time into features.

Partial tables for disjoint row sets combine with ``combine_partials``, so merging
new purchases into a stored table gives the same features as a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.bands import band
from cartwise.functions.money import to_money
from cartwise.functions.time import elapsed_days
from cartwise.schema import CUSTOMER_COLUMNS

FIRST_ATTRIBUTES = ("age", "gender", "churn")


def row_order(order_col: str = "row_id") -> Column:
    """The default 'first' order for purchases rows: ``(0, null, null, row_id)``."""
    return F.struct(
        F.lit(0).alias("src"),
        F.lit(None).cast("timestamp_ntz").alias("t"),
        F.lit(None).cast("string").alias("s"),
        F.col(order_col).cast("bigint").alias("n"),
    )


def anchor_date(clean: DataFrame) -> DataFrame:
    """One row: ``anchor_ts``, the latest purchase time over all rows (null customers too)."""
    return clean.agg(F.max("purchase_ts").alias("anchor_ts"))


def _first(col: str, order: Column) -> Column:
    # min over (order, value) structs of the rows where the value is set: the value on
    # the earliest such row. Nulls are skipped by min, so a later value can fill in.
    return F.min(F.when(F.col(col).isNotNull(), F.struct(order.alias("o"), F.col(col).alias("v"))))


def customer_partials(tx: DataFrame, order: Column | None = None) -> DataFrame:
    """Mergeable per-customer aggregates of clean purchase rows, null customer included.

    ``order`` is a struct column that defines 'first' (default: by ``row_id``). The null
    customer group is kept so the anchor can include rows without a customer.
    """
    order = row_order() if order is None else order
    return tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(to_money("total_amount")).alias("amount_sum"),
        F.count("total_amount").alias("amount_n"),
        F.sum(F.col("returned").cast("long")).alias("returned_sum"),
        F.count("returned").alias("returned_n"),
        F.max("purchase_ts").alias("last_ts"),
        *[_first(c, order).alias(f"first_{c}") for c in FIRST_ATTRIBUTES],
    )


def combine_partials(parts: DataFrame) -> DataFrame:
    """Combine partials of disjoint row sets, given as one frame, into one row per customer."""
    combine = {c: F.sum for c in ("n_rows", "amount_sum", "amount_n", "returned_sum", "returned_n")} | {"last_ts": F.max}
    types = dict(parts.dtypes)
    return parts.groupBy("customer_id").agg(*[combine.get(c, F.min)(c).cast(types[c]).alias(c) for c in parts.columns if c != "customer_id"])


def partials_anchor(partials: DataFrame) -> DataFrame:
    """One row: the latest purchase time over all partial rows."""
    return partials.agg(F.max("last_ts").alias("anchor_ts"))


def finalize_features(partials: DataFrame, anchor: DataFrame | None = None, keep_exact: bool = False) -> DataFrame:
    """Customer features from partials and a one-row ``anchor_ts`` frame.

    The anchor defaults to the latest time over the partials themselves (null customer
    included). It is a single row, read as a scalar subquery that runs once.
    """
    anchor = partials_anchor(partials) if anchor is None else anchor
    p = partials.where(F.col("customer_id").isNotNull()).withColumn("anchor_ts", anchor.select("anchor_ts").scalar())
    exact = F.coalesce(F.col("amount_sum"), F.lit(0).cast("decimal(28,2)"))
    cols = [
        F.col("customer_id"),
        elapsed_days(F.col("anchor_ts"), F.col("last_ts")).alias("recency"),
        F.col("n_rows").alias("frequency"),
        exact.cast("double").alias("clv"),
        (F.col("amount_sum").cast("double") / F.col("amount_n")).alias("aov"),
        F.col("first_age.v").alias("age"),
        F.col("first_gender.v").alias("gender"),
        (F.col("returned_sum").cast("double") / F.col("returned_n")).alias("return_rate"),
        F.col("first_churn.v").alias("churn"),
        band(F.col("first_age.v")).alias("age_group"),
        (F.col("n_rows") > 1).cast("int").alias("is_repeat"),
    ]
    if keep_exact:
        cols += [exact.alias("clv_exact"), F.col("last_ts").alias("last_purchase_ts")]
    return p.select(*cols)


def customer_features(clean: DataFrame, order: Column | None = None, keep_exact: bool = False) -> DataFrame:
    """One row per non-null customer: the full roll-up of clean purchases.

    One shuffle on ``customer_id``; partial aggregation combines a hot customer's rows
    on each executor before the shuffle. With ``keep_exact`` the exact decimal
    ``clv_exact`` and ``last_purchase_ts`` are kept for exact downstream sums and ranks.
    """
    return finalize_features(customer_partials(clean, order), keep_exact=keep_exact)


def feature_columns(df: DataFrame) -> DataFrame:
    """Just the published customer feature columns, in order."""
    return df.select(*CUSTOMER_COLUMNS)
