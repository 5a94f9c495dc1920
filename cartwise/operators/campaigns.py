"""Which customers each recommended campaign should reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.operators.segments import CHAMPIONS


def latest_purchases(clean: DataFrame) -> DataFrame:
    """Return flag and payment method of each customer's latest purchase, the later row at ties."""
    dated = clean.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
    latest = F.max(F.struct("purchase_ts", "row_id", "returned", "payment_method")).alias("latest")
    return dated.groupBy("customer_id").agg(latest).select("customer_id", "latest.purchase_ts", "latest.returned", "latest.payment_method")


def _campaigns(anchor: Column) -> dict[str, Column]:
    """The condition of each campaign; a null never qualifies."""
    return {
        "return_recovery": F.col("returned") == 1,
        "vip_club": F.col("segment") == CHAMPIONS,
        "card_payment": F.col("payment_method") == "Crypto",
        "second_purchase": (F.col("frequency") == 1) & (anchor - F.col("purchase_ts") <= F.expr("INTERVAL 336 HOURS")),
        "free_shipping": F.col("aov") < 150,
    }


def campaign_audience(clean: DataFrame, segmented: DataFrame) -> DataFrame:
    """One row per campaign and customer who qualifies, with segment and value.

    Win back after a return (``return_recovery``), reward the best (``vip_club``), move
    payers from Crypto to cards (``card_payment``), bring buyers of the last 14 days to a
    second purchase (``second_purchase``) and lift small orders (``free_shipping``).
    ``segmented`` holds the scored customers of the same purchases.
    """
    anchor = clean.agg(F.max("purchase_ts")).scalar()
    customers = segmented.join(latest_purchases(clean), "customer_id", "left")
    chosen = F.array_compact(F.array(*[F.when(fits, F.lit(name)) for name, fits in _campaigns(anchor).items()]))
    return customers.select(F.explode(chosen).alias("campaign"), "customer_id", "segment", "clv", "aov")
