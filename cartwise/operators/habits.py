"""How customers come back, spend over time and combine product categories, and when they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.money import money_sum
from cartwise.functions.time import elapsed_days, month_start


def _dated(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())


def _months_between(earlier: Column, later: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort that buys in each month up to the latest.

    A customer is one row with the set of their months, so all counts need one pass over
    the purchases per customer.
    """
    months = _dated(clean).groupBy("customer_id").agg(F.collect_set(month_start("purchase_ts")).alias("months"))
    bought = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    active = bought.groupBy("cohort_month", _months_between(F.col("cohort_month"), F.col("month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.max("month").alias("month"))
    latest = active.agg(F.max("month")).scalar()
    cohorts = active.where("months_since = 0").select(
        "cohort_month", F.col("active").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), _months_between(F.col("cohort_month"), latest))).alias("months_since"))
    joined = cohorts.join(active.drop("month"), ["cohort_month", "months_since"], "left")
    found = F.coalesce(F.col("active"), F.lit(0)).cast("long")
    return joined.select("cohort_month", "months_since", "cohort_size", found.alias("active_customers"), (found / F.col("cohort_size")).alias("retention"))


def customer_lifetime_trend(clean: DataFrame) -> DataFrame:
    """Spend of each customer per month, and up to the end of that month."""
    monthly = _dated(clean).groupBy("customer_id", month_start("purchase_ts").alias("month_start")).agg(money_sum("total_amount").alias("spend"))
    so_far = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    amount = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    return monthly.select(
        "customer_id", "month_start",
        _months_between(F.min("month_start").over(so_far), F.col("month_start")).alias("months_since_first"),
        amount(F.col("spend")).alias("month_spend"), amount(F.sum("spend").over(so_far)).alias("cumulative_spend"))


def frequently_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of categories that customers buy on one day, with confidence and lift."""
    known = _dated(clean).where(F.col("product_category").isNotNull())
    baskets = known.groupBy("customer_id", F.to_date("purchase_ts").alias("day")).agg(F.collect_set("product_category").alias("categories"))
    pairs = baskets.select("categories", F.explode("categories").alias("category")).select("category", F.explode("categories").alias("other_category"))
    counts = pairs.groupBy("category", "other_category").agg(F.count(F.lit(1)).alias("baskets"))
    # A category paired with itself counts the baskets that hold it.
    alone = counts.where("category = other_category")
    own, other = alone.select("category", F.col("baskets").alias("own")), alone.select("other_category", F.col("baskets").alias("other"))
    confidence = F.col("baskets") / F.col("own")
    total = baskets.agg(F.count(F.lit(1))).scalar()
    return counts.where("category != other_category").join(own, "category").join(other, "other_category").select(
        "category", "other_category", "baskets", confidence.alias("confidence"), (confidence / (F.col("other") / total)).alias("lift"))


def repurchase_curve(clean: DataFrame) -> DataFrame:
    """How soon customers buy again, after a first or later purchase and with or without a return.

    Rows of one customer and time are one purchase. ``share_bought_again`` estimates the share
    that has bought again within ``days``, counting each purchase only as long as it could be
    observed (Kaplan and Meier's estimator); there is a row for each day on which someone did.

    The next purchase is first looked up within each month of a customer, then from the next
    month with any, so that a very large account is spread over its months.
    """
    dated = _dated(clean)
    end = dated.agg(F.max("purchase_ts")).scalar()
    key = ["customer_id", "month"]
    bought = dated.groupBy("customer_id", month_start("purchase_ts").alias("month"), "purchase_ts").agg(F.max(F.when(F.col("returned") == 1, 1).otherwise(0)).alias("returned"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    months = bought.groupBy(*key).agg(F.min("purchase_ts").alias("start")).select(
        *key, F.lead("start").over(by_month).alias("later"), (F.lag("month").over(by_month).isNull()).alias("first_month"), "start")
    following = F.lead("purchase_ts").over(Window.partitionBy(*key).orderBy("purchase_ts"))
    waits = bought.withColumn("within", following).join(months, key).select(
        (F.col("first_month") & (F.col("purchase_ts") == F.col("start"))).alias("first_purchase"), "returned",
        F.coalesce("within", "later").alias("next"), "purchase_ts")
    group = ["first_purchase", "returned"]
    days = waits.groupBy(*group, elapsed_days(F.coalesce("next", end), F.col("purchase_ts")).alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("next").alias("bought_again"))
    order = Window.partitionBy(*group).orderBy("days")
    at_risk = F.sum("ended").over(order.rowsBetween(0, Window.unboundedFollowing))
    kept_away = F.product(1 - F.col("bought_again") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    curve = days.withColumn("at_risk", at_risk).where("bought_again > 0")
    return curve.select(*group, "days", "at_risk", "bought_again", (1 - kept_away).alias("share_bought_again"))


def entry_category_value(clean: DataFrame) -> DataFrame:
    """What customers who came for one category go on to buy, for each pair of categories.

    A customer enters with their earliest purchase, the lowest row at ties; purchases at a
    later time count as later. Purchases are summed per customer and category before they are
    compared with the entry, so no join sees the rows of a large account.
    """
    known = _dated(clean).where(F.col("product_category").isNotNull())
    at_once = known.groupBy("customer_id", "product_category", "purchase_ts").agg(F.min("row_id").alias("row_id"), money_sum("total_amount").alias("amount"))
    own = at_once.groupBy("customer_id", "product_category").agg(
        F.min(F.struct("purchase_ts", "row_id", "amount")).alias("start"), F.max("purchase_ts").alias("last"), F.sum("amount").alias("amount"))
    entry = F.min(F.struct("start.purchase_ts", "start.row_id", "product_category")).over(Window.partitionBy("customer_id"))
    seen = own.withColumn("entry", entry)
    amount = lambda c: F.coalesce(F.col(c), F.lit(0))
    at_entry = F.when(F.col("start.purchase_ts") == F.col("entry.purchase_ts"), amount("start.amount")).otherwise(0)
    is_later = F.col("last") > F.col("entry.purchase_ts")
    pairs = seen.groupBy(F.col("entry.product_category").alias("entry_category"), F.col("product_category").alias("category")).agg(
        F.count_if(F.col("entry.product_category") == F.col("product_category")).alias("entrants"),
        F.count_if(is_later).alias("later_buyers"), F.sum(amount("amount") - at_entry).alias("revenue"))
    every = pairs.agg(F.collect_set("category")).scalar()
    entrants = pairs.where("entry_category = category").select("entry_category", "entrants", F.explode(every).alias("category"))
    found = entrants.join(pairs.drop("entrants"), ["entry_category", "category"], "left")
    buyers = F.coalesce("later_buyers", F.lit(0))
    return found.select(
        "entry_category", "category", "entrants", buyers.alias("later_buyers"), (buyers / F.col("entrants")).alias("later_share"),
        amount("revenue").cast("double").alias("later_revenue"))


def revenue_seasonality(clean: DataFrame) -> DataFrame:
    """Monthly revenue of each category against its trend, and the usual ratio for the time of year.

    The trend is the mean of the twelve months around a month, its two ends at half weight; it
    is null where they are not all in the range of the purchases. Months without purchases
    have revenue 0.
    """
    known = clean.where(F.col("purchase_ts").isNotNull() & F.col("product_category").isNotNull())
    monthly = known.groupBy("product_category", month_start("purchase_ts").alias("month_start")).agg(money_sum("total_amount").alias("amount"))
    span = monthly.agg(F.struct(F.min("month_start").alias("first"), F.max("month_start").alias("last"))).scalar()
    grid = monthly.select("product_category").distinct().select(
        "product_category", F.explode(F.sequence(span["first"], span["last"], F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    filled = grid.join(monthly, ["product_category", "month_start"], "left").select("product_category", "month_start", F.coalesce("amount", F.lit(0)).alias("amount"))
    order = Window.partitionBy("product_category").orderBy("month_start")
    ends = F.lag("amount", 6).over(order) + F.lead("amount", 6).over(order)
    trend = (ends.cast("double") / 2 + F.sum("amount").over(order.rowsBetween(-5, 5)).cast("double")) / 12
    with_trend = filled.select("product_category", "month_start", F.col("amount").cast("double").alias("revenue"), trend.alias("trend"))
    rated = with_trend.withColumn("ratio", F.when(F.col("trend") != 0, F.col("revenue") / F.col("trend")))
    of_year = Window.partitionBy("product_category", F.month("month_start"))
    return rated.withColumn("seasonal_index", F.avg("ratio").over(of_year))
