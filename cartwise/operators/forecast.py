"""How much each customer will spend in the coming weeks, learned from what they spent before.

The same features are taken at two moments: some weeks before the end of the export, where
the spend that followed is known, and at its end. A model learns the first from customers
outside the test group and is then asked about both.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.money import to_money
from cartwise.functions.time import elapsed_days

#: Days before the moment of the forecast over which spend and purchases are summed.
WINDOWS = (30, 90, 180, 365)
MOMENTS = ("cutoff", "latest")


def _log(amount: Column) -> Column:
    return F.log1p(F.greatest(amount.cast("double"), F.lit(0.0)))


def spend_features(clean: DataFrame, days: int = 90, holdout_mod: int = 5) -> DataFrame:
    """One row per customer: ``in_test``, the spend after the cutoff and features at both moments.

    The cutoff lies ``days`` before the latest purchase of a known customer. ``cutoff`` and
    ``latest`` are arrays of features that use no later row; ``cutoff`` is null for customers
    whose first purchase came after it. One pass over the purchases sums everything.
    """
    known = clean.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
    latest = known.agg(F.max("purchase_ts")).scalar()
    timed = known.select(
        "customer_id", "purchase_ts", to_money("total_amount").alias("amount"),
        latest.alias("latest"), (latest - F.expr(f"INTERVAL {days} DAY")).alias("cutoff"))

    def sums(moment: str) -> list[Column]:
        ts, at, amount = F.col("purchase_ts"), F.col(moment), F.col("amount")
        seen = ts <= at
        recent = [seen & (ts > at - F.expr(f"INTERVAL {w} DAY")) for w in WINDOWS]
        return [
            F.count_if(seen).alias(f"{moment}_n"), F.sum(F.when(seen, amount)).alias(f"{moment}_spend"),
            F.min(F.when(seen, elapsed_days(at, ts))).alias(f"{moment}_last"), F.max(F.when(seen, elapsed_days(at, ts))).alias(f"{moment}_first"),
            *[F.count_if(r).alias(f"{moment}_n{w}") for r, w in zip(recent, WINDOWS)],
            *[F.sum(F.when(r, amount)).alias(f"{moment}_spend{w}") for r, w in zip(recent, WINDOWS)],
        ]

    def features(moment: str) -> Column:
        c = lambda name: F.coalesce(F.col(f"{moment}_{name}"), F.lit(0))
        # Usual spend over the length of the forecast, and the last gap in units of the usual one.
        rate = _log(c("spend") * days / F.greatest(c("first"), F.lit(days)))
        logs = [_log(c(name)) for name in ("n", "spend", "last", "first", *(f"{kind}{w}" for kind in ("n", "spend") for w in WINDOWS))]
        gap = _log(c("last").cast("double") * c("n") / F.greatest(c("first"), F.lit(1)))
        return F.when(F.col(f"{moment}_n") > 0, F.array(*logs, rate, gap)).alias(moment)

    rolled = timed.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("purchase_ts") > F.col("cutoff"), F.col("amount"))), F.lit(0)).cast("double").alias("spend_after"),
        *sums("cutoff"), *sums("latest"))
    return rolled.select(
        "customer_id", (F.pmod("customer_id", F.lit(holdout_mod)) == 0).alias("in_test"), "spend_after", *[features(m) for m in MOMENTS])


def spend_forecast(features: DataFrame, model_path: str) -> tuple[DataFrame, float, float]:
    """Learn from the customers outside the test group, store the model and forecast for all.

    ``features`` is a stored table of :func:`spend_features`. The model is linear in the
    logarithm of spend, so that a few very large accounts don't decide it. Returns the
    forecasts and two errors over the test group: the model's, and that of one constant
    forecast for everyone. The error is the root mean square difference of ln(1 + spend).
    """
    train = features.where("NOT in_test AND cutoff IS NOT NULL").select(_log(F.col("spend_after")).alias("label"), array_to_vector("cutoff").alias("features"))
    LinearRegression(regParam=0.02, solver="normal").fit(train).write().overwrite().save(model_path)
    model = LinearRegressionModel.load(model_path)

    spend = lambda log: F.expm1(F.greatest(F.col(log), F.lit(0.0)))
    past = F.col("cutoff").isNotNull()
    scored = features.withColumns({"then": array_to_vector(F.coalesce("cutoff", "latest")), "now": array_to_vector("latest")})
    for moment in ("then", "now"):
        scored = model.setFeaturesCol(moment).setPredictionCol(f"log_{moment}").transform(scored)
    result = scored.select(
        "customer_id", "in_test", F.when(past, F.col("spend_after")).alias("actual_spend"),
        F.when(past, spend("log_then")).alias("predicted_spend"), spend("log_now").alias("next_spend"))
    usual = train.agg(F.avg("label")).first()[0]
    error = lambda log: F.sqrt(F.avg((log - _log(F.col("actual_spend"))) ** 2))
    errors = result.where("in_test AND actual_spend IS NOT NULL").agg(error(F.log1p("predicted_spend")), error(F.lit(usual))).first()
    return result, errors[0], errors[1]
