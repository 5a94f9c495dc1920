"""Exact quantiles of any number of rows, without a task that sees all values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.sources.store import stored


def exact_quantiles(rows: DataFrame, key: str, value: str, probabilities: tuple[float, ...]) -> DataFrame:
    """Interpolated quantiles of ``value`` for each ``key``: columns ``key`` and ``quantiles``.

    Equal values are counted first. The counts are cut into value ranges, the ranges are
    added up to find where each rank lies, and only ranks within a range need an order. So
    a key that holds all rows is still spread over many tasks. Null values are left out;
    there must be few keys, as with columns or categories.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    ranged = stored(counts.repartitionByRange(key, "v").withColumn("part", F.spark_partition_id()), "value-counts")
    parts = ranged.groupBy(key, "part").agg(F.sum("n").alias("held"))
    all_parts = Window.partitionBy(key).orderBy("part")
    before = parts.select(
        key, "part", F.coalesce(F.sum("held").over(all_parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy(key)).alias("total"))
    end = F.col("before") + F.sum("n").over(Window.partitionBy(key, "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    placed = ranged.join(before, [key, "part"]).withColumn("end", end)

    def at(rank):
        """The value at a rank (from 0): the one whose run of equal values holds it."""
        return F.max(F.when((rank >= F.col("end") - F.col("n")) & (rank < F.col("end")), F.col("v")))

    found = []
    for i, p in enumerate(probabilities):
        place = F.lit(p) * (F.col("total") - 1)
        found += [at(F.floor(place)).alias(f"low{i}"), at(F.ceil(place)).alias(f"high{i}"), F.max(place - F.floor(place)).alias(f"share{i}")]
    between = [
        F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.col(f"low{i}")).otherwise((1 - F.col(f"share{i}")) * F.col(f"low{i}") + F.col(f"share{i}") * F.col(f"high{i}"))
        for i in range(len(probabilities))
    ]
    return placed.groupBy(key).agg(*found).select(key, F.array(*between).alias("quantiles"))
