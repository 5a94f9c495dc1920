"""Customer groups learned from behaviour, to compare with the fixed segment rules.

Customers are points of three scaled features. Groups start as the segments and then
move: each customer joins the nearest centre, and each centre becomes the mean of its
customers. The distance to the centres never grows on the way, so the groups fit the
customers at least as closely as the segments do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("recency", "frequency", "clv")


def behaviour_points(cust: DataFrame) -> DataFrame:
    """Add ``x0``, ``x1`` and ``x2``: ln(1 + feature), scaled to mean 0 and deviation 1.

    Customers without recency are left out, a negative value counts as 0, and a feature
    that is the same for all customers is 0.
    """
    known = cust.where(F.col("recency").isNotNull())
    logs = {f: F.log1p(F.greatest(F.col(f).cast("double"), F.lit(0.0))) for f in FEATURES}
    spread = known.agg(*[F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in logs.values()]).first()
    scaled = {
        f"x{i}": (c - mean) / deviation if varies and deviation > 0 else F.lit(0.0)
        for i, (c, (mean, deviation, varies)) in enumerate(zip(logs.values(), spread))
    }
    return known.withColumns(scaled)


def _nearest(centres: dict[int, list[float]]) -> Column:
    """The number of the centre with the least squared distance, the first at ties."""
    distances = F.array(*[sum((F.col(f"x{i}") - x) ** 2 for i, x in enumerate(c)) for c in centres.values()])
    return F.element_at(F.array(*map(F.lit, centres)), F.array_position(distances, F.array_min(distances)).cast("int"))


def _centres(points: DataFrame, cluster: Column) -> dict[int, list[float]]:
    """The mean point of each cluster that has customers."""
    rows = points.groupBy(cluster.alias("cluster")).agg(*[F.avg(f"x{i}") for i in range(len(FEATURES))]).orderBy("cluster").collect()
    return {r[0]: list(r[1:]) for r in rows}


def customer_clusters(points: DataFrame, start: Column, settled: float = 0.005, rounds: int = 500) -> DataFrame:
    """Add ``cluster`` to the points of :func:`behaviour_points`.

    ``start`` numbers the first groups; there are as many clusters as it has values, though
    some may become empty. Rounds go on until at most the share ``settled`` of all customers
    would still be nearer to another centre. Only the centres reach the driver, and every
    round is one pass over ``points``, which should be a stored table.
    """
    cluster, centres = start, _centres(points, start)
    if not centres:
        return points.withColumn("cluster", F.lit(None).cast("int"))
    for _ in range(rounds):
        nearest = _nearest(centres)
        sums = points.groupBy(nearest.alias("cluster")).agg(
            *[F.avg(f"x{i}") for i in range(len(FEATURES))], F.count_if(nearest != cluster), F.count(F.lit(1))).orderBy("cluster").collect()
        if sum(r[-2] for r in sums) <= settled * sum(r[-1] for r in sums):
            break
        cluster, centres = nearest, {r[0]: list(r[1:-2]) for r in sums}
    return points.withColumn("cluster", cluster.cast("int"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and lifetime value of each cluster."""
    return clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), *[F.avg(f).alias(f"avg_{f}") for f in FEATURES])
