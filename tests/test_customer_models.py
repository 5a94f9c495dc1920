import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.operators import clusters, forecast
from cartwise.plans import catalog


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def spread(points, groups):
    """Sum of squared distances of all points to the means of their groups."""
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))


def test_clusters_fit_better_than_segments(spark, root):
    segmented = catalog.rfm_segments(spark, root).toPandas().set_index("customer_id")
    found = catalog.customer_clusters(spark, root).toPandas().set_index("customer_id").cluster
    known = segmented[segmented.recency.notna()]
    assert found.index.is_unique and set(found.index) == set(known.index) and found.between(1, 5).all()
    logs = np.log1p(known[["recency", "frequency", "clv"]].astype(float).clip(lower=0)).to_numpy()
    points, own = (logs - logs.mean(axis=0)) / logs.std(axis=0), found.loc[known.index].to_numpy()
    names = np.unique(own)
    centres = np.array([points[own == c].mean(axis=0) for c in names])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    nearest = distances[np.arange(len(own)), np.searchsorted(names, own)] <= distances.min(axis=1) + 1e-9
    assert nearest.mean() >= 0.99
    assert spread(points, own) <= spread(points, known.segment.to_numpy())


def test_clusters_of_few_customers(spark):
    schema = "customer_id long, recency long, frequency long, clv double"
    rows = [(1, 0, 3, -5.0), (2, 0, 3, 0.0), (3, 300, 3, 900.0), (4, None, 1, 5.0)]
    points = clusters.behaviour_points(spark.createDataFrame(rows, schema))
    assert {r.x1 for r in points.collect()} == {0.0}
    found = {r.customer_id: r.cluster for r in clusters.customer_clusters(points, F.when(F.col("clv") > 0, 1).otherwise(2)).collect()}
    assert found == {1: 2, 2: 2, 3: 1}
    assert clusters.customer_clusters(points.where("customer_id = 4"), F.lit(1)).collect() == []


def test_forecast_beats_a_constant(spark, root, scratch):
    clean = catalog.cleaning.clean_transactions(spark.read.parquet(f"{root}/purchases.parquet"))
    result, error, constant_error = forecast.spend_forecast(forecast.spend_features(clean), f"{scratch}/model")
    rows = result.toPandas()
    assert error <= 0.95 * constant_error
    seen = clean.where("customer_id IS NOT NULL AND purchase_ts IS NOT NULL")
    cutoff = seen.agg(F.max("purchase_ts") - F.expr("INTERVAL 90 DAY")).first()[0]
    spent = seen.groupBy("customer_id").agg(
        F.round(F.sum(F.when(F.col("purchase_ts") > F.lit(cutoff), F.col("total_amount")).otherwise(0)), 2).alias("after"), (F.min("purchase_ts") <= F.lit(cutoff)).alias("old")).toPandas()
    both = rows.merge(spent, on="customer_id", how="outer")
    assert len(both) == len(rows) == len(spent)
    assert (both.actual_spend.notna() == both.old).all() and (both.predicted_spend.notna() == both.old).all()
    assert np.allclose(both.actual_spend[both.old], both.after[both.old].fillna(0)) and (both.in_test == (both.customer_id % 5 == 0)).all()
    assert both.next_spend.ge(0).all() and both.predicted_spend[both.old].ge(0).all()


def test_forecast_uses_no_later_rows(spark):
    schema = "row_id long, customer_id long, purchase_ts string, total_amount double"
    rows = [(1, 1, "2023-01-01", 10.0), (2, 1, "2023-03-01", 20.0), (3, 2, "2023-09-01", 5.0), (4, 1, "2023-08-01", 7.0), (5, 2, "2023-09-02", None)]
    table = lambda keep: forecast.spend_features(spark.createDataFrame([r for r in rows if r[0] in keep], schema).withColumn("purchase_ts", F.col("purchase_ts").cast("timestamp_ntz")))
    everything = {r.customer_id: r for r in table({1, 2, 3, 4, 5}).collect()}
    without = {r.customer_id: r for r in table({1, 2, 5}).collect()}
    assert everything[1].cutoff == without[1].cutoff and everything[2].cutoff is None
    assert (everything[1].spend_after, everything[2].spend_after) == (7.0, 5.0)
