import os
import time

import pytest
from pyspark.sql import functions as F

from cartwise.plans import catalog
from cartwise.sources import tables


def land(spark, events, folder, parts):
    """Write the events as ``parts`` Parquet files in arrival order, oldest first."""
    bounds = events.approxQuantile("arrival_ts_s", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    for lo, hi in zip(edges[:-1], edges[1:]):
        chunk = events.where((F.col("arrival_ts_s") > lo) & (F.col("arrival_ts_s") <= hi)).drop("arrival_ts_s")
        chunk.coalesce(1).sortWithinPartitions("arrival_ts").write.mode("append").parquet(folder)
        time.sleep(1.1)


def feed(spark, data_dir):
    ev = tables.purchase_events(spark, os.path.join(data_dir, "sf0.001"))
    return ev.withColumn("arrival_ts_s", F.unix_micros(F.col("arrival_ts").cast("timestamp")).cast("double"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_feed_folder_with_the_newest_events_first(spark, data_dir, scratch):
    events = feed(spark, data_dir)
    newest_first = events.withColumn("arrival_ts_s", -F.col("arrival_ts_s"))
    land(spark, newest_first, f"{scratch}/purchase_events.parquet", 3)
    distinct = events.select("event_id").distinct().count()
    assert catalog.stream_ingest_events(spark, scratch).count() == distinct
    assert catalog.stream_monthly_revenue(spark, scratch).agg(F.sum("purchases")).first()[0] == distinct
    twice = events.groupBy("event_id").count().where("count > 1").count()
    assert catalog.stream_duplicate_deliveries(spark, scratch).count() == twice
