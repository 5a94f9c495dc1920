"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def purchases(spark: SparkSession, root: str) -> DataFrame:
    """The raw purchase export: one row per purchase, in export order by ``row_id``."""
    return read_table(spark, root, "purchases")


def purchase_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw text lines of landed daily CSV export files."""
    return read_table(spark, root, "purchase_files")


def purchase_events(spark: SparkSession, root: str) -> DataFrame:
    """The purchase event feed, as a batch table."""
    return read_table(spark, root, "purchase_events")
