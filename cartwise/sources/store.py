"""Append-only tables with a commit log, so a stopped load can resume exactly once.

A load writes its batch of rows under ``<table>/batch=<id>`` and then records the
batch in ``_commits``. Readers see committed batches only, so rows of a batch that
was stopped half-way are invisible, and the rerun rewrites that batch in full.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import new_work_dir

COMMITS = "_commits"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a fresh folder and read it back.

    For results that several jobs read, such as the customers behind a ranking: they are
    worked out once, and a lost executor costs its own tasks only.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A stopped first write leaves a folder without data files.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log: one row per (batch, item) recorded by a finished load."""
    return _read(spark, f"{root}/{COMMITS}")


def next_batch(spark: SparkSession, root: str) -> int:
    log = commits(spark, root)
    if log is None:
        return 0
    top = log.agg(F.max("batch")).first()[0]
    return 0 if top is None else int(top) + 1


def write_batch(df: DataFrame, root: str, table: str, batch: int) -> None:
    """Write (or rewrite) one batch of a table; invisible until committed."""
    df.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch}")


def commit(spark: SparkSession, root: str, batch: int, items: DataFrame) -> None:
    """Record a batch as finished, with the items (e.g. file names) it covered."""
    items.select(F.lit(batch).cast("int").alias("batch"), "item").write.mode("overwrite").parquet(
        f"{root}/{COMMITS}/part={batch}"
    )


def committed_items(spark: SparkSession, root: str) -> DataFrame | None:
    log = commits(spark, root)
    return None if log is None else log.select("item").distinct()


def read_committed(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """All committed batches of a table (empty with ``schema`` if there are none)."""
    log = commits(spark, root)
    data = _read(spark, f"{root}/{table}")
    if log is None or data is None:
        return spark.createDataFrame([], schema)
    batches = log.select("batch").distinct()
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return data.join(batches, "batch", "left_semi").select(*cols)


# ---------------------------------------------------------------- versioned tables
def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write (or rewrite) one version of a table; invisible until committed."""
    df.write.mode("overwrite").parquet(f"{root}/data/version={version}")


def commit_version(spark: SparkSession, root: str, version: int) -> None:
    spark.createDataFrame([(version,)], "v int").write.mode("overwrite").parquet(f"{root}/versions/version={version}")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    log = _read(spark, f"{root}/versions")
    if log is None:
        return []
    return sorted(int(r[0]) for r in log.select("version").distinct().collect())


def latest_committed(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The newest committed version, optionally only among versions below ``below``."""
    vs = [v for v in committed_versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/data/version={version}")


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed version of a table (empty with ``schema`` if none)."""
    v = latest_committed(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, root, v)
