"""What drives churn: the effect of each factor with the others held equal.

A plain churn rate per payment method also shows who uses it. Here churn is fitted as a
constant plus one effect per factor, so that each effect counts for itself. Purchases of one
customer share their churn label, so the standard errors treat customers, not rows, as
independent.

Rows with equal factors are alike to the fit: it needs their counts only, one line for each
combination of levels that occurs. The errors take a second pass that sums up residuals by
customer and adds the products of these sums within each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = ("returned", "payment_method", "product_category", "gender", "age_group")
SCHEMA = "factor string, level string, rows bigint, churn_rate double, effect double, std_error double"


def _levels(cells: pd.DataFrame, factors: tuple[str, ...]) -> pd.DataFrame:
    """Rows and churned rows of every level; each factor's most frequent level comes first."""
    tables = [cells.groupby(f)[["rows", "churned"]].sum().rename_axis("level").reset_index().assign(factor=f) for f in factors]
    tables = [t.sort_values(["rows", "level"], ascending=[False, True]).assign(baseline=np.arange(len(t)) == 0) for t in tables]
    return pd.concat(tables, ignore_index=True)


def _fit(design: np.ndarray, rows: np.ndarray, churned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least-squares effects, a generalised inverse of the normal matrix, and which effects are determined.

    Whether an effect is determined depends on which combinations occur, not on how often,
    so a rare combination settles it as well as a frequent one.
    """
    values, vectors = np.linalg.eigh(design.T @ design)
    free = values <= 1e-9 * values[-1]
    determined = np.abs(vectors[:, free]).sum(axis=1) < 1e-6
    weight = np.sqrt(rows)
    q, r = np.linalg.qr(weight[:, None] * (design @ vectors[:, ~free]))
    half = vectors[:, ~free] @ np.linalg.inv(r)
    return half @ (q.T @ (churned / weight)), half @ half.T, determined


def _customer_products(rows: DataFrame, columns: list, effects: np.ndarray) -> np.ndarray:
    """The sum over customers of the products of their residual sums by model column."""
    residual = F.col("churn") - sum((F.when(column, float(effect)).otherwise(0.0) for column, effect in zip(columns, effects)), F.lit(0.0))
    by_customer = rows.withColumn("residual", residual).groupBy("customer_id").agg(
        F.array(*(F.sum(F.when(column, F.col("residual")).otherwise(0.0)) for column in columns)).alias("sums"))
    width = len(columns)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            sums = np.asarray(batch.column("sums").flatten()).reshape(-1, width)
            total += sums.T @ sums
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["place", "product"])

    products = by_customer.select("sums").mapInArrow(multiply, "place long, product double")
    summed = products.groupBy("place").agg(F.sum("product").alias("product")).orderBy("place").toArrow()
    return np.asarray(summed["product"]).reshape(width, width)


def churn_driver_effects(enriched: DataFrame, factors: tuple[str, ...] = FACTORS) -> DataFrame:
    """One row per factor and level: its rows, churn rate, effect and standard error.

    ``enriched`` needs ``customer_id``, ``churn`` (0 or 1) and the factors. Rows where any of
    them is null are left out; repeated rows count each. ``effect`` is the difference in churn
    rate from the factor's baseline, its most frequent level (of equals the first by name),
    whose effect is 0. ``std_error`` is clustered by customer and null for baselines. Both are
    null where the rows cannot tell an effect from others, as when two levels always come
    together. Without rows the result is empty.
    """
    rows = enriched.select("customer_id", "churn", *(F.col(f).cast("string").alias(f) for f in factors)).dropna()
    cells = rows.groupBy(*factors).agg(F.count("*").alias("rows"), F.sum("churn").alias("churned")).orderBy(*factors).toPandas()
    spark = enriched.sparkSession
    if cells.empty:
        return spark.createDataFrame([], SCHEMA)
    levels = _levels(cells, factors)
    modelled = levels[~levels.baseline]
    pairs = list(zip(modelled.factor, modelled.level))
    design = np.column_stack([np.ones(len(cells)), *(cells[f] == level for f, level in pairs)]).astype(float)
    effects, inverse, determined = _fit(design, cells.rows.to_numpy(float), cells.churned.to_numpy(float))
    products = _customer_products(rows, [F.lit(True), *(F.col(f) == level for f, level in pairs)], effects)
    errors = np.sqrt(np.maximum(np.diag(inverse @ products @ inverse), 0))
    found = {pair: (float(effects[i]), float(errors[i])) if determined[i] else (None, None) for i, pair in enumerate(pairs, 1)}
    result = [(r.factor, r.level, int(r.rows), r.churned / r.rows, *found.get((r.factor, r.level), (0.0, None))) for r in levels.itertuples()]
    return spark.createDataFrame(result, SCHEMA)
