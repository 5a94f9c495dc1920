import os

import numpy as np
import pandas as pd
import pytest

from cartwise.operators.churn_effects import churn_driver_effects
from cartwise.plans import catalog

FACTORS = ("returned", "payment_method", "product_category", "gender", "age_group")


def expected(rows, factors):
    """The same fit over single rows, with a pseudo-inverse of the full 0/1 matrix."""
    rows = rows.dropna(subset=["customer_id", "churn", *factors]).astype({f: str for f in factors})
    out, columns = {}, [np.ones(len(rows))]
    for f in factors:
        counts = rows[f].value_counts()
        levels = sorted(counts.index, key=lambda level: (-counts[level], level))
        for i, level in enumerate(levels):
            is_level = (rows[f] == level).to_numpy()
            out[f, level] = [counts[level], rows.churn[is_level].mean(), 0 if i else None]
            if i:
                out[f, level][2] = len(columns)
                columns.append(is_level.astype(float))
    x = np.column_stack(columns)
    inverse = np.linalg.pinv(x.T @ x)
    effects = inverse @ x.T @ rows.churn.to_numpy()
    sums = pd.DataFrame(x * (rows.churn.to_numpy() - x @ effects)[:, None]).groupby(rows.customer_id.to_numpy()).sum().to_numpy()
    errors = np.sqrt(np.clip(np.diag(inverse @ sums.T @ sums @ inverse), 0, None))
    known = np.isclose(np.diag(inverse @ x.T @ x), 1)
    return {key: (n, rate, *((0.0, None) if at is None else (effects[at], errors[at]) if known[at] else (None, None))) for key, (n, rate, at) in out.items()}


def check(got, want):
    got = {(r.factor, r.level): tuple(r)[2:] for r in got.collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert np.array(got[key], float) == pytest.approx(np.array(values, float), rel=1e-7, abs=1e-9, nan_ok=True), key


def test_effects_of_all_purchases(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    check(catalog.churn_driver_effects(spark, root), expected(catalog.enrich_transactions(spark, root).toPandas(), FACTORS))


def test_effects_that_rows_leave_open(spark):
    # Levels x of a and p of b always come together; level w of a has one row among many.
    rows = [(i % 7, i % 3 % 2, "uv"[i % 2], "qr"[i // 2 % 2]) for i in range(60)]
    rows += [(8, 1, "x", "p"), (9, 0, "x", "p"), (None, 1, "u", "q"), (3, 1, None, "q"), (3, 1, "w", "q")]
    frame = spark.createDataFrame(rows, "customer_id long, churn int, a string, b string")
    got = churn_driver_effects(frame, ("a", "b"))
    check(got, expected(frame.toPandas(), ("a", "b")))
    open_effects = {(r.factor, r.level) for r in got.collect() if r.effect is None}
    assert open_effects == {("a", "x"), ("b", "p")}


def test_effects_of_few_rows(spark):
    schema = "customer_id long, churn int, a string, b string"
    assert churn_driver_effects(spark.createDataFrame([], schema), ("a", "b")).collect() == []
    one = churn_driver_effects(spark.createDataFrame([(1, 1, "u", "q")] * 2, schema), ("a", "b")).collect()
    assert [tuple(r) for r in one] == [("a", "u", 2, 1.0, 0.0, None), ("b", "q", 2, 1.0, 0.0, None)]
