import random

import numpy as np

from cartwise.operators.quantiles import exact_quantiles


def test_matches_a_full_sort(spark):
    rng = random.Random(6)
    groups = {"one": [5.0], "ties": [1.0] * 500 + [2.0] * 499, "spread": [rng.gauss(0, 100) for _ in range(3000)], "two": [-1.0, 4.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("none", None), ("two", None)]
    rng.shuffle(rows)
    probabilities = (0.0, 0.25, 0.5, 0.9, 1.0)
    found = exact_quantiles(spark.createDataFrame(rows, "name string, amount double").repartition(7), "name", "amount", probabilities).collect()
    assert {r.name for r in found} == set(groups)
    for row in found:
        assert np.allclose(row.quantiles, np.quantile(groups[row.name], probabilities), rtol=1e-12), row.name
