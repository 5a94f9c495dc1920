import datetime as dt

import pytest

from cartwise.operators.approx import approx_distinct_customers


@pytest.mark.parametrize("customers", [900, 5000])
def test_distinct_customers_overall_and_by_month(spark, customers):
    rows = [(i, dt.datetime(2023, 1 + i % 2 * (i < 100), 5)) for i in range(customers)] + [(1, None), (None, dt.datetime(2023, 1, 1))]
    clean = spark.createDataFrame(rows, "customer_id long, purchase_ts timestamp_ntz")
    got = {r.month_start and r.month_start.month: (r.customers, r.purchases) for r in approx_distinct_customers(clean).collect()}
    assert got[2] == (50, 50) and got[None][1] == customers + 2
    assert abs(got[None][0] - customers) <= (0.03 * customers if customers >= 1000 else 0)
