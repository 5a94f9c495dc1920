import datetime as dt
import random

import pytest

from golden import raw_frame

from cartwise.operators import cleaning, habits

JAN, FEB, MAR = (dt.datetime(2023, m, 1) for m in (1, 2, 3))


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_transactions(raw_frame(spark))


def test_cohorts_keep_months_without_purchases(clean):
    rows = {(r.cohort_month, r.months_since): (r.cohort_size, r.active_customers, r.retention) for r in habits.cohort_retention(clean).collect()}
    assert rows[JAN, 0] == (2, 2, 1.0) and rows[JAN, 1] == (2, 1, 0.5) and rows[JAN, 2] == (2, 1, 0.5)
    october = dt.datetime(2022, 10, 1)
    assert [rows[october, k][1] for k in range(6)] == [2, 1, 0, 0, 0, 0]
    assert len(rows) == 6 + 3 + 1 and rows[MAR, 0] == (3, 3, 1.0)


def test_spend_adds_up(clean):
    rows = [tuple(r)[1:] for r in habits.customer_lifetime_trend(clean).where("customer_id = 1").orderBy("month_start").collect()]
    assert rows == [(JAN, 0, 300.0, 300.0), (FEB, 1, 500.0, 800.0), (MAR, 2, 200.0, 1000.0)]


def test_categories_bought_on_one_day(spark):
    day = dt.datetime(2023, 1, 1, 9)
    rows = [(1, day, "A"), (1, day, "B"), (1, day, "B"), (2, day, "A"), (3, day, "B"), (3, day + dt.timedelta(1), "A"), (4, day, None), (None, day, "A")]
    found = habits.frequently_bought_together(spark.createDataFrame(rows, "customer_id long, purchase_ts timestamp_ntz, product_category string")).collect()
    assert sorted((r.category, r.other_category, r.baskets, round(r.confidence, 6), round(r.lift, 6)) for r in found) == [
        ("A", "B", 1, 0.333333, 0.666667), ("B", "A", 1, 0.5, 0.666667)]


CLEAN = "row_id long, customer_id long, purchase_ts timestamp_ntz, product_category string, total_amount double, returned int"


def plain_curve(rows):
    """The curve from each purchase's wait, one group and day at a time."""
    times = {}
    for _, customer, ts, _, _, returned in rows:
        if customer is not None and ts is not None:
            times.setdefault(customer, {}).setdefault(ts, []).append(returned)
    end, groups = max(max(t) for t in times.values()), {}
    for own in times.values():
        ordered = sorted(own)
        for i, ts in enumerate(ordered):
            later = ordered[i + 1] if i + 1 < len(ordered) else None
            groups.setdefault((i == 0, int(1 in own[ts])), []).append((((later or end) - ts).days, later is not None))
    result = []
    for group, waits in groups.items():
        away = 1.0
        for days in sorted({d for d, again in waits if again}):
            at_risk, again = sum(d >= days for d, _ in waits), sum(d == days and a for d, a in waits)
            away *= 1 - again / at_risk
            result.append((*group, days, at_risk, again, round(1 - away, 9)))
    return sorted(result)


@pytest.fixture(scope="module")
def shop():
    rng = random.Random(9)
    start = dt.datetime(2021, 1, 3, 10)
    rows = [(i, rng.choice([None, 1, 1, 1, *range(2, 30)]), start + dt.timedelta(hours=rng.randrange(0, 700 * 24, 12)), rng.choice(["A", "B", "C", None]), rng.choice([None, 1.25, 10.0, -3.5]), rng.choice([0, 0, 1])) for i in range(500)]
    return rows + [(501, 5, None, "A", 1.0, 1), (502, 99, start, "B", 1.0, 0), (503, 99, start, "A", 2.0, 1), (504, 98, start, "D", None, 0)]


def test_repurchase_curve(spark, shop):
    found = habits.repurchase_curve(spark.createDataFrame(shop, CLEAN)).collect()
    assert sorted((*tuple(r)[:5], round(r.share_bought_again, 9)) for r in found) == plain_curve(shop)


def test_value_of_entry_categories(spark, shop):
    known = [r for r in shop if None not in r[1:4]]
    entries = {}
    for row in sorted(known, key=lambda r: (r[2], r[0])):
        entries.setdefault(row[1], row)
    want = set()
    for first in {e[3] for e in entries.values()}:
        customers = {c for c, e in entries.items() if e[3] == first}
        for category in {r[3] for r in known}:
            later = [r for r in known if r[1] in customers and r[3] == category and r[2] > entries[r[1]][2]]
            buyers = len({r[1] for r in later})
            want.add((first, category, len(customers), buyers, buyers / len(customers), sum(r[4] or 0.0 for r in later)))
    assert {tuple(r) for r in habits.entry_category_value(spark.createDataFrame(shop, CLEAN)).collect()} == want


def test_seasonal_index(spark, shop):
    sums, known = {}, [r for r in shop if r[2] and r[3]]
    number = lambda ts: ts.year * 12 + ts.month - 1
    for r in known:
        sums[r[3], number(r[2])] = sums.get((r[3], number(r[2])), 0.0) + (r[4] or 0.0)
    months = range(min(number(r[2]) for r in known), max(number(r[2]) for r in known) + 1)
    want = {}
    for c in {r[3] for r in known}:
        at = lambda m: sums.get((c, m), 0.0)
        trend = {m: (at(m - 6) / 2 + sum(at(k) for k in range(m - 5, m + 6)) + at(m + 6) / 2) / 12 if m - 6 in months and m + 6 in months else None for m in months}
        ratio = {m: at(m) / trend[m] if trend[m] else None for m in months}
        for m in months:
            same = [ratio[k] for k in months if k % 12 == m % 12 and ratio[k] is not None]
            want[c, dt.datetime(m // 12, m % 12 + 1, 1)] = (at(m), trend[m], ratio[m], sum(same) / len(same) if same else None)
    found = {(r.product_category, r.month_start): tuple(r)[2:] for r in habits.revenue_seasonality(spark.createDataFrame(shop, CLEAN)).collect()}
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert [v is None for v in found[key]] == [v is None for v in values] and [v for v in found[key] if v is not None] == pytest.approx([v for v in values if v is not None]), key
