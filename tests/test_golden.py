import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwise.operators import breakdowns, cleaning, features, quality, segments, stats
from golden import EXPECTED, raw_frame


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_transactions(raw_frame(spark))


@pytest.fixture(scope="module")
def cust(clean):
    return features.customer_features(clean, keep_exact=True)


def test_cleaning_keeps_every_row_and_standardises_text(clean):
    rows = {r.row_id: r for r in clean.collect()}
    assert len(rows) == 11
    assert rows[2].product_category == "Clothing"
    assert rows[6].product_category == "Home-Office"
    assert rows[3].payment_method == "PayPal"
    assert rows[4].gender == "Male" and rows[4].customer_name == "Name B"
    assert rows[3].returned == 0 and rows[1].returned == 1
    assert rows[10].purchase_ts == dt.datetime(2023, 3, 1, 10, 0, 1)
    assert "customer_age" not in clean.columns


def test_anchor_is_latest_purchase(clean):
    assert features.anchor_date(clean).first().anchor_ts == dt.datetime(2023, 3, 31, 10, 0, 0)


def test_customer_features_and_segments(cust):
    seg = {r.customer_id: r for r in segments.rfm_segments(cust).collect()}
    assert set(seg) == set(EXPECTED)
    for cid, (rec, freq, clv, rr, age, band, churn, r, f, m, name) in EXPECTED.items():
        got = seg[cid]
        assert got.recency == rec, cid
        assert got.frequency == freq, cid
        assert got.clv == pytest.approx(clv), cid
        assert got.return_rate == pytest.approx(rr), cid
        assert got.age == age and got.age_group == band and got.churn == churn, cid
        assert (got.r_score, got.f_score, got.m_score) == (r, f, m), cid
        assert got.segment == name, cid


def test_segments_with_many_buckets_match(cust):
    one = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in segments.rfm_scores(cust).collect()}
    many = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in segments.rfm_scores(cust, rows_per_bucket=2).collect()}
    assert one == many


def test_audit(spark):
    raw = raw_frame(spark)
    a = quality.purchase_audit(raw).first()
    assert a.row_count == 11 and a.duplicate_rows == 1
    assert a.age_mismatches == 1 and not a.ages_identical
    assert a.amount_mismatches == 5 and a.null_returns == 3 and a.null_churn == 0
    nulls = {r.column_name: r.null_count for r in quality.null_counts([("raw", raw)]).collect()}
    assert sum(nulls.values()) == 3


def test_revenue_breakdowns(clean):
    by_cat = {r.product_category: r.revenue for r in breakdowns.revenue_by_category(clean).collect()}
    assert by_cat == {"Books": 380.0, "Clothing": 870.0, "Electronics": 390.0, "Home": 80.0, "Home-Office": 90.0}
    by_month = {r.month_start.strftime("%Y-%m"): r.revenue for r in breakdowns.monthly_revenue(clean).collect()}
    assert by_month == {"2022-10": 180.0, "2022-11": 250.0, "2023-01": 390.0, "2023-02": 500.0, "2023-03": 490.0}


def test_churn_grains(clean, cust):
    assert breakdowns.churn_rate(cust).first().churn_rate == pytest.approx(3 / 7)
    by_ret = {r.returned: r.churn_rate for r in breakdowns.churn_by_return(clean).collect()}
    assert by_ret[0] == pytest.approx(2 / 7) and by_ret[1] == pytest.approx(1 / 4)
    by_pay = {r.payment_method: r.churn_rate for r in breakdowns.churn_by_payment_method(clean).collect()}
    assert by_pay == pytest.approx({"Cash": 1 / 3, "Credit Card": 1 / 4, "Crypto": 1 / 2, "PayPal": 0.0})
    assert breakdowns.mean_order_value(cust).first().mean_aov == pytest.approx(129.047619, abs=1e-6)


def test_amount_summary(clean):
    d = {r.column_name: r for r in stats.describe(clean, ["total_amount"]).collect()}["total_amount"]
    assert d["count"] == 11
    assert d.mean == pytest.approx(164.545455, abs=1e-6)
    assert d.std == pytest.approx(142.081923, abs=1e-6)
    assert (d.min, d.p25, d.p50, d.p75, d.max) == (30.0, 65.0, 120.0, 225.0, 500.0)


def test_duplicates_dropped_once(clean):
    once = cleaning.drop_duplicate_rows(clean)
    assert once.count() == 10
    assert cleaning.drop_duplicate_rows(once).count() == 10
    assert 5 not in {r.row_id for r in once.collect()}


def test_zero_divisor_ratio(spark):
    s = quality.amount_ratio_summary(raw_frame(spark)).first()
    assert s.zero_divisors == 1 and s["count"] == 10
