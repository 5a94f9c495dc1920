"""Statistics, shares and approximate scores against separate NumPy and pandas calculations."""

import os

import numpy as np
import pytest

from cartwise.operators import approx, breakdowns, cleaning, features, segments, stats
from cartwise.schema import TX_NUMERIC


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return cleaning.clean_transactions(spark.read.parquet(os.path.join(data_dir, "sf0.01", "purchases.parquet")))


@pytest.fixture(scope="module")
def purchases(clean):
    return cleaning.enrich_transactions(clean).toPandas()


@pytest.fixture(scope="module")
def segmented(clean):
    return segments.rfm_segments(features.customer_features(clean, keep_exact=True)).cache()


@pytest.fixture(scope="module")
def customers(segmented):
    return segmented.toPandas()


def test_correlations(clean, purchases):
    want = purchases[list(TX_NUMERIC)].astype(float).corr()
    got = stats.correlation_matrix(cleaning.enrich_transactions(clean), list(TX_NUMERIC)).toPandas().pivot(index="col_a", columns="col_b", values="corr")
    assert np.allclose(got.loc[want.index, want.columns], want)


def test_age_histogram_and_density(clean, purchases):
    ages = purchases.age.dropna().to_numpy(float)
    counts, edges = np.histogram(ages, 20)
    bins = stats.histogram(clean, "age", 20).toPandas().sort_values("bin")
    assert (bins.rows == counts).all() and np.allclose(bins.bin_start, edges[:-1]) and np.allclose(bins.bin_end, edges[1:])
    curve = stats.kernel_density(clean, "age", 200, 20).toPandas().sort_values("point")
    width, grid = ages.std(ddof=1) * len(ages) ** -0.2, np.linspace(ages.min(), ages.max(), 200)
    density = np.array([np.exp(-(((x - ages) / width) ** 2) / 2).mean() for x in grid]) / (width * np.sqrt(2 * np.pi))
    assert np.allclose(curve.age_value, grid) and np.allclose(curve.density, density)
    assert np.allclose(curve.scaled, density * len(ages) * (edges[1] - edges[0]))


def test_amounts_by_category(clean, purchases):
    fences = stats.box_fences(clean, "product_category", "total_amount")
    boxes = {r.product_category: r for r in stats.box_stats(clean, fences, "product_category", "total_amount").collect()}
    outliers = {r.row_id for r in stats.outlier_rows(clean, fences, "product_category", "total_amount").collect()}
    known, beyond = purchases.dropna(subset=["product_category", "total_amount"]), set()
    assert boxes.keys() == set(known.product_category)
    for category, rows in known.groupby("product_category"):
        low, middle, high = np.percentile(rows.total_amount, [25, 50, 75])
        inside = rows.total_amount.between(low - 1.5 * (high - low), high + 1.5 * (high - low))
        kept, box = rows.total_amount[inside], boxes[category]
        assert (box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker) == pytest.approx((low, middle, high, kept.min(), kept.max()))
        assert box.outliers == (~inside).sum()
        beyond |= set(rows.row_id[~inside])
    assert outliers == beyond


def test_value_by_age(segmented, customers):
    known = customers.dropna(subset=["age", "clv"])
    x, y = known.age.to_numpy(float), known.clv.to_numpy(float)
    slope, intercept = np.polyfit(x, y, 1)
    line = stats.linear_fit(segmented, "age", "clv").first()
    assert tuple(line) == pytest.approx((len(x), slope, intercept, np.corrcoef(x, y)[0, 1] ** 2))
    band = stats.confidence_band(segmented, "age", "clv", 100).toPandas().sort_values("point")
    grid = np.linspace(x.min(), x.max(), 100)
    error = np.sqrt(((y - intercept - slope * x) ** 2).sum() / (len(x) - 2) * (1 / len(x) + (grid - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum()))
    assert np.allclose(band.fit, intercept + slope * grid) and np.allclose(band.upper - band.fit, 1.96 * error) and np.allclose(band.fit - band.lower, 1.96 * error)


def test_shares_and_means(clean, purchases, segmented, customers):
    by_segment = customers.groupby("segment").clv.agg(["size", "sum"])
    for r in segments.segment_contribution(segmented).collect():
        size, revenue = by_segment.loc[r.segment]
        assert tuple(r)[1:] == pytest.approx((size, size / len(customers), revenue, revenue / customers.clv.sum()))
    lost = customers[customers.segment == segments.LOST]
    assert tuple(segments.lost_segment_metrics(segmented).first()) == pytest.approx((len(lost), lost.return_rate.mean(), lost.recency.mean()))
    revenue = purchases.groupby("product_category").total_amount.sum()
    shares = {r.product_category: r.revenue_share for r in breakdowns.category_revenue_share(clean).collect()}
    assert shares == pytest.approx((revenue / purchases.total_amount.sum()).to_dict())
    assert tuple(breakdowns.mean_order_value(segmented).first()) == pytest.approx((customers.aov.mean(), customers.aov.count()))


def test_approximate_scores_are_close(segmented, customers):
    scores = ["r_score", "f_score", "m_score"]
    found = approx.approx_rfm_segments(segmented.drop(*scores, "segment")).toPandas().set_index("customer_id")
    exact = customers.set_index("customer_id")
    apart = (found[scores] - exact.loc[found.index, scores]).abs()
    assert len(found) == len(exact) and apart.max().max() <= 1 and (apart.max(axis=1) > 0).mean() <= 0.02
    sizes = exact.segment.value_counts()
    assert ((found.segment.value_counts().reindex(sizes.index, fill_value=0) - sizes).abs() <= np.maximum(50, 0.05 * sizes)).all()


def test_rows_of_a_category_do_not_meet_in_one_task(spark, capsys):
    rows = spark.range(1_000_000).selectExpr("id AS row_id", "IF(id % 2 = 0, 'Books', 'Home') AS category", "IF(id = 7, 1e6, id % 10) AS amount")
    outliers = stats.outlier_rows(rows, stats.box_fences(rows, "category", "amount"), "category", "amount")
    outliers.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [(r.row_id, r.side) for r in outliers.collect()] == [(7, "high")]
