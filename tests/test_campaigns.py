import datetime as dt

from cartwise.operators import campaigns

CLEAN = "row_id long, customer_id long, purchase_ts timestamp_ntz, returned int, payment_method string"
SCORED = "customer_id long, frequency long, clv double, aov double, segment string"


def test_who_each_campaign_reaches(spark):
    end = dt.datetime(2023, 5, 15, 12)
    ago = lambda **gap: end - dt.timedelta(**gap)
    rows = [
        (1, 1, ago(days=1), 1, "Crypto"), (2, 1, ago(days=1), 0, "Cash"),  # one time: the later row counts
        (3, 2, ago(days=14), 1, "Crypto"), (4, 3, ago(days=14, seconds=1), 0, "crypto"), (5, None, end, 1, "Crypto"),
        (6, 4, None, 1, "Crypto"),
    ]
    scored = [(1, 2, 5.0, 150.0, "High Value (Champions)"), (2, 1, 6.0, 149.99, "New Customers"), (3, 1, 7.0, None, "At Risk"), (4, 1, 8.0, 200.0, "Lost Customers")]
    got = campaigns.campaign_audience(spark.createDataFrame(rows, CLEAN), spark.createDataFrame(scored, SCORED)).collect()
    assert sorted((r.campaign, r.customer_id) for r in got) == [
        ("card_payment", 2), ("free_shipping", 2), ("return_recovery", 2), ("second_purchase", 2), ("vip_club", 1)]
    assert {tuple(r)[1:] for r in got} == {(1, "High Value (Champions)", 5.0, 150.0), (2, "New Customers", 6.0, 149.99)}
