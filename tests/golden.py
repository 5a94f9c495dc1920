"""A small invented purchase export aimed at the edge cases of the roll-up and scoring.

The rows are made up for the tests. Spaces inside values, the repeated row, a zero
price and an out-of-range age are deliberate.
"""

RAW_SCHEMA = (
    "row_id bigint, customer_id bigint, purchase_date string, product_category string, product_price double, "
    "quantity int, total_amount double, payment_method string, customer_age int, returns double, "
    "customer_name string, age int, gender string, churn int"
)

ROWS = [
    (1, 1, "2023-03-31 10:00:00", "Books", 100.0, 2, 200.0, "Credit Card", 25, 1.0, "Name A", 25, "Female", 0),
    (2, 1, "2023-02-10 09:00:00", " clothing ", 150.0, 2, 500.0, "PayPal", 25, 0.0, "Name A", 25, "Female", 0),
    (3, 1, "2023-01-05 12:00:00", "ELECTRONICS", 300.0, 1, 300.0, " PayPal ", 25, None, "Name A", 25, "Female", 0),
    (4, 2, "2023-03-30 23:00:00", "Home", 40.0, 1, 40.0, "Cash", 26, 0.0, " Name B ", 26, " male", 0),
    (5, 2, "2023-03-30 23:00:00", "Home", 40.0, 1, 40.0, "Cash", 26, 0.0, " Name B ", 26, " male", 0),
    (6, 3, "2023-03-29 10:00:00", "home-office", 20.0, 3, 90.0, "Crypto", 34, None, "Name C", 34, "FEMALE", 1),
    (7, 4, "2022-11-20 08:00:00", "Clothing", 50.0, 4, 250.0, "Credit Card", 35, 1.0, "Name D", 35, "Male", 1),
    (8, 4, "2022-10-01 08:00:00", "Books", 10.0, 5, 150.0, "Credit Card", 36, 1.0, "Name D", 36, "Male", 0),
    (9, 5, "2022-10-15 18:30:00", "Books", 30.0, 1, 30.0, "Cash", 64, 0.0, "Name E", 64, "Female", 1),
    (10, 6, "2023-03-01 10:00:01", "Clothing", 60.0, 2, 120.0, "Credit Card", 66, None, "Name F", 65, "Male", 0),
    (11, 7, "2023-01-20 00:00:00", "Electronics", 0.0, 1, 90.0, "Crypto", 121, 1.0, "Name G", 121, "Female", 0),
]

# customer_id: (recency, frequency, clv, return_rate, age, age_group, churn, r, f, m, segment)
EXPECTED = {
    1: (0, 3, 1000.0, 1 / 3, 25, "Under 25", 0, 5, 5, 5, "High Value (Champions)"),
    2: (0, 2, 80.0, 0.0, 26, "25-34", 0, 5, 4, 1, "Loyal Customers"),
    3: (2, 1, 90.0, 0.0, 34, "25-34", 1, 4, 1, 2, "New Customers"),
    4: (131, 2, 400.0, 1.0, 35, "35-44", 1, 1, 5, 5, "At Risk"),
    5: (166, 1, 30.0, 0.0, 64, "55-64", 1, 1, 1, 1, "Lost Customers"),
    6: (29, 1, 120.0, 0.0, 65, "65+", 0, 3, 2, 4, "Lost Customers"),
    7: (70, 1, 90.0, 1.0, 121, None, 0, 2, 3, 3, "At Risk"),
}


def raw_frame(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)
