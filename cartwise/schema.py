"""Column names and types of the tables the library reads and writes."""

from __future__ import annotations

# The raw purchase export, as a CSV reader types it (nothing cleaned).
RAW_COLUMNS = (
    "row_id", "customer_id", "purchase_date", "product_category", "product_price", "quantity",
    "total_amount", "payment_method", "customer_age", "returns", "customer_name", "age",
    "gender", "churn",
)

# The clean purchase table.
CLEAN_SCHEMA = (
    ("row_id", "bigint"),
    ("customer_id", "bigint"),
    ("purchase_ts", "timestamp_ntz"),
    ("product_category", "string"),
    ("product_price", "double"),
    ("quantity", "int"),
    ("total_amount", "double"),
    ("payment_method", "string"),
    ("returned", "int"),
    ("customer_name", "string"),
    ("age", "int"),
    ("gender", "string"),
    ("churn", "int"),
)
CLEAN_COLUMNS = tuple(name for name, _ in CLEAN_SCHEMA)
CLEAN_DDL = ", ".join(f"{n} {t}" for n, t in CLEAN_SCHEMA)

ENRICHED_EXTRA = (
    ("total_spending", "double"),
    ("purchase_year", "int"),
    ("purchase_month", "int"),
    ("purchase_period", "string"),
    ("age_group", "string"),
)
ENRICHED_COLUMNS = CLEAN_COLUMNS + tuple(n for n, _ in ENRICHED_EXTRA)

CUSTOMER_COLUMNS = (
    "customer_id", "recency", "frequency", "clv", "aov", "age", "gender", "return_rate",
    "churn", "age_group", "is_repeat",
)

# The seven numeric transaction columns that the statistics describe.
TX_NUMERIC = ("age", "product_price", "quantity", "total_amount", "total_spending", "returned", "churn")
# The five numeric customer features that the statistics describe.
CUSTOMER_NUMERIC = ("recency", "frequency", "clv", "aov", "return_rate")

# Export header names of the landed CSV files, mapped to the raw column names.
CSV_HEADER = (
    ("Customer ID", "customer_id"),
    ("Purchase Date", "purchase_date"),
    ("Product Category", "product_category"),
    ("Product Price", "product_price"),
    ("Quantity", "quantity"),
    ("Total Purchase Amount", "total_amount"),
    ("Payment Method", "payment_method"),
    ("Customer Age", "customer_age"),
    ("Returns", "returns"),
    ("Customer Name", "customer_name"),
    ("Age", "age"),
    ("Gender", "gender"),
    ("Churn", "churn"),
)
