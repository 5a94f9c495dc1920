"""Typing and standardising the raw purchase export.

Cleaning removes no row: every raw row becomes exactly one clean row. Repeated rows
are kept here; ``drop_duplicate_rows`` removes them on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.bands import band, band_order
from cartwise.functions.text import clean_label, strip_ws
from cartwise.functions.time import month_period, parse_ts
from cartwise.schema import CLEAN_COLUMNS

TEXT_COLUMNS = ("product_category", "payment_method", "gender", "customer_name")
TITLE_COLUMNS = ("product_category", "gender")


def drop_redundant_column(df: DataFrame, column: str = "customer_age") -> DataFrame:
    """Drop the duplicate age column; fail if it is absent (Spark's drop would ignore it)."""
    if column not in df.columns:
        raise ValueError(f"column {column!r} is missing; cannot drop it")
    return df.drop(column)


def returned_flag(returns: str = "returns"):
    """The return flag as an int, a missing flag counting as not returned (0)."""
    c = F.col(returns)
    missing = c.isNull() | F.isnan(c.cast("double"))
    return F.when(missing, F.lit(0)).otherwise(c.cast("double").cast("int"))


def impute_returns(df: DataFrame, source: str = "returns", target: str = "returned") -> DataFrame:
    """Replace the raw return flag by an int flag where null becomes 0."""
    out = df.withColumn(target, returned_flag(source))
    return out.drop(source) if source != target else out


def strip_whitespace(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Strip leading and trailing Unicode white space from the given text columns."""
    return df.withColumns({c: strip_ws(c) for c in columns})


def title_case_columns(df: DataFrame, columns=TITLE_COLUMNS) -> DataFrame:
    """Strip, then title-case the given columns so case and padding no longer split groups."""
    return df.withColumns({c: clean_label(c) for c in columns})


def clean_columns(strict: bool = True) -> dict:
    """Column expressions of the clean table over raw-named, already typed columns."""
    return {
        "row_id": F.col("row_id").cast("bigint"),
        "customer_id": F.col("customer_id").cast("bigint"),
        "purchase_ts": parse_ts("purchase_date", strict=strict),
        "product_category": clean_label("product_category"),
        "product_price": F.col("product_price").cast("double"),
        "quantity": F.col("quantity").cast("int"),
        "total_amount": F.col("total_amount").cast("double"),
        "payment_method": strip_ws("payment_method"),
        "returned": returned_flag("returns"),
        "customer_name": strip_ws("customer_name"),
        "age": F.col("age").cast("int"),
        "gender": clean_label("gender"),
        "churn": F.col("churn").cast("int"),
    }


def clean_transactions(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Typed, standardised purchases: one clean row per raw row, in one projection.

    ``purchase_date`` becomes ``purchase_ts`` (invalid text fails when ``strict``),
    ``customer_age`` is dropped, ``returns`` becomes the int flag ``returned`` with
    missing as 0, category and gender are stripped and title-cased, payment method and
    name are only stripped. Other columns are copied unchanged.
    """
    drop_redundant_column(raw)
    cols = clean_columns(strict)
    return raw.select(*[cols[c].alias(c) for c in CLEAN_COLUMNS])


def clean_keyed(raw: DataFrame, keys: list[str], strict: bool = True) -> DataFrame:
    """Clean rows keyed by ``keys`` instead of ``row_id`` (e.g. file name and line)."""
    drop_redundant_column(raw)
    cols = clean_columns(strict)
    return raw.select(*keys, *[cols[c].alias(c) for c in CLEAN_COLUMNS if c != "row_id"])


def total_spending(df: DataFrame) -> DataFrame:
    """Unit price times quantity in double arithmetic (a statistic, never revenue)."""
    return df.withColumn("total_spending", F.col("product_price") * F.col("quantity").cast("double"))


def enrich_transactions(clean: DataFrame) -> DataFrame:
    """Add spending, calendar year and month, ``yyyy-MM`` period and age band."""
    ts = F.col("purchase_ts")
    return clean.withColumns(
        {
            "total_spending": F.col("product_price") * F.col("quantity").cast("double"),
            "purchase_year": F.year(ts).cast("int"),
            "purchase_month": F.month(ts).cast("int"),
            "purchase_period": month_period(ts),
            "age_group": band("age"),
        }
    )


def age_group_columns(df: DataFrame, age: str = "age") -> DataFrame:
    """Age band label and its 1-6 position for sorting bands in band order."""
    return df.withColumns({"age_group": band(age), "age_group_order": band_order(age)})


def drop_duplicate_rows(clean: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Keep one row per group of rows equal in every column but ``order_col``.

    The kept row is the one with the lowest ``order_col``; nulls match nulls. This is a
    grouped aggregate, so Spark combines repeats map-side before the shuffle.
    """
    keys = [c for c in clean.columns if c != order_col]
    kept = clean.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    return kept.select(*clean.columns)
