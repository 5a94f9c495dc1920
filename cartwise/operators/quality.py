"""Data-quality audit of the raw purchase export: shape, schema, nulls, repeats, checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.operators.quantiles import exact_quantiles


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_shape(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per named stage: rows, columns and distinct non-null customers."""
    out = None
    for name, df in stages:
        part = df.agg(
            F.lit(name).alias("stage"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.count_distinct("customer_id").alias("distinct_customers"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and non-null count of every column, in one pass."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = ", ".join(
        f"{i + 1}, {_sql_str(f.name)}, {_sql_str(f.dataType.simpleString())}, c{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(f"stack({len(fields)}, {rows}) as (position, column_name, data_type, non_null)")


def null_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per stage and column: rows where the column is null (0 when none)."""
    out = None
    for name, df in stages:
        cols = df.columns
        agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        rows = ", ".join(f"{_sql_str(name)}, {_sql_str(c)}, c{i}" for i, c in enumerate(cols))
        part = agg.selectExpr(f"stack({len(cols)}, {rows}) as (stage, column_name, null_count)")
        out = part if out is None else out.unionByName(part)
    return out


def _repeat_groups(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    keys = [F.col(f"`{c}`") for c in df.columns if c != order_col]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))


def duplicate_count(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Rows repeating an earlier row in every column but ``order_col``; nulls match."""
    groups = _repeat_groups(df, order_col)
    return groups.agg(
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def _mismatch(a: Column, b: Column) -> Column:
    # Matches only when both sides are set and equal; a null on either side mismatches.
    return ~F.coalesce(a == b, F.lit(False))


def age_column_check(raw: DataFrame, a: str = "customer_age", b: str = "age") -> DataFrame:
    bad = _mismatch(F.col(a), F.col(b))
    return raw.agg(
        (F.count_if(bad) == 0).alias("identical"),
        F.count_if(bad).alias("mismatches"),
        F.count_if(F.col(a).isNull() | F.col(b).isNull()).alias("null_pairs"),
    )


def _expected_amount() -> Column:
    return F.col("product_price") * F.col("quantity").cast("double")


def amount_reconciliation(raw: DataFrame) -> DataFrame:
    """Does the charged amount equal price x quantity exactly, on every row?"""
    expected = _expected_amount()
    amount = F.col("total_amount")
    bad = _mismatch(amount, expected)
    return raw.agg(
        (F.count_if(bad) == 0).alias("identical"),
        F.count_if(bad).alias("mismatches"),
        F.count_if(amount > expected).alias("rows_above"),
        F.count_if(amount < expected).alias("rows_below"),
    )


def amount_ratio_summary(raw: DataFrame) -> DataFrame:
    """Summary of amount / (price x quantity); a zero divisor gives null and is counted."""
    divisor = _expected_amount()
    ratio = F.when(divisor != 0, F.col("total_amount") / divisor)
    df = raw.select(ratio.alias("ratio"), (divisor == 0).alias("zero"))
    quartiles = exact_quantiles(df.withColumn("all", F.lit(0)), "all", "ratio", (0.25, 0.5, 0.75)).select("quantiles").scalar()
    return df.agg(
        F.count("ratio").alias("count"),
        F.avg("ratio").alias("mean"),
        F.stddev_samp("ratio").alias("std"),
        F.min("ratio").alias("min"),
        F.max("ratio").alias("max"),
        F.count_if(F.col("zero")).alias("zero_divisors"),
    ).select(
        "count", "mean", "std", "min",
        quartiles[0].alias("p25"), quartiles[1].alias("p50"), quartiles[2].alias("p75"),
        "max", "zero_divisors",
    )


def value_counts(df: DataFrame, columns: list[str], keep_nulls: bool = False) -> DataFrame:
    """Rows per (column, value as text); nulls are their own value when ``keep_nulls``."""
    out = None
    for c in columns:
        part = df.select(F.col(c).cast("string").alias("value"))
        if not keep_nulls:
            part = part.where(F.col("value").isNotNull())
        part = part.groupBy("value").agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(c).alias("column_name"), "value", "count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def purchase_audit(raw: DataFrame, order_col: str = "row_id") -> DataFrame:
    """One-row audit: repeats, age-column agreement, amount reconciliation, missing labels."""
    dup = duplicate_count(raw, order_col).select("duplicate_rows").scalar()
    age_bad = _mismatch(F.col("customer_age"), F.col("age"))
    amt_bad = _mismatch(F.col("total_amount"), _expected_amount())
    rows = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(age_bad).alias("age_mismatches"),
        F.count_if(amt_bad).alias("amount_mismatches"),
        F.count_if(F.col("returns").isNull()).alias("null_returns"),
        F.count_if(F.col("churn").isNull()).alias("null_churn"),
    )
    return rows.select(
        "row_count",
        dup.alias("duplicate_rows"),
        (F.col("age_mismatches") == 0).alias("ages_identical"),
        "age_mismatches",
        (F.col("amount_mismatches") == 0).alias("amounts_identical"),
        "amount_mismatches",
        "null_returns",
        "null_churn",
    )


def preview_rows(df: DataFrame, n: int = 5, order_col: str = "row_id") -> DataFrame:
    """The first ``n`` rows in file order (a bounded top-k, not a full sort)."""
    return df.orderBy(order_col).limit(n)
