"""Exact money arithmetic.

Amounts are 2-decimal values stored as doubles. A distributed double sum depends on
how rows are partitioned, so sums are taken over ``decimal`` and given back as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 2
MONEY_TYPE = f"decimal(18,{MONEY_SCALE})"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_money(col: Column | str) -> Column:
    """The amount as an exact 2-decimal value."""
    return _c(col).cast(MONEY_TYPE)


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum of non-null amounts; null when there are none."""
    return F.sum(to_money(col))


def money_total(col: Column | str) -> Column:
    """Exact sum as a double, 0 when every amount is null."""
    return F.coalesce(money_sum(col).cast("double"), F.lit(0.0))


def money_sum_double(col: Column | str) -> Column:
    """Exact sum as a double, null when every amount is null."""
    return money_sum(col).cast("double")
