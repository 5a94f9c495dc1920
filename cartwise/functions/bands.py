"""Right-closed value bands, such as the customer age groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band edges and labels: (0,25] Under 25, (25,34] 25-34, (34,44] 35-44,
# (44,54] 45-54, (54,64] 55-64, (64,120] 65+.
AGE_EDGES = (0, 25, 34, 44, 54, 64, 120)
AGE_LABELS = ("Under 25", "25-34", "35-44", "45-54", "55-64", "65+")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def band(col: Column | str, edges: Sequence[float] = AGE_EDGES, labels: Sequence[str] = AGE_LABELS) -> Column:
    """Label of the right-closed band (lo, hi] holding the value; null outside all bands."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    c = _c(col)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def band_order(col: Column | str, edges: Sequence[float] = AGE_EDGES) -> Column:
    """1-based position of the band holding the value; null outside all bands."""
    c = _c(col)
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def label_order(col: Column | str, labels: Sequence[str] = AGE_LABELS) -> Column:
    """1-based position of a band label in ``labels``; null for anything else."""
    c = _c(col)
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))
