"""Timestamp parsing and calendar arithmetic without time-zone effects.

All timestamps are ``timestamp_ntz`` (wall-clock time), so no session time zone or
daylight-saving rule can shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The purchase layout as a pattern, with ``T`` allowed in place of the space.
PURCHASE_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def try_parse_ts(col: Column | str, fmt: str = PURCHASE_TS_FORMAT) -> Column:
    """Parse text as a wall-clock time, accepting ``T`` for the space; null if invalid.

    The default layout is checked by a pattern and then read by Spark's built-in cast,
    which is much faster than a pattern formatter and also rejects impossible dates such
    as 2023-02-30. The pattern keeps shorter forms the cast would take (a bare date)
    out.
    """
    c = _c(col)
    if fmt == PURCHASE_TS_FORMAT:
        return F.when(c.rlike(PURCHASE_TS_PATTERN), c.try_cast("timestamp_ntz"))
    text = F.regexp_replace(c, "T", " ")
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")


def parse_ts(col: Column | str, fmt: str = PURCHASE_TS_FORMAT, strict: bool = True) -> Column:
    """Parse text as a wall-clock time; invalid text fails the job when ``strict``.

    Null text stays null. Dates such as ``2023-02-30`` are invalid, not rolled over.
    """
    c = _c(col)
    parsed = try_parse_ts(c, fmt)
    if not strict:
        return parsed
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable purchase time: "), c)).cast("timestamp_ntz")
    ).otherwise(parsed)


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later`` (23:00 to 01:00 next day is 0).

    ``datediff`` counts calendar-date changes and would give 1 there. Both sides are
    ``timestamp_ntz``, so the difference is taken without any time zone.
    """
    return F.extract(F.lit("DAY"), _c(later) - _c(earlier)).cast("long")


def month_start(col: Column | str) -> Column:
    """Midnight of the first day of the value's month, as ``timestamp_ntz``."""
    return F.date_trunc("month", _c(col)).cast("timestamp_ntz")


def month_period(col: Column | str) -> Column:
    """Year-month bucket as text ``yyyy-MM``."""
    return F.date_format(_c(col), "yyyy-MM")


def elapsed_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (floored), without any time zone."""
    iv = _c(later) - _c(earlier)
    total = (
        F.extract(F.lit("DAY"), iv).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), iv).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), iv).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), iv).cast("decimal(20,6)")
    )
    return F.floor(total).cast("long")


def as_instant(col: Column | str) -> Column:
    """A ``timestamp_ntz`` read as UTC wall-clock time, as a ``timestamp`` instant.

    Streaming watermarks need ``timestamp``; reading the wall clock as UTC keeps the
    conversion independent of the session time zone and free of daylight-saving gaps.
    """
    c = _c(col)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.extract(F.lit("SECOND"), c), F.lit("UTC"),
    )
