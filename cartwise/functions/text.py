"""Text standardisation that matches how the export's values are meant to be read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS) plus the
# information separators U+001C..U+001F, which Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Split point after every non-letter, so each piece starts a new run of letters.
_AFTER_NON_LETTER = r"(?<=[^\p{L}])"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner space and case are kept.

    Spark's ``trim`` removes only the ASCII space, so tabs and no-break spaces would
    survive it. Null stays null and an all-space value becomes the empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Non-letters end a run, so ``home-office`` becomes ``Home-Office`` (Spark's
    ``initcap`` only starts words after spaces and gives ``Home-office``).
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, _AFTER_NON_LETTER)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    # Fast path: a single run of ASCII letters needs no split (most values look like this).
    word = F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c.rlike("^[A-Za-z]+$"), word)
        .otherwise(F.array_join(capitalised, ""))
    )


def clean_label(col: Column | str) -> Column:
    """Strip, then title-case: the standard form of category and gender values."""
    return title_case(strip_ws(col))
