"""Column expressions for cleaning and displaying text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
NO_DATE = "N/A"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: str | Column) -> Column:
    """CR and LF become spaces, then outer white space (tabs too) is cut.

    This is how values are stored in the triple graph; NULL stays NULL.
    """
    c = F.regexp_replace(_c(col), "[\r\n]", " ")
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def scrub_text(col: str | Column) -> Column:
    """Each double quote, LF and CR becomes one space; outer U+0020 spaces are cut.

    Tabs and inner runs of spaces stay.  NULL stays NULL.
    """
    c = F.regexp_replace(_c(col), "[\"\n\r]", " ")
    return F.regexp_replace(c, "^ +| +$", "")


def shown_label(col: str | Column) -> Column:
    """Display form of a label.

    NULL or empty gives ``Unknown``.  Text containing ``http`` keeps what
    follows its last ``/`` and then what follows the last ``#`` of that.
    Every underscore becomes a space.  No trimming and no case change.
    """
    c = _c(col)
    tail = F.substring_index(F.substring_index(c, "/", -1), "#", -1)
    cut = F.when(c.contains("http"), tail).otherwise(c)
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN)).otherwise(F.translate(cut, "_", " "))


def or_unknown(col: str | Column) -> Column:
    """NULL becomes ``Unknown``; everything else, the empty string included, is kept."""
    return F.coalesce(_c(col), F.lit(UNKNOWN))


def shorten(col: str | Column, width: int) -> Column:
    """Text longer than ``width`` code points is cut and given ``...``; NULL or empty gives ``Unknown``."""
    c = _c(col)
    return (
        F.when(c.isNull() | (c == ""), F.lit(UNKNOWN))
        .when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("...")))
        .otherwise(c)
    )


def is_valid_id(col: str | Column = "id") -> Column:
    """True for an id that is neither NULL nor empty."""
    c = _c(col)
    return c.isNotNull() & (c != "")


def percent_half_up(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` rounded half up to one decimal, in exact integer arithmetic.

    ``((2000 * part + whole) div (2 * whole)) / 10``; 0.0 when ``whole`` is 0.
    Plain floating ``round`` disagrees between engines on exact ties.
    """
    p = _c(part).cast("long")
    w = _c(whole).cast("long")
    q = F.lit(2000) * p + w
    return F.when(w > 0, F.floor(q / (F.lit(2) * w)) / F.lit(10.0)).otherwise(F.lit(0.0)).cast("double")


def trunc_mean(total: str | Column, count: str | Column) -> Column:
    """Mean truncated toward zero, as an int; NULL when ``count`` is 0."""
    t = _c(total)
    n = _c(count)
    return F.when(n > 0, (t / n).cast("int"))
