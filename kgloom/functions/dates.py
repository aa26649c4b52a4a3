"""Year and decade expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def leading_year(col: str | Column) -> Column:
    """Integer of the leading signed digits of a date or year text.

    An optional ``-`` at the very start followed by one or more digits:
    ``-0500-01-01T00:00:00Z`` gives -500 and ``1872-...`` gives 1872.  NULL
    when the text does not start that way or the number exceeds 32 bits.
    """
    digits = F.regexp_extract(_c(col), r"^(-?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def decade(year: str | Column) -> Column:
    """``floor(year / 10) * 10`` as an int, so -501 gives -510."""
    return (F.floor(_c(year) / F.lit(10)) * F.lit(10)).cast("int")


def decade_label(dec: str | Column) -> Column:
    """``1970`` becomes ``1970s``."""
    return F.concat(_c(dec).cast("string"), F.lit("s"))
