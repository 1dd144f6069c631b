"""Strict number parsing from text. ``try_cast`` alone accepts ``NaN``, ``Infinity`` and ``12d``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bramble.functions.text import col_of, strip_ws

# A plain decimal literal with an optional exponent: 32, -1.5, .5, 1e2.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign followed by digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_decimal(c: str | Column) -> Column:
    """Stripped text read as a finite double; NULL when it is not a decimal literal."""
    s = strip_ws(col_of(c))
    v = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_integer(c: str | Column) -> Column:
    """Stripped text read as a BIGINT when it is an optional sign and digits; else NULL."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def within(c: Column, lo: float | None, hi: float | None) -> Column:
    """``c`` where ``lo <= c <= hi`` (either bound optional), else NULL."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return F.when(cond, c)
