"""Integer and decimal arithmetic with warehouse (T-SQL) semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galena.functions.columns import as_col


def int_div(numerator, denominator) -> Column:
    """Integer division truncated toward zero; a zero or NULL divisor gives
    NULL instead of an error. ``-7 div 2 = -3``."""
    num, den = as_col(numerator).cast("long"), as_col(denominator).cast("long")
    return F.call_function("div", num, F.when(den != 0, den))


def int_avg(column) -> Column:
    """Aggregate: mean of the non-NULL values of an integer column, truncated
    toward zero as ``AVG(int)`` does in T-SQL. NULL for an empty group."""
    c = as_col(column)
    return int_div(F.sum(c), F.count(c))


def percent(part, whole) -> Column:
    """``part / whole * 100`` as a double; NULL when either side is NULL or
    ``whole`` is 0."""
    return F.try_divide(as_col(part).cast("double"), as_col(whole).cast("double")) * 100.0


def round_half_even(column, scale: int = 2) -> Column:
    """Round the scaled binary value half-to-even, as pandas and numpy do:
    ``rint(x * 10^s) / 10^s`` (so 1.015 becomes 1.01)."""
    factor = float(10 ** scale)
    return F.rint(as_col(column) * factor) / factor


def round_half_up(column, scale: int = 2) -> Column:
    """SQL ``ROUND``: half away from zero."""
    return F.round(as_col(column), scale)


def integer_text(column) -> Column:
    """Text that is an optional sign and decimal digits, as a long; empty or
    other text gives NULL."""
    c = F.trim(as_col(column))
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("long"))
