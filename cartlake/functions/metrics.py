"""Rates and rounding that are exact: percentages of counts use integer arithmetic,
means of decimals stay decimal until the final cast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole for non-negative counts, rounded half up to 2 places;
    null when whole is 0 or null.

    round(100a/b, 2) = floor((20000a + b) / 2b) / 100, computed with integral division,
    so no binary fraction decides a tie.
    """
    a, b = _col(part).cast("long"), _col(whole).cast("long")
    return F.when(b != 0, F.call_function("div", a * 20000 + b, b * 2) / F.lit(100.0))


def ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x a / b rounded half up to 2 places for numeric a, b (8 decimals, 14 integer
    digits); null when b is 0. The operands' narrow decimal type leaves the quotient
    about 12 decimals, so the final rounding is not a second rounding of a rounded value."""
    a = _col(numerator).cast("decimal(22,8)")
    b = _col(denominator).cast("decimal(22,8)")
    return F.when(b != 0, F.round(a * 100 / b, 2).cast("double"))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half up on the decimal value of ``c``, returned as double."""
    return F.round(_col(c).cast("decimal(38,12)"), places).cast("double")


def avg_double(c: Column | str) -> Column:
    """Mean as a double: the exact (decimal or integral) sum divided by the count of
    non-null values; null when there are none."""
    x = _col(c)
    return F.sum(x).cast("double") / F.count(x)


def avg_rounded(c: Column | str, places: int) -> Column:
    """Mean rounded half up to ``places``, computed on the exact decimal sum."""
    x = _col(c)
    # a narrow type leaves the quotient enough decimals to be rounded only once
    mean = F.sum(x.cast("decimal(20,6)")) / F.count(x)
    return F.round(mean, places).cast("double")
