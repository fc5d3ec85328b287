"""Parsing raw text columns without raising: a value that does not parse becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one timestamp layout the raw transaction files promise.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(c: Column | str) -> Column:
    """Numeric text truncated toward zero ('2.7' -> 2, '3.0' -> 3); anything else null."""
    return _col(c).try_cast("decimal(38,18)").try_cast("int")


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Numeric text as a decimal; text such as 'abc' or '$12.50' becomes null."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def parse_timestamp(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text in exactly ``fmt`` (session time zone, UTC for the lake) else null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def normalize_status(c: Column | str) -> Column:
    """' Completed ' -> 'completed'."""
    return F.lower(F.trim(_col(c)))
