"""Column expressions shared by the operators."""

from cartlake.functions.calendar import as_of_lit, date_lit, lookback_start, to_utc_text
from cartlake.functions.metrics import avg_double, avg_rounded, pct, ratio_pct, round_half_up
from cartlake.functions.parsing import (
    TIMESTAMP_FORMAT,
    normalize_status,
    parse_decimal,
    parse_quantity,
    parse_timestamp,
)

__all__ = [
    "TIMESTAMP_FORMAT",
    "as_of_lit",
    "avg_double",
    "avg_rounded",
    "date_lit",
    "lookback_start",
    "normalize_status",
    "parse_decimal",
    "parse_quantity",
    "parse_timestamp",
    "pct",
    "ratio_pct",
    "round_half_up",
    "to_utc_text",
]
