"""Column expressions shared by the operators."""

from strata.functions.numeric import exact_cents, exact_double, exact_int, truncated_int
from strata.functions.rounding import ratio, rounded_ratio
from strata.functions.timestamps import (
    duration_minutes,
    parse_fixed,
    parse_lenient,
    utc_date,
    whole_seconds_between,
)

__all__ = [
    "duration_minutes",
    "exact_cents",
    "exact_double",
    "exact_int",
    "parse_fixed",
    "parse_lenient",
    "ratio",
    "rounded_ratio",
    "truncated_int",
    "utc_date",
    "whole_seconds_between",
]
