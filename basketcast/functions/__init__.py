"""Column expressions shared by the jobs."""

from basketcast.functions.parsing import (
    ascii_int,
    ascii_long,
    hour_timestamp,
    strip_ws,
)
from basketcast.functions.ratios import capped_ratio, rounded_ratio

__all__ = [
    "ascii_int",
    "ascii_long",
    "hour_timestamp",
    "strip_ws",
    "rounded_ratio",
    "capped_ratio",
]
