"""Strict, null-returning parsers for the text fields of the behaviour log.

Every parser returns NULL instead of raising, so that ANSI mode never aborts a
job on a dirty row; validation is then a plain NULL check that Spark keeps inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around fields: space, tab, newline, carriage return, vertical tab, form feed.
_WS = " \t\n\r\x0b\x0c"
# One or more ASCII digits; full-width digits, signs and decimals do not match.
_DIGITS = r"^[0-9]+$"
# An event hour written as yyyy-MM-dd HH.
_HOUR = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2})$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns)."""
    return F.trim(col, F.lit(_WS))


def ascii_int(col: Column) -> Column:
    """Trimmed text of ASCII digits that fits INT, else NULL."""
    return int_of_trimmed(strip_ws(col))


def int_of_trimmed(s: Column) -> Column:
    return F.when(s.rlike(_DIGITS), s.try_cast("int"))


def ascii_long(col: Column) -> Column:
    """Trimmed text of ASCII digits that fits BIGINT, else NULL."""
    s = strip_ws(col)
    return F.when(s.rlike(_DIGITS), s.try_cast("bigint"))


def _digits_at(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).cast("int")


def hour_timestamp(col: Column) -> Column:
    """Trimmed 'yyyy-MM-dd HH' naming a real date and hour 00-23, as TIMESTAMP_NTZ.

    The wall-clock hour is kept as written: no session time zone is involved, so
    a daylight-saving gap in the session zone cannot shift or drop an hour.
    """
    s = strip_ws(col)
    return hour_of_trimmed(s)


def hour_of_trimmed(s: Column) -> Column:
    """As hour_timestamp, for text already stripped of surrounding white space.

    The pattern check guarantees digits at fixed positions, so the parts are
    plain substrings; an impossible date or hour gives NULL.
    """
    return F.when(
        s.rlike(_HOUR),
        F.try_make_timestamp_ntz(
            _digits_at(s, 1, 4), _digits_at(s, 6, 2), _digits_at(s, 9, 2), _digits_at(s, 12, 2), F.lit(0), F.lit(0)
        ),
    )
