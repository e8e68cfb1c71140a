"""Ratios rounded half up to four places with exact integer arithmetic.

`round(n / d, 4)` on a double can land on either side of a tie (57/800 is stored
just below 0.07125), so two engines disagree. Rounding
`floor((20000 * n + d) / (2 * d)) / 10000` on integers is exact and portable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(n: Column, d: Column) -> Column:
    """n / d rounded half up to 4 places; 0.0 when d is 0 or NULL."""
    n = n.cast("bigint")
    d = d.cast("bigint")
    num = n * 20000 + d
    den = F.when(d != 0, d * 2)
    whole = (num - F.pmod(num, den)) / den
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(whole.cast("double") / 10000.0)


def capped_ratio(n: Column, d: Column) -> Column:
    """rounded_ratio capped at 1.0: a conversion rate."""
    return F.least(F.lit(1.0), rounded_ratio(n, d))
