"""Exact money arithmetic.

Money travels as doubles in events. Every measure first rounds each value
half-up to cents (non-finite values count as null), sums exactly as decimals,
and rounds ratios half-up with integer arithmetic, so results do not depend on
the order in which partial sums were combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-value money type: up to 10^26 currency units, two decimals; a sum of such
# values still fits the widest decimal.
CENTS_TYPE = "decimal(28,2)"
# Integer type for ratio numerators (cents x 10^4 and the like).
WIDE_INT = "decimal(38,0)"


def finite(c: Column) -> Column:
    """The double value, or null when it is NaN or infinite."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def to_money(c: Column, dtype: str = CENTS_TYPE) -> Column:
    """Round a double half-up to cents as a decimal; non-finite becomes null."""
    return finite(c).try_cast(dtype)


def as_units(c: Column, scale: int) -> Column:
    """An exact decimal multiplied by 10^scale and held as a wide integer."""
    return (c.cast("decimal(38,2)") * F.lit(10 ** scale)).cast(WIDE_INT)


def round_ratio(num: Column, den: Column) -> Column:
    """round_half_up(num / den) as an integer; null when den is 0 or null.

    Both arguments must be integral. Halves round away from zero.
    """
    n = num.cast(WIDE_INT)
    d = den.cast(WIDE_INT)
    pos = F.call_function("div", (n * 2 + d).cast(WIDE_INT), d * 2)
    neg = -F.call_function("div", ((-n) * 2 + d).cast(WIDE_INT), d * 2)
    return F.when(d > 0, F.when(n >= 0, pos).otherwise(neg))


def hundredths(c: Column) -> Column:
    """An integer count of hundredths as a double with two decimals."""
    return c.cast("double") / F.lit(100.0)


def avg2(total: Column, count: Column) -> Column:
    """total / count rounded half-up to two decimals, as a double.

    ``total`` is an exact sum with at most two decimals (an integer or a
    two-decimal money sum); ``count`` the number of values summed.
    """
    return hundredths(round_ratio(as_units(total, 2), count))


def pct2(part: Column, whole: Column) -> Column:
    """part / whole x 100 rounded half-up to two decimals, as a double.

    Both arguments are exact sums with at most two decimals.
    """
    return hundredths(round_ratio(as_units(part, 6), as_units(whole, 2)))
