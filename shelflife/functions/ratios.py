"""Exact decimal ratios rounded half away from zero.

Spark's decimal division keeps a limited number of fraction digits and rounds
once there, so rounding that quotient again to 2 places can round twice. These
helpers work on integer numerators and denominators instead: the quotient is
computed with exact integral division, so the result is the exact quotient
rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _integral_divide(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rounded_quotient(numerator: Column, denominator: Column, scale: int,
                     out_precision: int = 10) -> Column:
    """round(numerator / denominator, scale), half away from zero, exactly.

    Both inputs must hold whole numbers (counts, units or cents). The result
    is ``decimal(out_precision, scale)``, null when the denominator is null
    or zero or the numerator is null.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    two_d = F.abs(d) * F.lit(2)
    magnitude = _integral_divide(F.abs(n) * F.lit(2 * 10 ** scale) + F.abs(d), two_d)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    value = (signed.cast("decimal(20,0)") / F.lit(10 ** scale)).cast(f"decimal({out_precision},{scale})")
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), value)


def percentage(part: Column, whole: Column, scale: int = 2, out_precision: int = 10) -> Column:
    """round(part * 100 / whole, scale) for whole-number inputs."""
    return rounded_quotient(part.cast(_WIDE) * F.lit(100), whole, scale, out_precision)


def to_cents(amount: Column) -> Column:
    """A money amount with at most two decimals as a whole number of cents."""
    return (amount.cast("decimal(38,2)") * F.lit(100)).cast(_WIDE)


def money_percentage(part: Column, whole: Column, scale: int = 2, out_precision: int = 10) -> Column:
    """round(part * 100 / whole, scale) for money amounts with two decimals."""
    return percentage(to_cents(part), to_cents(whole), scale, out_precision)


def money(amount: Column) -> Column:
    """Summed money in the reporting type decimal(38,2)."""
    return amount.cast("decimal(38,2)")
