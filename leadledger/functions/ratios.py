"""Exact half-up ratios for money and rates.

Spark's decimal division rounds the quotient to a limited scale before any
final ``round``; with very large denominators that double rounding can move a
half-way value.  These helpers scale both operands to integers and divide
integrally (through the exact remainder), which equals
``round(num / den, scale)`` with ties away from zero for non-negative
numerators and positive denominators.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _pow10(n: int) -> Column:
    return F.lit(Decimal(10) ** n).cast(_INT)


def _as_integer(col: Column, places: int) -> Column:
    """``col * 10**places`` as an exact decimal(38,0); ``col`` has at most ``places`` decimals."""
    return (col.cast("decimal(38,10)") * F.lit(Decimal(10) ** places)).cast(_INT)


def integral_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for non-negative integral decimals, computed exactly."""
    a = a.cast(_INT)
    b = b.cast(_INT)
    return ((a - a % b) / b).cast(_INT)


def half_up_ratio(num: Column, den: Column, scale: int, out_type: str,
                  num_places: int = 0, den_places: int = 0) -> Column:
    """``round(num / den, scale)`` half up as ``out_type``; null unless ``den > 0``.

    ``num_places`` and ``den_places`` are the decimal places the operands can
    carry (0 for integer columns), so both turn into integers exactly.
    """
    n = _as_integer(num, num_places)
    d = _as_integer(den, den_places)
    top = n * _pow10(den_places + scale)
    bottom = d * _pow10(num_places)
    two = F.lit(2).cast(_INT)
    quotient = integral_div(two * top + bottom, two * bottom)
    value = quotient / _pow10(scale)
    return F.when(den > 0, value.cast(out_type))


def cost_per_lead(spend: Column, leads: Column, out_type: str = "decimal(22,2)") -> Column:
    """Spend over leads rounded half up to cents; null unless leads > 0."""
    return half_up_ratio(spend, leads, 2, out_type, num_places=2)


def click_through_pct(clicks: Column, impressions: Column,
                      out_type: str = "decimal(20,4)") -> Column:
    """Clicks * 100 / impressions rounded half up to 4 places; null unless impressions > 0."""
    return half_up_ratio(clicks * F.lit(100), impressions, 4, out_type)


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, null when ``whole`` is 0 or null."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))
