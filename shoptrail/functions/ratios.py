"""Exact rates and means.

Rates are rounded half away from zero, as a decimal database does. Rounding a double gives wrong
answers at ties (23/80*100 is 28.749999... as a double, so it rounds to 28.7 instead of 28.8), so
the rounding is done on 64-bit integers: ``round(s*n/d, p)`` equals
``(2*s*10^p*n + d) div (2*d)`` units of ``10^-p`` for non-negative ``n`` and positive ``d``. The
result is turned into a double only at the end, giving the double nearest the exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_long(value) -> Column:
    column = value if isinstance(value, Column) else F.lit(value)
    return column.cast("long")


def rounded_quotient(num, den, places: int, scale: int = 1) -> Column:
    """``scale*num/den`` rounded half away from zero to ``places`` decimals, as a count of
    ``10^-places`` units (a long). NULL when ``den`` is 0 or NULL, or ``num`` is NULL.
    ``num`` must be non-negative and ``den`` non-negative."""
    n, d = _as_long(num), _as_long(den)
    factor = 2 * scale * 10**places
    return F.when(d > 0, F.call_function("div", n * F.lit(factor) + d, d * F.lit(2)))


def signed_rounded_quotient(num, den, places: int, scale: int = 1) -> Column:
    """As :func:`rounded_quotient` for a numerator of any sign: the magnitude is rounded half
    away from zero and the sign restored."""
    n = _as_long(num)
    magnitude = rounded_quotient(F.abs(n), den, places, scale)
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def units_to_double(units: Column, places: int) -> Column:
    """A count of ``10^-places`` units as the nearest double."""
    return units.cast("double") / F.lit(float(10**places))


def pct_units(num, den, places: int) -> Column:
    """``100*num/den`` rounded half away from zero to ``places`` decimals, in units."""
    return rounded_quotient(num, den, places, scale=100)


def pct(num, den, places: int) -> Column:
    """``100*num/den`` rounded half away from zero to ``places`` decimals, as a double;
    NULL when ``den`` is 0 or NULL."""
    return units_to_double(pct_units(num, den, places), places)


def rounded_mean_units(total, count, places: int = 0) -> Column:
    """Mean ``total/count`` of non-negative integers rounded half away from zero to ``places``
    decimals, in units; NULL when ``count`` is 0."""
    return rounded_quotient(total, count, places)


def rounded_decimal(value: Column, places: int) -> Column:
    """Round a decimal column half away from zero and return the nearest double."""
    return F.round(value, places).cast("double")
