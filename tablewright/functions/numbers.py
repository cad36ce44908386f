"""Numeric helpers: NaN as missing and rounding rules that do not drift.

Two rounding rules occur in the jobs: halves away from zero (SQL reports) and
halves to even (spreadsheet-style reports). Rounding a floating mean can land on the
wrong side of a half because the binary double is not the decimal mean, so
means of integer columns are rounded from their exact sum and count instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so that averages and comparisons treat it as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_up(col: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to the even neighbour."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, places)


def _int_div(x: Column, y: Column) -> Column:
    """Exact floor division of non-negative decimal(38,0) values."""
    return ((x - F.pmod(x, y)) / y).cast(_EXACT)


def ratio_rounded_half_up(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """Exactly round ``numerator / denominator`` (integers, denominator > 0) half away from zero.

    Used for means of integer columns: ``ratio_rounded_half_up(sum(x), count(x))``.
    NULL when either side is NULL or the denominator is 0.
    """
    num = (F.col(numerator) if isinstance(numerator, str) else numerator).cast(_EXACT)
    den = (F.col(denominator) if isinstance(denominator, str) else denominator).cast(_EXACT)
    scale = F.lit(10**places).cast(_EXACT)
    two = F.lit(2).cast(_EXACT)
    magnitude = _int_div(F.abs(num) * scale * two + den, den * two)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, (signed / scale).cast("double"))
