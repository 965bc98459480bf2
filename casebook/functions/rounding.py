"""Exact half-up rounding of ratios, evaluated inside the JVM.

Reports round shares and means half up on the exact quotient. Doing the
division in floating point first can land a hair below a .5 boundary and round
the wrong way, so these helpers divide whole numbers exactly:
``round_half_up(n / d, k) = sign * floor((2 * 10^k * |n| + |d|) / (2 * |d|)) / 10^k``,
with the floor taken on ``decimal(38, 0)`` values through ``a - a % b``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _whole(c: Column) -> Column:
    return c.cast(_WHOLE)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative whole decimals a and positive b."""
    return ((a - a % b) / b).cast(_WHOLE)


def ratio_half_up(num: Column | str, den: Column | str, digits: int = 2,
                  times: int = 1, scale_in: int = 0) -> Column:
    """``times * num / den`` rounded half up to ``digits`` places, as a double.

    ``num`` and ``den`` must hold whole numbers, or decimals with at most
    ``scale_in`` places (they are scaled up by ``10^scale_in`` first). Null
    when ``den`` is null or zero.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    up = 10 ** scale_in
    n = _whole(num.cast("decimal(38,10)") * F.lit(up)) * F.lit(times)
    d = _whole(den.cast("decimal(38,10)") * F.lit(up))
    scaled = F.lit(2 * 10 ** digits) * F.abs(n) + F.abs(d)
    q = _floor_div(scaled, F.lit(2) * F.abs(d))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (q * sign).cast("double") / F.lit(float(10 ** digits))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def pct_half_up(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """Percentage ``100 * part / whole`` rounded half up; null for a zero whole."""
    return ratio_half_up(part, whole, digits, times=100)


def round_half_up(x: Column | str, digits: int = 2) -> Column:
    """Round a decimal or double half up on its decimal value, as a double."""
    x = F.col(x) if isinstance(x, str) else x
    return F.round(x.cast("decimal(38,12)"), digits).cast("double")
