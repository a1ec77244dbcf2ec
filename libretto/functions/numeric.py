"""Exact rounding of ratios.

Reports show ratios such as pass rates and mean grades rounded half up to a
fixed number of places. Rounding the floating-point quotient can land on the
wrong side of a half (323/80 is 4.0375 exactly, but the nearest double is
slightly below it), so the rounding is done on the integers instead:
``round(n / d, p) = floor((2 * 10^p * n + d) / (2 * d)) / 10^p`` for ``n >= 0``,
mirrored for negative numerators (halves round away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals; NULL when ``den`` is 0 or NULL.

    Both arguments must be whole numbers (counts, sums of integer grades).
    """
    num = _as_col(num).cast("long")
    den = _as_col(den).cast("long")
    scale = 10 ** places
    whole = F.call_function("div", F.abs(num) * (2 * scale) + den, den * 2)
    signed = F.when(num < 0, -whole).otherwise(whole)
    return F.when(den > 0, signed / F.lit(float(scale)))


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_as_col(num).cast("double"), _as_col(den).cast("double"))
