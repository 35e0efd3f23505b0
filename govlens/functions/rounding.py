"""Exact half-up rounding of ratios.

Scores are means of sixths and percentages are ratios of counts. Averaging
doubles and rounding them makes the last digit depend on summation order, so
every published figure is computed from integer counts: half-up of ``a / b``
for ``a >= 0`` and ``b > 0`` is ``(2a + b) div 2b``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from govlens.functions.text import _col


def half_up_div(num, den) -> Column:
    """round_half_up(num / den) as a bigint; NULL when den is 0 or NULL."""
    n = _col(num).cast("bigint")
    d = F.nullif(_col(den).cast("bigint"), F.lit(0))
    return F.call_function("div", n * 2 + d, d * 2)


def half_up_pct(part, whole, decimals: int = 1) -> Column:
    """100 * part / whole rounded half up to ``decimals`` places, as a double;
    NULL when whole is 0."""
    scale = 10 ** decimals
    return half_up_div(_col(part).cast("bigint") * (100 * scale), whole).cast("double") / scale


def hundredths_of(pct) -> Column:
    """The integer number of hundredths in a percentage already rounded to
    2 places (a stored double such as 66.67 gives 6667)."""
    return F.round(_col(pct) * 100).cast("bigint")
