"""Integer arithmetic and number formatting used by the reports.

Averages and ratios of whole-currency amounts truncate toward zero
(``div``), percentages are rounded half up on exact decimals rather than
doubles, and shares are written as text without trailing zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column | str, b: Column | str) -> Column:
    """``a div b`` truncated toward zero; NULL when ``b`` is 0 or NULL."""
    return F.call_function("div", _col(a), F.nullif(_col(b), F.lit(0))).cast("bigint")


def iavg(c: Column | str) -> Column:
    """Truncating integer average: sum div count of non-NULL values (aggregate)."""
    c = _col(c)
    return idiv(F.sum(c), F.count(c))


def iavg_over(c: Column | str, window) -> Column:
    """``iavg`` over a window: sum and count each applied to the window."""
    c = _col(c)
    return idiv(F.sum(c).over(window), F.count(c).over(window))


def round_half_up(x: Column | str, places: int) -> Column:
    """Round a double half up (away from zero) through an exact decimal.

    Rounding the double directly can turn 1.05 into 1.0 because 1.05 is
    stored as 1.04999...; going through the shortest decimal text of the
    double keeps the written value, which is what a reader sees.
    """
    x = _col(x)
    return F.round(x.cast("string").try_cast("decimal(38,18)"), places).cast("double")


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a decimal, rounded half up (away from zero) to two places.

    Counts whole hundredths with one integer division, so nothing is rounded
    twice. NULL when either side is NULL or the whole is 0.
    """
    part, whole = (_col(c).cast("decimal(30,0)") for c in (part, whole))
    size = F.abs(F.nullif(whole, F.lit(0).cast("decimal(30,0)")))
    hundredths = F.call_function("div", F.abs(part) * F.lit(20000) + size, size * F.lit(2))
    return (F.signum(part) * F.signum(whole)).cast("int") * hundredths.cast("decimal(30,0)") * F.lit("0.01").cast("decimal(3,2)")


def percent_text(part: Column | str, whole: Column | str) -> Column:
    """``percent`` as text like ``12.5%``, without trailing zeros or a trailing point."""
    text = F.regexp_replace(percent(part, whole).cast("decimal(32,2)").cast("string"), r"\.?0+$", "")
    return F.concat(text, F.lit("%"))
