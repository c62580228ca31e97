"""Calendar arithmetic that counts boundaries, as business reports do.

``months(a, b)`` counts month boundaries crossed between two dates, so
31 January to 1 February is one month and 1 to 31 January is none;
``years(a, b)`` counts year boundaries, so someone born on 2000-12-31 is
20 on 2020-01-01. Both are plain integer expressions over ``year`` and
``month`` and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> Column:
    """A date literal from a ``date`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def months(a: Column | str, b: Column | str) -> Column:
    """Month boundaries from ``a`` to ``b``: 12 x year difference + month difference."""
    a, b = _col(a), _col(b)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("bigint")


def years(a: Column | str, b: Column | str) -> Column:
    """Year boundaries from ``a`` to ``b``."""
    a, b = _col(a), _col(b)
    return (F.year(b) - F.year(a)).cast("bigint")


def month_start(d: Column | str) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(d), "month")
