"""Null-safe numeric expressions.

Spark and the pandas code this pipeline grew from disagree on NaN, division
by zero and partial windows.  These helpers pin one meaning: missing is NULL,
a zero divisor gives NULL, and a rolling value needs a complete window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, functions as F

SITE = "site_id"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_finite(c) -> Column:
    """True for a number that is not NULL, NaN or infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))


def finite_or_null(c) -> Column:
    """The value when finite, else NULL."""
    return F.when(is_finite(c), col(c))


def log1p_or_null(c) -> Column:
    """ln(1 + x), NULL when x <= -1 or missing."""
    c = col(c)
    return F.when(c > -1, F.log1p(c))


def by_site_in_time(key: str = SITE, order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = SITE, order: str = "date") -> Window:
    """The ``n`` rows ending at the current row."""
    return by_site_in_time(key, order).rowsBetween(1 - n, 0)


def ratio(num, den) -> Column:
    """num / den, NULL when den is zero or missing."""
    return F.try_divide(col(num), col(den))


def doy_window(day: Column, pad: int) -> Column:
    """Days of year within ``pad`` days of ``day``'s, wrapping modulo 365.

    Day 366 is never a member, a quirk kept for agreement with existing reports.
    """
    return F.transform(F.sequence(F.lit(-pad), F.lit(pad)),
                       lambda k: F.pmod(F.dayofyear(day) - 1 + k, F.lit(365)) + 1)


def uniform01(*cols) -> Column:
    """A deterministic uniform draw in [0, 1) from a hash of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / float(1 << 53)


def round_binary(c, digits: int) -> Column:
    """Round half to even on the value as stored, like Python's ``round``.

    Spark's ``round`` and ``bround`` work on the shortest decimal text of a
    double, so 0.575 (stored just below) would go up; scaling first keeps the
    stored value's side of the tie.
    """
    scale = float(10 ** digits)
    return F.bround(col(c) * scale, 0) / scale
