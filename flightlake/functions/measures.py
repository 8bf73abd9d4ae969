"""Exact aggregate measures, rounded half away from zero to two places.

Means and percentages are computed in integer hundredths: a decimal(12,2)
value is summed as a ``long`` count of cents, and the rounded quotient is
``sign(a) * ((2|a| + b) div 2b)``.  This is exact for any group size, unlike
Spark's decimal ``avg`` (which rounds to six places first) or a double mean.
The aggregation stays a plain partial/final hash aggregate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlake.schemas import DEC

_HUNDREDTH = Decimal("0.01")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c) -> Column:
    """A decimal(12,2) as a whole number of hundredths.

    Computed in double precision and rounded: every decimal(12,2) value times
    100 is an integer below 2**53, so the result is exact, and it avoids the
    arbitrary-precision path that wide decimal arithmetic takes.
    """
    return F.round(_col(c).cast("double") * F.lit(100.0)).cast("long")


def _half_away_div(num: Column, den: Column) -> Column:
    """num / den for integers, rounded half away from zero; NULL when den is 0.

    ``(2|num| + den) div (2 den)`` is taken with exact integer arithmetic: the
    remainder is removed first so that the division is exact.
    """
    den = F.when(den != F.lit(0), den.cast("long"))
    num = num.cast("long")
    twice = F.abs(num) * F.lit(2) + den
    den2 = den * F.lit(2)
    whole = (twice - twice % den2).cast("decimal(20,0)") / den2.cast("decimal(20,0)")
    return F.signum(num).cast("long") * whole.cast("long")


def _from_cents(c: Column, dtype=DEC) -> Column:
    return (c.cast("decimal(20,0)") * F.lit(_HUNDREDTH)).cast(dtype)


def mean_from_cents(sum_cents, count, dtype=DEC) -> Column:
    """Mean of values given their sum in cents and their count; NULL if none."""
    return _from_cents(_half_away_div(_col(sum_cents), _col(count)), dtype)


def pct(part, whole, dtype=DEC) -> Column:
    """100 × part / whole for counts; NULL when whole is 0."""
    return _from_cents(_half_away_div(_col(part) * F.lit(10000), _col(whole)), dtype)


def pct_of_cents(part_cents, whole_cents, dtype=DEC) -> Column:
    """100 × part / whole for amounts held in cents; NULL when whole is 0."""
    return _from_cents(_half_away_div(_col(part_cents) * F.lit(10000), _col(whole_cents)), dtype)


def exact_mean(c) -> Column:
    """Aggregate: exact mean of the non-NULL values of a decimal(12,2) column."""
    c = _col(c)
    return mean_from_cents(F.sum(cents(c)), F.count(c))


def positive_or_null(c) -> Column:
    """The value when above 0, else NULL (cause means skip the rest)."""
    c = _col(c)
    return F.when(c > F.lit(0), c)
