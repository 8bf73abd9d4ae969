"""Row classifications used by the facts and marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlake.schemas import CAUSE_CODES, CAUSE_COLUMNS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_type(origin_country="origin_country", dest_country="dest_country") -> Column:
    """``Unknown`` if either country is NULL, ``Domestic`` if equal, else ``International``."""
    o, d = _col(origin_country), _col(dest_country)
    return (
        F.when(o.isNull() | d.isNull(), F.lit("Unknown"))
        .when(o == d, F.lit("Domestic"))
        .otherwise(F.lit("International"))
    )


def delay_reason(delay="dep_delay_min", causes=CAUSE_COLUMNS) -> Column:
    """The first cause above 0 in cause order, not the largest.

    ``UNKNOWN`` when the flight is delayed and every cause is 0 or NULL;
    otherwise NULL.  A negative cause counts as no cause.
    """
    zero = F.lit(0)
    expr = None
    for code, cause in zip(CAUSE_CODES, causes):
        cond = F.coalesce(_col(cause), zero) > zero
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    all_zero = None
    for cause in causes:
        cond = F.coalesce(_col(cause), zero) == zero
        all_zero = cond if all_zero is None else all_zero & cond
    delayed = F.coalesce(_col(delay), zero) > zero
    return expr.when(delayed & all_zero, F.lit("UNKNOWN"))


def flight_range(distance="distance") -> Column:
    """``short`` below 500, ``medium`` below 1500, else ``long``; NULL is ``long``."""
    d = _col(distance)
    return (
        F.when(d < F.lit(500), F.lit("short"))
        .when(d < F.lit(1500), F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def delay_band(delay="dep_delay_min") -> Column:
    """Departure delay band; bounds are inclusive above."""
    d = _col(delay)
    return (
        F.when(d.isNull(), F.lit("none"))
        .when(d <= F.lit(0), F.lit("0"))
        .when(d <= F.lit(15), F.lit("1-15"))
        .when(d <= F.lit(60), F.lit("16-60"))
        .when(d <= F.lit(180), F.lit("61-180"))
        .otherwise(F.lit("181+"))
    )
