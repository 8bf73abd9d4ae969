"""Clock and calendar arithmetic for departures.

Instants are kept as ``timestamp_ntz`` values holding UTC, so no result
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = "UTC"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hhmm_wallclock(date_col, hhmm_col) -> Column:
    """Local wall-clock time of an ``HHMM`` text on a date.

    The text is left-padded with zeros to four characters; the first two give
    hours and the last two minutes, added to the date's midnight.  ``2400`` is
    therefore the next midnight and ``5`` is 00:05.  NULL or non-digit text
    gives NULL.
    """
    padded = F.lpad(_col(hhmm_col), 4, "0")
    hours = F.substring(padded, 1, 2).try_cast("int")
    minutes = F.substring(padded, 3, 2).try_cast("int")
    midnight = _col(date_col).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), hours, minutes, F.lit(0))


def wallclock_to_utc(wallclock, zone) -> Column:
    """UTC instant of a wall-clock time read in a per-row IANA zone.

    A time skipped by a clock change uses the offset before the change.  A
    repeated time (the hour after a fall-back) takes the later instant: the
    conversion through the next day's offset is used when it maps back to the
    same wall-clock time.
    """
    wallclock = _col(wallclock)
    zone = _col(zone)
    utc = F.lit(UTC)
    plain = F.convert_timezone(zone, utc, wallclock)
    one_day = F.make_dt_interval(F.lit(1))
    later = F.convert_timezone(zone, utc, wallclock + one_day) - one_day
    later_round_trips = F.convert_timezone(utc, zone, later) == wallclock
    return F.when(later_round_trips & (later > plain), later).otherwise(plain)


def utc_to_wallclock(instant, zone) -> Column:
    """Wall-clock time in a zone of a UTC instant."""
    return F.convert_timezone(F.lit(UTC), _col(zone), _col(instant))


def add_minutes(instant, minutes) -> Column:
    """Adds a decimal number of minutes (NULL as 0); fractions are kept."""
    seconds = (F.coalesce(_col(minutes), F.lit(0)) * F.lit(60)).cast("decimal(18,6)")
    return _col(instant) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def in_report_zone(instant, report_tz: str = UTC) -> Column:
    """A UTC instant read in the reporting zone (UTC by default)."""
    if report_tz == UTC:
        return _col(instant)
    return F.convert_timezone(F.lit(UTC), F.lit(report_tz), _col(instant))


def calendar_parts(instant) -> list[Column]:
    """flight_date, flight_hour and flight_day_of_week (Sunday 0) of a time."""
    t = _col(instant)
    return [
        F.to_date(t).alias("flight_date"),
        F.hour(t).cast("int").alias("flight_hour"),
        (F.dayofweek(t) - F.lit(1)).cast("int").alias("flight_day_of_week"),
    ]


# Longest span an HHMM text can add to its flight date: hours and minutes are two
# digits each, so at most 99:99, a little over four days.
MAX_HHMM_DAYS = 5


def zone_offset_calendar(zones: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Per zone and year: the UTC shift at the span's start and every change of shift.

    Built with Spark's own zone rules over the days from ``first_day`` to
    ``last_day`` (plus the longest HHMM reach).  A row holds ``start_shift``
    (seconds to add to a wall-clock time to get UTC), ``changes`` (the days on
    which the shift changes, with the shift from the next day on) and the
    ``first_day`` and ``last_day`` of the covered span.  One row per zone and year, so the table
    stays small whatever the number of flights.
    """
    zone = F.col("zone")
    day = F.col("day")
    grid = zones.select(zone).distinct().select(
        zone, F.explode(F.sequence(first_day, F.date_add(last_day, MAX_HHMM_DAYS))).alias("day")
    )
    midnight = day.cast("timestamp_ntz")
    next_midnight = F.date_add(day, 1).cast("timestamp_ntz")
    shift = F.timestamp_diff("SECOND", midnight, wallclock_to_utc(midnight, zone))
    shift_next = F.timestamp_diff("SECOND", next_midnight, wallclock_to_utc(next_midnight, zone))
    days = grid.select(zone, day, F.year(day).alias("year"), shift.alias("shift"), shift_next.alias("shift_next"))
    change = F.when(
        F.col("shift") != F.col("shift_next"), F.struct(day.alias("day"), F.col("shift_next").alias("shift"))
    )
    return days.groupBy("zone", "year").agg(
        F.min_by("shift", "day").alias("start_shift"),
        F.array_sort(F.collect_list(change)).alias("changes"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def wallclock_to_utc_by_calendar(wallclock, zone, zone_calendar_prefix: str = "_zc") -> Column:
    """UTC instant of a wall-clock time using a joined zone calendar row.

    Expects the columns ``{p}_start_shift``, ``{p}_changes``, ``{p}_first_day`` and ``{p}_last_day``
    (as joined from ``zone_offset_calendar`` on the zone and the wall-clock
    year).  Days on which the shift changes, and times outside the
    calendar, take the exact conversion; every other time is one addition.
    """
    p = zone_calendar_prefix
    wall = _col(wallclock)
    day = F.to_date(wall)
    changes = F.col(f"{p}_changes")
    before = F.filter(changes, lambda c: c["day"] < day)
    shift = F.coalesce(F.try_element_at(before, F.lit(-1))["shift"], F.col(f"{p}_start_shift"))
    on_change_day = F.exists(changes, lambda c: c["day"] == day)
    in_span = (day >= F.col(f"{p}_first_day")) & (day <= F.col(f"{p}_last_day"))
    covered = F.col(f"{p}_start_shift").isNotNull() & in_span & ~on_change_day
    fast = wall + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), shift.cast("decimal(18,6)"))
    return F.when(covered, fast).otherwise(wallclock_to_utc(wall, _col(zone)))
