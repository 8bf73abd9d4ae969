"""The two facts: performed and cancelled flights.

Both are one projection over staged lines joined to three small lookups
(origin airport, destination airport, origin zone).  The lookups are
reference data of a few thousand rows, so the planner broadcasts them by its
size estimate and the staged lines are never shuffled; should a lookup ever
outgrow the broadcast threshold, the same plan runs as a sort-merge join and
AQE splits the hub airport's skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.classify import delay_reason, flight_type
from flightlake.functions.timefn import (
    add_minutes,
    hhmm_wallclock,
    wallclock_to_utc,
    wallclock_to_utc_by_calendar,
)
from flightlake.functions.timefn import UTC
from flightlake.operators.dimensions import airport_lookup, zone_lookup
from flightlake.schemas import CANCELLED_COLUMNS, CAUSE_COLUMNS, PERFORMED_COLUMNS


def _joined(flights: DataFrame, airports: DataFrame, zones: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Flights with the origin zone, both airports' lookups and the zone calendar.

    All joins are left joins against reference data: the airport and zone
    lookups hold a few thousand rows, the calendar one row per zone and year.
    """
    origin = airport_lookup(airports, "origin")
    dest = airport_lookup(airports, "dest").drop("dest_airport_type")
    f = (
        flights.join(zone_lookup(zones), "origin_code", "left")
        .join(origin, "origin_code", "left")
        .join(dest, "dest_code", "left")
    )
    if calendar is None:
        return f
    cal = calendar.select(
        F.col("zone").alias("_zc_zone"),
        F.col("year").alias("_zc_year"),
        F.col("start_shift").alias("_zc_start_shift"),
        F.col("changes").alias("_zc_changes"),
        F.col("first_day").alias("_zc_first_day"),
        F.col("last_day").alias("_zc_last_day"),
    )
    # One row per zone and year: bounded by the zone list and the years covered.
    on = (_zone() == F.col("_zc_zone")) & (F.year(_wall()) == F.col("_zc_year"))
    return f.join(F.broadcast(cal), on, "left")


def _zone() -> Column:
    return F.coalesce(F.col("_zone"), F.lit(UTC))


def _wall() -> Column:
    return hhmm_wallclock(F.col("flight_dt"), F.col("scheduled_dep_tm"))


def _sched_instant(calendar: DataFrame | None = None) -> Column:
    """The scheduled HHMM on the flight date, read in the origin's zone, as UTC."""
    if calendar is None:
        return wallclock_to_utc(_wall(), _zone())
    return wallclock_to_utc_by_calendar(_wall(), _zone())


def with_instants(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds zone, sched_instant_utc and dep_instant_utc to staged flights.

    The scheduled ``HHMM`` on the flight date is read as wall-clock time in the
    origin's zone; the departure delay (NULL as 0) is added after conversion.
    """
    sched = _sched_instant()
    return flights.join(zone_lookup(zones), "origin_code", "left").select(
        *[F.col(c) for c in flights.columns],
        _zone().alias("zone"),
        sched.alias("sched_instant_utc"),
        add_minutes(sched, F.col("dep_delay_min")).alias("dep_instant_utc"),
    )


def departure_instants(typed: DataFrame, zones: DataFrame) -> DataFrame:
    """Scheduled and delayed departure instants in UTC for every staged line."""
    return with_instants(typed, zones).select(
        "source_file", "record_no", "zone", "sched_instant_utc", "dep_instant_utc"
    )


def _processed(processed_dttm: Column | None) -> Column:
    return (F.current_timestamp() if processed_dttm is None else processed_dttm).alias("processed_dttm")


def _common(name: str) -> Column:
    if name == "flight_type":
        return flight_type("origin_country", "dest_country").alias(name)
    return F.col(name)


def flights_performed(
    typed: DataFrame,
    airports: DataFrame,
    zones: DataFrame,
    processed_dttm: Column | None = None,
    extra: tuple = (),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """The performed-flights fact (cancelled false; NULL status reaches neither fact).

    One projection over the joins: instants, classes and the first delay
    reason are computed in the same generated code.  With a zone ``calendar``
    (``zone_offset_calendar``) most instants need no per-row zone lookup.
    """
    flown = typed.filter(F.col("cancelled") == F.lit(False))
    special = {
        "flight_dttm_local": add_minutes(_sched_instant(calendar), F.col("dep_delay_min")).alias(
            "flight_dttm_local"
        ),
        "delay_reasons_code": delay_reason("dep_delay_min", CAUSE_COLUMNS).alias("delay_reasons_code"),
        "processed_dttm": _processed(processed_dttm),
    }
    out = [special.get(c, _common(c)) for c in PERFORMED_COLUMNS]
    return _joined(flown, airports, zones, calendar).select(*out, *_extra(extra))


def flights_cancelled(
    typed: DataFrame,
    airports: DataFrame,
    zones: DataFrame,
    processed_dttm: Column | None = None,
    extra: tuple = (),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """The cancelled-flights fact, at the scheduled instant with no delay added."""
    cancelled = typed.filter(F.col("cancelled") == F.lit(True))
    special = {
        "sched_dttm_local": _sched_instant(calendar).alias("sched_dttm_local"),
        "processed_dttm": _processed(processed_dttm),
    }
    out = [special.get(c, _common(c)) for c in CANCELLED_COLUMNS]
    return _joined(cancelled, airports, zones, calendar).select(*out, *_extra(extra))


def flights_by_status(
    typed: DataFrame, airports: DataFrame, zones: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Rows of both facts from one pass over the staged lines.

    ``status`` is ``performed`` or ``cancelled`` (NULL-status lines reach
    neither); ``instant`` is the fact's time key (delayed departure for
    performed rows, scheduled departure for cancelled rows).  Queries that
    combine the two facts read the lines once instead of once per fact.
    """
    rows = typed.filter(F.col("cancelled").isNotNull())
    sched = _sched_instant(calendar)
    instant = F.when(F.col("cancelled"), sched).otherwise(add_minutes(sched, F.col("dep_delay_min")))
    return _joined(rows, airports, zones, calendar).select(
        F.when(F.col("cancelled"), F.lit("cancelled")).otherwise(F.lit("performed")).alias("status"),
        instant.alias("instant"),
        "carrier_code",
        "carrier_flight_number",
        "origin_airport_dk",
        "origin_airport_type",
        "dep_delay_min",
        "cancellation_code",
    )


def _extra(extra: tuple) -> list[Column]:
    """Extra output columns; ``zone`` refers to the zone that produced the row."""
    cols = []
    for c in extra:
        if isinstance(c, str) and c == "zone":
            cols.append(_zone().alias("zone"))
        else:
            cols.append(c)
    return cols
