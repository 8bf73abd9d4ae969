"""Hourly marts and the analyses built on the facts.

Every measure is an exact, mergeable aggregate (counts and sums of cents), so
each mart is one partial aggregate on the map side, one shuffle of group
keys and one final aggregate, whatever the skew of carriers or airports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.classify import delay_band, flight_range
from flightlake.functions.measures import (
    cents,
    exact_mean,
    pct,
    pct_of_cents,
    positive_or_null,
)
from flightlake.functions.timefn import UTC, calendar_parts, in_report_zone, utc_to_wallclock
from flightlake.schemas import CALENDAR_KEYS, CAUSE_COLUMNS, CAUSE_MEAN_NAMES, DELAY_MART_KEYS

MART_CAUSES = list(zip(CAUSE_COLUMNS, CAUSE_MEAN_NAMES))


def delay_measures() -> list[Column]:
    """The nine delay measures of the delay mart, as aggregate expressions."""
    delayed = F.count_if(F.col("dep_delay_min") > F.lit(0))
    total = F.count(F.lit(1))
    return [
        total.alias("total_flights"),
        delayed.alias("total_delayed_flights"),
        exact_mean("dep_delay_min").alias("avg_delay_mins"),
        pct(delayed, total).alias("delayed_pct"),
    ] + [exact_mean(positive_or_null(c)).alias(name) for c, name in MART_CAUSES]


def basic_delay_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(F.col("dep_delay_min") > F.lit(0)).alias("total_delayed_flights"),
        exact_mean("dep_delay_min").alias("avg_delay_mins"),
    ]


def _processed(processed_dttm: Column | None) -> Column:
    return (F.current_timestamp() if processed_dttm is None else processed_dttm).alias("processed_dttm")


def flight_delays(performed: DataFrame, report_tz: str = UTC, processed_dttm: Column | None = None) -> DataFrame:
    """Hourly delay mart by date, hour, weekday, carrier, origin, origin type and range."""
    keyed = performed.select(
        *calendar_parts(in_report_zone(F.col("flight_dttm_local"), report_tz)),
        "carrier_code",
        "origin_airport_dk",
        "origin_airport_type",
        flight_range("distance").alias("flight_range"),
        "dep_delay_min",
        *CAUSE_COLUMNS,
    )
    return keyed.groupBy(*DELAY_MART_KEYS).agg(*delay_measures()).withColumn(
        "processed_dttm", _processed(processed_dttm)
    )


def flight_delays_local_hour(performed_with_zone: DataFrame) -> DataFrame:
    """Delay mart bucketed by the origin's local clock instead of UTC.

    Expects the performed fact with the ``zone`` that produced each row.
    """
    local = utc_to_wallclock(F.col("flight_dttm_local"), F.col("zone"))
    keyed = performed_with_zone.select(
        *calendar_parts(local),
        "carrier_code",
        "origin_airport_dk",
        "origin_airport_type",
        flight_range("distance").alias("flight_range"),
        "dep_delay_min",
        *CAUSE_COLUMNS,
    )
    return keyed.groupBy(*DELAY_MART_KEYS).agg(*delay_measures())


def flight_cancellations(cancelled: DataFrame, report_tz: str = UTC, processed_dttm: Column | None = None) -> DataFrame:
    """Hourly cancellation mart; counts sum to the fact's row count."""
    keys = ["flight_date", "flight_hour", "flight_day_of_week", "carrier_code", "origin_airport_dk", "origin_airport_type", "cancellation_code"]
    keyed = cancelled.select(
        *calendar_parts(in_report_zone(F.col("sched_dttm_local"), report_tz)),
        "carrier_code",
        "origin_airport_dk",
        "origin_airport_type",
        "cancellation_code",
    )
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_cancelled_flights")).withColumn(
        "processed_dttm", _processed(processed_dttm)
    )


def flight_cancellations_local_hour(cancelled_with_zone: DataFrame) -> DataFrame:
    """Cancellation mart bucketed by the origin's local clock instead of UTC.

    Expects the cancelled fact with the ``zone`` that produced each row.
    """
    local = utc_to_wallclock(F.col("sched_dttm_local"), F.col("zone"))
    keys = CALENDAR_KEYS + ["carrier_code", "origin_airport_dk", "origin_airport_type", "cancellation_code"]
    keyed = cancelled_with_zone.select(
        *calendar_parts(local), "carrier_code", "origin_airport_dk", "origin_airport_type", "cancellation_code"
    )
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_cancelled_flights"))


def delays_by_carrier(performed: DataFrame) -> DataFrame:
    return performed.groupBy("carrier_code").agg(*delay_measures())


def daily_origin_delays(both: DataFrame) -> DataFrame:
    """Per UTC flight date and origin: performed, cancelled and delay measures.

    Takes ``facts.flights_by_status`` rows, so both facts come from one pass.
    """
    performed = F.col("status") == F.lit("performed")
    delay = F.when(performed, F.col("dep_delay_min"))
    g = both.groupBy(F.to_date("instant").alias("flight_date"), "origin_airport_dk").agg(
        F.count_if(performed).alias("performed"),
        F.count_if(~performed).alias("cancelled"),
        F.count_if(delay > F.lit(0)).alias("delayed"),
        exact_mean(delay).alias("avg_delay_mins"),
    )
    return g.withColumn("cancelled_pct", pct(F.col("cancelled"), F.col("performed") + F.col("cancelled")))


def origin_hour_profile(performed: DataFrame) -> DataFrame:
    """Load and delay by origin and UTC hour, with the hour's share of the origin."""
    g = (
        performed.withColumn("flight_hour", F.hour("flight_dttm_local").cast("int"))
        .groupBy("origin_airport_dk", "flight_hour")
        .agg(*basic_delay_measures())
    )
    # The window runs over the aggregated table: at most 25 rows per origin.
    origin_total = F.sum("total_flights").over(Window.partitionBy("origin_airport_dk"))
    return g.withColumn("share_pct", pct(F.col("total_flights"), origin_total))


def cancellations_by_code_carrier(both: DataFrame) -> DataFrame:
    """Cancellations by carrier and code with the carrier's cancellation rate.

    One aggregate over ``facts.flights_by_status`` rows by (carrier, status,
    code); the carrier totals are a window over that small result.
    """
    g = both.groupBy("carrier_code", "status", "cancellation_code").agg(F.count(F.lit(1)).alias("n"))
    carrier_flights = F.sum("n").over(Window.partitionBy("carrier_code"))
    out = g.withColumn("carrier_flights", carrier_flights).filter(F.col("status") == F.lit("cancelled"))
    return out.select(
        "carrier_code",
        "cancellation_code",
        F.col("n").alias("cancelled_flights"),
        "carrier_flights",
        pct(F.col("n"), F.col("carrier_flights")).alias("rate_pct"),
    )


def flight_type_range_mix(performed: DataFrame) -> DataFrame:
    return (
        performed.withColumn("flight_range", flight_range("distance"))
        .groupBy("flight_type", "flight_range")
        .agg(*basic_delay_measures())
    )


def origin_carrier_share(performed: DataFrame) -> DataFrame:
    """Each carrier's share of an origin's departures and its dense rank there."""
    g = performed.groupBy("origin_airport_dk", "carrier_code").agg(F.count(F.lit(1)).alias("flights"))
    # Windows over the aggregate: one row per carrier at each origin.
    by_origin = Window.partitionBy("origin_airport_dk")
    return g.select(
        "origin_airport_dk",
        "carrier_code",
        "flights",
        pct(F.col("flights"), F.sum("flights").over(by_origin)).alias("share_pct"),
        F.dense_rank().over(by_origin.orderBy(F.desc("flights"))).cast("int").alias("carrier_rank"),
    )


def delay_histogram(performed: DataFrame) -> DataFrame:
    return (
        performed.withColumn("band", delay_band("dep_delay_min"))
        .groupBy("carrier_code", "band")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def delay_cause_shares(performed: DataFrame) -> DataFrame:
    """Each carrier's positive delay minutes per cause, with percentage shares."""
    short = ["carrier", "weather", "nas", "security", "late_aircraft"]
    sums = performed.groupBy("carrier_code").agg(
        *[
            F.coalesce(F.sum(cents(positive_or_null(c))), F.lit(0)).alias(f"_{s}")
            for c, s in zip(CAUSE_COLUMNS, short)
        ]
    )
    total = sum((F.col(f"_{s}") for s in short[1:]), F.col(f"_{short[0]}"))
    sums = sums.withColumn("_total", total)
    return sums.select(
        "carrier_code",
        *[_cents_to_dec(F.col(f"_{s}")).alias(f"{s}_min") for s in short],
        _cents_to_dec(F.col("_total")).alias("total_min"),
        *[pct_of_cents(F.col(f"_{s}"), F.col("_total")).alias(f"{s}_pct") for s in short],
    )


def _cents_to_dec(c: Column) -> Column:
    return (c.cast("decimal(20,0)") / F.lit(100)).cast("decimal(12,2)")


def delay_reason_counts(performed: DataFrame) -> DataFrame:
    return performed.groupBy("carrier_code", "delay_reasons_code").agg(F.count(F.lit(1)).alias("flights"))


def approx_delay_percentiles(performed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile departure delay per origin.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), merged across partitions, so the hub airport never
    needs all its values in one place.
    """
    d = F.col("dep_delay_min")
    g = performed.filter(d.isNotNull()).groupBy("origin_airport_dk").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "origin_airport_dk",
        "n",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )
