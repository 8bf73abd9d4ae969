"""Arrival delays foretold at take-off, from past flights."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups of flights whose usual loss or gain on the way is learnt.
HISTORIES = {
    "route": ["origin_code", "dest_code"],
    "carrier": ["carrier_code"],
    "departure_hour": ["origin_code", "dep_hour"],
}
#: Flights that the overall mean counts for in a group's mean; keeps small groups near it.
PRIOR_FLIGHTS = 50
FEATURES = ["delay", "late", "taxi_out", "distance_known", *HISTORIES]


def clock_minutes(hhmm: str) -> Column:
    """Minutes since midnight of an ``HHMM`` text; NULL if it is no number."""
    value = F.col(hhmm).try_cast("int")
    return F.floor(value / 100) * 60 + value % 100


def at_take_off(flights: DataFrame) -> DataFrame:
    """Adds what is known of each flight at take-off, as numbers that are never NULL.

    A missing departure delay is worked out from the clock times, across midnight too.
    """
    late_by = F.pmod(clock_minutes("actual_dep_tm") - clock_minutes("scheduled_dep_tm") + 720, F.lit(1440)) - 720
    delay = F.coalesce(F.col("dep_delay_min").cast("double"), F.greatest(late_by, F.lit(0)).cast("double"), F.lit(0.0))
    return flights.withColumns(
        {
            "delay": delay,
            "late": (delay > 0).cast("double"),
            "taxi_out": F.coalesce(F.col("taxi_out_min").cast("double"), F.lit(0.0)),
            "distance_known": F.coalesce(F.col("distance").cast("double"), F.lit(0.0)),
            "dep_hour": F.floor(clock_minutes("scheduled_dep_tm") / 60),
        }
    )


def with_histories(flights: DataFrame, past: DataFrame) -> DataFrame:
    """Adds how much past late flights of the same group lost on the way, on average.

    ``lost`` is NULL where a flight's outcome is not to be used; else the flight is one of ``past``,
    and its own outcome is left out of its groups' means.
    """
    known = past.where("late = 1")
    usual = F.coalesce(known.agg(F.avg("lost")).scalar(), F.lit(0.0))
    own = F.when(F.col("late") == 1, F.col("lost"))
    for name, keys in HISTORIES.items():
        sums = known.groupBy(*keys).agg(F.sum("lost").alias("_sum"), F.count("lost").alias("_count"))
        matched = [F.col(f"f.{k}").eqNullSafe(F.col(f"h.{k}")) for k in keys]
        total = F.coalesce("_sum", F.lit(0.0)) - F.coalesce(own, F.lit(0.0)) + PRIOR_FLIGHTS * usual
        count = F.coalesce("_count", F.lit(0)) - own.isNotNull().cast("int") + PRIOR_FLIGHTS
        flights = (
            flights.alias("f")
            .join(sums.alias("h"), matched, "left")
            .select("f.*", (F.col("late") * total / count).alias(name))
        )
    return flights


def predict_arrival_delay(typed: DataFrame) -> DataFrame:
    """Predicts the arrival delay of the flights of the latest fifth of flight dates.

    A linear regression learns from all earlier dates: departure delay, taxi-out time, distance, and
    what late flights of the same route, carrier and departure hour usually lose on the way. It
    sends only sums over its few features to the Spark driver. Flights without a known arrival delay
    or date take no part, repeated lines count each, and groups never seen take the overall mean.
    With a single date there is nothing to learn from: the departure delay is the prediction.
    """
    flown = typed.where("NOT cancelled AND arr_delay_min IS NOT NULL AND flight_dt IS NOT NULL")
    flights = at_take_off(flown)
    # One row per flight date reaches the Spark driver.
    dates = sorted(r[0] for r in flown.select("flight_dt").distinct().collect())
    first = dates[-math.ceil(len(dates) / 5)] if dates else None
    recent = F.col("flight_dt") >= F.lit(first).cast("date")
    scored = flights.where(recent)
    foretold = F.col("delay")
    if len(dates) > 1:
        lost = F.col("arr_delay_min").cast("double") - F.col("delay")
        past = flights.where(~recent).withColumn("lost", lost)
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        regression = LinearRegression(labelCol="outcome", solver="normal", regParam=0.001)
        outcome = F.col("arr_delay_min").cast("double")
        model = regression.fit(
            vectors.transform(with_histories(past, past).withColumn("outcome", outcome)).select("features", "outcome")
        )
        unseen = scored.withColumn("lost", F.lit(None).cast("double"))
        scored = model.transform(vectors.transform(with_histories(unseen, past)))
        foretold = F.col("prediction")
    return scored.select(
        "source_file",
        "record_no",
        "flight_dt",
        "arr_delay_min",
        F.greatest(foretold, F.lit(0.0)).alias("predicted_min"),
    )
