"""Follow-up over time: current flight versions, aircraft rotations, delay trends and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.measures import cents, mean_from_cents
from flightlake.operators import facts
from flightlake.operators.marts import delay_measures
from flightlake.schemas import TYPED_FLIGHT_COLUMNS

FLIGHT_IDENTITY = ["flight_dt", "carrier_code", "carrier_flight_number", "origin_code", "_departure"]


def latest_flight_versions(typed_with_file: DataFrame) -> DataFrame:
    """One row per flight: its version from the newest delivery, and how many there were.

    Lines are versions of one flight when date, carrier, number, origin and scheduled time
    (``530`` is ``0530``) are known and equal.  A line that lacks one is a flight of its own.
    """
    time = F.col("scheduled_dep_tm")
    # lpad would also cut longer texts.
    known = typed_with_file.withColumn("_departure", F.when(F.length(time) < 4, F.lpad(time, 4, "0")).otherwise(time))
    complete = ~F.greatest(*(F.col(c).isNull() for c in FLIGHT_IDENTITY))
    newest = F.struct("modified_at", "source_file", "record_no", F.struct(*TYPED_FLIGHT_COLUMNS).alias("line"))
    grouped = (
        known.where(complete)
        .groupBy(*FLIGHT_IDENTITY)
        .agg(
            F.max(newest)["line"].alias("line"),
            F.count(F.lit(1)).alias("versions"),
            F.size(F.collect_set("source_file")).cast("long").alias("files"),
        )
        .select("line.*", "versions", "files")
    )
    one = F.lit(1).cast("long")
    return grouped.unionByName(
        known.where(~complete).select(*TYPED_FLIGHT_COLUMNS, one.alias("versions"), one.alias("files"))
    )


def aircraft_rotations(latest: DataFrame, zones: DataFrame) -> DataFrame:
    """Each aircraft's flights in order, with the delay and place it came from.

    ``position_gap`` marks a departure from another airport than the last one reached.
    """
    flown = latest.where((~F.col("cancelled")) & F.col("tail_num").isNotNull())
    line = ["source_file", "record_no"]
    instants = facts.departure_instants(flown, zones).groupBy(*line).agg(
        F.min("sched_instant_utc").alias("sched_instant_utc")
    )
    legs = flown.join(instants.where("sched_instant_utc is not null"), line)
    order = Window.partitionBy("tail_num").orderBy("sched_instant_utc", *line)
    previous = F.lag("sched_instant_utc").over(order)
    legs = legs.withColumns(
        {
            "leg_no": F.row_number().over(order),
            "prev_dest_code": F.lag("dest_code").over(order),
            "prev_arr_delay_min": F.lag("arr_delay_min").over(order),
            "_since": F.col("sched_instant_utc") - previous,
        }
    )
    return legs.select(
        *line,
        "tail_num",
        "leg_no",
        "sched_instant_utc",
        "origin_code",
        "dest_code",
        "dep_delay_min",
        "prev_dest_code",
        "prev_arr_delay_min",
        F.expr("CAST(CAST(_since AS INTERVAL MINUTE) AS BIGINT)").alias("minutes_since_prev"),
        (F.col("prev_dest_code") != F.col("origin_code")).alias("position_gap"),
    )


def carrier_delay_trend(performed: DataFrame) -> DataFrame:
    """Weekly delay measures per carrier, and their change from exactly one week before."""
    day = F.to_date("flight_dttm_local")
    weekly = performed.withColumn("week_start", F.date_sub(day, F.weekday(day)))
    weekly = weekly.groupBy("carrier_code", "week_start").agg(*delay_measures())
    order = Window.partitionBy("carrier_code").orderBy("week_start")
    follows = F.lag("week_start").over(order) == F.date_sub("week_start", 7)

    def change(measure: str):
        now = F.col(measure)
        return F.when(follows, now - F.lag(measure).over(order)).cast(weekly.schema[measure].dataType)

    changing = ("total_flights", "avg_delay_mins", "delayed_pct")
    return weekly.select("*", *(change(m).alias(f"{m}_change") for m in changing))


def origin_delay_alerts(
    performed: DataFrame, days: int = 28, least_flights: int = 30, threshold: float = 3.0
) -> DataFrame:
    """Days on which an origin's mean delay stands out from its own last ``days`` days.

    The score is the distance of the day's mean from the usual mean, in standard errors.  Days are
    summed first; the baseline is a window over one row per origin and day, in whole cents.
    """
    delay = cents("dep_delay_min").cast("decimal(38,0)")
    known = performed.where("dep_delay_min is not null and flight_dttm_local is not null and origin_airport_dk is not null")
    daily = known.groupBy("origin_airport_dk", F.to_date("flight_dttm_local").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum(delay).alias("_sum"), F.sum(delay * delay).alias("_squares")
    )
    before = Window.partitionBy("origin_airport_dk").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    based = daily.withColumns(
        {
            "baseline_flights": F.coalesce(F.sum("flights").over(before), F.lit(0)),
            "_usual": F.sum("_sum").over(before),
            "_usual_squares": F.sum("_squares").over(before),
        }
    )
    n, usual = F.col("baseline_flights"), F.col("_usual")
    spread = n * F.col("_usual_squares") - usual * usual
    distance = F.col("_sum").cast("double") / F.col("flights") - usual.cast("double") / n
    enough = (F.col("flights") >= least_flights) & (n >= least_flights) & (spread > 0)
    score = F.when(enough, distance * F.sqrt("flights") * n / F.sqrt(spread.cast("double")))
    return based.select(
        "origin_airport_dk",
        "flight_date",
        "flights",
        mean_from_cents("_sum", "flights").alias("avg_delay_mins"),
        "baseline_flights",
        mean_from_cents("_usual", "baseline_flights").alias("usual_delay_mins"),
        score.alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("alert"),
    )
