"""Hand-computed departure instants, classes and reasons for edge rows.

Airports and flights here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flightlake.functions.timefn import calendar_parts
from flightlake.operators import facts, marts
from flightlake.schemas import TYPED_FLIGHT_SCHEMA

D = Decimal

AIRPORTS = [
    (1, "JFK", "US", "large_airport"),
    (2, "LAX", "US", "large_airport"),
    (3, "GUM", "GU", "medium_airport"),
    (4, "YYZ", "CA", "large_airport"),
]
ZONES = [
    ("JFK", "America/New_York"),
    ("LAX", "America/Los_Angeles"),
    ("GUM", "Pacific/Guam"),
]

# date, origin, dest, HHMM, delay, distance, causes (carrier, weather, nas, security, late)
FLIGHTS = [
    ("2024-03-01", "JFK", "LAX", "0900", "0", "2475", (None,) * 5),
    ("2024-03-01", "JFK", "YYZ", "5", "10", "499.99", (None,) * 5),
    ("2024-03-01", "LAX", "JFK", "2330", "45", "500", ("1", "44", None, None, None)),
    ("2024-03-01", "GUM", "LAX", "0700", None, "1500", (None,) * 5),
    ("2024-03-01", "JFK", "ZZZ", "2400", "0", None, (None,) * 5),
    ("2024-03-10", "JFK", "LAX", "0230", "0", "1499.99", (None, None, "7", None, None)),
    ("2024-11-03", "JFK", "LAX", "0130", "0", "2475", (None,) * 5),
    ("2024-03-01", "YYZ", "JFK", "1200", "1.5", "366", (None,) * 5),
    ("2024-03-01", "ZZZ", "JFK", "1200", "5", "100", (None, None, None, "2", "3")),
    ("2024-03-01", "JFK", "LAX", "0900", "20", "2475", (None, None, "-1", None, None)),
    ("2024-03-01", "JFK", "LAX", None, "9", "2475", (None, None, None, None, "9")),
]

# instant (UTC), weekday (Sunday 0), flight type, delay reason, distance band
EXPECTED = [
    (dt.datetime(2024, 3, 1, 14, 0), 5, "Domestic", None, "long"),
    (dt.datetime(2024, 3, 1, 5, 15), 5, "International", "UNKNOWN", "short"),
    (dt.datetime(2024, 3, 2, 8, 15), 6, "Domestic", "CARRIER", "medium"),
    (dt.datetime(2024, 2, 29, 21, 0), 4, "International", None, "long"),
    (dt.datetime(2024, 3, 2, 5, 0), 6, "Unknown", None, "long"),
    (dt.datetime(2024, 3, 10, 7, 30), 0, "Domestic", "NAS", "medium"),
    (dt.datetime(2024, 11, 3, 6, 30), 0, "Domestic", None, "long"),
    (dt.datetime(2024, 3, 1, 12, 1, 30), 5, "International", "UNKNOWN", "short"),
    (dt.datetime(2024, 3, 1, 12, 5), 5, "Unknown", "SECURITY", "short"),
    (dt.datetime(2024, 3, 1, 14, 20), 5, "Domestic", None, "long"),
    (None, None, "Domestic", "LATE_AIRCRAFT", "long"),
]


def _dec(v):
    return None if v is None else D(v).quantize(D("0.01"))


def typed_rows(cancelled: bool = False):
    rows = []
    for i, (day, o, d, hhmm, delay, dist, causes) in enumerate(FLIGHTS, start=1):
        fdt = dt.date.fromisoformat(day)
        values = {
            "flight_dt": fdt,
            "year": fdt.year,
            "month": fdt.month,
            "carrier_code": "ZZ",
            "carrier_flight_number": str(100 + i),
            "origin_code": o,
            "dest_code": d,
            "distance": _dec(dist),
            "scheduled_dep_tm": hhmm,
            "dep_delay_min": _dec(delay),
            "carrier_delay_min": _dec(causes[0]),
            "weather_delay_min": _dec(causes[1]),
            "nas_delay_min": _dec(causes[2]),
            "security_delay_min": _dec(causes[3]),
            "late_aircraft_min": _dec(causes[4]),
            "cancelled": cancelled,
            "source_file": "ontime/2024-03-01/made_up.csv.gz",
            "record_no": i,
        }
        rows.append(tuple(values.get(f.name) for f in TYPED_FLIGHT_SCHEMA.fields))
    return rows


@pytest.fixture(scope="module")
def dims(spark):
    airports = spark.createDataFrame(AIRPORTS, "airport_dk long, iata_code string, iso_country string, type string")
    zones = spark.createDataFrame(ZONES, "iata_code string, timezone string")
    return airports, zones


def test_performed_edge_rows(spark, dims):
    airports, zones = dims
    typed = spark.createDataFrame(typed_rows(), TYPED_FLIGHT_SCHEMA)
    fact = facts.flights_performed(typed, airports, zones, extra=(F.col("record_no"),))
    got = (
        fact.select(
            "record_no",
            "flight_dttm_local",
            calendar_parts(F.col("flight_dttm_local"))[2],
            "flight_type",
            "delay_reasons_code",
            marts.flight_range("distance").alias("flight_range"),
        )
        .orderBy("record_no")
        .collect()
    )
    assert [tuple(r)[1:] for r in got] == EXPECTED


def test_cancelled_uses_scheduled_instant(spark, dims):
    airports, zones = dims
    typed = spark.createDataFrame(typed_rows(cancelled=True), TYPED_FLIGHT_SCHEMA)
    fact = facts.flights_cancelled(typed, airports, zones, extra=(F.col("record_no"),))
    row = fact.filter("record_no = 10").first()
    assert row["sched_dttm_local"] == dt.datetime(2024, 3, 1, 14, 0)
    assert row["cancelled"] is True


def test_status_null_reaches_neither_fact(spark, dims):
    airports, zones = dims
    typed = spark.createDataFrame(typed_rows(cancelled=None), TYPED_FLIGHT_SCHEMA)
    assert facts.flights_performed(typed, airports, zones).count() == 0
    assert facts.flights_cancelled(typed, airports, zones).count() == 0


def test_repeated_codes_multiply_rows(spark, dims):
    airports, zones = dims
    doubled = airports.unionByName(
        spark.createDataFrame([(9, "JFK", "US", "closed")], "airport_dk long, iata_code string, iso_country string, type string")
    )
    typed = spark.createDataFrame(typed_rows()[:1], TYPED_FLIGHT_SCHEMA)
    assert facts.flights_performed(typed, doubled, zones).count() == 2
    two_zones = zones.unionByName(spark.createDataFrame([("JFK", "America/Chicago")], "iata_code string, timezone string"))
    assert facts.flights_performed(typed, doubled, two_zones).count() == 4


def test_exact_rounding_of_means(spark):
    # 100 minutes over 20,001 flights is 0.004999..., which rounds to 0.00;
    # Spark's decimal avg rounds to six places first and would give 0.01.
    rows = [(D("100.00"),)] + [(D("0.00"),)] * 20000
    df = spark.createDataFrame(rows, "dep_delay_min decimal(12,2)").withColumn("carrier_code", F.lit("X"))
    for c in ["carrier_delay_min", "weather_delay_min", "nas_delay_min", "security_delay_min", "late_aircraft_min"]:
        df = df.withColumn(c, F.lit(None).cast("decimal(12,2)"))
    r = marts.delays_by_carrier(df).first()
    assert r["avg_delay_mins"] == D("0.00")
    assert r["delayed_pct"] == D("0.00")
    half = spark.createDataFrame([(D("0.01"),), (D("0.00"),)], "dep_delay_min decimal(12,2)")
    from flightlake.functions.measures import exact_mean

    assert half.agg(exact_mean("dep_delay_min").alias("m")).first()["m"] == D("0.01")


def test_calendar_outside_its_span_falls_back_to_exact(spark, dims):
    """A calendar built for April must not be trusted for a January flight."""
    from flightlake.functions.timefn import zone_offset_calendar

    airports, zones = dims
    names = zones.select(F.col("timezone").alias("zone"))
    cal = zone_offset_calendar(names, F.lit("2024-04-01").cast("date"), F.lit("2024-04-30").cast("date"))
    rows = typed_rows()[:1]
    jan = [tuple(dt.date(2024, 1, 15) if f.name == "flight_dt" else v for f, v in zip(TYPED_FLIGHT_SCHEMA.fields, rows[0]))]
    typed = spark.createDataFrame(jan, TYPED_FLIGHT_SCHEMA)
    fact = facts.flights_performed(typed, airports, zones, calendar=cal)
    # 09:00 in New York in January is 14:00 UTC (standard time).
    assert fact.first()["flight_dttm_local"] == dt.datetime(2024, 1, 15, 14, 0)


def test_performed_edge_rows_through_the_zone_calendar(spark, dims):
    from flightlake.functions.timefn import UTC, zone_offset_calendar

    airports, zones = dims
    names = zones.select(F.col("timezone").alias("zone")).unionByName(spark.range(1).select(F.lit(UTC).alias("zone")))
    cal = zone_offset_calendar(names, F.lit("2024-02-25").cast("date"), F.lit("2024-11-30").cast("date"))
    typed = spark.createDataFrame(typed_rows(), TYPED_FLIGHT_SCHEMA)
    fact = facts.flights_performed(typed, airports, zones, extra=(F.col("record_no"),), calendar=cal)
    got = fact.select("record_no", "flight_dttm_local").orderBy("record_no").collect()
    assert [r[1] for r in got] == [e[0] for e in EXPECTED]
