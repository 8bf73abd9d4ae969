"""Versions, rotations, trends and alerts on made-up flights, with hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from flightlake.operators import monitoring
from flightlake.plans.context import Layers

from .delivery import Delivery, line


@pytest.fixture(scope="module")
def layers(spark):
    d = Delivery(spark)
    number = lambda n: {"flight_number_reporting_airline": n}
    d.add_file(
        "ontime/2024-03-05/a.csv.gz",
        [
            line(dep="0830", delay="10.00", arrdelayminutes="7.00", **number("1")),
            line(dep="0830", delay="10.00", **number("1")),
            line(dep="1700", origin="BBB", dest="AAA", **number("2")),
            line(dep=None, **number("3")),
        ],
    )
    d.add_file("ontime/2024-03-06/b.csv.gz", [line(dep="830", delay="30.00", arrdelayminutes="25.00", **number("1"))])
    d.add_file("ontime/2024-03-12/c.csv.gz", [line(day="2024-03-12", dep="0900", delay="5.00", **number("4"))])
    return Layers(d.inputs())


def test_newest_delivery_wins(layers):
    rows = monitoring.latest_flight_versions(layers.typed_with_file).collect()
    found = {r.carrier_flight_number: (r.source_file[-8:-7], r.versions, r.files) for r in rows}
    assert found == {"1": ("b", 3, 2), "2": ("a", 1, 1), "3": ("a", 1, 1), "4": ("c", 1, 1)}


def test_rotation_shows_gaps_and_inherited_delay(layers):
    latest = monitoring.latest_flight_versions(layers.typed_with_file)
    legs = monitoring.aircraft_rotations(latest, layers.zones).orderBy("leg_no").collect()
    # 08:30 in New York is 13:30 UTC; 17:00 in Los Angeles is 01:00 UTC on the next day.
    assert [(r.leg_no, r.prev_dest_code, r.minutes_since_prev, r.position_gap) for r in legs] == [
        (1, None, None, None),
        (2, "BBB", 690, False),
        (3, "AAA", 6 * 1440 + 720, False),
    ]
    assert legs[1].prev_arr_delay_min == Decimal("25.00")


def test_weekly_change_needs_the_week_before(spark):
    instant = lambda day: dt.datetime(2024, 3, day, 12)
    rows = [("A", instant(4), 10), ("A", instant(10), 20), ("A", instant(11), 0), ("A", instant(25), 6), ("A", None, 1), (None, instant(4), 2)]
    causes = "carrier_delay_min weather_delay_min nas_delay_min security_delay_min late_aircraft_min".split()
    frame = spark.createDataFrame(
        [(c, t, Decimal(d), *[None] * 5) for c, t, d in rows],
        "carrier_code string, flight_dttm_local timestamp_ntz, dep_delay_min decimal(12,2), "
        + ", ".join(f"{c} decimal(12,2)" for c in causes),
    )
    found = {(r.carrier_code, r.week_start): r for r in monitoring.carrier_delay_trend(frame).collect()}
    day = lambda d: dt.date(2024, 3, d)
    assert set(found) == {("A", day(4)), ("A", day(11)), ("A", day(25)), ("A", None), (None, day(4))}
    second = found["A", day(11)]
    assert (second.total_flights_change, second.avg_delay_mins_change, second.delayed_pct_change) == (-1, -15, -100)
    assert found["A", day(4)].total_flights_change is None and found["A", day(25)].total_flights_change is None


def test_alert_when_a_day_leaves_its_own_baseline(spark):
    rows = [(1, dt.datetime(2024, 3, d, 12), Decimal(m)) for d in (1, 2) for m in (0, 10) for _ in range(10)]
    rows += [(1, dt.datetime(2024, 3, 3, 12), Decimal(9))] * 36 + [(1, dt.datetime(2024, 4, 9), Decimal(50))] * 40
    frame = spark.createDataFrame(
        rows + [(1, None, Decimal(1)), (None, rows[0][1], Decimal(1))],
        "origin_airport_dk long, flight_dttm_local timestamp_ntz, dep_delay_min decimal(12,2)",
    )
    found = monitoring.origin_delay_alerts(frame).orderBy("flight_date").collect()
    assert [(r.flights, r.baseline_flights, r.alert) for r in found] == [
        (20, 0, False), (20, 20, False), (36, 40, True), (40, 0, False),
    ]
    # The baseline has mean 5 and deviation 5: (9 - 5) * 6 / 5.
    assert found[2].score == pytest.approx(4.8) and found[2].usual_delay_mins == 5
