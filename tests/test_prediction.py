"""Arrival delays foretold for made-up flights and for the given tables."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from flightlake.operators.prediction import predict_arrival_delay
from flightlake.plans import reports
from flightlake.plans.context import Layers

from .delivery import Delivery, line


def flights(spark, days: int):
    """Late flights lose 10 minutes on the way to BBB and none on the way to AAA."""
    d = Delivery(spark)
    for day in range(1, days + 1):
        date, lines = f"2024-03-{day:02}", []
        for i in range(40):
            delay, there = (i % 8) * 5, i % 2
            lost = 10 if there and delay else 0
            ends = {"origin": "AAA", "dest": "BBB"} if there else {"origin": "BBB", "dest": "AAA"}
            lines.append(line(day=date, delay=f"{delay}.00", arrdelayminutes=f"{delay + lost}.00", **ends))
        lines.append(line(day=date, arrdelayminutes=None))
        lines.append(line(day=date, cancelled="1.00", arrdelayminutes="5.00"))
        # Odd rows: nothing known but the outcome, and a delay that only the clock tells.
        nothing = dict.fromkeys(("reporting_airline", "distance", "crsdeptime", "depdelayminutes", "tail_number"))
        lines.append(line(day=date, origin=None, dest=None, arrdelayminutes="0.00") | nothing)
        clock = {"crsdeptime": "2350", "deptime": "0020", "depdelayminutes": None}
        lines.append(line(day=date, origin="BBB", dest="AAA", arrdelayminutes="30.00") | clock)
        d.add_file(f"ontime/{date}/a.csv.gz", lines)
    return Layers(d.inputs()).typed


def test_predictions_follow_history_and_not_the_outcomes_they_foretell(spark):
    typed = flights(spark, 11)
    rows = predict_arrival_delay(typed).collect()
    assert {r.flight_dt.day for r in rows} == {9, 10, 11} and len(rows) == 3 * 42
    assert all(r.predicted_min is not None and r.predicted_min >= 0 for r in rows)
    assert statistics.mean(abs(float(r.arr_delay_min) - r.predicted_min) for r in rows) < 3
    by_clock = [r.predicted_min for r in rows if r.record_no == 44]
    assert all(abs(p - 30) < 6 for p in by_clock)
    outcomes = ["arr_delay_min", "taxi_in_min", "carrier_delay_min", "weather_delay_min"]
    late = F.col("flight_dt") >= F.lit("2024-03-09").cast("date")
    changed = typed.withColumns({c: F.when(late, F.lit(999)).otherwise(F.col(c)).cast("decimal(12,2)") for c in outcomes})
    changed = changed.where(~late | F.col("record_no").isin([r.record_no for r in rows]))
    again = {(r.source_file, r.record_no): r.predicted_min for r in predict_arrival_delay(changed).collect()}
    assert again == pytest.approx({(r.source_file, r.record_no): r.predicted_min for r in rows})


def test_without_a_past_the_departure_delay_is_foretold(spark):
    typed = flights(spark, 1)
    rows = predict_arrival_delay(typed.where("record_no <= 8")).orderBy("record_no").collect()
    assert [r.predicted_min for r in rows] == [0, 5, 10, 15, 20, 25, 30, 35]
    assert predict_arrival_delay(typed.limit(0)).count() == 0


def test_error_is_at_most_half_of_foretelling_the_median(spark, sf001):
    found = reports.predict_arrival_delay(spark, sf001)
    first = found.agg(F.min("flight_dt")).first()[0]
    past = Layers.open(spark, sf001).typed.where("NOT cancelled").where(F.col("flight_dt") < F.lit(first))
    median = past.agg(F.median("arr_delay_min")).first()[0]
    error = lambda guess: F.avg(F.abs(F.col("arr_delay_min").cast("double") - guess))
    ours, plain = found.agg(error(F.col("predicted_min")), error(F.lit(float(median)))).first()
    assert ours <= plain / 2
