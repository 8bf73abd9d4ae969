"""Queries over a small made-up delivery, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flightlake.plans import reports as R

from .delivery import Delivery, line


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = Delivery(spark)
    number = lambda n: {"flight_number_reporting_airline": n}
    d.add_file(
        "ontime/2024-03-05/a.csv.gz",
        [
            line(dep="0830", **number("1")),
            line(dep="0915", delay="20.00", dest="XXX", **number("2")),
            line(dep=None, **number("3")),
            line(dep="1000", cancelled="1", cancellationcode="B", **number("4")),
        ],
    )
    d.add_file("ontime/2024-03-05/b.csv.gz", [line(distance="12,5")])
    d.add_file("ontime/2024-03-05/c.csv.gz", [line()])
    d.add_file("ontime/2024-03-06/d.csv.gz", [line(day="2024-03-06", dep="2400"), line(day="2024-03-04", dep="0700")])
    d.add_ledger("ontime/2024-03-05/a.csv.gz", rows=4)
    d.add_ledger("ontime/2024-03-06/d.csv.gz", rows=1)
    inputs, path = d.inputs(), str(tmp_path_factory.mktemp("delivery"))
    tables = {
        "flight_records": inputs.records,
        "landing_files": inputs.landing,
        "load_ledger": inputs.ledger,
        "airport_directory": inputs.airport_directory,
        "airport_zones": inputs.airport_zones,
    }
    for name, frame in tables.items():
        frame.write.parquet(f"{path}/{name}.parquet")
    return path


def test_departure_instants(spark, folder):
    rows = R.departure_instants(spark, folder).where("source_file not like '%c.csv.gz'").collect()
    found = {(r.source_file[-8], r.record_no): (r.sched_instant_utc, r.dep_instant_utc) for r in rows}
    at = lambda day, hour, minute=0: dt.datetime(2024, 3, day, hour, minute)
    assert found == {
        ("a", 1): (at(5, 13, 30), at(5, 13, 30)),
        ("a", 2): (at(5, 14, 15), at(5, 14, 35)),
        ("a", 3): (None, None),
        ("a", 4): (at(5, 15), at(5, 15)),
        ("d", 1): (at(7, 5), at(7, 5)),
        ("d", 2): (at(4, 12), at(4, 12)),
    }


def test_layer_row_counts(spark, folder):
    counts = {r.table_name: r.rows_cnt for r in R.layer_row_counts(spark, folder).collect()}
    assert counts == {
        "stg.flights_raw": 7,
        "stg.airports": 2,
        "meta.etl_load_log": 2,
        "dds.airports_timezones": 2,
        "dds.flights_performed": 6,
        "dds.flights_cancelled": 1,
        # Flights 1 of a and of c leave in the same hour on the same route.
        "dm.flight_delays": 5,
        "dm.flight_cancellations": 1,
    }


def test_load_outcomes(spark, folder):
    found = {r["result"]: r.files for r in R.load_outcomes(spark, folder, "2024-03-05").collect()}
    assert found == {"skipped": 1, "failed": 1, "not_reached": 1}


def test_watermark_batch_starts_after_the_latest_date_before_it(spark, folder):
    # Before folder 2024-03-06 the latest performed flight left on 2024-03-05.
    rows = R.watermark_batch(spark, folder, "2024-03-06").collect()
    assert [(r.source_file[-8], r.record_no) for r in rows] == [("d", 1)]


def test_gates(spark, folder):
    assert all(r.passed for r in R.check_airports(spark, folder).collect())
    nulls = {(r.fact, r.column_name): r.null_rows for r in R.check_fact_keys_not_null(spark, folder).collect()}
    assert len(nulls) == 6 and sum(nulls.values()) == 1
    assert next(column for (_, column), n in nulls.items() if n) == "flight_dttm_local"
    report = R.check_staging(spark, folder).collect()
    failed = {r.check for r in report if not r.passed and r.severity == "error"}
    assert len(failed) == 1 and any("ledger" in c or "load" in c for c in failed)
    assert any(not r.passed and r.severity == "warning" for r in report)
