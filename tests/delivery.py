"""Builds small made-up deliveries (landing listing, lines, ledger, airports, zones).

All values are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from flightlake.schemas import LEDGER_SCHEMA, RAW_FLIGHT_COLUMNS
from flightlake.sources.inputs import Inputs

HEADER = ",".join(c.upper() for c in RAW_FLIGHT_COLUMNS)

RECORD_DDL = (
    "source_file string, record_no int, "
    + ", ".join(f"{c} string" for c in RAW_FLIGHT_COLUMNS)
    + ", n_fields bigint, extra_fields string"
)
LANDING_DDL = "path string, size_bytes bigint, modified_at timestamp, header_line string"
AIRPORT_COLUMNS = [
    "id", "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft", "continent", "iso_country",
    "iso_region", "municipality", "scheduled_service", "icao_code", "iata_code", "gps_code", "local_code",
    "home_link", "wikipedia_link", "keywords",
]


def line(day="2024-03-05", origin="AAA", dest="BBB", dep="0830", delay="0.00", cancelled="0.00", **over):
    """A raw line as a dict of the 24 flight columns (all text)."""
    values = {c: None for c in RAW_FLIGHT_COLUMNS}
    values.update(
        flightdate=day,
        reporting_airline="QQ",
        tail_number="N1QQ",
        flight_number_reporting_airline="0101",
        origin=origin,
        dest=dest,
        distance="612.00",
        crsdeptime=dep,
        depdelayminutes=delay,
        cancelled=cancelled,
    )
    values.update(over)
    return values


class Delivery:
    """Accumulates files and ledger records, then exposes them as Inputs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.landing = []
        self.records = []
        self.ledger = []
        self.arrived = dt.datetime(2024, 3, 6, 7, 0)

    def add_file(self, path, lines, header=HEADER, n_fields=None):
        self.landing.append((path, 1000, self.arrived, header))
        self.arrived += dt.timedelta(minutes=5)
        width = len(header.split(",")) if header else 24
        for i, values in enumerate(lines, start=1):
            nf = n_fields[i - 1] if n_fields else width
            row = [path, i] + [values[c] for c in RAW_FLIGHT_COLUMNS] + [nf, None]
            self.records.append(tuple(row))
        return path

    def add_object(self, path):
        self.landing.append((path, 10, self.arrived, None))

    def add_ledger(self, path, status="success", rows=1, message=None, at=None):
        at = at or dt.datetime(2024, 3, 7, 6, 0)
        self.ledger.append(
            (len(self.ledger) + 1, "stg_flights_raw", path, dt.date(2024, 3, 5), rows, status, message, at, at)
        )

    def inputs(self) -> Inputs:
        s = self.spark
        airports = [
            ("10", "KAAA", "large_airport", "Alpha Field", "40.1", "-73.2", "12", "NA", "US", "US-NY", "Alpha",
             "yes", "KAAA", "AAA", None, None, None, None, None),
            ("11", "KBBB", "medium_airport", "Bravo", "34.0", "-118.4", "100", "NA", "US", "US-CA", "Bravo",
             "yes", "KBBB", "BBB", None, None, None, None, None),
        ]
        return Inputs(
            records=s.createDataFrame(self.records, RECORD_DDL),
            landing=s.createDataFrame(self.landing, LANDING_DDL),
            ledger=s.createDataFrame(self.ledger, LEDGER_SCHEMA),
            airport_directory=s.createDataFrame(airports, ", ".join(f"{c} string" for c in AIRPORT_COLUMNS)),
            airport_zones=s.createDataFrame(
                [("AAA", "America/New_York"), ("BBB", "America/Los_Angeles")], "iata_code string, timezone string"
            ),
        )
