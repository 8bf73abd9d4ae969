"""Staging rules on made-up deliveries: headers, acceptance, typing, reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from flightlake.operators import ledger, staging
from flightlake.sources import landing as landing_src

from .delivery import HEADER, Delivery, line


@pytest.fixture(scope="module")
def delivery(spark):
    d = Delivery(spark)
    d.add_file("ontime/2024-03-05/good.csv.gz", [line(delay="1.505"), line(delay="-1.505", cancelled="1"), line()])
    # A byte-order mark, padding and mixed case in the header, in another column order.
    d.add_file(
        "ontime/2024-03-05/sub/padded.csv.gz",
        [line(cancelled="2"), line(cancelled=None)],
        header="\ufeff" + ", ".join(f" {c.title()} " for c in reversed(HEADER.split(","))),
    )
    d.add_file("ontime/2024-03-06/bad_value.csv.gz", [line(), line(distance="12,5"), line(taxiout="nan")])
    d.add_file("ontime/2024-03-06/bad_date.csv.gz", [line(day="2024-02-30"), line(day="03/15/2024")])
    d.add_file("ontime/2024-03-06/long.csv.gz", [line(), line()], n_fields=[24, 25])
    d.add_file("ontime/2024-03-07/missing.csv.gz", [line()], header=",".join(HEADER.split(",")[:-1]))
    d.add_file("ontime/2024-03-07/empty.csv.gz", [])
    d.add_file("ontime/2024-3-8/malformed.csv.gz", [line()])
    d.add_object("ontime/2024-03-05/_SUCCESS")
    d.add_object("ontime/2024-03-05/notes.csv")
    d.add_ledger("ontime/2024-03-05/good.csv.gz", status="error", message="earlier failure")
    return d.inputs()


def verdicts(inputs):
    rows = staging.file_verdicts(inputs.records, inputs.landing).collect()
    return {r["path"]: (r["accepted"], r["reason"]) for r in rows}


def test_discover_lists_flight_files_only(delivery):
    paths = {r["path"] for r in landing_src.discover_files(delivery.landing).collect()}
    assert "ontime/2024-03-05/_SUCCESS" not in paths and "ontime/2024-03-05/notes.csv" not in paths
    assert "ontime/2024-03-05/sub/padded.csv.gz" in paths
    with pytest.raises(landing_src.LandingError):
        landing_src.discover_files(delivery.landing, "2024-3-5")
    with pytest.raises(landing_src.LandingError):
        landing_src.discover_files(delivery.landing, "2024-02-30")


def test_header_contract(delivery):
    rows = {r["path"]: r for r in landing_src.header_contract(delivery.landing).collect()}
    padded = rows["ontime/2024-03-05/sub/padded.csv.gz"]
    assert padded["passed"] and padded["has_bom"] and padded["missing_columns"] == []
    missing = rows["ontime/2024-03-07/missing.csv.gz"]
    assert not missing["passed"] and missing["missing_columns"] == ["cancellationcode"]


def test_file_verdicts(delivery):
    v = verdicts(delivery)
    assert v["ontime/2024-03-05/good.csv.gz"] == (True, None)
    assert v["ontime/2024-03-05/sub/padded.csv.gz"] == (True, None)
    assert v["ontime/2024-03-06/bad_value.csv.gz"] == (False, "bad_value")
    assert v["ontime/2024-03-06/bad_date.csv.gz"] == (False, "bad_value")
    assert v["ontime/2024-03-06/long.csv.gz"] == (False, "long_line")
    assert v["ontime/2024-03-07/missing.csv.gz"] == (False, "missing_columns")
    assert v["ontime/2024-03-07/empty.csv.gz"] == (False, "no_rows")
    assert v["ontime/2024-3-8/malformed.csv.gz"] == (False, None)


def test_typing(delivery):
    rows = {
        (r["source_file"], r["record_no"]): r
        for r in staging.typed_flights(delivery.records, delivery.landing).collect()
    }
    assert len(rows) == 5
    good = "ontime/2024-03-05/good.csv.gz"
    assert rows[(good, 1)]["dep_delay_min"] == Decimal("1.51")
    assert rows[(good, 2)]["dep_delay_min"] == Decimal("-1.51")
    assert rows[(good, 2)]["cancelled"] is True
    assert rows[(good, 1)]["carrier_flight_number"] == "0101"
    assert rows[(good, 1)]["flight_dt"] == dt.date(2024, 3, 5) and rows[(good, 1)]["month"] == 3
    padded = "ontime/2024-03-05/sub/padded.csv.gz"
    assert rows[(padded, 1)]["cancelled"] is False
    assert rows[(padded, 2)]["cancelled"] is None


def test_invalid_values_and_quarantine(delivery):
    bad = {
        (r["source_file"], r["column_name"]): r
        for r in staging.invalid_values_by_file(delivery.records, delivery.landing).collect()
    }
    assert bad[("ontime/2024-03-06/bad_value.csv.gz", "distance")]["example"] == "12,5"
    assert bad[("ontime/2024-03-06/bad_value.csv.gz", "taxiout")]["first_record_no"] == 3
    assert bad[("ontime/2024-03-06/bad_date.csv.gz", "flightdate")]["bad_lines"] == 2
    assert bad[("ontime/2024-03-06/long.csv.gz", "_fields")]["example"] is None
    q = staging.quarantine_rejected_lines(delivery.records, delivery.landing).collect()
    by_file = {}
    for r in q:
        by_file.setdefault(r["source_file"], []).append(r)
    assert len(by_file["ontime/2024-03-06/bad_value.csv.gz"]) == 3
    assert sum(r["line_bad"] for r in by_file["ontime/2024-03-06/bad_value.csv.gz"]) == 2
    assert "ontime/2024-3-8/malformed.csv.gz" not in by_file


def test_dry_run_and_preview(delivery):
    rows = {r["path"]: r for r in staging.dry_run(delivery.records, delivery.landing, "2024-03-06").collect()}
    assert rows["ontime/2024-03-06/long.csv.gz"]["reason"] == "long_line"
    assert rows["ontime/2024-03-06/bad_value.csv.gz"]["date_warning"] is True
    preview = staging.source_preview(delivery.records, delivery.landing, "2024-03-05").collect()
    assert {r["line_count"] for r in preview if r["source_file"].endswith("good.csv.gz")} == {3}


def test_empty_files_and_pending(delivery):
    empty = [r["path"] for r in staging.reject_empty_files(delivery.records, delivery.landing).collect()]
    assert empty == ["ontime/2024-03-07/empty.csv.gz"]
    files = landing_src.discover_files(delivery.landing, "2024-03-05")
    pending = {r["path"]: r for r in ledger.pending_files(files, delivery.ledger).collect()}
    assert pending["ontime/2024-03-05/good.csv.gz"]["error_attempts"] == 1
    assert pending["ontime/2024-03-05/good.csv.gz"]["last_error"] == "earlier failure"
