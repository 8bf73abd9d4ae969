"""Warehouse jobs on made-up deliveries: exactly-once loading, retries, merges, repairs."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from flightlake import schemas as S
from flightlake.operators import dimensions, marts
from flightlake.plans import build, ingest, jobs
from flightlake.plans.context import Layers
from flightlake.plans.warehouse import Warehouse
from flightlake.session import run_dir

from .delivery import Delivery, line


def new_warehouse(spark, inputs=None) -> Warehouse:
    wh = Warehouse(spark, run_dir(spark, "test"), prefix=f"t{uuid.uuid4().hex[:8]}_")
    wh.create_missing()
    if inputs is not None:
        wh.append(S.LEDGER_TABLE, inputs.ledger)
    return wh


@pytest.fixture(scope="module")
def delivery(spark):
    d = Delivery(spark)
    d.add_file("ontime/2024-03-05/a.csv.gz", [line(dep="0830"), line(dep="0915", delay="20.00"), line(dep="0915", delay="20.00")])
    d.add_file("ontime/2024-03-05/b.csv.gz", [line(dep="1000", cancelled="1.00", cancellationcode="B")])
    d.add_file("ontime/2024-03-05/c.csv.gz", [line(distance="12,5")])
    d.add_file("ontime/2024-03-05/d.csv.gz", [line(dep="1100")])
    d.add_file("ontime/2024-03-06/e.csv.gz", [line(day="2024-03-06", dep="0700")])
    d.add_file("ontime/2024-03-07/f.csv.gz", [line(day="2024-03-07", dep="0700", delay="5.00")])
    return d.inputs()


def staged_files(wh):
    return {r[0]: r[1] for r in wh.read(S.STAGING_RAW_TABLE).groupBy("source_file").count().collect()}


def test_ingest_stops_at_first_rejected_file_and_reruns_write_nothing(spark, delivery):
    wh = new_warehouse(spark, delivery)
    lay = Layers(delivery)
    first = ingest.ingest_day(wh, delivery, lay.airports, "2024-03-05")
    assert first.loaded == ["ontime/2024-03-05/a.csv.gz", "ontime/2024-03-05/b.csv.gz"]
    assert first.failed == "ontime/2024-03-05/c.csv.gz" and first.reason == "bad_value"
    assert staged_files(wh) == {"ontime/2024-03-05/a.csv.gz": 3, "ontime/2024-03-05/b.csv.gz": 1}
    led = wh.read(S.LEDGER_TABLE)
    assert led.filter("status = 'error'").first()["rows_loaded"] == 0
    ids = [r[0] for r in wh.read(S.STAGING_RAW_TABLE).select("flight_raw_id").collect()]
    assert len(ids) == len(set(ids))
    second = ingest.ingest_day(wh, delivery, lay.airports, "2024-03-05")
    assert second.loaded == [] and set(second.skipped) == set(first.loaded)
    assert staged_files(wh) == {"ontime/2024-03-05/a.csv.gz": 3, "ontime/2024-03-05/b.csv.gz": 1}
    assert led.filter("status = 'success'").count() == 2


@pytest.mark.parametrize("broken, kept", [("a", []), ("b", ["a"])])
def test_failed_write_keeps_earlier_files_and_is_recorded_for_its_own(spark, broken, kept):
    d = Delivery(spark)
    paths = {n: d.add_file(f"ontime/2024-03-05/{n}.csv.gz", [line(), line(dep="0915")]) for n in "abc"}
    good, bad = d.inputs(), d.inputs()
    wh, lay = new_warehouse(spark), Layers(good)
    breaks = (F.col("source_file") == paths[broken]) & (F.col("record_no") == 2)
    text = F.when(breaks, F.raise_error(F.lit("no room left " * 100))).otherwise(F.col("tail_number"))
    records = bad.records.withColumn("tail_number", text.cast("string"))
    first = ingest.ingest_day(wh, dataclasses.replace(bad, records=records), lay.airports, "2024-03-05")
    assert first.loaded == [paths[n] for n in kept] and first.failed == paths[broken]
    assert staged_files(wh) == {paths[n]: 2 for n in kept}
    error = wh.read(S.LEDGER_TABLE).filter("status = 'error'").collect()
    assert [(r["source_file"], r["rows_loaded"], len(r["error_message"])) for r in error] == [(paths[broken], 0, 1000)]
    second = ingest.ingest_day(wh, good, lay.airports, "2024-03-05")
    assert not second.stopped and staged_files(wh) == {path: 2 for path in paths.values()}
    done = wh.read(S.LEDGER_TABLE).filter("status = 'success'")
    assert sorted(r["source_file"] for r in done.collect()) == sorted(paths.values())
    assert wh.read(S.LEDGER_TABLE).select("id").distinct().count() == 4


def test_empty_or_malformed_folder_fails_before_writing(spark, delivery):
    wh = new_warehouse(spark, delivery)
    lay = Layers(delivery)
    from flightlake.sources.landing import LandingError

    with pytest.raises(LandingError):
        ingest.ingest_day(wh, delivery, lay.airports, "2024-04-01")
    with pytest.raises(LandingError):
        ingest.ingest_day(wh, delivery, lay.airports, "2024-3-5")
    assert wh.read(S.LEDGER_TABLE).count() == 0


def test_retry_after_crash_leaves_one_copy(spark, delivery):
    wh = new_warehouse(spark, delivery)
    lay = Layers(delivery)
    # The crash: a's rows are written, its success record is not.
    ingest.stage_files(wh, delivery.records, ["ontime/2024-03-05/a.csv.gz"], 1, dt.datetime(2024, 3, 6))
    ingest.ingest_day(wh, delivery, lay.airports, "2024-03-05")
    assert staged_files(wh)["ontime/2024-03-05/a.csv.gz"] == 3
    succ = wh.read(S.LEDGER_TABLE).filter("status = 'success'").groupBy("source_file").count().collect()
    assert all(r["count"] == 1 for r in succ)


def test_backfill_stops_at_first_failing_date(spark, delivery):
    wh = new_warehouse(spark, delivery)
    lay = Layers(delivery)
    results = ingest.backfill(wh, delivery, lay.airports, ["2024-03-05", "2024-03-06"])
    assert len(results) == 1 and results[0].stopped
    assert "ontime/2024-03-06/e.csv.gz" not in staged_files(wh)


def test_airports_load_once_and_zones_replace(spark, delivery):
    wh = new_warehouse(spark)
    lay = Layers(delivery)
    assert jobs.load_airports(wh, lay) == "loaded"
    assert jobs.load_airports(wh, lay) == "skipped"
    keys = sorted(r["airport_dk"] for r in wh.read(S.AIRPORTS_TABLE).collect())
    assert keys == [1, 2]
    jobs.reload_timezones(wh, lay)
    assert jobs.reload_timezones(wh, lay).count() == 2


def test_merge_replaces_matching_keys_and_is_idempotent(spark, delivery):
    wh = new_warehouse(spark)
    lay = Layers(delivery)
    jobs.merge_batch(wh, lay, "2024-03-06")
    once = sorted(tuple(r) for r in wh.read(S.PERFORMED_TABLE).drop("processed_dttm").collect())
    full = sorted(tuple(r) for r in lay.performed.drop("processed_dttm").collect())
    assert once == full
    batch = lay.performed_from(lay.typed_for_folders(lambda c: c >= F.lit("2024-03-06").cast("date")))
    build.merge_into(wh, S.PERFORMED_TABLE, batch)
    twice = sorted(tuple(r) for r in wh.read(S.PERFORMED_TABLE).drop("processed_dttm").collect())
    assert twice == once


def test_range_repair_only_touches_its_dates(spark, delivery):
    wh = new_warehouse(spark)
    lay = Layers(delivery)
    out = jobs.rebuild_facts_range(wh, lay, "2024-03-06", "2024-03-06")
    assert {r[0].date() for r in out.select("flight_dttm_local").collect()} == {dt.date(2024, 3, 6)}
    all_rows = wh.read(S.PERFORMED_TABLE).count()
    assert all_rows == lay.performed.count()


def test_incremental_mart_refresh_matches_full_rebuild(spark, delivery):
    wh = new_warehouse(spark)
    lay = Layers(delivery)
    got = jobs.refresh_marts_incremental(wh, lay, "2024-03-06").drop("processed_dttm")
    want = marts.flight_delays(lay.performed).drop("processed_dttm")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_published_views_follow_rebuilds(spark, delivery):
    wh = new_warehouse(spark)
    lay = Layers(delivery)
    db = f"{wh.prefix}consumer"
    counts = {r["name"]: r["published_rows"] for r in jobs.build_and_publish(wh, lay, db).collect()}
    assert counts["flight_delays"] == wh.read(S.DELAY_MART_TABLE).count()
    wh.replace(S.DELAY_MART_TABLE, wh.read(S.DELAY_MART_TABLE).limit(1))
    assert spark.table(f"{db}.flight_delays").count() == 1


def test_layer_tables_are_created_once(spark):
    wh = new_warehouse(spark)
    first = jobs.layer_tables(wh).collect()
    assert {r["table_name"] for r in first} == set(S.LAYER_SCHEMAS)
    assert jobs.layer_tables(wh).collect() == first


def test_refresh_warehouse_runs_every_layer_when_gates_pass(spark):
    d = Delivery(spark)
    d.add_file("ontime/2024-03-05/a.csv.gz", [line(dep="0830"), line(dep="0915", delay="20.00", flight_number_reporting_airline="0202")])
    d.add_file("ontime/2024-03-05/b.csv.gz", [line(dep="1000", cancelled="1.00", cancellationcode="B", flight_number_reporting_airline="0303")])
    inputs = d.inputs()
    wh = new_warehouse(spark, inputs)
    lay = Layers(inputs)
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_warehouse(wh, lay, "2024-03-05", f"{wh.prefix}consumer").collect()}
    assert counts["stg.flights_raw"] == 3 and counts["stg.airports"] == 2
    assert counts["dds.flights_performed"] == 2 and counts["dds.flights_cancelled"] == 1
    assert counts["dm.flight_delays"] == 2 and counts["dm.flight_cancellations"] == 1
    assert counts["dds.airports_timezones"] == 2
    # Two staging successes plus one success per fact flow and file.
    assert counts["meta.etl_load_log"] == 2 + 4
    assert spark.table(f"{wh.prefix}consumer.flight_delays").count() == 2
    # A second run for the same folder builds nothing twice.
    again = {r["table_name"]: r["row_count"] for r in jobs.refresh_warehouse(wh, lay, "2024-03-05", f"{wh.prefix}consumer").collect()}
    assert again["dds.flights_performed"] == 2 and again["stg.flights_raw"] == 3


def test_merged_airports_keep_their_keys(spark, delivery):
    wh, lay = new_warehouse(spark), Layers(delivery)
    jobs.load_airports(wh, lay)
    keys = {r["airport_id"]: r["airport_dk"] for r in wh.read(S.AIRPORTS_TABLE).collect()}
    old = delivery.airport_directory
    renamed = old.filter("id = '10'").withColumn("name", F.lit("Alpha International"))
    new = old.filter("id = '11'").withColumn("id", F.explode(F.array(F.lit("9"), F.lit("300"), F.lit("20"))))
    merged = {r["airport_id"]: r for r in jobs.merge_airports(wh, renamed.unionByName(new)).collect()}
    assert {i: r["change"] for i, r in merged.items()} == {
        10: "updated", 11: "missing", 9: "inserted", 20: "inserted", 300: "inserted"
    }
    assert {i: r["airport_dk"] for i, r in merged.items()} == {**keys, 9: 3, 20: 4, 300: 5}
    assert merged[10]["name"] == "Alpha International" and merged[11]["name"] == "Bravo"
    table = wh.read(S.AIRPORTS_TABLE).orderBy("airport_dk").collect()
    again = jobs.merge_airports(wh, renamed.unionByName(new))
    assert {r["change"] for r in again.collect()} == {"unchanged", "missing"}
    assert wh.read(S.AIRPORTS_TABLE).orderBy("airport_dk").collect() == table
    for wrong in (renamed.withColumn("elevation_ft", F.lit("12x")), renamed.unionByName(renamed)):
        with pytest.raises(dimensions.AirportLoadError):
            jobs.merge_airports(wh, wrong)
    assert wh.read(S.AIRPORTS_TABLE).orderBy("airport_dk").collect() == table
