"""Streams over landed line objects: each file once, restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from flightlake import schemas as S
from flightlake.plans.context import Layers
from flightlake.plans.warehouse import Warehouse
from flightlake.session import run_dir
from flightlake.streaming import landing_stream as ls

from .delivery import Delivery, line


def build_delivery(spark):
    d = Delivery(spark)
    d.add_file("ontime/2024-03-05/a.csv.gz", [line(dep="0830"), line(dep="0915", delay="20.00")])
    late = line(day="2024-03-06", dep="1000", delay="5.00")
    d.add_file("ontime/2024-03-06/b.csv.gz", [late, line(day="2024-03-06", dep=None, delay="5.00")])
    d.add_file("ontime/2024-03-06/c.csv.gz", [line(distance="12,5")])
    d.add_file("ontime/2024-03-07/d.csv.gz", [line(day="2024-03-04", dep="0700", cancelled="1", cancellationcode="A")])
    return d.inputs()


def land(inputs, landing_dir, paths):
    """Writes the lines of the given files as one Parquet object each."""
    rec = inputs.records.filter(F.col("source_file").isin(paths)).select(*ls.RECORD_SCHEMA.fieldNames())
    rec.repartition("source_file").write.mode("append").partitionBy("source_file").parquet(landing_dir)


def test_staging_stream_restarts_without_duplicates(spark):
    inputs = build_delivery(spark)
    root = run_dir(spark, "stream-test")
    wh = Warehouse(spark, root, prefix=f"s{uuid.uuid4().hex[:8]}_")
    wh.create_missing()
    landing_dir, ckpt = f"{root}/landing", f"{root}/_checkpoint"
    land(inputs, landing_dir, ["ontime/2024-03-05/a.csv.gz", "ontime/2024-03-06/c.csv.gz"])
    ls.start_staging_stream(spark, wh, landing_dir, inputs.landing, ckpt, 1).awaitTermination()
    land(inputs, landing_dir, ["ontime/2024-03-06/b.csv.gz", "ontime/2024-03-07/d.csv.gz"])
    ls.start_staging_stream(spark, wh, landing_dir, inputs.landing, ckpt, 1).awaitTermination()
    # A third start finds nothing new.
    ls.start_staging_stream(spark, wh, landing_dir, inputs.landing, ckpt, 1).awaitTermination()
    staged = {r[0]: r[1] for r in wh.read(S.STAGING_RAW_TABLE).groupBy("source_file").count().collect()}
    assert staged == {"ontime/2024-03-05/a.csv.gz": 2, "ontime/2024-03-06/b.csv.gz": 2, "ontime/2024-03-07/d.csv.gz": 1}
    led = wh.read(S.LEDGER_TABLE)
    succ = {r[0]: r[1] for r in led.filter("status = 'success'").groupBy("source_file").count().collect()}
    assert set(succ.values()) == {1} and len(succ) == 3
    assert led.filter("status = 'error'").first()["source_file"] == "ontime/2024-03-06/c.csv.gz"


def test_partial_aggregates_equal_batch_answer(spark):
    inputs = build_delivery(spark)
    lay = Layers(inputs)
    root = run_dir(spark, "partials-test")
    landing_dir, out = f"{root}/landing", f"{root}/partials"
    land(inputs, landing_dir, ["ontime/2024-03-05/a.csv.gz", "ontime/2024-03-06/b.csv.gz"])
    partial = ls.hourly_delay_partials(inputs.landing, lay.airports, lay.zones)
    ls.start_partial_stream(spark, landing_dir, partial, out, f"{root}/_ck", 1).awaitTermination()
    # A late file for an earlier day arrives after the first run.
    land(inputs, landing_dir, ["ontime/2024-03-07/d.csv.gz", "ontime/2024-03-06/c.csv.gz"])
    ls.start_partial_stream(spark, landing_dir, partial, out, f"{root}/_ck", 1).awaitTermination()
    got = list(tuple(r) for r in ls.hourly_delays_result(spark, out).collect())
    perf = lay.performed
    # New York is five hours behind UTC; the flight without a scheduled time keeps a NULL hour.
    hour = lambda day, h: dt.datetime(2024, 3, day, h)
    want = [(None, 1, 1), (hour(5, 13), 1, 0), (hour(5, 14), 1, 1), (hour(6, 15), 1, 1)]
    assert sorted(((g[0], g[3], g[4]) for g in got), key=str) == sorted(want, key=str)
    assert sum(g[3] for g in got) == perf.count()
    canc = ls.daily_cancellation_partials(inputs.landing, lay.airports, lay.zones)
    ls.start_partial_stream(spark, landing_dir, canc, f"{root}/cancels", f"{root}/_ck2", 2).awaitTermination()
    rows = ls.daily_cancellations_result(spark, f"{root}/cancels").collect()
    assert sum(r["cancelled_flights"] for r in rows) == lay.cancelled.count() == 1


def many_files(spark):
    """Ten small files, one flight each; every other flight is cancelled."""
    d = Delivery(spark)
    for i in range(10):
        over = {"cancelled": "1", "cancellationcode": "A"} if i % 2 else {}
        d.add_file(f"ontime/2024-03-05/{i}.csv.gz", [line(dep="0830", delay="6.00", **over)])
    inputs, root = d.inputs(), run_dir(spark, "many-test")
    land(inputs, f"{root}/landing", [row[0] for row in d.landing])
    return inputs, root


def batches(query):
    query.awaitTermination()
    return sum(p.numInputRows > 0 for p in query.recentProgress)


def test_a_backlog_of_small_files_is_staged_in_one_batch(spark):
    inputs, root = many_files(spark)
    wh = Warehouse(spark, root, prefix=f"s{uuid.uuid4().hex[:8]}_")
    wh.create_missing()
    assert batches(ls.start_staging_stream(spark, wh, f"{root}/landing", inputs.landing, f"{root}/_ck")) == 1
    assert wh.read(S.STAGING_RAW_TABLE).select("source_file").distinct().count() == 10
    assert wh.read(S.LEDGER_TABLE).where("status = 'success'").count() == 10


def test_hourly_delays_do_not_depend_on_the_volume_of_a_batch(spark, monkeypatch):
    inputs, root = many_files(spark)
    lay = Layers(inputs)
    partial = ls.hourly_delay_partials(inputs.landing, lay.airports, lay.zones)
    for volume, expected in ((ls.BATCH_BYTES, 1), (1, 10)):
        monkeypatch.setattr(ls, "BATCH_BYTES", volume)
        out = f"{root}/hourly-{volume}"
        query = ls.start_partial_stream(spark, f"{root}/landing", partial, out, f"{root}/_ck-{volume}")
        assert batches(query) == expected
        rows = ls.hourly_delays_result(spark, out).collect()
        found = [(r.window_start, r.total_flights, r.total_delayed_flights, float(r.avg_delay_mins)) for r in rows]
        assert found == [(dt.datetime(2024, 3, 5, 13), 5, 5, 6.0)]


def test_a_backlog_of_cancellations_is_counted_in_one_batch(spark):
    inputs, root = many_files(spark)
    lay = Layers(inputs)
    partial = ls.daily_cancellation_partials(inputs.landing, lay.airports, lay.zones)
    assert batches(ls.start_partial_stream(spark, f"{root}/landing", partial, f"{root}/out", f"{root}/_ck")) == 1
    rows = ls.daily_cancellations_result(spark, f"{root}/out").collect()
    assert [(r.flight_date, r.cancellation_code, r.cancelled_flights) for r in rows] == [(dt.date(2024, 3, 5), "A", 5)]
