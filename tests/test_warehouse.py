"""Storage promises: positions at any size, partitions that never vanish, recorded failures."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from flightlake import schemas as S
from flightlake.operators.sequence import with_position
from flightlake.plans import ingest, jobs
from flightlake.plans.context import Layers

from .delivery import Delivery, line
from .test_jobs import delivery, new_warehouse, staged_files


def test_positions_of_many_wide_rows(spark):
    wide = spark.range(60_000).select((F.col("id") * 7 + 3).alias("key"), F.repeat(F.lit("x"), 2000).alias("text"))
    placed = with_position(wide.repartition(13), "key", "place")
    found = placed.agg(F.count("*"), F.min("place"), F.max("place"), F.sum(F.abs(F.col("key") - 7 * F.col("place") + 4))).first()
    assert tuple(found) == (60_000, 1, 60_000, 0)


def seen_after_each_statement(spark, monkeypatch, look):
    """What a reader finds after every catalog statement from here on."""
    seen, run = [], type(spark).sql

    def watched(self, text, *args, **kwargs):
        result = run(self, text, *args, **kwargs)
        if text.startswith(("CREATE", "ALTER", "DROP")):
            seen.append(look())
        return result

    monkeypatch.setattr(type(spark), "sql", watched)
    return seen


def test_readers_see_a_rebuilt_mart_change_at_once(spark, delivery, monkeypatch):
    wh, lay = new_warehouse(spark), Layers(delivery)
    built = jobs.build_layer(wh, lay, S.DELAY_MART_TABLE)
    earlier, rows = built.first().processed_dttm, built.count()
    name = wh.table_name(S.DELAY_MART_TABLE)
    assert len(wh.partition_values(S.DELAY_MART_TABLE)) > 1

    def look():
        found = spark.table(name).groupBy("processed_dttm").count().collect()
        return tuple((r["processed_dttm"] > earlier, r["count"]) for r in found)

    # The new mart lacks one date, which must go with the rest.
    last = built.agg(F.max("flight_date")).first()[0]
    newer = built.where(F.col("flight_date") < F.lit(last)).withColumn("processed_dttm", F.current_timestamp())
    left = newer.count()
    with monkeypatch.context() as patched:
        seen = seen_after_each_statement(spark, patched, look)
        wh.replace(S.DELAY_MART_TABLE, newer)
    assert set(seen) == {((False, rows),), ((True, left),)} and len(seen) <= 4


def test_merged_dates_have_few_files_and_others_keep_theirs(spark, delivery):
    wh, lay = new_warehouse(spark), Layers(delivery)
    jobs.merge_batch(wh, lay, "2024-03-06")

    def files():
        stored = wh.read_stored(S.PERFORMED_TABLE).select("event_date", F.input_file_name().alias("file")).distinct()
        return {str(r["event_date"]): r["files"] for r in stored.groupBy("event_date").agg(F.collect_list("file").alias("files")).collect()}

    before, first = files(), wh.partition_values(S.PERFORMED_TABLE)[0]
    rows = wh.read(S.PERFORMED_TABLE).where(F.to_date("flight_dttm_local") == F.lit(first).cast("date"))
    wh.swap_partitions(S.PERFORMED_TABLE, rows.repartition(16), [first])
    after = files()
    assert [d for d in before if before[d] != after[d]] == [first] and len(after[first]) == 1


def test_rows_without_a_date_are_a_partition_of_their_own(spark, delivery):
    wh, lay = new_warehouse(spark), Layers(delivery)
    facts = lay.performed_from(lay.typed)
    undated = facts.limit(1).withColumn("flight_dttm_local", F.lit(None).cast("timestamp_ntz"))
    wh.replace(S.PERFORMED_TABLE, facts.unionByName(undated))
    assert None in wh.partition_values(S.PERFORMED_TABLE)
    assert wh.read(S.PERFORMED_TABLE).where("flight_dttm_local IS NULL").count() == 1
    wh.swap_partitions(S.PERFORMED_TABLE, facts.limit(0), [None])
    assert wh.read(S.PERFORMED_TABLE).count() == facts.count()


def test_many_files_are_few_pieces_and_one_can_still_be_replaced(spark, monkeypatch):
    d = Delivery(spark)
    paths = [d.add_file(f"ontime/2024-03-05/{i}.csv.gz", [line(dep="0830"), line(dep="0930")]) for i in range(6)]
    wh, records = new_warehouse(spark), d.inputs().records
    ingest.stage_files(wh, records.where("record_no = 1"), paths[:4], 1, d.arrived)
    ingest.stage_files(wh, records, paths[4:5], 5, d.arrived)
    ingest.stage_files(wh, records, paths[5:], 6, d.arrived)
    rows = wh.read(S.STAGING_RAW_TABLE).collect()

    def pieces():
        return len(wh._partitions(S.STAGING_RAW_TABLE))

    def look():
        return wh.read(S.STAGING_RAW_TABLE).count()

    assert pieces() == 3 and len(rows) == 8
    with monkeypatch.context() as patched:
        seen = seen_after_each_statement(spark, patched, look)
        assert wh.compact() == 3
    assert set(seen) == {8} and pieces() == 1 and wh.compact() == 0
    assert sorted(wh.read(S.STAGING_RAW_TABLE).collect()) == sorted(rows)
    ingest.stage_files(wh, records, paths[:1], 7, d.arrived)
    assert staged_files(wh) == dict(zip(paths, [2, 1, 1, 1, 2, 2]))


def test_files_stored_apart_are_written_together_and_merged(spark):
    d = Delivery(spark)
    paths = [d.add_file(f"ontime/2024-03-05/{i}.csv.gz", [line(dep="0830"), line(dep="0930")]) for i in range(8)]
    records, jobs_run = d.inputs().records, []
    for count in (2, 8):
        wh = new_warehouse(spark)
        spark.sparkContext.setJobGroup(f"apart-{count}", "stage files apart")
        ingest.stage_files(wh, records, paths[:count], 1, d.arrived, apart=True)
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"apart-{count}")))
        assert len(wh._partitions(S.STAGING_RAW_TABLE)) == count
    assert jobs_run[0] == jobs_run[1] > 0
    # One of the files is loaded anew before the merge, another one after it.
    ingest.stage_files(wh, records.where("record_no = 1"), paths[3:4], 9, d.arrived)
    assert wh.compact() == 8 and len(wh._partitions(S.STAGING_RAW_TABLE)) == 1
    ingest.stage_files(wh, records.where("record_no = 2"), paths[5:6], 10, d.arrived)
    assert staged_files(wh) == dict(zip(paths, [2, 2, 2, 1, 2, 1, 2, 2]))


def test_a_failed_write_is_recorded_and_retried(spark, delivery, monkeypatch):
    wh, lay = new_warehouse(spark, delivery), Layers(delivery)

    def full_disk(*args):
        raise OSError("no space left " * 200)

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "stage_files", full_disk)
        failed = ingest.ingest_day(wh, delivery, lay.airports, "2024-03-06", check=False)
    assert failed.stopped and failed.loaded == [] and staged_files(wh) == {}
    record = wh.read(S.LEDGER_TABLE).collect()
    assert [(r.status, r.rows_loaded, len(r.error_message)) for r in record] == [("error", 0, 1000)]
    assert ingest.ingest_day(wh, delivery, lay.airports, "2024-03-06", check=False).loaded == ["ontime/2024-03-06/e.csv.gz"]
    assert staged_files(wh) == {"ontime/2024-03-06/e.csv.gz": 1}


def test_facts_carry_the_keys_of_the_loaded_dimension(spark):
    d = Delivery(spark)
    d.add_file("ontime/2024-03-05/a.csv.gz", [line(dep="0830")])
    inputs = d.inputs()
    wh = new_warehouse(spark, inputs)
    jobs.load_airports(wh, Layers(inputs))
    # A newer directory file has one more airport in front, which would shift all keys.
    first = inputs.airport_directory.limit(1).withColumns({"id": F.lit("1"), "iata_code": F.lit("CCC")})
    inputs = dataclasses.replace(inputs, airport_directory=inputs.airport_directory.union(first))
    jobs.refresh_warehouse(wh, Layers(inputs), "2024-03-05", f"{wh.prefix}consumer")
    fact, airports = wh.read(S.PERFORMED_TABLE).first(), wh.read(S.AIRPORTS_TABLE)
    assert fact.origin_airport_dk == airports.where("iata_code = 'AAA'").first().airport_dk == 1


def test_rejected_and_empty_files_leave_their_records(spark):
    d = Delivery(spark)
    d.add_file("ontime/2024-03-05/bad.csv.gz", [line(distance="12,5"), line()])
    d.add_file("ontime/2024-03-05/empty.csv.gz", [])
    inputs = d.inputs()
    wh = new_warehouse(spark, inputs)
    kept = ingest.quarantine_lines(wh, inputs)
    assert sorted((r.record_no, r.line_bad) for r in kept.collect()) == [(1, True), (2, False)]
    assert [r.path for r in ingest.record_empty_files(wh, inputs).collect()] == ["ontime/2024-03-05/empty.csv.gz"]
    record = wh.read(S.LEDGER_TABLE).first()
    assert (record.source_file, record.status, record.rows_loaded) == ("ontime/2024-03-05/empty.csv.gz", "error", 0)


@pytest.mark.parametrize("logical, rows", [(S.PERFORMED_TABLE, 6), (S.DELAY_MART_TABLE, 5), (S.CANCEL_MART_TABLE, 1)])
def test_a_built_layer_is_the_table_it_wrote(spark, delivery, logical, rows):
    wh = new_warehouse(spark)
    assert jobs.build_layer(wh, Layers(delivery), logical).count() == wh.read(logical).count() == rows
