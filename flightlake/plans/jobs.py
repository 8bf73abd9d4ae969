"""Warehouse jobs: each takes a ``Warehouse`` and the delivery's ``Layers``.

These are the writing counterparts of ``plans.reports``: they create and
load layer tables, merge and repair facts, refresh and publish marts, and
run the whole refresh with a gate between layers.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake import schemas as S
from flightlake.operators import dimensions, ledger as ledger_ops, marts, quality
from flightlake.plans import build, ingest
from flightlake.plans.context import Layers
from flightlake.plans.warehouse import Warehouse
from flightlake.sources.landing import LandingError

log = logging.getLogger(__name__)

CONSUMER_NAMES = {"flight_delays": S.DELAY_MART_TABLE, "flight_cancellations": S.CANCEL_MART_TABLE}


def layer_tables(wh: Warehouse) -> DataFrame:
    """Creates missing layer tables and lists every table's columns in declared order."""
    wh.create_missing()
    rows = []
    for logical, schema in S.LAYER_SCHEMAS.items():
        stored = {f.name: f.dataType for f in wh.read(logical).schema.fields}
        for pos, f in enumerate(schema.fields, start=1):
            rows.append((logical, f.name, stored[f.name].simpleString(), pos))
    return wh.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")


def load_airports(wh: Warehouse, lay: Layers) -> str:
    """Loads the airport dimension when the table is empty; ``loaded`` or ``skipped``."""
    wh.create_missing([S.AIRPORTS_TABLE])
    if not wh.is_empty(S.AIRPORTS_TABLE):
        return "skipped"
    dimensions.validate_airports(lay.inputs.airport_directory)
    wh.append(S.AIRPORTS_TABLE, dimensions.type_airports(lay.inputs.airport_directory, F.lit(dt.datetime.now())))
    return "loaded"


def merge_airports(wh: Warehouse, directory: DataFrame) -> DataFrame:
    """Merges a newer airport directory into the loaded dimension and returns its rows with their ``change``.

    A bad number or a repeated id fails the merge before anything is written.  The merged rows go to
    a new version folder that the table is then pointed at, so readers see the old or the new dimension.
    """
    dimensions.validate_airports(directory)
    repeated = directory.groupBy(F.col("id").cast("long")).count().filter("count > 1").count()
    if repeated:
        raise dimensions.AirportLoadError(f"airport directory repeats {repeated} ids")
    before = wh.read(S.AIRPORTS_TABLE)
    merged = dimensions.merge_airports(before, directory, F.lit(dt.datetime.now()))
    changes = f"{wh.location(S.AIRPORTS_TABLE, 'changes')}-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(changes)
    merged = wh.spark.read.parquet(changes)
    wh.replace(S.AIRPORTS_TABLE, merged)
    return merged


def reload_timezones(wh: Warehouse, lay: Layers) -> DataFrame:
    """Replaces the zone lookup atomically with the zone file's rows as delivered."""
    wh.create_missing([S.ZONES_TABLE])
    wh.replace(S.ZONES_TABLE, dimensions.zones_by_position(lay.inputs.airport_zones))
    return wh.read(S.ZONES_TABLE)


def merge_batch(wh: Warehouse, lay: Layers, folder_date: str) -> list:
    """Target facts from folders before D, then the batch (D and later) merged in.

    Returns the UTC dates the merge touched.
    """
    d = F.lit(folder_date).cast("date")
    wh.create_missing()
    stamp = F.lit(dt.datetime.now())
    build.build_facts(wh, lay, lay.typed_for_folders(lambda c: c < d), stamp)
    batch = lay.typed_for_folders(lambda c: c >= d)
    touched = build.merge_into(wh, S.PERFORMED_TABLE, lay.performed_from(batch, processed_dttm=stamp))
    touched_c = build.merge_into(wh, S.CANCELLED_TABLE, lay.cancelled_from(batch, processed_dttm=stamp))
    return list(dict.fromkeys(touched + touched_c))


def refresh_marts_incremental(wh: Warehouse, lay: Layers, folder_date: str) -> DataFrame:
    """Marts built from the target, then only the dates touched by the merge recomputed."""
    d = F.lit(folder_date).cast("date")
    wh.create_missing()
    stamp = F.lit(dt.datetime.now())
    build.build_facts(wh, lay, lay.typed_for_folders(lambda c: c < d), stamp)
    build.rebuild_marts(wh)
    batch = lay.typed_for_folders(lambda c: c >= d)
    touched = build.merge_into(wh, S.PERFORMED_TABLE, lay.performed_from(batch, processed_dttm=stamp))
    touched_c = build.merge_into(wh, S.CANCELLED_TABLE, lay.cancelled_from(batch, processed_dttm=stamp))
    build.refresh_marts_for_dates(wh, list(dict.fromkeys(touched + touched_c)))
    return wh.read(S.DELAY_MART_TABLE)


def rebuild_facts_range(wh: Warehouse, lay: Layers, first: str, last: str) -> DataFrame:
    """Facts from a full build, then the dates in [first, last] rebuilt from staging."""
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    if a > b:
        raise ValueError("first date after last date")
    wh.create_missing()
    build.build_facts(wh, lay, lay.typed)
    stamp = F.lit(dt.datetime.now())
    build.replace_range(wh, S.PERFORMED_TABLE, lay.performed_from(lay.typed, processed_dttm=stamp), a, b)
    build.replace_range(wh, S.CANCELLED_TABLE, lay.cancelled_from(lay.typed, processed_dttm=stamp), a, b)
    return wh.read(S.PERFORMED_TABLE).filter(F.to_date("flight_dttm_local").between(F.lit(a), F.lit(b)))


def build_layer(wh: Warehouse, lay: Layers, logical: str) -> DataFrame:
    """Builds a fact and tests its keys or, for a mart, builds its fact and replaces the mart whole.

    Rows that fail a key test are reported; the table keeps them.  Returns the built table.
    """
    wh.create_missing()
    stamp = F.lit(dt.datetime.now())
    if logical in (S.PERFORMED_TABLE, S.DELAY_MART_TABLE):
        wh.replace(S.PERFORMED_TABLE, lay.performed_from(lay.typed, processed_dttm=stamp))
    else:
        wh.replace(S.CANCELLED_TABLE, lay.cancelled_from(lay.typed, processed_dttm=stamp))
    not_null, repeated = build.fact_tests(wh)
    for row in not_null.where("not passed").collect():
        log.warning("%s.%s has %s NULL keys", row["fact"], row["column_name"], row["null_rows"])
    for row in repeated.groupBy("fact").count().collect():
        log.warning("%s has %s repeated keys", row["fact"], row["count"])
    if logical == S.DELAY_MART_TABLE:
        wh.replace(logical, marts.flight_delays(wh.read(S.PERFORMED_TABLE), processed_dttm=stamp))
    elif logical == S.CANCEL_MART_TABLE:
        wh.replace(logical, marts.flight_cancellations(wh.read(S.CANCELLED_TABLE), processed_dttm=stamp))
    return wh.read(logical)


def publish_marts(wh: Warehouse, consumer_db: str) -> DataFrame:
    """Consumer views over both marts, created only where absent."""
    wh.publish(consumer_db, CONSUMER_NAMES)
    out = None
    for view in CONSUMER_NAMES:
        one = wh.spark.table(f"{consumer_db}.{view}").agg(F.count(F.lit(1)).alias("published_rows")).select(
            F.lit(view).alias("name"), "published_rows"
        )
        out = one if out is None else out.unionByName(one)
    return out


def build_and_publish(wh: Warehouse, lay: Layers, consumer_db: str) -> DataFrame:
    wh.create_missing()
    build.build_facts(wh, lay, lay.typed)
    build.rebuild_marts(wh)
    return publish_marts(wh, consumer_db)


def row_counts(wh: Warehouse) -> DataFrame:
    out = None
    for logical in S.LAYER_SCHEMAS:
        one = wh.read(logical).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(logical).alias("table_name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


FACT_FLOWS = {S.PERFORMED_TABLE: "dds_flights_performed", S.CANCELLED_TABLE: "dds_flights_cancelled"}


def build_pending_facts(wh: Warehouse, lay: Layers) -> None:
    """Adds the facts of committed staged files not yet built, one ledger flow per fact."""
    committed = ingest.committed_staging(wh).select(*S.TYPED_FLIGHT_COLUMNS)
    led = wh.read(S.LEDGER_TABLE)
    now = dt.datetime.now()
    stamp = F.lit(now)
    for logical, flow in FACT_FLOWS.items():
        built = ledger_ops.successes(led, flow).select("source_file").distinct()
        todo = committed.join(built, "source_file", "left_anti")
        files = [r[0] for r in todo.select("source_file").distinct().collect()]
        if not files:
            continue
        if logical == S.PERFORMED_TABLE:
            rows = lay.performed_from(todo, processed_dttm=stamp)
        else:
            rows = lay.cancelled_from(todo, processed_dttm=stamp)
        build.merge_into(wh, logical, rows)
        next_id = (wh.read(S.LEDGER_TABLE).agg(F.max("id")).first()[0] or 0) + 1
        # One row per staged file: the per-file line counts of this build.
        counts = {r[0]: r[1] for r in todo.groupBy("source_file").count().collect()}
        recs = [
            (next_id + i, flow, f, None, counts.get(f, 0), S.SUCCESS, None, now, now)
            for i, f in enumerate(sorted(files))
        ]
        wh.append(S.LEDGER_TABLE, wh.spark.createDataFrame(recs, S.LEDGER_SCHEMA))


def refresh_warehouse(
    wh: Warehouse, lay: Layers, folder_date: str, consumer_db: str, strict: bool = False
) -> DataFrame:
    """Staging, facts, then marts for one folder date; returns the rows of every layer.

    A rejected file or a failed staging check stops the run.  Delivered flights hold unknown airports
    and repeated lines, so failed key tests of the facts are only reported, unless ``strict``.
    """
    wh.create_missing()
    load_airports(wh, lay)
    airports = wh.read(S.AIRPORTS_TABLE)
    if quality.failed_errors(quality.check_airports(airports)):
        log.warning("airport gate failed: run stopped before staging")
        return row_counts(wh)
    try:
        staged = ingest.ingest_day(wh, lay.inputs, airports, folder_date)
    except LandingError as exc:
        log.warning("staging failed for %s: %s", folder_date, exc)
        return row_counts(wh)
    if staged.stopped:
        return row_counts(wh)
    zones = reload_timezones(wh, lay)
    build_pending_facts(wh, lay.with_dimensions(airports, zones))
    not_null, unique = build.fact_tests(wh)
    fact_gate = (
        not_null.select(
            F.lit("fact_keys_not_null").alias("check"),
            F.concat_ws(".", "fact", "column_name").alias("subject"),
            F.col("null_rows").cast("string").alias("observed"),
            F.lit("error").alias("severity"),
            "passed",
        ).unionByName(
            unique.groupBy("fact").agg(F.count(F.lit(1)).alias("n")).select(
                F.lit("fact_key_unique").alias("check"),
                F.col("fact").alias("subject"),
                F.col("n").cast("string").alias("observed"),
                F.lit("error").alias("severity"),
                (F.col("n") == 0).alias("passed"),
            )
        )
    )
    for row in quality.failed_errors(fact_gate):
        log.warning("fact test %s failed for %s: %s", row["check"], row["subject"], row["observed"])
        if strict:
            return row_counts(wh)
    build.rebuild_marts(wh)
    publish_marts(wh, consumer_db)
    return row_counts(wh)
