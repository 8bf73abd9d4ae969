"""Fact and mart jobs: full builds, merges, repairs, watermark replays, refresh.

Facts live in date partitions of their instant, and a key's rows always share
a partition (equal keys have equal instants), so a merge or repair only ever
rewrites the dates its batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake import schemas as S
from flightlake.operators import marts, quality
from flightlake.plans.context import Layers
from flightlake.plans.warehouse import Warehouse

FACT_KEYS = {S.PERFORMED_TABLE: S.PERFORMED_KEY, S.CANCELLED_TABLE: S.CANCELLED_KEY}
FACT_INSTANT = {S.PERFORMED_TABLE: "flight_dttm_local", S.CANCELLED_TABLE: "sched_dttm_local"}


def merge_frames(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Upsert by key: target rows whose key equals a batch key go, then the batch is added.

    Equality is plain ``=``, so a NULL key part never matches; duplicate keys
    inside the batch and unmatched duplicate target keys all stay.
    """
    batch_keys = batch.select(*key).dropna().distinct()
    kept = target.join(batch_keys, key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def touched_dates(batch: DataFrame, instant: str) -> list:
    """UTC dates present in a batch, None for rows without an instant.

    One row per date reaches the Spark driver.
    """
    return [r[0] for r in batch.select(F.to_date(instant).alias("d")).distinct().collect()]


def in_dates(col: str, dates: list) -> Column:
    """``col`` is one of ``dates``; None in the list selects NULL."""
    known = [d for d in dates if d is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    return cond | F.col(col).isNull() if None in dates else cond


def _text(dates: list) -> list:
    return [None if d is None else d.isoformat() for d in dates]


def merge_into(wh: Warehouse, logical: str, batch: DataFrame) -> list:
    """Merges ``batch`` into a fact table, rewriting only the dates it touches.

    Equal keys have equal instants, so every target row a batch row can
    replace lives in one of the batch's own date partitions.
    """
    dates = touched_dates(batch, FACT_INSTANT[logical])
    if not dates:
        return []
    current = wh.read_stored(logical).filter(in_dates("event_date", dates))
    merged = merge_frames(current.select(*S.LAYER_SCHEMAS[logical].fieldNames()), batch, FACT_KEYS[logical])
    # The merged rows are written before the table switches to them, so reading
    # the old rows and replacing them never overlap.
    wh.swap_partitions(logical, merged, _text(dates))
    return dates


def replace_range(wh: Warehouse, logical: str, rows: DataFrame, first: dt.date, last: dt.date) -> None:
    """Makes the table's rows dated in [first, last] exactly ``rows`` in that range.

    Partitions of the range are taken from the catalog; dates that have no
    rows any more are unregistered, dates outside the range are untouched.
    """
    in_range = rows.filter(F.to_date(FACT_INSTANT[logical]).between(F.lit(first), F.lit(last)))
    existing = [
        v for v in wh.partition_values(logical) if v is not None and first <= dt.date.fromisoformat(v) <= last
    ]
    wh.swap_partitions(logical, in_range, existing)


def build_facts(wh: Warehouse, lay: Layers, typed: DataFrame, stamp: Column | None = None) -> None:
    """Full build of both facts into empty (or replaced) tables, then the key tests."""
    stamp = F.lit(dt.datetime.now()) if stamp is None else stamp
    wh.replace(S.PERFORMED_TABLE, lay.performed_from(typed, processed_dttm=stamp))
    wh.replace(S.CANCELLED_TABLE, lay.cancelled_from(typed, processed_dttm=stamp))


def fact_tests(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    p, c = wh.read(S.PERFORMED_TABLE), wh.read(S.CANCELLED_TABLE)
    return quality.check_fact_keys_not_null(p, c), quality.check_fact_key_unique(p, c)


def rebuild_marts(wh: Warehouse, report_tz: str = "UTC") -> None:
    stamp = F.lit(dt.datetime.now())
    wh.replace(S.DELAY_MART_TABLE, marts.flight_delays(wh.read(S.PERFORMED_TABLE), report_tz, stamp))
    wh.replace(S.CANCEL_MART_TABLE, marts.flight_cancellations(wh.read(S.CANCELLED_TABLE), report_tz, stamp))


def refresh_marts_for_dates(wh: Warehouse, dates: list, report_tz: str = "UTC") -> None:
    """Recomputes only the mart partitions of the given UTC dates."""
    if not dates:
        return
    stamp = F.lit(dt.datetime.now())
    iso = _text(dates)
    perf = wh.read_stored(S.PERFORMED_TABLE).filter(in_dates("event_date", dates))
    canc = wh.read_stored(S.CANCELLED_TABLE).filter(in_dates("event_date", dates))
    delays = marts.flight_delays(perf.select(*S.PERFORMED_COLUMNS), report_tz, stamp)
    cancels = marts.flight_cancellations(canc.select(*S.CANCELLED_COLUMNS), report_tz, stamp)
    wh.swap_partitions(S.DELAY_MART_TABLE, delays, iso)
    wh.swap_partitions(S.CANCEL_MART_TABLE, cancels, iso)


def watermark_of(fact: DataFrame) -> Column:
    return F.max(F.to_date("flight_dttm_local"))


def watermark_batch(lay: Layers, folder_date: str) -> DataFrame:
    """Performed staged rows a date-watermark incremental run would select.

    The watermark is the latest UTC date of the target fact (built from
    folders before ``folder_date``); rows whose flight date is not after it,
    including every row when the target is empty, are not selected.
    """
    d = F.lit(folder_date).cast("date")
    target = lay.performed_from(lay.typed_for_folders(lambda c: c < d))
    watermark = target.agg(watermark_of(target)).scalar()
    rows = lay.typed.filter(F.col("cancelled") == F.lit(False)).select("source_file", "record_no", "flight_dt")
    # A NULL watermark (empty target) selects nothing: the comparison is NULL.
    return rows.withColumn("watermark", watermark).filter(F.col("flight_dt") > F.col("watermark"))


def watermark_replay(lay: Layers) -> DataFrame:
    """Replays daily watermark builds over all folder dates; reports lines never selected.

    Because the watermark only grows, a line is ever selected exactly when
    its flight date is after the watermark in force when its own folder is
    processed.  So the replay needs only, per folder and flight date, the
    latest instant date of its fact rows: a table of a few rows per folder,
    over which the recurrence runs; the lines are then classified in one join.
    """
    v = lay.verdicts.filter("accepted").select(F.col("path").alias("source_file"), "folder_date")
    performed_lines = lay.typed.filter(F.col("cancelled") == F.lit(False)).join(v, "source_file", "inner")
    fact = lay.performed_from(
        lay.typed.join(v, "source_file", "inner"), extra=(F.col("folder_date"), F.col("flight_dt"))
    )
    summary = (
        fact.groupBy("folder_date", "flight_dt")
        .agg(F.max(F.to_date("flight_dttm_local")).alias("max_date"))
        .collect()
    )
    by_folder: dict = {}
    for r in summary:
        by_folder.setdefault(r["folder_date"], []).append((r["flight_dt"], r["max_date"]))
    # One row per folder date (a day's delivery): a short list.
    folders = sorted(r[0] for r in v.select("folder_date").distinct().collect())
    before = []
    wm = None
    for i, f in enumerate(folders):
        entries = by_folder.get(f, [])
        before.append((f, wm, i == 0))
        if i == 0:
            chosen = entries
        elif wm is None:
            chosen = []
        else:
            chosen = [e for e in entries if e[0] is not None and e[0] > wm]
        dates = [e[1] for e in chosen if e[1] is not None]
        if dates:
            wm = max(dates) if wm is None else max(wm, max(dates))
    spark = lay.spark
    marks = spark.createDataFrame(before, "folder_date date, _wm date, _first boolean")
    classified = performed_lines.join(F.broadcast(marks), "folder_date", "inner").withColumn(
        "_selected",
        F.col("_first") | (F.col("_wm").isNotNull() & (F.col("flight_dt") > F.col("_wm"))),
    )
    return (
        classified.groupBy("flight_dt")
        .agg(
            F.count_if(~F.col("_selected")).alias("skipped_lines"),
            F.count(F.lit(1)).alias("total_lines"),
        )
        .filter(F.col("skipped_lines") > 0)
    )
