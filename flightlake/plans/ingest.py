"""Loading delivered flight files into staging exactly once.

A folder is planned in one pass: every candidate file's verdict comes from a
single aggregate over its lines, and the outcome of each file (skipped,
loaded, failed, not reached) follows from the path order.  Only that
per-file plan reaches the Spark driver.  The loaded files' rows are then
written in one job, replacing rows of an earlier attempt, and their
success records are appended to the ledger afterwards: a stop in between
leaves rows without a success record, which readers ignore and the next run
replaces.  If that job fails, nothing of it is visible, and the files are
written one by one up to the one that fails.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake import schemas as S
from flightlake.operators import ledger as ledger_ops
from flightlake.operators import quality, staging
from flightlake.plans.warehouse import Warehouse
from flightlake.sources.inputs import Inputs
from flightlake.sources.landing import LandingError, check_folder_date, discover_files, folder_prefix

log = logging.getLogger(__name__)

ERROR_TEXT_LIMIT = 1000


def folder_outcomes(records: DataFrame, landing: DataFrame, ledger: DataFrame, folder_date: str) -> DataFrame:
    """Each flight file of a folder with its outcome in an ingest run.

    ``skipped`` when it already has a success record; otherwise, in path
    order, ``loaded`` while files are accepted, ``failed`` for the first
    rejected file and ``not_reached`` after it.
    """
    check_folder_date(folder_date)
    verdicts = staging.file_verdicts(records, landing, folder_date).filter(
        F.col("folder_date") == F.lit(folder_date).cast("date")
    )
    done = ledger_ops.successes(ledger).select(F.col("source_file").alias("path")).distinct()
    flagged = verdicts.join(done.withColumn("_done", F.lit(True)), "path", "left").withColumn(
        "_done", F.coalesce("_done", F.lit(False))
    )
    # The first rejected pending file of the folder, as a scalar subquery.
    first_bad = flagged.agg(F.min(F.when(~F.col("_done") & ~F.col("accepted"), F.col("path")))).scalar()
    outcome = (
        F.when(F.col("_done"), F.lit("skipped"))
        .when(F.col("_first_bad").isNull() | (F.col("path") < F.col("_first_bad")), F.lit("loaded"))
        .when(F.col("path") == F.col("_first_bad"), F.lit("failed"))
        .otherwise(F.lit("not_reached"))
    )
    return flagged.withColumn("_first_bad", first_bad).withColumn("result", outcome).drop("_first_bad", "_done")


def load_outcomes(records: DataFrame, landing: DataFrame, ledger: DataFrame, folder_date: str) -> DataFrame:
    return folder_outcomes(records, landing, ledger, folder_date).groupBy("result").agg(
        F.count(F.lit(1)).alias("files")
    )


@dataclass
class IngestResult:
    folder_date: str
    loaded: list = field(default_factory=list)
    failed: str | None = None
    reason: str | None = None
    skipped: list = field(default_factory=list)
    staged: DataFrame | None = None
    report: DataFrame | None = None
    gate_errors: list = field(default_factory=list)

    @property
    def stopped(self) -> bool:
        """The run stopped at a rejected file or its staging gate failed."""
        return self.failed is not None or bool(self.gate_errors)


def _next_ids(wh: Warehouse) -> tuple[int, int]:
    """Next ledger id and next staged-file sequence number."""
    row = wh.read(S.LEDGER_TABLE).agg(
        F.max("id").alias("max_id"), F.count_if(F.col("status") == F.lit(S.SUCCESS)).alias("successes")
    ).first()
    return (row["max_id"] or 0) + 1, (row["successes"] or 0) + 1


def _ledger_rows(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, S.LEDGER_SCHEMA)


def stage_files(
    wh: Warehouse, records: DataFrame, files: list, first_seq: int, loaded_at: dt.datetime, apart: bool = False
) -> DataFrame:
    """Makes the typed rows of ``files`` (path order) their rows in staging, in place of earlier ones.

    With ``apart`` every file is stored in a piece of its own.

    flight_raw_id packs the file's load sequence number above the line number,
    so ids are unique across files and runs without any coordination.
    """
    seq = records.sparkSession.createDataFrame(
        [(p, first_seq + i) for i, p in enumerate(files)], "source_file string, _seq long"
    )
    lines = records.filter(F.col("source_file").isin(files))
    typed = staging.type_lines(lines).join(F.broadcast(seq), "source_file", "inner")
    rows = typed.withColumn(
        "flight_raw_id", F.shiftleft(F.col("_seq"), 32) + F.col("record_no").cast("long")
    ).withColumn("loaded_at", F.lit(loaded_at))
    wh.replace_files(S.STAGING_RAW_TABLE, rows.drop("_seq"), files, apart)
    return wh.read(S.STAGING_RAW_TABLE).filter(F.col("source_file").isin(files))


def record_attempts(wh: Warehouse, attempts: list[tuple]) -> None:
    """Appends one ledger record per attempt: a file of the plan, and its error text or None."""
    next_id, now = _next_ids(wh)[0], dt.datetime.now()
    rows = [
        (
            next_id + i,
            S.STAGING_FLOW,
            file["path"],
            file["first_flight_dt"],
            0 if error else int(file["line_count"]),
            S.ERROR if error else S.SUCCESS,
            error[:ERROR_TEXT_LIMIT] if error else None,
            now,
            now,
        )
        for i, (file, error) in enumerate(attempts)
    ]
    wh.append(S.LEDGER_TABLE, _ledger_rows(wh.spark, rows))


def load_files(wh: Warehouse, records: DataFrame, files: list) -> tuple[list, tuple | None]:
    """Stages files of the plan in path order; returns the loaded paths and (path, error) of a failed one.

    A file's rows come first and its success record last.  All files are written in one job.  When
    that fails they are written singly, so that those before the failed file stay loaded, the error
    is recorded for the file that caused it, and the files after it are left alone.
    """

    def commit(group: list) -> None:
        stage_files(wh, records, [f["path"] for f in group], _next_ids(wh)[1], dt.datetime.now())
        record_attempts(wh, [(f, None) for f in group])

    paths = [f["path"] for f in files]
    if not files:
        return [], None
    if len(files) > 1:
        try:
            commit(files)
            return paths, None
        except Exception:
            log.warning("writing %d files at once failed; writing them one by one", len(files))
    for i, file in enumerate(files):
        try:
            commit([file])
        except Exception as exc:
            log.exception("writing %s failed", file["path"])
            record_attempts(wh, [(file, str(exc))])
            return paths[:i], (file["path"], str(exc)[:ERROR_TEXT_LIMIT])
    return paths, None


def staging_gate(wh: Warehouse, airports: DataFrame, prefix: str) -> DataFrame:
    """check_staging over the warehouse's staged rows and ledger."""
    from flightlake.operators import reports

    staged = wh.read(S.STAGING_RAW_TABLE).select(*S.TYPED_FLIGHT_COLUMNS)
    led = wh.read(S.LEDGER_TABLE)
    counts = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("staged_rows"))
    recon = ledger_ops.reconcile_load_log(counts, led)
    failed = recon.filter(F.col("source_file").startswith(prefix) & ~F.col("passed"))
    missing = reports.missing_airport_codes(staged, airports, prefix)
    return (
        quality.check_airports(airports)
        .unionByName(quality.check_staged_flights(staged, prefix))
        .unionByName(quality.ledger_row(failed, prefix))
        .unionByName(quality.missing_code_rows(missing, prefix))
    )


def ingest_day(
    wh: Warehouse, inputs: Inputs, airports: DataFrame, folder_date: str, check: bool = True, strict: bool = False
) -> IngestResult:
    """Loads one folder date's pending flight files, in path order, exactly once.

    After loading, the staging gate runs over the warehouse; its failed error
    rows are kept in the result (``gate_errors``) so that a calling pipeline
    stops before the next layer, and raise ``GateFailed`` when ``strict``.
    """
    check_folder_date(folder_date)
    listed = discover_files(inputs.landing, folder_date).filter(F.col("folder_date").isNotNull())
    if listed.isEmpty():
        raise LandingError(f"no flight file under folder {folder_date}")
    plan = (
        folder_outcomes(inputs.records, inputs.landing, wh.read(S.LEDGER_TABLE), folder_date)
        .select("path", "result", "reason", "line_count", "first_flight_dt")
        .orderBy("path")
        .collect()
    )
    result = IngestResult(folder_date)
    result.skipped = [r["path"] for r in plan if r["result"] == "skipped"]
    to_load = [r for r in plan if r["result"] == "loaded"]
    failed = [r for r in plan if r["result"] == "failed"]
    result.loaded, broken = load_files(wh, inputs.records, to_load)
    if broken:
        result.failed, result.reason = broken
    elif failed:
        bad = failed[0]
        result.failed, result.reason = bad["path"], bad["reason"]
        record_attempts(wh, [(bad, f"file rejected: {bad['reason']}")])
    if result.loaded:
        warn = staging.folder_date_mismatch(
            inputs.records.filter(F.col("source_file").isin(result.loaded)), inputs.landing
        ).collect()
        for w in warn:
            log.warning("folder date %s absent from first lines of %s (%s)", folder_date, w["path"], w["sample_dates"])
    result.staged = wh.read(S.STAGING_RAW_TABLE).filter(F.col("source_file").isin(result.loaded))
    if check:
        result.report = staging_gate(wh, airports, folder_prefix(folder_date))
        result.gate_errors = quality.failed_errors(result.report)
        if result.gate_errors:
            log.warning(
                "staging gate for %s failed: %s",
                folder_date,
                ", ".join(f"{r['check']}={r['observed']}" for r in result.gate_errors),
            )
            if strict:
                exc = quality.GateFailed(f"staging gate for {folder_date} failed")
                exc.result = result
                raise exc
    return result


def record_empty_files(wh: Warehouse, inputs: Inputs) -> DataFrame:
    """Flight files without data lines, each recorded as an error attempt."""
    empty = staging.reject_empty_files(inputs.records, inputs.landing)
    # One row per empty file reaches the Spark driver.
    paths = sorted(r["path"] for r in empty.select("path").collect())
    if paths:
        files = [{"path": path, "first_flight_dt": None} for path in paths]
        record_attempts(wh, [(file, "file rejected: no data lines") for file in files])
    return empty


def quarantine_lines(wh: Warehouse, inputs: Inputs) -> DataFrame:
    """Writes every line of rejected files to a table of its own and reads it back."""
    wh.create_missing([S.STAGING_RAW_TABLE])
    name = wh.table_name("stg.flights_quarantined")
    lines = staging.quarantine_rejected_lines(inputs.records, inputs.landing)
    lines.write.mode("overwrite").option("path", wh.location("stg.flights_quarantined")).saveAsTable(name)
    return wh.spark.table(name)


def backfill(wh: Warehouse, inputs: Inputs, airports: DataFrame, folder_dates: list[str]) -> list[IngestResult]:
    """Runs ingest_day for each date in order, stopping after the first failing date."""
    results = []
    for d in folder_dates:
        try:
            r = ingest_day(wh, inputs, airports, d)
        except LandingError as exc:
            log.warning("backfill stopped at %s: %s", d, exc)
            break
        results.append(r)
        if r.stopped:
            break
    return results


def staged_by_run(wh: Warehouse, results: list[IngestResult]) -> DataFrame:
    paths = [p for r in results for p in r.loaded]
    return wh.read(S.STAGING_RAW_TABLE).filter(F.col("source_file").isin(paths))


def committed_staging(wh: Warehouse) -> DataFrame:
    """Staged rows of files with a success record: what downstream jobs may read."""
    done = ledger_ops.successes(wh.read(S.LEDGER_TABLE)).select("source_file").distinct()
    return wh.read(S.STAGING_RAW_TABLE).join(done, "source_file", "left_semi")
