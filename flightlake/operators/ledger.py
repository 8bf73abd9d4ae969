"""The load ledger: what was loaded, what is pending and how loads went.

The ledger has one row per load attempt, so it grows with the number of
files rather than with the number of flight lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.schemas import ERROR, STAGING_FLOW, SUCCESS


def flow(ledger: DataFrame, flow_name: str = STAGING_FLOW) -> DataFrame:
    return ledger.filter(F.col("flow_name") == F.lit(flow_name))


def successes(ledger: DataFrame, flow_name: str = STAGING_FLOW) -> DataFrame:
    return flow(ledger, flow_name).filter(F.col("status") == F.lit(SUCCESS))


def latest_error(ledger: DataFrame, flow_name: str = STAGING_FLOW) -> DataFrame:
    """Per file: error attempt count and the text of the latest error (ties: larger id)."""
    errs = flow(ledger, flow_name).filter(F.col("status") == F.lit(ERROR))
    return errs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("error_attempts"),
        F.max_by("error_message", F.struct("loaded_at", "id")).alias("last_error"),
    )


def pending_files(files: DataFrame, ledger: DataFrame, flow_name: str = STAGING_FLOW) -> DataFrame:
    """Candidate files without a success record; error records do not block."""
    done = successes(ledger, flow_name).select(F.col("source_file").alias("path")).distinct()
    pending = files.join(done, "path", "left_anti")
    errs = latest_error(ledger, flow_name).withColumnRenamed("source_file", "path")
    return pending.join(errs, "path", "left").select(
        "path",
        "folder_date",
        F.coalesce(F.col("error_attempts"), F.lit(0)).cast("long").alias("error_attempts"),
        "last_error",
    )


def load_log_summary(ledger: DataFrame, flow_name: str = STAGING_FLOW) -> DataFrame:
    return flow(ledger, flow_name).groupBy("status").agg(
        F.count(F.lit(1)).alias("log_rows_cnt"),
        F.sum("rows_loaded").cast("long").alias("rows_loaded_sum"),
        F.min("flight_dt").alias("min_flight_dt"),
        F.max("flight_dt").alias("max_flight_dt"),
    )


def duplicate_loads(ledger: DataFrame, flow_name: str = STAGING_FLOW) -> DataFrame:
    return (
        successes(ledger, flow_name)
        .groupBy("flow_name", "source_file")
        .agg(F.count(F.lit(1)).alias("success_rows_cnt"))
        .filter(F.col("success_rows_cnt") > 1)
    )


def latest_success(ledger: DataFrame) -> DataFrame:
    """The newest success record of every (flow, file), ties broken by the larger id.

    A ``max_by`` aggregate over (loaded_at, id): partial per task, no sort.
    """
    cols = ["id", "flow_name", "source_file", "flight_dt", "rows_loaded", "error_message", "loaded_at"]
    newest = (
        ledger.filter(F.col("status") == F.lit(SUCCESS))
        .groupBy("flow_name", "source_file")
        .agg(F.max_by(F.struct(*cols), F.struct("loaded_at", "id")).alias("_r"))
    )
    return newest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def load_retry_report(ledger: DataFrame, landing: DataFrame, flow_name: str = STAGING_FLOW) -> DataFrame:
    g = flow(ledger, flow_name).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == F.lit(ERROR)).alias("errors"),
        F.count_if(F.col("status") == F.lit(SUCCESS)).alias("successes"),
        F.max_by(
            F.when(F.col("status") == F.lit(ERROR), F.col("error_message")),
            F.when(F.col("status") == F.lit(ERROR), F.struct("loaded_at", "id")),
        ).alias("last_error"),
        F.min("loaded_at").alias("first_at"),
        F.max("loaded_at").alias("last_at"),
    )
    paths = landing.select(F.col("path").alias("source_file")).distinct().withColumn("_in", F.lit(True))
    return g.join(paths, g["source_file"].eqNullSafe(paths["source_file"]), "left").select(
        g["source_file"],
        "attempts",
        "errors",
        "successes",
        F.when(F.col("successes") >= 1, F.lit("loaded")).otherwise(F.lit("failing")).alias("state"),
        "last_error",
        "first_at",
        "last_at",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_landing"),
    )


def reconcile_load_log(staged_counts: DataFrame, ledger: DataFrame, flow_name: str = STAGING_FLOW) -> DataFrame:
    """Full outer match of staged rows per file with the ledger's successes."""
    logged = successes(ledger, flow_name).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("success_records"),
        F.first("rows_loaded", ignorenulls=False).alias("_rows"),
        F.first("error_message", ignorenulls=False).alias("_err"),
    )
    s = staged_counts.select("source_file", "staged_rows")
    both = s.join(logged, "source_file", "full")
    staged_rows = F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long")
    success_records = F.coalesce(F.col("success_records"), F.lit(0)).cast("long")
    logged_rows = F.when(success_records == 1, F.col("_rows")).cast("long")
    problem = (
        F.when(staged_rows == 0, F.lit("no_staged_rows"))
        .when(success_records == 0, F.lit("no_success"))
        .when(success_records > 1, F.lit("many_successes"))
        .when(logged_rows != staged_rows, F.lit("count_mismatch"))
        .when(F.col("_err").isNotNull(), F.lit("error_text"))
    )
    return both.select(
        "source_file",
        staged_rows.alias("staged_rows"),
        success_records.alias("success_records"),
        logged_rows.alias("logged_rows"),
        problem.alias("problem"),
        problem.isNull().alias("passed"),
    )
