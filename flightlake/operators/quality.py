"""Data-quality gates.

Each check returns rows of ``(check, subject, observed, severity, passed)``;
a job stops when an ``error`` row failed.  Every gate is one aggregate pass
whose one-row result is all that reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.schemas import CANCELLED_KEY, CANCELLED_TABLE, PERFORMED_KEY, PERFORMED_TABLE

CHECK_COLUMNS = ["check", "subject", "observed", "severity", "passed"]


class GateFailed(RuntimeError):
    """A quality gate found a failed ``error`` check."""


def _row(check: str, subject: str, observed: Column, severity: str, passed: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        F.lit(subject).alias("subject"),
        observed.cast("string").alias("observed"),
        F.lit(severity).alias("severity"),
        passed.alias("passed"),
    )


def _explode_rows(one_row: DataFrame, rows: list[Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_airports(airports: DataFrame, subject: str = "stg.airports") -> DataFrame:
    counts = airports.agg(F.count(F.lit(1)).alias("n"), F.count("iata_code").alias("iata"))
    return _explode_rows(
        counts,
        [
            _row("airports_present", subject, F.col("n"), "error", F.col("n") > 0),
            _row("airports_with_iata", subject, F.col("iata"), "error", F.col("iata") > 0),
        ],
    )


def check_staged_flights(typed: DataFrame, prefix: str) -> DataFrame:
    scoped = typed.filter(F.col("source_file").startswith(prefix))
    a = scoped.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("flight_dt").isNull()).alias("null_dt"),
        F.count_if(F.col("source_file").isNull()).alias("null_file"),
        F.min("flight_dt").alias("lo"),
        F.max("flight_dt").alias("hi"),
    )
    date_range = F.when(
        F.col("n") > 0,
        F.concat(F.date_format("lo", "yyyy-MM-dd"), F.lit(".."), F.date_format("hi", "yyyy-MM-dd")),
    ).otherwise(F.lit(""))
    return _explode_rows(
        a,
        [
            _row("staged_rows", prefix, F.col("n"), "error", F.col("n") > 0),
            _row("null_flight_dt", prefix, F.col("null_dt"), "error", F.col("null_dt") == 0),
            _row("null_source_file", prefix, F.col("null_file"), "error", F.col("null_file") == 0),
            _row("flight_dt_range", prefix, date_range, "info", F.lit(True)),
        ],
    )


def check_fact_keys_not_null(performed: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Six rows: NULL counts of each fact's three key columns."""
    parts = []
    for fact, df, key in ((PERFORMED_TABLE, performed, PERFORMED_KEY), (CANCELLED_TABLE, cancelled, CANCELLED_KEY)):
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in key])
        rows = [
            F.struct(F.lit(fact).alias("fact"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
            for c in key
        ]
        parts.append(counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("passed", F.col("null_rows") == 0)


def check_fact_key_unique(performed: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Every key value held by more than one fact row (NULL parts group together)."""
    parts = []
    for fact, df, key in ((PERFORMED_TABLE, performed, PERFORMED_KEY), (CANCELLED_TABLE, cancelled, CANCELLED_KEY)):
        dup = (
            df.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("fact_rows"))
            .filter(F.col("fact_rows") > 1)
            .select(
                F.lit(fact).alias("fact"),
                "carrier_flight_number",
                F.col(key[1]).alias("instant"),
                "origin_airport_dk",
                "fact_rows",
            )
        )
        parts.append(dup)
    return parts[0].unionByName(parts[1])


_STATUS_FACT = {"performed": PERFORMED_TABLE, "cancelled": CANCELLED_TABLE}
_STATUS_INSTANT = {"performed": "flight_dttm_local", "cancelled": "sched_dttm_local"}


def _fact_name(status: Column) -> Column:
    return F.when(status == F.lit("performed"), F.lit(PERFORMED_TABLE)).otherwise(F.lit(CANCELLED_TABLE))


def fact_keys_not_null_by_status(both: DataFrame) -> DataFrame:
    """check_fact_keys_not_null over ``facts.flights_by_status`` rows: one pass, six rows."""
    counts = both.agg(
        *[
            F.count_if((F.col("status") == F.lit(st)) & F.col(src).isNull()).alias(f"{st}_{col}")
            for st in ("performed", "cancelled")
            for col, src in (
                ("carrier_flight_number", "carrier_flight_number"),
                (_STATUS_INSTANT[st], "instant"),
                ("origin_airport_dk", "origin_airport_dk"),
            )
        ]
    )
    rows = [
        F.struct(F.lit(_STATUS_FACT[st]).alias("fact"), F.lit(col).alias("column_name"), F.col(f"{st}_{col}").alias("null_rows"))
        for st in ("performed", "cancelled")
        for col in ("carrier_flight_number", _STATUS_INSTANT[st], "origin_airport_dk")
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*").withColumn(
        "passed", F.col("null_rows") == 0
    )


def fact_key_unique_by_status(both: DataFrame) -> DataFrame:
    """check_fact_key_unique over ``facts.flights_by_status`` rows: one grouping for both facts."""
    return (
        both.groupBy("status", "carrier_flight_number", "instant", "origin_airport_dk")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
        .filter(F.col("fact_rows") > 1)
        .select(
            _fact_name(F.col("status")).alias("fact"),
            "carrier_flight_number",
            "instant",
            "origin_airport_dk",
            "fact_rows",
        )
    )


def ledger_row(failed_files: DataFrame, prefix: str) -> DataFrame:
    a = failed_files.agg(F.count(F.lit(1)).alias("n"))
    return _explode_rows(a, [_row("ledger_reconciled", prefix, F.col("n"), "error", F.col("n") == 0)])


def missing_code_rows(missing: DataFrame, prefix: str) -> DataFrame:
    """The missing-code report as warning rows."""
    return missing.select(
        F.concat(F.lit("missing_"), F.col("side"), F.lit("_codes")).alias("check"),
        F.lit(prefix).alias("subject"),
        F.col("missing_codes").cast("string").alias("observed"),
        F.lit("warning").alias("severity"),
        (F.col("missing_codes") == 0).alias("passed"),
    )


def failed_errors(report: DataFrame) -> list:
    """The failed ``error`` rows of a gate report (a handful of rows)."""
    return report.filter((F.col("severity") == F.lit("error")) & ~F.col("passed")).collect()


def enforce(report: DataFrame, gate: str) -> DataFrame:
    """Raises GateFailed when any ``error`` row failed; returns the report."""
    bad = failed_errors(report)
    if bad:
        names = ", ".join(f"{r['check']}={r['observed']}" for r in bad)
        raise GateFailed(f"{gate} failed: {names}")
    return report
