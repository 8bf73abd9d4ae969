"""Staging: validate delivered flight files and type their lines.

A file is judged as a whole.  One aggregate pass over the lines (reading
only the validated columns) gives each file's verdict; the verdict table has
one row per file, so joining it back to the lines is a broadcast that AQE
sizes at run time, and the lines themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.cleaning import (
    all_plain_decimals,
    empty_to_null,
    is_bad_decimal,
    is_valid_ymd,
    parse_ymd,
    to_decimal,
    to_flag,
)
from flightlake.schemas import (
    DECIMAL_RAW_COLUMNS,
    FLIGHT_FILE_SUFFIX,
    NUMERIC_RAW_COLUMNS,
    RAW_FLIGHT_COLUMNS,
    STAGING_NAMES,
    TYPED_FLIGHT_COLUMNS,
)
from flightlake.schemas import DEC
from flightlake.sources.landing import discover_files, folder_prefix, header_contract

# Rejection reasons, in the order they are tested.
REASONS = ("missing_columns", "no_rows", "long_line", "bad_value")
LONG_LINE_COLUMN = "_fields"
SAMPLE_SIZE = 5


def _any_bad_value() -> Column:
    """A line with an invalid flight date or a non-plain numeric value."""
    return ~is_valid_ymd("flightdate") | ~all_plain_decimals(NUMERIC_RAW_COLUMNS)


def line_stats(records: DataFrame) -> DataFrame:
    """Per-file line statistics in one aggregate pass (map-side combined)."""
    flight_dt = parse_ymd("flightdate")
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.max("n_fields").alias("max_fields"),
        F.count_if(_any_bad_value()).alias("bad_lines"),
        F.min(flight_dt).alias("min_flight_dt"),
        F.max(flight_dt).alias("max_flight_dt"),
        F.min_by(flight_dt, "record_no").alias("first_flight_dt"),
    )


def file_verdicts(records: DataFrame, landing: DataFrame, folder_date: str | None = None) -> DataFrame:
    """One row per listed flight file with its acceptance and first failing reason.

    Columns: path, folder, folder_date, size_bytes, modified_at,
    n_header_fields, line_count, min_flight_dt, max_flight_dt, accepted, reason.
    Files under a malformed folder are listed with reason NULL and not accepted.
    """
    files = discover_files(landing, folder_date)
    headers = header_contract(landing).select("path", "n_header_fields", "passed")
    if folder_date is not None:
        # Prefix filters on the file key reach the Parquet scan.
        records = records.filter(F.col("source_file").startswith(folder_prefix(folder_date)))
    stats = line_stats(records).withColumnRenamed("source_file", "path")
    joined = files.join(headers, "path", "left").join(stats, "path", "left")
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("long")
    reason = (
        F.when(~F.coalesce(F.col("passed"), F.lit(False)), F.lit(REASONS[0]))
        .when(line_count == 0, F.lit(REASONS[1]))
        .when(F.col("max_fields") > F.col("n_header_fields"), F.lit(REASONS[2]))
        .when(F.col("bad_lines") > 0, F.lit(REASONS[3]))
    )
    return joined.select(
        "path",
        "folder",
        "folder_date",
        "size_bytes",
        "modified_at",
        "n_header_fields",
        line_count.alias("line_count"),
        "min_flight_dt",
        "max_flight_dt",
        "first_flight_dt",
        (F.col("folder_date").isNotNull() & reason.isNull()).alias("accepted"),
        F.when(F.col("folder_date").isNotNull(), reason).alias("reason"),
    )


def accepted_files(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Paths (with folder date and arrival) of every accepted flight file."""
    return file_verdicts(records, landing).filter("accepted").select("path", "folder_date", "modified_at")


def type_lines(records: DataFrame, checked: bool = True) -> DataFrame:
    """Renames and types raw lines into the staging columns.

    Text is kept exactly (empty becomes NULL), decimals round half away from
    zero to two places and ``cancelled`` is true when numerically 1.  With
    ``checked`` the lines belong to accepted files, whose values are already
    known to be plain decimals and real dates, so they are cast directly;
    otherwise values that do not parse become NULL.
    """
    exprs = {}
    for raw in RAW_FLIGHT_COLUMNS:
        name = STAGING_NAMES[raw]
        if raw == "flightdate":
            exprs[name] = F.try_to_date(raw, "yyyy-M-d") if checked else parse_ymd(raw)
        elif raw in DECIMAL_RAW_COLUMNS:
            exprs[name] = F.col(raw).try_cast(DEC) if checked else to_decimal(raw)
        elif raw == "cancelled":
            exprs[name] = F.col(raw).try_cast("decimal(38,10)") == F.lit(1) if checked else to_flag(raw)
        else:
            exprs[name] = empty_to_null(raw)
    exprs["year"] = F.year(exprs["flight_dt"])
    exprs["month"] = F.month(exprs["flight_dt"])
    exprs["source_file"] = F.col("source_file")
    exprs["record_no"] = F.col("record_no").cast("int")
    return records.select(*[exprs[c].alias(c) for c in TYPED_FLIGHT_COLUMNS])


def typed_flights(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Typed lines of every accepted flight file; repeated lines stay."""
    ok = accepted_files(records, landing).select(F.col("path").alias("source_file"))
    return type_lines(records.join(ok, "source_file", "left_semi"))


def _bad_entries(header_fields: Column) -> Column:
    """Array of (column_name, value) structs for every bad value of a line."""
    entries = [
        F.when(~is_valid_ymd("flightdate"), F.struct(F.lit("flightdate").alias("column_name"), F.col("flightdate").alias("example")))
    ]
    for c in NUMERIC_RAW_COLUMNS:
        entries.append(
            F.when(is_bad_decimal(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("example")))
        )
    entries.append(
        F.when(
            F.col("n_fields") > header_fields,
            F.struct(F.lit(LONG_LINE_COLUMN).alias("column_name"), F.lit(None).cast("string").alias("example")),
        )
    )
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def invalid_values_by_file(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Per file and raw column, the values that fail typing."""
    headers = header_contract(landing).select(F.col("path").alias("source_file"), "n_header_fields")
    lines = records.filter(F.col("source_file").endswith(FLIGHT_FILE_SUFFIX)).join(headers, "source_file", "left")
    # One cheap test first; the per-column tests run on bad lines only.
    lines = lines.filter(line_is_bad(F.col("n_header_fields")))
    bad = lines.select(
        "source_file", "record_no", F.explode(_bad_entries(F.col("n_header_fields"))).alias("e")
    ).select("source_file", "record_no", "e.column_name", "e.example")
    return bad.groupBy("source_file", "column_name").agg(
        F.count(F.lit(1)).alias("bad_lines"),
        F.min("record_no").cast("int").alias("first_record_no"),
        F.min_by("example", "record_no").alias("example"),
    )


def line_is_bad(header_fields: Column) -> Column:
    return _any_bad_value() | F.coalesce(F.col("n_fields") > header_fields, F.lit(False))


def quarantine_rejected_lines(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Every line of a rejected file (valid folder date), with the file's reason."""
    rejected = (
        file_verdicts(records, landing)
        .filter(F.col("folder_date").isNotNull() & ~F.col("accepted"))
        .select(F.col("path").alias("source_file"), "reason", "n_header_fields")
    )
    lines = records.join(rejected, "source_file", "inner")
    return lines.select(
        "source_file",
        F.col("record_no").cast("int").alias("record_no"),
        "reason",
        line_is_bad(F.col("n_header_fields")).alias("line_bad"),
        "flightdate",
        "origin",
        "dest",
        "depdelayminutes",
        "cancelled",
        "extra_fields",
    )


def first_lines(records: DataFrame, k: int = SAMPLE_SIZE, columns: tuple = ()) -> DataFrame:
    """The k lowest-numbered lines of each file.

    ``row_number() <= k`` is planned as a window group limit, so each map task
    keeps at most k rows per file before the shuffle.
    """
    w = Window.partitionBy("source_file").orderBy("record_no")
    return (
        records.select("source_file", "record_no", *columns)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .drop("_rn")
    )


def date_sample(records: DataFrame) -> DataFrame:
    """Per file, the flightdate texts of its five lowest-numbered lines."""
    return (
        first_lines(records, SAMPLE_SIZE, ("flightdate",))
        .groupBy("source_file")
        .agg(F.collect_list("flightdate").alias("sample"))
    )


def dry_run(records: DataFrame, landing: DataFrame, folder_date: str) -> DataFrame:
    """Validates and profiles one folder's files without writing anything."""
    verdicts = file_verdicts(records, landing, folder_date).filter(F.col("folder_date") == F.lit(folder_date).cast("date"))
    folder_records = records.join(verdicts.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    sample = date_sample(folder_records).withColumnRenamed("source_file", "path")
    warn = ~F.coalesce(F.array_contains(F.col("sample"), F.lit(folder_date)), F.lit(False))
    return verdicts.join(sample, "path", "left").select(
        "path",
        "line_count",
        "accepted",
        "reason",
        "min_flight_dt",
        "max_flight_dt",
        warn.alias("date_warning"),
    )


def folder_date_mismatch(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Files whose folder date is absent from the dates of their first five lines."""
    files = discover_files(landing).filter(F.col("folder_date").isNotNull()).select("path", "folder_date")
    folder_records = records.join(files.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    sample = date_sample(folder_records).withColumnRenamed("source_file", "path")
    folder_text = F.date_format("folder_date", "yyyy-MM-dd")
    return (
        files.join(sample, "path", "inner")
        .filter(~F.coalesce(F.array_contains(F.col("sample"), folder_text), F.lit(False)))
        .select(
            "path",
            "folder_date",
            F.array_sort(F.array_distinct(F.filter("sample", lambda d: d.isNotNull()))).alias("sample_dates"),
            F.lit("warning").alias("severity"),
        )
    )


def source_preview(records: DataFrame, landing: DataFrame, folder_date: str) -> DataFrame:
    """First five lines of each of a folder's files, raw and leniently typed."""
    files = discover_files(landing, folder_date).filter(F.col("folder_date") == F.lit(folder_date).cast("date"))
    folder_records = records.join(files.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    counts = folder_records.groupBy("source_file").agg(F.count(F.lit(1)).alias("line_count"))
    head = first_lines(folder_records, SAMPLE_SIZE, ("flightdate", "crsdeptime", "depdelayminutes", "cancelled"))
    return head.join(counts, "source_file", "inner").select(
        "source_file",
        F.col("record_no").cast("int").alias("record_no"),
        "line_count",
        F.col("flightdate").alias("raw_flightdate"),
        F.col("crsdeptime").alias("raw_crsdeptime"),
        F.col("depdelayminutes").alias("raw_depdelayminutes"),
        parse_ymd("flightdate").alias("flight_dt"),
        to_decimal("depdelayminutes").alias("dep_delay_min"),
        to_flag("cancelled").alias("cancelled"),
    )


def reject_empty_files(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Listed flight files (any folder) that have a header but no data line."""
    files = discover_files(landing).select("path")
    with_lines = records.select(F.col("source_file").alias("path")).distinct()
    empty = files.join(with_lines, "path", "left_anti")
    return empty.join(landing.select("path", "header_line"), "path", "inner")
