"""The landing area: which objects are flight files, and what their headers say."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.cleaning import parse_strict_ymd
from flightlake.schemas import FLIGHT_FILE_SUFFIX, LANDING_PREFIX, RAW_FLIGHT_COLUMNS

BOM = "\ufeff"  # byte-order mark


class LandingError(ValueError):
    """Raised when a folder date parameter is malformed or no flight file is found."""


def check_folder_date(folder_date: str) -> str:
    """Accepts only a strict ``yyyy-mm-dd`` real calendar date."""
    if not isinstance(folder_date, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", folder_date):
        raise LandingError(f"malformed folder date: {folder_date!r}")
    try:
        dt.date.fromisoformat(folder_date)
    except ValueError as exc:
        raise LandingError(f"malformed folder date: {folder_date!r}") from exc
    return folder_date


def folder_prefix(folder_date: str | None = None, root: str = LANDING_PREFIX) -> str:
    if folder_date is None:
        return root
    return f"{root}{check_folder_date(folder_date)}/"


def folder_of(path: Column, root: str = LANDING_PREFIX) -> Column:
    """First path segment after the landing root."""
    rest = F.substring(path, len(root) + 1, 1 << 30)
    return F.substring_index(rest, "/", 1)


def discover_files(landing: DataFrame, folder_date: str | None = None, root: str = LANDING_PREFIX) -> DataFrame:
    """Flight files under the root (or one folder date), at any depth.

    Matching is literal: the prefix is compared with ``startswith`` so ``_``
    and ``%`` are ordinary characters, and the suffix is case-sensitive.
    """
    prefix = folder_prefix(folder_date, root)
    path = F.col("path")
    folder = folder_of(path, root)
    return landing.filter(path.startswith(prefix) & path.endswith(FLIGHT_FILE_SUFFIX)).select(
        path,
        folder.alias("folder"),
        parse_strict_ymd(folder).alias("folder_date"),
        F.col("size_bytes"),
        F.col("modified_at"),
    )


def require_files(files: DataFrame, what: str = "flight file") -> DataFrame:
    """Fails when ``files`` is empty (one short job that stops at the first row)."""
    if files.isEmpty():
        raise LandingError(f"no {what} found")
    return files


def header_names(header_line: Column) -> Column:
    """Normalised header names: one leading BOM removed, split on commas,
    trimmed of spaces and lower-cased."""
    text = F.coalesce(header_line, F.lit(""))
    no_bom = F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)
    return F.transform(F.split(no_bom, ",", -1), lambda n: F.lower(F.trim(n)))


def header_contract(landing: DataFrame) -> DataFrame:
    """Checks each flight file's header against the required columns."""
    required = F.array(*[F.lit(c) for c in RAW_FLIGHT_COLUMNS])
    names = header_names(F.col("header_line"))
    return (
        landing.filter(F.col("path").endswith(FLIGHT_FILE_SUFFIX))
        .select(
            F.col("path"),
            names.alias("_names"),
            F.coalesce(F.col("header_line").startswith(BOM), F.lit(False)).alias("has_bom"),
        )
        .select(
            "path",
            F.size("_names").cast("int").alias("n_header_fields"),
            F.array_sort(F.array_except(required, F.col("_names"))).alias("missing_columns"),
            F.array_sort(F.array_except(F.col("_names"), required)).alias("extra_columns"),
            "has_bom",
        )
        .withColumn("passed", F.size("missing_columns") == F.lit(0))
    )
