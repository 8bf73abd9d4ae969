"""Airport and time zone dimensions, and the lookups the facts join to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.cleaning import empty_to_null, is_plain_decimal, is_plain_integer
from flightlake.operators.sequence import with_position
from flightlake.schemas import AIRPORT_REQUIRED_COLUMNS, AIRPORT_SCHEMA, AIRPORT_TEXT_COLUMNS, COORD


class AirportLoadError(ValueError):
    """The airport directory lacks a column or holds a value that is not a number."""


def _bad_number_count(directory: DataFrame) -> Column:
    def bad(c: str, check) -> Column:
        v = empty_to_null(c)
        return v.isNotNull() & ~F.coalesce(check(v), F.lit(False))

    return F.count_if(
        F.col("id").isNull()
        | bad("id", is_plain_integer)
        | bad("latitude_deg", is_plain_decimal)
        | bad("longitude_deg", is_plain_decimal)
        | bad("elevation_ft", is_plain_integer)
    )


def validate_airports(directory: DataFrame) -> None:
    """Fails on a missing required column or any bad number (one aggregate job)."""
    missing = [c for c in AIRPORT_REQUIRED_COLUMNS if c not in directory.columns]
    if missing:
        raise AirportLoadError(f"airport directory lacks columns: {', '.join(missing)}")
    bad = directory.agg(_bad_number_count(directory).alias("bad")).first()["bad"]
    if bad:
        raise AirportLoadError(f"airport directory has {bad} rows with a bad number")


def type_airports(directory: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Types the directory into the staging dimension with surrogate keys.

    airport_dk is the 1-based rank of airport_id.  Coordinates round half away
    from zero to 8 places; other values are copied, empty text becoming NULL
    while ``NA`` (North America) stays a value.  timezone is always NULL.
    """
    loaded_at = F.current_timestamp() if loaded_at is None else loaded_at
    typed = directory.select(
        empty_to_null("id").try_cast("long").alias("airport_id"),
        *[empty_to_null(c).alias(c) for c in AIRPORT_TEXT_COLUMNS],
        empty_to_null("latitude_deg").try_cast(COORD).alias("latitude_deg"),
        empty_to_null("longitude_deg").try_cast(COORD).alias("longitude_deg"),
        empty_to_null("elevation_ft").try_cast("int").alias("elevation_ft"),
    )
    ranked = with_position(typed, "airport_id", "airport_dk")
    return ranked.select(
        *[
            F.lit(None).cast("string").alias("timezone")
            if f.name == "timezone"
            else loaded_at.alias("loaded_at")
            if f.name == "loaded_at"
            else F.col(f.name)
            for f in AIRPORT_SCHEMA.fields
        ]
    )


def merge_airports(current: DataFrame, directory: DataFrame, loaded_at: Column) -> DataFrame:
    """The dimension brought up to date with a newer directory, with ``change`` per row.

    Airports match by airport_id.  Those already there keep airport_dk and take every other value from
    the directory (``updated``, or ``unchanged`` with their old loaded_at); new ones get the next
    numbers in order of airport_id (``inserted``); those the directory lacks stay (``missing``).
    """
    values = [f.name for f in AIRPORT_SCHEMA.fields if f.name not in ("airport_dk", "airport_id", "loaded_at")]
    newer = type_airports(directory, loaded_at).select(
        "airport_id", F.struct(*values).alias("_new"), F.col("loaded_at").alias("_new_at")
    )
    old = current.select("airport_id", "airport_dk", F.struct(*values).alias("_old"), F.col("loaded_at").alias("_old_at"))
    change = (
        F.when(F.col("airport_dk").isNull(), "inserted")
        .when(F.col("_new_at").isNull(), "missing")
        .when(F.col("_old") == F.col("_new"), "unchanged")
        .otherwise("updated")
    )
    both = old.join(newer, "airport_id", "full").select(
        "airport_id",
        "airport_dk",
        change.alias("change"),
        F.when(F.col("_new_at").isNull(), F.col("_old")).otherwise(F.col("_new")).alias("_row"),
        F.when(change.isin("missing", "unchanged"), F.col("_old_at")).otherwise(F.col("_new_at")).alias("loaded_at"),
    )
    last = F.coalesce(current.agg(F.max("airport_dk")).scalar(), F.lit(0))
    added = with_position(both.filter(F.col("airport_dk").isNull()), "airport_id", "_position")
    rows = both.filter(F.col("airport_dk").isNotNull()).unionByName(
        added.withColumn("airport_dk", last + F.col("_position")).drop("_position")
    )
    flat = rows.select("airport_dk", "airport_id", "_row.*", "loaded_at", "change")
    return flat.select(*AIRPORT_SCHEMA.fieldNames(), "change")


def zones_by_position(zones: DataFrame) -> DataFrame:
    """The zone file's first two columns as iata_code and timezone, rows as delivered."""
    first, second = zones.columns[0], zones.columns[1]
    return zones.select(
        F.col(first).cast("string").alias("iata_code"), F.col(second).cast("string").alias("timezone")
    )


def airport_lookup(airports: DataFrame, prefix: str) -> DataFrame:
    """Airport key, country and type by IATA code, for one side of a flight.

    Rows without a code can never match and are dropped before the join.
    Codes are not deduplicated: a repeated code multiplies the flight.
    """
    return airports.filter(F.col("iata_code").isNotNull()).select(
        F.col("iata_code").alias(f"{prefix}_code"),
        F.col("airport_dk").alias(f"{prefix}_airport_dk"),
        F.col("iso_country").alias(f"{prefix}_country"),
        F.col("type").alias(f"{prefix}_airport_type"),
    )


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Zone by origin code; a NULL zone means UTC.  Repeated rows repeat flights."""
    return zones.filter(F.col("iata_code").isNotNull()).select(
        F.col("iata_code").alias("origin_code"), F.col("timezone").alias("_zone")
    )


def airport_code_conflicts(airports_raw: DataFrame, zones: DataFrame) -> DataFrame:
    """IATA codes held by several directory rows or mapped to several zones."""
    d = (
        airports_raw.filter(F.col("iata_code").isNotNull())
        .groupBy("iata_code")
        .agg(F.count(F.lit(1)).alias("directory_rows"))
    )
    z = (
        zones.filter(F.col("iata_code").isNotNull())
        .groupBy("iata_code")
        .agg(F.count(F.lit(1)).alias("zone_rows"), F.count_distinct("timezone").alias("distinct_zones"))
    )
    both = d.join(z, "iata_code", "full")
    both = both.select(
        "iata_code",
        F.coalesce("directory_rows", F.lit(0)).cast("long").alias("directory_rows"),
        F.coalesce("zone_rows", F.lit(0)).cast("long").alias("zone_rows"),
        F.coalesce("distinct_zones", F.lit(0)).cast("long").alias("distinct_zones"),
    )
    return both.filter((F.col("directory_rows") > 1) | (F.col("zone_rows") > 1) | (F.col("distinct_zones") > 1))
