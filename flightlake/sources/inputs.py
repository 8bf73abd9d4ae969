"""The raw inputs of the warehouse as lazy DataFrames.

A delivery consists of

* ``flight_records`` - one row per data line of a delivered flight file, all
  values as text, keyed by ``(source_file, record_no)``, with ``n_fields`` and
  ``extra_fields`` describing the line's shape;
* ``landing_files`` - the landing-area listing (path, size, arrival time and
  first line of each object);
* ``load_ledger`` - the load attempts recorded so far;
* ``airport_directory`` and ``airport_zones`` - the reference files.

They are read from Parquet (``<base>/<name>.parquet``).  ``sources.csv_files``
turns gzip CSV deliveries into the same shapes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.schemas import AIRPORT_REQUIRED_COLUMNS, LEDGER_SCHEMA, RAW_FLIGHT_COLUMNS

_TEXT = T.StringType()
INPUT_SCHEMAS = {
    "flight_records": T.StructType(
        [T.StructField("source_file", _TEXT), T.StructField("record_no", T.IntegerType())]
        + [T.StructField(c, _TEXT) for c in RAW_FLIGHT_COLUMNS]
        + [T.StructField("n_fields", T.LongType()), T.StructField("extra_fields", _TEXT)]
    ),
    "landing_files": T.StructType(
        [
            T.StructField("path", _TEXT),
            T.StructField("size_bytes", T.LongType()),
            T.StructField("modified_at", T.TimestampNTZType()),
            T.StructField("header_line", _TEXT),
        ]
    ),
    "load_ledger": T.StructType(
        [
            T.StructField(f.name, T.TimestampNTZType()) if f.dataType == T.TimestampType() else f
            for f in LEDGER_SCHEMA.fields
        ]
    ),
    "airport_directory": T.StructType([T.StructField(c, _TEXT) for c in AIRPORT_REQUIRED_COLUMNS]),
}

INPUT_TABLES = (
    "flight_records",
    "landing_files",
    "load_ledger",
    "airport_directory",
    "airport_zones",
)


@dataclass(frozen=True)
class Inputs:
    records: DataFrame
    landing: DataFrame
    ledger: DataFrame
    airport_directory: DataFrame
    airport_zones: DataFrame


class LazyInputs:
    """The five input tables of ``base_dir``, each opened on first use.

    Opening a Parquet table resolves its files and schema on the Spark
    driver, so a query pays only for the tables it reads.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._base = base_dir

    @cached_property
    def records(self) -> DataFrame:
        return read_table(self._spark, self._base, "flight_records")

    @cached_property
    def landing(self) -> DataFrame:
        return read_table(self._spark, self._base, "landing_files")

    @cached_property
    def ledger(self) -> DataFrame:
        return read_table(self._spark, self._base, "load_ledger")

    @cached_property
    def airport_directory(self) -> DataFrame:
        return read_table(self._spark, self._base, "airport_directory")

    @cached_property
    def airport_zones(self) -> DataFrame:
        return read_table(self._spark, self._base, "airport_zones")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads an input table with its declared schema (no footer inference)."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    # Arrival and attempt times are stored without a zone; the warehouse keeps
    # them as session-zone timestamps.
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def read_inputs(spark: SparkSession, base_dir: str) -> LazyInputs:
    """The five input tables under ``base_dir``, opened on first use."""
    return LazyInputs(spark, base_dir)
