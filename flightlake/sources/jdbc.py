"""Exporting the marts to a relational database over JDBC, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH = 1000


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = DEFAULT_BATCH,
    writers: int = 8,
) -> None:
    """Overwrites ``table`` with ``df`` using batched inserts from ``writers`` tasks.

    The number of concurrent connections is bounded by coalescing to
    ``writers`` partitions; each task inserts ``batch_size`` rows per batch.
    """
    (
        df.coalesce(writers)
        .write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .jdbc(url, table, properties=properties or {})
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Reads a table back, split on a numeric column into parallel range queries."""
    if partition_column and bounds:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=partitions,
            properties=properties or {},
        )
    return spark.read.jdbc(url, table, properties=properties or {})


def export_marts(delays: DataFrame, cancellations: DataFrame, url: str, properties: dict | None = None) -> DataFrame:
    """Writes both marts and returns the row counts read back from the database."""
    spark = delays.sparkSession
    export_table(delays, url, "flight_delays", properties)
    export_table(cancellations, url, "flight_cancellations", properties)
    out = None
    for name in ("flight_delays", "flight_cancellations"):
        back = read_table(spark, url, name, properties=properties)
        one = back.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(name).alias("table_name"), "rows_read")
        out = one if out is None else out.unionByName(one)
    return out
