"""Dense 1-based positions over a whole table without a single-task sort.

Rows are counted per range of the ordering number, and the ranges' counts are
summed into offsets; positions inside a range come from a window over it.
Ranges are taken from the values, never from how Spark happens to split the
table, so adaptive execution cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values per range, so also the most rows of unique values in one window.
RANGE_WIDTH = 4096


def with_position(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Adds ``name``: the 1-based position of each row ordered by the integer ``order_col``.

    ``order_col`` must be unique for the positions to be a rank; NULLs come first.
    """
    below_all = F.lit(-(1 << 62))
    ranged = df.withColumn("_range", F.coalesce(F.floor(F.col(order_col) / RANGE_WIDTH), below_all))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range of values.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return (
        ranged.join(offsets, "_range", "inner")
        .withColumn(name, (F.col("_offset") + inside).cast("long"))
        .drop("_range", "_offset")
    )
