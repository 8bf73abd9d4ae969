"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.lineage import materialised


def components(links: DataFrame) -> DataFrame:
    """The least member (``root``) of the component of every linked ``node``, roots left out.

    ``links`` has columns ``a`` and ``b``. Every round points larger neighbours, then smaller ones,
    at the least node known nearby, until all links are stars around the roots. The rounds grow
    with the logarithm of a component's size, and each only joins and counts link rows.
    """
    stars = materialised(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = _fingerprint(stars)
    while True:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("link")
        )
        stars = materialised(smaller.select("link.*").where("node != root").distinct())
        before, state = state, _fingerprint(stars)
        if state == before:
            return stars


def _fingerprint(stars: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(stars.agg(F.count("*"), F.sum(mixed)).first())
