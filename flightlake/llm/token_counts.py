"""Token totals of a corpus for every context limit, from an exact histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.lineage import materialised

#: Lengths summed together before the sums of blocks are combined.
BLOCK = 1024


def length_totals(counted: DataFrame, tokens: str = "n_tokens") -> DataFrame:
    """One row per distinct document length, with sums over shorter and longer documents.

    Columns: ``n_tokens``; ``documents`` of exactly this length; ``longer_documents``;
    ``total_tokens`` of the corpus; ``truncated_tokens``, what remains when every document is cut
    at this length; ``share``, the part of documents that are not longer (the quantile of this
    length). Null lengths count as 0. An empty table gives no rows.

    Documents are counted per length before anything is summed, and suffix sums run within blocks
    of lengths and then over one row per block, so no task sees more than the distinct lengths.
    """
    length = F.coalesce(F.col(tokens), F.lit(0)).cast("long")
    histogram = counted.groupBy(length.alias("n_tokens")).agg(F.count("*").alias("documents"))
    histogram = materialised(histogram).withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    own_tokens = F.col("n_tokens") * F.col("documents")

    blocks = histogram.groupBy("block").agg(
        F.sum("documents").alias("in_block"), F.sum(own_tokens).alias("tokens_in_block")
    )
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("in_block").over(later), F.lit(0)).alias("after"),
        F.coalesce(F.sum("tokens_in_block").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("in_block").over(everything).alias("all_documents"),
        F.sum("tokens_in_block").over(everything).alias("total_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summed = histogram.withColumns(
        {
            "longer_here": F.coalesce(F.sum("documents").over(longer), F.lit(0)),
            "tokens_here": F.coalesce(F.sum(own_tokens).over(longer), F.lit(0)),
        }
    ).join(blocks, "block")
    longer_documents = F.col("longer_here") + F.col("after")
    longer_tokens = F.col("tokens_here") + F.col("tokens_after")
    return summed.select(
        "n_tokens",
        "documents",
        longer_documents.alias("longer_documents"),
        "total_tokens",
        (F.col("total_tokens") - longer_tokens + F.col("n_tokens") * longer_documents).alias(
            "truncated_tokens"
        ),
        (1 - longer_documents / F.col("all_documents")).alias("share"),
    )


def truncated_totals(totals: DataFrame, limits: Iterable[int]) -> DataFrame:
    """Tokens left when every document is cut at each of ``limits``: one row, a column per limit.

    Limits between two lengths, below the shortest and above the longest are answered exactly.
    """
    cut = {str(n): F.least("n_tokens", F.lit(n)) * F.col("documents") for n in limits}
    return totals.agg(*(F.sum(kept).alias(limit) for limit, kept in cut.items()))


def length_quantiles(totals: DataFrame, shares: Iterable[float]) -> DataFrame:
    """The least length that at least each of ``shares`` of the documents do not exceed."""
    columns = {str(q): F.min(F.when(F.col("share") >= q, F.col("n_tokens"))) for q in shares}
    return totals.agg(*(value.alias(name) for name, value in columns.items()))
