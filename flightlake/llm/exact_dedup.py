"""Exact duplicates, found in three combining steps that a hot text cannot overload."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups that each text is spread over between the local and the global step.
SALTS = 32


def folded(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    by_letter = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(ascii_only, F.lower(text)).otherwise(by_letter)


def exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = SALTS
) -> DataFrame:
    """Per document: the group of documents whose folded text is the same, and which one stays.

    Columns: the key, ``keep_id`` (the largest key of the group), ``group_size``, ``kept`` and
    ``text_sha256``. A null text equals an empty one. Rows that repeat a key are one document
    and share its decision, but count in ``group_size``. Other columns are not read.

    Every task first combines its own copies; the survivors meet in one of ``salts`` groups per
    digest, and the winners of those groups meet once more. Each step groups by the whole text, so
    texts are only combined when they are equal. Documents learn their group through the digest.
    """
    rows = docs.select(F.col(key).alias("id"), folded(F.col(text)).alias("content"))
    digest = F.sha2("content", 256)
    salt = F.pmod(F.xxhash64("id"), F.lit(salts))
    salted = rows.groupBy(digest.alias("digest"), salt.alias("salt"), "content").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    winners = salted.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    return (
        rows.select("id", digest.alias("digest"))
        .join(winners.drop("content"), "digest")
        .select(
            F.col("id").alias(key),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )
