"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept and returns those it keeps, with the
columns they came with; the last returns where each piece of a document lies. Rows that repeat a
``doc_id`` are one document, and rows without one always stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.decontaminate import without_benchmark_text
from flightlake.llm.exact_dedup import exact_duplicates
from flightlake.llm.languages import fit_text_model, identify_languages
from flightlake.llm.lineage import ensure_checkpoint_dir
from flightlake.llm.near_dedup import near_duplicates
from flightlake.llm.packing import pack, token_pieces
from flightlake.llm.queries import LANGUAGES, language_evidence, read, vocabulary

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without(docs: DataFrame, decisions: DataFrame, dropped: Column) -> DataFrame:
    """Documents whose ``doc_id`` no decision drops."""
    gone = decisions.where(dropped).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def in_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose text is in no language: those without letters or words."""
    model = fit_text_model(docs, LANGUAGES)
    return without(docs, identify_languages(language_evidence(docs), model), ~F.col("accepted"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of the documents with the same text."""
    return without(docs, exact_duplicates(docs), ~F.col("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return without(docs, near_duplicates(docs), ~F.col("kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    return without_benchmark_text(docs, read(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts the documents' token ids into pieces and packs them in sequences of 2048."""
    return pack(token_pieces(docs, vocabulary()), order=F.struct("doc_id", "piece"))


STAGES: list[tuple[str, Stage]] = [
    ("language", in_known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each stage's result is a Parquet table in
    the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex[:10]}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
