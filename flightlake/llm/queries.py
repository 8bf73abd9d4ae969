"""Queries that run the corpus operators over whole tables of a data folder."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.alignment import align_tokenizers
from flightlake.llm.decontaminate import find_benchmark_text, is_contaminated
from flightlake.llm.exact_dedup import exact_duplicates
from flightlake.llm.languages import (
    declared_language,
    fit_text_model,
    identify_languages,
    page_text,
)
from flightlake.llm.licenses import find_licenses
from flightlake.llm.near_dedup import near_duplicates
from flightlake.llm.packing import pack, token_pieces
from flightlake.llm.personal_data import PATTERNS, TERM, find_personal_data
from flightlake.llm.substring_dedup import without_repeats
from flightlake.llm.token_counts import length_totals
from flightlake.llm.tokens import read_vocabulary, with_token_count
from flightlake.llm.url_filter import ALLOW, BLOCK, UNWANTED, address_rule, host_of, judge_urls
from flightlake.llm.whitening import whiten

#: Languages of the corpus.
LANGUAGES = ("en", "de", "fr", "es")

#: Addresses whose treatment is settled, whatever the general patterns say.
ADDRESS_RULES = (
    address_rule(BLOCK, "net", "/"),
    address_rule(ALLOW, "example.net", "/en/"),
    address_rule(BLOCK, "example.com", "/de/"),
    address_rule(ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    marked = find_benchmark_text(docs, read(spark, data_dir, "benchmark"))
    names = F.array_sort(F.array_distinct("matches.found.item_id").cast("array<string>"))
    return marked.select(
        "doc_id",
        "matches.n_words",
        "matches.n_hit",
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text but for the case of A-Z, and which one stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def language_evidence(docs: DataFrame) -> DataFrame:
    """Documents with their declared language, and their source as the host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the passages of 400 bytes that occur elsewhere."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return without_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every web page, and how sure it is."""
    docs, pages = read(spark, data_dir, "documents"), read(spark, data_dir, "pages")
    host = host_of(F.col("url"))
    web = pages.select(
        "page_id",
        page_text(F.col("html")).alias("text"),
        declared_language(F.col("html")).alias("declared"),
        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"),
        F.nullif(F.substring_index(host, ".", -2), F.lit("")).alias("domain"),
        F.nullif(host, F.lit("")).alias("host"),
    )
    texts = language_evidence(docs).unionByName(web, allowMissingColumns=True)
    found = identify_languages(texts, fit_text_model(docs, LANGUAGES))
    return found.select("doc_id", "page_id", "language", "probability", "accepted")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in each document, with their place and how complete they are."""
    return find_licenses(read(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document, and which document of it stays."""
    return near_duplicates(read(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the address rule that says so."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, [*ADDRESS_RULES, *UNWANTED])
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens the corpus has, whole and cut at every context limit."""
    docs = read(spark, data_dir, "documents").select("text")
    return length_totals(with_token_count(docs, vocabulary()))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(read(spark, data_dir, "documents"), vocabulary())
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(digests, order=F.struct("doc_id", "piece"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in whitened coordinates along the eight leading components."""
    return whiten(read(spark, data_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary overlap in each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return align_tokenizers(read(spark, data_dir, "documents"), vocabulary(), pieces)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))

    def places(*kinds: str) -> Column:
        each = (F.transform(kind, partial(_place, kind)) for kind in kinds)
        return F.array_join(F.concat(*each), ",")

    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(places(*PATTERNS), 256).alias("base_sha256"),
        places(*PATTERNS, TERM).alias("spans"),
    )


def _place(kind: str, match: Column) -> Column:
    return F.concat_ws(":", F.lit(kind), match["start"], match["end"])
