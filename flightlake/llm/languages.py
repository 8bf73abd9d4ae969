"""Language identification that weighs the text against what a page declares and where it lies."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.lineage import materialised
from flightlake.llm.text import FOLD, flat, slices

#: Documents per language, and bytes per document, that a text model is fitted on at most.
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 100_000
#: Places for hashed letter triples.
BUCKETS = 1 << 15
#: Triples of a text depend on each other; beyond so many, more text adds no certainty.
INDEPENDENT_TRIPLES = 60
#: A text is judged by passages of so many triples, each in the language that suits it best, so that
#: a text in several known languages is not taken for a foreign one.
PASSAGE_TRIPLES = 50
#: Texts with fewer triples are too short to tell a foreign language from a name or a rare word.
JUDGED_TRIPLES = 10
#: More triples than these do not narrow how far a text may lie from the usual one.
STEADY_TRIPLES = 400
#: How much further than nearly all held-out texts a text may lie from the usual one.
ROOM = 1.75
#: Chance alone takes texts this far, about five standard deviations of one triple.
LEAST_SPREAD = 10.0
#: How many documents the prior of the level above counts for.
PRIOR_DOCUMENTS = 5.0

EVIDENCE = ("declared", "suffix", "domain", "host")


class TextModel(NamedTuple):
    """Log-probabilities of hashed letter triples: one row per triple, one column per language.

    ``usual`` is the mean log-probability of a triple in unseen texts of each language, and
    ``spread`` the distance below it at which a text is in none of them.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    usual: np.ndarray
    spread: float


def _triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed triples of folded letters, the row of each, and whether it is free of digits; those of
    separators only are left out. Each row begins and ends with a separator, so that a single letter
    has a triple."""
    data, rows = flat(column)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows) + 2)
    if not len(row):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, bool)
    inner = np.ones(len(row), bool)
    inner[rows[:-1] + 2 * np.arange(len(rows) - 1)] = False
    inner[rows[1:] + 2 * np.arange(len(rows) - 1) + 1] = False
    folded = np.zeros(len(row), np.uint32)
    folded[inner] = np.take(FOLD, data)
    codes = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    used = (codes != 0) & (row[:-2] == row[2:])
    digit = (folded >= ord("0")) & (folded <= ord("9"))
    wordy = ~(digit[:-2] | digit[1:-1] | digit[2:])
    return (codes[used] * np.uint32(2654435761)) >> np.uint32(17), row[:-2][used], wordy[used]


def _distance(
    table: np.ndarray, usual: np.ndarray, triples: np.ndarray, row: np.ndarray, n_rows: int
) -> np.ndarray:
    """How far each row's triples lie below the usual likelihood in the languages that suit its
    passages best, comparable between lengths; 0 for rows too short to judge."""
    found = np.bincount(row, minlength=n_rows)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(found) - found, found)
    starts = nth % PASSAGE_TRIPLES == 0
    passage = np.cumsum(starts) - 1
    best = np.full(np.count_nonzero(starts), -np.inf)
    for i in range(table.shape[1]):
        best = np.maximum(best, np.bincount(passage, table[triples, i] - usual[i], len(best)))
    below = -np.bincount(row[starts], best, n_rows) / np.maximum(found, 1)
    return np.where(found >= JUDGED_TRIPLES, below * np.sqrt(np.minimum(found, STEADY_TRIPLES)), 0.0)


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def fit_text_model(
    labelled: DataFrame, languages: Sequence[str], text: str = "text", language: str = "lang"
) -> TextModel:
    """Learns how likely each letter triple is in each language, from a bounded sample of documents
    that carry its label.

    Half of the sample is first held against a model of the other half, to learn how much texts in
    the known languages differ.
    """
    counts = np.zeros((2, BUCKETS, len(languages)))
    short = F.octet_length(text) <= SAMPLE_BYTES
    held_out, worded = [], np.zeros((BUCKETS, len(languages)))
    for i, name in enumerate(languages):
        own = labelled.where((F.col(language) == name) & short).select(F.col(text).alias("text"))
        texts = [row.text for row in own.take(SAMPLE_DOCUMENTS)]
        for half in range(2):
            sample = pa.record_batch([pa.array(texts[half::2], pa.string())], ["text"])
            for part in slices(iter([sample]), "text"):
                triples, _, wordy = _triples(part.column("text"))
                counts[half, :, i] += np.bincount(triples, minlength=BUCKETS)
                if half:
                    worded[:, i] += np.bincount(triples[wordy], minlength=BUCKETS)
                    held_out.append(part.column("text"))
    seen = _log_shares(counts[0] + 1)
    usual = (worded * seen).sum(axis=0) / np.maximum(worded.sum(axis=0), 1)
    distances = [np.zeros(1)]
    for part in held_out:
        triples, row, wordy = _triples(part)
        distances.append(_distance(seen, usual, triples[wordy], row[wordy], len(part)))
    spread = max(LEAST_SPREAD, ROOM * float(np.quantile(np.concatenate(distances), 0.998)))
    return TextModel(tuple(languages), _log_shares(counts.sum(axis=0) + 1), usual, spread)


def _text_evidence(texts: DataFrame, model: TextModel, text: str) -> DataFrame:
    """Every column but the text, and ``from_text``: log-likelihoods, null for a text without letters
    or in none of the languages."""
    sent = texts.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in texts.schema.fields if f.name not in (text, "from_text")]
    n = len(model.languages)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, usual, spread = sent.value.table, sent.value.usual, sent.value.spread
        for batch in slices(batches, text):
            triples, row, wordy = _triples(batch.column(text))
            found = np.bincount(row, minlength=batch.num_rows)
            scores = np.empty((batch.num_rows, n))
            for i in range(n):
                scores[:, i] = np.bincount(row, table[triples, i], batch.num_rows)
            scores *= (np.minimum(found, INDEPENDENT_TRIPLES) / np.maximum(found, 1))[:, None]
            scores -= scores.max(axis=1, keepdims=True)
            foreign = _distance(table, usual, triples[wordy], row[wordy], batch.num_rows) > spread
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * n)
            values = pa.ListArray.from_arrays(offsets, pa.array(scores.reshape(-1)), mask=pa.array((found == 0) | foreign))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), values], [*(f.name for f in kept), "from_text"]
            )

    scores = T.StructField("from_text", T.ArrayType(T.DoubleType()))
    return texts.mapInArrow(score, T.StructType([*kept, scores]))


def _normalised(logs: Column) -> Column:
    top = F.array_max(logs)
    weights = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def identify_languages(
    texts: DataFrame, model: TextModel, text: str = "text", least: float = 0.5
) -> DataFrame:
    """Adds ``language``, its ``probability`` and ``accepted`` to every column but the text.

    ``texts`` may have the columns ``declared`` (the language its markup names), ``suffix`` (of
    the address), ``domain`` and ``host``; a missing column or a null says nothing. A text
    without letters, or with letters unlike those of every language of the model, has a null language
    and is not accepted, whatever its markup names; others are when the best language reaches the
    probability ``least``. Columns of the added names are replaced.

    Each kind of evidence is a table of how often its values go with each language, counted over
    all texts by what their own letters say. Rare values lean on the level above: hosts on their
    domain, all others on the whole corpus. The evidence is multiplied as independent.
    """
    languages = model.languages
    given = [e for e in EVIDENCE if e in texts.columns]
    texts = texts.drop("language", "probability", "accepted")
    scored = materialised(_text_evidence(texts, model, text))
    soft = scored.where("from_text is not null").select(*given, _normalised(F.col("from_text")).alias("p"))
    sums = F.array(*(F.sum(F.col("p")[i]) for i in range(len(languages))))
    total = F.aggregate("n", F.lit(0.0), lambda a, b: a + b)
    whole = soft.agg(sums.alias("n")).first()["n"]
    whole = [(x or 0.0) + 1.0 for x in whole]
    overall = F.array(*(F.lit(x / sum(whole)) for x in whole))

    def leaning(prior: Column) -> Column:
        """Shares of languages for one value, smoothed by ``prior``."""
        joined = F.zip_with("n", prior, lambda n, p: n + PRIOR_DOCUMENTS * p)
        return F.transform(joined, lambda x: x / (total + PRIOR_DOCUMENTS))

    found = scored
    posterior = F.zip_with("from_text", overall, lambda t, p: t + F.log(p))
    hosts_lean_on_domains = "host" in given and "domain" in given
    for kind in given:
        if kind == "domain" and hosts_lean_on_domains:
            continue
        if kind == "host" and hosts_lean_on_domains:
            domains = soft.where("domain is not null").groupBy("domain").agg(sums.alias("n"))
            domains = domains.select("domain", leaning(overall).alias("above"))
            counted = soft.where("host is not null").groupBy("host").agg(
                sums.alias("n"), F.min("domain").alias("domain")
            )
            counted = counted.join(domains, "domain", "left").drop("domain")
            shares = leaning(F.coalesce("above", overall))
        else:
            counted = soft.where(F.col(kind).isNotNull()).groupBy(kind).agg(sums.alias("n"))
            shares = leaning(overall)
        ratio = F.zip_with(shares, overall, lambda s, p: F.log(s / p))
        found = found.join(counted.select(kind, ratio.alias(f"from_{kind}")), kind, "left")
        added = F.coalesce(f"from_{kind}", F.array(*[F.lit(0.0)] * len(languages)))
        posterior = F.zip_with(posterior, added, lambda a, b: a + b)
    found = found.withColumn("posterior", _normalised(posterior))
    probability = F.array_max("posterior")
    names = F.array(*map(F.lit, languages))
    place = F.array_position("posterior", probability).cast("int")
    return found.select(
        *(c for c in scored.columns if c != "from_text"),
        F.when(place > 0, F.get(names, place - 1)).alias("language"),
        probability.alias("probability"),
        F.coalesce(probability >= least, F.lit(False)).alias("accepted"),
    )


def page_text(html: Column) -> Column:
    """What a page shows: scripts, styles, comments, tags and character references are blanks."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")


def declared_language(html: Column) -> Column:
    """The two-letter language in the ``lang`` attribute of ``<html>``, or null."""
    found = F.regexp_extract(html, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2})", 1)
    return F.nullif(F.lower(found), F.lit(""))
