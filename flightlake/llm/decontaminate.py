"""Benchmark passages in training text, found by searching suffix arrays of the training text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.text import Words, slices

#: Benchmark text sent to the tasks at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 32 << 20
#: Training text under one suffix array.
SHARD_BYTES = 8 << 20


class Probe(NamedTuple):
    """Test items as word numbers: 0 ends each item, other numbers index ``vocabulary`` from 1."""

    vocabulary: np.ndarray
    stream: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ids: pa.Array


def probe_of(items: pa.Table) -> Probe:
    words = Words(items["text"].combine_chunks())
    vocabulary = np.unique(words.hashes)
    numbers = np.searchsorted(vocabulary, words.hashes) + 1
    lengths = words.counts
    starts = words.rows[:-1] + np.arange(len(lengths))
    stream = np.zeros(len(numbers) + len(lengths), np.int64)
    stream[np.arange(len(numbers)) + np.repeat(np.arange(len(lengths)), lengths)] = numbers
    return Probe(vocabulary, stream, starts, lengths, items["id"].combine_chunks())


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``tokens`` in the order of their suffixes, compared over ``depth`` tokens."""
    order, rank, known = np.argsort(tokens, kind="stable"), tokens, 1
    while known < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-known] = rank[known:] + 1
        pair = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(pair, kind="stable")
        rank = np.empty(len(rank), np.int64)
        rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[:1]]) != 0)
        known *= 2
    return order


def search(
    tokens: np.ndarray, order: np.ndarray, stream: np.ndarray, tests: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each test suffix lies in a suffix array: the range of suffixes that share its words.

    All suffixes are searched at once, one word deeper each time; a suffix whose range has become
    empty leaves the search. ``widths`` says how many words of each must match.
    """
    padded = np.append(tokens, np.zeros(int(widths.max(initial=0)), np.int64))
    low, high = np.zeros(len(tests), np.int64), np.full(len(tests), len(order))
    for deep in range(int(widths.max(initial=0))):
        live = np.flatnonzero((low < high) & (widths > deep))
        wanted = stream[tests[live] + deep]
        bounds = []
        for past in (0, 1):  # the first suffix with this word, then the first with a later one
            a, b = low[live].copy(), high[live].copy()
            while np.any(a < b):
                middle = (a + b) >> 1
                found = padded[order[np.minimum(middle, len(order) - 1)] + deep]
                right = (found < wanted + past) & (a < b)
                a, b = np.where(right, middle + 1, a), np.where(right | (a >= b), b, middle)
            bounds.append(a)
        low[live], high[live] = bounds
    return low, high


def occurrences(words: Words, probe: Probe, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of a test item in a shard: word position, position in the probe, width."""
    nothing = np.zeros(0, np.int64)
    widths = np.minimum(probe.lengths, window)
    if not len(words.hashes) or not np.any(widths):
        return nothing, nothing, nothing
    least = int(widths[widths > 0].min())
    # Only runs of benchmark words can hold a window; everything else separates them.
    at = np.minimum(np.searchsorted(probe.vocabulary, words.hashes), len(probe.vocabulary) - 1)
    known = probe.vocabulary[at] == words.hashes
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    filled = words.rows[:-1][words.counts > 0]
    begins[filled] = known[filled]
    places = np.flatnonzero(known)
    run = np.cumsum(begins)[places] - 1
    long_enough = np.bincount(run)[run] >= least if len(run) else np.zeros(0, bool)
    places, run = places[long_enough], run[long_enough]
    if not len(places):
        return nothing, nothing, nothing
    _, run = np.unique(run, return_inverse=True)
    tokens = np.zeros(len(places) + run[-1] + 1, np.int64)
    origin = np.zeros(len(tokens), np.int64)
    spread = np.arange(len(places)) + run
    tokens[spread], origin[spread] = at[places] + 1, places

    per_item = np.where(probe.lengths > 0, probe.lengths - widths + 1, 0)
    first = np.concatenate([[0], np.cumsum(per_item)])
    tests = np.arange(first[-1]) + np.repeat(probe.starts - first[:-1], per_item)
    width = np.repeat(widths, per_item)
    order = suffix_array(tokens, int(width.max()))
    low, high = search(tokens, order, probe.stream, tests, width)
    found = high - low
    inside = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return (
        origin[order[np.repeat(low, found) + inside]],
        np.repeat(tests, found),
        np.repeat(width, found),
    )


def longest_matches(
    places: np.ndarray, tests: np.ndarray, widths: np.ndarray, rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Joins windows that continue each other: row, item, first word and length of each match."""
    row = np.searchsorted(rows, places, side="right") - 1
    item = np.searchsorted(items, tests, side="right") - 1
    order = np.lexsort((places, places - tests, item, row))
    row, item, places, tests, widths = (x[order] for x in (row, item, places, tests, widths))
    fresh = np.ones(len(places), bool)
    fresh[1:] = (np.diff(places) != 1) | (np.diff(tests) != 1) | (np.diff(row) != 0) | (np.diff(item) != 0)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(places)) - 1 if len(first) else first
    return row[first], item[first], places[first], places[last] + widths[last] - places[first]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "matches",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Adds the struct ``into``: ``n_words`` of the document, ``n_hit`` words inside a match, and
    ``found``, the longest verbatim matches (``item_id``, ``start`` word, ``length`` in words).

    A match has at least ``window`` consecutive words of an item, or all words of a shorter one.
    Null and empty texts have no words and no matches; items without words are never found, and
    items without an id are searched like others and reported with a null id. All columns of
    ``docs`` stay, but one called ``into`` is replaced.

    Tasks build a suffix array over each shard of their training text and binary-search every
    suffix of the test items in it. The items are sent to the tasks in blocks of a bounded size.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    items = items.where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    match = T.StructType(
        [
            T.StructField("item_id", items.schema["id"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
        ]
    )
    result = T.StructType(
        [
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("found", T.ArrayType(match)),
        ]
    )
    found = docs.drop(into)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        found = _search_block(found, probe_of(own.toArrow()), window, text, f"_{into}_{block}", result)
        if block + 1 < blocks:  # one block at a time in the tasks' memory
            found = found.checkpoint()
    if blocks == 1:
        return found.withColumnRenamed(f"_{into}_0", into)
    return _merged(found, [f"_{into}_{b}" for b in range(blocks)], into)


def _search_block(
    docs: DataFrame, probe: Probe, window: int, text: str, into: str, result: T.StructType
) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(probe)
    names = [*docs.columns, into]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe = sent.value
        for batch in slices(batches, text, SHARD_BYTES):
            words = Words(batch.column(text))
            row, item, start, length = longest_matches(
                *occurrences(words, probe, window), words.rows[:-1], probe.starts
            )
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + length, -1)
            covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
            matches = pa.StructArray.from_arrays(
                [probe.ids.take(pa.array(item)), pa.array(start - words.rows[row]), pa.array(length)],
                ["item_id", "start", "length"],
            )
            per_row = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            column = pa.StructArray.from_arrays(
                [
                    pa.array(words.counts),
                    pa.array(np.diff(covered[words.rows])),
                    pa.ListArray.from_arrays(pa.array(per_row), matches),
                ],
                ["n_words", "n_hit", "found"],
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names)

    return docs.mapInArrow(find, T.StructType([*docs.schema.fields, T.StructField(into, result)]))


def _merged(found: DataFrame, parts: list[str], into: str) -> DataFrame:
    """The findings of all blocks as one; words that several blocks hit count once."""
    matches = F.concat(*(F.col(p)["found"] for p in parts))
    by_start = F.array_sort(
        F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b")))
    )
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    covered = F.aggregate(
        by_start,
        start,
        lambda done, m: F.struct(
            F.greatest(done["end"], m["b"]).alias("end"),
            (done["hit"] + F.greatest(m["b"] - F.greatest(m["a"], done["end"]), F.lit(0))).alias("hit"),
        ),
        lambda done: done["hit"],
    )
    merged = F.struct(
        F.col(parts[0])["n_words"].alias("n_words"), covered.alias("n_hit"), matches.alias("found")
    )
    return found.withColumn(into, merged).drop(*parts)


def is_contaminated(matches: str = "matches", share: int = 20):
    """Whether at least one word in ``share`` lies inside benchmark text."""
    hit, words = F.col(matches)["n_hit"], F.col(matches)["n_words"]
    return (hit > 0) & (share * hit >= words)


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with the columns they came with."""
    marked = find_benchmark_text(docs, benchmark, into="_matches", **options)
    return marked.where(~is_contaminated("_matches")).drop("_matches")
