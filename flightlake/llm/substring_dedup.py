"""Removal of long byte strings that occur more than once in a corpus.

Sorting the suffixes of everything at once would not fit anywhere, so the work is cut in shards
that hold all copies of what they hold:

1. Every string of ``size`` bytes is named by its *anchor*, the least hash of the shorter strings
   in it. Equal strings have equal anchors, so a string whose anchor has no second place in the
   corpus is unique. Neighbouring strings mostly share their anchor, which keeps this table small.
2. Stretches of text whose anchors do repeat are cut out of the documents. Anchors that always
   follow each other stay in one stretch. All stretches that begin with the same anchor meet in one
   shard, equal ones as a pair however often they occur.
3. Each shard gets a suffix array; the longest prefixes that neighbours in it share say which
   strings repeat.
4. Should one anchor gather more text than a shard holds, because a passage lies in ever different
   surroundings, its strings are dealt out again, each by the hash of all its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.suffixes import repeated_starts
from flightlake.llm.text import flat, mix, slices

SIZE = 400
#: Bytes of the strings that anchors are chosen from.
ANCHOR_BYTES = 96
#: Text under one suffix array.
SHARD_BYTES = 4 << 20
#: Text that may meet under one anchor.
ANCHOR_LIMIT = 1 << 20
#: Marks the end of a stretch in a shard; no UTF-8 text has this byte.
END = 0xFF

BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
RANGES = "array<struct<start: int, stop: int>>"
# Join keys that cannot be null need no filter, so that Spark shuffles each table once for all joins.
PIECES = "row binary not null, start int not null, anchor long not null, piece binary not null"
HASHED = (
    "anchor long not null, digest binary not null, start int not null, n long not null, "
    "a long not null, b long not null"
)


def rolling_hashes(data: np.ndarray, size: int, base: np.uint64 = BASES[0]) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes; one array step for each bit of ``size``."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    n = len(data) - size + 1
    block, width, factor = mix(data.astype(np.uint64) + np.uint64(1)), 1, base
    total, done = np.zeros(n, np.uint64), 0
    while True:  # blocks of 1, 2, 4 ... bytes, joined as the bits of size say
        if size & width:
            total = total * factor + block[done : done + n]
            done += width
        if 2 * width > size:
            return mix(total)
        block = block[:-width] * factor + block[width:]
        width, factor = 2 * width, np.uint64(int(factor) ** 2 % 2**64)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[: len(values)] = values
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def recurring(hashes: np.ndarray, width: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Whether the least of the windows ``start`` to ``stop`` lies at two places or more of them,
    as it does in text that repeats at short intervals."""
    padded = np.append(hashes, np.zeros(width + 1, np.uint64))
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)
    result = np.zeros(len(start), bool)
    for a in range(0, len(start), 8192):
        own, end = start[a : a + 8192], stop[a : a + 8192] + width - 1
        inside = windows[own]
        first = inside.argmin(axis=1)
        least = inside[np.arange(len(own)), first]
        again = windows[own + first + 1] == least[:, None]
        place = own + first + 1 + again.argmax(axis=1)
        result[a : a + 8192] = again.any(axis=1) & (place < end)
    return result


def ranges_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of each run of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    """Runs of strings that share an anchor: ``row``, ``start``, ``stop``, ``anchor`` and the
    anchors ``before`` and ``after`` in the same text; ``places`` is 2 if it recurs in the run."""
    schema = (
        "row binary not null, start int not null, stop int not null, anchor long not null, "
        "before long, after long, places int not null"
    )
    width = size - ANCHOR_BYTES + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, rows = flat(batch.column("text"))
            hashes = rolling_hashes(data, ANCHOR_BYTES)
            least = sliding_least(hashes, width)
            row = np.repeat(np.arange(batch.num_rows), np.diff(rows))[: len(least)]
            at = np.flatnonzero(np.arange(len(least)) + size <= rows[row + 1])
            if not len(at):
                continue
            row, least = row[at], least[at].view(np.int64)
            fresh = np.ones(len(at), bool)
            fresh[1:] = (row[1:] != row[:-1]) | (least[1:] != least[:-1])
            first = np.flatnonzero(fresh)
            row, anchor, start = row[first], least[first], at[first] - rows[row[first]]
            stop = start + np.diff(first, append=len(at))
            places = 1 + recurring(hashes, width, at[first], at[first] + stop - start)
            same = row[1:] == row[:-1]
            before = pa.array(np.append(0, anchor[:-1]), mask=~np.append(False, same))
            after = pa.array(np.append(anchor[1:], 0), mask=~np.append(same, False))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(row)),
                    pa.array(start.astype(np.int32)),
                    pa.array(stop.astype(np.int32)),
                    pa.array(anchor),
                    before,
                    after,
                    pa.array(places.astype(np.int32)),
                ],
                ["row", "start", "stop", "anchor", "before", "after", "places"],
            )

    return docs.select("row", "text").mapInArrow(find, schema)


def _stretches(docs: DataFrame, size: int) -> DataFrame:
    """Texts cut where anchors repeat: ``row``, ``start``, ``anchor`` and ``piece`` (bytes)."""
    anchors = _anchors(docs, size)

    def steady(other: str) -> Column:
        """Whether every place of an anchor has the same neighbour."""
        return (F.count(other) == F.count("*")) & (F.min(other) == F.max(other))

    repeated = (
        anchors.groupBy("anchor")
        .agg(F.sum("places").alias("n"), steady("before").alias("leads"), steady("after").alias("follows"))
        .where("n > 1")
    )
    runs = anchors.select("row", "start", "stop", "anchor").join(repeated.drop("n"), "anchor")
    run = F.struct("start", "stop", "anchor", F.coalesce("leads", F.lit(False)).alias("leads"), F.coalesce("follows", F.lit(False)).alias("follows"))
    per_row = runs.groupBy("row").agg(F.sort_array(F.collect_set(run)).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, rows = flat(batch.column("text"))
            owner, starts, names, pieces = [], [], [], []
            for i, runs in enumerate(batch.column("runs").to_pylist()):
                k = 0
                while k < len(runs):
                    first = last = runs[k]
                    k += 1
                    while k < len(runs) and last["stop"] == runs[k]["start"] and last["follows"] and runs[k]["leads"]:
                        last = runs[k]
                        k += 1
                    owner.append(i)
                    starts.append(first["start"])
                    names.append(first["anchor"])
                    begin = int(rows[i])
                    pieces.append(data[begin + first["start"] : begin + last["stop"] + size - 1].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(owner, pa.int64())),
                    pa.array(starts, pa.int32()),
                    pa.array(names, pa.int64()),
                    pa.array(pieces, pa.binary()),
                ],
                ["row", "start", "anchor", "piece"],
            )

    return docs.join(per_row, "row").mapInArrow(cut, PIECES)


def _by_suffix_arrays(pieces: DataFrame, size: int) -> DataFrame:
    """Per piece, the ranges of starts whose strings repeat in its shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple[int, bytes, int]] = []
        held = 0

        def found() -> pa.RecordBatch:
            parts = [piece + bytes([END]) for _, piece, n in shard for _ in range(min(n, 2))]
            text = np.frombuffer(b"".join(parts), np.uint8)
            ends = np.cumsum([len(p) for p in parts])
            valid = np.arange(len(text)) + size < np.repeat(ends, np.diff(ends, prepend=0))
            repeats = repeated_starts(text, valid, size)
            result, at = [], 0
            for _, piece, n in shard:
                begins, stops = ranges_of(repeats[at : at + len(piece)])
                result.append([{"start": a, "stop": b} for a, b in zip(begins.tolist(), stops.tolist())])
                at += (len(piece) + 1) * min(n, 2)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([anchor for anchor, _, _ in shard], pa.int64()),
                    pa.array([hashlib.md5(piece).digest() for _, piece, _ in shard], pa.binary()),
                    pa.array(result, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                ],
                ["anchor", "digest", "found"],
            )

        for batch in batches:
            for anchor, piece, n in zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece", "n"))):
                if held >= SHARD_BYTES and anchor != shard[-1][0]:
                    yield found()
                    shard.clear()
                    held = 0
                shard.append((anchor, piece, n))
                held += len(piece) * min(n, 2)
        if shard:
            yield found()

    dealt = pieces.select("anchor", "piece", "n").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(search, f"anchor long not null, digest binary not null, found {RANGES}")


def _by_whole_strings(pieces: DataFrame, size: int) -> DataFrame:
    """The same for anchors with too much text: each string goes by a 128-bit hash of its bytes."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, piece, n in zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece", "n"))):
                data = np.frombuffer(piece, np.uint8)
                a, b = (rolling_hashes(data, size, base).view(np.int64) for base in BASES)
                digest = hashlib.md5(piece).digest()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(a), anchor)),
                        pa.array([digest] * len(a), pa.binary()),
                        pa.array(np.arange(len(a), dtype=np.int32)),
                        pa.array(np.full(len(a), n)),
                        pa.array(a),
                        pa.array(b),
                    ],
                    ["anchor", "digest", "start", "n", "a", "b"],
                )

    strings = pieces.select("anchor", "piece", "n").mapInArrow(
        spread, HASHED
    )
    repeated = strings.groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 1").select("a", "b")
    one = F.struct("start", (F.col("start") + 1).alias("stop"))
    return strings.join(repeated, ["a", "b"]).groupBy("anchor", "digest").agg(F.collect_set(one).alias("found"))


def without_repeats(
    docs: DataFrame, size: int = SIZE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Removes every byte that lies in a string of ``size`` bytes which also starts elsewhere.

    All copies go, the first one too, also within one document and where they overlap. Texts are
    taken as UTF-8 bytes, whole, and matches never cross documents. Returns the key, ``n_bytes``,
    ``removed`` (array of ``start``, ``stop`` in bytes) and ``kept`` (the remaining bytes; they can
    end inside a character). Null texts are empty. Rows that repeat count as copies.
    """
    named = F.concat_ws("\0", F.col(key).cast("string"), F.col(text))
    rows = docs.select(
        F.coalesce(F.unhex(F.md5(named)), F.lit(b"")).alias("row"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")
    )
    stretches = _stretches(rows, size)
    pieces = stretches.groupBy("anchor", "piece").agg(F.count("*").alias("n"))
    crowded = (
        pieces.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("bytes")).where(F.col("bytes") > ANCHOR_LIMIT)
    ).select("anchor")
    found = _by_suffix_arrays(pieces.join(crowded, "anchor", "left_anti"), size).union(
        _by_whole_strings(pieces.join(crowded, "anchor", "left_semi"), size)
    )
    places = stretches.select("row", F.col("start").alias("at"), "anchor", F.unhex(F.md5("piece")).alias("digest"))
    in_text = F.transform(
        "found", lambda r: F.struct((r["start"] + F.col("at")).alias("start"), (r["stop"] + F.col("at")).alias("stop"))
    )
    per_row = (
        places.join(found.where(F.size("found") > 0), ["anchor", "digest"])
        .groupBy("row")
        .agg(F.flatten(F.collect_set(in_text)).alias("found"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = flat(batch.column("text"))
            removed, kept = [], []
            for i, ranges in enumerate(batch.column("found").to_pylist()):
                own = data[at[i] : at[i + 1]]
                if not ranges:
                    removed.append([])
                    kept.append(own.tobytes())
                    continue
                edges = np.zeros(len(own) + 1, np.int64)
                np.add.at(edges, [r["start"] for r in ranges], 1)
                np.add.at(edges, [r["stop"] + size - 1 for r in ranges], -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append([{"start": a, "stop": b} for a, b in zip(*(x.tolist() for x in ranges_of(gone)))])
                kept.append(own[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(np.diff(at)),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    pa.array(kept, pa.binary()),
                ],
                ["key", "n_bytes", "removed", "kept"],
            )

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType)])
    result = f"key {schema['key'].dataType.simpleString()}, n_bytes long, removed {RANGES}, kept binary"
    return rows.join(per_row, "row", "left").mapInArrow(remove, result).withColumnRenamed("key", key)
