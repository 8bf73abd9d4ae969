"""Best-fit packing: documents laid end to end in training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.text import slices
from flightlake.llm.tokens import encoder

#: Pieces packed together at most; bounds a task's memory, not the result.
BLOCK = 1_000_000


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_token: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encodes documents, ends each with ``end_token`` and cuts those longer than ``capacity``.

    Only the first piece of a cut document is shorter than ``capacity``. Returns per piece the
    key, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit). A null text is empty and gives one piece that holds the end token; rows
    that repeat are packed as often as they occur.
    """
    model = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value)
        for batch in slices(batches, "text"):
            row, piece, start, length, ids = [], [], [], [], []
            for i, content in enumerate(pc.fill_null(batch.column("text"), "").to_pylist()):
                own = np.append(encode(content), end_token).astype("<u4")
                ends = range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)
                for k, end in enumerate(ends):
                    begin = max(0, end - capacity)
                    row.append(i)
                    piece.append(k)
                    start.append(begin)
                    length.append(end - begin)
                    ids.append(own[begin:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=schema.names,
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, schema).withColumnRenamed("key", key)


class OpenBins:
    """Open bins by remaining capacity, under a segment tree of their numbers."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, room: int) -> None:
        self.bins[room].append(bin_id)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes the bin with the least room that still holds ``need``; gives it and its room."""
        count, node = self.count, need + self.leaves
        if not count[node]:
            while node & 1 or not count[node + 1]:  # up, until a subtree to the right has bins
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.bins[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, taken in the given order."""
    free, opened = OpenBins(capacity), 0
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, need in enumerate(lengths.tolist()):
        found = free.take(need)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        bin_id, room = found
        bins[i], offsets[i] = bin_id, capacity - room
        if room > need:
            free.add(bin_id, room - need)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, order: Column | None = None) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity``.

    Pieces are dealt over tasks by a hash of ``order`` (a column or struct that tells them apart),
    and each task packs its share, longest first. A sequence never spans two tasks, so each task
    adds at most a few sequences that are not full. Existing columns of these names are replaced.
    """
    order = F.struct("*") if order is None else order
    kept = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    columns = [f.name for f in kept]
    schema = T.StructType(
        [*kept, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, block, held = TaskContext.get().partitionId() << 36, [], 0

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(block).select(columns).combine_chunks()
            lengths = table["length"].to_numpy()
            longest = np.argsort(-lengths, kind="stable")
            bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            bins[longest], offsets[longest] = best_fit(lengths[longest], capacity)
            return (
                table.append_column("sequence_id", pa.array(bins + first))
                .append_column("offset", pa.array(offsets))
                .to_batches()
            )

        for batch in batches:
            block.append(batch)
            held += batch.num_rows
            if held >= BLOCK:
                yield from packed()
                first, block, held = first + held, [], 0
        if held:
            yield from packed()

    dealt = pieces.select(*columns, F.xxhash64(order).alias("_deal")).repartition("_deal")
    return dealt.sortWithinPartitions("_deal").mapInArrow(place, schema)
