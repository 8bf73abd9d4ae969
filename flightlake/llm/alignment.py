"""Alignment of two tokenizers: which of their tokens cover the same text, and how often they do.

Tokenizer A is a byte-level BPE vocabulary, B a ``sentencepiece`` model, which puts a space before
every text; A gets that space too. Offsets are bytes of space and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.lineage import written
from flightlake.llm.text import slices
from flightlake.llm.tokens import encoder, piece_bytes, piece_encoder, token_bytes

#: Token ends that one piece of a merge takes.
PIECE = 1024
ID_BITS = 32


@dataclass(frozen=True)
class Merge:
    """Token ends of A and B in one order, as counts of the tokens that end before each."""

    a: np.ndarray
    b: np.ndarray
    from_a: np.ndarray  # whether the end is one of A's
    linked: np.ndarray  # whether tokens a and b begin to share text that ends here
    group: np.ndarray


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, work: int = PIECE) -> Merge:
    """Merges two rising lists of token ends whose last entries are equal.

    The merge is a path through the grid of both lists. Binary searches along its diagonals find
    where it stands after every ``work`` steps; the pieces between are independent and equally long,
    and all advance together. Of equal ends A's comes first. An end links the tokens that both cover
    the byte before it, once per pair. A group closes where both have an end: pieces count their own
    groups, and the counts of the pieces before stitch together groups that cross a boundary.
    """
    total, last = len(a_ends) + len(b_ends), np.iinfo(np.int64).max
    # Beyond both ends the path goes on in A.
    a_next = np.concatenate([a_ends, np.full(work + 1, last)])
    b_next = np.append(b_ends, last)
    steps = np.arange(0, total, work)
    low, high = np.maximum(steps - len(b_ends), 0), np.minimum(steps, len(a_ends))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = a_next[middle] <= b_next[steps - middle - 1]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    a, b = low, steps - low
    shape = (work, len(steps))
    at_a, at_b, from_a = np.empty(shape, np.int32), np.empty(shape, np.int32), np.empty(shape, bool)
    for step in range(work):
        at_a[step], at_b[step] = a, b
        first = np.less_equal(a_next[a], b_next[b], out=from_a[step])
        a, b = a + first, b + ~first
    shared = ~from_a & (at_a > 0) & (a_next[at_a - 1] == b_next[at_b])
    closed = np.cumsum(shared, axis=0, dtype=np.int32)
    before = np.cumsum(closed[-1]) - closed[-1]
    group = closed - shared + before

    def in_order(grid: np.ndarray) -> np.ndarray:
        return grid.T.ravel()[:total]

    return Merge(*map(in_order, (at_a, at_b, from_a, ~shared, group)))


@dataclass(frozen=True)
class Tokenizers:
    """Both encoders, and what their tokens stand for."""

    a_model: str
    b_model: bytes

    @classmethod
    @lru_cache(maxsize=1)
    def load(cls, a_model: str, b_model: bytes) -> Tokenizers:
        return cls(a_model, b_model)

    def __post_init__(self) -> None:
        a, b = token_bytes(self.a_model), piece_bytes(self.b_model)
        names = [f"{i}{sep}".encode() for known, ends in ((a, ",|"), (b, ",;")) for i in range(len(known)) for sep in ends]
        for name, value in {
            "a_bytes": pa.array(a, pa.large_binary()),
            "b_bytes": pa.array(b, pa.large_binary()),
            "names": pa.array(names, pa.large_binary()),
        }.items():
            object.__setattr__(self, name, value)

    def encode(self, texts: list[str | None]) -> tuple[list, list]:
        """Ids of A and B per text; none for texts that the tokens don't spell again."""
        a_encode, b_encode = encoder(self.a_model, special=False), piece_encoder(self.b_model)
        a_ids, b_ids, nothing = [], [], np.zeros(0, np.int64)
        for text in texts:
            a, b = nothing, nothing
            if text:
                spaced = f" {text}"
                a, b = a_encode(spaced).astype(np.int64), np.array(b_encode(text), np.int64)
                plain = spaced.encode()
                if joined(self.a_bytes, a) != plain or joined(self.b_bytes, b) != plain:
                    a, b = nothing, nothing
            a_ids.append(a)
            b_ids.append(b)
        return a_ids, b_ids


def joined(table: pa.Array, ids: np.ndarray) -> bytes:
    """The entries of a table at the given places, end to end."""
    data = table.take(pa.array(ids)).buffers()[2]
    return data.to_pybytes() if data else b""


class Aligned:
    """The alignment of all texts of a batch; every text's last tokens end together."""

    def __init__(self, tokenizers: Tokenizers, texts: list[str | None]):
        a_ids, b_ids = tokenizers.encode(texts)
        self.n_a, self.n_b = np.array([len(a) for a in a_ids]), np.array([len(b) for b in b_ids])
        self.a_ids, self.b_ids = np.concatenate(a_ids), np.concatenate(b_ids)
        self.tokenizers = tokenizers

        def ends(table: pa.Array, ids: np.ndarray) -> np.ndarray:
            return np.cumsum(pc.binary_length(table).to_numpy()[ids])

        a_ends, b_ends = ends(tokenizers.a_bytes, self.a_ids), ends(tokenizers.b_bytes, self.b_ids)
        self.merge = merge_ends(a_ends, b_ends)
        #: First end of each text in the merge, and the end of the last.
        self.rows = np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How often ``flags``, one per token end, hold in each text."""
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[self.rows])

    def groups(self) -> Iterator[memoryview]:
        """Per text, its groups as ``a1,a2|b1;a3|b2,b3``."""
        merge = self.merge
        a_group, b_group = merge.group[merge.from_a], merge.group[~merge.from_a]
        # Tokens of a group stand together, A's first; a sign after each says what follows.
        names = np.empty(len(merge.a), np.int64)
        a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        names[np.arange(len(a_group)) + np.searchsorted(b_group, a_group)] = 2 * self.a_ids + a_last
        offset = 2 * len(self.tokenizers.a_bytes)
        names[np.arange(len(b_group)) + np.searchsorted(a_group, b_group, "right")] = offset + 2 * self.b_ids + b_last
        found = self.tokenizers.names.take(pa.array(names))
        at = np.frombuffer(found.buffers()[1], np.int64)[self.rows] if len(names) else self.rows
        data = memoryview(found.buffers()[2] or b"")
        for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
            yield data[start : max(start, end - 1)]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Per pair of tokens that share text: its text, and A's id and B's id in one number."""
        merge = self.merge
        text = np.repeat(np.arange(len(self.n_a)), self.per_text(merge.linked))
        ids = self.a_ids[merge.a[merge.linked]] << ID_BITS | self.b_ids[merge.b[merge.linked]]
        return text, ids


def token_groups(docs: DataFrame, a_model: str, b_model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of each text in the smallest groups that cover the same bytes in A and B.

    Columns: the key and ``groups``, such as ``a1,a2|b1;a3|b2,b3`` with decimal ids in text order.
    Texts that are null, empty or not spelled again by their tokens have an empty one.
    """
    models = docs.sparkSession.sparkContext.broadcast((a_model, b_model))
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("groups", T.StringType())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Aligned(Tokenizers.load(*models.value), batch.column("text").to_pylist())
            groups = pa.array([bytes(g).decode() for g in found.groups()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("key"), groups], names=schema.names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(align, schema).withColumnRenamed("key", key)


def _list_of(values: pa.Array) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _squeezed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<i8").tobytes(), "zstd", asbytes=True)


def _restored(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * count, "zstd", asbytes=True), "<i8")


def align_tokenizers(docs: DataFrame, a_model: str, b_model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of A and B overlap in each document, and how usual its pairs are.

    Columns: the key; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``, the pairs of an A and a B
    token that share text; ``count_sum``, over the links, of how many documents hold the same pair of
    ids linked; ``n_best``, links whose count is the highest of their A id; and ``groups_sha256`` of
    the text that :func:`token_groups` gives, empty without tokens. Repeated rows count as documents
    of their own. Texts without tokens, see there, have zeros.

    Texts are encoded once, in blocks. A block asks for the counts of its own pairs, each once however
    often it occurs, so that frequent pairs are no frequent keys.
    """
    models = docs.sparkSession.sparkContext.broadcast((a_model, b_model))
    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    document = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            *(T.StructField(name, T.LongType()) for name in sizes),
            T.StructField("groups_sha256", T.StringType()),
        ]
    )
    block = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("documents", T.ArrayType(document)),
            T.StructField("pairs", T.ArrayType(T.LongType())),
            T.StructField("holders", T.ArrayType(T.LongType())),
            # Which document uses which pair, as rising numbers, and how often.
            T.StructField("n_uses", T.LongType()),
            T.StructField("uses", T.BinaryType()),
            T.StructField("times", T.BinaryType()),
        ]
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for number, batch in enumerate(slices(batches, "text"), number):
            found = Aligned(Tokenizers.load(*models.value), batch.column("text").to_pylist())
            merge = found.merge
            text, ids = found.links()
            where, pairs = pd.factorize(ids)
            uses, times = np.unique(text * len(pairs) + where, return_counts=True)
            holders = np.bincount(uses % max(len(pairs), 1), minlength=len(pairs))
            columns = {
                "n_a": found.n_a,
                "n_b": found.n_b,
                "n_groups": found.per_text(~merge.linked),
                "n_links": found.per_text(merge.linked),
            }
            digests = [hashlib.sha256(g).hexdigest() if g else "" for g in found.groups()]
            documents = pa.StructArray.from_arrays(
                [batch.column("key"), *(pa.array(columns[name], pa.int64()) for name in sizes), pa.array(digests, pa.string())],
                names=document.names,
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]),
                    _list_of(documents),
                    _list_of(pa.array(pairs, pa.int64())),
                    _list_of(pa.array(holders, pa.int64())),
                    pa.array([len(uses)]),
                    pa.array([_squeezed(np.diff(uses, prepend=0))]),
                    pa.array([_squeezed(times)]),
                ],
                names=block.names,
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    blocks = written(rows.mapInArrow(align, block))
    held = blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("held"))
    counts = held.groupBy(F.col("held.pairs").alias("pair")).agg(F.sum("held.holders").alias("count"))
    same_a = Window.partitionBy(F.shiftright("pair", ID_BITS))
    known = counts.withColumn("best", F.col("count") == F.max("count").over(same_a))
    asked = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(known, "pair").groupBy("block").agg(
        F.collect_list(F.struct("place", "count", "best")).alias("answers")
    )
    result = T.StructType(
        [
            document["key"],
            *(T.StructField(name, T.LongType()) for name in [*sizes, "n_best", "count_sum"]),
            document["groups_sha256"],
        ]
    )

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                documents = batch.column("documents")[i].values
                n_best, count_sum = np.zeros(len(documents), np.int64), np.zeros(len(documents), np.int64)
                answer = batch.column("answers")[i].values
                if answer is not None:
                    place = answer.field("place").to_numpy()
                    count, best = np.empty(len(place), np.int64), np.empty(len(place), np.int64)
                    count[place] = answer.field("count").to_numpy()
                    best[place] = answer.field("best").to_numpy(zero_copy_only=False)
                    n_uses = batch.column("n_uses")[i].as_py()
                    uses = np.cumsum(_restored(batch.column("uses")[i].as_buffer(), n_uses))
                    times = _restored(batch.column("times")[i].as_buffer(), n_uses)
                    text, place = np.divmod(uses, len(place))
                    np.add.at(n_best, text, times * best[place])
                    np.add.at(count_sum, text, times * count[place])
                yield pa.RecordBatch.from_arrays(
                    [
                        documents.field("key"),
                        *(documents.field(name) for name in sizes),
                        pa.array(n_best),
                        pa.array(count_sum),
                        documents.field("groups_sha256"),
                    ],
                    names=result.names,
                )

    answered = blocks.drop("pairs", "holders").join(answers, "block", "left")
    return answered.mapInArrow(total, result).withColumnRenamed("key", key)
