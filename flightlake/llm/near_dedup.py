"""Near duplicates by weighted minwise signatures of word-shingle multisets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.graph import components
from flightlake.llm.lineage import materialised
from flightlake.llm.text import Words, mix, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 4
BLOCK_MEMBERS = 1024

_SEED = np.uint64(0xD6E8FEB86659FD93)


def multiset(shingles: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each row: row, shingle, how often it occurs there."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    _, first, counts = np.unique(
        mix(shingles + row.astype(np.uint64) * _SEED), return_index=True, return_counts=True
    )
    return row[first], shingles[first], counts


def _uniform(values: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((values >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def bag_minhash(
    row: np.ndarray, item: np.ndarray, weight: np.ndarray, n_rows: int, size: int
) -> np.ndarray:
    """Signatures of weighted sets: two agree in each place with the chance of their overlap,
    the sum of lesser weights over the sum of greater ones.

    The weights of an item are split into levels [0,1), [1,2), [2,4), [4,8) ... Each level is a
    Poisson process whose rate is its width. Its points carry a time, a place of the signature and
    a weight inside the level, and a row sees those points whose weight is below its own. A place
    keeps its earliest point. A row's processes run until every place has a point before the
    time limit; a limit that was too short is doubled and the row starts again.
    """
    earliest = np.full((n_rows, size), np.inf)
    total = np.bincount(row, weight, n_rows)
    limit = (np.log(size) + 3) * size / np.maximum(total, 1)
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    source = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(source)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level == 0, 1.0, 2.0 ** (level - 1))
    floor = np.where(level == 0, 0.0, width)
    process = mix(item[source] + (level.astype(np.uint64) + np.uint64(1)) * _SEED)
    owner, bound = row[source], weight[source]

    pending = np.ones(n_rows, bool)
    while True:
        live = np.flatnonzero(pending[owner])
        if not len(live):
            return earliest
        time, step = np.zeros(len(live)), np.zeros(len(live), np.uint64)
        while len(live):
            due = (limit[owner[live]] - time) * width[live]
            draws = np.maximum(1, np.ceil(due)).astype(np.int64)
            first = np.cumsum(draws) - draws
            which = np.repeat(np.arange(len(live)), draws)
            nth = step[which] + (np.arange(len(which)) - first[which]).astype(np.uint64)
            at = live[which]
            drawn = mix(process[at] + nth * np.uint64(0x9E3779B97F4A7C15))
            gap = -np.log(_uniform(drawn)) / width[at]
            # A time is the sum of the gaps before it, added one by one, so that it does not
            # depend on how many points were drawn together.
            when = _running_sums(gap, first, draws, time)
            more = mix(drawn ^ _SEED)
            place = (more & np.uint64(0xFFFFFFFF)) % np.uint64(size)
            height = floor[at] + (more >> np.uint64(32)) * 2.0**-32 * width[at]
            seen = np.flatnonzero((when <= limit[owner[at]]) & (height < bound[at]))
            np.minimum.at(earliest.reshape(-1), owner[at[seen]] * size + place[seen].astype(np.int64), when[seen])
            last = first + draws - 1
            going = when[last] <= limit[owner[live]]
            live, time, step = live[going], when[last][going], (step + draws.astype(np.uint64))[going]
        pending = np.isinf(earliest).any(axis=1) & (total > 0)
        limit[pending] *= 2


def _running_sums(gap: np.ndarray, first: np.ndarray, draws: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sums within groups that begin at ``first``, each on top of its ``start``."""
    sums, total = np.empty(len(gap)), start.copy()
    order = np.argsort(-draws, kind="stable")
    alive = np.searchsorted(-draws[order], -np.arange(1, draws.max(initial=0) + 1), side="right")
    for i, n in enumerate(alive):
        group = order[:n]
        total[group] += gap[first[group] + i]
        sums[first[group] + i] = total[group]
    return sums


def signatures(docs: DataFrame, key: str, text: str, bands: int, band_rows: int) -> DataFrame:
    """Per document with words: ``id``, ``content`` (equal for equal shingle multisets),
    ``bands`` and ``sketch``, one byte per place of the signature."""
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[key].dataType),
            T.StructField("content", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
            T.StructField("sketch", T.BinaryType()),
        ]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            shingles, rows = Words(batch.column("text")).shingles(SHINGLE_WORDS)
            found = bag_minhash(*multiset(shingles, rows), n, bands * band_rows)
            parts = found.view(np.uint64).reshape(n, bands, band_rows)
            joined = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (n, 1))
            for i in range(band_rows):
                joined = mix(joined * _SEED + parts[:, :, i])
            sums = np.zeros((n + 1, 2), np.uint64)
            for i in range(2):
                running = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(i) * _SEED)))
                sums[:n, i] = np.diff(running[rows])
            content = [sums[i].tobytes() for i in range(n)]
            sketch = mix(found.view(np.uint64)).astype(np.uint8)
            filled = pa.array(np.diff(rows) > 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(content, pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(n + 1, dtype=np.int32) * bands),
                        pa.array(joined.reshape(-1).view(np.int64)),
                    ),
                    pa.array([line.tobytes() for line in sketch], pa.binary()),
                ],
                schema.names,
            ).filter(filled)

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(sign, schema)


def overlap(left: Words, right: Words, n_rows: int) -> np.ndarray:
    """Weighted overlap of the shingle multisets of each row; 0 where both are empty."""
    (a, at_a), (b, at_b) = left.shingles(SHINGLE_WORDS), right.shingles(SHINGLE_WORDS)
    row = np.concatenate([np.repeat(np.arange(n_rows), np.diff(at)) for at in (at_a, at_b)])
    both = mix(np.concatenate([a, b]) + row.astype(np.uint64) * _SEED)
    _, first, group = np.unique(both, return_index=True, return_inverse=True)
    in_a = np.bincount(group[: len(a)], minlength=len(first))
    in_b = np.bincount(group[len(a) :], minlength=len(first))
    common = np.bincount(row[first], np.minimum(in_a, in_b), n_rows)
    return common / np.maximum(np.bincount(row[first], np.maximum(in_a, in_b), n_rows), 1)


def verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) of ids whose whole texts (``id``, ``text``) overlap enough."""
    schema = T.StructType([pairs.schema["a"], pairs.schema["b"]])
    compared = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = materialised(docs.join(compared, "id").dropDuplicates(["id"]))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            found = overlap(Words(batch.column("text_a")), Words(batch.column("text_b")), batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(found >= similarity))

    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return with_texts.mapInArrow(check, schema)


def with_occurrences(docs: DataFrame) -> DataFrame:
    """``id`` and ``items``: sorted 32-bit hashes, one for every occurrence of a shingle in ``text``."""
    schema = T.StructType([docs.schema["id"], T.StructField("items", T.BinaryType())])

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, rows = Words(batch.column("text")).shingles(SHINGLE_WORDS)
            found = []
            for start, end in zip(rows[:-1], rows[1:]):
                own = np.sort(shingles[start:end])
                nth = np.arange(len(own)) - np.searchsorted(own, own)
                found.append(np.unique(mix(own + nth.astype(np.uint64) * _SEED).astype(np.uint32)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], schema.names)

    return docs.select("id", "text").mapInArrow(items, schema)


def missed_links(
    banded: DataFrame, heads: DataFrame, linked: DataFrame, docs: DataFrame, places: int, similarity: float
) -> DataFrame:
    """Pairs (``a``, ``b``) that share a band, are not yet in one class and seem to overlap enough.

    ``banded`` holds the members (``id``) of each ``band``. Those outside the largest class of their
    band are set against all its members, in blocks of some 1024 by 1024 that spread over the cluster.
    A block first compares sketches, which must agree in nearly as many places as ``similarity`` lets
    expect (six standard deviations below), then short hashes of all shingles. Chance matches of
    these move an overlap by far less than the margin of 0.001, so few pairs remain to be verified.
    """
    enough = places * similarity - 6 * np.sqrt(places * similarity * (1 - similarity))
    members = materialised(
        banded.join(linked.withColumnRenamed("node", "id"), "id", "left").select(
            "band", "id", F.coalesce("root", "id").alias("root")
        )
    )
    split = (
        members.groupBy("band", "root")
        .agg(F.count("*").alias("n"))
        .groupBy("band")
        .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"))
        .where("most < n")
        .select(
            "band",
            "main",
            F.ceil((F.col("n") - F.col("most")) / BLOCK_MEMBERS).cast("int").alias("rows"),
            F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int").alias("columns"),
        )
    )
    apart = materialised(members.join(split, "band"))
    items = with_occurrences(docs.join(apart.select("id").distinct(), "id").dropDuplicates(["id"]))
    known = materialised(items.join(heads.select("id", "sketch", "bands"), "id"))
    placed = apart.join(known, "id").withColumn("at", F.xxhash64("id"))
    entry = ["band", "id", "root", "sketch", "bands", "items", (F.col("root") == F.col("main")).alias("in_main")]
    down = placed.where("root != main").select(
        *entry,
        F.lit(True).alias("is_row"),
        F.expr("int(pmod(at, rows))").alias("row"),
        F.explode(F.expr("sequence(0, columns - 1)")).alias("column"),
    )
    across = placed.select(
        *entry,
        F.lit(False).alias("is_row"),
        F.explode(F.expr("sequence(0, rows - 1)")).alias("row"),
        F.expr("int(pmod(at, columns))").alias("column"),
    )
    ids = members.schema["id"].dataType
    schema = T.StructType([T.StructField("a", ids), T.StructField("b", ids)])

    def compare(block: pa.Table) -> pa.Table:
        is_row = block.column("is_row").to_numpy()
        sketch = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint8).reshape(-1, places)
        _, root = np.unique(block.column("root").to_numpy(), return_inverse=True)
        _, order = np.unique(block.column("id").to_numpy(), return_inverse=True)
        in_main = block.column("in_main").to_numpy()
        bands = block.column("bands").combine_chunks().flatten().to_numpy().reshape(len(sketch), -1)
        band = block.column("band")[0].as_py()
        items = [np.frombuffer(own, np.uint32) for own in block.column("items").to_pylist()]
        other = np.flatnonzero(~is_row)
        found = [np.zeros((0, 2), np.int64)]
        for one in np.flatnonzero(is_row):
            # Two members outside the main class meet twice, so only one order counts.
            left = other[(root[other] != root[one]) & (in_main[other] | (order[other] > order[one]))]
            left = left[(sketch[left] == sketch[one]).sum(axis=1) >= enough]
            # A pair is compared in the first band that it shares.
            first = (bands[left] == bands[one]).argmax(axis=1)
            for two in left[bands[one][first] == band]:
                common = len(np.intersect1d(items[one], items[two], assume_unique=True))
                if common >= (similarity - 0.001) * (len(items[one]) + len(items[two]) - common):
                    found.append(np.array([[one, two]]))
        a, b = np.concatenate(found).T
        return pa.table([block.column("id").take(pa.array(a)), block.column("id").take(pa.array(b))], ["a", "b"])

    blocks = down.unionByName(across).groupBy("band", "row", "column")
    found = blocks.applyInArrow(compare, schema)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Per document: ``class_id``, the least key of its class of near duplicates, and ``kept``.

    Documents are linked when the multisets of their five-word shingles overlap by ``similarity``
    or more (common over united occurrences); a class is what links connect. Documents without
    words are each their own class. Rows that repeat a key are one document. Other columns are
    not read.

    Documents with equal multisets share one representative. Representatives that agree in a band
    of their signatures are compared, on their whole texts, with the first and the last member of
    that band's group, which joins most of a group in one class. Members that are still apart are then
    compared with each other wherever their signatures look alike. Two documents at the limit of 0.8
    agree in 13 of 32 bands on average, and in none with a chance below one in ten million.
    """
    signed = materialised(signatures(docs, key, text, bands, band_rows))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    same = signed.groupBy("content").agg(F.min("id").alias("id"))
    heads = signed.join(same, ["content", "id"], "left_semi").dropDuplicates(["content"])
    banded = heads.select("id", F.explode("bands").alias("band"))
    ends = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = materialised(banded.join(ends.where("first < last"), "band"))
    pairs = materialised(
        shared.select("id", F.explode(F.array("first", "last")).alias("hub"))
        .where("id != hub")
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        .distinct()
    )
    linked = components(verified(pairs, texts, similarity))
    between = shared.where("id != first and id != last").select("band", "id")
    rest = materialised(missed_links(between, heads, linked, texts, bands * band_rows, similarity))
    more = verified(rest, texts, similarity)
    linked = components(linked.toDF("a", "b").union(more))

    classes = same.join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "content", F.coalesce("root", "id").alias("class_id")
    )
    grouped = signed.select("id", "content").join(classes, "content").select("id", "class_id")
    alone = docs.select(F.col(key).alias("id")).join(signed.select("id"), "id", "left_anti")
    return grouped.union(alone.select("id", F.col("id").alias("class_id"))).select(
        F.col("id").alias(key), "class_id", (F.col("id") == F.col("class_id")).alias("kept")
    )
