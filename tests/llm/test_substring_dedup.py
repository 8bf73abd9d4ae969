"""Removed passages against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlake.llm import substring_dedup
from flightlake.llm.substring_dedup import without_repeats


def by_hand(texts, size):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        gone = set()
        for i in range(len(d) - size + 1):
            if counts[d[i : i + size]] > 1:
                gone.update(range(i, i + size))
        yield bytes(b for i, b in enumerate(d) if i not in gone), len(gone)


@pytest.mark.parametrize("limit", [1 << 20, 700])
def test_kept_bytes_equal_counting_every_string(spark, monkeypatch, limit):
    monkeypatch.setattr(substring_dedup, "ANCHOR_LIMIT", limit)
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdé ß") for _ in range(n))
    common, passages = text(130), [text(rng.randint(90, 700)) for _ in range(8)]
    texts = [
        "".join(rng.choice([text(rng.randint(0, 200)), rng.choice(passages), common]) for _ in range(rng.randint(1, 6)))
        for _ in range(60)
    ]
    texts += [None, "", "short", passages[0], passages[0], "x" * 2000, "ab" * 300, common, common + "y", "é" * 130]
    docs = list(enumerate(texts)) + [(0, texts[0]), (None, texts[1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit("mine"))
    found = without_repeats(frame.repartition(5), size=120).collect()
    expected = Counter((i, kept, n) for (i, _), (kept, n) in zip(docs, by_hand([t for _, t in docs], 120)))
    got = Counter((r.doc_id, bytes(r.kept), sum(s.stop - s.start for s in r.removed)) for r in found)
    assert got == expected
    assert without_repeats(frame.limit(0)).count() == 0


def test_planted_passages_go_and_nothing_else(spark):
    # Made-up prose; passages of 60 to 90 words stand in two to five texts each.
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(n))
    texts = [words(rng.randint(50, 400)) for _ in range(60)]
    for _ in range(12):
        passage = words(rng.randint(60, 90))
        for i in rng.sample(range(40), rng.randint(2, 5)):
            texts[i] += f" {passage} {words(20)}"
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in without_repeats(frame).collect()}
    for i, (kept, n) in enumerate(by_hand(texts, 400)):
        removed = found[i].removed
        assert bytes(found[i].kept) == kept and sum(r.stop - r.start for r in removed) == n
        assert found[i].n_bytes == len(texts[i])
    assert all(not found[i].removed for i in range(40, 60))
    assert sum(bool(r.removed) for r in found.values()) > 20
