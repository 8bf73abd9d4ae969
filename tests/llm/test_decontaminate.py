"""Benchmark matches against a word-by-word search."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from flightlake.llm.decontaminate import find_benchmark_text, without_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def by_hand(text, items, window):
    own, hit, named = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        width = min(window, len(item))
        for start in range(len(item) - width + 1 if item else 0):
            for at in range(len(own) - width + 1):
                if own[at : at + width] == item[start : start + width]:
                    hit.update(range(at, at + width))
                    named.add(item_id)
    return len(own), len(hit), named


def made_up_tables():
    """Texts over few words, so that windows overlap, repeat and continue each other."""
    rng = random.Random(5)
    pool = ["a", "B", "été", "x9", "longerthaneightbytes", "longerthaneightbytez", "É"]
    text = lambda n: "".join(rng.choice(pool) + rng.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(20, None), (21, "..."), (3, "a B a")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "?!"), (103, items[0][1]), (103, items[0][1])]
    docs += [(104, "x9 " * 3000 + items[4][1])]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matches_equal_a_word_by_word_search(spark, block_bytes):
    docs, items = made_up_tables()
    frame = spark.createDataFrame(docs, "doc_id int, text string").withColumn("matches", F.lit("mine"))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = find_benchmark_text(frame, benchmark, window=4, block_bytes=block_bytes).collect()
    assert len(found) == len(docs)
    for row in found:
        got = row.matches.n_words, row.matches.n_hit, {m.item_id for m in row.matches.found}
        assert got == by_hand(row.text, items, 4)
        for match in row.matches.found:
            passage = words(row.text)[match.start : match.start + match.length]
            texts = [f" {' '.join(words(t))} " for i, t in items if i == match.item_id]
            assert any(f" {' '.join(passage)} " in t for t in texts)


def test_only_contaminated_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = [(1, passage), (2, passage[:-2]), (3, passage + " other" * 247), (4, passage + " other" * 248), (5, None)]
    frame = spark.createDataFrame(docs, "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, f"start {passage} end")], "item_id int, text string")
    left = without_benchmark_text(frame, benchmark)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == {2, 4, 5}
    nothing = without_benchmark_text(frame.limit(0), benchmark.limit(0))
    assert nothing.count() == 0
    assert without_benchmark_text(frame, benchmark.limit(0)).count() == 5
