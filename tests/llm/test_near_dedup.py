"""Near duplicates against brute force over all pairs, and signatures against exact overlaps."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from flightlake.llm.graph import components
from flightlake.llm.near_dedup import bag_minhash, missed_links, near_duplicates
from tests.llm.test_decontaminate import words


def bag(text):
    own = words(text)
    return Counter(tuple(own[i : i + 5]) for i in range(max(len(own) - 4, min(len(own), 1))))


def overlap(a, b):
    return (a & b).total() / max(1, (a | b).total())


def classes_by_hand(docs, similarity=0.8):
    bags = [(i, bag(t)) for i, t in docs if bag(t)]
    root = {i: i for i, _ in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(bags):
        for j, b in bags[:k]:
            if overlap(a, b) >= similarity:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def test_classes_equal_brute_force(spark):
    rng = random.Random(3)
    docs = []
    for group in range(40):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(1, 300))]
        for _ in range(rng.choice([1, 1, 2, 3, 9])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 99)}"
            docs.append((len(docs), " ".join(copy)))
    docs += [(1000, None), (1001, ""), (1002, "... !"), (1003, "one"), (1004, "ONE"), (1005, "a b a b " * 2000)]
    frame = spark.createDataFrame(docs + docs[:2], "doc_id long, text string").repartition(3)
    found = near_duplicates(frame).collect()
    assert len(found) == len(docs) + 2
    assert {r.doc_id: r.class_id for r in found} == classes_by_hand(docs)
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)
    assert near_duplicates(frame.limit(0)).count() == 0


def test_links_inside_a_group_of_lookalikes(spark):
    """Variants of one page that are too far apart to be linked, some with a longer copy of their own."""
    rng = random.Random(8)
    page = [f"w{i}" for i in range(200)]
    docs = []
    for variant in range(300):
        text = list(page)
        for at in rng.sample(range(10, 200, 10), 5):
            text[at] = f"v{variant}"
        docs.append(text)
        if variant % 5 == 0:
            docs.append([*text[:100], *(f"n{variant}-{i}" for i in range(13)), *text[100:]])
    rng.shuffle(docs)
    rows = [(i, " ".join(text)) for i, text in enumerate(docs)]
    expected = classes_by_hand(rows)
    assert len(set(expected.values())) == 300
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == expected


def test_signatures_estimate_the_weighted_overlap():
    rng = np.random.default_rng(1)
    items = rng.integers(1, 2**63, 60).astype(np.uint64)
    a, b = rng.integers(1, 40, 60), rng.integers(1, 40, 60)
    row = np.repeat([0, 1], 60)
    signed = bag_minhash(row, np.tile(items, 2), np.concatenate([a, b]), 2, 4096)
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signed[0] == signed[1]).mean() - exact) < 0.035
    alone = bag_minhash(row[:60], items, a, 1, 4096)
    assert (alone[0] == signed[0]).all()


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, (7, 3), (3, 7), (3, 9), (500, 100), (42, 42)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 100 for i in range(101, 161)} | {500: 100, 7: 3, 9: 3}
    assert {r.node: r.root for r in found} == expected
    assert len(found) == len(expected)


def test_unlike_sketches_of_like_texts_are_compared(spark):
    # Sketches made up for the test: they agree in 80 of 128 places, far fewer than usual at this overlap.
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text), (2, f"{text} more")], "id long, text string")
    heads = spark.createDataFrame(
        [(1, bytearray(128), [7, 8]), (2, bytearray(80) + bytearray([1]) * 48, [7, 9])],
        "id long, sketch binary, bands array<long>",
    )
    banded = spark.createDataFrame([(7, 1), (7, 2)], "band long, id long")
    linked = spark.createDataFrame([], "node long, root long")
    found = missed_links(banded, heads, linked, docs, 128, 0.8).collect()
    assert [(r.a, r.b) for r in found] == [(1, 2)]
