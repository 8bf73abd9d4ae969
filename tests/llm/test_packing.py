"""Token ids against the vocabulary's own library, and packing against its rules."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightlake.llm.packing import best_fit, pack, token_pieces
from flightlake.llm.token_counts import length_quantiles, length_totals, truncated_totals
from flightlake.llm.tokens import encoder, read_vocabulary, with_token_count

# Odd texts made up for the test.
TEXTS = [
    "Hello  world\n\n\n  it's 3.14 o'clock ",
    "été „Straße“ 日本語テキスト 🙂🙂 \u00a0 x\u200b\u0085y\t\t",
    "before<|endoftext|>after <|endoftext|>",
    "a" * 3000 + " " * 3000 + "\r\n" * 50,
    "",
    None,
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_vocabulary_library(vocabulary):
    exact, rng = Tokenizer.from_str(vocabulary), random.Random(2)
    odd = ["".join(chr(rng.choice([32, 10, 39, 97, 115, 233, 768, 8232, 12354, 128512, 160, 49, 43])) for _ in range(200)) for _ in range(200)]
    for text in [t for t in TEXTS if t is not None] + odd:
        assert encoder(vocabulary)(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_pieces_round_trip_and_sequences_have_no_gaps(spark, vocabulary):
    exact = Tokenizer.from_str(vocabulary)
    docs = [(i, t) for i, t in enumerate(TEXTS * 3)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("offset", F.lit("mine"))
    packed = pack(token_pieces(frame, vocabulary, capacity=64), capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in packed:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in docs:
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.length for r in pieces[1:]] == [64] * (len(pieces) - 1)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert pack(token_pieces(frame.limit(0), vocabulary)).count() == 0


def test_best_fit_takes_the_tightest_open_bin():
    rng = np.random.default_rng(0)
    lengths = np.sort(rng.integers(1, 101, 400))[::-1]
    bins, offsets = best_fit(lengths, 100)
    room: dict[int, int] = {}
    for need, found, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist()):
        fitting = [r for r in room.values() if r >= need]
        expected = min(fitting) if fitting else 100
        assert room.get(found, 100) == expected and offset == 100 - expected
        room[found] = expected - need


def test_totals_for_every_limit(spark, vocabulary):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string").withColumn("n_tokens", F.lit("mine"))
    sizes = [r.n_tokens for r in with_token_count(docs, vocabulary).collect()]
    sizes += [5, 5, 5, 3000, None]
    totals = length_totals(spark.createDataFrame([(n,) for n in sizes], "n_tokens long"))
    sizes = [n or 0 for n in sizes]
    for row in totals.collect():
        limit = row.n_tokens
        assert row.documents == sizes.count(limit)
        assert row.longer_documents == sum(n > limit for n in sizes)
        assert row.total_tokens == sum(sizes)
        assert row.truncated_tokens == sum(min(n, limit) for n in sizes)
    limits = [0, 1, 7, 2999, 10**6]
    assert list(truncated_totals(totals, limits).first()) == [sum(min(n, k) for n in sizes) for k in limits]
    assert list(length_quantiles(totals, [0.5, 1.0]).first()) == [sorted(sizes)[(len(sizes) - 1) // 2], max(sizes)]
    assert length_totals(totals.limit(0)).count() == 0
