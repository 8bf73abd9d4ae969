"""Token alignment against a brute-force version on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightlake.llm.alignment import align_tokenizers, merge_ends, token_groups
from flightlake.llm.tokens import piece_encoder, read_vocabulary

# Odd texts made up for the test.
TEXTS = [
    "Hello  world\n\n\n  it's 3.14 o'clock ",
    "été „Straße“ 日本語テキスト 🙂🙂   x​\u0085y\t\t",
    "before<|endoftext|>after <s>x</s> <unk><0x41>",
    "a▁b",  # the sign for spaces in names of pieces
    "a\x00b",
    "a" * 3000 + " " * 300 + "\r\n" * 50,
    " ",
    "\n",
    "é",
    "",
    None,
    "Hello world again and again",
    "Hello world again and again",
]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), file.read()


def spelled(models, text):
    """Ids and bytes of both tokenizers' tokens, from the libraries' own calls."""
    a, b = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    found = a.encode(" " + text, add_special_tokens=False)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(c): c for c in visible} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in visible)}
    ids = b.encode(text)
    names = [b.id_to_piece(i) for i in ids]
    b_bytes = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names)]
    return found.ids, [bytes(byte[c] for c in t) for t in found.tokens], ids, b_bytes


def brute_force(models, text):
    """Groups as text and all overlapping pairs of token ids."""
    if not text:
        return "", [], 0, 0
    a_ids, a_bytes, b_ids, b_bytes = spelled(models, text)
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return "", [], 0, 0

    def ranges(parts):
        ends = np.cumsum([len(p) for p in parts]).tolist()
        return list(zip([0, *ends], ends))

    a, b = ranges(a_bytes), ranges(b_bytes)
    common = sorted({e for _, e in a} & {e for _, e in b})
    groups = [
        ",".join(str(i) for i, (_, e) in zip(a_ids, a) if s < e <= t) + "|" + ",".join(str(i) for i, (_, e) in zip(b_ids, b) if s < e <= t)
        for s, t in zip([0, *common], common)
    ]
    links = [(i, j) for i, (s, e) in zip(a_ids, a) for j, (u, v) in zip(b_ids, b) if max(s, u) < min(e, v)]
    return ";".join(groups), links, len(a), len(b)


def test_statistics_equal_brute_force(spark, models):
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "Hello world"), (3, "twice"), (3, "twice")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'mine' as n_a", "1 as block")
    expected = [(i, *brute_force(models, t)) for i, t in docs]
    holders = Counter(pair for _, _, links, *_ in expected for pair in set(links))
    best = defaultdict(int)
    for (a, _), count in holders.items():
        best[a] = max(best[a], count)
    rows = [
        (
            i, n_a, n_b, groups.count(";") + 1 if groups else 0, len(links),
            sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for i, groups, links, n_a, n_b in expected
    ]
    found = align_tokenizers(frame.repartition(4), *models).collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)
    texts = token_groups(frame, *models).collect()
    assert sorted(map(tuple, texts), key=str) == sorted(((i, g) for i, g, *_ in expected), key=str)
    assert align_tokenizers(frame.limit(0), *models).count() == 0
    assert align_tokenizers(frame.where("text is null"), *models).count() == 1


@pytest.mark.parametrize("work", [1, 2, 7, 64])
def test_pieces_of_any_length_give_the_same_merge(work):
    rng = np.random.default_rng(work)
    a, b = (np.unique(np.append(rng.integers(1, 300, 120), 300)) for _ in range(2))
    whole, cut = merge_ends(a, b, 4096), merge_ends(a, b, work)
    for name in ("a", "b", "from_a", "linked", "group"):
        assert (getattr(whole, name) == getattr(cut, name)).all()
    assert whole.group[-1] + 1 == len(np.intersect1d(a, b))


def test_long_texts_encoded_in_parts_have_the_same_ids(models):
    whole, rng = SentencePieceProcessor(model_proto=models[1]), random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b ", " ", "  ", "the", " of", "\n", "é", "▁", "ing "]) for _ in range(60))
        assert piece_encoder(models[1], 7)(text) == whole.encode(text)
