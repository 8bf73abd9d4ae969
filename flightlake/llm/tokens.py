"""Token ids of documents under a byte-level BPE vocabulary file (``tokenizers`` JSON)."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightlake.llm.text import slices

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer texts go to ``tokenizers``, whose splitter has no backtracking limit.
LONG_TEXT = 200_000
#: Characters that ``sentencepiece`` encodes at once.
PART = 1 << 20
#: Stands for a space in the names of pieces.
SPACE = "\u2581"
LONE_SPACE = re.compile(f"(?<=[^ {SPACE}]) (?=[^ {SPACE}])")


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: visible bytes are themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def encoder(model: str, special: bool = True) -> Callable[[str], np.ndarray]:
    """A function from text to token ids for the content of a vocabulary file.

    With ``special`` the names of special tokens in a text stand for these tokens; otherwise they
    are ordinary text.

    Byte-level vocabularies whose ids follow the order of merges are encoded by ``tiktoken``,
    which gives the same ids several times faster; others by ``tokenizers``.
    """
    exact = Tokenizer.from_str(model)
    exact.encode_special_tokens = not special

    def slow(text: str) -> np.ndarray:
        return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    spec = json.loads(model)
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"].get("merges", [])]
    vocab = spec["model"]["vocab"]
    split = spec.get("pre_tokenizer") or {}
    if (
        split.get("type") != "ByteLevel"
        or split.get("add_prefix_space")
        or spec.get("normalizer")
        or any(vocab.get(a + b) != 256 + i for i, (a, b) in enumerate(merges))
    ):
        return slow
    names = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_of_letter()
    ranks = {bytes(map(letters.get, word)): i for word, i in vocab.items() if word not in names}
    fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=names)

    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return slow(text)
        if special:
            return fast.encode_to_numpy(text, allowed_special="all")
        return fast.encode_to_numpy(text, disallowed_special=())

    return encode


def token_bytes(model: str) -> list[bytes]:
    """The text bytes of every token of a byte-level vocabulary, by id; empty for special tokens."""
    spec = json.loads(model)
    names, letters = {t["content"] for t in spec["added_tokens"]}, _byte_of_letter()
    vocab = spec["model"]["vocab"]
    known = [b""] * (max(vocab.values()) + 1)
    for word, i in vocab.items():
        if word not in names:
            known[i] = bytes(map(letters.get, word))
    return known


@lru_cache(maxsize=2)
def piece_encoder(model: bytes, part: int = PART) -> Callable[[str], list[int]]:
    """A function from text to piece ids for the content of a ``sentencepiece`` model file.

    Texts of more than ``part`` characters are encoded in parts, which bounds the memory. They are
    cut at single spaces, which pieces only ever begin with, so the ids are the same.
    """
    pieces = SentencePieceProcessor(model_proto=model)
    names = (pieces.id_to_piece(i) for i in range(pieces.get_piece_size()))
    splits = not any(SPACE in name.lstrip(SPACE) for name in names)

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        while splits and len(text) - start > part:
            cut = LONE_SPACE.search(text, start + part)
            if cut is None:
                break
            ids += pieces.encode(text[start : cut.start()])
            start = cut.end()
        return ids + pieces.encode(text[start:] if start else text)

    return encode


def piece_bytes(model: bytes) -> list[bytes]:
    """The text bytes of every piece, by id; empty for control pieces."""
    pieces = SentencePieceProcessor(model_proto=model)

    def content(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            return bytes([int(name[3:5], 16)])
        return b"" if pieces.is_control(i) or pieces.is_unknown(i) else name.replace(SPACE, " ").encode()

    return [content(i) for i in range(pieces.get_piece_size())]


def read_vocabulary(path: str) -> str:
    """The content of a vocabulary file, to be sent to the tasks; a few megabytes."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_token_count(
    docs: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens"
) -> DataFrame:
    """Every column but the text, and the number of tokens of the whole text (null: 0).

    A column that is already called ``into`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f for f in docs.schema.fields if f.name not in (text, into)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value)
        for batch in slices(batches, text):
            counts = [len(encode(t)) for t in pc.fill_null(batch.column(text), "").to_pylist()]
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64())], [*(f.name for f in kept), into]
            )

    return docs.mapInArrow(count, T.StructType([*kept, T.StructField(into, T.LongType())]))
