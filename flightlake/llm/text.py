"""Text columns as flat NumPy arrays: bytes, words and word shingles of a whole Arrow batch.

A word is a maximal run of digits, letters a-z (A-Z folded) and non-ASCII characters.
Null texts count as empty. Words never cross rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_CODES = np.arange(256, dtype=np.uint8)
_FOLDED = np.where((_CODES >= ord("A")) & (_CODES <= ord("Z")), _CODES + 32, _CODES).astype(np.uint8)
_IN_WORD = (_FOLDED >= 0x80) | ((_FOLDED >= ord("0")) & (_FOLDED <= ord("9"))) | (
    (_FOLDED >= ord("a")) & (_FOLDED <= ord("z"))
)
#: Bytes of words, A-Z folded; 0 for every separator.
FOLD = np.where(_IN_WORD, _FOLDED, 0).astype(np.uint8)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and the offsets of the rows in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        ends, start = flat(batch.column(column))[1], 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = max(start + 1, stop)
            yield batch.slice(start, stop - start)
            start = stop


class Words:
    """The words of a batch: 64-bit hashes in text order, and where each row's words start."""

    def __init__(self, column: pa.Array):
        data, rows = flat(column)
        folded = np.zeros(len(data) + 8, np.uint8)
        np.take(FOLD, data, out=folded[: len(data)])
        inside = folded[: len(data)] != 0
        fresh = np.zeros(len(data) + 1, bool)
        fresh[rows] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | fresh[1:-1]
        last[:-1] &= ~inside[1:] | fresh[1:-1]
        #: Byte positions of the words in the batch.
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.rows = np.searchsorted(self.starts, rows)
        self.row_bytes = rows
        self.hashes = self._hash(folded)

    def _hash(self, folded: np.ndarray) -> np.ndarray:
        left = self.ends - self.starts
        eights = np.ndarray(len(folded) - 7, "<u8", folded, strides=(1,))
        hashes = mix((eights[self.starts] & _LOW_BYTES[np.minimum(left, 8)]) + _STEP * left.astype(np.uint64))
        longer, at = np.flatnonzero(left > 8), 8
        while len(longer):
            part = eights[self.starts[longer] + at] & _LOW_BYTES[np.minimum(left[longer] - at, 8)]
            hashes[longer] = mix(hashes[longer] * _STEP + part)
            at += 8
            longer = longer[left[longer] > at]
        return hashes

    @property
    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.rows)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``size`` consecutive words, and the offsets of the rows in them.

        A row with fewer words, but not none, has one shingle of all its words.
        """
        n, counts = len(self.hashes), self.counts
        per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        rows = np.concatenate([[0], np.cumsum(per_row)])
        first = np.arange(rows[-1]) + np.repeat(self.rows[:-1] - rows[:-1], per_row)
        length = np.repeat(np.minimum(counts, size), per_row)
        joined = length.astype(np.uint64)
        for i in range(size):
            word = self.hashes[np.minimum(first + i, max(n - 1, 0))] if n else self.hashes
            joined = joined * _STEP + np.where(length > i, word, 0)
        return mix(joined), rows
