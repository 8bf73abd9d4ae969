"""Suffix arrays and repeated strings against plain sorting and counting."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from flightlake.llm.suffixes import repeated_starts, suffix_array


def texts():
    rng = np.random.default_rng(3)
    yield from (b"", b"a", b"ab", b"ba", b"aaaaaaaa", b"mississippi", b"abababab" * 9, b"\xff\x00\xff\x00")
    for letters in (1, 2, 3, 200):
        for n in (5, 40, 700):
            yield bytes(rng.integers(0, letters, n, dtype=np.uint8) + 50)
    block = bytes(rng.integers(60, 80, 300, dtype=np.uint8))
    yield block + b"x" * 100 + block[20:] + b"y" + block


@pytest.mark.parametrize("text", list(texts()))
def test_order_equals_sorting_all_suffixes(text):
    data = np.frombuffer(text, np.uint8)
    found = suffix_array(data, 2 * len(text) + 2).tolist()
    assert found == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("text", list(texts()))
@pytest.mark.parametrize("size", [8, 40])
def test_repeated_starts_equal_counting(text, size):
    valid = np.arange(len(text)) + size <= len(text)
    counts = Counter(text[i : i + size] for i in np.flatnonzero(valid))
    expected = [bool(v) and counts[text[i : i + size]] > 1 for i, v in enumerate(valid)]
    found = repeated_starts(np.frombuffer(text, np.uint8), valid, size, step=16)
    assert found.tolist() == expected
