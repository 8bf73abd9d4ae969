"""Suffix arrays of byte strings by induced sorting, as whole-array NumPy steps.

Suffixes are ordered over their first ``depth`` bytes at least; equal ones lie together.
"""

from __future__ import annotations

import numpy as np

#: Symbols of nine bits (a byte and its type) that fit into one 64-bit key.
PACKED = 7


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last suffix is not."""
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    if not len(differs):
        return np.zeros(n, bool)
    following = np.searchsorted(differs, np.arange(n))
    end = differs[np.minimum(following, len(differs) - 1)]
    return (text[end] < text[end + 1]) & (following < len(differs))


def _ranks(keys: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Refines positions in sorted order: ``groups`` holds how many elements lie before each group
    of ties, and ``keys`` orders the members of a group."""
    order = np.lexsort((keys, groups)) if groups.any() else np.argsort(keys)
    return _positions(order, keys[order], groups[order])


def _positions(order: np.ndarray, keys: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """New positions from keys and groups in sorted order; equal keys of a group stay tied."""
    at = np.arange(len(order))
    new_group = np.ones(len(order), bool)
    new_group[1:] = groups[1:] != groups[:-1]
    fresh = new_group.copy()
    fresh[1:] |= keys[1:] != keys[:-1]
    begin = np.maximum.accumulate(np.where(new_group, at, 0))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = groups + np.maximum.accumulate(np.where(fresh, at, 0)) - begin
    return ranks


def _tied(ranks: np.ndarray) -> np.ndarray:
    return np.bincount(ranks, minlength=len(ranks))[ranks] > 1


def sort_leftmost(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sorts the suffixes that begin with a leftmost-smaller substring.

    The substrings get names in their order, then neighbouring names get joint names, and so on,
    until the named stretches are longer than ``depth`` or all names differ.
    """
    symbols = np.zeros(len(text) + PACKED, np.uint64)
    symbols[: len(text)] = (text.astype(np.uint64) << np.uint64(1)) + smaller + np.uint64(1)
    lengths = np.diff(starts, append=len(text) - 1) + 1
    ranks, live, done = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(live):
        keys = np.zeros(len(live), np.uint64)
        for i in range(PACKED):
            symbol = symbols[np.minimum(starts[live] + done + i, len(symbols) - 1)]
            keys = (keys << np.uint64(9)) | np.where(done + i < lengths[live], symbol, 0)
        ranks[live] = _ranks(keys, ranks[live])
        done += PACKED
        live = live[(lengths[live] > done) & _tied(ranks)[live]]
    # As many names as fit into 63 bits are compared at once.
    bits = int(len(ranks) + 1).bit_length()
    together, joined = max(2, 63 // bits), 1
    while 2 * joined <= depth:  # a substring advances by two bytes at least
        live = np.flatnonzero(_tied(ranks))
        if not len(live):
            break
        following = np.append(ranks + 1, np.zeros(1, np.int64))
        keys = ranks[live]
        for i in range(1, together):
            keys = (keys << bits) | following[np.minimum(live + i * joined, len(ranks))]
        order = np.argsort(keys)
        ranks[live] = _positions(order, keys[order], ranks[live][order])
        joined *= together
    return starts[np.argsort(ranks, kind="stable")]


def _induce(text, wanted, seeds, others, letters, up):
    """Places every suffix of one type in front of the suffix that follows it.

    Letters are visited in order; a suffix enters its letter's list when its successor is visited.
    ``seeds`` are the sorted suffixes of the other type, visited after a letter's own list.
    """
    pending: dict[int, list[np.ndarray]] = {int(c): [] for c in letters}
    placed: dict[int, np.ndarray] = {}
    for letter in letters:
        wave = np.concatenate(pending[letter]) if pending[letter] else np.zeros(0, np.int64)
        waves = [wave]
        while len(wave):  # runs of one letter induce each other
            before = wave[wave > 0] - 1
            wave = before[wanted[before] & (text[before] == letter)]
            waves.append(wave)
        placed[letter] = np.concatenate(waves)
        visited = np.concatenate([placed[letter], seeds.get(letter, others)])
        before = visited[visited > 0] - 1
        before = before[wanted[before]]
        first = text[before]
        before, first = (before[first > letter], first[first > letter]) if up else (before[first < letter], first[first < letter])
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            pending[int(text[part[0]])].append(part)
    return placed


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes) in order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = smaller_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    nothing = np.zeros(0, np.int64)
    letters = np.flatnonzero(np.bincount(text, minlength=256)).tolist()

    seeds: dict[int, np.ndarray] = {}
    if len(leftmost):
        ordered = sort_leftmost(text, smaller, leftmost, depth)
        heads = text[ordered]
        for part in np.split(ordered, np.flatnonzero(np.diff(heads)) + 1):
            seeds[int(text[part[0]])] = part
    # The end of the text precedes everything, so the last suffix leads its letter.
    larger = _induce_from_end(text, ~smaller, seeds, nothing, letters)
    backwards = {c: part[::-1] for c, part in larger.items()}
    lesser = _induce(text, smaller, backwards, nothing, letters[::-1], up=False)
    return np.concatenate([part for c in letters for part in (larger[c], lesser[c][::-1])])


def _induce_from_end(text, larger, seeds, nothing, letters):
    """Induces the larger-type suffixes, of which the last suffix is the first visited."""
    sentinel = np.append(text, np.uint8(0)).astype(np.int16) + 1
    sentinel[-1] = 0
    wanted = np.append(larger, False)
    shifted = {c + 1: part for c, part in seeds.items()} | {0: np.array([len(text)])}
    placed = _induce(sentinel, wanted, shifted, nothing, [0, *(c + 1 for c in letters)], up=True)
    return {c: placed[c + 1] for c in letters}


def repeated_starts(text: np.ndarray, valid: np.ndarray, size: int, step: int = 64) -> np.ndarray:
    """Which positions start a string of ``size`` bytes that also starts at another position.

    ``valid`` marks the positions whose string counts. The longest common prefix with a neighbour
    in the suffix array, put in text order, falls by at most one from a position to the next. It is
    measured at every ``step``-th position, and elsewhere only where that leaves it open.
    """
    n, cap = len(text), size + step
    order = suffix_array(text, cap)
    before, after = np.full(n, n), np.full(n, n)
    before[order[1:]], after[order[:-1]] = order[:-1], order[1:]
    padded = np.zeros(n + cap + 8, np.uint8)
    padded[:n] = text
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def common(at: np.ndarray, least: int) -> np.ndarray:
        """Whether ``least`` bytes (whole eights) agree with either neighbour."""
        found = np.zeros(len(at), bool)
        for other in (before[at], after[at]):
            live = np.flatnonzero(~found & (other < n))
            for i in range(0, least, 8):
                live = live[eights[at[live] + i] == eights[other[live] + i]]
            found[live] = True
        return found

    sampled = np.arange(0, n, step)
    known = np.repeat(common(sampled, cap), step)[:n]
    result = known & valid
    open_positions = np.flatnonzero(valid & ~known)
    result[open_positions] = common(open_positions, size)
    return result
