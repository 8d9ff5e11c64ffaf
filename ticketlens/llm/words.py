"""Words of many texts at once, as 64-bit hashes, and hashes of their shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_RANDOM = np.random.default_rng(20240117)
_EXACT = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BYTES = _EXACT.copy()
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_PLACES = _RANDOM.integers(0, 2**64, 1 << 16, np.uint64) | np.uint64(1)
_IN_SHINGLE = _RANDOM.integers(0, 2**64, 64, np.uint64) | np.uint64(1)

#: Bytes that part words: ASCII white space, or everything in ASCII but letters, digits and ``_``.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not (chr(b).isalnum() or b == 95) for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Words in text order: hashes, first and last-plus-one byte, and each row's first word (one entry more)."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray


def split(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = WHITE_SPACE, exact: bool = False) -> Words:
    """Words of the rows that lie at ``offsets`` in ``data``.

    Equal hashes mean equal words, but for A-Z and a-z unless ``exact``.
    """
    base, data = int(offsets[0]), data[offsets[0]:offsets[-1]]
    at = np.asarray(offsets) - base
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~apart[data]
    cut = np.zeros(n + 1, bool)
    cut[at] = True  # no word goes on in the next row
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    if not len(start):
        return Words(np.zeros(0, np.uint64), start, end, np.zeros(len(at), np.int64))
    size = end - start
    chars = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)  # place within the word
    values = (_EXACT if exact else _BYTES)[data[inside[1:-1]]] * _PLACES[chars & 0xFFFF]
    total = np.add.reduceat(values, np.cumsum(size) - size)
    return Words(mixed(total + size.astype(np.uint64)), start + base, end + base, np.searchsorted(start, at))


def shingles(words: Words, length: int) -> list[np.ndarray]:
    """The set of ``length``-word shingles of each row, sorted by hash; a shorter row is one shingle."""
    h, n = words.hash, len(words.hash)
    if n >= length:
        whole = sum((h[k:n - length + 1 + k] * _IN_SHINGLE[k] for k in range(length)), np.uint64(0))
        whole = mixed(whole)
    sets = []
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if b - a >= length:
            sets.append(np.unique(whole[a:b - length + 1]))
        elif b > a:
            short = (h[a:b] * _IN_SHINGLE[:b - a]).sum(dtype=np.uint64)
            sets.append(mixed(np.array([short + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
