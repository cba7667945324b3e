"""64-bit hashes of the words of a text, computed on whole byte arrays instead of word by word."""

from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
from pyspark import cloudpickle

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1) modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        factors = np.full(max(size, 1 << 14), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:size]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _blocks(raw: bytes) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK_BYTES`` that end between two words."""
    at = 0
    while at < len(raw):
        stop = min(at + BLOCK_BYTES, len(raw))
        while stop < len(raw) and not _WHITE[raw[stop]]:
            stop += 1
        yield at, stop
        at = stop


def hashed_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (in UTF-8 bytes) of each word; words are runs free of ASCII white space.

    ASCII letters count in lower case; all others are taken as they are.
    """
    raw = text.encode("utf-8", "surrogatepass").lower()
    hashes, starts, ends = [], [], []
    for lo, hi in _blocks(raw):
        codes = np.frombuffer(raw, dtype=np.uint8, count=hi - lo, offset=lo)
        edge = np.flatnonzero(np.diff(~_WHITE[codes], prepend=False, append=False))
        start, end = edge[::2], edge[1::2]
        total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes + np.uint64(1)) * _power(_BASE, len(codes)), out=total[1:])
        hashes.append(scramble((total[end] - total[start]) * _power(_BASE_INVERSE, len(codes) + 1)[start]))
        starts.append(start + lo)
        ends.append(end + lo)
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
