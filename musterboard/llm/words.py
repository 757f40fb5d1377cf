"""Vectorised 64-bit hashes of the words of many texts, for use inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE, _MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values(fold: bool) -> np.ndarray:
    """A random-looking value for each byte; 0 for the blanks; A-Z as a-z if ``fold``."""
    code = np.arange(256, dtype=np.uint64)
    if fold:
        code[65:91] += np.uint64(32)
    values = mixed(code * _BASE + np.uint64(1))
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(texts: list[str], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin (one entry more than texts).

    A word's hash depends on its bytes alone, not on its place.
    """
    parts = [t.encode() for t in texts]
    raw = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    value = _byte_values(fold)[raw]
    inside = np.concatenate([[False], value != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, int(len(raw)).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * up[:len(raw)], dtype=np.uint64)])
    hashes = mixed((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    return hashes, np.concatenate([[0], np.searchsorted(start, text_ends)])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n consecutive words; position i is the run that begins at word i."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    factor = _BASE
    with np.errstate(over="ignore"):
        for i in range(n):
            out += words[i: i + count] * factor
            factor = factor * _MIX + np.uint64(2)
    return mixed(out)
