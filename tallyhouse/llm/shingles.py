"""Hashes of words and of runs of words, for many texts at once.

A word is a stretch without ASCII white space, with A-Z in lower case. Word
hashes are differences of one running polynomial over the bytes, so a batch
costs a few array operations whatever the number of its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2 ** 64)
_BATCH_BYTES = 1 << 20
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, dtype=np.uint64)] * 2


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, for at least n places."""
    if len(_powers[0]) < n:
        n = max(n, _BATCH_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(n, base, dtype=np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order; null texts have none."""
    batch: list[bytes] = []
    size = 0
    for text in texts:
        batch.append((text or "").encode().lower())
        size += len(batch[-1]) + 1
        if size >= _BATCH_BYTES:
            yield from _hash_batch(batch)
            batch, size = [], 0
    yield from _hash_batch(batch)


def _hash_batch(texts: list[bytes]) -> Iterator[np.ndarray]:
    if not texts:
        return
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    white = _WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(data))
    running = np.cumsum(_BYTE_VALUES[data] * powers[:len(data)])
    hashes = scramble((running[ends - 1] - running[starts - 1]) * inverses[starts])
    places = np.cumsum([0] + [len(t) + 1 for t in texts])
    yield from np.split(hashes, np.searchsorted(starts, places[1:-1] + 1))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; fewer words are one run, no words none."""
    runs = max(len(words) - width + 1, min(len(words), 1))
    mixed = np.zeros(runs, dtype=np.uint64)
    for i in range(min(width, len(words))):
        mixed = scramble(mixed * np.uint64(3) + words[i:i + runs] + np.uint64(1))
    return np.unique(mixed)
