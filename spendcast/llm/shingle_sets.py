"""Hashed shingle sets and MinHash values of whole texts, in NumPy.

Texts are handled together, about CHUNK bytes at a time, so that each step is
one operation on long arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK = 1 << 20
_random = np.random.Generator(np.random.PCG64(7))
BYTE = _random.integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ODD = _random.integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts) of the words between ASCII white space."""
    codes = np.frombuffer(data, np.uint8)
    inside = ~BLANK[codes]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    power = np.cumprod(np.full(lengths.max(), BASE, np.uint64))
    return mix(np.add.reduceat(BYTE[codes[inside]] * power[place], first) + lengths.astype(np.uint64)), starts


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct hashed runs of `size` words, sorted. A-Z
    count as a-z. A shorter text is one run; a text without words has none."""
    chunk: list[bytes] = []
    for text in texts:
        chunk.append((text or "").encode("utf-8", "replace").lower())
        if sum(map(len, chunk[-64:])) >= CHUNK or len(chunk) >= 64 and len(chunk) % 64 == 0 and sum(map(len, chunk)) >= CHUNK:
            yield from _sets(chunk, size)
            chunk = []
    yield from _sets(chunk, size)


def _sets(chunk: list[bytes], size: int) -> Iterator[np.ndarray]:
    hashes, starts = word_hashes(b"\n".join(chunk))
    ends = np.searchsorted(starts, np.cumsum([len(c) + 1 for c in chunk])).tolist()
    runs = max(0, len(hashes) - size + 1)
    grams = mix(sum((hashes[k:k + runs] * ODD[k] for k in range(size)), np.zeros(runs, np.uint64)))
    begin = 0
    for end in ends:
        if end - begin >= size:
            yield np.unique(grams[begin:end - size + 1])
        elif end > begin:  # the number of words is part of the hash
            words = hashes[begin:end]
            yield mix((words * ODD[:len(words)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(words)))
        else:
            yield np.empty(0, np.uint64)
        begin = end


def min_hashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """`count` MinHash values for each set; no set may be empty."""
    flat = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(flat * ODD[-1 - k] + BYTE[k], first) for k in range(count)], axis=1)
