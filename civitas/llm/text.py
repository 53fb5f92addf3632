"""Small helpers for batches of texts inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# Letters and digits make words; so do all bytes beyond ASCII.
_WORD_BYTE = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_BYTE_KEYS = np.random.default_rng(7).integers(0, 1 << 64, (64, 256), np.uint64).ravel()
_PLACE_KEYS = np.random.default_rng(8).integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts in a row, and where each text's start;
    the last entry of the second array is the number of words."""
    parts = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    in_word = _WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    bounds = np.searchsorted(starts, begins)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    keys = _BYTE_KEYS[((place & 63) << 8) + data[in_word]] + place.astype(np.uint64)
    return mix(np.add.reduceat(keys, first)), bounds


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(n):
        total += words[j:j + count] * _PLACE_KEYS[j]
    return mix(total)


def text_slices(texts: pd.Series, limit: int = 4_000_000) -> Iterator[slice]:
    """Consecutive slices of about ``limit`` characters."""
    start = size = 0
    for i, n in enumerate(texts.str.len()):
        if size and size + n > limit:
            yield slice(start, i)
            start, size = i, 0
        size += n
    yield slice(start, len(texts))
