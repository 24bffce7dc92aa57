"""Hashes of the words of many texts at once, computed on whole byte arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

WHITE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes of text hashed at once; the arrays of a slice take up to a hundred times as much.
_SLICE = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def hashed_words(texts: Sequence[str | None], lower: bool = False, separators: bytes = WHITE,
                 ends: bytes = b"", stems: tuple[int, ...] = ()) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its words' 64-bit hashes and the number of ``ends`` bytes
    before each word.

    Words are maximal runs of bytes outside ``separators``. ``lower`` folds the
    letters A to Z. Null and empty texts have no words. With ``stems``, hashes
    have a column for the word and one for its first so many bytes each.
    """
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    is_separator, is_end = np.zeros(256, bool), np.zeros(256, bool)
    is_separator[list(separators)] = True
    is_end[list(ends)] = True
    held: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1]) + 1
        if size < _SLICE and i + 1 < len(texts):
            continue
        data = np.frombuffer(separators[:1].join(held) + separators[:1], np.uint8)
        gap = is_separator[data]
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        first, after = edges[::2], edges[1::2]
        up, down = _powers(1 << (max(len(data), _SLICE) - 1).bit_length())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((fold[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
        hashes = mix((sums[after] - sums[first]) * down[first])
        if stems:
            hashes = np.stack([hashes, *(mix((sums[np.minimum(after, first + n)] - sums[first]) * down[first] + np.uint64(n))
                                         for n in stems)], axis=1)
        before = np.cumsum(is_end[data])[first] if ends else np.zeros(len(first), np.int64)
        bounds = np.searchsorted(first, np.cumsum([0, *(len(h) + 1 for h in held)]))
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield hashes[low:high], before[low:high]
        held, size = [], 0


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; with fewer words, of the whole run."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = mix(out + words[i:i + count] + np.uint64(i + 1))
    return out


def run_hashes(words: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the word runs from each ``start`` up to before each ``stop``."""
    up, down = _powers(1 << max(19, (len(words) - 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)])])
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))
