"""Words and word shingles as 64-bit numbers, shared by the operators on word sequences.

Words are runs of letters, digits and underscores in lower case; punctuation and
white space only separate them. A word's number is a weighted sum of its characters
under fixed random 64-bit weights, so a text is cut and numbered in a few array steps.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def word_characters() -> np.ndarray:
    """For every code point, whether it belongs to a word."""
    return np.fromiter((chr(c).isalnum() or c == 0x5F for c in range(0x110000)), bool, 0x110000)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_numbers(text: str | None) -> np.ndarray:
    """The number of each word of a text, in order."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.concatenate([[False], word_characters()[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    length = ends - starts
    letters = codes[inside[1:-1]].astype(np.uint64)
    first = np.cumsum(length) - length
    place = np.arange(len(letters)) - np.repeat(first, length)
    return mix(np.add.reduceat((letters + np.uint64(1)) * _WEIGHTS[place % len(_WEIGHTS)], first))


def shingle_hashes(numbers: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``n`` words; a shorter text is one shingle, no words give none."""
    if len(numbers) == 0:
        return numbers
    n = min(n, len(numbers))
    out = np.zeros(len(numbers) - n + 1, np.uint64)
    for i in range(n):
        out = out * _STEP + numbers[i:len(numbers) - n + 1 + i]
    return mix(out)


def shingle_set(text: str | None, n: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_hashes(word_numbers(text), n))
