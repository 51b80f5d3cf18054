"""64-bit hashes of words, word sequences and byte ranges, computed on arrays."""

from __future__ import annotations

import functools

import numpy as np

_RANDOM = np.random.default_rng(20240229)
#: What each byte value adds to a hash, and the odd base of positions.
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15

LOWER_CASE = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
IS_SPACE = np.isin(np.arange(256), (0x20, *range(0x09, 0x0E)))


@functools.cache
def _powers(bits: int, inverse: bool) -> np.ndarray:
    base = pow(BASE, -1, 1 << 64) if inverse else BASE
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse, modulo 2**64."""
    return _powers(max(10, int(n).bit_length()), inverse)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all of them."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word, in order; ASCII white space parts words."""
    codes = np.frombuffer(data, np.uint8)
    space = IS_SPACE[codes]
    word = np.flatnonzero(~space)
    if not len(word):
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-2) > 1)
    sizes = np.diff(first, append=len(word))
    place = np.arange(len(word)) - np.repeat(first, sizes)
    values = BYTE_VALUES[codes[word]] * powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(values, first))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word sequences, A-Z lower-cased.

    A text with fewer words is one sequence; one without words has none.
    """
    words = word_hashes((text or "").encode().translate(LOWER_CASE))
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k:n + k]
    return np.unique(mix(total))
