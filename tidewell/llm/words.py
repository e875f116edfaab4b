"""Words of many texts at once, hashed with numpy.

Words are runs of digits, letters a-z and non-ASCII characters after A-Z are
lower-cased; everything is done on UTF-8 bytes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from tidewell.llm.frames import SCAN_BYTES

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[65:91] = IS_WORD[128:] = True

# Hashes are polynomials in BASE over random byte values, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
SHINGLE_FACTORS = np.random.default_rng(21).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """base**0 ... base**(size - 1) modulo 2**64."""
    steps = np.full(size, base % (1 << 64), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def room(size: int) -> int:
    """``size`` rounded up, so that few different tables of powers are made."""
    return max(1 << 16, 1 << (size - 1).bit_length())


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the high bits of products over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def find_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in a byte array.

    The bytes are taken in parts that end between words, so the scratch space
    doesn't grow with a text's length.
    """
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + SCAN_BYTES, len(data))
        while stop < len(data) and IS_WORD[data[stop]]:
            stop += 1
        part = data[at:stop]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = IS_WORD[part]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        if len(first):
            size = room(len(part) + 1)
            totals = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[LOWER[part]] * powers(BASE, size)[:len(part)], out=totals[1:])
            back = powers(pow(BASE, -1, 1 << 64), size)[first]
            starts.append(first + at)
            ends.append(last + at)
            hashes.append(mixed((totals[last] - totals[first]) * back))
        at = stop
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(size):
        total += words[j:j + count] * SHINGLE_FACTORS[j]
    return mixed(total + np.uint64(size))
