"""Vectorised polynomial hashes of byte strings, words and word shingles.

A byte string ``b0 b1 ...`` hashes to the sum of ``value(b_i) * BASE**i``
modulo 2**64, where ``value`` maps each byte to a scattered 64-bit number.
Prefix sums of these terms give the hash of every substring in constant time.
Equal strings always have equal hashes; callers that must be exact compare
the strings behind equal hashes.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every prefix of a byte array, the empty one first."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings ``[start, end)``, independent of where they stand."""
    shift = powers(BASE_INVERSE, len(prefix))
    return (prefix[ends] - prefix[starts]) * shift[starts]


def word_spans(data: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, A-Z lower-cased; words end at ASCII white space."""
    data = np.frombuffer(text.encode().translate(ASCII_LOWER), dtype=np.uint8)
    starts, ends = word_spans(data)
    return mix(span_hashes(prefix_hashes(data), starts, ends))


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words, but not none, has its whole word sequence as
    its only shingle; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total = mix(total + words[i:n + i]) * np.uint64(BASE)
    return np.unique(total)
