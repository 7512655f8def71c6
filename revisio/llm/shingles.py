"""Word shingles of texts as 64-bit numbers.

Words are the runs between ASCII white space with A-Z lowered. A text's set has its distinct
five-word shingles; with fewer words, the whole sequence as one; without words, nothing.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
#: A number for each byte, and an odd factor with its inverse modulo 2 ** 64.
BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype="u8")
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_POWERS = [np.ones(1, dtype="u8"), np.ones(1, dtype="u8")]


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` or more powers of the factor and of its inverse."""
    while len(_POWERS[0]) < n:
        for k, base in enumerate((FACTOR, INVERSE)):
            next_power = np.uint64(pow(base, len(_POWERS[k]), 1 << 64))
            _POWERS[k] = np.concatenate([_POWERS[k], _POWERS[k] * next_power])
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that their order is random (a splitmix64 step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_numbers(text: bytes) -> np.ndarray:
    """A number for each word: the polynomial of its bytes, from running sums over the text."""
    data = np.frombuffer(text.lower(), dtype="u1")  # of bytes: only ASCII letters change
    powers, inverses = _powers(len(data) + 1)
    edges = np.flatnonzero(np.diff(~SPACE[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype="u8")
    np.cumsum(BYTES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted, distinct 64-bit numbers of the text's shingles."""
    words = word_numbers(text)
    if not len(words):
        return words
    width = min(WIDTH, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, dtype="u8")
    for i in range(width):
        out = out * np.uint64(FACTOR) + words[i:i + n]
    out = np.sort(mix(out))
    return out[np.concatenate([[True], out[1:] != out[:-1]])]
