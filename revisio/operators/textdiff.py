"""Token-level longest-common-subsequence diff of text pairs, run over whole tables.

Spark partitions the pairs; each Python worker diffs the pairs of its Arrow batch with a small
helper. Texts are compared whole: there is no token cap. A common prefix is emitted as equal
tokens first, which keeps typical edits cheap; the rest is compared with whole rows of a table at
a time, held as the bits of integers, so two texts of many thousand tokens fit a worker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex

# Tokens, first match wins, each as long as possible: a run of white space (Unicode), a
# backslash command, a run of ASCII word characters with ' and -, else one code point.
TOKEN_PATTERN = regex.compile(r"\p{White_Space}+|\\[A-Za-z@]+|[A-Za-z0-9_'\-]+|.", regex.DOTALL)

EQUAL, REMOVE, ADD = "equal", "remove", "add"
#: Rows of a table that a worker returns at once.
ROWS_AT_ONCE = 50_000


def tokenize(text: str | None) -> list[str]:
    """Split text into diff tokens; null reads as the empty text."""
    return TOKEN_PATTERN.findall(text or "")


class SuffixOverlap:
    """Lengths of the longest common subsequences of the ends of two token lists.

    For each token of ``a`` one integer holds, as bits, where the length grows along ``b`` read from
    its end. Only every ``step``-th integer is kept; those between are worked out again, block by
    block, when they are asked for in rising order of ``i``."""

    def __init__(self, a: list[str], b: list[str]):
        self.a, self.m, self.step = a, len(b), max(1, math.isqrt(len(a)))
        self.places: dict[str, int] = {}
        for place, token in enumerate(reversed(b)):
            self.places[token] = self.places.get(token, 0) | 1 << place
        self.every, self.block = (1 << self.m) - 1, (-1, [])
        flat = self.every  # a bit is 0 where the length grows
        self.kept = {len(a): flat}
        for i in range(len(a) - 1, -1, -1):
            flat = self._before(i, flat)
            if i % self.step == 0:
                self.kept[i] = flat

    def _before(self, i: int, flat: int) -> int:
        """The integer for ``a[i:]`` from that for ``a[i + 1:]``."""
        match = flat & self.places.get(self.a[i], 0)
        return (flat + match | flat - match) & self.every

    def _flat(self, i: int) -> int:
        start = i - i % self.step
        if i in self.kept:
            return self.kept[i]
        if self.block[0] != start:
            at = min(start + self.step, len(self.a))
            rows = [self.kept[at]]
            for k in range(at - 1, start, -1):
                rows.append(self._before(k, rows[-1]))
            self.block = (start, rows[::-1])  # for start + 1 and on
        return self.block[1][i - start - 1]

    def length(self, i: int, j: int) -> int:
        """Length for ``a[i:]`` and ``b[j:]``."""
        return self.m - j - (self._flat(i) & (1 << self.m - j) - 1).bit_count()


def common_start(a: list[str], b: list[str]) -> int:
    """How many tokens the two lists share at their start."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def diff_steps(a: list[str], b: list[str]) -> Iterator[tuple[str, str]]:
    """``(op, token)`` steps turning ``a`` into ``b``.

    Equal tokens advance both sides; otherwise ``remove`` when what follows without ``a[i]`` has at
    least as much in common as what follows without ``b[j]``, else ``add``. Leftovers are removed,
    then added.
    """
    same = common_start(a, b)
    yield from ((EQUAL, t) for t in a[:same])
    a, b, i, j = a[same:], b[same:], 0, 0
    overlap = SuffixOverlap(a, b) if a and b else None
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            yield EQUAL, a[i]
            i, j = i + 1, j + 1
        elif overlap.length(i + 1, j) >= overlap.length(i, j + 1):
            yield REMOVE, a[i]
            i += 1
        else:
            yield ADD, b[j]
            j += 1
    yield from ((REMOVE, t) for t in a[i:])
    yield from ((ADD, t) for t in b[j:])


def diff_tokens(a: list[str], b: list[str]) -> list[tuple[str, str]]:
    """All of ``diff_steps`` as a list."""
    return list(diff_steps(a, b))


def diff_ops_batches(batches, key_cols, before_col, after_col):
    """``mapInPandas`` body: one output row per op, numbered from 1 per pair, in bounded tables."""
    columns = [*key_cols, "pos", "op", "token"]
    for pdf in batches:
        rows = ((*key, pos, op, token) for *key, x, y in pdf[[*key_cols, before_col, after_col]].itertuples(index=False)
                for pos, (op, token) in enumerate(diff_steps(tokenize(x), tokenize(y)), start=1))
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pd.DataFrame(some, columns=columns)


def diff_count_batches(batches, key_cols, before_col, after_col):
    """``mapInPandas`` body: per pair, the number of equal, removed and added tokens."""
    for pdf in batches:
        counts = []
        for x, y in zip(pdf[before_col], pdf[after_col]):
            a, b = tokenize(x), tokenize(y)
            same = common_start(a, b)
            equal = same + SuffixOverlap(a[same:], b[same:]).length(0, 0)
            counts.append((equal, len(a) - equal, len(b) - equal))
        out = pdf[list(key_cols)].copy()
        out[["n_equal", "n_removed", "n_added"]] = np.array(counts, dtype="i8").reshape(-1, 3)
        yield out
