"""Greedy string tiling: the longest common runs of two word sequences, each word used once."""

from __future__ import annotations

from collections.abc import Iterator

BASE, PRIME = 1_000_003, (1 << 61) - 1


def rolling_hashes(words: list[int], free: list[bool], length: int) -> Iterator[tuple[int, int]]:
    """``(hash, start)`` of each run of ``length`` free words, by Karp and Rabin's rolling hash."""
    oldest, value, run = pow(BASE, length - 1, PRIME), 0, 0
    for i, word in enumerate(words):
        if not free[i]:
            value = run = 0
            continue
        if run == length:
            value -= words[i - length] * oldest
        else:
            run += 1
        value = (value * BASE + word) % PRIME
        if run == length:
            yield value, i - length + 1


def common_runs(a: list[int], free_a: list[bool], b: list[int], free_b: list[bool],
                length: int) -> Iterator[tuple[int, int]]:
    """Starts in ``a`` and ``b`` of equal free runs of ``length`` words."""
    places: dict[int, list[int]] = {}
    for value, i in rolling_hashes(a, free_a, length):
        places.setdefault(value, []).append(i)
    for value, j in rolling_hashes(b, free_b, length):
        for i in places.get(value, ()):
            if a[i:i + length] == b[j:j + length]:
                yield i, j


def tile(a: list[int], b: list[int], free_b: list[bool], shortest: int) -> list[tuple[int, int, int]]:
    """Tiles ``(start in a, start in b, length)``, longest first, of at least ``shortest`` words.

    Again and again the longest run that is free on both sides is sought, by halving the range of
    lengths, and all runs of that length that don't overlap are marked."""
    free_a, free_b, tiles = [True] * len(a), list(free_b), []
    top = min(len(a), len(b))
    while top >= shortest:
        low, high = shortest - 1, top  # a common run of low words exists, or low is too short
        while low < high:
            middle = (low + high + 1) // 2
            if next(common_runs(a, free_a, b, free_b, middle), None):
                low = middle
            else:
                high = middle - 1
        if low < shortest:
            break
        for i, j in list(common_runs(a, free_a, b, free_b, low)):
            if all(free_a[i:i + low]) and all(free_b[j:j + low]):
                free_a[i:i + low] = free_b[j:j + low] = [False] * low
                tiles.append((i, j, low))
        top = low
    return tiles
