"""A minimal acyclic transducer from words to token ids, laid out for memory mapping.

States with the same continuations are shared, so common endings are stored once. Each arc carries
the number of words that sort before those it leads to; their sum along a path is the word's
position in the table of ids. A file is six little-endian numbers (lengths of the parts), then the
parts in the order of ``PARTS``.
"""

from __future__ import annotations

import mmap
import struct

import numpy as np

#: name, type: arcs as source state and byte in one number, in order, with their targets and words before;
#: word's first id; ids; whether a word ends in a state
PARTS = (("arc", "<i8"), ("target", "<i4"), ("before", "<i4"), ("start", "<i4"), ("ids", "<i4"), ("final", "u1"))


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The transducer of ``entries`` as the bytes of a file."""
    words = sorted(w for w in entries if w)
    registry: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, ((byte, state), ...)), targets before sources
    path: list[list] = [[False, []]]  # states of the last word that may still grow

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in registry:
                registry[state] = len(states)
                states.append(state)
            byte, _ = path[-1][1][-1]
            path[-1][1][-1] = (byte, registry[state])

    last = b""
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        settle(common)
        for byte in word[common:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    settle(0)
    states.append((path[0][0], tuple(path[0][1])))  # the root is the last state

    below: list[int] = []
    arc, target, before = [], [], []
    for state, (final, arcs) in enumerate(states):
        count = int(final)
        for byte, to in arcs:
            arc.append(state << 8 | byte)
            target.append(to)
            before.append(count)
            count += below[to]
        below.append(count)
    lengths = np.cumsum([0, *(len(entries[w]) for w in words)])
    parts = {"arc": arc, "target": target, "before": before, "start": lengths,
             "final": [s[0] for s in states], "ids": [i for w in words for i in entries[w]]}
    return (struct.pack(f"<{len(PARTS)}q", *(len(parts[n]) for n, _ in PARTS))
            + b"".join(np.asarray(parts[n], dtype=t).tobytes() for n, t in PARTS))


class Lexicon:
    """Looks words up in a mapped file, whose pages all workers of a machine share."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self._map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        lengths = struct.unpack_from(f"<{len(PARTS)}q", self._map)
        at = 8 * len(PARTS)
        for (name, kind), n in zip(PARTS, lengths):
            setattr(self, name, np.frombuffer(self._map, dtype=kind, count=n, offset=at))
            if name == "ids":
                self._ids_at = at
            at += n * np.dtype(kind).itemsize

    def find(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of those ``words`` that are in the lexicon, as little-endian 32-bit numbers. All
        words take each step through the automaton together."""
        if not len(self.arc):
            return {}
        lengths = np.fromiter(map(len, words), "i8", len(words))
        data, places = np.frombuffer(b"".join(words), dtype="u1"), np.cumsum(lengths) - lengths
        rows, state, index = np.flatnonzero(lengths), np.full(len(words), len(self.final) - 1), np.zeros(len(words), "i8")
        ended = []
        for step in range(int(lengths.max(initial=0))):
            keys = state[rows] << 8 | data[places[rows] + step]
            arcs = np.minimum(np.searchsorted(self.arc, keys), len(self.arc) - 1)
            hit = self.arc[arcs] == keys
            rows, arcs = rows[hit], arcs[hit]
            index[rows] += self.before[arcs]
            state[rows] = self.target[arcs]
            over = lengths[rows] == step + 1
            ended.append(rows[over])
            rows = rows[~over]
        found = np.concatenate([*ended, np.empty(0, "i8")]).astype("i8")
        found = found[self.final[state[found]] > 0]
        low, high = (self._ids_at + 4 * self.start[index[found] + k].astype("i8") for k in (0, 1))
        return {words[i]: self._map[a:b] for i, a, b in zip(found.tolist(), low.tolist(), high.tolist())}

    def get(self, word: bytes) -> bytes | None:
        """The word's ids, or None if it isn't in the lexicon."""
        return self.find([word]).get(word)
