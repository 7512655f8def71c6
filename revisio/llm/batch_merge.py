"""Byte-pair merging of many words at a time, with equal results to merging each alone."""

from __future__ import annotations

import unicodedata

import numpy as np
import regex

from revisio.llm.bpe import NEVER, PIECES, Merger

#: Words up to this many bytes are merged together; longer ones are rare and take the heap.
SHORT = 40
_BITS = 18
#: Pieces of chunks that are written one to a line, and what stands for a line's end among ids.
LINES, END = regex.compile(PIECES.pattern + r"|\n"), b"\xff" * 4


class RuleTable:
    """Merge rules as hash tables for look-ups of whole arrays. What collides goes to the next table."""

    def __init__(self, rules: dict[int, int]):
        keys, values = np.fromiter(rules.keys(), "u8", len(rules)), np.fromiter(rules.values(), "i8", len(rules))
        self.tables, factor = [], 0x9E3779B97F4A7C15
        while len(keys):
            slots = self._slots(keys, factor)
            _, first = np.unique(slots, return_index=True)
            held, found = np.full(1 << _BITS, ~np.uint64(0)), np.full(1 << _BITS, NEVER)
            held[slots[first]], found[slots[first]] = keys[first], values[first]
            self.tables.append((factor, held, found))
            keys, values = np.delete(keys, first), np.delete(values, first)
            factor = (factor * 0xD1342543DE82EF95 + 2) % (1 << 64) | 1

    @staticmethod
    def _slots(keys: np.ndarray, factor: int) -> np.ndarray:
        return (keys * np.uint64(factor)) >> np.uint64(64 - _BITS)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged symbol of each pair in one number, or ``NEVER``."""
        keys = (left << 20 | right).astype("u8")
        out = np.full(keys.shape, NEVER)
        for factor, held, found in self.tables:
            slots = self._slots(keys, factor)
            hit = held[slots] == keys
            out[hit] = found[slots[hit]]
        return out


class BatchMerger:
    """Ids of words, worked out for all words of a length together."""

    def __init__(self, merger: Merger):
        self.merger, self.rules = merger, RuleTable(merger.rules)
        self.inner, self.last = np.array(merger.inner), np.array(merger.last)

    def chunks(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each chunk (without white space), which may hold several words and special strings."""
        lines, plain, found = [], [], {}
        for chunk in chunks:
            if chunk.isalpha() and chunk.islower():  # of bytes: plain ASCII letters
                plain.append(chunk)
            elif b"<|" in chunk or b"\n" in chunk:
                pieces = list(self.merger.pieces(chunk))
                ids = self({p for p in pieces if isinstance(p, bytes)})
                found[chunk] = b"".join([ids[p] if isinstance(p, bytes) else np.int32(p).tobytes() for p in pieces])
            else:
                lines.append(chunk)
        # letters are lowered one by one, so a capital sigma never takes its final form
        text = unicodedata.normalize("NFC", b"\n".join(lines).decode("utf-8", "replace")).replace("Σ", "σ").lower()
        pieces = LINES.findall(text)
        words = {p: p.encode() for p in set(pieces) if p != "\n"}
        merged = self({*plain, *words.values()})
        found.update((w, merged[w]) for w in plain)
        ids = {p: merged[w] for p, w in words.items()} | {"\n": END}
        # the highest byte of an id is never 255, so an end is found only where one is
        found.update(zip(lines, b"".join(map(ids.__getitem__, pieces)).split(END)))
        return found

    def __call__(self, words) -> dict[bytes, bytes]:
        """The ids of each word as packed 32-bit numbers."""
        by_length: dict[int, list[bytes]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        found: dict[bytes, bytes] = {}
        for length, group in by_length.items():
            if length > SHORT:
                found.update((w, np.array(self.merger.symbols(w), dtype="i4").tobytes()) for w in group)
            else:
                self._merge(length, group, found)
        return found

    def _merge(self, length: int, words: list[bytes], found: dict[bytes, bytes]) -> None:
        data = np.frombuffer(b"".join(words), dtype="u1").reshape(-1, length)
        symbols = np.concatenate([self.inner[data[:, :-1]], self.last[data[:, -1:]]], axis=1)
        ranks, at = self.rules(symbols[:, :-1], symbols[:, 1:]), np.arange(len(words))
        while len(at):
            width = symbols.shape[1]
            best = ranks.min(axis=1) if width > 1 else np.full(len(at), NEVER)
            done = best == NEVER
            if done.any():
                packed = symbols[done].astype("<i4").tobytes()
                for k, i in enumerate(at[done].tolist()):
                    found[words[i]] = packed[4 * width * k:4 * width * (k + 1)]
                symbols, ranks, at, best = symbols[~done], ranks[~done], at[~done], best[~done]
                if not len(at):
                    return
            rows, place = np.arange(len(at)), ranks.argmin(axis=1)  # the first of equal pairs
            symbols[rows, place] = best & 0xFFFFF
            keep = np.ones(symbols.shape, dtype=bool)
            keep[rows, place + 1] = False
            symbols = symbols[keep].reshape(len(at), width - 1)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[rows, place] = False
            ranks = ranks[keep].reshape(len(at), width - 2)
            after, before = np.flatnonzero(place < width - 2), np.flatnonzero(place > 0)
            ranks[after, place[after]] = self.rules(symbols[after, place[after]], symbols[after, place[after] + 1])
            ranks[before, place[before] - 1] = self.rules(symbols[before, place[before] - 1], symbols[before, place[before]])
