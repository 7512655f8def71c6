"""Byte-pair merging for tokenizers whose words end in a marked symbol and lose their white space.

Texts are cut at ASCII white space first. No token, normalisation or special string of this kind
of vocabulary spans a space, so each chunk is worked out once and remembered within a bound.
"""

from __future__ import annotations

import json
import os
import unicodedata
from heapq import heapify, heappop, heappush

import regex

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Chunks a worker remembers before it starts afresh, and the longest of them in bytes.
REMEMBERED, LONGEST = 200_000, 64
#: Stands for the rank of a pair that never merges.
NEVER = 1 << 60


def read_vocabulary(tokenizer_path: str | None = None) -> bytes:
    """The tokenizer's JSON file, read on the driver and sent to workers as a broadcast."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merger:
    """A vocabulary's merge rules over symbol numbers."""

    def __init__(self, source: bytes):
        spec = json.loads(source)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        # (left, right) packed in one number -> (rank, merged symbol) packed in one number
        self.rules = {vocab[a] << 20 | vocab[b]: rank << 20 | vocab[a + b]
                      for rank, (a, b) in enumerate(model["merges"])}
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + end] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}

    def merge(self, word: bytes) -> tuple[list[int], int]:
        """Pop the lowest-ranked adjacent pair until none can merge.

        Returns the symbols by position, with -1 where one was merged into its left neighbour,
        and the number of merges."""
        symbols = [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]]
        n, rules, merges = len(symbols), self.rules, 0
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [rule << 40 | i for i in range(n - 1)
                if (rule := rules.get(symbols[i] << 20 | symbols[i + 1])) is not None]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i, rule = top & 0xFFFFFFFFFF, top >> 40
            j = after[i]
            if symbols[i] < 0 or j >= n or rules.get(symbols[i] << 20 | symbols[j]) != rule:
                continue  # one of the pair has merged with another symbol since
            symbols[i], symbols[j] = rule & 0xFFFFF, -1
            merges += 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rule := rules.get(symbols[i] << 20 | symbols[k])) is not None:
                    heappush(heap, rule << 40 | i)
            h = before[i]
            if h >= 0 and (rule := rules.get(symbols[h] << 20 | symbols[i])) is not None:
                heappush(heap, rule << 40 | h)
        return symbols, merges

    def symbols(self, word: bytes) -> list[int]:
        """The symbols left after all merges. In a short word the lowest rank is found by looking
        at all pairs, which takes less time than a heap."""
        if len(word) > 40:
            return [s for s in self.merge(word)[0] if s >= 0]
        symbols, rules = [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]], self.rules
        ranks = [rules.get(a << 20 | b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while ranks and (rule := min(ranks)) != NEVER:
            i = ranks.index(rule)
            symbols[i] = rule & 0xFFFFF
            del symbols[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rules.get(symbols[i] << 20 | symbols[i + 1], NEVER)
            if i:
                ranks[i - 1] = rules.get(symbols[i - 1] << 20 | symbols[i], NEVER)
        return symbols

    def pieces(self, chunk: bytes):
        """Special ids and the byte words of one chunk, in order."""
        if chunk.isalpha() and chunk.islower():  # of bytes: plain ASCII letters
            return [chunk]
        return self._cut(chunk)

    def _cut(self, chunk: bytes):
        text = chunk.decode("utf-8", "replace")
        for part in self.specials.split(text) if "<|" in text else (text,):
            if part in self.special:
                yield self.special[part]
            elif part:
                # letters are lowered one by one, so a capital sigma never takes its final form
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for piece in PIECES.findall(plain):
                    yield piece.encode("utf-8")


class Remembered(dict):
    """What ``work`` gives for each chunk, kept for short chunks up to a bound.

    When half the bound is reached, the younger half becomes the older one, from which chunks that
    are met again return; so frequent chunks stay."""

    def __init__(self, work, bound: int = REMEMBERED):
        super().__init__()
        self.work, self.older, self.half = work, {}, bound // 2

    def __missing__(self, chunk: bytes):
        value = self.older.get(chunk)
        if value is None:
            value = self.work(chunk)
        if len(chunk) <= LONGEST:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[chunk] = value
        return value
