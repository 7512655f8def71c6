"""Cheapest edits that bring a conversation's roles into order, with their whole history kept.

Each way of editing the rows so far is a linked node that shares its beginning with all others. Nodes
know their ancestors at distances of powers of two and a rolling hash of their letters, so two equally
cheap histories are compared where they first differ, in a logarithmic number of steps.
"""

from __future__ import annotations

#: States of the repaired roles: nothing yet; after a system turn; after a user; after an assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after keeping a turn of a role's initial, and after a turn whose role is chosen.
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
CHOSEN = (USER, USER, ASSISTANT, USER)
COMPLETE = (EMPTY, ASSISTANT)
CHANGE, DELETE, TRUNCATED = 2, 3, 1

BASE, MODULUS = 1_000_003, (1 << 61) - 1


class Trail:
    """Sequences of letters as nodes of a tree; node 0 is the empty sequence."""

    def __init__(self):
        self.letters, self.depths, self.hashes, self.ancestors = [""], [0], [0], [[]]

    def extend(self, node: int, letter: str) -> int:
        up, k = [node], 0
        while k < len(self.ancestors[up[k]]):  # the ancestor at twice the distance
            up.append(self.ancestors[up[k]][k])
            k += 1
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * BASE + ord(letter)) % MODULUS)
        self.ancestors.append(up)
        return len(self.letters) - 1

    def spell(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))

    def _at(self, node: int, depth: int) -> int:
        while (more := self.depths[node] - depth) > 0:
            node = self.ancestors[node][more.bit_length() - 1]
        return node

    def _same(self, a: int, b: int) -> bool:
        """Whether two nodes of one depth have equal letters, read back to where they meet."""
        while a != b and self.letters[a] == self.letters[b]:
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        return a == b

    def less(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` sort before those of ``b``."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._at(a, depth), self._at(b, depth)
        if self.hashes[x] == self.hashes[y]:
            if self._same(x, y):
                return self.depths[a] < self.depths[b]
            return self.spell(a) < self.spell(b)  # different letters with one hash
        for k in reversed(range(depth.bit_length())):
            if (k < len(self.ancestors[x]) and k < len(self.ancestors[y])
                    and self.hashes[self.ancestors[x][k]] != self.hashes[self.ancestors[y][k]]):
                x, y = self.ancestors[x][k], self.ancestors[y][k]
        if self._same(self.ancestors[x][0], self.ancestors[y][0]):
            return self.letters[x] < self.letters[y]
        return self.spell(a) < self.spell(b)


class Audit:
    """The cheapest edits from state ``entry`` to each state over the rows added so far.

    Edits are Keep, Rerole, Delete and Insert; of equally cheap ones the first in ASCII order counts."""

    def __init__(self, entry: int):
        self.trail, self.best = Trail(), {entry: (0, 0)}  # state -> (cost, node)
        self._insert()

    def _offer(self, found: dict, state: int, cost: int, node: int, letter: str) -> bool:
        old = found.get(state)
        if old and old[0] < cost:
            return False
        node = self.trail.extend(node, letter)
        if old and old[0] == cost and not self.trail.less(node, old[1]):
            return False
        found[state] = (cost, node)
        return True

    def _insert(self) -> None:
        waiting = list(self.best)
        while waiting:
            state = waiting.pop()
            cost, node = self.best[state]
            if self._offer(self.best, CHOSEN[state], cost + CHANGE, node, "I"):
                waiting.append(CHOSEN[state])

    def add(self, initial: str, must_go: bool, truncated: bool) -> None:
        found: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in self.best.items():
            self._offer(found, state, cost + DELETE, node, "D")
            if not must_go:
                cost += TRUNCATED * truncated
                if (state, initial) in KEPT:
                    self._offer(found, KEPT[state, initial], cost, node, "K")
                self._offer(found, CHOSEN[state], cost + CHANGE, node, "R")
        self.best = found
        self._insert()

    def results(self) -> list[tuple[int, int, str]]:
        """``(state, cost, edits)`` for each state that can be reached."""
        return [(state, cost, self.trail.spell(node)) for state, (cost, node) in self.best.items()]


def join_audits(blocks) -> tuple[int, str]:
    """Cost and edits of a whole conversation from its consecutive blocks, each a dictionary from an
    entry state to the ``results`` of an ``Audit``. Beginnings are shared here too."""
    best = {EMPTY: (0, None)}  # state -> (cost, (beginning, edits, number of blocks))
    for block in blocks:
        found: dict[int, tuple] = {}
        for entry, (cost, node) in best.items():
            for state, more, edits in block.get(entry, ()):
                new = (cost + more, (node, edits, node[2] + 1 if node else 1))
                old = found.get(state)
                if not old or new[0] < old[0] or new[0] == old[0] and _before(new[1], old[1]):
                    found[state] = new
        best = found
    cost, node = min((best[s][0], _spell(best[s][1])) for s in COMPLETE if s in best)
    return cost, node


def _spell(node, until=None) -> str:
    parts = []
    while node is not until:
        parts.append(node[1])
        node = node[0]
    return "".join(reversed(parts))


def _before(a, b) -> bool:
    """Whether edits over the same blocks sort first, read back to the beginning that both share."""
    x, y = a, b
    while x is not y:
        x, y = x[0], y[0]
    return _spell(a, x) < _spell(b, x)
