"""Repairs of made-up conversations against a search of all edits."""

import random
from functools import cache
from hashlib import sha256

import pytest

from revisio.llm import audit_trail, conversation_repair
from revisio.llm.conversation_repair import repair_report

KIND = "conv_id long, turn long, role string, text string"


def cheapest(rows: list) -> tuple[int, str]:
    """Least cost and first edits for ``(initial, must go, truncated)`` rows, from the end backwards."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i: int, last: str, inserts: int) -> tuple[float, str]:
        found = [(0, "") if i == len(rows) and last in ("", "a") else (float("inf"), "")]
        if inserts < 3:
            cost, edits = best(i, "a" if last == "u" else "u", inserts + 1)
            found.append((cost + 2, "I" + edits))
        if i < len(rows):
            initial, must_go, truncated = rows[i]
            options = [("D", 3, last)]
            if not must_go:
                options.append(("R", 2 + truncated, "a" if last == "u" else "u"))
                if initial and initial in follow[last]:
                    options.append(("K", truncated, initial))
            for edit, cost, now in options:
                more, edits = best(i + 1, now, 0)
                found.append((cost + more, edit + edits))
        return min(found)

    return best(0, "", 0)


def expected(turns: list) -> tuple:
    turns = sorted(((t is not None, t or 0, r or "", sha256((x or "").encode()).digest(), x or "") for t, r, x in turns))
    seen, rows, counts = set(), [], [0, 0, 0]
    for _, _, role, _, text in turns:
        end = text.strip(" \t\n\x0b\f\r")
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end[-1] not in ".!?" else 3
        seen.add((role, text))
        rows.append((role[:1], fault < 2, fault == 2))
        if fault < 3:
            counts[fault] += 1
    numbers = [t[1] for t in turns if t[0]]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits = cheapest(rows)
    lines, last, rest = [], "", iter(turns)
    for edit in edits:
        turn = next(rest) if edit != "I" else None
        if edit != "D":
            last = turn[2] if edit == "K" else "assistant" if last[:1] == "u" else "user"
            lines.append(f"{last}:{turn[4] if turn else ''}")
    return gaps, *counts, illegal, cost, edits, sha256("\n".join(lines).encode()).hexdigest()


def made_conversations() -> dict:
    rng = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "漢. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    convs = {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {k}.")
                 for k in range(rng.randint(1, 9))] for c in range(300)}
    convs[300] = [(k, "user", "Again.") for k in range(60)]
    convs[301] = [(k, "tool", f"Result {k}") for k in range(60)]
    convs[302] = [(5, "user", "x " * 200_000 + "."), *[(6, "assistant", "Same.")] * 40]
    return convs


@pytest.mark.parametrize("block", [20_000, 3])
def test_repairs_equal_a_search_of_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    convs = made_conversations()
    turns = spark.createDataFrame([(c, *t, 1) for c, ts in convs.items() for t in ts], KIND + ", digest int").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert got.keys() == convs.keys()
    assert [c for c in convs if got[c] != expected(convs[c])] == []


def test_equal_hashes_of_different_edits_are_noticed(monkeypatch):
    rows = [("u", False, False), ("u", False, True), ("t", False, False), ("a", True, False), ("t", False, False)] * 6
    for modulus in (1, 2, (1 << 61) - 1):
        monkeypatch.setattr(audit_trail, "MODULUS", modulus)
        audit = audit_trail.Audit(audit_trail.EMPTY)
        for row in rows:
            audit.add(*row)
        assert audit_trail.join_audits([{audit_trail.EMPTY: audit.results()}]) == cheapest(rows)


def test_no_turns_and_no_conversation(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Who?")], KIND)
    assert repair_report(turns).count() == repair_report(turns.limit(0)).count() == 0
