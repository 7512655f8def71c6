"""The trie of made-up conversations against a plain dictionary of prefixes."""

import random
from hashlib import sha256

import pytest

from revisio.llm.conversation_trie import conversation_trie

KIND = "conv_id long, turn long, role string, text string"


def expected(convs: dict) -> set:
    """``convs`` maps each id to its ordered ``(role, text)`` turns."""
    members, ends = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {}
    for p in members:
        if p:
            children.setdefault(p[:-1], []).append(p)
    totals = {}
    for p in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children.get(p, ())]
        saved = (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        totals[p] = (sum(x[0] for x in below) or 1, saved + sum(x[1] for x in below))
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, ())), *totals[p],
             sha256(",".join(map(str, sorted(ends.get(p, ())))).encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("top_share", [0, 1 / 40, 1])
def test_nodes_equal_a_dictionary_of_prefixes(spark, top_share):
    rng = random.Random(5)
    made = [("user", "Hi"), ("user", "H"), ("userH", "i"), ("", ""), ("assistant", "漢🙂"), ("assistant", "x" * 100_000)]
    convs = {c: [made[min(5, int(rng.expovariate(1)))] for _ in range(rng.randint(0, 7))] for c in range(400)}
    convs |= {c: [("user", "Hi"), ("assistant", "The same.")] for c in range(400, 600)}
    convs[600] = convs[601] = [("user", f"Turn {i}") for i in range(300)]
    rows = [(c, i if i else None, r or None, t or None, "mine") for c, ts in convs.items() for i, (r, t) in enumerate(ts)]
    turns = spark.createDataFrame(rows, KIND + ", depth string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in [*convs, 3, None]], "conv_id long")
    got = [tuple(r) for r in conversation_trie(turns, ids, top_share).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(convs)


def test_no_conversation_has_no_node(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Who?")], KIND)
    assert conversation_trie(turns).count() == conversation_trie(turns.limit(0)).count() == 0
    alone = conversation_trie(turns, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(7, 0, None, 1, 0, 1, 0, sha256(b"7").hexdigest())]
