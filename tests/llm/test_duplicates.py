"""Near-duplicate documents and vectors against comparisons of all pairs."""

import random

import numpy as np
import pytest

from revisio.llm.common import connected_components
from revisio.llm.embedding_forest import near_duplicate_vectors
from revisio.llm.minhash import near_duplicates


def components(n, linked):
    """Smallest place reachable from each of n places."""
    found = list(range(n))
    for i in range(n):
        queue = [i] if found[i] == i else []
        while queue:
            j = queue.pop()
            for k in range(n):
                if found[k] == k and k > i and linked(j, k):
                    found[k] = i
                    queue.append(k)
    return found


def test_documents_equal_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(4000)]
    passage = rng.choices(words, k=30)
    texts = [None, "", " \t", "one two", "ONE  two", "one two three four five"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([12, 60, 150, 900])) + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    want = components(len(texts), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_groups_beyond_a_block_stay_whole(spark, monkeypatch):
    from revisio.llm import minhash

    monkeypatch.setattr(minhash, "BLOCK", 4)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:i] + ["x"] + words[i:]) for i in range(20, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}


@pytest.mark.parametrize("block", [4, 16])
def test_large_groups_equal_all_pairs(spark, monkeypatch, block):
    from revisio.llm import minhash

    monkeypatch.setattr(minhash, "BLOCK", block)
    monkeypatch.setattr(minhash, "FIRST", 1)
    rng, texts = random.Random(9), []
    for base in ([f"{kind}{i}" for i in range(120)] for kind in "xyz"):
        words = list(base)
        for _ in range(40):  # a walk away from the first text, so its ends are not alike
            words[rng.randrange(120)] = f"new{rng.random()}"
            texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    want = components(len(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_ids_that_repeat_or_are_missing_keep_their_links(spark):
    words = [f"w{i}" for i in range(100)]
    near = words[:50] + ["x"] + words[51:]
    rows = [(7, "another text of its own"), (7, " ".join(words)), (9, " ".join(near)), (None, " ".join(words[:-1])), (11, "y " * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 95, 7, False), (7, 1, 7, True), (7, 96, 7, True), (9, 96, 7, False), (11, 1, 11, True)]


def test_no_documents_and_rows_without_id(spark):
    kind = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], kind)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], kind)).collect()
    assert sorted((r.component_id, r.kept) for r in rows) == [(3, False), (3, True), (3, True)]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {}
    for r in connected_components(links).collect():
        found.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, found.values())) == [2, 61]


def test_vectors_reach_nine_tenths_of_all_links(spark):
    rng = np.random.default_rng(5)
    rows, odd = [], [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    for label in (1, 2):
        for center in rng.normal(size=(60, 16)):
            rows += [((center + rng.normal(scale=0.12, size=16)).tolist(), label) for _ in range(6)]
        rows += [(rows[-1][0], label)] * 3
    rows += [(v, 1) for v in odd] + [(rows[0][0], None)]
    table = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    good = range(len(rows) - len(odd) - 1)
    x = np.array([rows[i][0] for i in good], dtype="f4").astype("f8")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([rows[i][1] for i in good])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    for leaf, least in ((2048, 1.0), (64, 0.9)):
        got = {r.vec_id: r for r in near_duplicate_vectors(table, leaf=leaf).collect()}
        links = np.array([got[i].n_links for i in good])
        assert (links <= linked.sum(axis=1) - 1).all() and links.sum() >= least * (linked.sum() - len(x))
        assert all(got[i].n_links == 0 and got[i].kept for i in range(len(x), len(rows)))
    want = components(len(x), lambda a, b: linked[a, b])
    exact = {r.vec_id: r.component_id for r in near_duplicate_vectors(table).collect()}
    assert [exact[i] for i in good] == want
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_groups_of_near_copies_beyond_a_leaf_keep_all_links(spark):
    rng = np.random.default_rng(8)
    x = (rng.normal(size=32) + rng.normal(scale=0.1, size=(3000, 32))).astype("f4")
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    x = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    want = (x @ x.T >= 0.93).sum(axis=1) - 1
    got = {r.vec_id: r for r in near_duplicate_vectors(table, leaf=128).collect()}
    assert want.min() > 2900 and [got[i].n_links for i in range(len(x))] == want.tolist()
    assert {r.component_id for r in got.values()} == {0}
