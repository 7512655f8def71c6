"""Exact copies against grouping by the whole text."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from revisio.llm import exact_copies as copies


def lowered(text) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_texts() -> list:
    rng = random.Random(11)
    base = ["".join(rng.choices("abdgkmy ÉéΣ漢🙂\n", k=rng.choice([3, 700, 9000]))) for _ in range(30)]
    return [None, "", "", "Same TEXT", "same text", "É", "é", "x" * 300_000, "X" * 300_000, "x" * 300_001,
            *base, *rng.choices(base, k=40), *(b + "!" for b in base)]


def test_groups_equal_whole_texts(spark):
    texts = made_texts()
    rows = [(i, t, "mine", 1.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, recipe string, keep_id double")
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lowered(t), []).append(i)
    got = {r.doc_id: r for r in copies.exact_copies(docs).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert got[i][1:] == (max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest())


def test_rows_without_id_and_empty_tables(spark):
    kind = "doc_id long, text string"
    rows = spark.createDataFrame([(None, "a"), (2, "A"), (2, "a"), (None, "b"), (None, "b"), (None, "c")], kind)
    got = sorted((r[:4] for r in copies.exact_copies(rows).collect()), key=repr)
    assert got == sorted([(None, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True), (None, None, 2, False),
                          (None, None, 2, False), (None, None, 1, False)], key=repr)
    assert copies.exact_copies(rows.limit(0)).count() == 0


def test_shared_identifiers_are_noticed(spark, monkeypatch):
    monkeypatch.setattr(copies, "IDENTIFIERS", (lambda c: F.substring(F.md5(c), 1, 1), *copies.IDENTIFIERS))
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(100)], "doc_id long, text string")
    assert {r.group_size for r in copies.exact_copies(docs).collect()} == {2}


def test_chunks_join_to_the_text(spark):
    texts = [t for t in made_texts() if t is not None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, parts in docs.select("text", copies.chunks(F.col("text"))).collect():
        assert "".join(parts) == text and all(0 < len(p) <= 4096 for p in parts)
