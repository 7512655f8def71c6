"""Quality and toxicity of held-out documents, learned from rows that the tests make up."""

import random
from zlib import crc32

import numpy as np
import pytest

from revisio.llm.quality import REACH, Vocabulary, context_vectors, document_quality
from revisio.llm.toxicity import document_toxicity


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: toxic ones have a word of two stems in one sentence, poor ones have noise."""
    rng, folder = random.Random(7), str(tmp_path_factory.mktemp("corpus"))
    docs, labels = [(None, "a text without an id"), (5000, None), (5001, ""), (5002, "word " * 50000)], []
    for i in range(900):
        words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 120))]
        toxic, poor = i % 5 == 0, i % 4 == 0
        if poor:
            words = [w + "###" for w in words]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zorgf", "quibz"]) + rng.choice(["", "en", "ist"])
        docs.append((i, "".join(w + (". " if k % 9 == 8 else " ") for k, w in enumerate(words))))
        labels.append((i, int(not poor), int(toxic)))
    spark.createDataFrame([(*d, 0.0) for d in docs], "doc_id long, text string, score double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*labels, labels[0], (None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    return folder, {i: (q, t) for i, q, t in labels}


@pytest.mark.parametrize("job, place", [(document_quality, 0), (document_toxicity, 1)])
def test_held_out_documents_are_told_apart(spark, corpus, job, place):
    folder, labels = corpus
    rows = job(spark, folder).collect()
    assert len(rows) == 904 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id is not None and crc32(str(r.doc_id).encode()) % 5 == 0]
    assert held and all(r.held_out for r in held) and sum(r.held_out for r in rows) == len(held)
    known = [r for r in held if r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id][place] for r in known) >= 0.95 * len(known)


def test_offending_sentences_are_located(spark, corpus):
    found = [s for r in document_toxicity(spark, corpus[0]).where("predicted = 1").collect() for s in r.offending]
    assert found and sum("zorgf" in s or "quibz" in s for s in found) >= 0.9 * len(found)


def test_no_rows_and_no_labels(spark, corpus, scratch_dir):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, "a text")], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert document_quality(spark, scratch_dir).first().score == 0.5
    assert document_toxicity(spark, scratch_dir).first().predicted == 0
    spark.createDataFrame([], "doc_id long, text string").write.mode("overwrite").parquet(f"{scratch_dir}/documents.parquet")
    assert document_quality(spark, scratch_dir).count() == document_toxicity(spark, scratch_dir).count() == 0


def test_context_vectors_sum_the_neighbours_of_each_word(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["one", "two", "three", "Rare1", "rare22", "x"], k=rng.randint(0, 9))) for _ in range(40)]
    words = Vocabulary([b"one", b"two", b"three"])
    want = np.zeros(words.index.shape)
    for text in texts:
        numbers = [words.number(w.encode()) for w in text.split()]
        for i, n in enumerate(numbers):
            for j in range(max(0, i - REACH), min(len(numbers), i + REACH + 1)):
                if i != j:
                    want[n] += words.index[numbers[j]]
    some = want.any(axis=1)
    want[some] /= np.linalg.norm(want[some], axis=1, keepdims=True)
    want[some] -= want[some].mean(axis=0)
    want[some] /= np.linalg.norm(want[some], axis=1, keepdims=True)
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").repartition(3)
    assert np.allclose(context_vectors(docs, words), want, atol=1e-5)
    assert words.number(b"Rare7") == words.number(b"Word2") != words.number(b"rare7")
    assert not context_vectors(docs.limit(0), words).any()
