"""Toxic documents and the sentences that make them so, learned from document labels only.

Multiple-instance learning: a sentence's probability is logistic in the features of its words, and
a document is toxic if any sentence is, so that its probability is their noisy-or. Features are
words and their beginnings, which inflected forms share. Those that best part the labelled
documents are kept, and their weights are fitted on a bounded sample.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.bpe import Remembered
from revisio.llm.common import in_held_out_fold, labelled_sample, prepare_workers
from revisio.session import cut_lineage
from revisio.sources.tables import load

#: Labelled documents to learn from, hashed features, and features kept.
LABELLED, HASHED, FEATURES = 20_000, 1 << 18, 3_000
#: Longer sentences are cut after so many words.
SENTENCE_WORDS = 50
SENTENCE_END = re.compile(rb"(?<=[.!?\n])\s+|\n")
EDGES = b".,;:!?\"'()[]{}<>*#$%&|"


def word_features(word: bytes) -> list[int]:
    """Hashed numbers of a word and of its beginnings of three to six letters."""
    text = word.strip(EDGES).decode("utf-8", "replace").lower()
    parts = {text + " ", *(text[:n] for n in range(3, min(6, len(text)) + 1))} if text else ()
    return [crc32(p.encode()) % HASHED for p in parts]


def sentences(text: bytes) -> list[tuple[bytes, set[bytes]]]:
    """Sentences of a text, each with its distinct words."""
    found = []
    for sentence in SENTENCE_END.split(text):
        words = sentence.split()
        if len(words) <= SENTENCE_WORDS:
            if words:
                found.append((sentence, set(words)))
        else:
            for i in range(0, len(words), SENTENCE_WORDS):
                found.append((b" ".join(words[i:i + SENTENCE_WORDS]), set(words[i:i + SENTENCE_WORDS])))
    return found


def _feature_counts(batches):
    """Per feature, how many toxic and how many other documents of this task have it."""
    counts, known = np.zeros((2, HASHED), dtype="i8"), Remembered(word_features, 50_000)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[int(label > 0), list({f for w in set(text.split()) for f in known[w]})] += 1
    some = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"feature": some, "toxic": counts[1, some], "other": counts[0, some]})


def choose_features(sample: DataFrame) -> dict[int, int]:
    """The features whose shares in toxic and other documents differ most, in standard errors."""
    toxic = sample.where("label > 0").count()
    other = sample.count() - toxic
    if not toxic or not other:
        return {}
    counts = (sample.select("text", "label").mapInPandas(_feature_counts, "feature long, toxic long, other long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    share = (F.col("toxic") + F.col("other") + 1) / (toxic + other + 2)
    z = (F.col("toxic") / toxic - F.col("other") / other) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / other))
    top = counts.orderBy(F.desc(F.abs(z)), "feature").limit(FEATURES).select("feature").collect()
    return {r.feature: i for i, r in enumerate(top)}


def fit_noisy_or(docs: np.ndarray, features: np.ndarray, sentence: np.ndarray, labels: np.ndarray,
                 width: int, steps: int = 300, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that fit document labels by Adam steps on all rows.

    ``docs`` has the document of each sentence, ``features`` and ``sentence`` the entries of the
    sentences' features."""
    theta, m, v = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    theta[-1] = -5.0
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights=theta[features], minlength=len(docs)) + theta[-1]
        none = np.bincount(docs, weights=np.logaddexp(0, z), minlength=len(labels))  # -log P(no toxic one)
        slope = np.where(labels > 0, -1 / np.expm1(np.maximum(none, 1e-9)), 1.0)[docs] / (1 + np.exp(-z)) / len(labels)
        grad = np.append(np.bincount(features, weights=slope[sentence], minlength=width), slope.sum())
        grad[:-1] += decay * theta[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        theta -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(documents: DataFrame, labels: DataFrame, rows: int = LABELLED) -> tuple[dict[int, float], float]:
    """Feature weights and the bias of a sentence, from at most ``rows`` labelled documents.

    Without documents of both labels nothing is toxic."""
    prepare_workers(documents.sparkSession)
    sample = cut_lineage(labelled_sample(documents, labels, "toxic", rows)
                         .select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), "label"))
    chosen = choose_features(sample)
    if not chosen:
        return {}, -10.0

    @F.pandas_udf("features binary, lengths binary")
    def entries(texts: pd.Series) -> pd.DataFrame:
        known, packed = Remembered(lambda w: [chosen[f] for f in word_features(w) if f in chosen]), []
        for text in texts:
            bags = [[f for w in words for f in known[w]] for _, words in sentences(text)]
            packed.append((np.array([f for bag in bags for f in bag], dtype="i2").tobytes(),
                           np.array([len(bag) for bag in bags], dtype="i4").tobytes()))
        return pd.DataFrame(packed, columns=["features", "lengths"])

    rows = sample.select("label", entries("text").alias("e")).select("label", "e.*").toPandas()
    lengths = [np.frombuffer(b, dtype="i4") for b in rows["lengths"]]
    docs, lengths = np.repeat(np.arange(len(rows)), [len(x) for x in lengths]), np.concatenate(lengths)
    weights, bias = fit_noisy_or(docs, np.frombuffer(b"".join(rows["features"]), dtype="i2"),
                                 np.repeat(np.arange(len(lengths)), lengths), rows["label"].to_numpy(), len(chosen))
    return {f: float(weights[i]) for f, i in chosen.items()}, bias


def judge(text: bytes, known: Remembered, bias: float) -> tuple[float, list[str]]:
    """A document's probability, and its sentences of a probability of at least a half."""
    none, offending = 0.0, []
    for sentence, words in sentences(text):
        z = bias + sum(map(known.__getitem__, words))
        none += math.log1p(math.exp(z)) if z < 30 else z
        if z >= 0:
            offending.append(sentence.decode("utf-8", "replace"))
    return -math.expm1(-none), offending


def toxicity_scorer(documents: DataFrame, labels: DataFrame):
    """A function from a string column to ``score`` (0 to 1) and the ``offending`` sentences.

    A null or empty text has no sentences and scores 0."""
    weights, bias = train(documents, labels)

    def word_weight(word: bytes) -> float:
        return sum(weights.get(f, 0.0) for f in word_features(word))

    @F.pandas_udf("score double, offending array<string>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Remembered(word_weight)
        for texts in batches:
            yield pd.DataFrame([judge(t, known, bias) for t in texts], columns=["score", "offending"])

    return lambda text: scored(F.coalesce(text, F.lit("")).cast("binary"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document: ``doc_id``, ``held_out`` (no label of this fold was learned),
    ``score``, ``predicted`` (1 from a score of 0.5) and the ``offending`` sentences."""
    docs = load(spark, base_dir, "documents")
    score = toxicity_scorer(docs, load(spark, base_dir, "labels"))
    return (docs.select("doc_id", score(F.col("text")).alias("s"))
            .select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "s.score",
                    (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.offending"))
