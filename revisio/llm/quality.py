"""Quality of documents from random-indexing word vectors and a small neural network.

Every word that makes up a fair share of the corpus has a sparse random index vector of its own, and its
context vector is the sum of the index vectors of its neighbours over the whole corpus. Rare and unseen
words share the vectors of their shape. A document pools the context vectors of its words. A two-layer
network learns labels from a bounded sample, and a temperature fitted on rows that it did not learn from
makes its scores probabilities.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.bpe import Remembered
from revisio.llm.bpe_codec import frequent_words
from revisio.llm.common import held, in_held_out_fold, labelled_sample, prepare_workers, text_or_empty
from revisio.llm.shingles import mix
from revisio.sources.tables import load

#: Words with this part of all words or more have vectors of their own; there are at most twice as many.
WORDS = 20_000
#: Shapes of other words, vector dimensions, entries of an index vector, neighbours to each side.
SHAPES, DIMENSIONS, ENTRIES, REACH = 4096, 64, 4, 2
#: Words whose neighbours are summed together.
TOGETHER = 1 << 17
#: Labelled documents to learn from, and hidden units.
LABELLED, HIDDEN = 20_000, 32
#: A character's kind: letters of either case, digits, parts of other characters; punctuation is kept.
KINDS = bytes(97 if 97 <= b < 123 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else 117 if b >= 128 else b for b in range(256))
RUNS = re.compile(rb"(.)\1+", re.DOTALL)


class Vocabulary:
    """Numbers of words: frequent ones have their own, after those of the shapes."""

    def __init__(self, words: list[bytes]):
        self.own = {w: SHAPES + i for i, w in enumerate(words)}
        names = [b"\0%d" % i for i in range(SHAPES)] + words
        seeds = mix(np.array([crc32(w) << 32 | crc32(w[::-1]) for w in names], dtype="u8"))
        #: The index vector of each number: a few entries of 1 or -1, drawn from the word itself.
        self.index = np.zeros((len(names), DIMENSIONS), dtype="i1")
        for k in range(ENTRIES):
            drawn = (seeds >> np.uint64(8 * k)).astype("i8")
            self.index[np.arange(len(names)), drawn % DIMENSIONS] += (1 - 2 * (drawn // DIMENSIONS % 2)).astype("i1")

    def number(self, word: bytes) -> int:
        own = self.own.get(word)
        return crc32(RUNS.sub(rb"\1+", word.translate(KINDS))) % SHAPES if own is None else own

    def context_sums(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different ``numbers`` of a sequence of words, and for each the sum of its neighbours' index
        vectors. A negative number is a gap between texts."""
        near = np.where(numbers[:, None] >= 0, self.index[numbers], 0)
        around = np.zeros_like(near)
        for step in range(1, REACH + 1):
            around[step:] += near[:-step]
            around[:-step] += near[step:]
        order = np.argsort(numbers, kind="stable")
        order = order[numbers[order] >= 0]
        found, starts = np.unique(numbers[order], return_index=True)
        return found, np.add.reduceat(around[order], starts, axis=0, dtype="i8") if len(found) else around[:0].astype("i8")


def context_vectors(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Centred context vectors of unit length for all numbers, from all texts."""
    prepare_workers(documents.sparkSession)
    columns = [f"v{i}" for i in range(DIMENSIONS)]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total, waiting, size = Remembered(vocabulary.number), np.zeros(vocabulary.index.shape, dtype="i8"), [], 0

        def add() -> None:
            numbers = np.concatenate([np.empty(0, "i8"), *waiting])
            found, near = vocabulary.context_sums(numbers)
            total[found] += near

        for batch in batches:
            for text in batch["text"]:
                waiting.append(np.array([*map(known.__getitem__, text.split()), *[-1] * REACH]))
                size += len(waiting[-1])
                if size >= TOGETHER:
                    add()
                    waiting, size = [], 0
        add()
        some = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(total[some], columns=columns).assign(number=some)

    found = (documents.select(text_or_empty().cast("binary").alias("text"))
             .mapInPandas(sums, ", ".join(f"{c} long" for c in [*columns, "number"]))
             .groupBy("number").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    vectors = np.zeros(vocabulary.index.shape)
    vectors[found["number"]] = found[columns]
    some = vectors.any(axis=1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    if some.any():
        vectors[some] -= vectors[some].mean(axis=0)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype("f4")


def pool(text: bytes, known: Remembered, vectors: np.ndarray) -> np.ndarray:
    """A document's inputs: mean and spread of its words' vectors, share of repeated words, log length."""
    words = text.split()
    if not words:
        return np.zeros(2 * DIMENSIONS + 2)
    total = np.zeros((2, DIMENSIONS))
    numbers = np.fromiter(map(known.__getitem__, words), dtype="i8", count=len(words))
    for i in range(0, len(words), TOGETHER):
        own = vectors[numbers[i:i + TOGETHER]]
        total += own.sum(axis=0, dtype="f8"), np.einsum("ij,ij->j", own, own, dtype="f8")
    mean, square = total / len(words)
    return np.concatenate([mean, np.sqrt(np.maximum(square - mean**2, 0)),
                           [1 - len(set(words)) / len(words), np.log1p(len(words)) / 10]])


class Network:
    """Two layers with a temperature, trained by Adam steps on shuffled batches."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, epochs: int = 60, batch: int = 256):
        rng = np.random.default_rng(11)
        self.mean, self.scale, self.temperature = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, 1.0
        held = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), dtype=bool)
        x, y = (inputs[~held] - self.mean) / self.scale, labels[~held].astype(float)
        rate = np.clip(y.mean(), 0.01, 0.99)
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, HIDDEN**-0.5, HIDDEN), np.log(rate / (1 - rate))]
        m, v, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for i in range(0, len(y), batch):
                rows, step = order[i:i + batch], step + 1
                for k, g in enumerate(self._gradient(x[rows], y[rows])):
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g**2
                    self.layers[k] = self.layers[k] - 0.003 * (m[k] / (1 - 0.9**step)) / (
                        np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        if held.any():
            z, y = self._logits((inputs[held] - self.mean) / self.scale), labels[held]
            losses = {t: np.logaddexp(0, np.where(y > 0, -z, z) / t).mean() for t in np.geomspace(0.25, 8, 41)}
            self.temperature = min(losses, key=losses.get)

    def _gradient(self, x: np.ndarray, y: np.ndarray, decay: float = 1e-4):
        first, shift, second, bias = self.layers
        hidden = np.tanh(x @ first + shift)
        slope = (1 / (1 + np.exp(-(hidden @ second + bias))) - y) / len(y)
        back = np.outer(slope, second) * (1 - hidden**2)
        return x.T @ back + decay * first, back.sum(axis=0), hidden.T @ slope + decay * second, slope.sum()

    def _logits(self, x: np.ndarray) -> np.ndarray:
        first, shift, second, bias = self.layers
        return np.tanh(x @ first + shift) @ second + bias

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        z = self._logits((inputs - self.mean) / self.scale)
        return 1 / (1 + np.exp(-np.clip(z / self.temperature, -500, 500)))


def quality_scorer(documents: DataFrame, labels: DataFrame, rows: int = LABELLED):
    """A function from a string column to the probability that a text is of good quality.

    Word vectors come from all ``documents``, the network from at most ``rows`` labelled ones. A
    null text counts as empty; an empty text scores as the labels of such texts have it. Without
    labels every score is a half."""
    spark = documents.sparkSession
    vocabulary = Vocabulary(frequent_words(documents, WORDS))
    sent = spark.sparkContext.broadcast((vocabulary.own, context_vectors(documents, vocabulary)))
    job = uuid.uuid4().hex

    def pooler():
        """Pools texts in a worker, which remembers the numbers of words."""
        own, vectors = sent.value
        reader = Vocabulary([])
        reader.own = own
        known = held(job, "numbers", lambda: Remembered(reader.number))
        return lambda texts: [pool(t, known, vectors) for t in texts]

    @F.pandas_udf("array<double>")
    def pooled(texts: pd.Series) -> pd.Series:
        return pd.Series(pooler()(texts), dtype=object)

    text = text_or_empty().cast("binary")
    sample = labelled_sample(documents, labels, "quality", rows).select("label", pooled(text).alias("x")).toPandas()
    network = Network(np.stack(sample["x"]), (sample["label"] > 0).to_numpy().astype(int)) if len(sample) else None

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pool_all = pooler()
        for texts in batches:
            if network is None or texts.empty:
                yield pd.Series(0.5, index=texts.index)
            else:
                yield pd.Series(network.score(np.stack(pool_all(texts))))

    return lambda column: scored(F.coalesce(column, F.lit("")).cast("binary"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document: ``doc_id``, ``held_out`` (no label of this fold was learned),
    ``score`` and ``predicted`` (1 from a score of 0.3)."""
    docs = load(spark, base_dir, "documents")
    score = quality_scorer(docs, load(spark, base_dir, "labels"))
    return (docs.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"),
                        score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
