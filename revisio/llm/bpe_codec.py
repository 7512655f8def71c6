"""Encoding of texts to token ids and back, with frequent words looked up in a compiled lexicon."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.batch_merge import BatchMerger
from revisio.llm.bpe import LONGEST, Merger, read_vocabulary
from revisio.llm.common import held, prepare_workers, text_or_empty
from revisio.llm.lexicon import Lexicon, compile_lexicon
from revisio.session import state_dir
from revisio.sources.tables import load

#: Chunks between ASCII white space whose ids a worker keeps before it forgets the older half, and the
#: bytes of text whose unknown chunks are worked out together.
KNOWN, TOGETHER = 150_000, 1 << 20


class Codec:
    """A worker's encoder and decoder."""

    def __init__(self, source: bytes, lexicon_file: str | None = None):
        self.merger = Merger(source)
        self.merge = BatchMerger(self.merger)
        self.lexicon = Lexicon(SparkFiles.get(lexicon_file)) if lexicon_file else None
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.names = [self.merger.tokens.get(i, "") for i in range(max(self.merger.tokens) + 1)]

    def encode_chunks(self, chunks) -> dict[bytes, bytes]:
        """The ids of each chunk as packed 32-bit numbers: from the lexicon, or by merging its words."""
        found = self.lexicon.find([c for c in chunks if len(c) <= LONGEST]) if self.lexicon else {}
        return found | self.merge.chunks([c for c in chunks if c not in found])

    def encode(self, texts) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text.split())
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[list[bytes]]) -> Iterator[np.ndarray]:
        unknown = set().union(*texts).difference(self.known)
        if len(self.known) + len(unknown) > KNOWN // 2:
            self.older, self.known = self.known, {}
            unknown = set().union(*texts)
        again = {c: self.older[c] for c in unknown & self.older.keys()}
        self.known |= again | self.encode_chunks(unknown.difference(again))
        for words in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        """Token strings with a space between: this kind of vocabulary has no other decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def frequent_words(docs: DataFrame, size: int) -> list[bytes]:
    """Every chunk between ASCII white space that makes up a ``size``-th or more of all chunks, and at
    most ``2 * size`` in all. Tasks count blocks of texts and pass on only what may be frequent: a word
    loses less than half the share that it needs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = Counter()
            for text in batch["text"]:
                words.update(text.split())
            total = words.total()
            kept = [(w, n) for w, n in words.items() if 2 * size * n >= total and 0 < len(w) <= LONGEST]
            yield pd.DataFrame([*kept, (None, total)], columns=["word", "n"])

    counts = (docs.select(text_or_empty().cast("binary").alias("text")).mapInPandas(count, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).persist())
    total = counts.where("word is null").agg(F.sum("n")).first()[0] or 0
    words = [bytes(r.word) for r in counts.where(F.col("word").isNotNull() & (2 * size * F.col("n") >= total)).collect()]
    counts.unpersist()
    return sorted(words)


def publish_file(spark: SparkSession, content: bytes) -> str:
    """Write ``content`` to the shared folder and give every executor a copy; returns its name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{state_dir(spark)}/files/{name}")
    out = path.getFileSystem(conf).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(str(path.getFileSystem(conf).makeQualified(path).toString()))
    return name


def coder(spark: SparkSession, docs: DataFrame, result: Callable[[np.ndarray, str], tuple], kind: str,
          tokenizer_path: str | None = None, lexicon_size: int = 20_000) -> Callable[[Column], Column]:
    """A function from a string column to ``result`` of each text's ids and of the text they decode to,
    a struct of type ``kind``. Both are made in one pass, so neither has to leave the worker.

    The frequent words of ``docs`` are compiled with their ids into a file that workers map into memory;
    the merge rules encode all other words, with equal results. A null text has no ids, and no ids decode
    to an empty text."""
    prepare_workers(spark)
    vocabulary = read_vocabulary(tokenizer_path)
    entries = Codec(vocabulary).encode_chunks(frequent_words(docs, lexicon_size))
    file = publish_file(spark, compile_lexicon({w: np.frombuffer(i, "<i4").tolist() for w, i in entries.items()})) if entries else None
    source, job, names = spark.sparkContext.broadcast(vocabulary), uuid.uuid4().hex, [f.split()[0] for f in kind.split(", ")]

    @F.pandas_udf(kind)
    def coded(texts: pd.Series) -> pd.DataFrame:
        worker = held(job, "codec", lambda: Codec(source.value, file))
        return pd.DataFrame([result(ids, worker.decode(ids)) for ids in worker.encode(texts)], columns=names)

    return lambda text: coded(F.coalesce(text, F.lit("")).cast("binary"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``; columns of these names are replaced."""
    code = coder(spark, docs, lambda ids, text: (ids, text), "ids array<int>, decoded string", tokenizer_path)
    others = [c for c in docs.columns if c not in ("ids", "decoded")]
    return docs.select(*others, code(F.col("text")).alias("ids")).select(*others, "ids.*")


def _digests(ids: np.ndarray, text: str) -> tuple[int, str, str]:
    return len(ids), sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(), sha256(text.encode()).hexdigest()


def document_encoding_digests(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text they decode to.

    One row per input row; a null or empty text has no tokens and the digests of an empty text."""
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    code = coder(spark, docs, _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", tokenizer_path)
    return docs.select("doc_id", code(F.col("text")).alias("c")).select("doc_id", "c.*")
