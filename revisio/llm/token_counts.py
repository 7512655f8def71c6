"""Token counts of whole texts without producing the tokens."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.bpe import Merger, Remembered, read_vocabulary
from revisio.llm.common import held, prepare_workers, text_or_empty
from revisio.sources.tables import load


def chunk_counts(merger: Merger) -> Remembered:
    """Tokens of a chunk: initial symbols less merges for each word, and one for a special string."""
    def count(chunk: bytes) -> int:
        return sum(1 if isinstance(p, int) else len(p) - merger.merge(p)[1] if p == chunk else counts[p]
                   for p in merger.pieces(chunk))

    counts = Remembered(count, 400_000)
    return counts


def token_counter(spark: SparkSession, tokenizer_path: str | None = None):
    """A function from a string column to its token count, for use in any DataFrame.

    A null text has no tokens. Counts equal the length of the library's encoding without added
    special tokens, truncation or padding."""
    prepare_workers(spark)
    source, job = spark.sparkContext.broadcast(read_vocabulary(tokenizer_path)), uuid.uuid4().hex

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        known = held(job, "counts", lambda: chunk_counts(Merger(source.value))).__getitem__
        return pd.Series([sum(map(known, t.split())) for t in texts], dtype="int64")

    def counted(text: Column) -> Column:
        return count(F.coalesce(text, F.lit("")).cast("binary"))

    return counted


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens.

    One row per input row; a null or empty text has 0 bytes and 0 tokens."""
    count = token_counter(spark, tokenizer_path)
    return (load(spark, base_dir, "documents")
            .select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
                    count(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
