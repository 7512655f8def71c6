"""A text corpus from raw documents to token ids, in stages that each read what the one before kept.

``run(spark, base_dir)`` applies all stages to ``documents``. Each stage takes the session, the
documents so far and the folder of input tables; its result is written to the shared folder as
Parquet and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.bpe_codec import coder
from revisio.llm.common import keep_keys
from revisio.llm.decontamination import benchmark_matches
from revisio.llm.minhash import near_duplicates
from revisio.llm.secret_scan import redact
from revisio.llm.toxicity import toxicity_scorer
from revisio.session import cut_lineage, state_dir
from revisio.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity is below a half. Null and empty texts are not toxic."""
    score = toxicity_scorer(docs, load(spark, base_dir, "labels"))
    return docs.where(score(F.col("text"))["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, linked from a similarity of 0.8, and one of the
    rows that repeat an id and text. Rows without an id are told apart by their text, and one stays
    only if its group has no row with an id."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text", F.col("text").isNull()).alias("text"))
    keyed = docs.withColumn("_key", key)
    found = cut_lineage(near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), percent=80)
                        .groupBy(F.col("doc_id").alias("_key")).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
                        .where("not kept or n > 1"))
    single = keep_keys(keyed, found, "_key", "left_anti")
    repeated = keep_keys(keyed, found.where("kept"), "_key").dropDuplicates(["_key"])
    return single.unionByName(repeated).drop("_key")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold less than half of every benchmark item. Null and empty texts hold nothing."""
    matches = benchmark_matches(load(spark, base_dir, "benchmark"))
    return docs.where(F.size(matches(F.col("text"))) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark and ``n_chars`` counted anew."""
    redacted = redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id``, token ``ids``, ``n_tokens`` and the length of the text that the ids decode to. A null
    or empty text has no ids."""
    code = coder(spark, docs, lambda ids, text: (ids, len(ids), len(text)), "ids array<int>, n_tokens long, n_decoded_chars int")
    return docs.select("doc_id", code(F.col("text")).alias("c")).select("doc_id", "c.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``; each result stays in the shared folder."""
    docs, folder = load(spark, base_dir, "documents"), f"{state_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
