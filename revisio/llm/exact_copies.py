"""Exact copies of documents, found by comparing short recipes instead of moving long texts.

A text is cut where its own characters say so, and each chunk gets an identifier. All different
chunks are gathered once to verify that no two share an identifier; from then on the ordered list of
a text's identifiers, its recipe, stands for the text. Equal texts have equal recipes and the other
way round, so grouping and joining move a few bytes for each kilobyte of text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import join_groups, text_or_empty
from revisio.session import cut_lineage
from revisio.sources.tables import load

#: A chunk ends at white space after one of a few letters, 512 to 4,096 characters from its start,
#: or at the end of the text; where there is no such place it has up to 4,096 characters.
CHUNK = r"(?s).{511,4094}?[dgkmpy]\s|.{1,4096}"
#: Functions that name a chunk in hexadecimal digits of fixed number, the cheapest first.
IDENTIFIERS = (F.md5, lambda chunk: F.sha2(chunk, 256), lambda chunk: F.sha2(chunk, 512))

REFERENCE_SQL = f"""
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents),
copies AS (SELECT text, max(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY text)
SELECT doc_id, keep_id, group_size, coalesce(doc_id = keep_id, false) AS kept, sha256(text) AS text_sha256
FROM texts JOIN copies USING (text)
"""


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lowered and all other characters as they are."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def chunks(text: Column) -> Column:
    """The chunks of ``text`` in order; joined, they are the text. One that isn't valid UTF-8, which
    patterns can't read without loss, is a single chunk."""
    return F.when(F.is_valid_utf8(text), F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))).otherwise(F.array(text))


def verified_identifier(texts: DataFrame):
    """The first of ``IDENTIFIERS`` that gives all different chunks of ``texts`` different names."""
    different = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    for identifier in IDENTIFIERS:
        if different.groupBy(identifier(F.col("chunk")).alias("name")).count().where("count > 1").isEmpty():
            return identifier
    raise ValueError("different chunks share an identifier under every function")


def exact_copies(docs: DataFrame) -> DataFrame:
    """The group of equal texts of each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Texts are equal when they are identical after lowering A-Z only; null counts as empty. Returns
    one row per input row: ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept``
    (whether the row has that id) and ``text_sha256`` of the lowered text. Rows without an id count
    in their group and are never kept; rows that repeat an id and text share their result.
    """
    texts = docs.select("doc_id", ascii_lower(text_or_empty()).alias("text"))
    identifier = verified_identifier(texts)
    rows = cut_lineage(texts.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.unhex(F.array_join(F.transform(chunks(F.col("text")), identifier), "")).alias("recipe")))
    groups = cut_lineage(rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                         .where("group_size > 1"))
    found = join_groups(rows, groups, "recipe")  # hot recipes are together at most 10,000 times as long as a mean one
    return found.select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which row of each stays."""
    return exact_copies(load(spark, base_dir, "documents"))
