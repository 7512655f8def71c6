"""Repair of conversations whose turns are missing, empty, repeated, cut short or out of order.

Small rows without texts find the faults and the cheapest edits: they are sorted over all partitions,
each block of turns works out its edits for every state it may start in, and the blocks of a conversation
are joined. So a very long conversation takes many tasks. Only then do the texts move, once, to be edited.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisio.llm.audit_trail import ASSISTANT, EMPTY, SYSTEM, USER, Audit, join_audits
from revisio.llm.common import map_groups, prepare_workers, text_or_empty
from revisio.llm.runs import joined_digests, sorted_blocks
from revisio.session import cut_lineage

SPACES = " \t\n\x0b\f\r"
#: Turns in a block of one conversation.
BLOCK = 20_000
PLACE = ("conv_id", "placed", "turn", "role", "digest")
BLOCK_COLUMNS = "conv_id long, part int, block int, entry int, state int, cost long, edits string, first string, last string, illegal long"


def _placed(turns: DataFrame, *more: Column) -> DataFrame:
    """Turns with the columns of ``PLACE``, which order them; nulls come first."""
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").isNotNull().alias("placed"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"), text_or_empty("role").alias("role"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"), *more)


def find_faults(turns: DataFrame) -> DataFrame:
    """Different turns (by ``PLACE``) with their number of ``copies`` and whether they are ``blank``,
    a ``repeat`` of an earlier turn's role and text, or ``truncated``; the first of these counts."""
    end = F.rtrim(text_or_empty(), F.lit(SPACES))
    turns = (_placed(turns, (end == "").cast("int").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).cast("int").alias("cut"))
             .groupBy(*PLACE).agg(F.count("*").alias("copies"), F.max("blank").alias("blank"), F.max("cut").alias("cut")))
    # a turn meets the first use of its role and text only if it is that use, so no key is hot
    first = (turns.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("placed", "turn")).alias("at"))
             .select("conv_id", "at.*", "role", "digest", F.lit(0).alias("repeat")))
    return (turns.join(first, list(PLACE), "left").withColumn("repeat", F.coalesce("repeat", F.lit(1)) * (1 - F.col("blank")))
            .withColumn("truncated", F.col("cut") * (1 - F.col("blank")) * (1 - F.col("repeat"))).drop("cut"))


def _audit_blocks(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Edits of each block of up to ``most`` turns; one that may continue an earlier block has them for all entries."""
    names = [f.split()[0] for f in BLOCK_COLUMNS.split(", ")]
    conv, block, size, audits, first, last, illegal, part = None, 0, 0, {}, "", "", 0, 0

    def finished() -> list[tuple]:
        return [(conv, part, block, entry, *result, first, last, illegal)
                for entry, audit in audits.items() for result in audit.results()]

    for batch in batches:
        done = []
        for now, role, copies, must_go, truncated, part in zip(
                batch["conv_id"], batch["role"], batch["copies"], batch["blank"] + batch["repeat"] > 0,
                batch["truncated"], batch["part"]):
            initial = role[:1]
            if now != conv or size >= most:
                if size:
                    done += finished()
                starts = now != conv and conv is not None
                audits = {entry: Audit(entry) for entry in ([EMPTY] if starts else [EMPTY, SYSTEM, USER, ASSISTANT])}
                block = 0 if now != conv else block + 1
                conv, size, first, illegal = now, 0, initial, 0
            elif last + initial not in ("su", "ua", "au"):
                illegal += 1
            for copy in range(copies):
                for audit in audits.values():
                    audit.add(initial, bool(must_go) or copy > 0, bool(truncated))
            illegal, last, size = illegal + copies - 1, initial, size + copies
        yield pd.DataFrame(done, columns=names)
    if size:
        yield pd.DataFrame(finished(), columns=names)


def _join_blocks(group: pd.DataFrame) -> list[tuple]:
    """The whole repair of one conversation from the results of its blocks."""
    blocks, illegal, last, at = [], 0, None, None
    columns = ("part", "block", "entry", "state", "cost", "edits", "first", "last", "illegal")
    for part, block, entry, state, cost, edits, first, end, count in sorted(zip(*(group[c].tolist() for c in columns))):
        if at != (part, block):
            at = (part, block)
            blocks.append({})
            illegal += count + (last is not None and last + first not in ("su", "ua", "au"))
            last = end
        blocks[-1].setdefault(entry, []).append((state, cost, edits))
    return [(group["conv_id"].iat[0], illegal, *join_audits(blocks))]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in order, nulls first; those at one place are ordered by role and text digest. Null
    roles and texts count as empty, and rows without ``conv_id`` are left out. A repaired conversation has
    an optional system turn and then pairs of user and assistant, judged by the roles' initials, or nothing.
    Keeping a turn costs 0, a new role 2, deletion 3 (blank and repeated turns must go), an inserted empty
    turn 2, and a truncated turn that stays 1. Returns ``conv_id``, ``gaps`` (missing turn numbers), counts of
    ``blank``, ``duplicate``, ``truncated`` turns and of ``illegal`` neighbours, ``cost``, and ``audit``: the
    initials of Keep, Rerole, Delete and Insert in order, of equally cheap ones the first in ASCII order.
    """
    prepare_workers(turns.sparkSession)
    faults = sorted_blocks(find_faults(turns), *PLACE)
    number = F.when(F.col("placed"), F.col("turn"))
    copies = F.col("copies")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"),
        F.sum(F.col("blank") * copies).alias("blank"),
        F.sum((1 - F.col("blank")) * (F.col("repeat") + copies - 1)).alias("duplicate"),
        F.sum("truncated").alias("truncated"))
    blocks = (faults.select("conv_id", "role", "copies", "blank", "repeat", "truncated", "part")
              .mapInPandas(partial(_audit_blocks, most=BLOCK), BLOCK_COLUMNS))
    audits = map_groups(blocks, ["conv_id"], _join_blocks, "conv_id long, illegal long, cost long, audit string")
    return counts.join(audits, "conv_id")


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns after the edits that come first in each conversation."""
    edits, at, place, last, conv = "", 0, 0, "", None

    def inserted() -> list[tuple]:
        nonlocal at, place, last
        rows = []
        while at < len(edits) and edits[at] == "I":
            last = "assistant" if last[:1] == "u" else "user"
            rows.append((conv, place, last, ""))
            at, place = at + 1, place + 1
        return rows

    for batch in batches:
        rows = []
        for now, audit, role, text in zip(batch["conv_id"], batch["audit"], batch["role"], batch["text"]):
            if isinstance(audit, str):
                conv, edits, at, place, last = now, audit, 0, 0, ""
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
                    rows.append((conv, place, last, text))
                    place += 1
            rows += inserted()
        yield pd.DataFrame(rows, columns=["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``role`` and ``text`` of each turn after the edits of ``audits``.

    A conversation's rows lie in one partition in order. They pass one by one, so a conversation may be
    longer than memory; conversations without any turn left have no rows."""
    rows = _placed(turns, F.lit(None).cast("string").alias("audit"), text_or_empty().alias("text"))
    heads = audits.select("conv_id", "audit")
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *PLACE[1:])
            .select("conv_id", "audit", "role", "text").mapInPandas(_apply, "conv_id long, place long, role string, text string"))


def repair_report(turns: DataFrame) -> DataFrame:
    """``audit_conversations`` with ``repaired_sha256``: the digest of the repaired ``role:text`` lines."""
    audits = cut_lineage(audit_conversations(turns))
    lines = repaired_turns(turns, audits).select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = joined_digests(lines, ["conv_id"], "line", "\n", "repaired_sha256")
    return audits.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
