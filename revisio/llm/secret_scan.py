"""Secrets in texts, found by patterns and by sliding-window entropy, in DataFrame functions only.

Four kinds of spans are reported, in code points with an exclusive end:

- ``assign``: a value of six or more characters given to a name such as ``password`` or ``api_key``
- ``access``: a cloud access key id
- ``hex``: a run of 24 or more hexadecimal digits
- ``entropy``: any other long token with a window of ``WINDOW`` characters whose Shannon entropy is
  as high as random characters of the token's class have it, unless the allow-list knows it
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import text_or_empty
from revisio.sources.tables import load

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: The end of a name and the sign after it; a quick test that most texts fail.
ASSIGNED = r"""[DTNYdtny]["']?\x20*[:=]"""
#: Tokens to measure: characters of keys and encoded data.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Characters in a window, and the least that are measured: shorter parts are one window.
WINDOW, SHORTEST = 20, 12
#: Bits that a full window must reach, by character class; the first class that fits the token counts.
#: A shorter window needs them in proportion to the most that it can have. Of random tokens as long as
#: their window, about 2% have fewer.
CLASSES = (("^[0-9]+$", 2.56), ("^[0-9a-fA-F-]+$", 2.94), ("^(?:[0-9a-z]+|[0-9A-Z]+)$", 3.44), ("", 3.68))
#: Tokens that are public or placeholders: words without digits, UUIDs, dates and numbers with
#: separators, marked examples.
ALLOWED = (r"^[^0-9]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^(?![0-9/_=+-]*[0-9]{20})[0-9/_=+-]+$", r"(?i)example|sample|placeholder|changeme|dummy")
#: An address of lower-case words, or a key after its prefix: only the last part is measured. Of other
#: tokens the whole and each long part with a digit are.
ADDRESS = r"^(?:[a-z]+[-_/])+([a-z0-9]+)$"

SPANS = "array<struct<start: int, end: int, text: string>>"


def _located(pattern: str, matches: Column, text: Column) -> Column:
    """The ``matches`` of ``pattern`` with their places: the parts between them tell the distances."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["match"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), step["match"].alias("text")))).alias("spans"))

    none = F.array().cast(SPANS)
    zero = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(steps, zero, add, lambda done: done["spans"])).otherwise(none)


def peak_entropy(token: Column) -> Column:
    """Highest Shannon entropy, in bits, of any ``WINDOW`` neighbouring ASCII characters, or of the whole
    token if it is shorter.

    The counts of the characters and the sum of ``n * log2(n)`` are updated for the one that enters
    the window and the one that leaves it. Tokens of fewer than ``SHORTEST`` have 0."""
    size = F.least(F.lit(WINDOW), F.length(token))
    codes = F.transform(F.split(token, ""), F.ascii)

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def slide(state: Column, i: Column) -> Column:
        enters = F.get(codes, i)
        leaves = F.coalesce(F.get(codes, i - WINDOW), F.lit(-1))
        before, after = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        change = F.when(enters == leaves, 0.0).otherwise(
            weight(before + 1) - weight(before)
            + F.when(leaves >= 0, weight(after - 1) - weight(after)).otherwise(0.0))
        total = state["total"] + change
        counts = F.transform(state["counts"], lambda n, k: (
            n + (k == enters).cast("int") - (k == leaves).cast("int")))
        bits = F.when(i >= size - 1, F.log2(size) - total / size).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.greatest(state["best"], bits).alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0.0).alias("best"))
    best = F.aggregate(F.sequence(F.lit(0), F.length(token) - 1), start, slide, lambda state: state["best"])
    return F.when(F.length(token) >= SHORTEST, best).otherwise(0.0)


def _random_looking(token: Column) -> Column:
    def reaches(part: Column) -> Column:
        needed = F.lit(CLASSES[-1][1])
        for pattern, bits in reversed(CLASSES[:-1]):
            needed = F.when(part.rlike(pattern), bits).otherwise(needed)
        size = F.greatest(F.lit(SHORTEST), F.least(F.lit(WINDOW), F.length(part)))
        return peak_entropy(part) >= needed * F.log2(size) / math.log2(WINDOW)

    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | token.rlike(pattern)
    parts = F.filter(F.split(token, "[-_/]"), lambda part: (F.length(part) >= SHORTEST) & part.rlike("[0-9]"))
    measured = F.when(token.rlike(ADDRESS), F.array(F.regexp_extract(token, ADDRESS, 1))).otherwise(
        F.array_distinct(F.concat(F.array(token), parts)))
    return F.when(allowed, False).otherwise(F.exists(measured, reaches))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with an array column for each kind of span, replacing columns of these names:
    ``assign_spans``, ``access_spans``, ``hex_spans`` and ``entropy_spans``, each entry with
    ``start``, ``end`` and ``text``.

    Spans of one kind don't overlap. An ``entropy`` span may hold others, if more of a key surrounds
    them. A null text has no spans."""
    text = text_or_empty()

    def matches(pattern: str) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    found = docs.withColumns({
        "assign_spans": F.when(text.rlike(ASSIGNED), matches(ASSIGN)).otherwise(F.array().cast("array<string>")),
        "access_spans": matches(ACCESS), "hex_spans": matches(HEX), "entropy_spans": matches(TOKEN),
    })
    found = found.withColumns({f"{kind}_spans": _located(pattern, F.col(f"{kind}_spans"), text) for kind, pattern in
                               (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("entropy", TOKEN))})
    # a value is the match without name, sign and quotes
    found = found.withColumn("assign_spans", F.filter(
        "assign_spans", lambda s: F.length(F.regexp_extract(s["text"], f"^{ASSIGN}$", 1)) >= 6))
    known = F.concat("assign_spans", "access_spans", "hex_spans")

    def more_than_known(span: Column) -> Column:
        """Whether capitals or digits are left of a token without the spans that it meets."""
        met = F.filter(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        covered = F.exists(met, lambda k: (k["start"] <= span["start"]) & (span["end"] <= k["end"]))
        rest = F.aggregate(met, span["text"], lambda text, k: F.replace(text, k["text"], F.lit("")))
        return ~covered & rest.rlike("[0-9A-Z]")

    return found.withColumn("entropy_spans", F.filter("entropy_spans", lambda s: more_than_known(s) & _random_looking(s["text"])))


def listed(*kinds: str) -> Column:
    """The spans of some kinds as ``kind:start:end``, by start and then in the order of ``kinds``."""
    def entries(order: int, kind: str) -> Column:
        return F.transform(f"{kind}_spans", lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"),
            F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("text")))

    spans = F.concat(*[entries(order, kind) for order, kind in enumerate(kinds)])
    return F.concat_ws(",", F.transform(F.sort_array(spans), lambda s: s["text"]))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with the same columns and every secret in ``text`` replaced by ``mark``.

    Spans that overlap are replaced as one. Texts without secrets, null ones too, stay as they are."""
    spans = F.sort_array(F.concat("assign_spans", "access_spans", "hex_spans", "entropy_spans"))
    text = F.col("text")

    def cut(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["text"], between, F.lit(mark))).otherwise(done["text"]).alias("text"))

    rest = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    redacted = F.when(F.size(spans) > 0, rest).otherwise(text).alias("text")
    return found.select(*[redacted if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of each document: counts of the pattern kinds, a digest of their spans and the list
    of all spans. A document without secrets has an empty list and its digest."""
    found = find_secrets(load(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[F.size(f"{kind}_spans").cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed("assign", "access", "hex").cast("binary"), 256).alias("base_sha256"),
        listed("assign", "access", "hex", "entropy").alias("spans"))
