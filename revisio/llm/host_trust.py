"""Verdicts on web pages from path rules, and elsewhere from trust that flows along host links.

A host is a trusted seed by the share of its pages that rules allow, and a distrusted one by the share
that they block. Trust follows links as a personalised PageRank; distrust runs against them, from a
blocked host to those that link to it, by the share of their own links that go there: it does not
matter how many others link to it. A host where distrust outweighs trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.session import cut_lineage
from revisio.sources.tables import load

#: Verdicts by host and path beginning; a rule also holds for subdomains, and the longest one wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
         "com/de/": "block"}
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING, STEPS = 0.85, 20
#: Distrust that a host needs to be blocked, where a seed alone has 1 - DAMPING.
LEAST_DISTRUST = 0.01


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    parts = r"^(?s).*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a page, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start), rule).otherwise(fits)
    return fits


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, rank)`` passed along ``links`` (``a``, ``b``, ``share`` of a's rank) that starts and
    restarts at ``seeds`` (``host``, ``weight``). A seed restarts with 1 - DAMPING times its weight."""
    start = cut_lineage(seeds.select("host", ((1 - DAMPING) * F.col("weight")).alias("rank")))
    ranks = start
    for _ in range(0 if links.isEmpty() or start.isEmpty() else STEPS):
        passed = ranks.join(links, ranks["host"] == links["a"]).select(
            F.col("b").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        ranks = cut_lineage(passed.unionByName(start).groupBy("host").agg(F.sum("rank").alias("rank")))
    return ranks


def judge_pages(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (or null) and ``verdict`` of each page.

    Pages without a host, and hosts that no seed reaches, are allowed. Null pages have no links."""
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn(
        "rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    judged = judged.withColumn("by_rule", by_rule)

    known = cut_lineage(judged.groupBy("host").agg(
        *[(F.count_if(F.col("by_rule") == verdict) / F.count("*")).alias(verdict) for verdict in ("allow", "block")]))
    links = cut_lineage(
        judged.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("b"))
        .select("a", lower_ascii(F.col("b")).alias("b")).where("a <> b and a <> ''").groupBy("a", "b").count())

    total = links.groupBy("a").agg(F.sum("count").alias("total"))
    links = cut_lineage(links.join(total, "a").select("a", "b", (F.col("count") / F.col("total")).alias("share")))
    against = links.select(F.col("b").alias("a"), F.col("a").alias("b"), "share")

    def seeds(verdict: str) -> DataFrame:
        return known.where(F.col(verdict) > 0).select("host", F.col(verdict).alias("weight"))

    trust = spread(links, seeds("allow")).withColumnRenamed("rank", "trust")
    distrust = spread(against, seeds("block")).withColumnRenamed("rank", "distrust")
    blocked = (distrust.where(F.col("distrust") >= LEAST_DISTRUST).join(trust, "host", "left")
               .where(F.col("distrust") > F.coalesce("trust", F.lit(0.0))).select("host", F.lit("block").alias("by_host")))
    return judged.drop("html").join(cut_lineage(blocked), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", "by_host", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the standing rules and the trust of its host."""
    return judge_pages(load(spark, base_dir, "pages"))
