"""URL filtering by rules, and by trust that spreads over links between hosts.

Rules decide the pages they fit. A host with such pages is a seed of trust by the
share of them that is allowed, and of distrust by the share that is blocked,
however many other pages it has. Trust flows from linking to linked hosts
(personalised PageRank), distrust the other way, so a host that links to blocked
ones loses standing. Every other page is blocked when its host has more distrust
than trust.

Host edges come from the pages' absolute links, and from each host to its parent
domain and back, since one owner runs them. Domains under which anyone can
register, such as ``co.uk``, tie nobody together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.llm.tables import read_table
from logyard.sources.interim import release, stored

#: Rules as (verdict, host and path); each fits the host with all its subdomains.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/")]
#: Share of rank that moves along edges.
DAMPING = 0.85
#: Rank has settled when so many turns change less than this share of all of it.
TURNS, SETTLED = 4, 1e-6
#: A host is blocked when its distrust exceeds so many times its trust: not if both are
#: equal but for rounding.
DISTRUST_LIMIT = 1 + 1e-6
#: Country domains open to registration by anyone: a general label before a country's two letters.
OPEN_DOMAIN = r"^(ac|co|com|edu|go|gob|gouv|gov|ne|net|or|org)\.[a-z]{2}$"
_LINK = r"""(?i)\bhref\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits; null for none."""
    cases = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start))
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges (``source``, ``target``, ``links``) between different hosts
    of pages (``host``, ``html``)."""
    linked = pages.select(F.col("host").alias("source"), F.explode(
        F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target")) \
        .withColumn("target", F.translate("target", _UPPER, _LOWER))
    hosts = pages.select("host").where("host <> ''").distinct()
    labels = F.split("host", r"\.")
    parents = hosts.where(F.size(labels) > 2).select(
        F.col("host").alias("source"), F.regexp_replace("host", r"^[^.]*\.", "").alias("target")) \
        .where(~F.regexp_like("target", F.lit(OPEN_DOMAIN)))
    family = parents.union(parents.select("target", "source"))
    return linked.union(family).where("source <> target and source <> ''") \
        .groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per host its ``trust`` and ``distrust`` once rank that moves along the edges has settled,
    from seeds (``host``, ``trust``, ``distrust``), both kinds together summing to one
    at most: on one scale, so that few distrusted seeds don't outweigh many trusted ones.

    Both kinds move together: trust along an edge, distrust against it.
    """
    ways = edges.select("source", "target", "links", F.lit("trust").alias("kind")).union(
        edges.select("target", "source", "links", F.lit("distrust")))
    leaving = ways.groupBy("kind", "source").agg(F.sum("links").alias("all"))
    ways = stored(ways.join(leaving, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("links") / F.col("all")).alias("share")), "host-edges")
    start = seeds.unpivot("host", ["trust", "distrust"], "kind", "seed").where("seed > 0")
    total = start.agg(F.sum("seed").alias("total"))
    start = stored(start.join(F.broadcast(total)).select(
        "kind", "host", (F.col("seed") / F.col("total")).alias("rank")), "host-seeds")
    rank, changed, rounds = start, 1.0, 0
    while changed > SETTLED:
        before, rounds = rank, rounds + 1
        for _ in range(TURNS):
            moved = ways.join(rank.withColumnRenamed("host", "source"), ["kind", "source"]).select(
                "kind", F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
            kept = start.withColumn("rank", (1 - DAMPING) * F.col("rank"))
            rank = moved.union(kept).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        # Rank that goes round in a closed group of hosts settles slowest: what is missing
        # shrinks by the damping at each turn. Once, that is taken ahead (power extrapolation).
        ahead = DAMPING ** TURNS / (1 - DAMPING ** TURNS) if rounds == 2 else 0.0
        change = rank.withColumn("change", F.col("rank")).union(
            before.select("kind", "host", F.lit(0.0), -F.col("rank"))).groupBy("kind", "host").agg(
            F.sum("rank").alias("rank"), F.sum("change").alias("change"))
        settled = stored(change.withColumn("rank", F.col("rank") + ahead * F.col("change")), "host-ranks")
        changed = settled.agg(F.sum(F.abs("change"))).first()[0] or 0.0
        rank = settled.drop("change")
        if rounds > 1:
            release(last)
        last = settled
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return rank.groupBy("host").agg(of("trust"), of("distrust"))


def judged_pages(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Every page (``page_id``, ``url``, ``html``) with ``host``, ``path``, the
    ``rule`` that fits it, its ``verdict``, and its host's trust and distrust.

    A null URL or one without ``://`` has an empty host and path; such pages and
    hosts that no seed reaches are allowed. Null HTML has no links.
    """
    placed = pages.select("page_id", "html", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    ruled = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host <> '' and fit is not null").groupBy("host").agg(
        share("allow").alias("trust"), share("block").alias("distrust"))
    standing = stored(spread(host_edges(placed), seeds), "host-standing")
    distrusted = F.col("distrust") > DISTRUST_LIMIT * F.col("trust")
    return ruled.drop("html").join(standing, "host", "left").select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(distrusted, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page, by rule or by its host's standing."""
    return judged_pages(read_table(spark, folder, "pages").select("page_id", "url", "html"))
