"""URL filtering with rules, and link-graph propagation where no rule speaks.

Rules allow or block a host's subdomains below a path.  Hosts inherit what
the rules don't decide from the link graph: personalised PageRank carries
trust from allowed pages along links, and distrust from blocked pages against
them, as who links to a bad host is suspect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.rows import Rows, stored
from pitwall.sources.html import anchor_links

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules as rows, from (verdict, ``host/path``) pairs."""
    rows = [(verdict, rule, *rule.partition("/")[::2]) for verdict, rule in rules]
    return spark.createDataFrame([(v, r, host, f"/{path}") for v, r, host, path in rows],
                                 "rule_verdict string, rule string, rule_host string, rule_path string")


def ruled(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule`` and ``rule_verdict`` of every distinct host and path that a
    rule fits; of several the longest wins, and of equals the blocking one."""
    labels = F.split("host", r"\.")
    # The host and all domains above it: a.b.c, b.c and c.
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    above = addresses.select("host", "path").distinct().withColumn("rule_host", F.explode(domains))
    fits = above.join(rules, "rule_host").where(F.startswith("path", "rule_path"))
    best = F.max(F.struct(F.length("rule"), F.col("rule_verdict") == "block", "rule", "rule_verdict"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.rule_verdict")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, ``share`` out of a host's and ``back``
    into one.  ``pages`` has ``host`` and ``html``."""
    links = pages.select("host", F.explode(anchor_links(F.col("html"))).alias("href"))
    # Only a link that starts with a scheme or with // names a host; an address further on is a parameter.
    to = F.translate(F.regexp_extract("href", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), UPPER, LOWER)
    counted = (links.select(F.col("host").alias("source"), to.alias("target")).where("target != '' AND source != '' AND target != source")
               .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))
    out = counted.groupBy("source").agg(F.sum("links").alias("out"))
    into = counted.groupBy("target").agg(F.sum("links").alias("into"))
    return counted.join(out, "source").join(into, "target").select(
        "source", "target", (F.col("links") / F.col("out")).alias("share"), (F.col("links") / F.col("into")).alias("back"))


def propagated(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``trust`` and ``distrust`` of every host.

    ``seeds`` has the two by ``host``; every turn passes ``damping`` of what
    the turn before it brought on, until all that a turn brings is below
    ``tolerance``.  Every turn is stored, so that plans and recovery stay short.
    """
    kinds = ("trust", "distrust")
    start = seeds.select("host", *[(F.col(c) * (1 - damping)).alias(c) for c in kinds])
    if links.isEmpty():
        return start
    nothing = F.lit(0.0)
    ways = links.select(F.col("source").alias("host"), F.col("target").alias("to"), F.col("share").alias("on"), nothing.alias("back")).union(
        links.select("target", "source", nothing, "back"))
    ranks, moving = start.withColumns({f"new_{c}": F.col(c) for c in kinds}), None
    while moving is None or moving > tolerance:
        brought = ways.join(ranks, "host").select(F.col("to").alias("host"), (damping * F.col("new_trust") * F.col("on")).alias("trust"),
                                                  (damping * F.col("new_distrust") * F.col("back")).alias("distrust"))
        brought = brought.withColumns({f"new_{c}": F.col(c) for c in kinds})
        before = ranks.withColumns({f"new_{c}": nothing for c in kinds})
        ranks = stored(before.unionByName(brought).groupBy("host").agg(
            *[F.sum(c).alias(c) for k in kinds for c in (k, f"new_{k}")]), "ranks")
        moving = ranks.agg(F.sum(F.col("new_trust") + F.col("new_distrust"))).first()[0] or 0.0
    return ranks.select("host", *kinds)


def judged(pages: DataFrame, rules: DataFrame, most: float = 0.4, url: str = "url", html: str = "html") -> DataFrame:
    """Every row with ``host``, ``path``, ``rule`` and ``verdict``.

    Where no rule fits, a host is blocked if more than ``most`` of the rank
    it has is distrust.  A host's rank also counts its pages that no rule fits,
    as neither trusted nor blocked.  Addresses that are null or have no ``://``
    have an empty host and path, and are allowed.  Null pages have no
    links.  Repeated rows count apart.  An empty table gives an empty result.
    Existing columns of these names are replaced.
    """
    rows = Rows(pages)
    placed = rows.df.withColumns({"host": host_of(rows[url]), "path": path_of(rows[url])})
    verdicts = ruled(placed, rules)
    judged_pages = placed.join(verdicts, ["host", "path"], "left")
    told = judged_pages.groupBy("host").agg(
        F.count_if(F.col("rule_verdict") == "allow").cast("double").alias("trust"),
        F.count_if(F.col("rule_verdict") == "block").cast("double").alias("distrust"),
        F.count_if(F.col("rule_verdict").isNull()).cast("double").alias("open"))
    told = stored(told.where("host != ''"), "hosts")
    links = stored(host_links(placed.select("host", rows[html].alias("html"))), "host_links")
    ranks = propagated(told.drop("open"), links)
    bad = told.join(ranks.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d")), "host").where(
        F.col("d") > most * (F.col("t") + F.col("d") + 0.15 * F.col("open"))).select("host", F.lit("block").alias("spread"))
    return rows.restored(judged_pages.join(bad, "host", "left"), host=F.col("host"), path=F.col("path"),
                         rule=F.col("rule"), verdict=F.coalesce("rule_verdict", "spread", F.lit("allow")))
