"""URL verdicts: prefix rules first, then trust and distrust that spread over links between hosts.

Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage, read_table


class Rule(NamedTuple):
    """Fits a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


#: The rules of the corpus: what holds for a domain, then what holds for its language sections.
CORPUS_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)
DAMPING = 0.85
#: A host is blocked if the part of its rank that comes from blocked pages exceeds the part from trusted ones by this much.
MARGIN = 0.5
#: The most that the marked part of a host's rank may still change when propagation ends.
TOLERANCE = 5e-3
_LINK = r"""(?i)\shref\s*=\s*["']?\s*((?:https?:)?//[^\s"'<>]+)"""


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = CORPUS_RULES) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts in the pages' whole HTML: ``source``, ``target``, and ``share`` of the source's links."""
    links = pages.where(F.col("html").rlike(_LINK)).select(
        host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
    links = links.select("source", host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))).alias("target"))
    counted = links.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").count()
    return counted.join(counted.groupBy("source").agg(F.sum("count").alias("total")), "source").selectExpr("source", "target", "count / total as share")


def _reversed(links: DataFrame) -> DataFrame:
    """The same links from target to source, with shares of the new source's links."""
    total = links.groupBy("target").agg(F.sum("share").alias("total"))
    return links.join(total, "target").selectExpr("target as source", "source as target", "share / total as share")


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of two weights at once.

    ``seeds`` has ``host``, ``marked`` and ``whole``: how much the host holds of
    the marked weight and of all weight, counted in pages. Both flow along
    ``links`` the same way, so ``marked`` never exceeds ``whole``. Rounds end when
    ``marked / whole`` can't change by more than ``tolerance`` for any host with
    a page of its own, however small it is beside the others.
    """
    kept = 1 - damping
    ranks = seeds.selectExpr("host", *(f"{c} * {kept} as {name}" for name, c in (("marked", "marked"), ("whole", "whole"), ("new_marked", "marked"), ("new_whole", "whole"))))
    while True:
        moved = ranks.where("new_whole > 0").join(links, ranks.host == links.source).select(
            F.col("target").alias("host"), *((F.col(c) * F.col("share") * damping).alias(c) for c in ("new_marked", "new_whole")))
        moved = moved.selectExpr("host", "new_marked as marked", "new_whole as whole", "new_marked", "new_whole")
        before = ranks.selectExpr("host", "marked", "whole", "0D as new_marked", "0D as new_whole")
        ranks = before.union(moved).groupBy("host").agg(*(F.sum(c).alias(c) for c in ("marked", "whole", "new_marked", "new_whole")))
        ranks = cut_lineage(ranks, seeds.sparkSession, "ranks")
        new, part = ranks.agg(F.sum("new_whole"), F.max(F.try_divide("new_whole", "whole"))).first()
        # All that can still move, against what would matter to a host of one page.
        left = (new or 0.0) * damping / kept / (tolerance * kept)
        # No later round adds a greater part to any host than this one did, and after so many rounds nothing that matters is left.
        if left <= 1 or part * log(left) / -log(damping) <= tolerance:
            return ranks.select("host", "marked", "whole")


def host_verdicts(pages: DataFrame, rules: tuple[Rule, ...] = CORPUS_RULES, margin: float = MARGIN) -> DataFrame:
    """``host`` and ``verdict`` for every host that pages or links name.

    Trust starts from the pages that rules allow and follows links; distrust
    starts from the pages that rules block and follows links backwards, to
    those who link there. Each is taken as a part of the rank that the host has
    when all pages are seeds, so large hosts are judged like small ones.
    """
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    hosts = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn("verdict", rule["verdict"])
    part = lambda verdict: F.count_if(F.coalesce(F.col("verdict") == verdict, F.lit(False))).cast("double")
    seeds = hosts.groupBy("host").agg(part("allow").alias("allowed"), part("block").alias("blocked"), F.count("*").cast("double").alias("whole"))
    seeds = cut_lineage(seeds, pages.sparkSession, "hosts")
    links = cut_lineage(host_links(pages), pages.sparkSession, "host-links")
    trust = spread(seeds.select("host", F.col("allowed").alias("marked"), "whole"), links)
    distrust = spread(seeds.select("host", F.col("blocked").alias("marked"), "whole"), _reversed(links))
    ratio = lambda ranks, name: ranks.select("host", F.try_divide("marked", "whole").alias(name))
    both = ratio(trust, "trust").join(ratio(distrust, "distrust"), "host", "full")
    excess = F.coalesce("distrust", F.lit(0.0)) - F.coalesce("trust", F.lit(0.0))
    return both.select("host", F.when(excess > margin, "block").otherwise("allow").alias("verdict"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = CORPUS_RULES, margin: float = MARGIN) -> DataFrame:
    """Judge every page's ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    The longest fitting rule decides; where none fits, its host's verdict does.
    Urls that are null or lack ``://`` share the empty host, which no rule and
    no link reaches, and are allowed. Repeated rows are each judged.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    hosts = host_verdicts(pages, rules, margin).withColumnRenamed("verdict", "by_host")
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
