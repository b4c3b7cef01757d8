"""Judges URLs by host rules, and hosts without a rule by their place in the link graph.

Trust flows along links from hosts whose pages the rules allow: who a good host links to is likely good. Distrust
flows against them from blocked hosts: who links to a blocked host is likely bad. Both are personalised
PageRanks over host edges, and a host is blocked when its distrust outweighs its trust.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.graph import salted_join
from ledgerlark.llm.staging import stage, store

DAMPING = 0.85
# Scores are settled when less than this share of the weight still moves along links.
TOLERANCE = 1e-6

# Edges that one task passes weight along; fewer make a single task, so a small graph costs few small files.
EDGES_PER_TASK = 500_000

# A host is blocked when its distrust exceeds this many times its trust.
THRESHOLD = 1.5


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host, all its subdomains, and paths that begin with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (HostRule("net", "/", "block"), HostRule("example.net", "/en/", "allow"),
         HostRule("example.com", "/de/", "block"), HostRule("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(rules: tuple[HostRule, ...]) -> Column:
    """The longest rule that fits the columns host and path, as a struct of name and verdict, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """Links between hosts in the pages' HTML: source and target host. Relative links stay on their host and drop out."""
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^/?#"'\s>]+)"""), F.lit(1)))
    found = pages.select(host_of(F.col("url")).alias("source"), target.alias("link"))
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return found.select("source", host_of(absolute).alias("target"))


def host_edges(links: DataFrame) -> DataFrame:
    """Both directions of the host graph: kind, source, target, and the share of the source's links that go there.

    `trust` edges follow the links and `distrust` edges run against them.
    """
    counted = links.where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))
    stored = store(counted, "host-links", rows=F.count(F.lit(1)))
    counted = stored.frame
    both = (counted.withColumn("kind", F.lit("trust"))
            .unionByName(counted.select(F.col("target").alias("source"), F.col("source").alias("target"), "links", F.lit("distrust").alias("kind"))))
    totals = both.groupBy("kind", "source").agg(F.sum("links").alias("total"))
    shares = salted_join(both, totals, ["kind", "source"], merge=False).select("kind", "source", "target", (F.col("links") / F.col("total")).alias("share"))
    return stage(shares.coalesce(_tasks(2 * stored.measured["rows"])), "host-edges")


def _tasks(edges: int) -> int:
    return 1 + edges // EDGES_PER_TASK


def spread(seeds: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of each kind from its seeds: kind, host, score. Seeds have kind, host and weight.

    Each pass moves weight one link further and leaves a part of it as score, until less than `tolerance` moves.
    """
    tasks = _tasks(edges.count())
    moving = {kind: F.sum(F.when(F.col("kind") == kind, F.col("moving"))) for kind in ("trust", "distrust")}
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = seeds.join(totals, "kind").where("total > 0").select("kind", "host", (F.col("weight") / F.col("total")).alias("moving"))
    state = store(start.withColumn("score", F.col("moving") * (1 - damping)).coalesce(tasks), "host-seeds", **moving)
    while max(state.measured[kind] or 0 for kind in moving) > tolerance:
        scores = state.frame
        passed = salted_join(edges.withColumnRenamed("source", "host"), scores.where("moving > 0").select("kind", "host", "moving"), ["kind", "host"], merge=False).select(
            "kind", F.col("target").alias("host"), (F.col("moving") * F.col("share") * damping).alias("moving"))
        settled = scores.select("kind", "host", F.lit(0.0).alias("moving"), "score")
        following = (passed.withColumn("score", F.col("moving") * (1 - damping)).unionByName(settled)
                     .groupBy("kind", "host").agg(F.sum("moving").alias("moving"), F.sum("score").alias("score")))
        previous, state = state, store(following.coalesce(tasks), "host-scores", **moving)
        previous.remove()
    return state.frame.select("kind", "host", "score")


def judge_pages(pages: DataFrame, links: DataFrame, rules: tuple[HostRule, ...] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, trust and distrust of its host.

    The longest fitting rule decides. Without one, the host is blocked when its distrust exceeds `threshold`
    times its trust. Hosts that no seed reaches, and URLs without a host, are allowed. A host seeds trust or
    distrust by the share of its pages that rules allow or block.
    """
    placed = pages.select("page_id", host_of(F.col("url").cast("string")).alias("host"), path_of(F.col("url").cast("string")).alias("path"))
    ruled = placed.withColumn("_rule", match_rule(rules))
    shares = ruled.where("host <> ''").groupBy("host").agg(
        *(F.avg((F.coalesce(F.col("_rule.verdict"), F.lit("")) == verdict).cast("double")).alias(kind)
          for kind, verdict in (("trust", "allow"), ("distrust", "block"))))
    seeds = shares.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "weight")).where("weight > 0")
    scores = spread(seeds, host_edges(links)).groupBy("host").agg(
        *(F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")))
    judged = salted_join(ruled, scores, ["host"], "left", merge=False).fillna(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.name").alias("rule"), F.coalesce("_rule.verdict", own).alias("verdict"), "trust", "distrust")
