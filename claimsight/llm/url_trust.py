"""URL filtering: explicit host and path rules first, link-graph trust for every other page.

Rules name a host (with its subdomains) and a path prefix. Pages without a
rule are judged by their host: trust spreads from allowed hosts along links
(personalised PageRank), distrust spreads from blocked hosts against them, and
a host whose share of distrust reaches the threshold is blocked. Everything is
DataFrame joins and grouped sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.session import materialize

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_HREF = r"""(?is)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""
STEPS_PER_TABLE = 5


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and every domain above it: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (with ``host, path``) plus ``rule`` and ``rule_verdict`` of the longest rule that fits.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all
    subdomains when the page's path starts with the rule's. Rules are matched
    once per distinct host; pages then only compare paths.
    """
    hosts = pages.select("host").distinct().withColumn("domain", F.explode(_domains(F.col("host"))))
    rule = F.struct((F.length(rules["host"]) + F.length(rules["path"])).alias("size"),
                    F.length(rules["host"]).alias("host_size"), F.concat(rules["host"], rules["path"]).alias("rule"),
                    rules["path"].alias("path"), rules["verdict"].alias("verdict"))
    fitting = hosts.join(rules, hosts["domain"] == rules["host"]).groupBy(hosts["host"].alias("ruled")).agg(
        F.collect_list(rule).alias("candidates"))
    best = F.array_max(F.filter("candidates", lambda r: F.startswith(F.col("path"), r["path"])))
    return pages.join(fitting, pages["host"] == fitting["ruled"], "left").withColumn("best", best).select(
        *[pages[c] for c in pages.columns], F.col("best.rule").alias("rule"), F.col("best.verdict").alias("rule_verdict"))


def host_edges(pages: DataFrame) -> DataFrame:
    """``source, target, weight`` between hosts: links in the pages' html, and each host with the domain above it.

    ``pages`` has ``url, html``. Links within a host carry no trust anywhere
    and are left out. A host and its parent domain vouch for each other with
    the weight of one link, down to two labels.
    """
    links = F.filter(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_HREF), F.lit(1)), lambda h: h.contains("//"))
    target = url_host(F.when(F.startswith("href", F.lit("//")), F.concat(F.lit("http:"), F.col("href"))).otherwise(F.col("href")))
    linked = pages.select(url_host(F.col("url")).alias("source"), F.explode(links).alias("href")).select(
        "source", target.alias("target"))
    linked = linked.where("source != target and source != '' and target != ''").groupBy("source", "target").agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    above = pages.select(url_host(F.col("url")).alias("host")).distinct().select(
        F.filter(_domains(F.col("host")), lambda d: d.contains(".")).alias("d"))
    above = above.where(F.size("d") > 1).select(
        F.explode(F.transform(F.sequence(F.lit(1), F.size("d") - 1), lambda i: F.struct(
            F.element_at("d", i).alias("low"), F.element_at("d", i + 1).alias("high")))).alias("p")).select("p.*").distinct()
    both = above.select(F.col("low").alias("source"), F.col("high").alias("target")).unionByName(
        above.select(F.col("high").alias("source"), F.col("low").alias("target")))
    return linked.unionByName(both.withColumn("weight", F.lit(1.0))).groupBy("source", "target").agg(
        F.sum("weight").alias("weight"))


def propagate(seeds: DataFrame, edges: DataFrame, damping: float = 0.7, tolerance: float = 1e-3) -> DataFrame:
    """``host, trust, distrust`` after both walks over the host graph, as multiples of what a lone seed keeps.

    ``seeds`` has ``host, trust, distrust`` (how much of each starts there).
    Trust follows the edges, distrust goes against them; each step passes on
    ``damping`` of a host's score and returns the rest to the seeds. The steps
    are as many as it takes for what is still to move to fall below
    ``tolerance`` of the seeds' total.
    """
    out = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    into = edges.groupBy("target").agg(F.sum("weight").alias("in_weight"))
    forward = edges.join(out, "source").select(
        F.lit("trust").alias("flow"), F.col("source").alias("from"), F.col("target").alias("to"),
        (F.col("weight") / F.col("out_weight")).alias("share"))
    against = edges.join(into, "target").select(
        F.lit("distrust").alias("flow"), F.col("target").alias("from"), F.col("source").alias("to"),
        (F.col("weight") / F.col("in_weight")).alias("share"))
    flows = materialize(forward.unionByName(against), "host-flows")
    start = materialize(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "score")).where("score > 0"),
        "host-seeds")
    scores = start
    steps = math.ceil(math.log(tolerance) / math.log(damping))
    for step in range(1, steps + 1):
        moved = scores.join(flows, (F.col("host") == F.col("from")) & (F.col("kind") == F.col("flow"))).select(
            F.col("to").alias("host"), "kind", (F.col("score") * F.col("share") * damping).alias("score"))
        scores = moved.unionByName(start).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if step % STEPS_PER_TABLE == 0 or step == steps:
            scores = materialize(scores, "host-scores")
    part = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(part("trust"), part("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame, threshold: float = 0.25) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    The rules' verdict where one fits, else the host's. Hosts seed the graph by
    the share of their pages that rules allow and block; a host is blocked when
    it ends up with more distrust than trust, and with as much distrust as a
    lone host of which rules block the share ``threshold``. Urls that are null
    or have no ``://`` have an empty host and path and are allowed.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = materialize(apply_rules(parsed, rules), "ruled-pages")
    share = lambda verdict, name: F.avg((F.coalesce("rule_verdict", F.lit("")) == verdict).cast("double")).alias(name)
    seeds = ruled.where("host != ''").groupBy("host").agg(share("allow", "trust"), share("block", "distrust"))
    scores = propagate(seeds, materialize(host_edges(pages), "host-edges"))
    blocked = scores.where((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= threshold))
    blocked = blocked.select(F.col("host").alias("blocked"))
    judged = ruled.join(blocked, ruled["host"] == blocked["blocked"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "rule_verdict", F.when(F.col("blocked").isNotNull(), "block").otherwise("allow")).alias("verdict"))
