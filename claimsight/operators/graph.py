"""Referral-network graph algorithms as iterated DataFrame joins and aggregations.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
every round is a grouped minimum and a join, converging in O(log^2 n)
rounds whatever the graph's diameter. Weighted PageRank is power iteration:
one join and one grouped sum per step. Both write each round's table to
shared storage, which cuts the lineage; the driver loop only reads a count
or a convergence number per round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.session import LoopTable, materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges)
    m = nb.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    out = nb.where(F.col("b") > F.col("a")).join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges).where(F.col("b") < F.col("a"))
    m = nb.groupBy("a").agg(F.min("b").alias("m"))
    linked = nb.join(m, "a")
    spokes = linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = m.select("a", F.col("m").alias("b"))
    out = spokes.unionByName(centre)
    return out.where(F.col("a") != F.col("b")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller) pairs, deduplicated."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Number of edges and an order-free sum of their hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component_id, component_size`` with the smallest node id naming each component.

    ``nodes`` has a column ``node``; ``edges`` has ``a`` and ``b`` (undirected,
    self-edges ignored). Rounds go on until no edge changes.
    """
    table = LoopTable(nodes.sparkSession, "cc-edges")
    current = table.write(_canonical(edges.where(F.col("a") != F.col("b"))))
    before, now = None, _signature(current)
    while now != before:
        current = table.write(_canonical(_small_star(_large_star(current))))
        before, now = now, _signature(current)
    # Every edge now links a node to its component minimum.
    labels = _both_ways(current).groupBy("a").agg(F.min("b").alias("m"))
    labelled = nodes.join(labels, nodes["node"] == labels["a"], "left").select(
        "node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("component_id")
    )
    labelled = materialize(labelled, "cc-labels")
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select(
        "node", "component_id", F.col("component_size").cast("bigint").alias("component_size")
    )


def chains(links: DataFrame) -> DataFrame:
    """``node, chain`` for rows that each point back to at most one other: equal ``chain`` for what links connect.

    ``links`` has ``node`` (once each) and ``back``, which may itself have a
    link, or not. Every row jumps to where its target points, so the steps
    covered double each time and a chain of n links takes log2(n) joins.
    ``chain`` is the node at the chain's end; for links that run in a circle,
    the smallest node on the circle.
    """
    table = LoopTable(links.sparkSession, "chain-links")
    now = table.write(links.select("node", F.col("back").alias("at"), F.col("node").alias("least"), F.lit(True).alias("moving")))
    steps, moving = 1, now.count()
    rows = moving
    while moving and steps <= 2 * rows:
        ahead = now.select(F.col("node").alias("at"), F.col("at").alias("next"), F.col("least").alias("next_least"))
        # Rows that are at the end already stay out of the join.
        jumped = now.where("moving").join(ahead, "at", "left").select(
            "node", F.coalesce("next", "at").alias("at"), F.least("least", "next_least").alias("least"), F.col("next").isNotNull().alias("moving"))
        now = table.write(now.where("not moving").unionByName(jumped))
        steps, moving = 2 * steps, now.where("moving").count()
    # Whatever still moves is on a circle or leads to one, and has gone round it: the least node met there names it.
    circle = now.where("moving").select(F.col("node").alias("at"), F.col("least").alias("circle"))
    named = now.join(circle, "at", "left").select("node", F.coalesce("circle", "at").alias("chain"))
    return materialize(named, "chains")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and ``w`` (positive
    weights, no self-edges). Iterates until the L1 change of one step is
    below ``tol``; each step shrinks that change by ``damping`` at least, so a
    run that needs more steps than that allows is an error. Returns ``node, rank`` with ranks summing to one.
    """
    nodes = materialize(nodes.select("node").distinct(), "pr-nodes")
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    links = materialize(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p")), "pr-links"
    )
    has_out = links.select(F.col("src").alias("node")).distinct()
    dangling = materialize(nodes.join(has_out, "node", "left_anti"), "pr-dangling")
    table = LoopTable(nodes.sparkSession, "pr-ranks")
    ranks = table.write(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    for _ in range(math.ceil(math.log(tol / 2) / math.log(damping)) + 2):
        dangling_mass = dangling.join(ranks, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = ranks.join(links, ranks["node"] == links["src"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in")
        )
        base = (1.0 - damping) / n
        new = (
            ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
            .select(
                "node",
                F.col("rank").alias("_old"),
                (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + dangling_mass / F.lit(n)))
                .alias("rank"),
            )
        )
        new = table.write(new)
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new.select("node", "rank")
        if delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {delta} after as many steps as {tol} should take")
