"""The referral network: providers and referrers as nodes, referred claim lines as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.operators.graph import connected_components, pagerank


def referral_nodes(claims: DataFrame) -> DataFrame:
    """Every distinct provider id and every distinct non-null referrer id, as exact text."""
    providers = claims.select(F.col("provider_id").alias("node"))
    referrers = claims.where(F.col("referring_provider_id").isNotNull()).select(
        F.col("referring_provider_id").alias("node")
    )
    return providers.unionByName(referrers).distinct()


def referral_edges(claims: DataFrame) -> DataFrame:
    """Directed referrer -> provider edges weighted by claim lines, self-referrals excluded."""
    refs = claims.where(
        F.col("referring_provider_id").isNotNull() & (F.col("referring_provider_id") != F.col("provider_id"))
    )
    return refs.groupBy(F.col("referring_provider_id").alias("src"), F.col("provider_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def referral_components(claims: DataFrame) -> DataFrame:
    edges = referral_edges(claims).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    cc = connected_components(referral_nodes(claims), edges)
    return cc.select(F.col("node").alias("provider_id"), "component_id", "component_size")


def provider_referral_rank(claims: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    ranks = pagerank(referral_nodes(claims), referral_edges(claims), damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("provider_id"), "rank")
