"""Analyst queries over the feature store and SQL summaries over claims.

Store queries read the long table; pairing two features of one entity is a
conditional aggregation on the entity key (one shuffle) rather than a
self-join. Summaries are Spark SQL over the claims, as an analyst would type
them interactively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEMBER_FEATURE_NAMES = [
    "age",
    "risk_score",
    "chronic_condition_count",
    "days_supply_avg",
    "readmission_flag",
    "er_visit_count",
    "specialist_usage",
    "cost_trend_12m",
    "medication_adherence",
    "utilization_tier",
]


def _as_double(c):
    return c.try_cast("double")


def _as_decimal(c):
    return c.try_cast("decimal(38,4)")


def top_risk_members(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members with the highest stored risk score; ties by member id."""
    risk = features.where((F.col("entity_type") == "member") & (F.col("feature_name") == "risk_score"))
    return (
        risk.select(F.col("entity_id").alias("member_id"), _as_double(F.col("feature_value")).alias("risk_score"))
        .orderBy(F.col("risk_score").desc_nulls_last(), F.col("member_id").asc())
        .limit(k)
    )


def provider_wide(features: DataFrame, names: list[str]) -> DataFrame:
    """One row per stored provider with the given feature values as text columns.

    ``_has_<name>`` tells whether the row existed (its value may be null).
    """
    rows = features.where((F.col("entity_type") == "provider") & F.col("feature_name").isin(*names))
    aggs = []
    for n in names:
        hit = F.col("feature_name") == n
        aggs.append(F.max(F.when(hit, F.col("feature_value"))).alias(n))
        aggs.append(F.max(hit.cast("int")).alias(f"_has_{n}"))
    return rows.groupBy(F.col("entity_id").alias("provider_id")).agg(*aggs)


def quality_leaders(features: DataFrame) -> DataFrame:
    """Every provider with its stored specialty and quality score, best quality first."""
    wide = provider_wide(features, ["specialty", "quality_score_cms"])
    both = wide.where((F.col("_has_specialty") == 1) & (F.col("_has_quality_score_cms") == 1))
    return both.select(
        "specialty", "provider_id", _as_double(F.col("quality_score_cms")).alias("quality_score_cms")
    ).orderBy(F.col("quality_score_cms").desc_nulls_last(), F.col("provider_id"))


def high_cost_outliers(features: DataFrame) -> DataFrame:
    flagged = features.where(
        (F.col("entity_type") == "service_line")
        & (F.col("feature_name") == "outlier_flag")
        & (F.col("feature_value") == "1")
    )
    return flagged.select(F.col("entity_id").alias("service_code"))


def feature_census(features: DataFrame) -> DataFrame:
    return features.groupBy("entity_type", "feature_name").agg(F.count(F.lit(1)).alias("row_count"))


def lineage_sample(lineage_rows: DataFrame, n: int = 5) -> DataFrame:
    return lineage_rows.select("feature_id", "data_source", "last_updated").orderBy("feature_id").limit(n)


def features_wide_pivot(features: DataFrame) -> DataFrame:
    """One row per member with its ten stored values as text columns."""
    members = features.where(F.col("entity_type") == "member")
    wide = (
        members.groupBy(F.col("entity_id").alias("member_id"))
        .pivot("feature_name", MEMBER_FEATURE_NAMES)
        .agg(F.max("feature_value"))
    )
    return wide.select("member_id", *MEMBER_FEATURE_NAMES)


def specialty_quality_ranking(features: DataFrame) -> DataFrame:
    """Rank providers by stored quality within each stored specialty (equal scores share a rank).

    Ranks come from one row per distinct (specialty, score): a running count
    over those rows, joined back to the providers. Stored scores have four
    decimals, so the rows per specialty are bounded by the score range, not
    by how many providers share a specialty.
    """
    wide = provider_wide(features, ["specialty", "quality_score_cms"]).where(F.col("specialty").isNotNull())
    scored = wide.select("specialty", "provider_id", _as_double(F.col("quality_score_cms")).alias("quality_score_cms"))
    per_score = scored.groupBy("specialty", "quality_score_cms").agg(F.count(F.lit(1)).alias("_n"))
    by_spec = Window.partitionBy("specialty")
    higher = by_spec.orderBy(F.col("quality_score_cms").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select(
        F.col("specialty").alias("_spec"),
        F.col("quality_score_cms").alias("_score"),
        (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("specialty_rank"),
        F.sum("_n").over(by_spec).cast("bigint").alias("providers_in_specialty"),
    )
    joined = scored.join(ranks, (F.col("specialty") == F.col("_spec"))
                         & F.col("quality_score_cms").eqNullSafe(F.col("_score")))
    return joined.select("specialty", "provider_id", "quality_score_cms", "specialty_rank", "providers_in_specialty")


def specialty_scorecard(features: DataFrame) -> DataFrame:
    """Per stored specialty: providers, mean quality, denial and readmission rates, attributed members."""
    names = ["specialty", "quality_score_cms", "claims_denial_rate", "readmission_rate", "member_attribution_count"]
    wide = provider_wide(features, names)

    def exact_avg(c):
        v = _as_decimal(F.col(c))
        return F.sum(v).cast("double") / F.count(v)

    return wide.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("providers"),
        exact_avg("quality_score_cms").alias("avg_quality"),
        exact_avg("claims_denial_rate").alias("avg_denial_rate"),
        exact_avg("readmission_rate").alias("avg_readmission_rate"),
        F.sum(F.col("member_attribution_count").try_cast("bigint")).alias("attributed_members"),
    )


def feature_changes(store_a: DataFrame, store_b: DataFrame) -> DataFrame:
    """Stored values that differ between two as-of stores (added, removed or changed)."""
    key = ["entity_type", "entity_id", "feature_name"]
    a = store_a.select(*key, F.col("feature_value").alias("value_a"), F.lit(True).alias("_in_a"))
    b = store_b.select(*key, F.col("feature_value").alias("value_b"), F.lit(True).alias("_in_b"))
    j = a.join(b, key, "full")
    change = (
        F.when(F.col("_in_a").isNull(), "added")
        .when(F.col("_in_b").isNull(), "removed")
        .otherwise("changed")
    )
    differs = F.col("_in_a").isNull() | F.col("_in_b").isNull() | ~F.col("value_a").eqNullSafe(F.col("value_b"))
    return j.where(differs).select(*key, "value_a", "value_b", change.alias("change"))


# --------------------------------------------------------------------------
# SQL summaries straight from claims (no validation, no rounding)
# --------------------------------------------------------------------------

MEMBER_SUMMARY_SQL = """
SELECT member_id,
       CAST(sum(days_supply) AS DOUBLE) / count(days_supply) AS days_supply_avg,
       count(CASE WHEN place_of_service = 'ER' THEN 1 END) AS er_visit_count,
       max(readmission_30d) AS readmission_flag,
       CAST(sum(risk_score) AS DOUBLE) / count(risk_score) AS risk_score
FROM {claims}
GROUP BY member_id
"""

PROVIDER_SUMMARY_SQL = """
WITH members AS (
  SELECT provider_id, count(*) AS member_attribution_count
  FROM (SELECT DISTINCT provider_id, member_id FROM {claims} WHERE member_id IS NOT NULL)
  GROUP BY provider_id
), rates AS (
  SELECT provider_id,
         CAST(sum(quality_score_cms) AS DOUBLE) / count(quality_score_cms) AS quality_score_cms,
         CAST(sum(readmission_30d) AS DOUBLE) / count(readmission_30d) AS readmission_rate,
         CAST(sum(adverse_event_flag) AS DOUBLE) / count(adverse_event_flag) AS adverse_event_rate,
         CAST(sum(denial_flag) AS DOUBLE) / count(denial_flag) AS claims_denial_rate
  FROM {claims}
  GROUP BY provider_id
)
SELECT r.provider_id,
       coalesce(m.member_attribution_count, 0) AS member_attribution_count,
       r.quality_score_cms, r.readmission_rate, r.adverse_event_rate, r.claims_denial_rate
FROM rates r LEFT JOIN members m ON r.provider_id = m.provider_id
"""

SERVICE_SUMMARY_SQL = """
SELECT service_code,
       count(*) AS frequency_annual,
       CAST(sum(allowed_amount) AS DOUBLE) / count(allowed_amount) AS avg_cost
FROM {claims}
GROUP BY service_code
"""


def member_summary(claims: DataFrame) -> DataFrame:
    return claims.sparkSession.sql(MEMBER_SUMMARY_SQL, claims=claims)


def provider_summary(claims: DataFrame) -> DataFrame:
    return claims.sparkSession.sql(PROVIDER_SUMMARY_SQL, claims=claims)


def service_summary(claims: DataFrame) -> DataFrame:
    return claims.sparkSession.sql(SERVICE_SUMMARY_SQL, claims=claims)


def referral_pair_counts(claims: DataFrame) -> DataFrame:
    """Volume and cost per (referring provider, billing provider) pair."""
    refs = claims.where(F.col("referring_provider_id").isNotNull())
    pairs = refs.groupBy("referring_provider_id", "provider_id").agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.sum("allowed_amount").cast("decimal(28,2)").alias("allowed_total"),
    )
    members = (
        refs.select("referring_provider_id", "provider_id", "member_id").where(F.col("member_id").isNotNull())
        .distinct()
        .groupBy("referring_provider_id", "provider_id").agg(F.count(F.lit(1)).alias("members"))
    )
    out = pairs.join(members, ["referring_provider_id", "provider_id"], "left")
    return out.select(
        "referring_provider_id",
        "provider_id",
        F.col("claim_lines").cast("bigint").alias("claim_lines"),
        F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
        "allowed_total",
        (F.col("referring_provider_id") == F.col("provider_id")).alias("self_referral"),
    )
