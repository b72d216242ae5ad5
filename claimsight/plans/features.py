"""The 23 features: typed wide tables, one row per member, provider or service code.

Every family is a hash aggregation over all claim lines (repeats, denied and
future-dated lines included). Conditional sums are fused into one
aggregation per family; distinct counts and modes are separate two-phase
aggregations joined on the entity key, which keeps the plan free of
``Expand`` and object aggregates. Population statistics (tiers, percentiles,
the outlier cut-off) come from :mod:`claimsight.operators.population`.
Doubles are rounded half to even at four places from exact values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions import claims as C
from claimsight.functions.numeric import mean_r4, round_ratio
from claimsight.operators.mode import grouped_mode, mode_from_counts, value_counts
from claimsight.operators.population import (
    average_rank_numerator,
    at_or_above_quantile,
    utilization_tier,
    with_ranks,
)
from claimsight.schema import DEFAULT_AS_OF
from claimsight.session import materialize

MEMBER_FEATURES = [
    ("age", "int"),
    ("risk_score", "double"),
    ("chronic_condition_count", "bigint"),
    ("days_supply_avg", "double"),
    ("readmission_flag", "int"),
    ("er_visit_count", "bigint"),
    ("specialist_usage", "double"),
    ("cost_trend_12m", "double"),
    ("medication_adherence", "double"),
    ("utilization_tier", "string"),
]

PROVIDER_FEATURES = [
    ("specialty", "string"),
    ("member_attribution_count", "bigint"),
    ("quality_score_cms", "double"),
    ("cost_efficiency_percentile", "double"),
    ("readmission_rate", "double"),
    ("adverse_event_rate", "double"),
    ("referral_pattern", "string"),
    ("claims_denial_rate", "double"),
]

SERVICE_FEATURES = [
    ("category", "string"),
    ("frequency_annual", "bigint"),
    ("avg_cost", "double"),
    ("outlier_flag", "int"),
    ("clinical_appropriateness", "string"),
]


# --------------------------------------------------------------------------
# Claim-level annotation
# --------------------------------------------------------------------------

def claims_enriched(claims: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each claim line with age, chronic, specialist, ER and trend period."""
    return claims.select(
        "claim_id",
        "line_no",
        "member_id",
        "received_at",
        C.age_years(F.col("member_birth_date"), as_of).alias("age"),
        C.is_chronic(F.col("diagnosis_code")).alias("is_chronic"),
        C.is_specialist(F.col("provider_specialty")).alias("is_specialist"),
        C.is_er(F.col("place_of_service")).alias("is_er"),
        C.trend_period(F.col("service_date"), as_of).alias("period"),
    )


# --------------------------------------------------------------------------
# Members
# --------------------------------------------------------------------------

#: How each per-member aggregate combines over parts of the claims.
MEMBER_MERGE = {
    "min_birth_date": "min", "risk_sum": "sum", "risk_n": "sum", "chronic_condition_count": "sum", "days_sum": "sum",
    "days_n": "sum", "readmission_flag": "max", "er_visit_count": "sum", "specialist_rows": "sum", "rows": "sum",
    "supplied_days": "sum", "total_allowed": "sum",
}


def member_sums() -> list[Column]:
    """Every per-member sum, count and extreme that does not depend on the as-of date."""
    days = F.col("days_supply")
    return [
        F.min("member_birth_date").alias("min_birth_date"),
        F.sum("risk_score").alias("risk_sum"),
        F.count("risk_score").alias("risk_n"),
        F.count_if(C.is_chronic(F.col("diagnosis_code"))).alias("chronic_condition_count"),
        F.sum(days).alias("days_sum"),
        F.count(days).alias("days_n"),
        F.max("readmission_30d").alias("readmission_flag"),
        F.count_if(C.is_er(F.col("place_of_service"))).alias("er_visit_count"),
        F.count_if(C.is_specialist(F.col("provider_specialty"))).alias("specialist_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(days > 0, days)).alias("supplied_days"),
        F.sum("allowed_amount").alias("total_allowed"),
    ]


def trend_sums(as_of: str) -> list[Column]:
    """Allowed cost of the two periods that the cost trend compares."""
    allowed = F.col("allowed_amount")
    return [
        F.sum(F.when(C.is_recent(F.col("service_date"), as_of), allowed)).alias("recent_allowed"),
        F.sum(F.when(C.is_prior(F.col("service_date"), as_of), allowed)).alias("prior_allowed"),
    ]


def member_aggregates(claims: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One fused aggregation: everything that a member's features need."""
    agg = claims.groupBy("member_id").agg(*member_sums(), *trend_sums(as_of))
    # The earliest birth date gives the highest age.
    return agg.withColumn("age", C.age_years(F.col("min_birth_date"), as_of))


def cost_trend(recent, prior):
    """(recent - prior) / prior, rounded; 0.0 unless both periods have rows and prior != 0."""
    ratio = round_ratio(recent - prior, F.nullif(prior, F.lit(0)))
    return F.when(recent.isNotNull() & prior.isNotNull(), F.coalesce(ratio, F.lit(0.0))).otherwise(F.lit(0.0))


def adherence(supplied_days):
    """Share of a year supplied, capped at one, rounded."""
    return F.least(round_ratio(F.coalesce(supplied_days, F.lit(0)), F.lit(365)), F.lit(1.0))


def member_feature_columns() -> list[Column]:
    """The ten member features from a member's aggregates, age and rank statistics."""
    return [
        F.col("age").cast("int").alias("age"),
        mean_r4(F.col("risk_sum"), F.col("risk_n")).alias("risk_score"),
        F.col("chronic_condition_count").cast("bigint").alias("chronic_condition_count"),
        mean_r4(F.col("days_sum"), F.col("days_n")).alias("days_supply_avg"),
        F.col("readmission_flag").cast("int").alias("readmission_flag"),
        F.col("er_visit_count").cast("bigint").alias("er_visit_count"),
        round_ratio(F.col("specialist_rows"), F.col("rows")).alias("specialist_usage"),
        cost_trend(F.col("recent_allowed"), F.col("prior_allowed")).alias("cost_trend_12m"),
        adherence(F.col("supplied_days")).alias("medication_adherence"),
        utilization_tier(F.col("below"), F.col("n")).alias("utilization_tier"),
    ]


def member_features(claims: DataFrame, as_of: str = DEFAULT_AS_OF, aggregates: DataFrame | None = None,
                    ranked: bool = False) -> DataFrame:
    """The ten member features, one typed row per member.

    ``aggregates`` may be given precomputed; with ``ranked`` they already
    carry the ``below`` and ``n`` rank statistics of ``total_allowed``.
    """
    agg = aggregates if aggregates is not None else member_aggregates(claims, as_of)
    ranked = agg if ranked else with_ranks(agg, "total_allowed")
    return ranked.select("member_id", *member_feature_columns())


def member_age(claims: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return claims.groupBy("member_id").agg(
        F.max(C.age_years(F.col("member_birth_date"), as_of)).cast("int").alias("age")
    )


def member_cost_trend(claims: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    allowed = F.col("allowed_amount")
    agg = claims.groupBy("member_id").agg(
        F.sum(F.when(C.is_recent(F.col("service_date"), as_of), allowed)).alias("recent_allowed"),
        F.sum(F.when(C.is_prior(F.col("service_date"), as_of), allowed)).alias("prior_allowed"),
    )
    return agg.select(
        "member_id",
        F.col("recent_allowed").cast("decimal(28,2)").alias("recent_allowed"),
        F.col("prior_allowed").cast("decimal(28,2)").alias("prior_allowed"),
        cost_trend(F.col("recent_allowed"), F.col("prior_allowed")).alias("cost_trend_12m"),
    )


def member_medication_adherence(claims: DataFrame) -> DataFrame:
    days = F.col("days_supply")
    agg = claims.groupBy("member_id").agg(F.sum(F.when(days > 0, days)).alias("supplied_days"))
    return agg.select(
        "member_id",
        F.coalesce(F.col("supplied_days"), F.lit(0)).cast("bigint").alias("supplied_days"),
        adherence(F.col("supplied_days")).alias("medication_adherence"),
    )


def member_totals(claims: DataFrame) -> DataFrame:
    return claims.groupBy("member_id").agg(F.sum("allowed_amount").cast("decimal(28,2)").alias("total_allowed"))


def member_utilization_tier(claims: DataFrame) -> DataFrame:
    ranked = with_ranks(member_totals(claims), "total_allowed")
    return ranked.select("member_id", "total_allowed", utilization_tier(F.col("below"), F.col("n")).alias("utilization_tier"))


def utilization_tier_distribution(claims: DataFrame) -> DataFrame:
    tiers = member_utilization_tier(claims)
    return tiers.groupBy("utilization_tier").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("total_allowed").cast("decimal(38,2)").alias("total_allowed"),
        F.min("total_allowed").alias("min_total"),
        F.max("total_allowed").alias("max_total"),
    )


# --------------------------------------------------------------------------
# Providers
# --------------------------------------------------------------------------

#: How each per-provider aggregate combines over parts of the claims.
PROVIDER_MERGE = {
    "quality_sum": "sum", "quality_n": "sum", "readmission_sum": "sum", "readmission_n": "sum", "adverse_sum": "sum",
    "adverse_n": "sum", "denial_sum": "sum", "denial_n": "sum", "allowed_sum": "sum", "allowed_n": "sum",
    "ref_min": "min", "ref_max": "max",
}
_COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


def provider_sums() -> list[Column]:
    ref = F.col("referring_provider_id")
    return [
        F.sum("quality_score_cms").alias("quality_sum"),
        F.count("quality_score_cms").alias("quality_n"),
        F.sum("readmission_30d").alias("readmission_sum"),
        F.count("readmission_30d").alias("readmission_n"),
        F.sum("adverse_event_flag").alias("adverse_sum"),
        F.count("adverse_event_flag").alias("adverse_n"),
        F.sum("denial_flag").alias("denial_sum"),
        F.count("denial_flag").alias("denial_n"),
        F.sum("allowed_amount").alias("allowed_sum"),
        F.count("allowed_amount").alias("allowed_n"),
        F.min(ref).alias("ref_min"),
        F.max(ref).alias("ref_max"),
    ]


def provider_aggregates(claims: DataFrame) -> DataFrame:
    return claims.groupBy("provider_id").agg(*provider_sums())


def provider_parts(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-provider aggregates and specialty counts, both rolled up from one pass over the claims."""
    parts = materialize(claims.groupBy("provider_id", "provider_specialty").agg(
        F.count(F.lit(1)).alias("_n"), *provider_sums()), "provider-parts")
    rolled = parts.groupBy("provider_id").agg(*[_COMBINE[rule](c).alias(c) for c, rule in PROVIDER_MERGE.items()])
    return rolled, parts.where("provider_specialty is not null").select("provider_id", "provider_specialty", "_n")


def exact_decimal_mean(total: str, count: str) -> Column:
    """The mean to 20 decimals by long division, null without rows; for ordering.

    Means of up to ten billion rows each differ within these digits unless
    they are equal.
    """
    n = f"cast({count} as decimal(20,0))"
    first = f"(abs({total}) % {n}) * 10000000000"
    second = f"({first} % {n}) * 10000000000"
    digits = lambda left: F.lpad(F.expr(f"({left}) div {n}").cast("string"), 10, "0")
    text = F.concat(F.when(F.expr(f"{total} < 0"), "-").otherwise(""), F.expr(f"abs({total}) div {n}").cast("string"),
                    F.lit("."), digits(first), digits(second))
    return F.when(F.expr(f"{count} > 0"), text.cast("decimal(38,20)"))


def provider_member_attribution(claims: DataFrame) -> DataFrame:
    pairs = claims.select("provider_id", "member_id").where(F.col("member_id").isNotNull()).distinct()
    counted = pairs.groupBy("provider_id").agg(F.count(F.lit(1)).alias("member_attribution_count"))
    providers = claims.select("provider_id").distinct()
    return providers.join(counted, "provider_id", "left").select(
        "provider_id", F.coalesce("member_attribution_count", F.lit(0)).cast("bigint").alias("member_attribution_count")
    )


def provider_specialty(claims: DataFrame) -> DataFrame:
    providers = claims.select("provider_id").distinct()
    modes = grouped_mode(claims, "provider_id", "provider_specialty", "specialty_rows")
    return providers.join(modes, "provider_id", "left").select(
        "provider_id",
        F.col("provider_specialty").alias("specialty"),
        F.coalesce("specialty_rows", F.lit(0)).cast("bigint").alias("specialty_rows"),
    )


def _ranked_provider_aggregates(claims: DataFrame | None, aggregates: DataFrame | None) -> DataFrame:
    """Per-provider aggregates with the rank statistics of their exact mean cost."""
    agg = aggregates if aggregates is not None else provider_aggregates(claims)
    means = agg.withColumn("_mean_exact", exact_decimal_mean("allowed_sum", "allowed_n"))
    return with_ranks(means, "_mean_exact")


def _efficiency() -> Column:
    num, den = average_rank_numerator(F.col("below"), F.col("ties"), F.col("n"))
    return round_ratio(num, den)


def provider_cost_efficiency(claims: DataFrame, aggregates: DataFrame | None = None) -> DataFrame:
    ranked = _ranked_provider_aggregates(claims, aggregates)
    return ranked.select(
        "provider_id",
        (F.col("allowed_sum").cast("double") / F.col("allowed_n")).alias("mean_allowed"),
        _efficiency().alias("cost_efficiency_percentile"),
    )


def provider_referral_pattern(claims: DataFrame) -> DataFrame:
    ref = F.col("referring_provider_id")
    pairs = claims.select("provider_id", ref).where(ref.isNotNull()).distinct()
    counted = pairs.groupBy("provider_id").agg(F.count(F.lit(1)).alias("distinct_referrers"))
    providers = claims.select("provider_id").distinct()
    out = providers.join(counted, "provider_id", "left").select(
        "provider_id", F.coalesce("distinct_referrers", F.lit(0)).cast("bigint").alias("distinct_referrers")
    )
    return out.withColumn(
        "referral_pattern", F.when(F.col("distinct_referrers") >= 2, "diverse").otherwise("concentrated")
    )


def provider_member_pairs(claims: DataFrame) -> DataFrame:
    """Distinct (provider, member) pairs: the mergeable state behind attribution counts."""
    return claims.select("provider_id", "member_id").where(F.col("member_id").isNotNull()).distinct()


def provider_features(claims: DataFrame | None, aggregates: DataFrame | None = None,
                      member_pairs: DataFrame | None = None, specialty_counts: DataFrame | None = None) -> DataFrame:
    """The eight provider features, one typed row per provider.

    The per-provider aggregates, the distinct (provider, member) pairs and the
    specialty counts may be given precomputed (for example as running state);
    whatever is not given is computed from ``claims``.
    """
    if aggregates is None and specialty_counts is None:
        aggregates, specialty_counts = provider_parts(claims)
    ranked = _ranked_provider_aggregates(claims, aggregates)
    pairs = member_pairs if member_pairs is not None else provider_member_pairs(claims)
    members = pairs.groupBy("provider_id").agg(F.count(F.lit(1)).alias("member_attribution_count"))
    counts = specialty_counts if specialty_counts is not None else value_counts(claims, "provider_id", "provider_specialty")
    modes = mode_from_counts(counts, "provider_id", "provider_specialty", "specialty_rows")
    joined = ranked.join(members, "provider_id", "left").join(modes, "provider_id", "left")
    return joined.select("provider_id", *provider_feature_columns())


def provider_feature_columns() -> list[Column]:
    """The eight provider features from a provider's aggregates, members, specialty and rank statistics."""
    return [
        F.col("provider_specialty").alias("specialty"),
        F.coalesce("member_attribution_count", F.lit(0)).cast("bigint").alias("member_attribution_count"),
        mean_r4(F.col("quality_sum"), F.col("quality_n")).alias("quality_score_cms"),
        _efficiency().alias("cost_efficiency_percentile"),
        mean_r4(F.col("readmission_sum"), F.col("readmission_n")).alias("readmission_rate"),
        mean_r4(F.col("adverse_sum"), F.col("adverse_n")).alias("adverse_event_rate"),
        F.when(F.col("ref_min") != F.col("ref_max"), "diverse").otherwise("concentrated").alias("referral_pattern"),
        mean_r4(F.col("denial_sum"), F.col("denial_n")).alias("claims_denial_rate"),
    ]


# --------------------------------------------------------------------------
# Service lines
# --------------------------------------------------------------------------

SERVICE_SUMS = ["frequency_annual", "allowed_sum", "allowed_n"]


def service_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("frequency_annual"),
        F.sum("allowed_amount").alias("allowed_sum"),
        F.count("allowed_amount").alias("allowed_n"),
    ]


def service_aggregates(claims: DataFrame) -> DataFrame:
    return claims.groupBy("service_code").agg(*service_sums())


def service_parts(claims: DataFrame, more: list[Column] = []) -> DataFrame:
    """Sums per service code and appropriateness label; ``more`` sums come along in the same pass."""
    return materialize(claims.groupBy("service_code", "clinical_appropriateness").agg(*service_sums(), *more), "service-parts")


def service_outlier_flag(claims: DataFrame, aggregates: DataFrame | None = None, pct: int = 90) -> DataFrame:
    agg = aggregates if aggregates is not None else service_aggregates(claims)
    means = agg.withColumn("_mean_exact", exact_decimal_mean("allowed_sum", "allowed_n"))
    ranked = with_ranks(means, "_mean_exact")
    return ranked.select("service_code", "frequency_annual", "allowed_sum", *outlier_columns(pct))


def outlier_columns(pct: int = 90) -> list[Column]:
    """Mean cost and outlier flag from a code's sums and the rank statistics of its exact mean."""
    flag = at_or_above_quantile(F.col("below"), F.col("ties"), F.col("n"), pct)
    return [mean_r4(F.col("allowed_sum"), F.col("allowed_n")).alias("avg_cost"), F.when(flag, 1).otherwise(0).cast("int").alias("outlier_flag")]


def service_category(claims: DataFrame) -> DataFrame:
    codes = claims.select("service_code").distinct()
    return codes.select("service_code", C.service_category(F.col("service_code")).alias("category"))


def service_appropriateness(claims: DataFrame) -> DataFrame:
    codes = claims.select("service_code").distinct()
    modes = grouped_mode(claims, "service_code", "clinical_appropriateness")
    return codes.join(modes, "service_code", "left").select("service_code", "clinical_appropriateness")


def service_line_features(claims: DataFrame | None, aggregates: DataFrame | None = None,
                          label_counts: DataFrame | None = None, parts: DataFrame | None = None) -> DataFrame:
    """The five service-line features, one typed row per service code.

    Aggregates and appropriateness-label counts may be given precomputed, or
    both as :func:`service_parts`.
    """
    if aggregates is None and label_counts is None:
        parts = parts if parts is not None else service_parts(claims)
        aggregates = parts.groupBy("service_code").agg(*[F.sum(c).alias(c) for c in SERVICE_SUMS])
        label_counts = parts.where("clinical_appropriateness is not null").select(
            "service_code", "clinical_appropriateness", F.col("frequency_annual").alias("_n"))
    flagged = service_outlier_flag(claims, aggregates)
    counts = label_counts if label_counts is not None else value_counts(claims, "service_code", "clinical_appropriateness")
    modes = mode_from_counts(counts, "service_code", "clinical_appropriateness")
    joined = flagged.join(modes, "service_code", "left")
    return joined.select(
        "service_code",
        C.service_category(F.col("service_code")).alias("category"),
        F.col("frequency_annual").cast("bigint").alias("frequency_annual"),
        "avg_cost",
        "outlier_flag",
        "clinical_appropriateness",
    )


def service_category_summary(claims: DataFrame) -> DataFrame:
    flagged = service_outlier_flag(claims)
    with_cat = flagged.withColumn("category", C.service_category(F.col("service_code")))
    return with_cat.groupBy("category").agg(
        F.count(F.lit(1)).alias("codes"),
        F.sum("frequency_annual").cast("bigint").alias("claim_lines"),
        F.sum("allowed_sum").cast("decimal(38,2)").alias("allowed_total"),
        F.count_if(F.col("outlier_flag") == 1).alias("outlier_codes"),
    )




CONCENTRATION_LEVELS = (1, 5, 10, 20, 50)


def member_cost_concentration(claims: DataFrame, levels: tuple[int, ...] = CONCENTRATION_LEVELS) -> DataFrame:
    """Share of all allowed cost carried by the costliest members.

    For each level p, the members whose total is at or above the (100 - p)th
    percentile of member totals (linear interpolation, ties at the cut-off
    included): how many they are, their total, and its share of the whole.
    """
    ranked = with_ranks(member_totals(claims), "total_allowed")
    tags = F.array(*[F.when(at_or_above_quantile(F.col("below"), F.col("ties"), F.col("n"), 100 - p), F.lit(p))
                     for p in levels])
    tagged = ranked.select("total_allowed", F.explode(F.array_compact(tags)).alias("top_pct"))
    tops = tagged.groupBy("top_pct").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("total_allowed").cast("decimal(38,2)").alias("allowed_total"),
    )
    grand_total = ranked.agg(F.sum("total_allowed")).scalar()
    return tops.select(
        F.col("top_pct").cast("int").alias("top_pct"),
        F.col("members").cast("bigint").alias("members"),
        "allowed_total",
        (F.col("allowed_total").cast("double") / grand_total.cast("double")).alias("share_of_total"),
    )
