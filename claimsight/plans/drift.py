"""How far the distribution of each feature moved between two as-of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.operators.population import running_totals
from claimsight.plans.features import MEMBER_FEATURES, PROVIDER_FEATURES, SERVICE_FEATURES
from claimsight.session import materialize

#: Features whose values are labels; all others are read as numbers.
LABELS = [name for name, kind in MEMBER_FEATURES + PROVIDER_FEATURES + SERVICE_FEATURES if kind == "string"]


def feature_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``entity_type, feature_name, entities_a, entities_b, drift`` for every feature of two sets of store rows.

    For labels, ``drift`` is half the sum of differences between each label's
    shares (total variation); for numbers, the largest difference between the
    shares of entities up to any number (Kolmogorov-Smirnov). It is 0 for equal
    distributions, 1 for separate ones and null if either side has no value.
    """
    of = lambda rows, a, b: rows.select("entity_type", "feature_name", "feature_value", F.lit(a).alias("a"), F.lit(b).alias("b"))
    counts = materialize(of(earlier, 1, 0).unionByName(of(later, 0, 1)).groupBy("entity_type", "feature_name", "feature_value").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")), "feature-value-counts")
    feature = ["entity_type", "feature_name"]
    present = F.col("feature_value").isNotNull()
    sizes = counts.groupBy(*feature).agg(*[F.coalesce(F.sum(F.when(present, F.col(c))), F.lit(0)).alias(f"entities_{c}") for c in "ab"])
    is_label = F.col("feature_name").isin(LABELS)
    labels = counts.where(present & is_label).join(sizes, feature).groupBy(*feature).agg(
        (F.sum(F.abs(F.try_divide("a", "entities_a") - F.try_divide("b", "entities_b"))) / 2).alias("drift"))
    numbers = counts.where(present & ~is_label).groupBy(*feature, F.col("feature_value").cast("double").alias("value")).agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"))
    up_to = lambda c: F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"{c}_total"))
    gaps = running_totals(numbers, "value", ["a", "b"], feature).groupBy(*feature).agg(F.max(F.abs(up_to("a") - up_to("b"))).alias("drift"))
    return sizes.join(labels.unionByName(gaps), feature, "left").select(
        *feature, F.col("entities_a").cast("long").alias("entities_a"), F.col("entities_b").cast("long").alias("entities_b"), "drift")
