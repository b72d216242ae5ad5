"""The multi-date feature store for online lookup and for whoever watches over it.

Both functions take the store by feature (one row each) or by entity (one
record with all features of a date), which is how it is kept and many times
less to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.session import materialize


def online_feature_records(features: DataFrame) -> DataFrame:
    """One record per entity: all its features of the latest date that has any, ordered by name.

    Values of older dates are never mixed in. Only records of dates that are
    some entity's latest are moved.
    """
    entity = ["entity_type", "entity_id"]
    if "features" not in features.columns:
        pairs = F.collect_list(F.struct("feature_name", "feature_value")).alias("features")
        features = features.groupBy(*entity, "as_of_date").agg(pairs)
    latest = features.groupBy(*entity).agg(F.max(F.col("as_of_date").cast("date")).alias("latest"))
    latest = materialize(latest.select(*entity, F.col("latest").cast("string").alias("as_of_date")), "latest-dates")
    dates = latest.select("entity_type", "as_of_date").distinct()
    current = features.join(F.broadcast(dates), dates.columns, "left_semi").join(latest, latest.columns, "left_semi")
    return current.select(*entity, "as_of_date", F.array_sort("features").alias("features"))


def feature_freshness(features: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per date and entity type: feature rows, how many of them have lineage, and when the latest was computed.

    ``lineage`` carries the date and entity type that it is laid out by.
    """
    part = ["as_of_date", "entity_type"]
    if "features" in features.columns:
        names = features.select(*part, "entity_id", F.col("features.feature_name").alias("names"))
        ids = names.groupBy(*part).agg(F.sum(F.size("names")).alias("feature_rows"))
        traced = lineage.select(*part, "entity_id", "feature_names", "last_updated").join(names, [*part, "entity_id"]).select(
            *part, "last_updated", F.size(F.array_intersect("feature_names", "names")).alias("n")).where("n > 0")
    else:
        ids = features.groupBy(*part).agg(F.count(F.lit(1)).alias("feature_rows"))
        traced = lineage.join(features.select(*part, "feature_id"), [*part, "feature_id"], "left_semi").select(
            *part, "last_updated", F.lit(1).alias("n"))
    # By run first: a largest text among all rows would need them sorted.
    runs = traced.groupBy(*part, "last_updated").agg(F.sum("n").alias("n"))
    found = runs.groupBy(*part).agg(F.sum("n").alias("lineage_rows"), F.max("last_updated").alias("last_updated"))
    return ids.join(found, part, "left").select(
        *part, "feature_rows", F.coalesce("lineage_rows", F.lit(0)).cast("long").alias("lineage_rows"), "last_updated")
