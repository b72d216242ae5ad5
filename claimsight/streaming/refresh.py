"""Incremental refresh of the published feature store from arriving claim lines.

Every feature is a function of mergeable per-entity state: sums, counts,
minima and maxima per member, provider and service code, rows per
(entity, label) for the modes, and distinct (provider, member) pairs. Each
micro-batch is validated, reduced to that state's shape, and merged with the
previous state version; the store is then rebuilt from the state tables
alone (their size follows the number of entities, not of claim lines), so
population features such as tiers and percentiles always reflect every line
seen so far. It is published as one record per entity, with one of lineage,
from which readers derive the rows and their ids.

State versions are written under ``batch_id=<id>``, and a batch reads the
latest version written by an earlier batch, so a replayed batch recomputes
the same version instead of counting its lines twice.
"""

from __future__ import annotations

import datetime as _dt
import os
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimsight.functions import claims as C
from claimsight.operators import validation as V
from claimsight.operators.mode import value_counts
from claimsight.plans import features as FT
from claimsight.plans import history as H
from claimsight.plans import store as S
from claimsight.schema import DEFAULT_AS_OF, ENTITY_TYPES
from claimsight.sources.claims import read_if_exists

SUM, MIN, MAX = "sum", "min", "max"

STATE = {
    "member": (["member_id"], FT.MEMBER_MERGE | {"recent_allowed": SUM, "prior_allowed": SUM}),
    "provider": (["provider_id"], FT.PROVIDER_MERGE),
    "provider_members": (["provider_id", "member_id"], {}),
    "provider_specialties": (["provider_id", "provider_specialty"], {"_n": SUM}),
    "service": (["service_code"], {"frequency_annual": SUM, "allowed_sum": SUM, "allowed_n": SUM}),
    "service_labels": (["service_code", "clinical_appropriateness"], {"_n": SUM}),
}

_MERGE = {SUM: F.sum, MIN: F.min, MAX: F.max}


def member_partial(claims: DataFrame, as_of: str) -> DataFrame:
    """Per-member state of a set of lines: mergeable across sets."""
    return claims.groupBy("member_id").agg(*FT.member_sums(), *FT.trend_sums(as_of))


def partial_state(claims: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """The state tables of one set of lines."""
    return {
        "member": member_partial(claims, as_of),
        "provider": FT.provider_aggregates(claims),
        "provider_members": FT.provider_member_pairs(claims),
        "provider_specialties": value_counts(claims, "provider_id", "provider_specialty"),
        "service": FT.service_aggregates(claims),
        "service_labels": value_counts(claims, "service_code", "clinical_appropriateness"),
    }


def _fixed_types(df: DataFrame) -> DataFrame:
    """State columns in types that merging keeps: decimals at precision 38, integers as bigint."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, T.DecimalType):
            cols.append(F.col(f.name).cast(T.DecimalType(38, t.scale)).alias(f.name))
        elif isinstance(t, (T.IntegerType, T.LongType, T.ShortType)):
            cols.append(F.col(f.name).cast("bigint").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def merge_state(previous: DataFrame | None, part: DataFrame, name: str) -> DataFrame:
    """Combine two state versions of one table by its merge rules."""
    part = _fixed_types(part)
    if previous is None:
        return part
    keys, rules = STATE[name]
    both = _fixed_types(previous.select(*part.columns)).unionByName(part)
    if not rules:
        return both.distinct()
    return _fixed_types(both.groupBy(*keys).agg(*[_MERGE[r](c).alias(c) for c, r in rules.items()]))


def feature_records_from_state(state: dict[str, DataFrame], as_of: str) -> DataFrame:
    """The store's records computed from state tables only."""
    members = state["member"].withColumn("age", C.age_years(F.col("min_birth_date"), as_of))
    parts = [
        S.to_records(FT.member_features(None, as_of, aggregates=members), "member_id", "member", FT.MEMBER_FEATURES),
        S.to_records(FT.provider_features(None, state["provider"], state["provider_members"], state["provider_specialties"]),
                     "provider_id", "provider", FT.PROVIDER_FEATURES),
        S.to_records(FT.service_line_features(None, state["service"], state["service_labels"]),
                     "service_code", "service_line", FT.SERVICE_FEATURES),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("as_of_date", F.lit(as_of))


def _state_paths(out_dir: str) -> dict[str, str]:
    return {name: os.path.join(out_dir, "state", name) for name in STATE} | {
        "versions": os.path.join(out_dir, "state", "_versions")}


def feature_refresh_stream(stream: DataFrame, out_dir: str, checkpoint: str, as_of: str = DEFAULT_AS_OF,
                           available_now: bool = True) -> StreamingQuery:
    """Validate each batch, fold it into the running state, republish features and lineage."""
    spark = stream.sparkSession
    as_of = S.normalise_as_of(as_of)
    paths = _state_paths(out_dir)
    store_dir = os.path.join(out_dir, "store")

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return  # a delivered file without lines changes nothing
        checks = V.typed_claim_checks(batch.schema)
        V.gate(V.validation_report(batch, checks), checks)
        versions = read_if_exists(spark, paths["versions"])
        last = None if versions is None else versions.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]

        def merged(name: str, part: DataFrame) -> DataFrame:
            previous = None
            if last is not None:
                previous = spark.read.parquet(paths[name]).where(F.col("batch_id") == last).drop("batch_id")
            (merge_state(previous, part, name).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(paths[name]))
            return spark.read.parquet(paths[name]).where(F.col("batch_id") == batch_id).drop("batch_id")

        # The tables don't depend on each other, so Spark runs their jobs side by side.
        parts = partial_state(batch, as_of)
        with ThreadPool(len(parts)) as pool:
            state = dict(zip(parts, pool.starmap(inheritable_thread_target(spark)(merged), parts.items())))
        H.write_parts(feature_records_from_state(state, as_of), [(as_of, t) for t in ENTITY_TYPES], store_dir,
                      _dt.datetime.now(_dt.timezone.utc).isoformat())
        spark.range(batch_id, batch_id + 1).select(F.col("id").alias("batch_id")).write.mode("append").parquet(paths["versions"])

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def published_features(spark: SparkSession, out_dir: str) -> DataFrame:
    return H.read_store(spark, os.path.join(out_dir, "store"))
