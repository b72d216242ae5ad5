"""The long feature store: reshape, row keys, lineage, publishing and lookups.

A build computes the three wide families, renders every value to text, and
unpivots them into ``(feature_id, entity_id, entity_type, feature_name,
feature_value, as_of_date)``. Publishing validates the input claims first and
the feature rows before anything is written, then writes features
partitioned by ``as_of_date`` and ``entity_type``, then lineage, then the
nine quality metrics as CSV. Every write replaces its own table, so a rerun
after a stop rebuilds both tables completely.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.text import double_text, feature_id, int_text
from claimsight.operators import quality as Q
from claimsight.operators import validation as V
from claimsight.plans import features as FT
from claimsight.session import materialize, new_version, publish_version, published_version
from claimsight.schema import DEFAULT_AS_OF, ENTITY_TYPES, FEATURE_COLUMNS, FEATURE_SCHEMA, LINEAGE_COLUMNS

# Lineage text: the calculation of each entity type's features, as Spark SQL
# over a ``claims`` view (a readable summary; the plans in
# ``claimsight.plans.features`` are what runs).
CALCULATION_SQL = {
    "member": """-- Member utilization, risk and cost features as of :as_of
SELECT member_id,
  max(floor(abs(datediff(:as_of, member_birth_date)) * 4 / 1461) * signum(datediff(:as_of, member_birth_date))) AS age,
  avg(risk_score) AS risk_score,
  count_if(diagnosis_code LIKE 'E11%' OR diagnosis_code LIKE 'I10%' OR diagnosis_code LIKE 'I25%'
           OR diagnosis_code LIKE 'I50%' OR diagnosis_code LIKE 'J45%' OR diagnosis_code LIKE 'G43%') AS chronic_condition_count,
  avg(days_supply) AS days_supply_avg,
  max(readmission_30d) AS readmission_flag,
  count_if(place_of_service = 'ER') AS er_visit_count,
  avg(CASE WHEN provider_specialty IN ('Cardiology','Endocrinology','Neurology','Orthopedics','Radiology') THEN 1 ELSE 0 END) AS specialist_usage,
  sum(CASE WHEN service_date >= add_months(:as_of, -6) THEN allowed_amount END) AS recent_allowed,
  sum(CASE WHEN service_date >= add_months(:as_of, -12) AND service_date < add_months(:as_of, -6) THEN allowed_amount END) AS prior_allowed,
  least(coalesce(sum(CASE WHEN days_supply > 0 THEN days_supply END), 0) / 365, 1) AS medication_adherence,
  sum(allowed_amount) AS total_allowed -- tiered low/medium/high at the 0.33 and 0.66 quantiles
FROM claims GROUP BY member_id""",
    "provider": """-- Provider quality, cost and referral features
SELECT provider_id,
  mode(provider_specialty) AS specialty,
  count(DISTINCT member_id) AS member_attribution_count,
  avg(quality_score_cms) AS quality_score_cms,
  avg(readmission_30d) AS readmission_rate,
  avg(adverse_event_flag) AS adverse_event_rate,
  avg(denial_flag) AS claims_denial_rate,
  avg(allowed_amount) AS mean_allowed, -- 1 - average percentile rank = cost_efficiency_percentile
  CASE WHEN count(DISTINCT referring_provider_id) >= 2 THEN 'diverse' ELSE 'concentrated' END AS referral_pattern
FROM claims GROUP BY provider_id""",
    "service_line": """-- Service-line category, volume, cost and appropriateness features
SELECT service_code,
  CASE WHEN service_code LIKE '99%' THEN 'evaluation_management' WHEN service_code LIKE '8%' THEN 'laboratory'
       WHEN service_code LIKE '7%' THEN 'radiology' WHEN service_code LIKE '9%' THEN 'therapy'
       WHEN service_code LIKE 'J%' THEN 'pharmacy' ELSE 'procedure' END AS category,
  count(*) AS frequency_annual,
  avg(allowed_amount) AS avg_cost, -- outlier_flag = avg_cost >= its 0.9 quantile across codes
  mode(clinical_appropriateness) AS clinical_appropriateness
FROM claims GROUP BY service_code""",
}

DATA_SOURCE = "raw_claims"


def normalise_as_of(as_of: str) -> str:
    """The as-of date as ``yyyy-MM-dd`` (raises on a non-date)."""
    return _dt.date.fromisoformat(str(as_of)[:10]).isoformat()


def _render(name: str, kind: str):
    c = F.col(name)
    if kind in ("int", "bigint"):
        return int_text(c).alias(name)
    if kind == "double":
        return double_text(c).alias(name)
    return c.cast("string").alias(name)


def unpivot_features(wide: DataFrame, id_col: str, features: list[tuple[str, str]], keep: list[str] = []) -> DataFrame:
    """``entity_id``, the ``keep`` columns, ``feature_name, feature_value``: typed columns as rows of text."""
    texts = wide.select(F.col(id_col).alias("entity_id"), *keep, *rendered(features))
    return texts.unpivot(["entity_id", *keep], [n for n, _ in features], "feature_name", "feature_value")


def to_long(wide: DataFrame, id_col: str, entity_type: str, features: list[tuple[str, str]], as_of: str) -> DataFrame:
    """Unpivot a typed wide table into feature-store rows, values rendered as text."""
    long = unpivot_features(wide, id_col, features)
    et = F.lit(entity_type)
    ad = F.lit(as_of)
    return long.select(
        feature_id(F.col("entity_id"), et, F.col("feature_name"), ad).alias("feature_id"),
        "entity_id",
        et.alias("entity_type"),
        "feature_name",
        "feature_value",
        ad.alias("as_of_date"),
    )


def rendered(features: list[tuple[str, str]]) -> list[Column]:
    """Typed feature columns as text."""
    return [_render(n, k) for n, k in features]


def to_records(wide: DataFrame, id_col: str, entity_type: str, features: list[tuple[str, str]]) -> DataFrame:
    """One record per entity: its features as pairs of name and text, ordered by name."""
    pairs = [F.struct(F.lit(n).alias("feature_name"), _render(n, k).alias("feature_value")) for n, k in sorted(features)]
    return wide.select(F.col(id_col).alias("entity_id"), F.array(*pairs).alias("features"), F.lit(entity_type).alias("entity_type"))


def _with_ids(rows: DataFrame) -> DataFrame:
    key = feature_id(F.col("entity_id"), F.col("entity_type"), F.col("feature_name"), F.col("as_of_date"))
    return rows.withColumn("feature_id", key)


def record_rows(records: DataFrame) -> DataFrame:
    """The feature-store rows of records with their ``as_of_date``."""
    return _with_ids(records.select("entity_id", "entity_type", "as_of_date", F.inline("features"))).select(*FEATURE_COLUMNS)


def feature_rows(claims: DataFrame, as_of: str = DEFAULT_AS_OF, entity_types: list[str] | None = None,
                 service_parts: DataFrame | None = None) -> DataFrame:
    """The long feature rows of the requested entity types (default: all three).

    ``service_parts`` saves a pass over the claims where its sums exist already.
    """
    as_of = normalise_as_of(as_of)
    wanted = entity_types or ENTITY_TYPES
    parts = []
    if "member" in wanted:
        parts.append(to_long(FT.member_features(claims, as_of), "member_id", "member", FT.MEMBER_FEATURES, as_of))
    if "provider" in wanted:
        parts.append(to_long(FT.provider_features(claims), "provider_id", "provider", FT.PROVIDER_FEATURES, as_of))
    if "service_line" in wanted:
        parts.append(
            to_long(FT.service_line_features(claims, parts=service_parts), "service_code", "service_line", FT.SERVICE_FEATURES, as_of)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_ids(claims: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return feature_rows(claims, as_of).select("entity_type", "entity_id", "feature_name", "as_of_date", "feature_id")


def _provenance(run_timestamp: str | None) -> list[Column]:
    """Source, calculation text of the row's ``entity_type`` and time of the run."""
    ts = run_timestamp or _dt.datetime.now(_dt.timezone.utc).isoformat()
    sql = None
    for et, text in CALCULATION_SQL.items():
        cond = F.col("entity_type") == et
        sql = F.when(cond, F.lit(text)) if sql is None else sql.when(cond, F.lit(text))
    return [F.lit(DATA_SOURCE).alias("data_source"), sql.alias("calculation_sql"), F.lit(ts).alias("last_updated")]


def lineage(features: DataFrame, run_timestamp: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """One lineage row per feature row; one timestamp for the whole run.

    Columns named in ``keep`` (e.g. ``as_of_date`` for partitioning) are carried along.
    """
    return features.select("feature_id", *_provenance(run_timestamp), *[F.col(c) for c in (keep or [])])


def sorted_lineage(features: DataFrame, run_timestamp: str | None = None) -> DataFrame:
    """Lineage with its ``entity_type``, sorted so that row-group statistics prune lookups by id.

    Only the ids are sorted: the long calculation texts are added afterwards.
    """
    order = ["entity_type", "feature_id"]
    return lineage(features.select(*order).sortWithinPartitions(*order), run_timestamp, keep=["entity_type"])


def record_lineage(records: DataFrame, run_timestamp: str | None = None) -> DataFrame:
    """The lineage of :func:`to_records`: one record per entity, for the features it names."""
    # The texts are added to rows that are in the order of the folders already, so that no sort carries them.
    part = ["as_of_date", "entity_type"]
    named = records.select("entity_id", F.col("features.feature_name").alias("feature_names"), *part).sortWithinPartitions(*part)
    return named.select("entity_id", "feature_names", *_provenance(run_timestamp), *part)


def record_lineage_rows(records: DataFrame) -> DataFrame:
    """One lineage row per feature, with its date and entity type."""
    return _with_ids(records.withColumn("feature_name", F.explode("feature_names"))).select(*LINEAGE_COLUMNS, "as_of_date", "entity_type")


# --------------------------------------------------------------------------
# Publishing
# --------------------------------------------------------------------------

def store_paths(store_dir: str) -> dict[str, str]:
    return {
        "features": os.path.join(store_dir, "features"),
        "lineage": os.path.join(store_dir, "lineage"),
        "metrics": os.path.join(store_dir, "data_quality_metrics"),
    }


def published_paths(spark: SparkSession, store_dir: str) -> dict[str, str]:
    """The tables of the latest published version of a store."""
    return store_paths(published_version(spark, store_dir))


def validate_claims(claims: DataFrame) -> DataFrame:
    """Gate typed claims: raises ``ValueError`` for the first failing check."""
    V.require_columns(claims)
    checks = V.typed_claim_checks(claims.schema)
    report = V.validation_report(claims, checks)
    V.gate(report, checks)
    return report


def write_features(features: DataFrame, path: str) -> None:
    (features.select(*FEATURE_COLUMNS)
     .write.mode("overwrite")
     .partitionBy("as_of_date", "entity_type")
     .parquet(path))


def write_lineage(lineage_rows: DataFrame, path: str) -> None:
    """Write lineage with its ``entity_type``, by which it is laid out."""
    (lineage_rows.select(*LINEAGE_COLUMNS, "entity_type")
     .write.mode("overwrite").partitionBy("entity_type").parquet(path))


def write_metrics_csv(metrics: DataFrame, path: str) -> None:
    metrics.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a published store with its all-text schema (partition values stay text)."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(path).select(*FEATURE_COLUMNS)


def read_lineage(spark: SparkSession, path: str, by_type: bool = False) -> DataFrame:
    """Published lineage; with ``by_type`` also the ``entity_type`` that its files are laid out by."""
    return spark.read.parquet(path).select(*LINEAGE_COLUMNS, *(["entity_type"] if by_type else []))


def publish_feature_store(claims: DataFrame, store_dir: str, as_of: str = DEFAULT_AS_OF,
                          run_timestamp: str | None = None) -> DataFrame:
    """The main job: validate, build, validate, write features, lineage and metrics.

    Every run writes a version of its own, which readers see only once it is
    complete and has passed both gates. Returns its feature rows as read back.
    """
    V.require_columns(claims)
    checks = V.typed_claim_checks(claims.schema)
    # One pass yields the service-line sums, the validation counts and what the profile adds up.
    parts = FT.service_parts(claims, [*V.violation_aggs(checks), *Q.profile_sums(claims)])
    V.gate(V.report_from_counts(V.add_up_counts(parts, checks), checks), checks)

    def metrics(written: DataFrame) -> DataFrame:
        # Every member, provider and code has one row per feature; only claim ids are still to be counted.
        entities = written.where(F.col("feature_name").isin("age", "specialty", "category")).groupBy().pivot(
            "entity_type", ENTITY_TYPES).count()
        return Q.metrics_from_sums(parts, claims.agg(F.count_distinct("claim_id").alias("claim_id")), entities)

    return publish_rows(feature_rows(claims, as_of, service_parts=parts), store_dir, run_timestamp, metrics)


def publish_rows(rows: DataFrame, store_dir: str, run_timestamp: str | None = None,
                 metrics: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write feature rows as a new version, gate what was written, add lineage and metrics, then publish it.

    ``metrics`` gets the rows as written and returns the quality metrics.
    """
    spark, version = rows.sparkSession, new_version(store_dir)
    paths = store_paths(version)
    write_features(rows, paths["features"])
    written = read_features(spark, paths["features"])
    V.feature_store_gate(written)
    write_lineage(sorted_lineage(written, run_timestamp), paths["lineage"])
    if metrics is not None:
        write_metrics_csv(metrics(written), paths["metrics"])
    publish_version(spark, store_dir, version)
    return written


# --------------------------------------------------------------------------
# Lookups over a store
# --------------------------------------------------------------------------

def lookup_entities(features: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Store rows of the given ``(entity_type, entity_id)`` pairs."""
    cond = None
    for et, eid in pairs:
        c = (F.col("entity_type") == et) & (F.col("entity_id") == eid)
        cond = c if cond is None else (cond | c)
    return features.where(cond)


def lookup_features(features: DataFrame, names: list[str]) -> DataFrame:
    """Store rows whose feature name is one of ``names``."""
    return features.where(F.col("feature_name").isin(*names))


def lineage_for(features: DataFrame, lineage_rows: DataFrame) -> DataFrame:
    """Feature rows with their lineage attached; only the lineage of their entity types is read."""
    return features.join(lineage_rows, ["entity_type", "feature_id"], "left").select(
        "feature_id", "feature_name", "feature_value", "data_source", "calculation_sql", "last_updated"
    )
