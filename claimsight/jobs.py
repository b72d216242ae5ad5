"""Runnable jobs: each takes a session and a data folder and returns its result.

A data folder holds one Parquet table per name (``claim_lines.parquet``,
``claim_file_rows.parquet``, ``partner_claim_extract.parquet``,
``feature_requests.parquet``, ``enrollment_spans.parquet``,
``claim_payments.parquet``). Jobs that publish tables write them under the
session's output folder (see :mod:`claimsight.session`), in a subfolder per
job and input folder, and return what they wrote as read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators import dedup as D
from claimsight.operators import quality as Q
from claimsight.operators import validation as V
from claimsight.plans import costs as CO
from claimsight.plans import deidentify as DI
from claimsight.plans import drift as DR
from claimsight.plans import features as FT
from claimsight.plans import history as H
from claimsight.plans import ingest as I
from claimsight.plans import models as M
from claimsight.plans import payments as P
from claimsight.plans import queries as QR
from claimsight.plans import referrals as R
from claimsight.plans import serving as SV
from claimsight.plans import snapshots as SN
from claimsight.plans import store as S
from claimsight.schema import DEFAULT_AS_OF
from claimsight.session import output_root, publish_table
from claimsight.sources.claims import read_claims, read_table

LOOKUP_ENTITIES = [("member", "M0000000000"), ("provider", "P100000000"), ("member", "M9999999999")]
LOOKUP_FEATURES = ["utilization_tier", "referral_pattern", "outlier_flag"]
LINEAGE_PROVIDER = "P100000000"
CHANGE_DATES = ("2025-12-09", "2026-06-09")
#: The latest date whose following six months are over.
OUTCOMES_UNTIL = "2025-12-09"
SNAPSHOT_INITIAL = ["2026-05-01", "2026-06-01"]
SNAPSHOT_MERGE = ["2026-06-09", "2026-06-01"]


def claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed claim lines of a data folder."""
    return read_table(spark, data_dir, "claim_lines")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job publishes for a given input folder: one subfolder per job and input."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(output_root(spark), job, digest)


_published: dict[tuple, dict[str, str]] = {}


def _input_files(claims: DataFrame) -> int:
    """A number that changes when the files under a table do; reads no column."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return claims.select(file.alias("file")).distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]


def published_store(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """The store built from ``claim_lines`` as of a date; built once per application while the claims stay the same."""
    claims = claim_lines(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir, as_of, _input_files(claims))
    if key not in _published:
        store_dir = job_dir(spark, f"feature_store-{as_of}", data_dir)
        S.publish_feature_store(claims, store_dir, as_of)
        _published[key] = S.published_paths(spark, store_dir)
    paths = _published[key]
    return S.read_features(spark, paths["features"]), S.read_lineage(spark, paths["lineage"], by_type=True)


# --------------------------------------------------------------------------
# The main job and its parts
# --------------------------------------------------------------------------

def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate claim lines, build all 23 features, publish features, lineage and metrics."""
    store_dir = job_dir(spark, f"feature_store-{DEFAULT_AS_OF}", data_dir)
    return S.publish_feature_store(claim_lines(spark, data_dir), store_dir, DEFAULT_AS_OF)


def feature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage of the published store: source, calculation text per entity type, run time."""
    return published_store(spark, data_dir)[1].drop("entity_type")


def validate_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five output checks over the feature rows built as of the default date."""
    return V.feature_store_report(S.feature_rows(claim_lines(spark, data_dir), DEFAULT_AS_OF))


def feature_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's stable id (SHA-256 of entity, type, name and date)."""
    return S.feature_ids(claim_lines(spark, data_dir), DEFAULT_AS_OF)


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten member features, one typed row per member."""
    return FT.member_features(claim_lines(spark, data_dir), DEFAULT_AS_OF)


def provider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight provider features, one typed row per provider."""
    return FT.provider_features(claim_lines(spark, data_dir))


def service_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five service-line features, one typed row per service code."""
    return FT.service_line_features(claim_lines(spark, data_dir))


def claims_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim line with its age, chronic, specialist, ER and trend-period flags."""
    return FT.claims_enriched(claim_lines(spark, data_dir), DEFAULT_AS_OF)


def member_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's age in whole 365.25-day years (earliest birth date wins)."""
    return FT.member_age(claim_lines(spark, data_dir), DEFAULT_AS_OF)


def member_cost_trend_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent and prior six-month allowed cost per member and their relative change."""
    return FT.member_cost_trend(claim_lines(spark, data_dir), DEFAULT_AS_OF)


def member_medication_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive days supplied per member and the capped share of a year."""
    return FT.member_medication_adherence(claim_lines(spark, data_dir))


def member_utilization_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's total allowed cost and low/medium/high tier."""
    return FT.member_utilization_tier(claim_lines(spark, data_dir))


def member_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all allowed cost carried by the costliest members."""
    return FT.member_cost_concentration(claim_lines(spark, data_dir))


def utilization_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, cost and cost range per utilization tier."""
    return FT.utilization_tier_distribution(claim_lines(spark, data_dir))


def provider_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's modal specialty and how many lines carry it."""
    return FT.provider_specialty(claim_lines(spark, data_dir))


def provider_member_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members per provider."""
    return FT.provider_member_attribution(claim_lines(spark, data_dir))


def provider_cost_efficiency_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean allowed cost per provider and one minus its average percentile rank."""
    return FT.provider_cost_efficiency(claim_lines(spark, data_dir))


def provider_referral_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct referrers per provider and the diverse/concentrated label."""
    return FT.provider_referral_pattern(claim_lines(spark, data_dir))


def service_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service code's category by leading characters."""
    return FT.service_category(claim_lines(spark, data_dir))


def service_outlier_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cost per service code and whether it reaches the 0.9 quantile across codes."""
    return FT.service_outlier_flag(claim_lines(spark, data_dir)).select("service_code", "avg_cost", "outlier_flag")


def service_appropriateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service code's modal appropriateness label."""
    return FT.service_appropriateness(claim_lines(spark, data_dir))


def service_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes, lines, cost and outlier codes per service category."""
    return FT.service_category_summary(claim_lines(spark, data_dir))


# --------------------------------------------------------------------------
# Queries over the published store
# --------------------------------------------------------------------------

def top_risk_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten members with the highest stored risk score."""
    return QR.top_risk_members(published_store(spark, data_dir)[0])


def quality_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider's stored specialty and quality score, best first."""
    return QR.quality_leaders(published_store(spark, data_dir)[0])


def high_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service codes stored with outlier flag 1."""
    return QR.high_cost_outliers(published_store(spark, data_dir)[0])


def feature_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per entity type and feature name."""
    return QR.feature_census(published_store(spark, data_dir)[0])


def lineage_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lineage rows with the smallest feature ids."""
    return QR.lineage_sample(feature_lineage(spark, data_dir))


def entity_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature of a few given entities."""
    return S.lookup_entities(published_store(spark, data_dir)[0], LOOKUP_ENTITIES)


def feature_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored value of a few given features."""
    return S.lookup_features(published_store(spark, data_dir)[0], LOOKUP_FEATURES)


def lineage_for_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One provider's stored features next to their lineage."""
    features, lineage_rows = published_store(spark, data_dir)
    rows = S.lookup_entities(features, [("provider", LINEAGE_PROVIDER)])
    return S.lineage_for(rows, lineage_rows)


def features_wide_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored member features as one wide text row per member."""
    return QR.features_wide_pivot(published_store(spark, data_dir)[0])


def specialty_quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers ranked by stored quality within their stored specialty."""
    return QR.specialty_quality_ranking(published_store(spark, data_dir)[0])


def specialty_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider count, mean quality, denial and readmission rates, members per specialty."""
    return QR.specialty_scorecard(published_store(spark, data_dir)[0])


# --------------------------------------------------------------------------
# SQL summaries and claim-level reports
# --------------------------------------------------------------------------

def member_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark SQL summary per member, unrounded and unvalidated."""
    return QR.member_summary(claim_lines(spark, data_dir))


def provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark SQL summary per provider: attribution, quality and outcome rates."""
    return QR.provider_summary(claim_lines(spark, data_dir))


def service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark SQL summary per service code: lines and mean cost."""
    return QR.service_summary(claim_lines(spark, data_dir))


def referral_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, members and cost per referrer-to-provider pair."""
    return QR.referral_pair_counts(claim_lines(spark, data_dir))


def claims_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine quality metrics of the landed claims, also written as CSV."""
    claims = claim_lines(spark, data_dir)
    metrics = Q.quality_metrics(claims)
    path = os.path.join(job_dir(spark, "claims_quality_metrics", data_dir), "data_quality_metrics")
    S.write_metrics_csv(metrics, path)
    return spark.read.option("header", True).schema("metric string, value double").csv(path)


def quality_metrics_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine quality metrics per arrival batch."""
    return Q.quality_metrics_by(claim_lines(spark, data_dir), ["source_batch"])


def null_cells_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells and their share per column."""
    return Q.null_cells_by_column(claim_lines(spark, data_dir))


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids on several lines, with distinct line numbers and exact repeats."""
    return Q.duplicate_claim_ids(claim_lines(spark, data_dir))


def dedup_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery group, from its first arrival, with the number of copies."""
    return D.first_arrivals(claim_lines(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the four distinct-count metrics."""
    return Q.approx_distinct_profile(claim_lines(spark, data_dir))


def approx_member_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct members per provider."""
    claims = claim_lines(spark, data_dir)
    return claims.groupBy("provider_id").agg(F.approx_count_distinct("member_id", 0.01).alias("approx_members"))


def approx_utilization_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.33 and 0.66 quantiles of member totals."""
    totals = FT.member_totals(claim_lines(spark, data_dir))
    q = F.percentile_approx(F.col("total_allowed").cast("double"), [0.33, 0.66], 10000)
    return totals.agg(q.alias("_q")).select(F.col("_q")[0].alias("q33"), F.col("_q")[1].alias("q66"))


def approx_service_outlier_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.9 quantile of code mean costs and the codes at or above it."""
    agg = FT.service_aggregates(claim_lines(spark, data_dir))
    means = agg.select((F.col("allowed_sum").cast("double") / F.col("allowed_n")).alias("m"))
    # One number from a mergeable sketch, then a second pass counts the codes at or above it.
    q90 = means.agg(F.percentile_approx("m", 0.9, 10000)).first()[0]
    return means.agg(
        F.lit(q90).cast("double").alias("q90"),
        F.count_if(F.col("m") >= F.lit(q90)).cast("bigint").alias("flagged_codes"),
    )


# --------------------------------------------------------------------------
# Ingest and validation
# --------------------------------------------------------------------------

def claim_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw claim-file lines of a data folder."""
    return read_table(spark, data_dir, "claim_file_rows")


def partner_claim_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner extract of a data folder."""
    return read_table(spark, data_dir, "partner_claim_extract")


def read_claims_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims read from the landed Parquet table."""
    return read_claims(spark, os.path.join(data_dir, "claim_lines.parquet"))


def validate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claims checks over the landed typed claims; raises when one fails."""
    claims = claim_lines(spark, data_dir)
    V.require_columns(claims)
    checks = V.typed_claim_checks(claims.schema)
    report = V.validation_report(claims, checks)
    V.gate(report, checks)
    return report


def ingest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, landed and profiled claims."""
    return I.ingest_claims(claim_lines(spark, data_dir), job_dir(spark, "ingest_claims", data_dir))


def features_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long feature rows as computed, before the gates and the write."""
    return S.feature_rows(claim_lines(spark, data_dir), DEFAULT_AS_OF)


def claims_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per claims check over all raw lines, first failure marked."""
    return I.claims_validation_report(claim_file_rows(spark, data_dir))


def claim_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line breaking a check, with its first rule; also written to quarantine."""
    rows = claim_file_rows(spark, data_dir)
    path = os.path.join(job_dir(spark, "claim_line_violations", data_dir), "quarantine")
    I.write_line_quarantine(rows, path)
    return I.claim_line_violations(rows)


def ingest_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file verdicts; accepted files landed as typed claims."""
    return I.ingest_claim_files(claim_file_rows(spark, data_dir), job_dir(spark, "ingest_claim_files", data_dir))


def claims_text_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the accepted files, as landed."""
    rows = claim_file_rows(spark, data_dir)
    path = os.path.join(job_dir(spark, "claims_text_to_typed", data_dir), "landed")
    return publish_table(I.claims_text_to_typed(rows), path)


def partner_extract_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen checks over the partner extract; lands it when none fails."""
    extract = partner_claim_extract(spark, data_dir)
    report = I.partner_extract_gate(extract)
    if not report.where("first_failure").take(1):
        I.land_partner_extract(extract, os.path.join(job_dir(spark, "partner_extract_gate", data_dir), "landed"))
    return report


def quarantine_partner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: valid or quarantined with its first rule; both sides written."""
    extract = partner_claim_extract(spark, data_dir)
    return I.quarantine_partner_rows(extract, job_dir(spark, "quarantine_partner_rows", data_dir))


def partner_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine quality metrics of the raw partner extract."""
    return I.partner_quality_metrics(partner_claim_extract(spark, data_dir))


# --------------------------------------------------------------------------
# Several as-of dates
# --------------------------------------------------------------------------

def point_in_time_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as of the default date from the lines known by then."""
    return H.point_in_time_feature_rows(claim_lines(spark, data_dir), DEFAULT_AS_OF)


def feature_changes_between_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values that differ between two as-of dates."""
    return H.feature_changes_between(claim_lines(spark, data_dir), *CHANGE_DATES)


def utilization_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per (tier at one date, tier at the next), each from lines known then."""
    return H.utilization_tier_transitions(claim_lines(spark, data_dir), *CHANGE_DATES)


def feature_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store for every requested as-of date and entity type, one partition per date."""
    return S.record_rows(_backfilled(spark, data_dir))


def _backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same store with one record per date and entity."""
    requests = read_table(spark, data_dir, "feature_requests")
    return H.backfill_records(claim_lines(spark, data_dir), requests, job_dir(spark, "feature_store_backfill", data_dir))


def feature_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """A multi-date store after merging a new date and a rerun into it."""
    claims = claim_lines(spark, data_dir)
    store_dir = job_dir(spark, "feature_snapshot_merge", data_dir)
    builder = H.MultiDateBuilder(claims)
    H.write_store_dates(claims, store_dir, SNAPSHOT_INITIAL, builder=builder)
    return H.merge_snapshots(claims, store_dir, SNAPSHOT_MERGE, builder=builder)


def member_features_at_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim line with its member's features as known before the service."""
    return SN.features_at_service(claim_lines(spark, data_dir), read_table(spark, data_dir, "feature_requests"))


def member_features_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members at past dates with what the next six months brought, for training and backtests."""
    spans, requests = (read_table(spark, data_dir, t) for t in ("enrollment_spans", "feature_requests"))
    return SN.features_with_outcomes(claim_lines(spark, data_dir), spans, requests, OUTCOMES_UNTIL)


def feature_value_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each feature value with the dates between which it was known, as published."""
    versions = SN.feature_value_versions(claim_lines(spark, data_dir), read_table(spark, data_dir, "feature_requests"))
    return publish_table(versions, job_dir(spark, "feature_value_versions", data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's distribution moved between two as-of dates."""
    a, b = [H.point_in_time_feature_rows(claim_lines(spark, data_dir), d) for d in CHANGE_DATES]
    return DR.feature_drift(a, b)


def online_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest complete record of every entity in the multi-date store."""
    return SV.online_feature_records(_backfilled(spark, data_dir))


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and time of the last run per date and entity type of the multi-date store."""
    features = _backfilled(spark, data_dir)
    return SV.feature_freshness(features, H.read_records(spark, job_dir(spark, "feature_store_backfill", data_dir), "lineage"))


# --------------------------------------------------------------------------
# Costs
# --------------------------------------------------------------------------

def member_month_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and emergency use per enrolled member and month."""
    return CO.member_month_costs(claim_lines(spark, data_dir), read_table(spark, data_dir, "enrollment_spans"))


def provider_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider and service code pairs that cost far more than the code does elsewhere."""
    return CO.provider_cost_outliers(claim_lines(spark, data_dir))


def provider_panel_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cost of the members that each provider mainly looks after."""
    return CO.provider_panel_costs(claim_lines(spark, data_dir))


def inpatient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital stays, readmissions and the cost of the month after discharge."""
    return CO.inpatient_episodes(claim_lines(spark, data_dir))


def claim_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each claim line says was paid against what was posted."""
    return P.claim_payment_reconciliation(claim_lines(spark, data_dir), read_table(spark, data_dir, "claim_payments"))


def payment_reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was finally paid per chain of payments, reversals and corrections."""
    return P.payment_reversal_chains(read_table(spark, data_dir, "claim_payments"))


def unpaid_claims_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cost of each service month, from how earlier months developed; the triangle is published too."""
    payments = read_table(spark, data_dir, "claim_payments")
    triangle = publish_table(P.development_triangle(payments), job_dir(spark, "development_triangle", data_dir))
    return P.unpaid_claims_estimate(payments, triangle)


def deidentified_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines under pseudonyms and without exact dates, as published for analysts."""
    return publish_table(DI.deidentified_claims(claim_lines(spark, data_dir)), job_dir(spark, "deidentified_claims", data_dir))


# --------------------------------------------------------------------------
# Referral network
# --------------------------------------------------------------------------

def referral_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected referral networks: each node's component id and size."""
    return R.referral_components(claim_lines(spark, data_dir))


def provider_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of providers in the referral network."""
    return R.provider_referral_rank(claim_lines(spark, data_dir))


# --------------------------------------------------------------------------
# Models
# --------------------------------------------------------------------------

def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission risk per member from a model trained on the other member features."""
    return M.readmission_risk_model(claim_lines(spark, data_dir), DEFAULT_AS_OF)


def denial_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial risk per claim line from a model trained on line attributes."""
    return M.denial_risk_model(claim_lines(spark, data_dir))


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segment per member over standardized features."""
    return M.member_segments(claim_lines(spark, data_dir), DEFAULT_AS_OF)
