"""Every deterministic query against its plain-SQL restatement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from claimsight import jobs
from claimsight.plans import costs_sql as CS
from claimsight.plans import drift_sql as DS
from claimsight.plans import features_sql as FS
from claimsight.plans import payments_sql as PS
from claimsight.plans import quality_sql as QS
from claimsight.plans import snapshots_sql as SNS
from claimsight.plans import store_sql as SS
from compare import compare
from datafolders import data_dir, duck_for

CASES = {
    "build_feature_store": (jobs.build_feature_store, SS.FEATURE_STORE_SQL),
    "validate_feature_store": (jobs.validate_feature_store, SS.VALIDATE_FEATURE_STORE_SQL),
    "feature_ids": (jobs.feature_ids, SS.FEATURE_IDS_SQL),
    "member_features": (jobs.member_features, FS.MEMBER_FEATURES_SQL),
    "provider_features": (jobs.provider_features, FS.PROVIDER_FEATURES_SQL),
    "service_line_features": (jobs.service_line_features, FS.SERVICE_LINE_FEATURES_SQL),
    "claims_enriched": (jobs.claims_enriched, FS.CLAIMS_ENRICHED_SQL),
    "member_age": (jobs.member_age, FS.MEMBER_AGE_SQL),
    "member_cost_trend_12m": (jobs.member_cost_trend_12m, FS.MEMBER_COST_TREND_SQL),
    "member_medication_adherence": (jobs.member_medication_adherence, FS.MEMBER_MEDICATION_ADHERENCE_SQL),
    "member_utilization_tier": (jobs.member_utilization_tier, FS.MEMBER_UTILIZATION_TIER_SQL),
    "utilization_tier_distribution": (jobs.utilization_tier_distribution, FS.UTILIZATION_TIER_DISTRIBUTION_SQL),
    "member_cost_concentration": (jobs.member_cost_concentration, FS.MEMBER_COST_CONCENTRATION_SQL),
    "provider_specialty": (jobs.provider_specialty, FS.PROVIDER_SPECIALTY_SQL),
    "provider_member_attribution": (jobs.provider_member_attribution, FS.PROVIDER_MEMBER_ATTRIBUTION_SQL),
    "provider_cost_efficiency_percentile": (jobs.provider_cost_efficiency_percentile, FS.PROVIDER_COST_EFFICIENCY_SQL),
    "provider_referral_pattern": (jobs.provider_referral_pattern, FS.PROVIDER_REFERRAL_PATTERN_SQL),
    "service_category": (jobs.service_category, FS.SERVICE_CATEGORY_SQL),
    "service_outlier_flag": (jobs.service_outlier_flag, FS.SERVICE_OUTLIER_FLAG_SQL),
    "service_appropriateness": (jobs.service_appropriateness, FS.SERVICE_APPROPRIATENESS_SQL),
    "service_category_summary": (jobs.service_category_summary, FS.SERVICE_CATEGORY_SUMMARY_SQL),
    "top_risk_members": (jobs.top_risk_members, SS.TOP_RISK_MEMBERS_SQL),
    "quality_leaders": (jobs.quality_leaders, SS.QUALITY_LEADERS_SQL),
    "high_cost_outliers": (jobs.high_cost_outliers, SS.HIGH_COST_OUTLIERS_SQL),
    "feature_census": (jobs.feature_census, SS.FEATURE_CENSUS_SQL),
    "entity_feature_lookup": (jobs.entity_feature_lookup, SS.ENTITY_FEATURE_LOOKUP_SQL),
    "feature_name_lookup": (jobs.feature_name_lookup, SS.FEATURE_NAME_LOOKUP_SQL),
    "features_wide_pivot": (jobs.features_wide_pivot, SS.FEATURES_WIDE_PIVOT_SQL),
    "specialty_quality_ranking": (jobs.specialty_quality_ranking, SS.SPECIALTY_QUALITY_RANKING_SQL),
    "specialty_scorecard": (jobs.specialty_scorecard, SS.SPECIALTY_SCORECARD_SQL),
    "point_in_time_feature_store": (jobs.point_in_time_feature_store, SS.POINT_IN_TIME_FEATURE_STORE_SQL),
    "feature_changes_between_dates": (jobs.feature_changes_between_dates, SS.FEATURE_CHANGES_BETWEEN_DATES_SQL),
    "utilization_tier_transitions": (jobs.utilization_tier_transitions, SS.UTILIZATION_TIER_TRANSITIONS_SQL),
    "member_summary": (jobs.member_summary, QS.MEMBER_SUMMARY_DUCKDB_SQL),
    "provider_summary": (jobs.provider_summary, QS.PROVIDER_SUMMARY_DUCKDB_SQL),
    "service_summary": (jobs.service_summary, QS.SERVICE_SUMMARY_DUCKDB_SQL),
    "referral_pair_counts": (jobs.referral_pair_counts, QS.REFERRAL_PAIR_COUNTS_SQL),
    "claims_quality_metrics": (jobs.claims_quality_metrics, QS.CLAIMS_QUALITY_METRICS_SQL),
    "quality_metrics_by_batch": (jobs.quality_metrics_by_batch, QS.QUALITY_METRICS_BY_BATCH_SQL),
    "null_cells_by_column": (jobs.null_cells_by_column, QS.NULL_CELLS_BY_COLUMN_SQL),
    "duplicate_claim_ids": (jobs.duplicate_claim_ids, QS.DUPLICATE_CLAIM_IDS_SQL),
    "dedup_claim_lines": (jobs.dedup_claim_lines, QS.DEDUP_CLAIM_LINES_SQL),
    "claims_validation_report": (jobs.claims_validation_report, QS.CLAIMS_VALIDATION_REPORT_SQL),
    "claim_line_violations": (jobs.claim_line_violations, QS.CLAIM_LINE_VIOLATIONS_SQL),
    "ingest_claim_files": (jobs.ingest_claim_files, QS.INGEST_CLAIM_FILES_SQL),
    "claims_text_to_typed": (jobs.claims_text_to_typed, QS.CLAIMS_TEXT_TO_TYPED_SQL),
    "partner_extract_gate": (jobs.partner_extract_gate, QS.PARTNER_EXTRACT_GATE_SQL),
    "quarantine_partner_rows": (jobs.quarantine_partner_rows, QS.QUARANTINE_PARTNER_ROWS_SQL),
    "member_features_at_service": (jobs.member_features_at_service, SNS.MEMBER_FEATURES_AT_SERVICE_SQL),
    "member_month_costs": (jobs.member_month_costs, CS.MEMBER_MONTH_COSTS_SQL),
    "provider_cost_outliers": (jobs.provider_cost_outliers, CS.PROVIDER_COST_OUTLIERS_SQL),
    "member_features_with_outcomes": (jobs.member_features_with_outcomes, SNS.MEMBER_FEATURES_WITH_OUTCOMES_SQL),
    "provider_panel_costs": (jobs.provider_panel_costs, CS.PROVIDER_PANEL_COSTS_SQL),
    "inpatient_episodes": (jobs.inpatient_episodes, CS.INPATIENT_EPISODES_SQL),
    "claim_payment_reconciliation": (jobs.claim_payment_reconciliation, PS.CLAIM_PAYMENT_RECONCILIATION_SQL),
    "feature_drift": (jobs.feature_drift, DS.FEATURE_DRIFT_SQL),
    "payment_reversal_chains": (jobs.payment_reversal_chains, PS.PAYMENT_REVERSAL_CHAINS_SQL),
    "unpaid_claims_estimate": (jobs.unpaid_claims_estimate, PS.UNPAID_CLAIMS_ESTIMATE_SQL),
    "partner_quality_metrics": (jobs.partner_quality_metrics, QS.PARTNER_QUALITY_METRICS_SQL),
}

FOLDERS = ["sf0.001", "odd"]
_duck = {}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    path = data_dir(folder)
    if folder not in _duck:
        _duck[folder] = duck_for(path)
    fn, sql = CASES[name]
    bad = compare(fn(spark, path), _duck[folder], sql)
    assert not bad, bad[:3]
