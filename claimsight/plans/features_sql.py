"""Plain-SQL statements of the feature queries, for checking the Spark plans.

Ranks here use ordinary (single-partition) window functions: a brute-force
restatement of the distributed rank statistics used by the Spark plans.
"""

from __future__ import annotations

from claimsight.plans.sql_text import age_years, round_ratio, units

AS_OF = "2026-06-09"
RECENT_START = "2025-12-09"
PRIOR_START = "2025-06-09"

CHRONIC_SQL = " OR ".join(
    f"starts_with(diagnosis_code, '{p}')" for p in ("E11", "I10", "I25", "I50", "J45", "G43")
)
SPECIALIST_SQL = "provider_specialty IN ('Cardiology', 'Endocrinology', 'Neurology', 'Orthopedics', 'Radiology')"
CATEGORY_SQL = """CASE
  WHEN starts_with(service_code, '99') THEN 'evaluation_management'
  WHEN starts_with(service_code, '8') THEN 'laboratory'
  WHEN starts_with(service_code, '7') THEN 'radiology'
  WHEN starts_with(service_code, '9') THEN 'therapy'
  WHEN starts_with(service_code, 'J') THEN 'pharmacy'
  ELSE 'procedure' END"""


def member_features_sql(as_of: str = AS_OF, recent: str = RECENT_START, prior: str = PRIOR_START,
                        source: str = "claim_lines") -> str:
    trend = round_ratio(
        f"{units('recent_allowed', 2)} - {units('prior_allowed', 2)}", units("prior_allowed", 2)
    )
    return f"""
WITH agg AS (
  SELECT member_id,
    max({age_years('member_birth_date', as_of)}) AS age,
    {units('sum(risk_score)', 4)} AS risk_units, count(risk_score) AS risk_n,
    count(*) FILTER (WHERE {CHRONIC_SQL}) AS chronic_condition_count,
    CAST(sum(days_supply) AS HUGEINT) AS days_sum, count(days_supply) AS days_n,
    max(readmission_30d) AS readmission_flag,
    count(*) FILTER (WHERE place_of_service = 'ER') AS er_visit_count,
    count(*) FILTER (WHERE {SPECIALIST_SQL}) AS specialist_rows,
    count(*) AS n_rows,
    sum(allowed_amount) FILTER (WHERE service_date >= DATE '{recent}') AS recent_allowed,
    sum(allowed_amount) FILTER (WHERE service_date >= DATE '{prior}' AND service_date < DATE '{recent}') AS prior_allowed,
    coalesce(sum(days_supply) FILTER (WHERE days_supply > 0), 0) AS supplied_days,
    sum(allowed_amount) AS total_allowed
  FROM {source} GROUP BY member_id
), ranked AS (
  SELECT *, rank() OVER (ORDER BY total_allowed) - 1 AS below, count(*) OVER () AS n FROM agg
)
SELECT member_id,
  CAST(age AS INTEGER) AS age,
  {round_ratio('risk_units', 'risk_n', 0, 4)} AS risk_score,
  CAST(chronic_condition_count AS BIGINT) AS chronic_condition_count,
  {round_ratio('days_sum', 'days_n')} AS days_supply_avg,
  CAST(readmission_flag AS INTEGER) AS readmission_flag,
  CAST(er_visit_count AS BIGINT) AS er_visit_count,
  {round_ratio('specialist_rows', 'n_rows')} AS specialist_usage,
  CASE WHEN recent_allowed IS NOT NULL AND prior_allowed IS NOT NULL AND prior_allowed <> 0
       THEN {trend} ELSE 0.0 END AS cost_trend_12m,
  least({round_ratio('supplied_days', '365')}, 1.0) AS medication_adherence,
  CASE WHEN 100 * below <= 33 * (n - 1) THEN 'low'
       WHEN 100 * below <= 66 * (n - 1) THEN 'medium' ELSE 'high' END AS utilization_tier
FROM ranked
"""


def provider_features_sql(source: str = "claim_lines") -> str:
    return f"""
WITH agg AS (
  SELECT provider_id,
    count(DISTINCT member_id) AS member_attribution_count,
    {units('sum(quality_score_cms)', 4)} AS quality_units, count(quality_score_cms) AS quality_n,
    CAST(sum(readmission_30d) AS HUGEINT) AS readm_sum, count(readmission_30d) AS readm_n,
    CAST(sum(adverse_event_flag) AS HUGEINT) AS adverse_sum, count(adverse_event_flag) AS adverse_n,
    CAST(sum(denial_flag) AS HUGEINT) AS denial_sum, count(denial_flag) AS denial_n,
    {units('sum(allowed_amount)', 2)} AS allowed_units, count(allowed_amount) AS allowed_n,
    count(DISTINCT referring_provider_id) AS referrers
  FROM {source} GROUP BY provider_id
), spec_counts AS (
  SELECT provider_id, provider_specialty, count(*) AS c FROM {source}
  WHERE provider_specialty IS NOT NULL GROUP BY ALL
), spec AS (
  SELECT provider_id, provider_specialty AS specialty FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY c DESC, provider_specialty COLLATE C ASC) AS rn
    FROM spec_counts) WHERE rn = 1
), ranked AS (
  SELECT *,
    (SELECT count(*) FROM agg b WHERE b.allowed_units * a.allowed_n < a.allowed_units * b.allowed_n) AS below,
    (SELECT count(*) FROM agg b WHERE b.allowed_units * a.allowed_n = a.allowed_units * b.allowed_n) AS ties,
    count(*) OVER () AS n
  FROM agg a
)
SELECT r.provider_id, s.specialty,
  CAST(member_attribution_count AS BIGINT) AS member_attribution_count,
  {round_ratio('quality_units', 'quality_n', 0, 4)} AS quality_score_cms,
  {round_ratio('2 * n - 2 * below - ties - 1', '2 * n')} AS cost_efficiency_percentile,
  {round_ratio('readm_sum', 'readm_n')} AS readmission_rate,
  {round_ratio('adverse_sum', 'adverse_n')} AS adverse_event_rate,
  CASE WHEN referrers >= 2 THEN 'diverse' ELSE 'concentrated' END AS referral_pattern,
  {round_ratio('denial_sum', 'denial_n')} AS claims_denial_rate
FROM ranked r LEFT JOIN spec s USING (provider_id)
"""


def service_line_features_sql(source: str = "claim_lines") -> str:
    return f"""
WITH agg AS (
  SELECT service_code, count(*) AS frequency_annual,
    {units('sum(allowed_amount)', 2)} AS allowed_units, count(allowed_amount) AS allowed_n
  FROM {source} GROUP BY service_code
), app_counts AS (
  SELECT service_code, clinical_appropriateness, count(*) AS c FROM {source}
  WHERE clinical_appropriateness IS NOT NULL GROUP BY ALL
), app AS (
  SELECT service_code, clinical_appropriateness FROM (
    SELECT *, row_number() OVER (PARTITION BY service_code ORDER BY c DESC, clinical_appropriateness COLLATE C ASC) AS rn
    FROM app_counts) WHERE rn = 1
), ranked AS (
  SELECT *,
    (SELECT count(*) FROM agg b WHERE b.allowed_units * a.allowed_n <= a.allowed_units * b.allowed_n) AS upto,
    count(*) OVER () AS n
  FROM agg a
)
SELECT r.service_code, {CATEGORY_SQL} AS category,
  CAST(frequency_annual AS BIGINT) AS frequency_annual,
  {round_ratio('allowed_units', 'allowed_n', 2, 2)} AS avg_cost,
  CAST(CASE WHEN 10 * (upto - 1) >= 9 * (n - 1) THEN 1 ELSE 0 END AS INTEGER) AS outlier_flag,
  a.clinical_appropriateness
FROM ranked r LEFT JOIN app a USING (service_code)
"""


MEMBER_FEATURES_SQL = member_features_sql()
PROVIDER_FEATURES_SQL = provider_features_sql()
SERVICE_LINE_FEATURES_SQL = service_line_features_sql()


def _member_sql(select: str) -> str:
    """A projection of the member feature statement's columns."""
    return f"SELECT {select} FROM ({member_features_sql()})"


MEMBER_AGE_SQL = f"""
SELECT member_id, CAST(max({age_years('member_birth_date', AS_OF)}) AS INTEGER) AS age
FROM claim_lines GROUP BY member_id
"""

MEMBER_COST_TREND_SQL = f"""
WITH t AS (
  SELECT member_id,
    CAST(sum(allowed_amount) FILTER (WHERE service_date >= DATE '{RECENT_START}') AS DECIMAL(28,2)) AS recent_allowed,
    CAST(sum(allowed_amount) FILTER (WHERE service_date >= DATE '{PRIOR_START}' AND service_date < DATE '{RECENT_START}') AS DECIMAL(28,2)) AS prior_allowed
  FROM claim_lines GROUP BY member_id
)
SELECT member_id, recent_allowed, prior_allowed,
  CASE WHEN recent_allowed IS NOT NULL AND prior_allowed IS NOT NULL AND prior_allowed <> 0
       THEN {round_ratio(f"{units('recent_allowed', 2)} - {units('prior_allowed', 2)}", units('prior_allowed', 2))}
       ELSE 0.0 END AS cost_trend_12m
FROM t
"""

MEMBER_MEDICATION_ADHERENCE_SQL = f"""
WITH t AS (
  SELECT member_id, CAST(coalesce(sum(days_supply) FILTER (WHERE days_supply > 0), 0) AS BIGINT) AS supplied_days
  FROM claim_lines GROUP BY member_id
)
SELECT member_id, supplied_days, least({round_ratio('supplied_days', '365')}, 1.0) AS medication_adherence FROM t
"""

MEMBER_UTILIZATION_TIER_SQL = """
WITH t AS (SELECT member_id, CAST(sum(allowed_amount) AS DECIMAL(28,2)) AS total_allowed FROM claim_lines GROUP BY member_id),
r AS (SELECT *, rank() OVER (ORDER BY total_allowed) - 1 AS below, count(*) OVER () AS n FROM t)
SELECT member_id, total_allowed,
  CASE WHEN 100 * below <= 33 * (n - 1) THEN 'low' WHEN 100 * below <= 66 * (n - 1) THEN 'medium' ELSE 'high' END AS utilization_tier
FROM r
"""

UTILIZATION_TIER_DISTRIBUTION_SQL = f"""
SELECT utilization_tier, count(*) AS members, CAST(sum(total_allowed) AS DECIMAL(38,2)) AS total_allowed,
  min(total_allowed) AS min_total, max(total_allowed) AS max_total
FROM ({MEMBER_UTILIZATION_TIER_SQL}) GROUP BY utilization_tier
"""

PROVIDER_SPECIALTY_SQL = """
WITH c AS (
  SELECT provider_id, provider_specialty, count(*) AS n FROM claim_lines WHERE provider_specialty IS NOT NULL GROUP BY ALL
), best AS (
  SELECT provider_id, provider_specialty AS specialty, n AS specialty_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY n DESC, provider_specialty COLLATE C) AS rn FROM c
  ) WHERE rn = 1
)
SELECT p.provider_id, b.specialty, CAST(coalesce(b.specialty_rows, 0) AS BIGINT) AS specialty_rows
FROM (SELECT DISTINCT provider_id FROM claim_lines) p LEFT JOIN best b USING (provider_id)
"""

PROVIDER_MEMBER_ATTRIBUTION_SQL = """
SELECT provider_id, CAST(count(DISTINCT member_id) AS BIGINT) AS member_attribution_count
FROM claim_lines GROUP BY provider_id
"""

PROVIDER_COST_EFFICIENCY_SQL = f"""
WITH agg AS (
  SELECT provider_id, {units('sum(allowed_amount)', 2)} AS u, count(allowed_amount) AS c,
    CAST(sum(allowed_amount) AS DOUBLE) / count(allowed_amount) AS mean_allowed
  FROM claim_lines GROUP BY provider_id
), r AS (
  SELECT a.*,
    (SELECT count(*) FROM agg b WHERE b.u * a.c < a.u * b.c) AS below,
    (SELECT count(*) FROM agg b WHERE b.u * a.c = a.u * b.c) AS ties,
    count(*) OVER () AS n
  FROM agg a
)
SELECT provider_id, mean_allowed, {round_ratio('2 * n - 2 * below - ties - 1', '2 * n')} AS cost_efficiency_percentile FROM r
"""

PROVIDER_REFERRAL_PATTERN_SQL = """
SELECT provider_id, CAST(count(DISTINCT referring_provider_id) AS BIGINT) AS distinct_referrers,
  CASE WHEN count(DISTINCT referring_provider_id) >= 2 THEN 'diverse' ELSE 'concentrated' END AS referral_pattern
FROM claim_lines GROUP BY provider_id
"""

SERVICE_CATEGORY_SQL = f"SELECT service_code, {CATEGORY_SQL} AS category FROM (SELECT DISTINCT service_code FROM claim_lines)"

SERVICE_OUTLIER_FLAG_SQL = f"SELECT service_code, avg_cost, outlier_flag FROM ({service_line_features_sql()})"

SERVICE_APPROPRIATENESS_SQL = f"SELECT service_code, clinical_appropriateness FROM ({service_line_features_sql()})"

SERVICE_CATEGORY_SUMMARY_SQL = f"""
WITH codes AS (
  SELECT service_code, count(*) AS lines, sum(allowed_amount) AS allowed FROM claim_lines GROUP BY service_code
)
SELECT f.category, count(*) AS codes, CAST(sum(c.lines) AS BIGINT) AS claim_lines,
  CAST(sum(c.allowed) AS DECIMAL(38,2)) AS allowed_total, count(*) FILTER (WHERE f.outlier_flag = 1) AS outlier_codes
FROM ({service_line_features_sql()}) f JOIN codes c USING (service_code)
GROUP BY f.category
"""

CLAIMS_ENRICHED_SQL = f"""
SELECT claim_id, line_no, member_id, received_at,
  {age_years('member_birth_date', AS_OF)} AS age,
  coalesce({CHRONIC_SQL}, false) AS is_chronic,
  coalesce({SPECIALIST_SQL}, false) AS is_specialist,
  coalesce(place_of_service = 'ER', false) AS is_er,
  CASE WHEN service_date >= DATE '{RECENT_START}' THEN 'recent'
       WHEN service_date >= DATE '{PRIOR_START}' THEN 'prior' END AS period
FROM claim_lines
"""

MEMBER_COST_CONCENTRATION_SQL = """
WITH t AS (SELECT member_id, sum(allowed_amount) AS total FROM claim_lines GROUP BY member_id),
r AS (SELECT total, (SELECT count(*) FROM t b WHERE b.total <= a.total) - 1 AS last_pos, count(*) OVER () AS n FROM t a),
lv AS (SELECT unnest([1, 5, 10, 20, 50]) AS p)
SELECT CAST(p AS INTEGER) AS top_pct, count(*) AS members, CAST(sum(total) AS DECIMAL(38,2)) AS allowed_total,
  CAST(sum(total) AS DOUBLE) / CAST((SELECT sum(total) FROM t) AS DOUBLE) AS share_of_total
FROM r JOIN lv ON 100 * last_pos >= (100 - p) * (n - 1)
GROUP BY p
"""
