"""Plain-SQL statement of feature drift, for checking the Spark plan."""

from __future__ import annotations

from claimsight.plans.store_sql import point_in_time_feature_store_sql

FEATURE_DRIFT_SQL = f"""
WITH a AS ({point_in_time_feature_store_sql('2025-12-09')}), b AS ({point_in_time_feature_store_sql('2026-06-09')}),
every AS (SELECT 'a' AS side, * FROM a UNION ALL SELECT 'b', * FROM b),
sizes AS (
  SELECT entity_type, feature_name, count(feature_value) FILTER (WHERE side = 'a') AS na, count(feature_value) FILTER (WHERE side = 'b') AS nb,
    feature_name IN ('utilization_tier', 'specialty', 'referral_pattern', 'category', 'clinical_appropriateness') AS label
  FROM every GROUP BY ALL
), points AS (SELECT entity_type, feature_name, feature_value, count(*) FILTER (WHERE side = 'a') AS ca, count(*) FILTER (WHERE side = 'b') AS cb
  FROM every WHERE feature_value IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT *, abs(ca / nullif(na, 0) - cb / nullif(nb, 0)) AS apart,
    CASE WHEN NOT label THEN abs(sum(ca) OVER upto / nullif(na, 0) - sum(cb) OVER upto / nullif(nb, 0)) END AS gap
  FROM points JOIN sizes USING (entity_type, feature_name)
  WINDOW upto AS (PARTITION BY entity_type, feature_name ORDER BY CASE WHEN NOT label THEN CAST(feature_value AS DOUBLE) END)
)
SELECT entity_type, feature_name, na AS entities_a, nb AS entities_b, CASE WHEN any_value(s.label) THEN sum(apart) / 2 ELSE max(gap) END AS drift
FROM sizes s LEFT JOIN shares USING (entity_type, feature_name, na, nb) GROUP BY entity_type, feature_name, na, nb"""
