"""Plain-SQL statement of the features at service, for checking the Spark plan.

It joins all claims with every date, which the plan avoids.
"""

from __future__ import annotations

from claimsight.plans.features_sql import CHRONIC_SQL, SPECIALIST_SQL
from claimsight.plans.sql_text import round_ratio, units

_TREND = round_ratio(f"{units('recent_allowed', 2)} - {units('prior_allowed', 2)}", units("prior_allowed", 2))

#: The member features known at each requested date, with the date as column ``d``.
SNAPSHOTS_SQL = f"""
WITH dates AS (SELECT DISTINCT CAST(as_of_date AS DATE) AS d FROM feature_requests),
agg AS (
  SELECT d, member_id, max(CAST(trunc(date_diff('day', member_birth_date, d) * 4 / 1461) AS INTEGER)) AS age,
    {units('sum(risk_score)', 4)} AS risk_units, count(risk_score) AS risk_n,
    count(*) FILTER (WHERE {CHRONIC_SQL}) AS chronic, CAST(sum(days_supply) AS HUGEINT) AS days_sum, count(days_supply) AS days_n,
    max(readmission_30d) AS readmission_flag, count(*) FILTER (WHERE place_of_service = 'ER') AS er,
    count(*) FILTER (WHERE {SPECIALIST_SQL}) AS specialist_rows, count(*) AS n_rows,
    sum(allowed_amount) FILTER (WHERE service_date >= d - INTERVAL 6 MONTH) AS recent_allowed,
    sum(allowed_amount) FILTER (WHERE service_date >= d - INTERVAL 12 MONTH AND service_date < d - INTERVAL 6 MONTH) AS prior_allowed,
    coalesce(sum(days_supply) FILTER (WHERE days_supply > 0), 0) AS supplied, sum(allowed_amount) AS total_allowed
  FROM claim_lines, dates WHERE service_date <= d AND epoch_us(received_at) < epoch_us(d + INTERVAL 1 DAY)
  GROUP BY d, member_id
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY d ORDER BY total_allowed) - 1 AS below, count(*) OVER (PARTITION BY d) AS n FROM agg
)
SELECT d, member_id, age, {round_ratio('risk_units', 'risk_n', 0, 4)} AS risk_score, chronic AS chronic_condition_count,
  {round_ratio('days_sum', 'days_n')} AS days_supply_avg, CAST(readmission_flag AS INTEGER) AS readmission_flag,
  er AS er_visit_count, {round_ratio('specialist_rows', 'n_rows')} AS specialist_usage,
  CASE WHEN recent_allowed IS NOT NULL AND prior_allowed <> 0 THEN {_TREND} ELSE 0.0 END AS cost_trend_12m,
  least(1.0, {round_ratio('supplied', '365')}) AS medication_adherence,
  CASE WHEN below * 100 <= (n - 1) * 33 THEN 'low' WHEN below * 100 <= (n - 1) * 66 THEN 'medium' ELSE 'high' END AS utilization_tier
FROM ranked"""

MEMBER_FEATURES_AT_SERVICE_SQL = f"""
WITH snapshots AS MATERIALIZED ({SNAPSHOTS_SQL})
SELECT c.claim_id, c.line_no, c.member_id, c.service_date, s.d AS snapshot_date, s.* EXCLUDE (d, member_id)
FROM claim_lines c ASOF LEFT JOIN snapshots s ON c.member_id = s.member_id AND c.service_date > s.d"""


MEMBER_FEATURES_WITH_OUTCOMES_SQL = f"""
WITH snapshots AS MATERIALIZED (SELECT * FROM ({SNAPSHOTS_SQL}) WHERE d <= DATE '2025-12-09'),
days AS (SELECT d, unnest(generate_series(d + INTERVAL 1 DAY, d + INTERVAL 6 MONTH, INTERVAL 1 DAY))::DATE AS day FROM (SELECT DISTINCT d FROM snapshots)),
covered AS (
  SELECT d, member_id, count(DISTINCT day) AS n FROM days JOIN enrollment_spans
    ON day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31') GROUP BY ALL
), outcomes AS (
  SELECT s.d, s.member_id, count(*) FILTER (WHERE place_of_service = 'ER') AS er, max(readmission_30d) AS readmission, sum(allowed_amount) AS allowed
  FROM snapshots s JOIN claim_lines c ON c.member_id = s.member_id AND service_date > d AND service_date <= d + INTERVAL 6 MONTH GROUP BY ALL
)
SELECT CAST(s.d AS VARCHAR) AS as_of_date, s.* EXCLUDE (d), coalesce(er, 0) AS next_er_visits, coalesce(readmission, 0) AS next_readmission,
  CAST(coalesce(allowed, 0) AS DECIMAL(28,2)) AS next_allowed, coalesce(n = (SELECT count(*) FROM days WHERE days.d = s.d), false) AS fully_enrolled
FROM snapshots s LEFT JOIN outcomes USING (d, member_id) LEFT JOIN covered USING (d, member_id)"""
