"""Plain-SQL statements of the cost reports, for checking the Spark plans.

Enrolment is checked the slow way here: every month against every span.
"""

from __future__ import annotations

MEMBER_MONTH_COSTS_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', service_date)::DATE AS month FROM claim_lines),
enrolled AS (
  SELECT DISTINCT month, member_id FROM months, enrollment_spans
  WHERE start_date < month + INTERVAL 1 MONTH AND coalesce(end_date, DATE '9999-12-31') >= month
    AND coalesce(end_date, DATE '9999-12-31') >= start_date
), lines AS (
  SELECT date_trunc('month', service_date)::DATE AS month, allowed_amount, place_of_service = 'ER' AS er, e.member_id IS NOT NULL AS covered
  FROM claim_lines c LEFT JOIN enrolled e ON e.member_id = c.member_id AND e.month = date_trunc('month', service_date)
), sums AS (
  SELECT month, count(*) FILTER (WHERE covered) AS claim_lines,
    CAST(coalesce(sum(allowed_amount) FILTER (WHERE covered), 0) AS DECIMAL(38,2)) AS allowed_total,
    count(*) FILTER (WHERE covered AND er) AS er_lines, count(*) FILTER (WHERE NOT covered) AS unenrolled_lines,
    CAST(coalesce(sum(allowed_amount) FILTER (WHERE NOT covered), 0) AS DECIMAL(38,2)) AS unenrolled_allowed
  FROM lines GROUP BY month
), members AS (SELECT month, count(*) AS member_months FROM enrolled GROUP BY month)
SELECT month, coalesce(member_months, 0) AS member_months, claim_lines, allowed_total, er_lines,
  CAST(allowed_total AS DOUBLE) / nullif(member_months, 0) AS allowed_pmpm,
  er_lines * 12000.0::DOUBLE / nullif(member_months, 0) AS er_per_1000, unenrolled_lines, unenrolled_allowed
FROM sums LEFT JOIN members USING (month)"""

PROVIDER_COST_OUTLIERS_SQL = """
WITH ordered AS (
  SELECT service_code, allowed_amount, row_number() OVER (PARTITION BY service_code ORDER BY allowed_amount) - 1 AS place,
    count(*) OVER (PARTITION BY service_code) AS n FROM claim_lines
), cuts AS (
  -- The quantile in thousandths, as a whole number.
  SELECT service_code,
    CAST(max(allowed_amount) FILTER (WHERE place = 9 * (n - 1) // 10) * 100 AS HUGEINT) * (10 - any_value(9 * (n - 1) % 10))
    + CAST(max(allowed_amount) FILTER (WHERE place = least(9 * (n - 1) // 10 + 1, n - 1)) * 100 AS HUGEINT) * any_value(9 * (n - 1) % 10) AS q
  FROM ordered GROUP BY service_code
), codes AS (SELECT service_code, avg(CAST(allowed_amount AS DOUBLE)) AS code_mean FROM claim_lines GROUP BY service_code),
pairs AS (SELECT provider_id, service_code, count(*) AS claim_lines, sum(allowed_amount) AS allowed FROM claim_lines GROUP BY ALL)
SELECT provider_id, service_code, claim_lines, CAST(allowed AS DOUBLE) / claim_lines AS mean_allowed, code_mean, q / 1000.0::DOUBLE AS code_q90
FROM pairs JOIN cuts USING (service_code) JOIN codes USING (service_code)
WHERE CAST(allowed * 100 AS HUGEINT) * 10 > q * claim_lines"""


PROVIDER_PANEL_COSTS_SQL = """
WITH visits AS (
  SELECT member_id, provider_id, row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, max(service_date) DESC, provider_id COLLATE C) AS place
  FROM claim_lines WHERE starts_with(service_code, '99') AND member_id <> 'M0000000000' GROUP BY member_id, provider_id
)
SELECT v.provider_id, count(DISTINCT c.member_id) AS panel_members, CAST(sum(allowed_amount) AS DECIMAL(38,2)) AS panel_allowed,
  CAST(coalesce(sum(allowed_amount) FILTER (WHERE c.provider_id = v.provider_id), 0) AS DECIMAL(38,2)) AS own_allowed,
  CAST(sum(allowed_amount) AS DOUBLE) / count(DISTINCT c.member_id) AS allowed_per_member
FROM claim_lines c LEFT JOIN visits v ON v.member_id = c.member_id AND place = 1 GROUP BY v.provider_id"""

INPATIENT_EPISODES_SQL = """
WITH own AS (SELECT * FROM claim_lines WHERE member_id <> 'M0000000000'),
stay_days AS (SELECT DISTINCT member_id, service_date FROM own WHERE place_of_service = 'INPATIENT'),
runs AS (SELECT *, service_date - CAST(row_number() OVER (PARTITION BY member_id ORDER BY service_date) AS INTEGER) AS run FROM stay_days),
ends AS (SELECT member_id, min(service_date) AS first_day, max(service_date) AS last_day FROM runs GROUP BY member_id, run),
stays AS (SELECT *, coalesce(first_day - lag(last_day) OVER (PARTITION BY member_id ORDER BY first_day) <= 30, false) AS readmission FROM ends)
SELECT s.*, CAST(sum(allowed_amount) FILTER (WHERE inside) AS DECIMAL(28,2)) AS stay_allowed,
  max(readmission_30d) FILTER (WHERE inside) AS supplied_flag,
  CAST(coalesce(sum(allowed_amount) FILTER (WHERE service_date > last_day), 0) AS DECIMAL(28,2)) AS after_allowed
FROM stays s JOIN own c ON c.member_id = s.member_id AND service_date BETWEEN first_day AND last_day + 30,
  LATERAL (SELECT coalesce(place_of_service = 'INPATIENT', false) AND service_date <= last_day AS inside) GROUP BY ALL"""
