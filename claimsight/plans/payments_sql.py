"""Plain-SQL statements of the payment reports, for checking the Spark plans."""

from __future__ import annotations

_CHAINS = """
WITH RECURSIVE links AS (
  SELECT p.payment_id AS a, q.payment_id AS b FROM claim_payments p JOIN claim_payments q
    ON p.prior_payment_id = q.payment_id AND p.payment_id <> q.payment_id
), ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
  SELECT DISTINCT a AS start, a AS here FROM ways
  UNION
  SELECT start, b FROM reach JOIN ways ON here = a
), named AS (SELECT start, min(here) AS chain_id FROM reach GROUP BY start)"""

PAYMENT_REVERSAL_CHAINS_SQL = _CHAINS + """
SELECT coalesce(chain_id, payment_id) AS chain_id, count(*) AS payments, count(DISTINCT claim_id) AS claims,
  CAST(sum(amount) AS DECIMAL(38,2)) AS net_amount, min(paid_on) AS first_paid_on, max(paid_on) AS last_paid_on
FROM claim_payments LEFT JOIN named ON start = payment_id GROUP BY 1"""

CLAIM_PAYMENT_RECONCILIATION_SQL = _CHAINS + """,
totals AS (SELECT coalesce(chain_id, payment_id) AS chain_id, sum(amount) AS net FROM claim_payments LEFT JOIN named ON start = payment_id GROUP BY 1),
posted AS (SELECT claim_id, line_no, sum(net) AS posted FROM totals JOIN claim_payments ON payment_id = chain_id GROUP BY ALL),
said AS (SELECT claim_id, line_no, paid_amount, row_number() OVER (PARTITION BY claim_id, line_no ORDER BY received_at DESC, paid_amount DESC) AS place FROM claim_lines)
SELECT claim_id, line_no, paid_amount, CAST(coalesce(posted, 0) AS DECIMAL(38,2)) AS posted_amount,
  CASE WHEN place IS NULL THEN 'unknown_claim' WHEN coalesce(posted, 0) = paid_amount THEN 'matched'
    WHEN coalesce(posted, 0) < paid_amount THEN 'underposted' ELSE 'overposted' END AS status
FROM (SELECT * FROM said WHERE place = 1) FULL JOIN posted USING (claim_id, line_no)"""

UNPAID_CLAIMS_ESTIMATE_SQL = """
WITH paid AS (
  SELECT year(service_date) * 12 + month(service_date) AS s, year(paid_on) * 12 + month(paid_on) AS p, amount FROM claim_payments
), months AS (SELECT s, (SELECT max(p) FROM paid) - s AS age, sum(amount) AS total FROM paid GROUP BY s),
triangle AS (
  SELECT m.s, m.age, k, (SELECT coalesce(sum(amount), 0) FROM paid WHERE paid.s = m.s AND p <= m.s + k) AS c
  FROM months m, range(0, 2000) r(k) WHERE k <= m.age
), factors AS (
  SELECT a.k, CASE WHEN sum(a.c) > 0 THEN CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) ELSE 1 END AS f
  FROM triangle a JOIN triangle b ON a.s = b.s AND b.k = a.k + 1 GROUP BY a.k
), grown AS (SELECT m.*, coalesce((SELECT product(f) FROM factors WHERE k >= m.age AND m.age >= 0), 1) AS development FROM months m)
SELECT make_date((s - 1) // 12, (s - 1) % 12 + 1, 1) AS service_month, CAST(age AS INTEGER) AS age_months,
  CAST(total AS DECIMAL(38,2)) AS paid_to_date, development, CAST(total AS DOUBLE) * development AS ultimate
FROM grown"""
