"""Plain-SQL statements of the long feature store and the queries over it.

The store statement unpivots the three feature statements of
:mod:`claimsight.plans.features_sql` with one ``UNION ALL`` branch per
feature, renders values to text and hashes the row key, independently of the
Spark plans it is used to check.
"""

from __future__ import annotations

from claimsight.plans.features_sql import (
    AS_OF,
    member_features_sql,
    provider_features_sql,
    service_line_features_sql,
)
from claimsight.plans.sql_text import double_text

_MEMBER = [
    ("age", "int"), ("risk_score", "double"), ("chronic_condition_count", "int"), ("days_supply_avg", "double"),
    ("readmission_flag", "int"), ("er_visit_count", "int"), ("specialist_usage", "double"),
    ("cost_trend_12m", "double"), ("medication_adherence", "double"), ("utilization_tier", "text"),
]
_PROVIDER = [
    ("specialty", "text"), ("member_attribution_count", "int"), ("quality_score_cms", "double"),
    ("cost_efficiency_percentile", "double"), ("readmission_rate", "double"), ("adverse_event_rate", "double"),
    ("referral_pattern", "text"), ("claims_denial_rate", "double"),
]
_SERVICE = [
    ("category", "text"), ("frequency_annual", "int"), ("avg_cost", "double"), ("outlier_flag", "int"),
    ("clinical_appropriateness", "text"),
]


def _render(col: str, kind: str) -> str:
    if kind == "double":
        return double_text(col)
    return f"CAST({col} AS VARCHAR)"


def _branches(alias: str, id_col: str, entity_type: str, feats) -> list[str]:
    return [
        f"SELECT {id_col} AS entity_id, '{entity_type}' AS entity_type, '{name}' AS feature_name, "
        f"{_render(name, kind)} AS feature_value FROM {alias}"
        for name, kind in feats
    ]


def feature_store_sql(as_of: str = AS_OF, source: str = "claim_lines", entity_types=None) -> str:
    """The long store as of a date over ``source`` (a table name or parenthesised query)."""
    from datetime import date
    from calendar import monthrange

    d = date.fromisoformat(as_of)

    def minus_months(k: int) -> str:
        y, m = d.year, d.month - k
        while m <= 0:
            y, m = y - 1, m + 12
        return date(y, m, min(d.day, monthrange(y, m)[1])).isoformat()

    wanted = entity_types or ["member", "provider", "service_line"]
    ctes, branches = [], []
    if "member" in wanted:
        ctes.append(f"m AS ({member_features_sql(as_of, minus_months(6), minus_months(12), source)})")
        branches += _branches("m", "member_id", "member", _MEMBER)
    if "provider" in wanted:
        ctes.append(f"p AS ({provider_features_sql(source)})")
        branches += _branches("p", "provider_id", "provider", _PROVIDER)
    if "service_line" in wanted:
        ctes.append(f"s AS ({service_line_features_sql(source)})")
        branches += _branches("s", "service_code", "service_line", _SERVICE)
    long = "\n  UNION ALL ".join(branches)
    return f"""
WITH {", ".join(ctes)}, long AS (
  {long}
)
SELECT substr(sha256(entity_id || '|' || entity_type || '|' || feature_name || '|' || '{as_of}'), 1, 32) AS feature_id,
  entity_id, entity_type, feature_name, feature_value, '{as_of}' AS as_of_date
FROM long
"""


FEATURE_STORE_SQL = feature_store_sql()


def over_store(body: str, store: str = FEATURE_STORE_SQL, ctes: str = "") -> str:
    """A statement over the store, given as a ``store`` view, with optional further views."""
    extra = f", {ctes}" if ctes else ""
    return f"WITH store AS ({store}){extra}\n{body}"


FEATURE_IDS_SQL = over_store("SELECT entity_type, entity_id, feature_name, as_of_date, feature_id FROM store")

TOP_RISK_MEMBERS_SQL = over_store("""
SELECT entity_id AS member_id, TRY_CAST(feature_value AS DOUBLE) AS risk_score FROM store
WHERE entity_type = 'member' AND feature_name = 'risk_score'
ORDER BY risk_score DESC NULLS LAST, member_id LIMIT 10""")

HIGH_COST_OUTLIERS_SQL = over_store("""
SELECT entity_id AS service_code FROM store
WHERE entity_type = 'service_line' AND feature_name = 'outlier_flag' AND feature_value = '1'""")

FEATURE_CENSUS_SQL = over_store("""
SELECT entity_type, feature_name, count(*) AS row_count FROM store GROUP BY entity_type, feature_name""")

QUALITY_LEADERS_SQL = over_store("""
SELECT s.feature_value AS specialty, q.entity_id AS provider_id, TRY_CAST(q.feature_value AS DOUBLE) AS quality_score_cms
FROM store q JOIN store s ON s.entity_id = q.entity_id AND s.entity_type = 'provider' AND s.feature_name = 'specialty'
WHERE q.entity_type = 'provider' AND q.feature_name = 'quality_score_cms'
ORDER BY quality_score_cms DESC""")

ENTITY_FEATURE_LOOKUP_SQL = over_store("""
SELECT * FROM store WHERE (entity_type, entity_id) IN
  (('member', 'M0000000000'), ('provider', 'P100000000'), ('member', 'M9999999999'))""")

FEATURE_NAME_LOOKUP_SQL = over_store("""
SELECT * FROM store WHERE feature_name IN ('utilization_tier', 'referral_pattern', 'outlier_flag')""")

FEATURES_WIDE_PIVOT_SQL = over_store("SELECT entity_id AS member_id, " + ", ".join(
    f"max(feature_value) FILTER (WHERE feature_name = '{n}') AS {n}" for n, _ in _MEMBER
) + " FROM store WHERE entity_type = 'member' GROUP BY entity_id")

_PROVIDER_QUALITY_VIEW = """w AS (
  SELECT entity_id AS provider_id,
    max(feature_value) FILTER (WHERE feature_name = 'specialty') AS specialty,
    TRY_CAST(max(feature_value) FILTER (WHERE feature_name = 'quality_score_cms') AS DOUBLE) AS quality_score_cms
  FROM store WHERE entity_type = 'provider' GROUP BY entity_id
)"""

SPECIALTY_QUALITY_RANKING_SQL = over_store("""
SELECT specialty, provider_id, quality_score_cms,
  CAST(rank() OVER (PARTITION BY specialty ORDER BY quality_score_cms DESC) AS INTEGER) AS specialty_rank,
  count(*) OVER (PARTITION BY specialty) AS providers_in_specialty
FROM w WHERE specialty IS NOT NULL""", ctes=_PROVIDER_QUALITY_VIEW)

_PROVIDER_SCORE_VIEW = """w AS (
  SELECT entity_id AS provider_id,
    max(feature_value) FILTER (WHERE feature_name = 'specialty') AS specialty,
    TRY_CAST(max(feature_value) FILTER (WHERE feature_name = 'quality_score_cms') AS DECIMAL(38,4)) AS q,
    TRY_CAST(max(feature_value) FILTER (WHERE feature_name = 'claims_denial_rate') AS DECIMAL(38,4)) AS d,
    TRY_CAST(max(feature_value) FILTER (WHERE feature_name = 'readmission_rate') AS DECIMAL(38,4)) AS r,
    TRY_CAST(max(feature_value) FILTER (WHERE feature_name = 'member_attribution_count') AS BIGINT) AS m
  FROM store WHERE entity_type = 'provider' GROUP BY entity_id
)"""

SPECIALTY_SCORECARD_SQL = over_store("""
SELECT specialty, count(*) AS providers,
  CAST(sum(q) AS DOUBLE) / count(q) AS avg_quality,
  CAST(sum(d) AS DOUBLE) / count(d) AS avg_denial_rate,
  CAST(sum(r) AS DOUBLE) / count(r) AS avg_readmission_rate,
  CAST(sum(m) AS BIGINT) AS attributed_members
FROM w GROUP BY specialty""", ctes=_PROVIDER_SCORE_VIEW)

_STORE_CHECK_VIEWS = """c AS (
  SELECT 0 AS v1, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS v2,
    count(*) FILTER (WHERE feature_id IS NULL) AS v3, count(*) FILTER (WHERE entity_id IS NULL) AS v4,
    count(*) FILTER (WHERE feature_name IS NULL) AS v5
  FROM store
), r AS (
  SELECT 1 AS seq, 'columns_present' AS "check", v1 AS violations FROM c
  UNION ALL SELECT 2, 'non_empty', v2 FROM c
  UNION ALL SELECT 3, 'null_feature_id', v3 FROM c
  UNION ALL SELECT 4, 'null_entity_id', v4 FROM c
  UNION ALL SELECT 5, 'null_feature_name', v5 FROM c
)"""

VALIDATE_FEATURE_STORE_SQL = over_store("""
SELECT seq, "check", CAST(violations AS BIGINT) AS violations,
  seq = (SELECT min(seq) FROM r WHERE violations > 0) IS TRUE AS first_failure
FROM r""", ctes=_STORE_CHECK_VIEWS)


def _known_by(as_of: str) -> str:
    from datetime import date, timedelta

    nxt = (date.fromisoformat(as_of) + timedelta(days=1)).isoformat()
    return (f"(SELECT * FROM claim_lines WHERE service_date <= DATE '{as_of}' "
            f"AND received_at < TIMESTAMPTZ '{nxt} 00:00:00+00')")


def point_in_time_feature_store_sql(as_of: str) -> str:
    """The store as of a date from the lines known by then."""
    return feature_store_sql(as_of, _known_by(as_of))


POINT_IN_TIME_FEATURE_STORE_SQL = point_in_time_feature_store_sql("2026-06-09")

FEATURE_CHANGES_BETWEEN_DATES_SQL = f"""
WITH a AS ({feature_store_sql("2025-12-09")}), b AS ({feature_store_sql("2026-06-09")})
SELECT coalesce(a.entity_type, b.entity_type) AS entity_type, coalesce(a.entity_id, b.entity_id) AS entity_id,
  coalesce(a.feature_name, b.feature_name) AS feature_name, a.feature_value AS value_a, b.feature_value AS value_b,
  CASE WHEN a.entity_id IS NULL THEN 'added' WHEN b.entity_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL JOIN b ON a.entity_type = b.entity_type AND a.entity_id = b.entity_id AND a.feature_name = b.feature_name
WHERE a.entity_id IS NULL OR b.entity_id IS NULL OR a.feature_value IS DISTINCT FROM b.feature_value
"""


def _tiers(source: str) -> str:
    return f"""
SELECT member_id, CASE WHEN 100 * below <= 33 * (n - 1) THEN 'low' WHEN 100 * below <= 66 * (n - 1) THEN 'medium'
  ELSE 'high' END AS tier
FROM (SELECT member_id, rank() OVER (ORDER BY t) - 1 AS below, count(*) OVER () AS n
      FROM (SELECT member_id, sum(allowed_amount) AS t FROM {source} GROUP BY member_id))"""


UTILIZATION_TIER_TRANSITIONS_SQL = f"""
WITH a AS ({_tiers(_known_by("2025-12-09"))}), b AS ({_tiers(_known_by("2026-06-09"))})
SELECT a.tier AS tier_a, b.tier AS tier_b, count(*) AS members
FROM a FULL JOIN b ON a.member_id = b.member_id
GROUP BY ALL
"""
