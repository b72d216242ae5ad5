"""Plain-SQL statements of the data-quality, dedup, validation and summary queries."""

from __future__ import annotations

from claimsight.plans.queries import MEMBER_SUMMARY_SQL, PROVIDER_SUMMARY_SQL, SERVICE_SUMMARY_SQL
from claimsight.schema import CLAIM_COLUMNS, KEY_COLUMNS, MISSING_TOKENS, NUMERIC_COLUMNS

LINE_COLUMNS = CLAIM_COLUMNS + ["line_no", "received_at", "source_batch"]
PARTNER_COLUMNS = ["record_id"] + CLAIM_COLUMNS + ["extracted_at"]
PARTNER_DOUBLES = ["allowed_amount", "paid_amount", "days_supply", "denial_flag", "quality_score_cms", "risk_score"]
GROUP_COLUMNS = CLAIM_COLUMNS + ["line_no"]


def _isnan(c: str) -> str:
    # Compared as text: DuckDB's isnan() misses some NaN bit patterns read from Parquet.
    return f"(lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"


def _metrics_sql(table: str, columns: list[str], doubles: list[str], group: str | None = None) -> str:
    def nullish(c):
        return f"({c} IS NULL OR {_isnan(c)})" if c in doubles else f"({c} IS NULL)"

    def present(c):
        return f"CASE WHEN NOT {_isnan(c)} THEN {c} END" if c in doubles else c

    null_cells = " + ".join(f"count(*) FILTER (WHERE {nullish(c)})" for c in columns)
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    metrics = [
        ("row_count", "n"), ("claim_id_unique_count", "c1"), ("member_id_unique_count", "c2"),
        ("provider_id_unique_count", "c3"), ("service_code_unique_count", "c4"),
        ("duplicate_claim_id_count", "n - c1 - has_null"), ("null_cell_count", "nulls"),
        ("denial_rate", "dr"), ("readmission_rate", "rr"),
    ]
    union = "\nUNION ALL ".join(f"SELECT {g}'{m}' AS metric, CAST({e} AS DOUBLE) AS value FROM a" for m, e in metrics)
    return f"""
WITH a AS (
  SELECT {g}count(*) AS n, count(DISTINCT claim_id) AS c1, count(DISTINCT member_id) AS c2,
    count(DISTINCT provider_id) AS c3, count(DISTINCT service_code) AS c4,
    max(CASE WHEN claim_id IS NULL THEN 1 ELSE 0 END) AS has_null,
    {null_cells} AS nulls,
    CAST(sum({present('denial_flag')}) AS DOUBLE) / count({present('denial_flag')}) AS dr,
    CAST(sum({present('readmission_30d')}) AS DOUBLE) / count({present('readmission_30d')}) AS rr
  FROM {table} {by}
)
{union}
"""


CLAIMS_QUALITY_METRICS_SQL = _metrics_sql("claim_lines", LINE_COLUMNS, [])
QUALITY_METRICS_BY_BATCH_SQL = _metrics_sql("claim_lines", LINE_COLUMNS, [], group="source_batch")
PARTNER_QUALITY_METRICS_SQL = _metrics_sql("partner_claim_extract", PARTNER_COLUMNS, PARTNER_DOUBLES)

NULL_CELLS_BY_COLUMN_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_cells, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS null_share FROM claim_lines"
    for c in LINE_COLUMNS
)

DUPLICATE_CLAIM_IDS_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM claim_lines GROUP BY ALL)
SELECT claim_id, CAST(sum(copies) AS BIGINT) AS occurrences, count(DISTINCT line_no) AS distinct_lines,
  CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats
FROM g WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING sum(copies) > 1
"""

_PARTITION = ", ".join(GROUP_COLUMNS)
DEDUP_CLAIM_LINES_SQL = f"""
SELECT {", ".join(GROUP_COLUMNS)}, received_at, source_batch, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY {_PARTITION} ORDER BY received_at, source_batch) AS rn,
    count(*) OVER (PARTITION BY {_PARTITION}) AS copies
  FROM claim_lines
) WHERE rn = 1
"""

REFERRAL_PAIR_COUNTS_SQL = """
SELECT referring_provider_id, provider_id, count(*) AS claim_lines, count(DISTINCT member_id) AS members,
  CAST(sum(allowed_amount) AS DECIMAL(28,2)) AS allowed_total, referring_provider_id = provider_id AS self_referral
FROM claim_lines WHERE referring_provider_id IS NOT NULL GROUP BY referring_provider_id, provider_id
"""

MEMBER_SUMMARY_DUCKDB_SQL = MEMBER_SUMMARY_SQL.replace("{claims}", "claim_lines")
PROVIDER_SUMMARY_DUCKDB_SQL = PROVIDER_SUMMARY_SQL.replace("{claims}", "claim_lines")
SERVICE_SUMMARY_DUCKDB_SQL = SERVICE_SUMMARY_SQL.replace("{claims}", "claim_lines")

# --------------------------------------------------------------------------
# Validation of raw claim lines held as text
# --------------------------------------------------------------------------

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def _number_bad(c: str) -> str:
    return f"({_missing(c)} OR NOT regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?'))"


def _date_ok(c: str) -> str:
    return (f"(NOT {_missing(c)} AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)")


TEXT_CHECKS = (
    [(f"null_{c}", f"{c} contains null values", _missing(c)) for c in KEY_COLUMNS]
    + [("invalid_dates", "service_date or member_birth_date contains invalid dates",
        f"NOT ({_date_ok('service_date')} AND {_date_ok('member_birth_date')})")]
    + [(f"non_numeric_{c}", f"{c} contains non-numeric values", _number_bad(c)) for c in NUMERIC_COLUMNS]
    + [("negative_allowed_amount", "allowed_amount cannot be negative",
        f"(NOT {_number_bad('allowed_amount')} AND TRY_CAST(allowed_amount AS DECIMAL(38,10)) < 0)")]
)


def _report_sql(table: str, checks) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {p}) AS v{i}" for i, (_, _, p) in enumerate(checks, start=2))
    rows = [f"SELECT 1 AS seq, 'non_empty' AS \"check\", CASE WHEN n = 0 THEN 1 ELSE 0 END AS violations FROM c"]
    rows += [f"SELECT {i}, '{name}', v{i} FROM c" for i, (name, _, _) in enumerate(checks, start=2)]
    union = "\n  UNION ALL ".join(rows)
    return f"""
WITH c AS (SELECT count(*) AS n, {counts} FROM {table}),
r AS (
  {union}
)
SELECT CAST(seq AS INTEGER) AS seq, "check", CAST(violations AS BIGINT) AS violations,
  coalesce(seq = (SELECT min(seq) FROM r WHERE violations > 0), false) AS first_failure
FROM r
"""


CLAIMS_VALIDATION_REPORT_SQL = _report_sql("claim_file_rows", TEXT_CHECKS)


def _first_rule(checks) -> str:
    return "CASE " + " ".join(f"WHEN {p} THEN '{name}'" for name, _, p in checks) + " END"


CLAIM_LINE_VIOLATIONS_SQL = f"""
SELECT source_file, file_line, rule, rules_broken FROM (
  SELECT source_file, file_line, {_first_rule(TEXT_CHECKS)} AS rule,
    CAST({" + ".join(f"CASE WHEN {p} THEN 1 ELSE 0 END" for _, _, p in TEXT_CHECKS)} AS INTEGER) AS rules_broken
  FROM claim_file_rows
) WHERE rules_broken > 0
"""

_FILE_ERROR = "CASE " + " ".join(
    f"WHEN count(*) FILTER (WHERE {p}) > 0 THEN '{msg}'" for _, msg, p in TEXT_CHECKS
) + " END"

INGEST_CLAIM_FILES_SQL = f"""
SELECT source_file, count(*) AS rows, CASE WHEN ({_FILE_ERROR}) IS NULL THEN 'landed' ELSE 'rejected' END AS status,
  {_FILE_ERROR} AS error
FROM claim_file_rows GROUP BY source_file
"""


def _typed(c: str, kind: str) -> str:
    clean = f"CASE WHEN {_missing(c)} THEN NULL ELSE {c} END"
    if kind == "date":
        return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
    if kind == "text":
        return clean
    return f"TRY_CAST(TRY_CAST({clean} AS DECIMAL(38,10)) AS {kind})"


_KINDS = {
    "service_date": "date", "member_birth_date": "date",
    "allowed_amount": "DECIMAL(18,2)", "paid_amount": "DECIMAL(18,2)",
    "days_supply": "INTEGER", "denial_flag": "INTEGER", "readmission_30d": "INTEGER", "adverse_event_flag": "INTEGER",
    "quality_score_cms": "DECIMAL(9,4)", "risk_score": "DECIMAL(9,4)",
}

CLAIMS_TEXT_TO_TYPED_SQL = f"""
SELECT source_file, file_line, {", ".join(f"{_typed(c, _KINDS.get(c, 'text'))} AS {c}" for c in CLAIM_COLUMNS)}
FROM claim_file_rows
WHERE source_file IN (SELECT source_file FROM ({INGEST_CLAIM_FILES_SQL}) WHERE status = 'landed')
"""

# --------------------------------------------------------------------------
# Partner extract, judged on stored types
# --------------------------------------------------------------------------


def _bad_number(c: str) -> str:
    if c in PARTNER_DOUBLES:
        return f"({c} IS NULL OR {_isnan(c)} OR isinf({c}))"
    return f"({c} IS NULL)"


_BIRTH_OK = ("(member_birth_date IS NOT NULL AND regexp_full_match(member_birth_date, "
             "'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?') AND regexp_full_match(substr(member_birth_date, 1, 10), "
             "'[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(substr(member_birth_date, 1, 10), '%Y-%m-%d') IS NOT NULL)")

PARTNER_CHECKS = (
    [(f"null_{c}", f"{c} contains null values", f"({c} IS NULL)") for c in KEY_COLUMNS]
    + [("invalid_dates", "service_date or member_birth_date contains invalid dates",
        f"(service_date IS NULL OR NOT {_BIRTH_OK})")]
    + [(f"non_numeric_{c}", f"{c} contains non-numeric values", _bad_number(c)) for c in NUMERIC_COLUMNS]
    + [("negative_allowed_amount", "allowed_amount cannot be negative", "coalesce(allowed_amount < 0, false)")]
)

PARTNER_EXTRACT_GATE_SQL = _report_sql("partner_claim_extract", PARTNER_CHECKS)

QUARANTINE_PARTNER_ROWS_SQL = f"""
SELECT record_id, CASE WHEN rule IS NULL THEN 'valid' ELSE 'quarantined' END AS status, rule FROM (
  SELECT record_id, {_first_rule(PARTNER_CHECKS)} AS rule FROM partner_claim_extract
)
"""
