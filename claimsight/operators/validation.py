"""Validation of claims and of the feature store.

Every rule is a per-line predicate. A report is one aggregation that counts
violations of all rules at once, so a delivery is judged in a single pass;
the gate reads that small report and raises for the first failing check, in
the fixed check order. The same predicates give line-level quarantine
(first rule broken per line) and per-file verdicts (first rule failing per
file).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.functions.text import is_iso_date, is_missing, is_negative_number, is_plain_number, parse_iso_date_prefix
from claimsight.schema import CLAIM_COLUMNS, FEATURE_COLUMNS, KEY_COLUMNS, NUMERIC_COLUMNS


@dataclass(frozen=True)
class Check:
    name: str
    message: str
    violated: Column | None  # per-line predicate; None for table-level checks


NON_EMPTY = "non_empty"
EMPTY_MESSAGE = "claims data is empty"


def _claim_checks(key_missing, dates_invalid, number_invalid, negative_amount) -> list[Check]:
    checks = [Check(NON_EMPTY, EMPTY_MESSAGE, None)]
    for col in KEY_COLUMNS:
        checks.append(Check(f"null_{col}", f"{col} contains null values", key_missing(col)))
    checks.append(Check("invalid_dates", "service_date or member_birth_date contains invalid dates", dates_invalid()))
    for col in NUMERIC_COLUMNS:
        checks.append(Check(f"non_numeric_{col}", f"{col} contains non-numeric values", number_invalid(col)))
    checks.append(Check("negative_allowed_amount", "allowed_amount cannot be negative", negative_amount()))
    return checks


def text_claim_checks() -> list[Check]:
    """Rules for claim lines held as text (raw claim files)."""
    def key_missing(c):
        return is_missing(F.col(c))

    def dates_invalid():
        return ~(is_iso_date(F.col("service_date")) & is_iso_date(F.col("member_birth_date")))

    def number_invalid(c):
        return ~is_plain_number(F.col(c))

    def negative_amount():
        return is_negative_number(F.col("allowed_amount"))

    return _claim_checks(key_missing, dates_invalid, number_invalid, negative_amount)


def _non_finite(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return c.isNull()


def typed_claim_checks(schema: T.StructType) -> list[Check]:
    """Rules for typed claims (landed tables and partner extracts) on their stored types.

    Keys are missing when null. A date column is invalid when null; a text
    birth date must be ``yyyy-MM-dd`` naming a real day, optionally followed
    by a time of day. Numbers are invalid when null, NaN or infinite, and the
    allowed amount must not be below zero (negative zero is not).
    """
    types = {f.name: f.dataType for f in schema.fields}

    def key_missing(c):
        return F.col(c).isNull()

    def date_invalid(c):
        if isinstance(types.get(c), T.StringType):
            return parse_iso_date_prefix(F.col(c)).isNull()
        return F.col(c).isNull()

    def dates_invalid():
        return date_invalid("service_date") | date_invalid("member_birth_date")

    def number_invalid(c):
        return _non_finite(F.col(c), types.get(c))

    def negative_amount():
        return F.coalesce(F.col("allowed_amount") < 0, F.lit(False))

    return _claim_checks(key_missing, dates_invalid, number_invalid, negative_amount)


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required columns absent from ``df`` (case-sensitive), sorted."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, required: list[str] = CLAIM_COLUMNS, dataset: str = "claims") -> None:
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"{dataset} is missing required columns: {missing}")


def _report_from_counts(counts: DataFrame, checks: list[Check], group_cols: list[str]) -> DataFrame:
    entries = []
    for seq, chk in enumerate(checks, start=1):
        entries.append(
            F.struct(F.lit(seq).alias("seq"), F.lit(chk.name).alias("check"), F.col(f"_v{seq}").alias("violations"))
        )
    first = None
    for seq in range(len(checks), 0, -1):
        first = F.when(F.col(f"_v{seq}") > 0, F.lit(seq)) if first is None else F.when(F.col(f"_v{seq}") > 0, F.lit(seq)).otherwise(first)
    rows = counts.select(*group_cols, first.alias("_first"), F.explode(F.array(*entries)).alias("_e"))
    return rows.select(
        *group_cols,
        F.col("_e.seq").cast("int").alias("seq"),
        F.col("_e.check").alias("check"),
        F.col("_e.violations").cast("bigint").alias("violations"),
        F.coalesce(F.col("_e.seq") == F.col("_first"), F.lit(False)).alias("first_failure"),
    )


def violation_aggs(checks: list[Check]) -> list[Column]:
    """Aggregate columns counting each check's violations (``_v1`` ...) and rows (``_rows``)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for seq, chk in enumerate(checks, start=1):
        if chk.violated is None:
            aggs.append(F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(f"_v{seq}"))
        else:
            aggs.append(F.count_if(chk.violated).alias(f"_v{seq}"))
    return aggs


def add_up_counts(parts: DataFrame, checks: list[Check]) -> DataFrame:
    """The :func:`violation_aggs` of a whole table from those of its groups."""
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    empty = F.when(total("_rows") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return parts.agg(total("_rows").alias("_rows"), *[
        (empty if check.violated is None else total(f"_v{seq}")).alias(f"_v{seq}") for seq, check in enumerate(checks, start=1)])


def report_from_counts(counts: DataFrame, checks: list[Check]) -> DataFrame:
    """The report from a one-row frame holding :func:`violation_aggs` columns."""
    return _report_from_counts(counts, checks, [])


def _violation_counts(df: DataFrame, checks: list[Check], group_cols: list[str]) -> DataFrame:
    aggs = violation_aggs(checks)
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def validation_report(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per check: ``seq, check, violations, first_failure``."""
    return _report_from_counts(_violation_counts(df, checks, []), checks, [])


def report_by(df: DataFrame, checks: list[Check], group_cols: list[str]) -> DataFrame:
    """The validation report computed separately for every group (e.g. per file)."""
    return _report_from_counts(_violation_counts(df, checks, group_cols), checks, group_cols)


def first_error(df: DataFrame, checks: list[Check], group_cols: list[str]) -> DataFrame:
    """Per group: ``rows`` and ``error`` = message of the first failing check, or null."""
    counts = _violation_counts(df, checks, group_cols)
    err = None
    for seq in range(len(checks), 0, -1):
        cond = F.col(f"_v{seq}") > 0
        msg = F.lit(checks[seq - 1].message)
        err = F.when(cond, msg) if err is None else F.when(cond, msg).otherwise(err)
    return counts.select(*group_cols, F.col("_rows").cast("bigint").alias("rows"), err.alias("error"))


def gate(report: DataFrame, checks: list[Check]) -> None:
    """Raise ``ValueError`` naming the first failing check of a report."""
    failing = [r for r in report.where("first_failure").collect()]
    if failing:
        name = failing[0]["check"]
        message = {c.name: c.message for c in checks}[name]
        raise ValueError(message)


def line_violations(df: DataFrame, checks: list[Check], keep: list[str]) -> DataFrame:
    """Every line breaking at least one line check: ``keep``, ``rule``, ``rules_broken``."""
    line_checks = [c for c in checks if c.violated is not None]
    rule = None
    for chk in reversed(line_checks):
        rule = F.when(chk.violated, F.lit(chk.name)) if rule is None else F.when(chk.violated, F.lit(chk.name)).otherwise(rule)
    broken = sum((F.when(c.violated, 1).otherwise(0) for c in line_checks), F.lit(0))
    annotated = df.select(*[F.col(c) for c in keep], rule.alias("rule"), broken.cast("int").alias("rules_broken"))
    return annotated.where(F.col("rules_broken") > 0)


def first_rule(checks: list[Check]) -> Column:
    """Name of the first line check a row breaks, or null."""
    rule = None
    for chk in reversed([c for c in checks if c.violated is not None]):
        rule = F.when(chk.violated, F.lit(chk.name)) if rule is None else F.when(chk.violated, F.lit(chk.name)).otherwise(rule)
    return rule


# --------------------------------------------------------------------------
# Feature store gate
# --------------------------------------------------------------------------

FEATURE_MESSAGES = {
    "columns_present": "features table is missing required columns",
    "non_empty": "features table is empty",
    "null_feature_id": "feature identifiers cannot be null",
    "null_entity_id": "feature identifiers cannot be null",
    "null_feature_name": "feature identifiers cannot be null",
}


def feature_store_report(features: DataFrame) -> DataFrame:
    """Five checks on the long feature table: columns, non-empty, null identifiers."""
    missing = len(missing_columns(features, FEATURE_COLUMNS))
    present = set(features.columns)

    def nulls(c):
        return F.count_if(F.col(c).isNull()) if c in present else F.lit(0).cast("bigint")

    counts = features.agg(
        F.lit(missing).cast("bigint").alias("_v1"),
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("bigint").alias("_v2"),
        nulls("feature_id").alias("_v3"),
        nulls("entity_id").alias("_v4"),
        nulls("feature_name").alias("_v5"),
    )
    checks = [Check(n, m, None) for n, m in FEATURE_MESSAGES.items()]
    return _report_from_counts(counts, checks, [])


def feature_store_gate(features: DataFrame) -> None:
    report = feature_store_report(features)
    failing = report.where("first_failure").collect()
    if failing:
        raise ValueError(FEATURE_MESSAGES[failing[0]["check"]])


__all__ = [
    "Check",
    "text_claim_checks",
    "typed_claim_checks",
    "validation_report",
    "report_by",
    "first_error",
    "gate",
    "line_violations",
    "feature_store_report",
    "feature_store_gate",
    "require_columns",
]
