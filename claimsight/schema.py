"""Column contract for claims and the feature store.

Claims arrive with 21 required columns. Extra columns are allowed and kept.
Identifiers and codes are always text, dates are dates, money is an exact
decimal and counts and flags are integers, so sums never depend on the order
in which Spark combines partitions.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 required claim columns, in their canonical order.
CLAIM_COLUMNS = [
    "claim_id",
    "member_id",
    "provider_id",
    "service_code",
    "service_date",
    "member_birth_date",
    "provider_specialty",
    "allowed_amount",
    "paid_amount",
    "days_supply",
    "place_of_service",
    "diagnosis_code",
    "procedure_code",
    "claim_status",
    "denial_flag",
    "readmission_30d",
    "adverse_event_flag",
    "referring_provider_id",
    "quality_score_cms",
    "risk_score",
    "clinical_appropriateness",
]

# Keys that must never be missing, in check order.
KEY_COLUMNS = ["claim_id", "member_id", "provider_id", "service_code"]

DATE_COLUMNS = ["service_date", "member_birth_date"]

# Columns that must hold numbers, in check order.
NUMERIC_COLUMNS = [
    "allowed_amount",
    "paid_amount",
    "days_supply",
    "denial_flag",
    "readmission_30d",
    "adverse_event_flag",
    "quality_score_cms",
    "risk_score",
]

# Landed type of every typed claim column.
CLAIM_TYPES = {
    "claim_id": T.StringType(),
    "member_id": T.StringType(),
    "provider_id": T.StringType(),
    "service_code": T.StringType(),
    "service_date": T.DateType(),
    "member_birth_date": T.DateType(),
    "provider_specialty": T.StringType(),
    "allowed_amount": T.DecimalType(18, 2),
    "paid_amount": T.DecimalType(18, 2),
    "days_supply": T.IntegerType(),
    "place_of_service": T.StringType(),
    "diagnosis_code": T.StringType(),
    "procedure_code": T.StringType(),
    "claim_status": T.StringType(),
    "denial_flag": T.IntegerType(),
    "readmission_30d": T.IntegerType(),
    "adverse_event_flag": T.IntegerType(),
    "referring_provider_id": T.StringType(),
    "quality_score_cms": T.DecimalType(9, 4),
    "risk_score": T.DecimalType(9, 4),
    "clinical_appropriateness": T.StringType(),
}

TYPED_CLAIM_SCHEMA = T.StructType(
    [T.StructField(name, CLAIM_TYPES[name], True) for name in CLAIM_COLUMNS]
)

# Text tokens that a CSV reader of claim files treats as a missing value,
# besides a null field. These are the default null markers of the pandas CSV
# reader that claim files were historically read with.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# The long feature store and its lineage table; every column is text.
FEATURE_COLUMNS = [
    "feature_id",
    "entity_id",
    "entity_type",
    "feature_name",
    "feature_value",
    "as_of_date",
]
FEATURE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEATURE_COLUMNS])

LINEAGE_COLUMNS = ["feature_id", "data_source", "calculation_sql", "last_updated"]
LINEAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LINEAGE_COLUMNS])
# A multi-date store has one record per date and entity, and so has its lineage. Feature ids follow from them.
_PART = "as_of_date string, entity_type string"
RECORD_SCHEMAS = {
    "features": f"entity_id string, features array<struct<feature_name: string, feature_value: string>>, {_PART}",
    "lineage": f"entity_id string, feature_names array<string>, data_source string, calculation_sql string, last_updated string, {_PART}",
}

ENTITY_TYPES = ["member", "provider", "service_line"]

DEFAULT_AS_OF = "2026-06-09"
