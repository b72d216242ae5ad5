"""Validation gates: each kind of bad input raises for the earliest failing check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claims_factory import claims
from claimsight.operators import validation as V
from claimsight.plans import store as S
from claimsight.schema import CLAIM_COLUMNS
from claimsight.sources.claims import read_claims

GOOD = {
    "claim_id": "C1", "member_id": "M1", "provider_id": "P1", "service_code": "99213",
    "service_date": "2025-07-02", "member_birth_date": "1971-05-12", "provider_specialty": "Primary Care",
    "allowed_amount": "140", "paid_amount": "112.00", "days_supply": "0", "place_of_service": "OFFICE",
    "diagnosis_code": "I10", "procedure_code": "99213", "claim_status": "PAID", "denial_flag": "0",
    "readmission_30d": "0", "adverse_event_flag": "0", "referring_provider_id": "P010",
    "quality_score_cms": "4.5", "risk_score": "1.8", "clinical_appropriateness": "appropriate",
}


def text_rows(spark, changes: list[dict]):
    rows = []
    for ch in changes:
        r = dict(GOOD)
        r.update(ch)
        rows.append(tuple(r[c] for c in CLAIM_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CLAIM_COLUMNS))


def first_failure(df):
    checks = V.text_claim_checks()
    report = V.validation_report(df, checks)
    with pytest.raises(ValueError) as e:
        V.gate(report, checks)
    return str(e.value)


@pytest.mark.parametrize(
    "change,message",
    [
        ({"member_id": None}, "member_id contains null values"),
        ({"claim_id": "NA", "member_id": None}, "claim_id contains null values"),
        ({"service_date": "2026-02-30"}, "service_date or member_birth_date contains invalid dates"),
        ({"member_birth_date": None}, "service_date or member_birth_date contains invalid dates"),
        ({"risk_score": "abc"}, "risk_score contains non-numeric values"),
        ({"risk_score": "NaN"}, "risk_score contains non-numeric values"),
        ({"risk_score": None}, "risk_score contains non-numeric values"),
        ({"allowed_amount": "-0.01"}, "allowed_amount cannot be negative"),
        ({"allowed_amount": "-0.01", "days_supply": "1.2.3"}, "days_supply contains non-numeric values"),
    ],
)
def test_text_gate_names_first_failure(spark, change, message):
    assert first_failure(text_rows(spark, [{}, change])) == message


def test_text_gate_passes_odd_but_valid_rows(spark):
    df = text_rows(spark, [{}, {"allowed_amount": "0"}, {"paid_amount": "-5"}, {"days_supply": "-30"},
                           {"denial_flag": "2"}, {"claim_id": "C1"}, {"allowed_amount": "-0.00"}])
    checks = V.text_claim_checks()
    V.gate(V.validation_report(df, checks), checks)


def test_empty_and_missing_columns(spark):
    empty = text_rows(spark, [{}]).where(F.lit(False))
    assert first_failure(empty) == "claims data is empty"
    with pytest.raises(ValueError) as e:
        V.require_columns(text_rows(spark, [{}]).drop("risk_score", "days_supply"))
    assert str(e.value) == "claims is missing required columns: ['days_supply', 'risk_score']"


def test_unsupported_format(spark):
    with pytest.raises(ValueError) as e:
        read_claims(spark, "/data/claims.json")
    assert ".csv" in str(e.value) and ".parquet" in str(e.value)


def test_typed_gate_stops_the_build_before_writing(spark, out_dir):
    bad = claims(spark, [{}, {"allowed_amount": -1}])
    with pytest.raises(ValueError, match="allowed_amount cannot be negative"):
        S.publish_feature_store(bad, out_dir)
    import os
    assert not os.path.exists(os.path.join(out_dir, "features"))


def test_feature_store_gate(spark):
    rows = spark.createDataFrame([("id", "e", "member", "age", "1", "2026-06-09")],
                                 "feature_id string, entity_id string, entity_type string, feature_name string, "
                                 "feature_value string, as_of_date string")
    V.feature_store_gate(rows)
    with pytest.raises(ValueError, match="missing required columns"):
        V.feature_store_gate(rows.drop("feature_value"))
    with pytest.raises(ValueError, match="empty"):
        V.feature_store_gate(rows.where(F.lit(False)))
    with pytest.raises(ValueError, match="identifiers cannot be null"):
        V.feature_store_gate(rows.withColumn("entity_id", F.lit(None).cast("string")))
    report = {r["check"]: (r["violations"], r["first_failure"]) for r in
              V.feature_store_report(rows.withColumn("feature_name", F.lit(None).cast("string"))).collect()}
    assert report["null_feature_name"] == (1, True) and report["non_empty"] == (0, False)
