"""Small claim tables built inside tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimsight.schema import CLAIM_COLUMNS, TYPED_CLAIM_SCHEMA
from pyspark.sql import types as T

DEFAULTS = {
    "claim_id": "C1",
    "member_id": "M1",
    "provider_id": "P1",
    "service_code": "99213",
    "service_date": dt.date(2026, 1, 15),
    "member_birth_date": dt.date(1980, 1, 1),
    "provider_specialty": "Primary Care",
    "allowed_amount": Decimal("100.00"),
    "paid_amount": Decimal("80.00"),
    "days_supply": 0,
    "place_of_service": "OFFICE",
    "diagnosis_code": "Z00.00",
    "procedure_code": "99213",
    "claim_status": "PAID",
    "denial_flag": 0,
    "readmission_30d": 0,
    "adverse_event_flag": 0,
    "referring_provider_id": None,
    "quality_score_cms": Decimal("4.0000"),
    "risk_score": Decimal("1.0000"),
    "clinical_appropriateness": "appropriate",
}

LINE_SCHEMA = T.StructType(
    TYPED_CLAIM_SCHEMA.fields
    + [T.StructField("line_no", T.IntegerType()), T.StructField("received_at", T.TimestampType()),
       T.StructField("source_batch", T.StringType())]
)


def _dec(v, scale):
    if v is None or isinstance(v, Decimal):
        return v
    return Decimal(str(v)).quantize(Decimal(1).scaleb(-scale))


def claims(spark, rows: list[dict]):
    """Typed claim lines: every row starts from DEFAULTS, then its own values."""
    data = []
    for i, r in enumerate(rows):
        full = dict(DEFAULTS)
        full.update(r)
        full["claim_id"] = r.get("claim_id", f"C{i:04d}")
        for c, s in (("allowed_amount", 2), ("paid_amount", 2), ("quality_score_cms", 4), ("risk_score", 4)):
            full[c] = _dec(full[c], s)
        for c in ("service_date", "member_birth_date"):
            if isinstance(full[c], str):
                full[c] = dt.date.fromisoformat(full[c])
        line = [full[c] for c in CLAIM_COLUMNS]
        line += [r.get("line_no", 1), r.get("received_at", dt.datetime(2026, 2, 1, 12, 0)), r.get("source_batch", "b1")]
        data.append(line)
    return spark.createDataFrame(data, LINE_SCHEMA)
