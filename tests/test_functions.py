"""Column helpers: exact rounding, text rendering, row keys, predicates and parsing."""

from __future__ import annotations

import hashlib
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from claimsight.functions import claims as C
from claimsight.functions import text as X
from claimsight.functions.numeric import round_ratio


def _one(spark, expr, schema="x string"):
    return spark.createDataFrame([(None,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "num,den",
    [(1, 32), (139005, 100000), (-139005, 100000), (5, 10000 * 2), (7, 3), (-7, 3), (0, 5), (123456789012, 7),
     (1, 3), (2, 3), (15, 100000), (25, 100000), (-25, 100000), (10**15 + 5, 10**4 * 2)],
)
def test_round_ratio_is_exact_half_even(spark, num, den):
    expected = float((Decimal(num) / Decimal(den)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN))
    got = spark.createDataFrame([(num, den)], "n long, d long").select(round_ratio(F.col("n"), F.col("d"))).first()[0]
    assert got == expected


def test_round_ratio_of_decimals_and_zero_denominator(spark):
    df = spark.createDataFrame([(Decimal("2.78010"), 2), (Decimal("1.00"), 0)], "n decimal(18,5), d int")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [1.39, None]


@pytest.mark.parametrize(
    "value,text",
    [(30.0, "30.0"), (0.0005, "0.0005"), (-0.7106, "-0.7106"), (12345678.5, "12345678.5"), (100.0, "100.0"),
     (-0.0, "0.0"), (0.25, "0.25"), (1e12, "1000000000000.0")],
)
def test_double_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(X.double_text(F.col("x"))).first()[0] == text


def test_feature_id_example(spark):
    df = spark.createDataFrame([("M001", "member", "age", "2026-06-09")], "a string, b string, c string, d string")
    got = df.select(X.feature_id(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert got == "ab7a7b891483bb5d5f08545ea75ff66f"
    assert got == hashlib.sha256("M001|member|age|2026-06-09".encode()).hexdigest()[:32]


@pytest.mark.parametrize(
    "birth,age",
    [("2025-06-09", 0), ("2026-12-01", 0), ("1971-05-12", 55), ("2024-06-09", 1), ("1900-01-01", 126),
     ("2027-06-10", -1)],
)
def test_age_truncates_day_count(spark, birth, age):
    # Not calendar age: two calendar years of 730 days are 1.998 years of 365.25 days.
    df = spark.createDataFrame([(birth,)], "b string").select(F.col("b").cast("date").alias("b"))
    assert df.select(C.age_years(F.col("b"), "2026-06-09")).first()[0] == age


@pytest.mark.parametrize(
    "code,category",
    [("99213", "evaluation_management"), ("93000", "therapy"), ("j1815", "procedure"), ("08000", "procedure"),
     ("80053", "laboratory"), ("70551", "radiology"), ("J1815", "pharmacy"), ("27447", "procedure"),
     (" 99213", "procedure")],
)
def test_service_category(spark, code, category):
    df = spark.createDataFrame([(code,)], "c string")
    assert df.select(C.service_category(F.col("c"))).first()[0] == category


def test_chronic_specialist_er_predicates(spark):
    rows = [("E11.9", "Cardiology", "ER"), ("e11", "cardiology", "er"), (None, None, None), ("I10", " Radiology", "ER ")]
    df = spark.createDataFrame(rows, "d string, s string, p string")
    got = [tuple(r) for r in df.select(C.is_chronic(F.col("d")), C.is_specialist(F.col("s")), C.is_er(F.col("p"))).collect()]
    assert got == [(True, True, True), (False, False, False), (False, False, False), (True, False, False)]


def test_missing_tokens_numbers_and_dates(spark):
    rows = [("NA",), ("140",), ("-0.5",), ("1.2.3",), ("abc",), ("NaN",), (" 1",), ("1.",), (None,), ("",)]
    df = spark.createDataFrame(rows, "x string")
    got = [r[0] for r in df.select(X.is_plain_number(F.col("x"))).collect()]
    assert got == [False, True, True, False, False, False, False, False, False, False]
    dates = [("2025-02-30",), ("2024-02-29",), ("unknown",), ("2025-2-3",), ("N/A",), (None,), ("2025-12-31",)]
    df = spark.createDataFrame(dates, "x string")
    got = [r[0] for r in df.select(X.is_iso_date(F.col("x"))).collect()]
    assert got == [False, True, False, False, False, False, True]


def test_birth_text_with_time_of_day(spark):
    rows = [("1980-05-01",), ("1980-05-01T00:00:00",), ("1980-05-01 12:30",), ("1980-13-01",), ("",), ("05/01/1980",)]
    df = spark.createDataFrame(rows, "x string")
    got = [r[0] for r in df.select(X.parse_iso_date_prefix(F.col("x")).cast("string")).collect()]
    assert got == ["1980-05-01", "1980-05-01", "1980-05-01", None, None, None]


def test_ratios_round_half_to_even_near_and_far_from_ties(spark):
    pairs = [(n * s, d) for n in (0, 1, 3, 5, 7, 12345, 138005, 138015, 99999999999) for s in (1, -1) for d in (3, 7, 11, 20000, 100000, -20000)]
    pairs += [(10**17 + 5, 10**5), (1, 0), (None, 3), (3, None)]
    got = spark.createDataFrame(pairs, "n bigint, d bigint").select("n", "d", round_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for n, d, r in got:
        expected = None if n is None or not d else float(round(Fraction(n, d) * 10000)) / 10000
        assert str(r) == str(expected), (n, d)
