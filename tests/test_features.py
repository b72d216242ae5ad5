"""Feature semantics on small made-up claim tables, including odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from claims_factory import claims
from claimsight.operators.population import value_ranks
from claimsight.plans import features as FT
from claimsight.plans import store as S

AS_OF = "2026-06-09"


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_member_age_takes_earliest_birth_and_clamps_future_births(spark):
    df = claims(spark, [
        {"member_id": "A", "member_birth_date": "1971-05-12"},
        {"member_id": "A", "member_birth_date": "1980-01-01"},
        {"member_id": "B", "member_birth_date": "2026-12-01"},
        {"member_id": "C", "member_birth_date": "2025-06-09"},
    ])
    got = by_key(FT.member_age(df, AS_OF), "member_id")
    assert {k: v["age"] for k, v in got.items()} == {"A": 55, "B": 0, "C": 0}


def test_chronic_counts_claims_not_conditions(spark):
    codes = ["E11.9", "E11.9", "E10.9", "e11", None]
    df = claims(spark, [{"diagnosis_code": c} for c in codes])
    row = FT.member_features(df, AS_OF).first()
    assert row["chronic_condition_count"] == 2


def test_supply_mean_and_adherence(spark):
    df = claims(spark, [{"days_supply": d} for d in (30, 0, -30)])
    row = FT.member_features(df, AS_OF).first()
    assert (row["days_supply_avg"], row["medication_adherence"]) == (0.0, 0.0822)
    df = claims(spark, [{"days_supply": 400}])
    assert FT.member_features(df, AS_OF).first()["medication_adherence"] == 1.0


def test_specialist_share_rounds_half_to_even(spark):
    rows = [{"provider_specialty": "Cardiology"}] + [{"provider_specialty": None}] * 31
    assert FT.member_features(claims(spark, rows), AS_OF).first()["specialist_usage"] == 0.0312


@pytest.mark.parametrize(
    "rows,trend",
    [
        ([{"service_date": "2025-07-01", "allowed_amount": 100}], 0.0),
        ([{"service_date": "2026-01-01", "allowed_amount": 100}], 0.0),
        ([{"service_date": "2025-07-01", "allowed_amount": 0}, {"service_date": "2026-01-01", "allowed_amount": 5}], 0.0),
        ([{"service_date": "2025-07-01", "allowed_amount": 100}, {"service_date": "2026-01-01", "allowed_amount": 0}], -1.0),
        ([{"service_date": "2025-06-09", "allowed_amount": 100}, {"service_date": "2025-12-09", "allowed_amount": 150},
          {"service_date": "2025-06-08", "allowed_amount": 999}], 0.5),
        ([{"service_date": "2025-07-01", "allowed_amount": 100}, {"service_date": "2027-01-01", "allowed_amount": 300}], 2.0),
    ],
)
def test_cost_trend_periods(spark, rows, trend):
    assert FT.member_features(claims(spark, rows), AS_OF).first()["cost_trend_12m"] == trend


def test_trend_month_subtraction_clamps_to_month_end(spark):
    rows = [{"service_date": "2026-02-28", "allowed_amount": 200}, {"service_date": "2026-02-27", "allowed_amount": 100}]
    row = FT.member_cost_trend(claims(spark, rows), "2026-08-31").first()
    assert (str(row["recent_allowed"]), str(row["prior_allowed"])) == ("200.00", "100.00")


def test_tiers_single_member_and_equal_totals_are_low(spark):
    one = claims(spark, [{"member_id": "A"}])
    assert [r["utilization_tier"] for r in FT.member_utilization_tier(one).collect()] == ["low"]
    same = claims(spark, [{"member_id": m} for m in "ABCDE"])
    assert {r["utilization_tier"] for r in FT.member_utilization_tier(same).collect()} == {"low"}


def test_modes_break_ties_by_code_point_and_keep_all_null_entities(spark):
    df = claims(spark, [
        {"provider_id": "P1", "provider_specialty": "b"}, {"provider_id": "P1", "provider_specialty": "a"},
        {"provider_id": "P1", "provider_specialty": None}, {"provider_id": "P1", "provider_specialty": None},
        {"provider_id": "P2", "provider_specialty": None},
        {"provider_id": "P3", "provider_specialty": "Z"}, {"provider_id": "P3", "provider_specialty": "a"},
        {"provider_id": "P3", "provider_specialty": "é"}, {"provider_id": "P3", "provider_specialty": "é"},
    ])
    got = by_key(FT.provider_specialty(df), "provider_id")
    assert {k: (v["specialty"], v["specialty_rows"]) for k, v in got.items()} == {
        "P1": ("a", 1), "P2": (None, 0), "P3": ("é", 2)}
    assert by_key(FT.provider_features(df), "provider_id")["P2"]["specialty"] is None


def test_cost_efficiency_average_rank(spark):
    rows = [{"provider_id": p, "allowed_amount": a} for p, a in (("A", 10), ("B", 20), ("C", 20), ("D", 40))]
    got = by_key(FT.provider_cost_efficiency(claims(spark, rows)), "provider_id")
    assert {k: v["cost_efficiency_percentile"] for k, v in got.items()} == {"A": 0.75, "B": 0.375, "C": 0.375, "D": 0.0}
    one = claims(spark, [{"provider_id": "A"}])
    assert FT.provider_cost_efficiency(one).first()["cost_efficiency_percentile"] == 0.0


def test_referral_pattern(spark):
    rows = [
        {"provider_id": "A", "referring_provider_id": None},
        {"provider_id": "B", "referring_provider_id": "X"}, {"provider_id": "B", "referring_provider_id": "X"},
        {"provider_id": "C", "referring_provider_id": "C"}, {"provider_id": "C", "referring_provider_id": "X"},
        {"provider_id": "D", "referring_provider_id": "X"}, {"provider_id": "D", "referring_provider_id": " X"},
    ]
    got = by_key(FT.provider_referral_pattern(claims(spark, rows)), "provider_id")
    assert {k: (v["distinct_referrers"], v["referral_pattern"]) for k, v in got.items()} == {
        "A": (0, "concentrated"), "B": (1, "concentrated"), "C": (2, "diverse"), "D": (2, "diverse")}
    wide = by_key(FT.provider_features(claims(spark, rows)), "provider_id")
    assert {k: v["referral_pattern"] for k, v in wide.items()} == {k: v["referral_pattern"] for k, v in got.items()}


def test_outlier_flags_at_least_one_code(spark):
    one = claims(spark, [{"service_code": "99213"}])
    assert FT.service_outlier_flag(one).first()["outlier_flag"] == 1
    same = claims(spark, [{"service_code": c} for c in ("1", "2", "3")])
    assert {r["outlier_flag"] for r in FT.service_outlier_flag(same).collect()} == {1}
    spread = claims(spark, [{"service_code": str(i), "allowed_amount": i} for i in range(1, 21)])
    flagged = sorted(r["service_code"] for r in FT.service_outlier_flag(spread).collect() if r["outlier_flag"])
    assert flagged == ["19", "20"]


def test_long_rows_render_values_and_keep_nulls(spark):
    df = claims(spark, [{"provider_specialty": None, "clinical_appropriateness": None, "allowed_amount": "12345678.50"}])
    rows = S.feature_rows(df, AS_OF)
    assert rows.count() == 23
    got = {(r["entity_type"], r["feature_name"]): r["feature_value"] for r in rows.collect()}
    assert got[("provider", "specialty")] is None
    assert got[("service_line", "clinical_appropriateness")] is None
    assert got[("service_line", "avg_cost")] == "12345678.5"
    assert got[("member", "chronic_condition_count")] == "0"
    assert got[("member", "risk_score")] == "1.0"
    assert got[("service_line", "outlier_flag")] == "1"


def test_rank_statistics_match_brute_force_across_many_buckets(spark):
    rng = random.Random(7)
    values = [rng.choice([0, 0, 0, 1, 2, 3, 5, 8]) + rng.randint(0, 40) * 10 for _ in range(700)] + [None] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v long")
    got = {r["v"]: (r["below"], r["ties"], r["n"]) for r in value_ranks(df, "v").collect()}
    present = [v for v in values if v is not None]
    exp = {v: (sum(x < v for x in present), present.count(v), len(present)) for v in set(present)}
    assert got == exp


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [{"member_id": f"M{rng.randint(1, 30)}", "provider_id": f"P{rng.randint(1, 6)}",
             "service_code": rng.choice(["99213", "80053", "J1815", "27447"]),
             "allowed_amount": rng.randint(0, 50000) / 100, "risk_score": rng.randint(0, 30000) / 10000,
             "provider_specialty": rng.choice(["Cardiology", "Lab", None]),
             "referring_provider_id": rng.choice([None, "P1", "P2", " P2"]),
             "service_date": rng.choice(["2025-07-01", "2026-01-01", "2024-01-01"])} for _ in range(300)]
    df = claims(spark, rows)
    a = S.feature_rows(df.repartition(1), AS_OF)
    b = S.feature_rows(df.orderBy(F.rand(5)).repartition(7), AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    members, providers, codes = (df.select(c).distinct().count() for c in ("member_id", "provider_id", "service_code"))
    assert a.count() == 10 * members + 8 * providers + 5 * codes


def test_cost_concentration_levels_and_ties(spark):
    ladder = claims(spark, [{"member_id": f"M{i:03d}", "allowed_amount": i} for i in range(1, 101)])
    got = {r["top_pct"]: (r["members"], r["share_of_total"]) for r in FT.member_cost_concentration(ladder).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 1, 5: 5, 10: 10, 20: 20, 50: 50}
    assert got[1][1] == 100 / 5050 and got[10][1] == sum(range(91, 101)) / 5050
    same = claims(spark, [{"member_id": f"M{i}", "allowed_amount": 7} for i in range(5)])
    got = {r["top_pct"]: (r["members"], r["share_of_total"]) for r in FT.member_cost_concentration(same).collect()}
    assert got == {p: (5, 1.0) for p in (1, 5, 10, 20, 50)}
