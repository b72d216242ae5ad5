"""Past features, drift, online records and de-identified claims, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from claims_factory import claims
from claimsight.plans import deidentify, drift, serving, snapshots

D = dt.date


def test_features_at_service_never_look_ahead(spark):
    at = lambda day: dt.datetime.fromisoformat(day + "T12:00:00+00:00")
    lines = claims(spark, [
        {"claim_id": "A", "service_date": "2025-01-10", "allowed_amount": 10, "received_at": at("2025-01-12")},
        {"claim_id": "B", "service_date": "2025-02-20", "allowed_amount": 20, "place_of_service": "ER", "received_at": at("2025-04-01")},
        {"claim_id": "C", "service_date": "2025-03-02", "allowed_amount": 40, "received_at": at("2025-03-02")},
        {"claim_id": "D", "service_date": "2025-09-02", "allowed_amount": 80, "received_at": at("2025-09-03")},
        {"claim_id": "E", "member_id": "M2", "service_date": "2025-03-02", "received_at": at("2025-03-02")}])
    requests = spark.createDataFrame([(d,) for d in ("2025-03-01", "2025-02-01", "2025-08-15", "2025-02-01")], "as_of_date string")
    got = {r["claim_id"]: r for r in snapshots.features_at_service(lines, requests).collect()}
    assert len(got) == 5 and got["A"]["snapshot_date"] is None and got["A"]["age"] is None
    assert got["B"]["snapshot_date"] == D(2025, 2, 1) and got["B"]["er_visit_count"] == 0
    assert got["C"]["snapshot_date"] == D(2025, 3, 1) and got["C"]["er_visit_count"] == 0  # B had not arrived
    # By 15 August, A is older than six months; B and C are not: (60 - 10) / 10.
    assert (got["D"]["snapshot_date"], got["D"]["er_visit_count"], got["D"]["cost_trend_12m"]) == (D(2025, 8, 15), 1, 5.0)
    assert got["E"]["snapshot_date"] is None  # M2 was unknown on 1 March
    assert snapshots.features_at_service(lines, requests.limit(0)).where("snapshot_date is null").count() == 5


def test_outcomes_follow_the_date_and_need_whole_cover(spark):
    lines = claims(spark, [
        {"service_date": "2025-01-10", "received_at": dt.datetime(2025, 1, 12, 12)}, {"service_date": "2025-02-01", "allowed_amount": 5},
        {"service_date": "2025-02-02", "allowed_amount": 7, "place_of_service": "ER", "readmission_30d": 1}, {"service_date": "2025-08-01", "allowed_amount": 11},
        {"service_date": "2025-08-02", "allowed_amount": 13}])
    requests = spark.createDataFrame([("2025-02-01",), ("2025-03-01",), ("2026-01-01",)], "as_of_date string")
    span = lambda *rows: spark.createDataFrame([(i, "M1", D.fromisoformat(a), b and D.fromisoformat(b)) for i, (a, b) in enumerate(rows)],
                                               "span_id long, member_id string, start_date date, end_date date")
    outcomes = lambda spans: {r["as_of_date"]: (r["next_er_visits"], r["next_readmission"], int(r["next_allowed"]), r["fully_enrolled"])
                              for r in snapshots.features_with_outcomes(lines, spans, requests, "2025-12-09").collect()}
    assert outcomes(span(("2025-02-02", "2025-05-01"), ("2025-05-02", "2025-08-01"))) == {"2025-02-01": (1, 1, 18, True), "2025-03-01": (0, 0, 24, False)}
    assert outcomes(span(("2025-02-03", None))) == {"2025-02-01": (1, 1, 18, False), "2025-03-01": (0, 0, 24, True)}
    assert snapshots.features_with_outcomes(lines, span(("2025-01-01", None)), requests, "2024-12-09").count() == 0


def test_drift_of_labels_and_numbers(spark):
    rows = lambda name, values: [("member", name, v) for v in values]
    table = lambda *parts: spark.createDataFrame([r for p in parts for r in p], "entity_type string, feature_name string, feature_value string")
    a = table(rows("utilization_tier", ["low", "low", "high", None]), rows("age", ["9", "10", "11", "12"]), rows("risk_score", ["1.0"]))
    b = table(rows("utilization_tier", ["low", "high", "high"]), rows("age", ["10", "11", "12", "100"]), rows("risk_score", [None]))
    got = {r["feature_name"]: tuple(r)[2:] for r in drift.feature_drift(a, b).collect()}
    assert got["utilization_tier"] == (3, 3, pytest.approx(1 / 3)) and got["age"] == (4, 4, 0.25) and got["risk_score"] == (1, 0, None)
    assert all(r["drift"] == 0 for r in drift.feature_drift(a, a).collect())


def test_online_records_hold_the_latest_date_only(spark):
    store = spark.createDataFrame([("member", "M1", "age", "5", "2025-01-01"), ("member", "M1", "risk", "1.0", "2025-01-01"),
                                   ("member", "M1", "risk", None, "2025-02-01"), ("provider", "M1", "b", "2", "2025-01-01"),
                                   ("provider", "M1", "a", "1", "2025-01-01")],
                                  "entity_type string, entity_id string, feature_name string, feature_value string, as_of_date string")
    got = {r["entity_type"]: (r["as_of_date"], [tuple(f) for f in r["features"]]) for r in serving.online_feature_records(store).collect()}
    assert got == {"member": ("2025-02-01", [("risk", None)]), "provider": ("2025-01-01", [("a", "1"), ("b", "2")])}


def test_deidentified_claims_can_be_followed_but_not_traced(spark, capfd):
    lines = claims(spark, [{"claim_id": "C1", "member_id": "M1", "service_date": "2025-01-01", "member_birth_date": "1920-01-01"},
                           {"claim_id": "C1", "member_id": "M1", "service_date": "2025-03-01"}, {"claim_id": "C2", "member_id": "M2"}])
    safe = deidentify.deidentified_claims(lines)
    rows = safe.orderBy("claim_key", "days_since_first").collect()
    assert not {"claim_id", "member_id", "service_date", "member_birth_date", "received_at", "source_batch"} & set(safe.columns)
    one, other = sorted({r["member_key"]: [x for x in rows if x["member_key"] == r["member_key"]] for r in rows}.values(), key=len, reverse=True)
    assert [r["days_since_first"] for r in one] == [0, 59] and one[0]["age"] == 90 and len({r["claim_key"] for r in rows}) == 2
    assert len(other) == 1 and other[0]["days_since_first"] == 0 and other[0]["service_year"] == 2026
    keys = {r["member_key"] for r in rows}
    assert all(len(k) == 32 for k in keys) and keys.isdisjoint(r["member_key"] for r in deidentify.deidentified_claims(lines).collect())
    safe.explain(True)
    assert "secret" not in capfd.readouterr().out


def test_a_line_is_placed_among_many_dates_by_working_out_its_day_once(spark):
    dates = [dt.date(2020, 1, 1) + dt.timedelta(days=7 * i) for i in range(60)]
    days = [dates[0], dates[0] + dt.timedelta(days=1), dates[30], dates[-1], dates[-1] + dt.timedelta(days=1), None]
    rows = spark.createDataFrame([(d,) for d in days], "day date").select("day", snapshots.dates_before(F.date_add("day", 0), dates).alias("at"))
    assert [r["at"] for r in rows.collect()] == [None if d is None else sum(x < d for x in dates) for d in days]
    assert rows._jdf.queryExecution().analyzed().toString().count("date_add") == 1


def test_only_changed_values_become_rows(spark):
    wide = spark.createDataFrame([("M1", 0, 5, None), ("M1", 1, 5, None), ("M1", 2, 6, None)], "member_id string, snapshot int, age int, tier string")
    got = snapshots._value_changes(wide, "member_id", [("age", "int"), ("tier", "string")]).collect()
    assert sorted(tuple(r)[1:3] + (r["feature_value"],) for r in got) == [(0, "age", "5"), (0, "tier", None), (2, "age", "6")]
