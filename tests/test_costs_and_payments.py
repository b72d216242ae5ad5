"""Cost and payment reports against results worked out by hand (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claims_factory import claims
from claimsight.operators.graph import chains
from claimsight.operators.population import grouped_quantile
from claimsight.plans import costs, payments

D = dt.date


def test_months_count_members_once_however_their_spans_overlap(spark):
    spans = spark.createDataFrame([
        (1, "M1", D(2025, 1, 31), D(2025, 2, 1)), (2, "M1", D(2025, 1, 1), D(2025, 1, 31)), (3, "M1", D(2025, 5, 5), None),
        (4, "M2", D(2025, 2, 10), D(2025, 2, 9)), (5, "M3", D(2024, 1, 1), D(9999, 12, 31)), (6, "M3", D(2025, 2, 1), D(2025, 2, 28))],
        "span_id long, member_id string, start_date date, end_date date")
    lines = claims(spark, [
        {"member_id": "M1", "service_date": "2025-01-15", "allowed_amount": 10, "place_of_service": "ER"},
        {"member_id": "M1", "service_date": "2025-03-15", "allowed_amount": 7}, {"member_id": "M1", "service_date": "2026-06-01", "allowed_amount": 3},
        {"member_id": "M2", "service_date": "2025-01-20", "allowed_amount": 5}, {"member_id": "M9", "service_date": "2023-12-31", "allowed_amount": 1}])
    got = {r["month"]: tuple(r)[1:] for r in costs.member_month_costs(lines, spans).collect()}
    none = Decimal("0.00")
    assert got == {
        D(2025, 1, 1): (2, 1, Decimal("10.00"), 1, 5.0, 6000.0, 1, Decimal("5.00")),
        D(2025, 3, 1): (1, 0, none, 0, 0.0, 0.0, 1, Decimal("7.00")),
        D(2026, 6, 1): (2, 1, Decimal("3.00"), 0, 1.5, 0.0, 0, none),
        D(2023, 12, 1): (0, 0, none, 0, None, None, 1, Decimal("1.00"))}
    assert costs.member_month_costs(lines.limit(0), spans).count() == 0
    assert {r["member_months"] for r in costs.member_month_costs(lines, spans.limit(0)).collect()} == {0}


def test_quantiles_are_exact_in_every_group(spark):
    groups = {"a": [1, 2], "b": [5], "c": [3] * 30, "d": list(range(101)), "e": [0, 0, 0, 10]}
    rows = spark.createDataFrame([(g, Decimal(v)) for g, vs in groups.items() for v in vs], "g string, v decimal(18,2)")
    got = {r["g"]: r["quantile"] for r in grouped_quantile(rows, "g", "v", 9).collect()}
    assert got == {"a": Decimal("1.9"), "b": 5, "c": 3, "d": 90, "e": 7}


def test_only_means_above_the_quantile_are_outliers(spark):
    rows = [{"provider_id": "P1", "service_code": "A", "allowed_amount": 10} for _ in range(10)]
    rows += [{"provider_id": "P2", "service_code": "A", "allowed_amount": v} for v in (90, 110)]
    rows += [{"provider_id": p, "service_code": "B", "allowed_amount": 4} for p in ("P1", "P2")]
    got = costs.provider_cost_outliers(claims(spark, rows)).collect()
    # Place 9.9 of 12 sorted values: nine tenths of the way from 10 to 90.
    assert [tuple(r) for r in got] == [("P2", "A", 2, 100.0, 25.0, 82.0)]


def test_chains_end_at_their_root_or_circle(spark):
    tree = [(i, i - 1) for i in range(1, 40)] + [(100, 7), (101, 7)]
    circle = [(204, 203), (203, 202), (202, 204), (201, 204), (210, 201)]
    got = dict(map(tuple, chains(spark.createDataFrame(tree + circle, "node long, back long")).collect()))
    assert {got[i] for i, _ in tree} == {0} and {got[i] for i, _ in circle} == {202}
    assert chains(spark.createDataFrame([], "node long, back long")).count() == 0


def test_payments_are_in_one_chain_each(spark):
    rows = [(1, "C1", None, 100), (2, "C1", 1, -100), (3, "C2", 2, 80), (4, "C3", 99, 5), (5, "C3", 5, 6), (7, "C4", 6, 1), (6, "C4", 7, 2), (8, "C1", 1, 4)]
    table = spark.createDataFrame([(i, c, p, Decimal(a), D(2025, 1, i), D(2025, 1, 1)) for i, c, p, a in rows],
                                  "payment_id long, claim_id string, prior_payment_id long, amount decimal(18,2), paid_on date, service_date date")
    got = sorted(tuple(r) for r in payments.payment_reversal_chains(table).collect())
    assert got == [(1, 4, 2, Decimal("84.00"), D(2025, 1, 1), D(2025, 1, 8)), (4, 1, 1, Decimal("5.00"), D(2025, 1, 4), D(2025, 1, 4)),
                   (5, 1, 1, Decimal("6.00"), D(2025, 1, 5), D(2025, 1, 5)), (6, 2, 1, Decimal("3.00"), D(2025, 1, 6), D(2025, 1, 7))]


def test_unpaid_claims_grow_as_earlier_months_did(spark):
    rows = [("2025-01-10", "2025-01-20", 100), ("2025-01-10", "2025-02-20", 50), ("2025-01-10", "2025-03-20", 30),
            ("2025-02-10", "2025-01-02", 60), ("2025-02-10", "2025-03-01", 60), ("2025-03-05", "2025-03-06", 10), ("2025-05-05", "2025-03-06", 7)]
    table = spark.createDataFrame([(D.fromisoformat(s), D.fromisoformat(p), Decimal(a)) for s, p, a in rows],
                                  "service_date date, paid_on date, amount decimal(18,2)")
    triangle = payments.development_triangle(table)
    paid = {(r["service_month"].month, r["months_after"]): int(r["paid"]) for r in triangle.collect()}
    assert paid == {(1, 0): 100, (1, 1): 150, (1, 2): 180, (2, 0): 60, (2, 1): 120, (3, 0): 10}
    got = {r["service_month"].month: (r["age_months"], r["development"], r["ultimate"]) for r in payments.unpaid_claims_estimate(table, triangle).collect()}
    assert got == {1: (2, 1.0, 180.0), 2: (1, 1.2, 144.0), 3: (0, 270 / 160 * 1.2, 10 * 270 / 160 * 1.2), 5: (-2, 1.0, 7.0)}


def test_stays_readmissions_and_the_month_after(spark):
    line = lambda day, amount, place="INPATIENT", **more: {"service_date": day, "allowed_amount": amount, "place_of_service": place, **more}
    lines = claims(spark, [
        line("2025-01-01", 10), line("2025-01-02", 10, readmission_30d=1), line("2025-01-02", 5), line("2025-01-02", 3, "OFFICE"),
        line("2025-01-10", 7, None), line("2025-02-01", 100), line("2025-03-04", 1000), line("2025-03-05", 1, "ER"),
        line("2025-01-05", 50, member_id="M0000000000"), line("2025-01-05", 60, member_id="M2")])
    got = [tuple(r) for r in costs.inpatient_episodes(lines).orderBy("member_id", "first_day").collect()]
    d, m = D, Decimal
    # 30 days after 2 January is 1 February, 31 days after that is 4 March.
    assert got == [("M1", d(2025, 1, 1), d(2025, 1, 2), m("25.00"), False, 1, m("107.00")), ("M1", d(2025, 2, 1), d(2025, 2, 1), m("100.00"), True, 0, m("0.00")),
                   ("M1", d(2025, 3, 4), d(2025, 3, 4), m("1000.00"), False, 0, m("1.00")), ("M2", d(2025, 1, 5), d(2025, 1, 5), m("60.00"), False, 0, m("0.00"))]


def test_panels_hold_each_member_once(spark):
    row = lambda member, provider, code, day, amount: {"member_id": member, "provider_id": provider, "service_code": code, "service_date": day, "allowed_amount": amount}
    lines = claims(spark, [
        row("M1", "P1", "99213", "2025-01-01", 1), row("M1", "P2", "99213", "2025-02-01", 2), row("M1", "P3", "80000", "2025-03-01", 4),
        row("M2", "P2", "99213", "2025-01-01", 8), row("M2", "P1", "99213", "2025-01-01", 16), row("M3", "P1", "J1", "2025-01-01", 32),
        row("M0000000000", "P1", "99213", "2025-01-01", 64)])
    got = {r["provider_id"]: (r["panel_members"], int(r["panel_allowed"]), int(r["own_allowed"])) for r in costs.provider_panel_costs(lines).collect()}
    assert got == {"P2": (1, 7, 2), "P1": (1, 24, 16), None: (2, 96, 0)}


def test_postings_are_held_against_the_latest_claim_line(spark):
    at = lambda day: dt.datetime(2025, 1, day, 12)
    lines = claims(spark, [{"claim_id": "C1", "paid_amount": 90, "received_at": at(1)}, {"claim_id": "C1", "paid_amount": 80, "received_at": at(2)},
                           {"claim_id": "C2", "paid_amount": 5}, {"claim_id": "C3", "paid_amount": 0}])
    rows = [(1, "C1", None, 100), (2, "C9", 1, -20), (3, "C2", None, 4), (4, "C8", None, 3)]
    postings = spark.createDataFrame([(i, c, 1, p, Decimal(a)) for i, c, p, a in rows], "payment_id long, claim_id string, line_no int, prior_payment_id long, amount decimal(18,2)")
    got = {r["claim_id"]: (r["paid_amount"], int(r["posted_amount"]), r["status"]) for r in payments.claim_payment_reconciliation(lines, postings).collect()}
    assert got == {"C1": (80, 80, "matched"), "C2": (5, 4, "underposted"), "C3": (0, 0, "matched"), "C8": (None, 3, "unknown_claim")}
