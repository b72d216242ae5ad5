"""Nothing is lost: late and repeated deliveries, odd numbers, rebuilt tables and long chains."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claims_factory import claims
from claimsight.functions import text as X
from claimsight.operators.graph import connected_components
from claimsight.plans import features as FT
from claimsight.plans import store as S
from claimsight.schema import CLAIM_COLUMNS
from claimsight.sources.claims import text_to_typed
from claimsight.streaming import claims_stream as CS


def _text_claims(spark, **changes):
    typed = claims(spark, [{}]).select(*[F.col(c).cast("string").alias(c) for c in CLAIM_COLUMNS])
    return typed.withColumns({c: F.lit(v) for c, v in changes.items()})


def test_a_held_store_result_survives_a_rebuild(spark, out_dir):
    first = S.publish_feature_store(claims(spark, [{"member_id": "M1"}]), out_dir)
    held = first.where("entity_type = 'member'")
    S.publish_feature_store(claims(spark, [{"member_id": "M1"}, {"member_id": "M2"}]), out_dir)
    assert held.count() == 10
    now = S.read_features(spark, S.published_paths(spark, out_dir)["features"])
    assert now.where("entity_type = 'member'").count() == 20


def test_stream_lands_each_group_once_whatever_its_arrival_time(spark, out_dir):
    noon = dt.datetime(2026, 1, 1, 12)
    arrivals = [("C1", noon), ("C2", noon), ("C3", noon - dt.timedelta(days=1)), ("C1", noon + dt.timedelta(days=1))]
    for i, (claim, at) in enumerate(arrivals):
        rows = claims(spark, [{"claim_id": claim}]).withColumns(
            {"line_no": F.lit(1), "received_at": F.lit(at), "source_batch": F.lit(f"b{i}")})
        rows.select(*CS.CLAIM_LINE_SCHEMA.names).write.parquet(os.path.join(out_dir, f"in-{i}"))
        stream = CS.read_claim_line_stream(spark, os.path.join(out_dir, "in-*"))
        CS.dedup_stream(stream, os.path.join(out_dir, "landing"), os.path.join(out_dir, "checkpoint")).awaitTermination()
    landed = CS.landed_first_arrivals(spark, os.path.join(out_dir, "landing"))
    assert sorted((r["claim_id"], r["source_batch"]) for r in landed.collect()) == [("C1", "b0"), ("C2", "b1"), ("C3", "b2")]


@pytest.mark.parametrize("column, number", [("days_supply", "30.5"), ("paid_amount", "1.005"), ("paid_amount", "12345678901234567890")])
def test_numbers_that_a_type_would_change_fail_the_job(spark, column, number):
    with pytest.raises(PySparkException, match=f"{column} can't hold"):
        text_to_typed(_text_claims(spark, **{column: number})).collect()


def test_equal_spellings_of_a_number_are_typed(spark):
    row = text_to_typed(_text_claims(spark, days_supply="-030.0", paid_amount="-0.000", allowed_amount="140")).first()
    assert (row["days_supply"], row["paid_amount"], row["allowed_amount"]) == (-30, 0, 140)


def test_number_rules_see_small_long_and_broken_numbers(spark):
    rows = spark.createDataFrame([("140\n",), ("-0.00000000001",), ("-" + "9" * 30,), ("-0.0",), ("140",)], "x string")
    got = rows.select(X.is_plain_number(F.col("x")), X.is_negative_number(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [(False, False), (True, True), (True, True), (True, False), (True, False)]


def test_a_long_chain_is_one_component(spark):
    ids = spark.range(60)
    edges = ids.where("id > 0").select((F.col("id") - 1).alias("a"), F.col("id").alias("b"))
    sizes = connected_components(ids.select(F.col("id").alias("node")), edges).select("component_id", "component_size").distinct()
    assert [tuple(r) for r in sizes.collect()] == [(0, 60)]


def test_close_means_of_many_rows_are_told_apart(spark):
    # 1/3 against (10^8 + 1)/(3 * 10^8 + 2): they differ in the seventeenth decimal.
    rows = spark.sql("""select cast(s as decimal(28,2)) s, cast(n as bigint) n from values
                        (1, 3), (2, 6), (100000001, 300000002), (-1, 3), (5, 0) t(s, n)""")
    a, b, c, d, e = [r[0] for r in rows.select(FT.exact_decimal_mean("s", "n")).collect()]
    assert a == b and a != c and d == -a and e is None
