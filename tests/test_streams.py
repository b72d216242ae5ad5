"""Streams that share a folder, files with odd numbers, and metrics that appear together (rows made up for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claims_factory import claims
from claimsight.operators import quality as Q
from claimsight.schema import CLAIM_COLUMNS
from claimsight.session import published_version
from claimsight.streaming import claims_stream as CS
from claimsight.streaming import refresh as R


def _file(spark, folder, name, **changes):
    text = claims(spark, [{}]).select(*[F.col(c).cast("string").alias(c) for c in CLAIM_COLUMNS]).withColumn("remarks", F.lit(None).cast("string"))
    os.makedirs(folder, exist_ok=True)
    text.withColumns({c: F.lit(v) for c, v in changes.items()}).toPandas().to_csv(os.path.join(folder, name), index=False)


def _lines(spark, out_dir, rows):
    for i, row in enumerate(rows):
        claims(spark, [row]).select(*CS.CLAIM_LINE_SCHEMA.names).write.parquet(os.path.join(out_dir, f"lines-{i}"))
    return CS.read_claim_line_stream(spark, os.path.join(out_dir, "lines-*"), max_files_per_trigger=1)


def test_stream_publishes_the_nine_metrics_of_all_lines(spark, out_dir):
    rows = [{"claim_id": "C1", "denial_flag": 1}, {"claim_id": "C1", "member_id": "M2"}, {"claim_id": "C2", "place_of_service": None}]
    published = os.path.join(out_dir, "published")
    CS.quality_metrics_stream(_lines(spark, out_dir, rows), published, os.path.join(out_dir, "checkpoint")).awaitTermination()
    got = {r["metric"]: r["value"] for r in spark.read.parquet(published_version(spark, published)).collect()}
    assert got == {r["metric"]: r["value"] for r in Q.quality_metrics(claims(spark, rows)).collect()}


def test_refreshed_store_counts_every_batch(spark, out_dir):
    stream = _lines(spark, out_dir, [{"place_of_service": "ER"}, {"place_of_service": "ER"}, {"member_id": "M2", "allowed_amount": 900}])
    R.feature_refresh_stream(stream, os.path.join(out_dir, "out"), os.path.join(out_dir, "checkpoint")).awaitTermination()
    rows = R.published_features(spark, os.path.join(out_dir, "out")).where("feature_name in ('er_visit_count', 'utilization_tier', 'frequency_annual')")
    got = {(r["entity_id"], r["feature_name"]): r["feature_value"] for r in rows.collect()}
    assert got == {("M1", "er_visit_count"): "2", ("M2", "er_visit_count"): "0", ("M1", "utilization_tier"): "low",
                   ("M2", "utilization_tier"): "high", ("99213", "frequency_annual"): "3"}


def test_state_is_kept_out_of_the_heap_and_the_session_keeps_its_settings(spark, out_dir):
    before = {key: spark.conf.get(key, None) for key in CS.STATE_CONF}
    checkpoint = os.path.join(out_dir, "checkpoint")
    CS.dedup_stream(_lines(spark, out_dir, [{}]), os.path.join(out_dir, "landing"), checkpoint).awaitTermination()
    with open(os.path.join(checkpoint, "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert {key: spark.conf.get(key, None) for key in CS.STATE_CONF} == before


def _after_replay(spark, out_dir, start):
    """What a stream has published after a restart with a new line and one batch replayed; its totals are plain tables."""
    published, checkpoint = os.path.join(out_dir, "published"), os.path.join(out_dir, "checkpoint")
    rows = [{"claim_id": "C1", "denial_flag": 1}, {"claim_id": "C1", "member_id": None}, {"claim_id": "C2", "allowed_amount": 900}]
    start(_lines(spark, out_dir, rows[:2]), published, checkpoint).awaitTermination()
    # As if the stream had stopped before it could note that its last batch was done.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    claims(spark, rows[2:]).select(*CS.CLAIM_LINE_SCHEMA.names).write.parquet(os.path.join(out_dir, "lines-2"))
    start(CS.read_claim_line_stream(spark, os.path.join(out_dir, "lines-*"), 1), published, checkpoint).awaitTermination()
    assert not os.path.exists(os.path.join(checkpoint, "state"))
    return spark.read.parquet(published_version(spark, published)), claims(spark, rows)


def test_provider_days_count_a_replayed_batch_once(spark, out_dir):
    got, lines = _after_replay(spark, out_dir, CS.provider_daily_claims_stream)
    want = lines.groupBy("provider_id", "service_date").agg(
        F.count(F.lit(1)), F.sum("allowed_amount").cast("decimal(28,2)"), F.count_if(F.col("denial_flag") == 1))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_metrics_count_a_replayed_batch_once(spark, out_dir):
    got, lines = _after_replay(spark, out_dir, CS.quality_metrics_stream)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in Q.quality_metrics(lines).collect()}


def test_member_costs_count_a_replayed_batch_once(spark, out_dir):
    got, lines = _after_replay(spark, out_dir, CS.member_running_cost_stream)
    want = lines.groupBy("member_id").agg(F.count(F.lit(1)), F.sum("allowed_amount").cast("decimal(28,2)"), F.max("received_at"))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
