"""Models by held-out accuracy on made-up rows with a planted signal; estimates by their error bounds."""

from __future__ import annotations

import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from claimsight import jobs
from claimsight.operators import quality as Q
from claimsight.plans import features as FT
from datafolders import data_dir


def _auc(df, label, score):
    test = df.where("split = 'test'").select((F.col(label) >= 1).cast("double").alias("label"), F.col(score).alias("s"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label").evaluate(test)


def test_readmission_model_scores_every_member_and_beats_chance(spark):
    folder = data_dir("sf0.01")
    scored = jobs.readmission_risk_model(spark, folder)
    members = jobs.claim_lines(spark, folder).select("member_id").distinct().count()
    assert scored.count() == members
    assert scored.where(F.col("readmission_risk").isNull()).count() == 0
    assert _auc(scored, "readmission_flag", "readmission_risk") > 0.6


def test_segments_cover_every_member(spark):
    folder = data_dir("sf0.001")
    seg = jobs.member_segments(spark, folder)
    members = jobs.claim_lines(spark, folder).select("member_id").distinct().count()
    assert seg.count() == members == seg.select("member_id").distinct().count()
    assert seg.where(F.col("segment").isNull() | (F.col("distance") < 0)).count() == 0


def test_approximate_distinct_counts_within_bounds(spark):
    folder = data_dir("sf0.01")
    lines = jobs.claim_lines(spark, folder)
    exact = {r["metric"]: r["value"] for r in Q.quality_metrics(lines).collect()}
    for r in jobs.approx_distinct_profile(spark, folder).collect():
        assert abs(r["value"] - exact[r["metric"]]) <= 0.05 * exact[r["metric"]]
    truth = {r["provider_id"]: r["member_attribution_count"] for r in FT.provider_member_attribution(lines).collect()}
    est = {r["provider_id"]: r["approx_members"] for r in jobs.approx_member_attribution(spark, folder).collect()}
    assert set(est) == set(truth)
    close = sum(abs(est[p] - truth[p]) <= max(2, 0.05 * truth[p]) for p in truth)
    assert close >= 0.95 * len(truth)
    assert all(abs(est[p] - truth[p]) <= max(3, 0.15 * truth[p]) for p in truth)


def test_approximate_cutoffs_within_rank_bounds(spark):
    folder = data_dir("sf0.01")
    lines = jobs.claim_lines(spark, folder)
    totals = sorted(float(r["total_allowed"]) for r in FT.member_totals(lines).collect())
    n = len(totals)
    row = jobs.approx_utilization_cutoffs(spark, folder).first()
    for p, q in ((0.33, row["q33"]), (0.66, row["q66"])):
        lo, hi = totals[math.floor((p - 0.01) * (n - 1))], totals[math.ceil((p + 0.01) * (n - 1))]
        assert lo <= q <= hi
    agg = FT.service_aggregates(lines).collect()
    means = sorted(float(r["allowed_sum"]) / r["allowed_n"] for r in agg)
    k = len(means)
    cut = jobs.approx_service_outlier_cutoff(spark, folder).first()
    assert means[math.floor(0.89 * (k - 1))] <= cut["q90"] <= means[math.ceil(0.91 * (k - 1))]
    assert cut["flagged_codes"] == sum(m >= cut["q90"] for m in means)
