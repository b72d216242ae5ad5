"""How the full build and its lookups read their tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claims_factory import claims
from claimsight import jobs
from claimsight.operators import quality as Q
from claimsight.plans import store as S
from datafolders import data_dir


def _plan(frame, capfd) -> str:
    frame.explain("formatted")
    return capfd.readouterr().out


def test_lineage_lookup_reads_one_entity_type(spark, capfd):
    found = jobs.lineage_for_features(spark, data_dir("sf0.001"))
    rows = found.collect()
    assert len(rows) == 8 and all(r["data_source"] == "raw_claims" and "provider_id" in r["calculation_sql"] for r in rows)
    scans = [line for line in _plan(found, capfd).splitlines() if "PartitionFilters" in line]
    assert len(scans) == 2 and all("entity_type" in line and "= provider" in line for line in scans)


def test_lineage_sample_has_the_smallest_ids(spark):
    path = data_dir("sf0.001")
    ids = [r["feature_id"] for r in jobs.lineage_sample(spark, path).collect()]
    assert sorted(ids) == [r[0] for r in jobs.feature_lineage(spark, path).select("feature_id").orderBy("feature_id").limit(5).collect()]


def test_published_metrics_equal_those_of_the_claims(spark, out_dir):
    lines = claims(spark, [{"claim_id": "C1", "denial_flag": 1}, {"claim_id": "C1", "member_id": "M2", "provider_specialty": None},
                           {"claim_id": "C2", "provider_id": "P2", "service_code": "J1", "clinical_appropriateness": None}])
    S.publish_feature_store(lines, out_dir)
    written = spark.read.option("header", True).csv(S.published_paths(spark, out_dir)["metrics"])
    got = {r["metric"]: float(r["value"]) for r in written.collect()}
    assert got == {r["metric"]: r["value"] for r in Q.quality_metrics(lines).collect()}
    assert (got["claim_id_unique_count"], got["duplicate_claim_id_count"], got["denial_rate"]) == (2, 1, pytest.approx(1 / 3))
    assert S.feature_rows(lines).where(F.col("feature_name") == "frequency_annual").count() == 2


def test_lineage_is_sorted_without_its_long_texts(spark, capfd):
    rows = S.feature_rows(claims(spark, [{}]))
    S.sorted_lineage(rows).explain()
    above, below = capfd.readouterr().out.split("Sort [entity_type", 1)
    assert "calculation_sql" in above and "calculation_sql" not in below


def test_metrics_of_each_group_count_ids_as_short_rows(spark, capfd):
    rows = [{"claim_id": "C1", "source_batch": "a", "denial_flag": 1}, {"claim_id": "C1", "source_batch": "a", "member_id": None},
            {"claim_id": None, "source_batch": None, "denial_flag": None}, {"claim_id": "C2", "source_batch": "b"}]
    lines = claims(spark, rows)
    by_batch = Q.quality_metrics_by(lines, ["source_batch"])
    got = {(r["source_batch"], r["metric"]): r["value"] for r in by_batch.collect()}
    for batch in ("a", "b", None):
        for r in Q.quality_metrics(lines.where(F.col("source_batch").eqNullSafe(F.lit(batch)))).collect():
            assert got.pop((batch, r["metric"])) == r["value"]
    assert not got and "Expand" not in _plan(by_batch, capfd)
