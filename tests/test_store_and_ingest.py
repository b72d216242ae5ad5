"""Publishing, reading back, lookups, plans, and file ingest round trips."""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import functions as F

from claims_factory import claims
from claimsight.plans import store as S
from claimsight.schema import CLAIM_COLUMNS
from claimsight.sources.claims import read_claims, read_table, text_to_typed
from datafolders import data_dir


def test_publish_round_trip(spark, out_dir):
    lines = read_table(spark, data_dir("sf0.001"), "claim_lines")
    published = S.publish_feature_store(lines, out_dir, "2026-06-09", run_timestamp="2026-06-10T00:00:00+00:00")
    members, providers, codes = (lines.select(c).distinct().count() for c in ("member_id", "provider_id", "service_code"))
    assert published.count() == 10 * members + 8 * providers + 5 * codes
    assert published.select("feature_id").distinct().count() == published.count()
    assert dict(published.dtypes) == {c: "string" for c in S.FEATURE_COLUMNS}
    lineage = S.read_lineage(spark, S.published_paths(spark, out_dir)["lineage"])
    assert lineage.count() == published.count()
    assert lineage.join(published, "feature_id", "left_anti").count() == 0
    assert lineage.select("last_updated").distinct().collect()[0][0] == "2026-06-10T00:00:00+00:00"
    sql_per_type = published.join(lineage, "feature_id").groupBy("entity_type").agg(
        F.count_distinct("calculation_sql").alias("n")).collect()
    assert {r["n"] for r in sql_per_type} == {1}
    assert lineage.select("calculation_sql").distinct().count() == 3
    metrics = spark.read.option("header", True).csv(S.published_paths(spark, out_dir)["metrics"])
    assert metrics.count() == 9


def test_lookups_prune_partitions_and_push_filters(spark, out_dir):
    lines = read_table(spark, data_dir("sf0.001"), "claim_lines")
    S.publish_feature_store(lines, out_dir)
    features = S.read_features(spark, S.published_paths(spark, out_dir)["features"])
    plan = S.lookup_entities(features, [("provider", "P100000000")])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "entity_type" in plan and "PushedFilters" in plan
    plan = S.lookup_features(features, ["outlier_flag"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*feature_name,outlier_flag", plan)


def test_feature_plan_stays_in_the_jvm(spark):
    lines = read_table(spark, data_dir("sf0.001"), "claim_lines")
    plan = S.feature_rows(lines)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = lines.groupBy("service_code").count()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<service_code:string>" in scan


def test_csv_and_parquet_give_the_same_features(spark, out_dir):
    # Made-up claim lines written as a CSV file, with null tokens, reordered columns and an extra column.
    typed = claims(spark, [{"member_id": "M1", "service_code": "01234", "allowed_amount": 140},
                           {"member_id": "M2", "provider_specialty": None, "diagnosis_code": None}])
    pdf = typed.select(*CLAIM_COLUMNS).toPandas()
    pdf = pdf.astype(object).where(pd.notna(pdf), "NA")
    pdf["remarks"] = "made-up note, with a comma"
    pdf = pdf[list(reversed(pdf.columns))]
    path = os.path.join(out_dir, "claims.CSV")
    pdf.to_csv(path, index=False)
    from_csv = text_to_typed(read_claims(spark, path))
    parquet_path = os.path.join(out_dir, "claims.parquet")
    typed.select(*CLAIM_COLUMNS).write.parquet(parquet_path)
    from_parquet = read_claims(spark, parquet_path)
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_csv.where(F.col("service_code") == "01234").count() == 1
    a = S.feature_rows(from_csv)
    b = S.feature_rows(from_parquet)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
