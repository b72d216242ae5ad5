"""The corpus stages on small made-up documents with nulls, repeats and missing labels."""

from __future__ import annotations

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string"


def kept(rows):
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_language_stage_keeps_texts_when_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, "a quiet river", None), (2, "тихая река", None), (3, None, None), (4, "12 !_", None)], DOCUMENTS)
    assert [r[0] for r in kept(corpus_pipeline.language_id(spark, docs, ""))] == [1, 2]


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(1, 1), (2, 1)], [(77, 0), (78, 1)]])
def test_toxicity_stage_keeps_all_when_labels_do_not_show_both_kinds(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "a quiet river", "en"), (2, "an old harbor", "en"), (3, None, None)], DOCUMENTS)
    assert [r[0] for r in kept(corpus_pipeline.toxicity_filter(spark, docs, str(tmp_path)))] == [1, 2, 3]


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark):
    one, two, three = ("the quiet river runs past the old stone harbor", "a silver cloud hangs over the green meadow", "copper thunder")
    rows = [(1, one), (1, one), (None, one), (5, one), (5, two), (None, three), (None, three)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], DOCUMENTS)
    assert kept(corpus_pipeline.near_duplicates(spark, docs, "")) == [(1, one, "en"), (5, two, "en"), (None, three, "en")]
