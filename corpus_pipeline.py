"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, written as Parquet and read again,
so a lost machine repeats one stage at most. Stages that filter return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm import decontamination, language_mixture, packing, simhash, toxicity
from claimsight.llm.jobs import WORD_END, WORD_TOKENIZER, tokenizer_file
from claimsight.session import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be found: those without a single letter."""
    model = language_mixture.train(docs)
    if not model.languages:
        return docs.where(language_mixture.has_letter("text"))
    found = language_mixture.languages_of("text", model, docs)
    return docs.where(found["lang"] != language_mixture.UNKNOWN)


def toxicity_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model fitted to the labelled ones; none if these don't show both kinds."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    return docs.where(~toxicity.is_toxic(toxicity.toxicity("text", model, docs), model))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or one of these if ids repeat.

    Rows are told apart by a number of their own, as ids may repeat or be null.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = simhash.first_of_each_group(rows.select(key.alias("doc_id"), "text")).select("component_id._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.passages(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(~decontamination.contaminated("text", found))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document's tokens in sequences of at most 2048."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), WORD_END)


STAGES = [
    ("language ID", language_id),
    ("toxicity", toxicity_filter),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
