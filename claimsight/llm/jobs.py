"""The text jobs over a data folder: each reads whole tables and returns one DataFrame.

The folder holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Tokenizer files come from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm import decontamination, language_mixture, neighbours, packing, prefix_trie, pseudo_likelihood, simhash
from claimsight.llm import syncmers, token_planes, toxicity, url_trust, whitening
from claimsight.session import scratch_path

#: Host and path rules of the url filter: whole domains, and sections that differ from them.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

BYTE_TOKENIZER, BYTE_END = "byte_bpe_50k.json", 2
WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """The fixed quarter of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model of the whole corpus."""
    return pseudo_likelihood.score_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as compressed byte planes and list what the files hold."""
    return token_planes.token_file_digest(_table(spark, folder, "documents").select("doc_id", "text"),
                                          scratch_path(spark, "token-planes"), tokenizer_file(BYTE_TOKENIZER), BYTE_END)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a quarter of the labels held out."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), WORD_END)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by the url rules or by its host's place in the link graph."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_trust.judge_pages(_table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, with a quarter of the documents held out."""
    return language_mixture.identify_documents(_table(spark, folder, "documents"), held_out())


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Syncmer fingerprint of every document, and how much of it an edit of half the text leaves."""
    return syncmers.compare_edits(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight main directions, each with variance one."""
    return whitening.whitened_components(_table(spark, folder, "embeddings"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every beginning that conversations share, and the words that a prefix cache would save."""
    return prefix_trie.prefix_nodes(_table(spark, folder, "conversations"))
