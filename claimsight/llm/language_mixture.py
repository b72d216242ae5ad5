"""Language identification for texts that may mix languages.

A text is taken as a mixture: each word was written in one of the known
languages, in unknown proportions. The likelihood of a word under a language
comes from its character n-grams; expectation-maximisation finds the
proportions. A language belongs to the text only if it raises the likelihood by
more than a penalty that grows with the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.llm.texts import BoundedCache, text_function

FEATURES = 2**16
SIZE = 3
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")  # and number signs such as ½, which _lettered leaves out

RESULT = pa.struct([("lang", pa.string()), ("share", pa.float64()), ("languages", pa.list_(pa.string()))])


class Model(NamedTuple):
    """Known languages and the log-probability of each hashed n-gram in each."""

    languages: list[str]
    log_likelihood: np.ndarray  # n-gram by language


def _lettered(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text or ""))


def _ngrams(word: str) -> list[int]:
    """Hashed character trigrams of a lower-cased word with its edges marked."""
    marked = f"<{word}>"
    if marked.isascii():
        data = marked.encode()
        return [crc32(data[i:i + SIZE]) % FEATURES for i in range(len(data) - SIZE + 1)]
    return [crc32(marked[i:i + SIZE].encode("utf-8", "replace")) % FEATURES for i in range(len(marked) - SIZE + 1)]


def fit(texts: list[str | None], languages: list[str]) -> Model:
    """N-gram statistics per language from whole texts."""
    known = sorted(set(languages))
    counts = np.full((FEATURES, max(1, len(known))), 0.1)
    for i, language in enumerate(known):
        words = Counter(w for t, l in zip(texts, languages) if l == language and t for w in t.lower().split())
        for word, n in words.items():
            np.add.at(counts[:, i], _ngrams(word), n)
    return Model(known, np.log(counts / counts.sum(axis=0)))


def train(labelled: DataFrame, per_language: int = 800) -> Model:
    """A model from ``doc_id, text, lang``; at most ``per_language`` texts of each language are read, chosen by hash."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id")
    usable = labelled.where("lang is not null and text is not null")
    # Chosen by id, and in each task before any shuffle: no texts are sorted or gathered by language.
    ids = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    chosen = ids.select("doc_id", "lang").distinct()
    # At most ``per_language`` rows for each language, so that the texts stay where they are.
    rows = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").toArrow()
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def _proportions(likelihood: np.ndarray, share: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Mixture proportions after expectation-maximisation, and the text's log-likelihood under them."""
    for _ in range(rounds):
        mixed = likelihood @ share
        moved = share * ((1 / mixed) @ likelihood) / len(likelihood)
        if np.abs(moved - share).max() < 1e-4:
            share = moved
            break
        share = moved
    return share, float(np.log(likelihood @ share).sum())


def mixture(log_likelihood: np.ndarray, penalty: float) -> dict[int, float]:
    """The languages of a text and their proportions, from the log-likelihood of each word under each language."""
    # Only ratios matter; the floor keeps a single odd word from deciding.
    likelihood = np.exp(np.maximum(log_likelihood - log_likelihood.max(axis=1, keepdims=True), -12.0))
    n = likelihood.shape[1]
    share, best = _proportions(likelihood, np.full(n, 1 / n))
    order = np.argsort(-share, kind="stable")
    cost = penalty * math.log(len(likelihood) + 1)
    chosen, found = None, -math.inf
    for k in range(1, n + 1):
        if best - k * cost <= found:
            break  # not even the likelihood of all languages together would pay for one more
        use = order[:k]
        part, value = _proportions(likelihood[:, use], share[use] / share[use].sum() if share[use].sum() > 0 else np.full(k, 1 / k))
        if value - k * cost > found:
            chosen, found = dict(zip(use.tolist(), part.tolist())), value - k * cost
    return chosen


def has_letter(text: Column | str) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return text_function(pa.bool_(), lambda: _lettered)(text)


def languages_of(text: Column | str, model: Model, documents: DataFrame, penalty: float = 3.0) -> Column:
    """``(lang, share, languages)`` of a whole text: its main language, that one's proportion, and all of them.

    Texts that are null or have no letter are ``und`` with share 0, and so is
    every text if the model knows no language. Equal
    proportions go to the language first in the alphabet. ``documents`` is the
    DataFrame to be scored; its session carries the model to the tasks.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        known, table = shared.value
        words = BoundedCache(lambda word: table[_ngrams(word)].sum(axis=0).astype(np.float32).tobytes())

        def judge(text):
            if not known or not _lettered(text):
                return {"lang": UNKNOWN, "share": 0.0, "languages": []}
            each = np.frombuffer(b"".join(map(words.__getitem__, text.lower().split())), np.float32)
            found = mixture(each.reshape(-1, len(known)).astype(np.float64), penalty)
            main = min(found, key=lambda i: (-found[i], i))
            return {"lang": known[main], "share": min(1.0, found[main]), "languages": [known[i] for i in sorted(found)]}

        return judge

    return text_function(RESULT, start)(text)


def identify_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, languages`` for every document of ``doc_id, text, lang``.

    Rows where ``held_out`` is true teach the model nothing.
    """
    model = train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), languages_of("text", model, documents).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"),
                        "found.languages")
