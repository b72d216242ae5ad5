"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The log-count ratio of an n-gram says how much more often toxic texts have it
than others. Scaling the features by it before fitting a logistic regression
keeps the weight on n-grams that tell the classes apart. A word's n-grams
always add the same amount to a text's score, so tasks compute it once per
word.
"""

from __future__ import annotations

import math
from array import array
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.texts import BoundedCache, bounded_sample, text_function

FEATURES = 2**18
SIZES = (3, 4, 5)
GRAMS_AT_ONCE = 2**21
#: A text counts as toxic from this score on.
THRESHOLD = 0.3


class Model(NamedTuple):
    """``weights`` per hashed n-gram (classifier weight times log-count ratio) and the intercept."""

    weights: np.ndarray
    intercept: float

    @property
    def informed(self) -> bool:
        """Whether any wording changes a score; if not, every text has the base rate."""
        return bool(self.weights.any())


def _ngrams(word: str) -> list[int]:
    """Hashed character n-grams of a lower-cased word with its edges marked."""
    marked = f"<{word}>"
    data = marked.encode()
    if len(data) > len(marked):  # a slice of the bytes could cut characters
        runs = (marked[i:i + n] for n in SIZES for i in range(len(marked) - n + 1))
        return [crc32(run.encode()) % FEATURES for run in runs]
    return [crc32(data[i:i + n]) % FEATURES for n in SIZES for i in range(len(data) - n + 1)] or [crc32(data) % FEATURES]


def fit(texts: list[str | None], toxic: list[int], steps: int = 150, penalty: float = 1e-4) -> Model:
    """Fit on whole texts and their 0/1 labels. Without both labels every score is the share of toxic texts."""
    y = np.array(toxic, dtype=np.float64)
    prior = (y.sum() + 0.5) / (len(y) + 1)
    if not 0 < y.sum() < len(y) or not any(t and t.strip() for t in texts):
        return Model(np.zeros(FEATURES), math.log(prior / (1 - prior)))
    index: dict[str, int] = {}
    docs = [[index.setdefault(w, len(index)) for w in set((t or "").lower().split())] for t in texts]
    doc_of = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    word_of = np.array([w for d in docs for w in d], dtype=np.int64)
    flat, sizes = array("i"), array("i")
    for word in index:
        grams = _ngrams(word)
        flat.extend(grams)
        sizes.append(len(grams))
    gram, words = np.frombuffer(flat, np.int32), len(index)
    owner = np.repeat(np.arange(words, dtype=np.int32), sizes)
    del index

    # In parts, as the values of all n-grams at once would take several times the room of the n-grams.
    parts = [slice(i, i + GRAMS_AT_ONCE) for i in range(0, len(gram), GRAMS_AT_ONCE)]
    spread = lambda per_word: sum(np.bincount(gram[p], per_word[owner[p]], FEATURES) for p in parts)
    per_word = lambda per_gram: sum(np.bincount(owner[p], per_gram[gram[p]], words) for p in parts)
    per_text = lambda per_gram: np.bincount(doc_of, per_word(per_gram)[word_of], len(docs))
    count = lambda side: spread(np.bincount(word_of, side[doc_of], words)) + 1
    yes, no = count(y), count(1 - y)
    ratio = np.log((yes / yes.sum()) / (no / no.sum()))

    # Logistic regression by Adam over all texts at once.
    weights, intercept = np.zeros(FEATURES), math.log(prior / (1 - prior))
    size = np.maximum(1.0, np.sqrt(per_text(ratio**2)).mean())
    mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        score = per_text(weights * ratio) / size + intercept
        miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - y
        slope = np.append(spread(np.bincount(word_of, miss[doc_of], words)) * ratio / size / len(y) + penalty * weights,
                          miss.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return Model(weights * ratio / size, float(intercept))


def train(documents: DataFrame, labels: DataFrame, sample: int = 4000) -> Model:
    """A model from ``documents`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    At most ``sample`` labels are used, chosen by a hash of ``doc_id`` among
    those of documents that exist, before any text is read.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").join(documents.select("doc_id"), "doc_id", "left_semi")
    chosen = bounded_sample(known, "doc_id", sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return fit(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def toxicity(text: Column | str, model: Model, documents: DataFrame) -> Column:
    """The chance from 0 to 1 that a whole text is toxic; null and empty texts get the base rate.

    ``documents`` is the DataFrame to be scored; its session carries the model to the tasks.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        weights, intercept = shared.value
        words = BoundedCache(lambda word: float(weights[_ngrams(word)].sum()))

        def score(text):
            found = intercept + math.fsum(map(words.__getitem__, set((text or "").lower().split())))
            return 1 / (1 + math.exp(-max(-700.0, min(700.0, found))))

        return score

    return text_function(pa.float64(), start)(text)


def is_toxic(score: Column, model: Model) -> Column:
    """Whether a score counts as toxic. A model that could not learn what toxic texts look like finds none."""
    return (score >= THRESHOLD) & F.lit(model.informed)


def score_documents(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``labels`` has ``doc_id, toxic``; rows where ``held_out`` is true teach the
    model nothing. ``predicted`` follows the score alone.
    """
    model = train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", model, documents).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
