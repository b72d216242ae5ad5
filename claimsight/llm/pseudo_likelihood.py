"""Scoring texts by masked pseudo-likelihood: how well the tokens around each token predict it.

A small network sees up to four tokens on each side of a gap and predicts the
token that fills it. Tokens are the words that the corpus has often enough, in
a vocabulary that grows with the corpus; other words are spelled in pieces of
two bytes, so no two words look the same. The prediction is a walk down a
Huffman tree of all tokens: the network gives the chance of each turn, and
their product is the chance of the token, which adds up to one over the
vocabulary. A text's score is the sum of the log-probabilities of all its
tokens. Fluent text scores higher than word salad or noise.

The network learns from every text. Tasks train copies of it side by side, each
on its part of the texts, and the model is the average of their weights.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.texts import text_function
from claimsight.session import materialize

REACH = 4
WIDTH = 24
#: A word is a token of its own if the corpus has it this often.
LEAST_COUNT = 20
#: Corpora of fewer tokens are learnt from repeatedly, until about as many were read.
SMALL_CORPUS = 1_000_000
#: About how many tokens a copy of the network learns from before copies are averaged.
TOKENS_A_COPY = 8_000_000
#: Rows of weights that are averaged together.
ROWS_A_BLOCK = 2048
#: Few enough that the vectors at hand stay in the processor's cache.
TOKENS_AT_ONCE = 2048

RESULT = pa.struct([("n_words", pa.int64()), ("log_likelihood", pa.float64())])


def words_of(text: str | None) -> list[bytes]:
    """White-space separated words, lower-cased."""
    return (text or "").lower().encode("utf-8", "replace").split()


class Vocabulary:
    """Numbers of tokens: 0 stands beyond a text's edges, then all pieces of one or two bytes, then frequent words."""

    PIECES = 1 + 2 * (256 + 65536)

    def __init__(self, words: list[bytes]):
        self._number = {w: i for i, w in enumerate(words, self.PIECES)}
        self.size = self.PIECES + len(words)

    @staticmethod
    def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words and how many each has; a word's last piece is marked, so that its end is known."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        pairs = np.frombuffer(b"".join([w + b"\0" if len(w) % 2 else w for w in words]), ">u2").astype(np.int32)
        n = (length + 1) // 2
        last, pieces = np.cumsum(n) - 1, pairs + 257
        odd = last[length % 2 == 1]
        pieces[odd] = 1 + (pairs[odd] >> 8)
        pieces[last] += 256 + 65536
        return pieces, n

    def tokens(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self._number.get, words, repeat(-1)), np.int32, len(words))
        rare = np.flatnonzero(found < 0)
        if len(rare):
            pieces, n = self.spelled([words[i] for i in rare])
            times = np.ones(len(words), np.int64)
            times[rare] = n
            found = np.repeat(found, times)
            found[found < 0] = pieces
        return found


class Tree(NamedTuple):
    """Huffman tree: the turns of token t are ``first[t]:first[t + 1]`` of ``node`` and ``side`` (1 or -1)."""

    first: np.ndarray
    node: np.ndarray
    side: np.ndarray

    def turns(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where each token's turns start, then for every turn its token's place, node and side."""
        n = self.first[tokens + 1] - self.first[tokens]
        start = np.cumsum(n) - n
        place = np.repeat(np.arange(len(tokens)), n)
        at = np.arange(len(place)) + (self.first[tokens] - start)[place]
        return start, place, self.node[at], self.side[at]


def huffman(counts: np.ndarray) -> Tree:
    """A tree in which frequent tokens have short ways; every token has one, seen or not."""
    size = len(counts)
    heap = [(float(c), i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    parent, side = np.zeros(2 * size - 1, np.int32), np.zeros(2 * size - 1, np.int8)
    for new in range(size, 2 * size - 1):
        (a, left), (b, right) = heapq.heappop(heap), heap[0]
        heapq.heapreplace(heap, (a + b, new))
        parent[left] = parent[right] = new
        side[left], side[right] = 1, -1
    here, tokens, found = np.arange(size), np.arange(size), []
    while len(here):
        found.append((tokens, parent[here] - size, side[here]))
        here = parent[here]
        more = here != 2 * size - 2
        here, tokens = here[more], tokens[more]
    owner, node, turn = map(np.concatenate, zip(*found))
    order = np.argsort(owner, kind="stable")
    return Tree(np.searchsorted(owner[order], np.arange(size + 1)), node[order].astype(np.int32), turn[order])


class Network(NamedTuple):
    """Token embeddings, a weight vector for each place around the gap, and a vector and bias for each tree node."""

    embedding: np.ndarray
    place: np.ndarray
    node: np.ndarray
    bias: np.ndarray


PLACES = [d for d in range(-REACH, REACH + 1) if d]


def _around(padded: np.ndarray, n: int) -> list[np.ndarray]:
    """For each place around the gap, what stands there for all ``n`` gaps; ``padded`` has ``REACH`` more on each side."""
    return [padded[REACH + d:REACH + d + n] for d in PLACES]


def _log_sigmoid(x: np.ndarray) -> np.ndarray:
    return np.minimum(x, 0) - np.log1p(np.exp(-np.abs(x)))


def log_likelihood(network: Network, tree: Tree, tokens: np.ndarray) -> float:
    """Sum of the log-probabilities of all tokens of one text, each from its neighbours."""
    total, padded = 0.0, np.pad(tokens, REACH)
    for low in range(0, len(tokens), TOKENS_AT_ONCE):
        part = tokens[low:low + TOKENS_AT_ONCE]
        seen = network.embedding[padded[low:low + len(part) + 2 * REACH]]
        hidden = np.tanh(sum(w * e for w, e in zip(network.place, _around(seen, len(part)))))
        _, place, node, side = tree.turns(part)
        score = np.einsum("ij,ij->i", network.node.take(node, axis=0), hidden.take(place, axis=0)) + network.bias[node]
        total += float(_log_sigmoid(score * side).sum(dtype=np.float64))
    return total


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows`` and the sums of their ``values``."""
    order = np.argsort(rows)
    ordered = rows[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[starts], np.add.reduceat(values.take(order, axis=0), starts, axis=0)


def untrained(tree: Tree, counts: np.ndarray, seed: int = 7) -> Network:
    """A network that knows how frequent tokens are, but not yet what stands around them."""
    dice, size = np.random.default_rng(seed), len(counts)
    passing = np.repeat(counts, np.diff(tree.first))
    left, right = (np.bincount(tree.node, passing * (tree.side == s), size - 1) for s in (1, -1))
    return Network((dice.standard_normal((size, WIDTH)) * 0.1).astype(np.float32), np.ones((len(PLACES), WIDTH), np.float32)
                   + (dice.standard_normal((len(PLACES), WIDTH)) * 0.5).astype(np.float32),
                   np.zeros((size - 1, WIDTH), np.float32), np.log(left / right).astype(np.float32))


class Trainer:
    """Learns from streams of tokens by Adagrad; texts are set apart by ``REACH`` edge tokens."""

    def __init__(self, tree: Tree, network: Network):
        self.tree = tree
        self.network = Network(*(w.copy() for w in network))
        self._squares = [np.full(w.shape[:1], 1e-6, np.float32) for w in self.network]

    def _move(self, which: int, rows, slope: np.ndarray, rate: float = 0.1) -> None:
        square = self._squares[which]
        square[rows] += slope**2 if slope.ndim == 1 else (slope**2).mean(axis=1)
        step = rate / np.sqrt(square[rows])
        self.network[which][rows] -= slope * (step if slope.ndim == 1 else step[:, None])

    def learn(self, stream: np.ndarray, at_once: int = 1024) -> None:
        embedding, place_weights, nodes, bias = self.network
        for low in range(REACH, len(stream) - REACH, at_once):
            n = min(at_once, len(stream) - REACH - low)
            near = stream[low - REACH:low + n + REACH]
            real = np.flatnonzero(near[REACH:REACH + n])
            if not len(real):
                continue
            seen = _around(embedding[near], n)
            hidden = np.tanh(sum(w * e for w, e in zip(place_weights, seen)))
            start, place, node, side = self.tree.turns(near[REACH:REACH + n][real])
            at, vectors = real[place], nodes.take(node, axis=0)
            score = np.einsum("ij,ij->i", vectors, hidden.take(at, axis=0)) + bias[node]
            miss = (-side / (1 + np.exp(np.clip(score * side, -30, 30)))).astype(np.float32)
            back = np.zeros_like(hidden)
            back[real] = np.add.reduceat(miss[:, None] * vectors, start, axis=0)
            back *= 1 - hidden**2
            rows, slope = _summed(node, np.column_stack([miss[:, None] * hidden.take(at, axis=0), miss]))
            self._move(2, rows, slope[:, :-1])
            self._move(3, rows, slope[:, -1])
            to_tokens = np.zeros((len(near), WIDTH), np.float32)
            for w, d in zip(place_weights, PLACES):
                to_tokens[REACH + d:REACH + d + n] += w * back
            self._move(1, slice(None), np.stack([(back * e).sum(axis=0) for e in seen]))
            self._move(0, *_summed(near, to_tokens))


class Model(NamedTuple):
    words: list[bytes]
    tree: Tree
    network: Network


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs over all texts."""
    result = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(words_of(text.as_py()))
            if len(total) > 500_000:
                yield pa.record_batch([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], schema=result)
                total.clear()
        yield pa.record_batch([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], schema=result)

    return documents.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def piece_counts(rare: DataFrame) -> np.ndarray:
    """How often each piece occurs in the words of ``rare`` (``word, n``)."""
    result = pa.schema([("token", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, total = Vocabulary([]), np.zeros(Vocabulary.PIECES, np.int64)
        for batch in batches:
            pieces, n = vocabulary.spelled(batch["word"].to_pylist())
            np.add.at(total, pieces, np.repeat(batch["n"].to_numpy(), n))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(total[seen])], schema=result)

    found = rare.mapInArrow(count, "token int, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(Vocabulary.PIECES)
    total[found["token"].to_numpy()] = found["n"].to_numpy()
    return total


def _rows(network: Network) -> np.ndarray:
    """All weights as rows: embeddings, tree nodes with their bias, places."""
    embedding, place, node, bias = network
    return np.vstack([np.pad(embedding, ((0, 0), (0, 1))), np.column_stack([node, bias]), np.pad(place, ((0, 0), (0, 1)))])


def _network(rows: np.ndarray) -> Network:
    size = (len(rows) - len(PLACES) + 1) // 2
    embedding, node, place = np.split(rows, [size, 2 * size - 1])
    return Network(*map(np.ascontiguousarray, (embedding[:, :-1], place[:, :-1], node[:, :-1], node[:, -1])))


def _streams(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Texts as streams of about a million tokens."""
    edge = np.zeros(REACH, np.int32)
    held, n = [edge], 0
    for batch in batches:
        for text in batch.column(0):
            held += [vocabulary.tokens(words_of(text.as_py())), edge]
            n += len(held[-2])
            if n > 1_000_000:
                yield np.concatenate(held)
                held, n = [edge], 0
    if n:
        yield np.concatenate(held)


def average_of_copies(texts: DataFrame, words: list[bytes], tree: Tree, network: Network, passes: int = 1) -> Network:
    """The average of copies of ``network``, each after learning from one partition of ``texts``.

    A weight counts in the average as often as its copy used it, so what few
    copies met is not diluted by the others.
    """
    shared = texts.sparkSession.sparkContext.broadcast((words, tree, network))
    result = pa.schema([("block", pa.int32()), ("rows", pa.binary()), ("uses", pa.binary()), ("weights", pa.binary())])
    columns = "block int, rows binary, uses binary, weights binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tree, network = shared.value
        streams = _streams(batches, Vocabulary(words))
        trainer, seen = Trainer(tree, network), np.zeros(len(tree.first) - 1)
        if passes > 1:
            streams = list(streams) * passes
        for stream in streams:
            trainer.learn(stream)
            seen += np.bincount(stream, minlength=len(seen))
        real = np.append(0, seen[1:])
        if not real.any():
            return
        passed = np.bincount(tree.node, np.repeat(real, np.diff(tree.first)), len(seen) - 1)
        uses, weights = np.concatenate([seen, passed, np.full(len(PLACES), real.sum())]), _rows(trainer.network)
        for block in range(-(-len(uses) // ROWS_A_BLOCK)):
            rows = np.flatnonzero(uses[block * ROWS_A_BLOCK:(block + 1) * ROWS_A_BLOCK]) + block * ROWS_A_BLOCK
            if len(rows):
                parts = rows.astype(np.int32), uses[rows], weights[rows].astype(np.float32)
                yield pa.record_batch([pa.array([block], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)], schema=result)

    def average(copies: pa.Table) -> pa.Table:
        block = copies["block"][0].as_py()
        total, uses = np.zeros((ROWS_A_BLOCK, WIDTH + 1)), np.zeros(ROWS_A_BLOCK)
        for copy in copies.to_pylist():
            rows, n = np.frombuffer(copy["rows"], np.int32) - block * ROWS_A_BLOCK, np.frombuffer(copy["uses"])
            total[rows] += n[:, None] * np.frombuffer(copy["weights"], np.float32).reshape(-1, WIDTH + 1)
            uses[rows] += n
        rows = np.flatnonzero(uses)
        parts = (rows + block * ROWS_A_BLOCK).astype(np.int32), uses[rows], (total[rows] / uses[rows, None]).astype(np.float32)
        return pa.table([pa.array([block], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)], schema=result)

    weights = _rows(network)
    for block in texts.mapInArrow(learn, columns).groupBy("block").applyInArrow(average, columns).toLocalIterator():
        weights[np.frombuffer(block["rows"], np.int32)] = np.frombuffer(block["weights"], np.float32).reshape(-1, WIDTH + 1)
    return _network(weights)


def train(documents: DataFrame) -> Model:
    """A model of ``documents`` (column ``text``): vocabulary, tree and network come from all texts."""
    counts = materialize(word_counts(documents), "word-counts")
    frequent = counts.where(F.col("n") >= LEAST_COUNT).orderBy(F.desc("n"), "word").toArrow()
    words = [bytes(w) for w in frequent["word"].to_pylist()]
    seen = np.concatenate([piece_counts(counts.where(F.col("n") < LEAST_COUNT)), frequent["n"].to_numpy()])
    total = int(seen.sum())
    tree = huffman(seen + 0.01)
    network = untrained(tree, seen + 0.01)
    if total:
        texts = documents.select("text").coalesce(-(-total // TOKENS_A_COPY))
        network = average_of_copies(texts, words, tree, network, passes=min(100, -(-SMALL_CORPUS // total)))
    return Model(words, tree, network)


def likelihood(text: Column | str, model: Model, documents: DataFrame) -> Column:
    """``(n_words, log_likelihood)`` of a whole text; 0 and 0.0 without words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        words, tree, network = shared.value
        vocabulary = Vocabulary(words)

        def score(text):
            found = words_of(text)
            return {"n_words": len(found), "log_likelihood": log_likelihood(network, tree, vocabulary.tokens(found))}

        return score

    return text_function(RESULT, start)(text)


def score_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_likelihood, score``: score is the mean per word, null without words."""
    scored = documents.select("doc_id", likelihood("text", train(documents), documents).alias("s")).select("doc_id", "s.*")
    return scored.withColumn("score", F.col("log_likelihood") / F.nullif("n_words", F.lit(0)))
