"""Nearest neighbours by inner product: a blocked matrix join that is exact.

Queries and candidates are cut into blocks; each pair of blocks is one tile and
one task's work. A tile multiplies int8 copies of its vectors, which gives
every inner product with a bound on its error; only pairs that can still be
among a query's nearest are computed from the original numbers. The tiles'
short lists are then merged by heap. Every query meets every candidate, so work
grows with queries times candidates while a task's memory stays fixed.
"""

from __future__ import annotations

import heapq
import math
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 4096
ROWS_AT_ONCE = 256


def usable(vector: str) -> Column:
    """Whether a vector can be compared: no null or non-finite component, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, their scales, the rows' lengths and the lengths of what rounding left over."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    rest = vectors - small * scale[:, None]
    return small, scale, np.linalg.norm(vectors, axis=1), np.linalg.norm(rest, axis=1)


def tile_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int):
    """Per query its ``k`` nearest of the candidates: ``(row, ids, scores)``, ties to the smaller id.

    An id that several candidates share counts once, with its best score.
    |q·c − q̂·ĉ| ≤ |q̂||c−ĉ| + |q−q̂||c| for the rounded q̂ and ĉ, and |q̂| ≤ |q| + |q−q̂|.
    Floating-point sums of both products are off by less than ``rounding`` times |q||c|.
    """
    q8, q_scale, q_size, q_rest = _quantised(queries)
    c8, c_scale, c_size, c_rest = _quantised(candidates)
    # float32 holds these integer sums exactly up to 1,040 dimensions.
    kind = np.float32 if queries.shape[1] <= 1040 else np.float64
    turned = c8.T.astype(kind)
    rounding = 8 * (queries.shape[1] + 8) * np.finfo(np.float64).eps
    by_id = np.argsort(ids, kind="stable")
    starts = np.flatnonzero(np.diff(ids[by_id], prepend=ids[by_id[0]] - 1))
    repeated = len(starts) < len(ids)
    for low in range(0, len(queries), ROWS_AT_ONCE):
        rows = slice(low, low + ROWS_AT_ONCE)
        near = (q8[rows].astype(kind) @ turned) * (q_scale[rows, None] * c_scale)
        slack = ((q_size[rows] + q_rest[rows])[:, None] * c_rest + q_rest[rows, None] * c_size) * (1 + 1e-9)
        slack += q_size[rows, None] * c_size * rounding
        own = query_ids[rows, None] == ids
        least = np.where(own, -np.inf, near - slack)
        if repeated:
            least = np.maximum.reduceat(least[:, by_id], starts, axis=1)
        bar = np.partition(least, -k, axis=1)[:, -k, None] if least.shape[1] > k else -np.inf
        row, column = np.nonzero(~(near + slack < bar) & ~own)
        score = np.zeros(len(row))
        for d in range(queries.shape[1]):
            score += queries[row + low, d] * candidates[column, d]
        order = np.lexsort((ids[column], -score, row))
        if repeated:
            pairs = np.stack([row[order], ids[column[order]]])
            order = order[np.sort(np.unique(pairs, axis=1, return_index=True)[1])]
        row, column, score = row[order], column[order], score[order]
        first = np.searchsorted(row, np.arange(len(near) + 1))
        for i, (a, b) in enumerate(zip(first, first[1:])):
            if b > a:
                yield low + i, ids[column[a:min(b, a + k)]], score[a:min(b, a + k)]


def _tile(k: int):
    result = pa.schema([("query_id", pa.int64()), ("part", pa.int32()), ("nearest", pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))])

    def work(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids = rows["vec_id"].to_numpy()
        vectors = np.asarray(pa.compute.list_flatten(rows["vector"]), dtype=np.float64).reshape(len(ids), -1)
        asks = np.asarray(rows["asks"])
        out = [] if asks.all() or not asks.any() else tile_nearest(
            ids[asks], vectors[asks], ids[~asks], vectors[~asks], k)
        asking = ids[asks]
        found = [(int(asking[row]), [{"score": s, "vec_id": i} for s, i in zip(scores.tolist(), near.tolist())])
                 for row, near, scores in out]
        part = pa.array([rows["j"][0].as_py()] * len(found), pa.int32())
        return pa.table([pa.array([q for q, _ in found], pa.int64()), part, pa.array([n for _, n in found], result.field(2).type)],
                        schema=result)

    return work


def _merged(k: int):
    result = pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())]))

    @F.arrow_udf("array<struct<vec_id: bigint, score: double>>")
    def merge(lists: pa.Array) -> pa.Array:
        def nearest(tiles):
            ordered, seen = heapq.merge(*tiles, key=lambda x: (-x["score"], x["vec_id"])), set()
            return list(islice((x for x in ordered if not (x["vec_id"] in seen or seen.add(x["vec_id"]))), k))

        return pa.array([nearest(tiles) for tiles in lists.to_pylist()], result)

    return merge


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest other vectors, nearest first.

    Both tables have ``vec_id, embedding``. Nearness is the inner product in
    double precision; ties go to the smaller id. A query never meets a
    candidate of its own id, an id that occurs twice is listed once with its
    best score, and vectors of different length are not compared. Null
    vectors, zero vectors and vectors with null or non-finite components take
    no part; a query without candidates has no rows.
    """
    clean = lambda rows: rows.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    queries, vectors = clean(queries), clean(vectors)
    across = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    down = max(1, math.ceil(vectors.count() / CANDIDATE_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = queries.select("*", F.lit(True).alias("asks"), block(across).alias("i"), every(down).alias("j")).unionByName(
        vectors.select("*", F.lit(False).alias("asks"), block(down).alias("j"), every(across).alias("i")))
    tiles = rows.withColumn("size", F.size("vector")).groupBy("size", "i", "j").applyInArrow(
        _tile(k), "query_id bigint, part int, nearest array<struct<score: double, vec_id: bigint>>")
    # In two steps, so that no row holds a list from every block of a large table.
    some = tiles.groupBy("query_id", F.floor(F.col("part") / math.isqrt(down)).alias("part")).agg(F.collect_list("nearest").alias("tiles"))
    merged = some.select("query_id", _merged(k)("tiles").alias("nearest")).groupBy("query_id").agg(
        F.collect_list("nearest").alias("tiles")).select("query_id", F.posexplode(_merged(k)("tiles")).alias("place", "near"))
    return merged.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "near.vec_id", "near.score")
