"""Whiten embeddings: turn them onto their main directions, each with variance one.

The covariance must be exact, since small eigenvalues are differences of large
sums. Entries become whole numbers, and each block of vectors is turned into bit
planes: for every dimension and bit, one bit per vector, 64 to a word. The
product sum of two dimensions is then the number of set bits that their planes
share, weighted by powers of two. Spark adds up the blocks' sums; the matrix is
centred in whole numbers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.session import materialize

SCALE, OFFSET = 1024, 100_000
#: Entries beyond this size can't be turned into longs; their vectors are left out like those with infinite entries.
LARGEST = 2.0**52
#: Entries in a block of vectors.
BLOCK = 1 << 22

SUMS = "i int, j int, total decimal(38,0)"


def usable(vector: Column | str) -> Column:
    """True for vectors that are not null or empty and hold only finite numbers."""
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Entries as longs, one row per vector."""
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Exact sums and product sums of the columns of ``x``, by counting the bits that their planes share."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-rows // 64) * 64, dims), np.uint64)
    padded[:rows] = shifted
    planes = np.empty((dims, bits, len(padded) // 64), np.uint64)
    for b in range(bits):
        set_bits = (padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8)
        planes[:, b] = np.packbits(np.ascontiguousarray(set_bits.T), axis=1).view(np.uint64)
    # Weighted counts fit 64 bits for entries of ordinary size; Python's own integers hold the rest.
    exact = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    weight = np.array([1 << b for b in range(bits)], exact)
    products = np.zeros((dims, dims), object)
    for i in range(dims):
        for b in range(bits):
            shared = np.bitwise_count(planes[i, b] & planes[i:]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (shared.astype(exact) @ weight).astype(object) * (1 << b)
    products = np.triu(products) + np.triu(products, 1).T
    sums = (np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(exact) @ weight).astype(object)
    low = low.astype(object)
    # Undo the shift: (a + s)(b + t) = ab + at + bs + st.
    products += np.outer(sums, low) + np.outer(low, sums) + rows * np.outer(low, low)
    return list(sums + rows * low), products


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns: the number of vectors, sums per dimension, and components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def fit(vectors: DataFrame, vector: str = "embedding") -> Whitening | None:
    """Learn from every usable vector; None if there is none. All must have the same number of dimensions."""
    rows = vectors.where(usable(vector)).select(F.col(vector).cast("array<double>").alias("v"))
    shape = rows.agg(F.count(F.lit(1)), F.min(F.size("v")), F.max(F.size("v"))).first()
    n, dims = shape[0], shape[1]
    if not n:
        return None
    if dims != shape[2]:
        raise ValueError(f"vectors have between {dims} and {shape[2]} dimensions")

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(dims)
        pairs = [np.concatenate([np.full(dims, -1), upper[0]]), np.concatenate([np.arange(dims), upper[1]])]

        def sums_of(block: list[np.ndarray]) -> pa.RecordBatch:
            sums, products = cross_products(np.concatenate(block))
            totals = pa.array([*map(int, sums), *map(int, products[upper])], pa.decimal128(38, 0))
            return pa.record_batch([pa.array(pairs[0], pa.int32()), pa.array(pairs[1], pa.int32()), totals], ["i", "j", "total"])

        block, held = [], 0
        for batch in batches:
            if batch.num_rows:
                block.append(whole_numbers(_matrix(batch.column(0), dims)))
                held += batch.num_rows
            if held * dims >= BLOCK:
                yield sums_of(block)
                block, held = [], 0
        if held:
            yield sums_of(block)

    # As many rows as pairs of dimensions, however many vectors there are.
    totals = rows.mapInArrow(partial, SUMS).groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()
    sums, products = [0] * dims, np.zeros((dims, dims), object)
    for i, j, total in totals:
        if i < 0:
            sums[j] = int(total)
        else:
            products[i, j] = products[j, i] = int(total)
    s = np.array(sums, object)
    scatter = n * products - np.outer(s, s)
    covariance = (scatter / (n * n)).astype(np.float64)
    values, directions = np.linalg.eigh(covariance)
    values, directions = np.maximum(values[::-1], 0), directions[:, ::-1]
    total = float(np.trace(covariance))
    # What is left of a direction without variance is rounding of the larger ones.
    values = np.where(values > (values[0] * dims * np.finfo(np.float64).eps), values, 0)
    return Whitening(n, sums, directions.T, values, values / total if total else values)


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", components: int = 8) -> DataFrame:
    """Usable rows with ``deviation`` and ``whitened``, the place of each vector on the first ``components`` directions.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum)**2``,
    null where it exceeds a long. Directions without variance give null.
    """
    dims, n = len(model.sums), model.n
    whole_mean = np.array([s // n for s in model.sums], np.int64)
    rest = np.array([s % n for s in model.sums], object)
    scale = np.array([1 / np.sqrt(v) if v else np.nan for v in model.variances[:components]])
    project = model.components[:components].T * scale
    mean_part = np.array([int(r) / n for r in rest])

    @F.arrow_udf("deviation long, whitened array<double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = whole_numbers(_matrix(batch, dims)) - whole_mean
            widest = n * (int(np.abs(x).max(initial=0)) + 1)
            centred = x * n - rest.astype(np.int64) if widest * widest * dims < 2**63 else x.astype(object) * n - rest
            squares = (centred * centred).sum(axis=1)
            deviation = pa.array([int(d) if d < 2**63 else None for d in squares], pa.int64())
            places = (x - mean_part) @ project
            flat = pa.array(places.ravel(), from_pandas=True)
            starts = np.arange(len(places) + 1, dtype=np.int32) * places.shape[1]
            yield pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(starts, flat)], ["deviation", "whitened"])

    placed = vectors.where(usable(vector)).withColumn("_placed", run(F.col(vector).cast("array<double>")))
    return placed.select(*vectors.columns, "_placed.deviation", "_placed.whitened")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest distance of the whitened vectors' covariance from the identity, measured on all of them."""
    at = [F.get("whitened", F.lit(i)) for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(at[i], at[j]) for i, j in pairs]).first()
    errors = [abs(c - (i == j)) for c, (i, j) in zip(found, pairs) if c is not None]
    return max(errors, default=None)


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per usable vector of ``vec_id, embedding`` and component, with how well the whitening worked.

    ``vec_id, component, n, deviation, whitened, explained, identity_error``;
    no rows if no vector is usable. Repeated rows count as often as they occur.
    """
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    vectors = vectors.select("vec_id", "embedding")
    model = fit(vectors)
    if model is None:
        empty = vectors.where("false").select("vec_id", F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"))
        return empty.select("*", F.lit(0).cast("long").alias("deviation"),
                            *[F.lit(0.0).alias(c) for c in columns[4:]])
    components = min(components, len(model.sums))
    placed = materialize(whiten(vectors, model, components=components).select("vec_id", "deviation", "whitened"), "whitened")
    error = F.lit(identity_error(placed, components)).cast("double")
    shares = F.lit([float(e) for e in model.explained[:components]])
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), error.alias("identity_error"))
