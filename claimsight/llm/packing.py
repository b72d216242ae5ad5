"""Packing documents into training sequences with little padding.

Documents are cut into pieces no longer than a sequence. Packing then needs
only the histogram of piece lengths, which has at most as many entries as a
sequence has tokens: going from the longest length to the shortest, pieces join
the shortest packs that have room, many at a time, as counts of packing
patterns. The patterns are joined back to the pieces by each piece's rank
among those of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.llm.texts import text_function
from claimsight.llm.tokens import text_encoder
from claimsight.session import materialize

WIDTH = 4


def cut(n_tokens: int, size: int, grain: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full sequences, then whole grains, then what is left."""
    bounds = [*range(0, n_tokens, size), n_tokens]
    rest = n_tokens - bounds[-2]
    if grain < rest < size and rest % grain:
        bounds.insert(-1, n_tokens - rest % grain)
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048, grain: int = 256) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens``: the pieces of every document of ``doc_id, text``.

    ``end_id`` closes each document; null texts are empty, so that every
    document has at least one piece.
    """
    piece = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())])

    def start():
        encoder, end = text_encoder(tokenizer_file), int(end_id).to_bytes(WIDTH, "little")

        def pieces(text):
            ids = encoder.encode(text) + end
            n = len(ids) // WIDTH
            return [{"start": a, "length": m, "ids_crc32": zlib.crc32(ids[a * WIDTH:(a + m) * WIDTH]), "doc_tokens": n}
                    for a, m in cut(n, size, grain)]

        return pieces

    return documents.select("doc_id", F.explode(text_function(pa.list_(piece), start)("text")).alias("p")).select("doc_id", "p.*")


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in a pack, number of such packs)``, from how many pieces there are of each length.

    Each length, longest first, goes to the shortest packs; what doesn't fit
    anywhere opens new packs.
    """
    packs: list[dict[tuple[int, ...], int]] = [{} for _ in range(size + 1)]  # by tokens held

    def add(pattern: tuple[int, ...], count: int) -> None:
        held = packs[sum(pattern)]
        held[pattern] = held.get(pattern, 0) + count

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for held in range(size - length + 1):
            while left and packs[held]:
                pattern, count = packs[held].popitem()
                used = min(left, count)
                if used < count:
                    packs[held][pattern] = count - used
                add(pattern + (length,), used)
                left -= used
        full = size // length
        for pieces, times in ((full, left // full), (left % full, 1)):
            if pieces and times:
                add((length,) * pieces, times)
    return [(pattern, count) for held in packs for pattern, count in held.items()]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """``length, first rank, last rank, first sequence, offset`` of each place in each pattern."""
    slots, used, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, used[length], used[length] + count - 1, sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return slots


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each piece in a sequence of at most ``size`` tokens.

    ``pieces`` has ``doc_id, start, length`` with lengths from 1 to ``size``.
    Each piece gets exactly one place; the places of a sequence have no gaps.
    """
    spark = pieces.sparkSession
    # Ranks are counted within buckets, so that a length that many pieces share is spread over tasks.
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = materialize(pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets))), "pieces")
    counts = pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start")
    ranked = pieces.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["length", "bucket"]).withColumn(
        "rank", F.col("before") + F.col("place"))
    # At most ``size`` rows reach the driver.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(_slots(shortest_pack_first(histogram, size)),
                                  "slot_length bigint, low bigint, high bigint, sequence bigint, offset bigint")
    # As many rows as the patterns have places, which depends on ``size`` alone.
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("low"), F.col("high")))
    return placed.select(*[c for c in pieces.columns if c != "bucket"],
                         (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` for every piece of every document."""
    return pack(token_pieces(documents, tokenizer_file, end_id, size), size)
