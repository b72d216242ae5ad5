"""Token-id files: ids in blocks, each block turned into byte planes and compressed plane by plane.

A token id takes four bytes of which the upper ones hardly change. Storing the
first bytes of a block together, then the second bytes, and so on, lets
zstandard squeeze each plane by itself. A file is a Parquet table with one row
per chunk of whole documents: the chunk's index (documents, lengths, place in
the file, size of every plane) beside the planes, so Spark's writers commit it
on any shared storage and readers can fetch single chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.llm.tokens import text_encoder

BLOCK_IDS = 16_384
CHUNK_IDS = 8 * BLOCK_IDS
WIDTH = 4

CHUNK = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())])
CHUNK_DDL = ("shard int, chunk int, start bigint, n_ids bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
             "plane_sizes array<int>, planes binary")


def to_planes(ids: bytes) -> tuple[list[int], bytes]:
    """Compressed sizes and data of the byte planes of ``ids`` (little-endian 32-bit), block after block."""
    pack = zstandard.ZstdCompressor(level=3).compress
    cells = np.frombuffer(ids, np.uint8).reshape(-1, WIDTH)
    planes = [pack(np.ascontiguousarray(cells[low:low + BLOCK_IDS, p]).tobytes())
              for low in range(0, len(cells), BLOCK_IDS) for p in range(WIDTH)]
    return [len(p) for p in planes], b"".join(planes)


def from_planes(sizes: list[int], data: bytes) -> bytes:
    """The ids that :func:`to_planes` was given."""
    unpack, ends = zstandard.ZstdDecompressor().decompress, [0, *accumulate(sizes)]
    planes = [np.frombuffer(unpack(data[a:b]), np.uint8) for a, b in zip(ends, ends[1:])]
    return b"".join(np.stack(planes[i:i + WIDTH], axis=1).tobytes() for i in range(0, len(planes), WIDTH))


def write_token_planes(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``documents`` (``doc_id, text``) and write the ids to ``path`` in order of ``doc_id``.

    ``end_id`` closes each document; null texts are empty. Documents with
    equal ids follow each other in no fixed order, null ids come first. An empty
    table writes a table without chunks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        end, chunk, start = np.array([end_id], "<u4").tobytes(), 0, 0
        docs, lengths, texts = [], [], []

        def closed() -> pa.RecordBatch:
            sizes, data = to_planes(b"".join(texts))
            row = [shard, chunk, start, sum(lengths), docs, lengths, sizes, data]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, CHUNK)], schema=CHUNK)

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                docs.append(doc.as_py())
                lengths.append(len(ids) // WIDTH)
                texts.append(ids)
                if sum(lengths) >= CHUNK_IDS if len(lengths) % 16 == 0 or lengths[-1] >= BLOCK_IDS else False:
                    yield closed()
                    chunk, start = chunk + 1, start + sum(lengths)
                    docs, lengths, texts = [], [], []
        if docs:
            yield closed()

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, CHUNK_DDL).write.option(
        "compression", "uncompressed").parquet(path)


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: every document of a token-id table.

    ``ids`` are little-endian unsigned 32-bit; ``start`` counts the ids of all
    documents before this one.
    """
    chunks = spark.read.schema(CHUNK_DDL).parquet(path)
    # One row per file written: small enough to add up in one task and to broadcast.
    shards = chunks.groupBy("shard").agg(F.min(F.struct("chunk", F.element_at("doc_ids", 1).alias("doc"))).alias("first"),
                                         F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("first.doc").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))
    result = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                c = {name: batch.column(i)[row].as_py() for i, name in enumerate(batch.schema.names)}
                ids, ends = from_planes(c["plane_sizes"], c["planes"]), [0, *accumulate(c["doc_tokens"])]
                yield pa.record_batch([
                    pa.array(c["doc_ids"], pa.int64()), pa.array([c["offset"] + c["start"] + e for e in ends[:-1]], pa.int64()),
                    pa.array(c["doc_tokens"], pa.int64()),
                    pa.array([ids[a * WIDTH:b * WIDTH] for a, b in zip(ends, ends[1:])], pa.binary())], schema=result)

    placed = chunks.join(F.broadcast(offsets), "shard")
    return placed.select("start", "offset", "doc_ids", "doc_tokens", "plane_sizes", "planes").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_digest(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the ids of all documents to ``path``, read them back, and list every document's place and checksum."""
    write_token_planes(documents, path, tokenizer_file, end_id)
    return read_token_planes(documents.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
