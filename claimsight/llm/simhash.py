"""Near-duplicate texts by SimHash fingerprints, linked with BK-trees.

Texts that share most of their word shingles get 64-bit fingerprints that
differ in few bits. To find all pairs within the radius, distinct fingerprints
are dealt out by parts of their bits: fingerprints that differ in r bits agree
in at least two of any r + 2 parts. Each shard holds its fingerprints in a
BK-tree, where children hang at their distance from the parent, and a search
follows only edges within the radius. Links then join into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.texts import text_function
from claimsight.operators.graph import connected_components
from claimsight.session import materialize

SEED = 42


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash: a bit is set if more than half of the shingles' XXH64 hashes have it.

    Words are split at ASCII white space with A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """:func:`fingerprint_of` as a column of longs."""
    return text_function(pa.int64(), lambda: lambda t: fingerprint_of(t, shingle_words))(text)


class BKTree:
    """Distinct integers under Hamming distance; ``near`` visits only edges that can lead within the radius."""

    def __init__(self, root: int):
        self._root = (root, {})

    def add(self, value: int) -> None:
        node = self._root
        while (child := node[1].get(d := (node[0] ^ value).bit_count())) is not None:
            node = child
        node[1][d] = (value, {})

    def near(self, value: int, radius: int) -> Iterator[int]:
        stack = [self._root]
        while stack:
            here, children = stack.pop()
            d = (here ^ value).bit_count()
            if d <= radius:
                yield here
            stack.extend(child for edge, child in children.items() if d - radius <= edge <= d + radius)


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever is within ``radius`` bits in one shard: at most one per fingerprint."""
    leader = {v: v for v in values}

    def lead(v: int) -> int:
        while leader[v] != v:
            leader[v] = v = leader[leader[v]]
        return v

    tree, links = BKTree(values[0]), []
    for value in values[1:]:
        for other in tree.near(value, radius):
            a, b = lead(value), lead(other)
            if a != b:
                leader[a] = b
                links.append((value, other))
        tree.add(value)
    return links


def fingerprint_links(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """``a, b``: links that join all distinct ``fingerprint`` values within ``radius`` bits, directly or in steps."""
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(1 << bit for p in pair for bit in range(cuts[p], cuts[p + 1])) for pair in combinations(range(parts), 2)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits"))
                     for i, m in enumerate(masks)])
    shards = fingerprints.select("fingerprint", F.explode(keys).alias("shard")).groupBy("shard").agg(
        F.collect_list("fingerprint").alias("values")).where(F.size("values") > 1).select("values")
    result = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = (1 << 64) - 1
        for batch in batches:
            links = [p for v in batch.column(0) for p in shard_links([x & mask for x in v.as_py()], radius)]
            ends = np.array(links, dtype=np.uint64).reshape(-1, 2).astype(np.int64)
            yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], schema=result)

    return shards.mapInArrow(link, "a bigint, b bigint")


def _classes(documents: DataFrame, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, fingerprint`` of every document, and ``known, component_id`` of every distinct fingerprint."""
    prints = materialize(documents.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    links = materialize(fingerprint_links(distinct, radius).distinct(), "fingerprint-links")
    linked = links.select(F.explode(F.array("a", "b")).alias("fingerprint")).distinct().join(distinct, "fingerprint")
    joined = connected_components(linked.select(F.col("fingerprint").alias("node")), links).select(
        F.col("node").alias("fingerprint"), F.col("component_id").alias("class"))
    smallest = joined.join(distinct, "fingerprint").groupBy("class").agg(F.min("first_doc").alias("component_id"))
    classes = joined.join(smallest, "class").select("fingerprint", "component_id")
    return prints, distinct.join(classes, "fingerprint", "left").select(
        F.col("fingerprint").alias("known"), F.coalesce("component_id", "first_doc").alias("component_id"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document of ``doc_id, text``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    texts without words among them; ``component_id`` is the smallest ``doc_id``
    that links lead to, the document itself included.
    """
    prints, classes = _classes(documents, shingle_words, radius)
    return prints.join(classes, prints["fingerprint"] == classes["known"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``component_id``: the smallest ``doc_id`` of each group that :func:`near_duplicates` finds, once each.

    Copies are reduced to one row per fingerprint before anything is joined.
    """
    return _classes(documents, shingle_words, radius)[1].select("component_id").distinct()
