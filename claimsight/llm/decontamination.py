"""Finding benchmark passages inside documents: Wu-Manber search for many passages at once.

Every run of ten words of a benchmark item is a window to look for. The search
looks at the last two words of the place where a window could end: a shift
table says how far it can jump because no window has these two words nearer to
its end, so most words are never looked at. Where no jump is possible, the
windows that end with these words are compared word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.texts import text_function
from claimsight.session import materialize

WINDOW = 10
#: Benchmark text that one search holds in memory, where its tables take about 120 times as much; larger benchmarks
#: are searched in several passes.
MAX_BENCHMARK_BYTES = 4_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


class PassageSearch:
    """Wu-Manber tables for windows that all have ``size`` words."""

    def __init__(self, size: int, windows: dict[tuple[bytes, ...], set[str]]):
        self._size, self._block = size, min(2, size)
        self._far = size - self._block + 1
        self._shifts: dict[tuple[bytes, ...], int] = {}
        self._ends: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self._block, size + 1):
                block = window[end - self._block:end]
                self._shifts[block] = min(size - end, self._shifts.get(block, self._far))
            self._ends[window[size - self._block:]][window] = items

    def find(self, words: list[bytes]):
        """``(first word, items)`` of every occurrence."""
        size, width, far, shift = self._size, self._block, self._far, self._shifts.get
        end = size
        while end <= len(words):
            block = tuple(words[end - width:end])
            step = shift(block, far)
            if not step:
                items = self._ends[block].get(tuple(words[end - size:end]))
                if items:
                    yield end - size, items
                step = 1
            end += step


def index_items(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[tuple[int, dict]]:
    """``(words, windows with their items)`` for each window length: shorter items are one window."""
    by_size: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        if size:
            for i in range(len(words) - size + 1):
                by_size[size][tuple(words[i:i + size])].add(item)
    return [(size, dict(windows)) for size, windows in sorted(by_size.items())]


def _search(text: str, shared) -> Column:
    def start():
        searches = [(size, PassageSearch(size, windows)) for size, windows in shared.value]

        def find(document):
            words, hits, items = words_of(document), set(), set()
            for size, search in searches:
                for first, found in search.find(words):
                    hits.update(range(first, first + size))
                    items |= found
            return {"n_words": len(words), "hits": sorted(hits), "items": sorted(items)}

        return find

    return text_function(FOUND, start)(text)


def passages(benchmark: DataFrame, window: int = WINDOW, max_bytes: int = MAX_BENCHMARK_BYTES) -> list:
    """The benchmark's windows as broadcasts of at most about ``max_bytes`` of text each.

    ``benchmark`` has ``item_id, text``. Rows with a null id are left out;
    rows that share an id are parts of one item.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, math.ceil(size / max_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(index_items([tuple(r) for r in items.where(part == i).collect()], window)) for i in range(parts)]


def contaminated(text: str, found: list) -> Column:
    """Whether a text holds any window of the given :func:`passages`."""
    return F.greatest(F.lit(False), *[F.size(_search(text, shared)["hits"]) > 0 for shared in found])


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   max_bytes: int = MAX_BENCHMARK_BYTES) -> DataFrame:
    """``doc_id, n_words, hits, items``: positions of words inside benchmark passages, and the items they are from.

    One row per row of ``doc_id, text``, also where ids repeat or are null; null
    texts have no words.
    """
    found = passages(benchmark, window, max_bytes)
    search = lambda rows, shared, *key: rows.select(*key, _search("text", shared).alias("f")).select(*key, "f.*")
    if len(found) == 1:
        return search(documents, found[0], "doc_id")
    # Written once, so that every pass sees the same row numbers.
    numbered = materialize(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered-documents")
    together = reduce(DataFrame.unionByName, [search(numbered, shared, "row", "doc_id") for shared in found])
    merged = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return together.groupBy("row", "doc_id").agg(F.max("n_words").alias("n_words"), merged("hits"), merged("items")).drop("row")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every document."""
    return find_benchmark(documents, benchmark).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
