"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def text_function(result: pa.DataType, start: Callable[[], Callable[[str | None], object]]) -> Callable[..., Column]:
    """A column function that maps each whole text to a value of type ``result``.

    ``start`` runs once per task and returns the function from a text (or
    None) to its value, so that a task can load a model or fill a cache once.
    """

    @F.arrow_udf(from_arrow_type(result))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            yield pa.array([work(text.as_py()) for text in batch], result)

    return run


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of ``key``: the same rows on every run."""
    return rows.orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(limit)


#: Longer words are rare and could fill a worker's memory, so they are not remembered.
LONGEST_WORD = 100


class BoundedCache(dict):
    """Remembers what ``make`` returned for the words used lately: from ``size`` to twice as many."""

    def __init__(self, make: Callable[[str], object], size: int = 400_000):
        super().__init__()
        self._make, self._size, self._older = make, size, {}

    def __missing__(self, word):
        value = self._older.get(word)
        if value is None:
            value = self._make(word)
            if len(word) > LONGEST_WORD:
                return value
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[word] = value
        return value
