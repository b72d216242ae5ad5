"""Grouped mode: the most frequent non-null value per key.

Counted in two partial aggregations, so a hot key is combined map-side before
any shuffle and no group is ever collected into a list. Ties go to the
smallest value in code-point order (Spark's binary string order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows per ``(key, value)`` for non-null values: ``key, value, _n`` (mergeable by summing ``_n``)."""
    return df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))


def grouped_mode(df: DataFrame, key: str, value: str, rows_name: str = "mode_rows") -> DataFrame:
    """``key, value, rows_name`` for keys having at least one non-null value."""
    return mode_from_counts(value_counts(df, key, value), key, value, rows_name)


def mode_from_counts(counts: DataFrame, key: str, value: str, rows_name: str = "mode_rows") -> DataFrame:
    """The mode per key from a :func:`value_counts` table."""
    best = counts.groupBy(key).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v"))).alias("_best")
    )
    return best.select(key, F.col("_best.v").alias(value), (-F.col("_best.neg")).alias(rows_name))
