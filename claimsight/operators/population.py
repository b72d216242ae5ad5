"""Exact population statistics over entities without a single-task window.

For a value among ``n`` entities let ``below`` be the number of entities with
a strictly smaller value and ``ties`` the number with an equal value (itself
included). Exact quantiles with linear interpolation, average percentile ranks
and inclusive cut-offs all follow from ``(below, ties, n)``:

* value <= quantile(p)  <=>  below <= p * (n - 1)
* value >= quantile(p)  <=>  below + ties - 1 >= p * (n - 1)
* average rank / n      =    (below + (ties + 1) / 2) / n

How the statistics are computed at scale:

1. Entities are reduced to one row per distinct value with its multiplicity,
   so a value shared by millions of entities is a single row.
2. One pass draws approximate quantiles of the distinct values and splits
   them into order-preserving buckets, as many as there are shuffle partitions
   (``Bucketizer`` does a binary search per row, JVM-side).
3. Bucket totals (one row per bucket) are
   prefix-summed and broadcast; a running sum partitioned by bucket gives
   the rank inside each bucket.

Bucket boundaries affect balance only, never the answer.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.session import materialize


def running_totals(rows: DataFrame, value: str, amounts: list[str], within: list[str] = []) -> DataFrame:
    """Add, for each amount, its sum over smaller values (``<amount>_before``) and over all rows (``<amount>_total``).

    ``rows`` holds each non-null ``value`` once per group of the ``within``
    columns. All groups share the bucket boundaries, so a large group is split
    over as many tasks as its share of the rows calls for.
    """
    buckets = max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    as_double = F.col(value).cast("double")
    cuts = rows.agg(F.percentile_approx(as_double, [i / buckets for i in range(1, buckets)], 10 * buckets)).first()[0]
    cuts = sorted({c for c in cuts or [] if math.isfinite(c)}) or [0.0]
    bucketizer = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_v", outputCol="_bucket", handleInvalid="keep")
    bucketed = bucketizer.transform(rows.withColumn("_v", as_double)).drop("_v")

    totals = bucketed.groupBy(*within, "_bucket").agg(*[F.sum(a).alias(f"_{a}") for a in amounts])
    # As many rows in a group as shuffle partitions: the prefix sum over them is tiny.
    prefix = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*within)
    totals = totals.select(
        *within, "_bucket",
        *[F.coalesce(F.sum(f"_{a}").over(prefix), F.lit(0)).alias(f"_{a}_below") for a in amounts],
        *[F.sum(f"_{a}").over(everything).alias(f"{a}_total") for a in amounts],
    )
    inside = Window.partitionBy(*within, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    running = bucketed.withColumns({f"_{a}_inside": F.coalesce(F.sum(a).over(inside), F.lit(0)) for a in amounts})
    # Without groups there is one total a bucket; with them, both sides are dealt out by group and bucket already.
    joined = running.join(totals if within else F.broadcast(totals), [*within, "_bucket"])
    return joined.select(
        *rows.columns, *[(F.col(f"_{a}_below") + F.col(f"_{a}_inside")).alias(f"{a}_before") for a in amounts],
        *[f"{a}_total" for a in amounts])


def value_ranks(entities: DataFrame, value: str, within: list[str] = []) -> DataFrame:
    """One row per distinct non-null ``value`` in each group: the ``within`` columns, ``value, below, ties, n``."""
    counts = entities.where(F.col(value).isNotNull()).groupBy(*within, value).agg(F.count(F.lit(1)).alias("ties"))
    return running_totals(counts, value, ["ties"], within).select(
        *within, value, F.col("ties_before").cast("bigint").alias("below"), F.col("ties").cast("bigint").alias("ties"),
        F.col("ties_total").cast("bigint").alias("n"))


def grouped_quantile(rows: DataFrame, group: str, value: str, tenths: int) -> DataFrame:
    """``group, quantile``: each group's exact quantile of a decimal column, by linear interpolation.

    The position ``tenths / 10 * (n - 1)`` among the sorted values is a whole
    number of tenths, so the result is exact with one more decimal place. No
    group is sorted or held in one task.
    """
    ranks = value_ranks(rows, value, [group])
    position = (F.col("n") - 1) * tenths
    at = F.floor(position / 10)
    holds = lambda place: F.when((F.col("below") <= place) & (place < F.col("below") + F.col("ties")), F.col(value))
    ends = ranks.groupBy(group).agg(F.max(holds(at)).alias("low"), F.max(holds(at + 1)).alias("high"),
                                    F.first(position % 10).alias("part"))
    return ends.select(group, (F.col("low") + F.coalesce(F.col("high") - F.col("low"), F.lit(0)) * F.col("part").cast("decimal(2,0)")
                               * F.lit("0.1").cast("decimal(1,1)")).alias("quantile"))


def with_ranks(entities: DataFrame, value: str, materialize_input: bool = True, within: list[str] = []) -> DataFrame:
    """Attach ``below, ties, n`` of ``value`` to every entity row, among all or among those equal in ``within``.

    The entity table is read twice (a sampling pass, then the ranking), so by
    default it is first written to shared storage: the claims are then
    aggregated once, and a lost executor recomputes from the written table.
    """
    if materialize_input:
        entities = materialize(entities, "rank-input")
    return entities.join(value_ranks(entities, value, within), [*within, value], "left")


def at_or_below_quantile(below: Column, n: Column, pct: int) -> Column:
    """value <= quantile(pct / 100), exactly, in integer arithmetic."""
    return below * 100 <= (n - 1) * pct


def at_or_above_quantile(below: Column, ties: Column, n: Column, pct: int) -> Column:
    """value >= quantile(pct / 100), exactly, in integer arithmetic."""
    return (below + ties - 1) * 100 >= (n - 1) * pct


def utilization_tier(below: Column, n: Column, low_pct: int = 33, high_pct: int = 66) -> Column:
    """``low`` up to the low cut-off, ``medium`` up to the high one, else ``high``."""
    return (
        F.when(at_or_below_quantile(below, n, low_pct), "low")
        .when(at_or_below_quantile(below, n, high_pct), "medium")
        .otherwise("high")
    )


def average_rank_numerator(below: Column, ties: Column, n: Column) -> tuple[Column, Column]:
    """``1 - average_rank / n`` as an exact fraction ``(num, den)``."""
    return (n * 2 - below * 2 - ties - 1), (n * 2)
