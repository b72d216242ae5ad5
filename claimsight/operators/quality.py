"""Data-quality profile of claims: the nine metrics and their breakdowns.

The nine metrics are one global aggregation (exact distinct counts
included). Per-batch metrics are the same aggregation grouped by batch, and
null counts per column are its null part unpivoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS = [
    "row_count",
    "claim_id_unique_count",
    "member_id_unique_count",
    "provider_id_unique_count",
    "service_code_unique_count",
    "duplicate_claim_id_count",
    "null_cell_count",
    "denial_rate",
    "readmission_rate",
]


def _is_null_cell(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _present(c: Column, dtype: T.DataType) -> Column:
    """The value, or null when it is null or NaN."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def _metric_aggs(df: DataFrame) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    null_cells = sum((F.count_if(_is_null_cell(F.col(c), t)) for c, t in types.items()), F.lit(0))

    def mean(c):
        v = _present(F.col(c), types[c])
        return (F.sum(v).cast("double") / F.count(v)).alias(f"_{c}_mean")

    return [
        F.count(F.lit(1)).cast("double").alias("row_count"),
        F.count_distinct("claim_id").cast("double").alias("claim_id_unique_count"),
        F.count_distinct("member_id").cast("double").alias("member_id_unique_count"),
        F.count_distinct("provider_id").cast("double").alias("provider_id_unique_count"),
        F.count_distinct("service_code").cast("double").alias("service_code_unique_count"),
        F.max(F.col("claim_id").isNull().cast("int")).alias("_claim_id_has_null"),
        null_cells.cast("double").alias("null_cell_count"),
        mean("denial_flag"),
        mean("readmission_30d"),
    ]


def _to_rows(agg: DataFrame, group_cols: list[str]) -> DataFrame:
    dup = F.col("row_count") - F.col("claim_id_unique_count") - F.coalesce(F.col("_claim_id_has_null"), F.lit(0))
    values = {
        "row_count": F.col("row_count"),
        "claim_id_unique_count": F.col("claim_id_unique_count"),
        "member_id_unique_count": F.col("member_id_unique_count"),
        "provider_id_unique_count": F.col("provider_id_unique_count"),
        "service_code_unique_count": F.col("service_code_unique_count"),
        "duplicate_claim_id_count": dup.cast("double"),
        "null_cell_count": F.col("null_cell_count"),
        "denial_rate": F.col("_denial_flag_mean"),
        "readmission_rate": F.col("_readmission_30d_mean"),
    }
    entries = [F.struct(F.lit(m).alias("metric"), values[m].cast("double").alias("value")) for m in METRICS]
    out = agg.select(*group_cols, F.explode(F.array(*entries)).alias("_m"))
    return out.select(*group_cols, F.col("_m.metric").alias("metric"), F.col("_m.value").alias("value"))


def profile_sums(df: DataFrame) -> list[Column]:
    """What the nine metrics add up, for groups of any kind: :func:`metrics_from_sums` takes it from there."""
    types = {f.name: f.dataType for f in df.schema.fields}
    null_cells = sum((F.count_if(_is_null_cell(F.col(c), t)) for c, t in types.items()), F.lit(0))
    flags = [(c, _present(F.col(c), types[c])) for c in ("denial_flag", "readmission_30d")]
    return [F.count(F.lit(1)).alias("_lines"), null_cells.alias("_null_cells"),
            *[F.sum(v).alias(f"_{c}_sum") for c, v in flags], *[F.count(v).alias(f"_{c}_n") for c, v in flags]]


def metrics_from_sums(parts: DataFrame, claim_ids: DataFrame, entities: DataFrame) -> DataFrame:
    """The nine metric rows from groups with :func:`profile_sums` and two one-row tables of distinct counts.

    ``claim_ids`` has ``claim_id``; ``entities`` has ``member``, ``provider`` and
    ``service_line``. No id may be null.
    """
    mean = lambda c: (F.sum(f"_{c}_sum").cast("double") / F.sum(f"_{c}_n")).alias(f"_{c}_mean")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("double")
    sums = parts.agg(total("_lines").alias("row_count"), total("_null_cells").alias("null_cell_count"), mean("denial_flag"), mean("readmission_30d"))
    count = lambda rows, name: F.coalesce(rows.select(name).scalar(), F.lit(0)).cast("double")
    return _to_rows(sums.withColumns({
        "claim_id_unique_count": count(claim_ids, "claim_id"), "member_id_unique_count": count(entities, "member"),
        "provider_id_unique_count": count(entities, "provider"), "service_code_unique_count": count(entities, "service_line"),
        "_claim_id_has_null": F.lit(0)}), [])


def quality_metrics(df: DataFrame) -> DataFrame:
    """Nine rows ``(metric, value)`` over every row and every column of ``df``."""
    return _to_rows(df.agg(*_metric_aggs(df)), [])


def quality_metrics_by(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """The nine metrics computed separately for each group.

    Distinct ids are counted as short rows of group, column and value, which
    take a task far less memory than all four ids and every sum side by side.
    """
    ids = ["claim_id", "member_id", "provider_id", "service_code"]
    sums = df.groupBy(*group_cols).agg(*profile_sums(df), F.max(F.col("claim_id").isNull().cast("int")).alias("_claim_id_has_null"))
    values = F.array(*[F.struct(F.lit(i).alias("_id"), F.col(c).cast("string").alias("_value")) for i, c in enumerate(ids)])
    seen = df.select(*group_cols, F.inline(values)).where("_value is not null").distinct()
    counts = seen.groupBy(*group_cols).agg(*[F.count_if(F.col("_id") == i).alias(f"_{c}_distinct") for i, c in enumerate(ids)])
    both = sums.unionByName(counts, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("double")
    mean = lambda c: (F.sum(f"_{c}_sum").cast("double") / F.nullif(F.sum(f"_{c}_n"), F.lit(0))).alias(f"_{c}_mean")
    return _to_rows(both.groupBy(*group_cols).agg(
        total("_lines").alias("row_count"), total("_null_cells").alias("null_cell_count"), mean("denial_flag"), mean("readmission_30d"),
        F.max("_claim_id_has_null").alias("_claim_id_has_null"), *[total(f"_{c}_distinct").alias(f"{c}_unique_count") for c in ids]), group_cols)


def null_cells_by_column(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, null_cells, null_share``."""
    types = [(f.name, f.dataType) for f in df.schema.fields]
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_null_cell(F.col(c), t)).alias(f"_n{i}") for i, (c, t) in enumerate(types)],
    )
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_cells")) for i, (c, _) in enumerate(types)]
    rows = agg.select("_rows", F.explode(F.array(*entries)).alias("_e"))
    return rows.select(
        F.col("_e.column_name").alias("column_name"),
        F.col("_e.null_cells").cast("bigint").alias("null_cells"),
        (F.col("_e.null_cells") / F.col("_rows")).cast("double").alias("null_share"),
    )


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the four distinct-count metrics."""
    cols = ["claim_id", "member_id", "provider_id", "service_code"]
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    entries = [F.struct(F.lit(f"{c}_unique_count").alias("metric"), F.col(c).cast("double").alias("value")) for c in cols]
    return agg.select(F.explode(F.array(*entries)).alias("_m")).select("_m.metric", "_m.value")


def duplicate_claim_ids(df: DataFrame) -> DataFrame:
    """Claim ids on more than one row: occurrences, distinct line numbers, exact repeats."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = groups.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.sum("_copies").alias("occurrences"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_id.where(F.col("occurrences") > 1).select(
        "claim_id",
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        (F.col("occurrences") - F.col("_distinct_rows")).cast("bigint").alias("exact_repeats"),
    )
