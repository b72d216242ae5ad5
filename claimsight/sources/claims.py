"""Claims sources: CSV or Parquet files, landed tables and partner extracts.

CSV is always read with a header and every value as text, never with type
inference: inference turns code columns such as ``01234`` into integers and
binds nothing by name. Text is then cleaned of missing-value tokens and cast
by column name, exactly, to the landed types.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.functions.text import clean_text, is_plain_number, parse_iso_date, parse_iso_date_prefix
from claimsight.schema import CLAIM_COLUMNS, CLAIM_TYPES

SUPPORTED_SUFFIXES = (".csv", ".parquet", ".pq")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table inside a data folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None when nothing has been written at ``path`` yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def claim_text_schema(extra: list[str] | None = None) -> T.StructType:
    """Declared all-text schema of a claim file: the 21 columns plus extras."""
    names = CLAIM_COLUMNS + list(extra or [])
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_claims_csv(spark: SparkSession, path: str) -> DataFrame:
    """Claim CSV files with a header, every value as text, bound by name."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    """Read claims by file suffix (case-insensitive): CSV, or Parquet (``.parquet``/``.pq``).

    CSV comes back as text (see :func:`text_to_typed`); Parquet keeps its
    stored types. Any other suffix raises ``ValueError``.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".csv"):
        return read_claims_csv(spark, path)
    if lower.endswith(".parquet") or lower.endswith(".pq"):
        return spark.read.parquet(path)
    raise ValueError(f"Unsupported claims format for {path}; expected one of {', '.join(SUPPORTED_SUFFIXES)}")


def fits_exactly(text: Column, target: T.DataType) -> Column:
    """Whether a number type holds what plain decimal text says, digit for digit."""
    wide = text.try_cast(T.DecimalType(38, 18))
    return F.coalesce(wide.try_cast(target) == wide, F.lit(False)) & ~text.rlike(r"\.[0-9]{18}[0-9]*[1-9]")


def _exact_number(name: str, text: Column, target: T.DataType) -> Column:
    """Plain decimal text as ``target`` ('140' is 140.00); fails when the type can't hold the number exactly."""
    typed = text.try_cast(T.DecimalType(38, 18)).try_cast(target)
    lost = F.raise_error(F.concat(F.lit(f"{name} can't hold the number "), text, F.lit(f" exactly as {target.simpleString()}")))
    return F.when(is_plain_number(text) & ~fits_exactly(text, target), lost.cast(target)).otherwise(typed)


def text_to_typed(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed claim rows from text claim rows.

    Missing-value tokens become null in every column, text columns keep their
    text exactly, dates must be ``yyyy-MM-dd`` naming a real day, and numbers
    are cast exactly (``140`` is ``140.00``); a number that its type would
    change or lose, such as ``30.5`` days, fails the job with its name. Columns in ``keep`` are carried
    through unchanged in front.
    """
    cols = [F.col(c) for c in (keep or [])]
    for name in CLAIM_COLUMNS:
        target = CLAIM_TYPES[name]
        raw = clean_text(F.col(name).cast("string"))
        if isinstance(target, T.DateType):
            cols.append(parse_iso_date(raw).alias(name))
        elif isinstance(target, (T.DecimalType, T.IntegerType)):
            cols.append(_exact_number(name, raw, target).alias(name))
        else:
            cols.append(raw.alias(name))
    return df.select(*cols)


def partner_to_typed(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Partner extract records typed as landed claims.

    The service code is written as its decimal digits, the service timestamp
    becomes its UTC date, the birth date is the date its ISO text names, and
    amounts and scores are rounded half away from zero to cents and to four
    places.
    """
    micros_per_day = 86_400_000_000
    svc_day = F.floor(F.unix_micros(F.col("service_date")) / F.lit(micros_per_day)).cast("int")
    cols = [F.col(c) for c in (keep or [])]
    for name in CLAIM_COLUMNS:
        target = CLAIM_TYPES[name]
        c = F.col(name)
        if name == "service_code":
            expr = c.cast("string")
        elif name == "service_date":
            expr = F.date_from_unix_date(svc_day)
        elif name == "member_birth_date":
            expr = parse_iso_date_prefix(c)
        elif isinstance(target, T.DecimalType):
            expr = F.round(c, target.scale).try_cast(target)
        elif isinstance(target, T.IntegerType):
            expr = c.try_cast(target)
        else:
            expr = c.cast("string")
        cols.append(expr.alias(name))
    return df.select(*cols)
