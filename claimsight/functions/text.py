"""Text rendering and text tests used by the feature store and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsight.schema import MISSING_TOKENS

# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# ISO date optionally followed by a time of day after a space or 'T'.
ISO_DATE_MAYBE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$"


def double_text(x: Column) -> Column:
    """Render a double with at most four decimals as plain text.

    ``30.0``, ``0.0005``, ``-0.7106``, ``12345678.5``: no exponent, at least
    one fractional digit and no further trailing zeros. Negative zero is
    ``0.0``.
    """
    fixed = x.cast("decimal(38,4)").cast("string")
    return F.regexp_replace(fixed, r"0{1,3}$", "")


def int_text(x: Column) -> Column:
    """Render an integer as plain digits."""
    return x.cast("string")


def feature_id(entity_id: Column, entity_type: Column, feature_name: Column, as_of: Column) -> Column:
    """Stable row key: first 32 hex digits of SHA-256 over ``id|type|name|date``."""
    joined = F.concat_ws("|", entity_id, entity_type, feature_name, as_of)
    return F.substring(F.sha2(joined, 256), 1, 32)


def is_missing(x: Column) -> Column:
    """True when a text value is null or one of the CSV missing-value tokens."""
    return x.isNull() | x.isin(*MISSING_TOKENS)


def clean_text(x: Column) -> Column:
    """Null for missing-value tokens, the text unchanged otherwise."""
    return F.when(is_missing(x), F.lit(None).cast("string")).otherwise(x)


def is_plain_number(x: Column) -> Column:
    """True for a present plain decimal number."""
    return (~is_missing(x)) & x.rlike(PLAIN_NUMBER)


def is_negative_number(x: Column) -> Column:
    """True for a plain decimal number below zero, however small or long."""
    return is_plain_number(x) & x.startswith("-") & x.rlike("[1-9]")


def parse_iso_date(x: Column) -> Column:
    """Parse ``yyyy-MM-dd`` naming a real calendar day; null otherwise."""
    parsed = F.try_to_timestamp(x, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(x.rlike(ISO_DATE), parsed)


def is_iso_date(x: Column) -> Column:
    """True for a present ``yyyy-MM-dd`` text naming a real calendar day."""
    return F.coalesce(~is_missing(x) & parse_iso_date(x).isNotNull(), F.lit(False))


def parse_iso_date_prefix(x: Column) -> Column:
    """Date named by ISO text that may carry a time of day after a space or 'T'."""
    head = F.substring(x, 1, 10)
    return F.when(x.rlike(ISO_DATE_MAYBE_TIME), parse_iso_date(head))
