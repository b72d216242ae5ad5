"""Claims for analysts who may follow a member over time but not learn who they are."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions import claims as C
from claimsight.schema import CLAIM_COLUMNS, DEFAULT_AS_OF

HIDDEN = ["claim_id", "member_id", "service_date", "member_birth_date"]
#: Ages from here on are rare enough to point at a person.
OLDEST = 90


class Pseudonyms:
    """Keys that stand for ids: equal for equal ids, and not to be worked out from an id without the secret.

    The secret is drawn for this object and reaches the executors inside the
    pickled function only: it is no part of a query plan, and nothing prints or
    stores it. Each batch hashes an id once, however often it occurs.
    """

    def __init__(self):
        secret = secrets.token_bytes(32)

        @F.arrow_udf("string")
        def pseudonym(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                known = ids.dictionary_encode()
                keys = [hashlib.blake2b(i.encode(), key=secret, digest_size=16).hexdigest() for i in known.dictionary.to_pylist()]
                yield pa.array(keys, pa.string()).take(known.indices)

        self.of = pseudonym


def deidentified_claims(claims: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per claim line without ids of claims and members, exact dates or arrival details.

    Dates become the service year and the days since the member's first
    service; ages from 90 on read 90. The other claim columns stay as they are.
    Keys differ from run to run: write the result once and share that.
    """
    first = claims.groupBy("member_id").agg(F.min("service_date").alias("first_service"))
    key = Pseudonyms().of
    kept = [c for c in CLAIM_COLUMNS if c not in HIDDEN]
    return claims.join(first, "member_id", "left").select(
        key("claim_id").alias("claim_key"), key("member_id").alias("member_key"), "line_no",
        F.year("service_date").alias("service_year"), F.datediff("service_date", "first_service").alias("days_since_first"),
        F.least(C.age_years(F.col("member_birth_date"), as_of), F.lit(OLDEST)).alias("age"), *kept)
