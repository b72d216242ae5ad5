"""Member features as they were known at many past dates, and joins that never look ahead.

A claim line counts from the first date by which it was both served and
received. Its effect on a member is therefore an entry at that date, followed
by at most two more when its cost leaves the recent and then the prior trend
period. Running totals over a member's entries give the member's state at every
date, from one pass over the claims whatever the number of dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import le, lt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions import claims as C
from claimsight.operators.population import with_ranks
from claimsight.plans import features as FT
from claimsight.plans.costs import enrolled_periods
from claimsight.plans.store import normalise_as_of, rendered

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}
_TREND = {"recent_allowed": "sum", "recent_rows": "sum", "prior_allowed": "sum", "prior_rows": "sum"}


def snapshot_dates(requests: DataFrame) -> list[dt.date]:
    """The distinct as-of dates of a request table, ascending: a small control table."""
    asked = requests.select("as_of_date").distinct().collect()
    return sorted({dt.date.fromisoformat(normalise_as_of(r[0])) for r in asked})


def limits_reached(value: Column, limits: list[Column], reached: Callable[[Column, Column], Column] = lt) -> Column:
    """How many of the ascending ``limits`` satisfy ``reached(limit, value)``, by binary search; null for null.

    Within a lambda the value is worked out once, and the comparisons stay out
    of the code that Spark generates, which is slow beyond a certain size.
    """
    def search(v: Column, low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(reached(limits[middle], v), search(v, middle + 1, high)).otherwise(search(v, low, middle))

    return F.get(F.transform(F.array(value), lambda v: F.when(v.isNotNull(), search(v, 0, len(limits)))), F.lit(0))


def dates_before(day: Column, dates: list[dt.date]) -> Column:
    """How many of ``dates`` (ascending) lie strictly before ``day``."""
    return limits_reached(day, [F.lit(d) for d in dates])


def _first_known(dates: list[dt.date]) -> Column:
    """Place in ``dates`` of the first date by which a line was served and received (in UTC); their number if none."""
    received = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    return dates_before(F.greatest("service_date", received), dates)


def _trend_entries(known: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per member and date: how cost and rows of both trend periods change there."""
    def within(months: int) -> Column:
        return limits_reached(F.col("service_date"), [F.add_months(F.lit(d), -months) for d in dates], le)

    def period(name: str, start: Column, end: Column) -> list[Column]:
        entry = lambda at, sign: F.struct(at.alias("at"), F.lit(name).alias("period"), F.lit(sign).alias("sign"))
        return [F.when(end > start, entry(start, 1)), F.when((end > start) & (end < len(dates)), entry(end, -1))]

    six, twelve = within(6), within(12)
    entries = F.array_compact(F.array(*period("recent", F.col("at"), six), *period("prior", F.greatest("at", six), twelve)))
    rows = known.where("allowed_amount is not null").select("member_id", "allowed_amount", F.inline(entries))
    of = lambda name, amount: F.sum(F.when(F.col("period") == name, amount))
    return rows.groupBy("member_id", "at").agg(
        of("recent", F.col("allowed_amount") * F.col("sign")).alias("recent_allowed"), of("recent", F.col("sign")).alias("recent_rows"),
        of("prior", F.col("allowed_amount") * F.col("sign")).alias("prior_allowed"), of("prior", F.col("sign")).alias("prior_rows"))


def _known(claims: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The lines known by any of the dates, with the place ``at`` of the first such date."""
    return claims.withColumn("at", _first_known(dates)).where(F.col("at") < len(dates))


def _at_every_date(changes: DataFrame, key: list[str], rules: dict[str, str], dates: list[dt.date]) -> DataFrame:
    """Each key's running totals at every date from its first change on, numbered by ``snapshot``.

    ``changes`` has at most one row per key and date, so the windows stay small.
    """
    by_date = Window.partitionBy(*key).orderBy("at")
    states = changes.select(*key, "at", F.lead("at", 1, len(dates)).over(by_date).alias("until"),
                            *[_MERGE[rule](c).over(by_date).alias(c) for c, rule in rules.items()])
    return states.select(*key, F.explode(F.sequence("at", F.col("until") - 1)).alias("snapshot"), *rules)


def _modes(known: DataFrame, key: str, value: str, dates: list[dt.date]) -> DataFrame:
    """The most frequent non-null value per key at every date; ties go to the smallest."""
    counts = known.where(F.col(value).isNotNull()).groupBy(key, value, "at").agg(F.count(F.lit(1)).alias("rows"))
    running = _at_every_date(counts, [key, value], {"rows": "sum"}, dates)
    best = running.groupBy(key, "snapshot").agg(F.min(F.struct((-F.col("rows")).alias("fewest"), value)).alias("best"))
    return best.select(key, "snapshot", f"best.{value}")


def _with_mean_ranks(states: DataFrame) -> DataFrame:
    """Rank statistics of the exact mean cost among all entities of the same date."""
    means = states.withColumn("_mean_exact", FT.exact_decimal_mean("allowed_sum", "allowed_n"))
    return with_ranks(means, "_mean_exact", within=["snapshot"])


def provider_snapshots(claims: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``snapshot`` and the eight features of every provider known at each of ``dates``."""
    known = _known(claims, dates)
    # A member counts for a provider from the first date that knows a line of both.
    met = known.where("member_id is not null").groupBy("provider_id", "member_id").agg(F.min("at").alias("at"))
    new = met.groupBy("provider_id", "at").agg(F.count(F.lit(1)).alias("member_attribution_count"))
    changes = known.groupBy("provider_id", "at").agg(*FT.provider_sums()).join(new, ["provider_id", "at"], "left")
    states = _at_every_date(changes, ["provider_id"], FT.PROVIDER_MERGE | {"member_attribution_count": "sum"}, dates)
    joined = _with_mean_ranks(states).join(_modes(known, "provider_id", "provider_specialty", dates), ["provider_id", "snapshot"], "left")
    return joined.select("snapshot", "provider_id", *FT.provider_feature_columns())


def service_snapshots(claims: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``snapshot`` and the five features of every service code known at each of ``dates``."""
    known = _known(claims, dates)
    changes = known.groupBy("service_code", "at").agg(*FT.service_sums())
    states = _at_every_date(changes, ["service_code"], dict.fromkeys(FT.SERVICE_SUMS, "sum"), dates)
    joined = _with_mean_ranks(states).join(_modes(known, "service_code", "clinical_appropriateness", dates), ["service_code", "snapshot"], "left")
    return joined.select("snapshot", "service_code", C.service_category(F.col("service_code")).alias("category"), "frequency_annual",
                         *FT.outlier_columns(), "clinical_appropriateness")


def _value_changes(wide: DataFrame, key: str, features: list[tuple[str, str]]) -> DataFrame:
    """``entity_id, snapshot, feature_name, feature_value`` wherever a value is new or differs from the date before.

    Whole records are compared, so only changes become rows of their own.
    """
    # One record per date at most: entities never leave the store, so successive records are successive dates.
    history = Window.partitionBy("entity_id").orderBy("snapshot")
    names = [name for name, _ in features]
    records = wide.select(F.col(key).alias("entity_id"), "snapshot", *rendered(features))
    pairs = records.withColumns({"_first": F.lag("snapshot").over(history).isNull()} | {f"_before_{c}": F.lag(c).over(history) for c in names})
    changes = [F.when(F.col("_first") | ~F.col(f"_before_{c}").eqNullSafe(F.col(c)),
                      F.struct(F.lit(c).alias("feature_name"), F.col(c).alias("feature_value"))) for c in names]
    return pairs.select("entity_id", "snapshot", F.inline(F.array_compact(F.array(*changes))))


def feature_value_versions(claims: DataFrame, requests: DataFrame) -> DataFrame:
    """Every value that a feature had at the requested dates, with the dates between which it held.

    ``valid_to`` is the first date with another value, null for the latest. The
    versions that hold at a date are exactly the store of that date, built from
    the lines known by then.
    """
    dates = snapshot_dates(requests)
    entities = [("member", "member_id", FT.MEMBER_FEATURES, member_snapshots), ("provider", "provider_id", FT.PROVIDER_FEATURES, provider_snapshots),
                ("service_line", "service_code", FT.SERVICE_FEATURES, service_snapshots)]
    starts = reduce(DataFrame.unionByName, [
        _value_changes(build(claims, dates), key, features).withColumn("entity_type", F.lit(kind)) for kind, key, features, build in entities])
    history = Window.partitionBy("entity_type", "entity_id", "feature_name").orderBy("snapshot")
    day = lambda place: F.get(F.lit([d.isoformat() for d in dates]).cast("array<string>"), place)
    return starts.select("entity_type", "entity_id", "feature_name", "feature_value", day(F.col("snapshot")).alias("valid_from"),
                         day(F.lead("snapshot").over(history)).alias("valid_to"))


def member_snapshots(claims: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``snapshot, snapshot_date`` and the ten features of every member known at each of ``dates`` (ascending).

    ``snapshot`` is the date's place in ``dates``. A member is in every snapshot
    from the first one that knows a line of theirs.
    """
    known = _known(claims, dates)
    parts = known.groupBy("member_id", "at").agg(*FT.member_sums()).unionByName(_trend_entries(known, dates), allowMissingColumns=True)
    rules = FT.MEMBER_MERGE | _TREND
    changes = parts.groupBy("member_id", "at").agg(*[_MERGE[rule](c).alias(c) for c, rule in rules.items()])
    days = F.lit(dates).cast("array<date>")
    dense = _at_every_date(changes, ["member_id"], rules, dates).withColumns({
        "snapshot_date": F.get(days, F.col("snapshot")),
        "recent_allowed": F.when(F.col("recent_rows") > 0, F.col("recent_allowed")),
        "prior_allowed": F.when(F.col("prior_rows") > 0, F.col("prior_allowed"))})
    aged = dense.withColumn("age", C.age_years(F.col("min_birth_date"), F.col("snapshot_date")))
    ranked = with_ranks(aged, "total_allowed", within=["snapshot"])
    return ranked.select("snapshot", "snapshot_date", "member_id", *FT.member_feature_columns())


def features_at_service(claims: DataFrame, requests: DataFrame) -> DataFrame:
    """Every claim line with the member's features from the latest requested date before its service.

    Members never leave the snapshots, so the latest date before the service is
    the one wanted, or the member was not known by any: the join is on equal
    keys, whatever the number of dates.
    """
    columns = ["claim_id", "line_no", "member_id", "service_date"]
    features = [name for name, _ in FT.MEMBER_FEATURES]
    dates = snapshot_dates(requests)
    if not dates:
        empty = [F.lit(None).cast(kind).alias(name) for name, kind in [("snapshot_date", "date"), *FT.MEMBER_FEATURES]]
        return claims.select(*columns, *empty)
    lines = claims.select(*columns, (dates_before(F.col("service_date"), dates) - 1).alias("snapshot"))
    return lines.join(member_snapshots(claims, dates), ["member_id", "snapshot"], "left").select(
        *columns, "snapshot_date", *features)


def features_with_outcomes(claims: DataFrame, spans: DataFrame, requests: DataFrame, until: str, months: int = 6) -> DataFrame:
    """Members at each requested date up to ``until``, with what happened in the ``months`` after it.

    Features know only lines served and received by the date; outcomes count
    all lines of the period after it, whenever received. ``fully_enrolled``
    tells whether the member was covered on every day of that period.
    """
    asked = [d for d in snapshot_dates(requests) if d <= dt.date.fromisoformat(until)]
    dates = asked or [dt.date.fromisoformat(until)]
    ends = [F.unix_date(F.add_months(F.lit(d), months)) for d in dates]
    # The dates whose period holds a day, or lies within a covered one, follow each other.
    through = lambda first, last: F.explode(F.when(last >= first, F.sequence(first, last))).alias("snapshot")
    daily = claims.groupBy("member_id", "service_date").agg(
        F.count_if(C.is_er(F.col("place_of_service"))).alias("er"), F.max("readmission_30d").alias("readmission"), F.sum("allowed_amount").alias("allowed"))
    over = limits_reached(F.unix_date("service_date"), ends)
    outcomes = daily.select("*", through(over, dates_before(F.col("service_date"), dates) - 1)).groupBy("member_id", "snapshot").agg(
        F.sum("er").alias("next_er_visits"), F.max("readmission").alias("next_readmission"), F.sum("allowed").alias("next_allowed"))
    # A period starts the day after its date, so cover from that day on is enough.
    starts = dates_before(F.date_from_unix_date((F.col("first") - 1).cast("int")), dates)
    covered = enrolled_periods(spans, F.unix_date).select("member_id", through(starts, limits_reached(F.col("last"), ends, le) - 1))
    none = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    known = member_snapshots(claims, dates).where(F.lit(bool(asked)))
    return known.join(outcomes, ["member_id", "snapshot"], "left").join(
        covered.withColumn("covered", F.lit(True)), ["member_id", "snapshot"], "left").select(
        F.col("snapshot_date").cast("string").alias("as_of_date"), "member_id", *[name for name, _ in FT.MEMBER_FEATURES],
        none("next_er_visits", "bigint"), none("next_readmission", "int"), none("next_allowed", "decimal(28,2)"),
        F.coalesce("covered", F.lit(False)).alias("fully_enrolled"))
