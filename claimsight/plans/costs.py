"""Cost reports for actuaries and payment integrity: rates per enrolled member, and prices far above the rest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions import claims as C
from claimsight.operators.population import grouped_quantile


def month_number(day: Column | str) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), F.pmod(number, F.lit(12)).cast("int") + 1, F.lit(1))


def enrolled_periods(spans: DataFrame, number: Callable[[Column], Column]) -> DataFrame:
    """``member_id, first, last``: when a member is covered, as periods that neither overlap nor touch.

    A null ``end_date`` never ends; a span that ends before it starts covers
    nothing. ``number`` turns dates into the whole numbers to count in, such as
    :func:`month_number` or ``unix_date``.
    """
    end = F.coalesce("end_date", F.lit("9999-12-31").cast("date"))
    valid = spans.where(end >= F.col("start_date")).select(
        "member_id", number(F.col("start_date")).alias("first"), number(end).alias("last")).distinct()
    by_start = Window.partitionBy("member_id").orderBy("first", "last")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = valid.withColumn("starts", F.when(F.col("first") > reached + 1, 1).when(reached.isNull(), 1).otherwise(0))
    numbered = starts.withColumn("period", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("member_id", "period").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("period")


def member_month_costs(claims: DataFrame, spans: DataFrame) -> DataFrame:
    """Members enrolled, cost and emergency use per calendar month that has claims.

    Lines of members without cover in their month are counted apart. Neither
    members nor spans are multiplied by months: enrolment is counted from the
    months in which periods begin and end, and a member's lines meet the period
    that began last.
    """
    periods = enrolled_periods(spans, month_number)
    lines = claims.groupBy("member_id", month_number("service_date").alias("first")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("allowed_amount").alias("allowed"),
        F.count_if(C.is_er(F.col("place_of_service"))).alias("er"))
    # One row per member and month or period. At equal months a period comes first.
    both = periods.withColumn("is_line", F.lit(False)).unionByName(lines.withColumn("is_line", F.lit(True)), allowMissingColumns=True)
    latest = Window.partitionBy("member_id").orderBy("first", "is_line").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("covered_to", F.last("last", ignorenulls=True).over(latest)).where("is_line")
    enrolled = F.coalesce(F.col("covered_to") >= F.col("first"), F.lit(False))
    of = lambda condition, amount: F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0))
    monthly = placed.groupBy(F.col("first").alias("number")).agg(
        of(enrolled, "lines").alias("claim_lines"), of(enrolled, "allowed").cast("decimal(38,2)").alias("allowed_total"),
        of(enrolled, "er").alias("er_lines"), of(~enrolled, "lines").alias("unenrolled_lines"),
        of(~enrolled, "allowed").cast("decimal(38,2)").alias("unenrolled_allowed"))

    change = lambda at, by: F.struct(at.alias("number"), F.lit(by).alias("change"))
    changes = periods.select(F.inline(F.array(change(F.col("first"), 1), change(F.col("last") + 1, -1)))).groupBy("number").agg(
        F.sum("change").alias("change"))
    # One row per calendar month: the running sum over them is tiny.
    running = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    counted = monthly.join(changes, "number", "full").withColumn(
        "member_months", F.coalesce(F.sum("change").over(running), F.lit(0)))
    members = F.nullif("member_months", F.lit(0))
    return counted.where("claim_lines is not null").select(
        month_start(F.col("number")).alias("month"), "member_months", "claim_lines", "allowed_total", "er_lines",
        (F.col("allowed_total").cast("double") / members).alias("allowed_pmpm"), (F.col("er_lines") * F.lit(12000.0) / members).alias("er_per_1000"),
        "unenrolled_lines", "unenrolled_allowed")


def provider_cost_outliers(claims: DataFrame) -> DataFrame:
    """Provider and service code pairs whose mean allowed cost exceeds the 0.9 quantile of all the code's lines.

    Means and quantiles are compared exactly; the doubles returned are for reading.
    """
    pairs = claims.groupBy("provider_id", "service_code").agg(
        F.count(F.lit(1)).alias("claim_lines"), F.sum("allowed_amount").alias("allowed"), F.count("allowed_amount").alias("priced"))
    codes = pairs.groupBy("service_code").agg(F.sum("allowed").alias("code_allowed"), F.sum("priced").alias("code_priced"))
    cuts = grouped_quantile(claims, "service_code", "allowed_amount", tenths=9)
    joined = pairs.join(codes.join(cuts, "service_code"), "service_code")
    mean = lambda total, rows: F.col(total).cast("double") / F.col(rows)
    return joined.where(F.col("allowed") > F.col("quantile") * F.col("priced").cast("decimal(18,0)")).select(
        "provider_id", "service_code", "claim_lines", mean("allowed", "priced").alias("mean_allowed"),
        mean("code_allowed", "code_priced").alias("code_mean"), F.col("quantile").cast("double").alias("code_q90"))


#: Eligibility records that match nobody are booked on this member; its rows mix people.
PLACEHOLDER_MEMBER = "M0000000000"


def provider_panel_costs(claims: DataFrame) -> DataFrame:
    """Whole cost of the members that each provider mainly looks after, whoever billed it.

    A member's main provider has most of its visit lines, then the latest one,
    then the smallest id. Members without visits, and the placeholder member,
    are counted in a row without a provider.
    """
    visit = C.service_category(F.col("service_code")) == "evaluation_management"
    pairs = claims.groupBy("member_id", "provider_id").agg(
        F.count_if(visit).alias("visits"), F.max(F.when(visit, F.unix_date("service_date"))).alias("latest"), F.sum("allowed_amount").alias("allowed"))
    candidate = F.when((F.col("visits") > 0) & (F.col("member_id") != PLACEHOLDER_MEMBER), F.struct(
        (-F.col("visits")).alias("fewest"), (-F.col("latest")).alias("oldest"), "provider_id", "allowed"))
    members = pairs.groupBy("member_id").agg(F.min(candidate).alias("main"), F.sum("allowed").alias("allowed"))
    panels = members.groupBy("main.provider_id").agg(
        F.count(F.lit(1)).alias("panel_members"), F.sum("allowed").cast("decimal(38,2)").alias("panel_allowed"),
        F.coalesce(F.sum("main.allowed"), F.lit(0)).cast("decimal(38,2)").alias("own_allowed"))
    return panels.withColumn("allowed_per_member", F.col("panel_allowed").cast("double") / F.col("panel_members"))


def inpatient_episodes(claims: DataFrame, readmitted_within: int = 30, followed_for: int = 30) -> DataFrame:
    """One row per hospital stay: cost, whether it is a readmission, and all cost of the month after discharge.

    A stay is a run of inpatient days without a day between them. The
    placeholder member has none. A member's lines are first added up by day,
    which bounds every window by the number of days.
    """
    inpatient = F.col("place_of_service").eqNullSafe("INPATIENT")
    days = claims.where(F.col("member_id") != PLACEHOLDER_MEMBER).groupBy("member_id", "service_date").agg(
        F.sum("allowed_amount").alias("allowed"), F.count_if(inpatient).alias("lines"),
        F.sum(F.when(inpatient, F.col("allowed_amount"))).alias("stay"), F.max(F.when(inpatient, F.col("readmission_30d"))).alias("flag"))
    by_day = Window.partitionBy("member_id").orderBy("day")
    days = days.withColumn("day", F.unix_date("service_date"))
    days = days.withColumn("after", F.sum("allowed").over(by_day.rangeBetween(1, followed_for))).where("lines > 0")
    before = F.lag("day").over(by_day)
    days = days.withColumn("begins", F.when(before >= F.col("day") - 1, 0).otherwise(1))
    stays = days.withColumn("stay_no", F.sum("begins").over(by_day)).groupBy("member_id", "stay_no").agg(
        F.min("service_date").alias("first_day"), F.max("service_date").alias("last_day"), F.sum("stay").cast("decimal(28,2)").alias("stay_allowed"),
        F.max("flag").alias("supplied_flag"), F.max_by("after", "day").alias("after"))
    since = F.datediff("first_day", F.lag("last_day").over(Window.partitionBy("member_id").orderBy("stay_no")))
    return stays.select("member_id", "first_day", "last_day", "stay_allowed", F.coalesce(since <= readmitted_within, F.lit(False)).alias("readmission"),
                        "supplied_flag", F.coalesce("after", F.lit(0)).cast("decimal(28,2)").alias("after_allowed"))
