"""Payment history: what was finally paid after reversals, and what is still to be paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.operators.graph import chains
from claimsight.plans.costs import month_number, month_start


def with_chains(payments: DataFrame) -> DataFrame:
    """``payments`` with ``chain``, equal for payments that reverse or correct each other, directly or through others.

    A ``prior_payment_id`` that no payment has, or that is the payment's own,
    links nothing; a payment without links is a chain of one. Only linked
    payments take part in following the links.
    """
    known = payments.select(F.col("payment_id").alias("back")).distinct()
    links = payments.where("prior_payment_id <> payment_id").select(
        F.col("payment_id").alias("node"), F.col("prior_payment_id").alias("back")).distinct().join(known, "back", "left_semi")
    placed = payments.join(chains(links), F.col("payment_id") == F.col("node"), "left")
    return placed.select(*payments.columns, F.coalesce("chain", "payment_id").alias("chain"))


def payment_reversal_chains(payments: DataFrame) -> DataFrame:
    """One row per chain of payments, named by its smallest payment id: what was paid in the end, and when."""
    return with_chains(payments).groupBy("chain").agg(
        F.min("payment_id").alias("chain_id"), F.count(F.lit(1)).alias("payments"), F.count_distinct("claim_id").alias("claims"),
        F.sum("amount").cast("decimal(38,2)").alias("net_amount"), F.min("paid_on").alias("first_paid_on"),
        F.max("paid_on").alias("last_paid_on")).drop("chain")


def claim_payment_reconciliation(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """What each claim line says was paid against what was posted for it.

    A line's own amount is that of its latest delivery. A chain of payments
    belongs to the line of its first one, even if later postings name a
    replacement claim. Lines that only payments know are ``unknown_claim``.
    """
    line = ["claim_id", "line_no"]
    said = claims.groupBy(*line).agg(F.max(F.struct("received_at", "paid_amount"))["paid_amount"].alias("paid_amount"), F.lit(True).alias("known"))
    chain = with_chains(payments).groupBy("chain").agg(F.min_by(F.struct(*line), "payment_id").alias("line"), F.sum("amount").alias("net"))
    posted = chain.groupBy("line").agg(F.sum("net").alias("posted")).select("line.*", "posted")
    amount, own = F.coalesce("posted", F.lit(0)).cast("decimal(38,2)"), F.col("paid_amount")
    status = F.when(F.col("known").isNull(), "unknown_claim").when(amount < own, "underposted").when(amount > own, "overposted").otherwise("matched")
    return said.join(posted, line, "full").select(*line, "paid_amount", amount.alias("posted_amount"), status.alias("status"))


def development_triangle(payments: DataFrame) -> DataFrame:
    """``service_month, months_after, paid``: what each month's services had cost so many months later.

    One row per service month and month since, up to the latest payment's
    month. Payments before the service month count at once. Service months
    after the latest payment have no row.
    """
    monthly = payments.groupBy(month_number("service_date").alias("served"), month_number("paid_on").alias("paid_in")).agg(
        F.sum("amount").alias("amount"))
    # From here on there is at most one row per pair of calendar months.
    monthly = monthly.withColumn("latest", F.max("paid_in").over(Window.partitionBy())).where("served <= latest")
    paid = monthly.groupBy("served", F.greatest(F.lit(0), F.col("paid_in") - F.col("served")).alias("months_after")).agg(F.sum("amount").alias("amount"))
    every = monthly.select("served", "latest").distinct().select("served", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("served"))).alias("months_after"))
    running = Window.partitionBy("served").orderBy("months_after")
    return every.join(paid, ["served", "months_after"], "left").select(
        month_start(F.col("served")).alias("service_month"), "months_after",
        F.coalesce(F.sum("amount").over(running), F.lit(0)).cast("decimal(38,2)").alias("paid"))


def unpaid_claims_estimate(payments: DataFrame, triangle: DataFrame) -> DataFrame:
    """What each service month will finally cost, by the chain-ladder method.

    ``triangle`` is :func:`development_triangle` of the same payments. Months
    grow from one age to the next as all older months did together; a month's
    remaining growth is the product of these factors from its age on.
    """
    by_month = Window.partitionBy("service_month").orderBy("months_after")
    grown = triangle.withColumn("later", F.lead("paid").over(by_month)).where("later is not null")
    factors = grown.groupBy("months_after").agg(F.sum("paid").alias("before"), F.sum("later").alias("after")).select(
        "months_after", F.when(F.col("before") > 0, F.col("after").cast("double") / F.col("before").cast("double")).otherwise(1.0).alias("factor"))
    onwards = Window.orderBy(F.desc("months_after"))
    growth = factors.select(F.col("months_after").alias("age_months"), F.product("factor").over(onwards).alias("growth"))
    totals = payments.groupBy(month_number("service_date").alias("served")).agg(
        F.sum("amount").cast("decimal(38,2)").alias("paid_to_date"), F.max(month_number("paid_on")).alias("paid_in"))
    aged = totals.withColumn("age_months", F.max("paid_in").over(Window.partitionBy()) - F.col("served"))
    development = F.coalesce("growth", F.lit(1.0))
    return aged.join(growth, "age_months", "left").select(
        month_start(F.col("served")).alias("service_month"), F.col("age_months").cast("int").alias("age_months"), "paid_to_date",
        development.alias("development"), (F.col("paid_to_date").cast("double") * development).alias("ultimate"))
