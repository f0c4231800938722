"""Reports for the collections team: whom to call, and how much of what was due came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import money_sum, pct, zero_money
from loanbook.operators.rules import shuffled_key
from loanbook.plans.metrics import active_loans
from loanbook.schemas import MONEY_SUM


def overdue_customers(loans: DataFrame, customers: DataFrame, repayments: DataFrame) -> DataFrame:
    """Customers with overdue loans: how much is at risk, how late they are and when they last paid.

    A loan is overdue when it is active and its days past due are above 0.
    Payments are summed per loan and loans per customer before each join, so a
    loan's principal counts once however many payments it has. Latest first,
    then by the principal at risk.
    """
    paid = (repayments.groupBy(shuffled_key("loan_id"))
            .agg(money_sum("amount_paid").alias("repaid"), F.max("payment_date").alias("last_payment_date")))
    overdue = (active_loans(loans).filter(F.col("days_past_due") > 0)
               .select("loan_id", "customer_id", "principal_amount", "days_past_due").join(paid, "loan_id", "left"))
    per_customer = (overdue.groupBy(shuffled_key("customer_id"))
                    .agg(F.count(F.lit(1)).alias("overdue_loans"),
                         F.coalesce(money_sum("principal_amount"), zero_money()).alias("overdue_principal"),
                         F.max("days_past_due").alias("worst_dpd"),
                         F.coalesce(money_sum("repaid"), zero_money()).alias("repaid"),
                         F.max("last_payment_date").alias("last_payment_date")))
    return (per_customer.join(customers.select("customer_id", "segment", "state"), "customer_id")
            .select("customer_id", "segment", "state", "overdue_loans", "overdue_principal", "worst_dpd", "repaid",
                    "last_payment_date")
            .orderBy(F.desc("worst_dpd"), F.desc("overdue_principal"), "customer_id"))


def overdue_by_state(overdue: DataFrame) -> DataFrame:
    """Overdue customers and money at risk per state as stored, most money first; a missing state is a group."""
    return (overdue.groupBy("state")
            .agg(F.count(F.lit(1)).alias("overdue_customers"), F.sum("overdue_loans").alias("overdue_loans"),
                 money_sum("overdue_principal").alias("overdue_principal"), F.max("worst_dpd").alias("worst_dpd"))
            .orderBy(F.desc("overdue_principal"), F.asc_nulls_first("state")))


def month_number(date: str) -> Column:
    """Calendar months since year 0 as a long."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("bigint")


def latest_closures(closures: DataFrame) -> DataFrame:
    """(loan_id, closed_on, ended_as) of each loan's notice that landed last, then was received last; either may be null."""
    latest = F.max_by(F.struct("closed_on", F.col("loan_status").alias("ended_as")), F.struct("landed_at", "_ingest_seq"))
    return closures.groupBy("loan_id").agg(latest.alias("notice")).select("loan_id", "notice.*")


def instalment_terms(loans: DataFrame, closures: DataFrame) -> DataFrame:
    """(loan_id, instalment, lent, last) of every loan that owes instalments.

    A loan owes principal / tenor, to the cent, in each of the `tenor` months
    after its disbursement month `lent`, but nothing after the month it closed
    in: `last` is the month of its last instalment.
    """
    months = F.greatest(F.lit(1).cast("bigint"), F.floor("tenor_months"))
    instalment = F.round(F.col("principal_amount") / months.cast("decimal(10,0)"), 2).cast("decimal(18,2)")
    return (loans.filter(F.col("disbursement_date").isNotNull() & F.col("tenor_months").isNotNull())
            .join(latest_closures(closures), "loan_id", "left")
            .select("loan_id", instalment.alias("instalment"), month_number("disbursement_date").alias("lent"),
                    months.alias("months"), month_number("closed_on").alias("closed"))
            .withColumn("last", F.least(F.col("lent") + F.col("months"), "closed"))
            .filter(F.col("last") > F.col("lent")).drop("months", "closed"))


def instalment_changes(loans: DataFrame, closures: DataFrame) -> DataFrame:
    """(month, change): by how much the instalments due in a month differ from the month before.

    A loan enters with its first instalment and leaves after its last, so the
    rows do not multiply with the length of a loan.
    """
    owing = instalment_terms(loans, closures)
    return (owing.select(F.inline(F.array(
                F.struct((F.col("lent") + 1).alias("month"), F.col("instalment").alias("change")),
                F.struct((F.col("last") + 1).alias("month"), (-F.col("instalment")).alias("change")))))
            .groupBy("month").agg(money_sum("change").alias("change")))


def collection_efficiency_by_month(loans: DataFrame, repayments: DataFrame, closures: DataFrame) -> DataFrame:
    """Money collected per month as a share of the instalments due that month.

    One row per month from the first to the last payment month, gaps included.
    The two windows run over monthly sums only.
    """
    collected = (repayments.filter(F.col("payment_date").isNotNull())
                 .groupBy(month_number("payment_date").alias("first")).agg(money_sum("amount_paid").alias("money")))
    until = F.coalesce(F.lead("first").over(Window.orderBy("first")) - 1, F.col("first"))
    listed = collected.withColumn("until", until).withColumn("month", F.explode(F.sequence("first", "until")))
    rows = listed.select("month", F.when(F.col("month") == F.col("first"), F.col("money")).otherwise(zero_money())
                         .alias("collected"), zero_money().alias("change"))
    changes = instalment_changes(loans, closures).select("month", F.lit(None).cast(MONEY_SUM).alias("collected"), "change")
    so_far = Window.orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return (rows.unionByName(changes).withColumn("due", F.sum("change").over(so_far).cast(MONEY_SUM))
            .filter(F.col("collected").isNotNull()).orderBy("month")
            .select(label.alias("month"), "collected", "due", pct("collected", "due").alias("efficiency_pct")))
