"""What each loan was due against what was paid on it: days past due, statements, stopped payments, time to write-off.

Payments are summed per loan and day or month before anything else, so the
loan that receives a large share of all payments becomes a few hundred rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import money_sum, zero_money
from loanbook.operators.rules import shuffled_key
from loanbook.plans.collections import instalment_terms, latest_closures, month_number
from loanbook.plans.metrics import active_loans
from loanbook.schemas import MONEY_SUM


def months_of(date: dt.date) -> int:
    return date.year * 12 + date.month - 1


def month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def dpd_from_payments(merged_loans: DataFrame, repayments: DataFrame, closures: DataFrame, as_of: dt.date) -> DataFrame:
    """Days past due of active loans worked out from their payments, beside the recorded figure.

    Instalments fall due on the last day of their month and are paid oldest
    first. All of a loan's instalments are equal, so money paid so far tells how
    many are covered, and each day with payments tells how late the oldest one
    that it covered was; instalments are never listed one by one.
    """
    today = F.lit(as_of)
    full_months = months_of(as_of + dt.timedelta(days=1)) - 1  # the last month that has ended by then
    due = (instalment_terms(active_loans(merged_loans), closures)
           .withColumn("instalments_due", F.least("last", F.lit(full_months)) - F.col("lent")).filter("instalments_due > 0"))
    paid_on = F.coalesce("payment_date", today)
    paid = (repayments.filter(paid_on <= today).groupBy(shuffled_key("loan_id"), paid_on.alias("paid_on"))
            .agg(money_sum("amount_paid").alias("paid")))
    so_far = F.sum("paid").over(Window.partitionBy("loan_id").orderBy("paid_on")).cast(MONEY_SUM)
    covered = lambda money: F.when(F.col("instalment") == 0, F.col("instalments_due")).otherwise(
        F.least("instalments_due", F.call_function("div", money, F.nullif("instalment", F.lit(0)))))
    days_late = lambda first_uncovered, until: F.when(
        first_uncovered <= F.col("instalments_due"), F.datediff(until, month_end(F.col("lent") + first_uncovered))).otherwise(0)
    days = (due.join(paid, "loan_id", "left").withColumn("paid", F.coalesce("paid", zero_money()))
            .withColumn("so_far", so_far)
            .withColumn("covered", covered(F.col("so_far"))).withColumn("before", covered(F.col("so_far") - F.col("paid")))
            .withColumn("late", F.when(F.col("covered") > F.col("before"), days_late(F.col("before") + 1, F.col("paid_on")))))
    loans = (days.groupBy("loan_id").agg(
                 *(F.first(c).alias(c) for c in ("instalments_due", "instalment", "lent")),
                 F.max("so_far").alias("total"), F.max("covered").alias("covered"), F.max("late").alias("late"))
             .withColumn("payment_dpd", days_late(F.col("covered") + 1, today)))
    owed = (F.col("instalments_due").cast("decimal(9,0)") * F.col("instalment") - F.col("total")).cast(MONEY_SUM)
    return (loans.join(merged_loans.select("loan_id", F.col("days_past_due").alias("recorded_dpd")), "loan_id")
            .select("loan_id", "instalments_due", F.greatest(owed, zero_money()).alias("overdue_amount"), "payment_dpd",
                    F.greatest(F.lit(0), "late", "payment_dpd").alias("worst_dpd"), "recorded_dpd"))


def broken_promises(merged_loans: DataFrame, repayments: DataFrame, closures: DataFrame, as_of: dt.date) -> DataFrame:
    """Active loans whose payments stopped while instalments went on falling due, most money due first."""
    last_paid = (repayments.filter((F.col("amount_paid") > 0) & (F.col("payment_date") <= F.lit(as_of)))
                 .groupBy(shuffled_key("loan_id")).agg(F.max("payment_date").alias("last_payment_date")))
    paid_month, this_month = month_number("last_payment_date"), F.lit(months_of(as_of)).cast("bigint")
    since = F.least("last", this_month) - F.greatest("lent", paid_month)
    return (instalment_terms(active_loans(merged_loans), closures).join(last_paid, "loan_id")
            .withColumn("instalments_since", since).filter("instalments_since > 0")
            .join(merged_loans.select("loan_id", "customer_id"), "loan_id")
            .select("loan_id", "customer_id", "last_payment_date", (this_month - paid_month).alias("months_since_payment"),
                    "instalments_since",
                    (F.col("instalments_since").cast("decimal(9,0)") * F.col("instalment")).cast(MONEY_SUM).alias("due_since"))
            .orderBy(F.desc("due_since"), "loan_id"))


def loan_statements(loans: DataFrame, repayments: DataFrame, closures: DataFrame, last_month: str) -> DataFrame:
    """Monthly statement of every loan, from its first instalment or payment to `last_month` ('yyyy-MM').

    Each month with payments also stands for the months up to the next one,
    and a month's balance follows from the terms of the loan and the money paid
    so far. So months are listed last: they are never joined, sorted or moved
    between tasks.
    """
    until = F.lit(months_of(dt.date.fromisoformat(f"{last_month}-01"))).cast("bigint")
    paid_in = month_number("payment_date")
    paid = (repayments.filter(paid_in <= until)
            .groupBy(shuffled_key("loan_id"), paid_in.alias("paid_in")).agg(money_sum("amount_paid").alias("money")))
    by_month = Window.partitionBy("loan_id").orderBy("paid_in")
    start = F.when(F.lag("paid_in").over(by_month).isNull(), F.least(F.col("lent") + 1, "paid_in")).otherwise(F.col("paid_in"))
    months = (loans.filter(F.col("disbursement_date").isNotNull()).select("loan_id")
              .join(instalment_terms(loans, closures), "loan_id", "left").join(paid, "loan_id", "left")
              .withColumn("start", start).withColumn("end", F.coalesce(F.lead("paid_in").over(by_month) - 1, until))
              .withColumn("so_far", F.sum("money").over(by_month)).filter(F.col("start") <= F.col("end"))
              .withColumn("month", F.explode(F.sequence("start", "end"))))
    owes = (F.col("month") > F.col("lent")) & (F.col("month") <= F.col("last"))
    instalments = (F.least("month", "last") - F.col("lent")).cast("decimal(9,0)")
    due_so_far = F.when(F.col("month") > F.col("lent"), instalments * F.col("instalment")).otherwise(zero_money())
    paid_so_far = F.when(F.col("month") >= F.col("paid_in"), F.col("so_far")).otherwise(zero_money())
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return (months.select("loan_id", label.alias("month"),
                          F.when(owes, F.col("instalment")).otherwise(0).cast(MONEY_SUM).alias("due"),
                          F.when(F.col("month") == F.col("paid_in"), F.col("money")).otherwise(zero_money()).alias("paid"),
                          (due_so_far - paid_so_far).cast(MONEY_SUM).alias("closing_balance"))
            .select("loan_id", "month", (F.col("closing_balance") - F.col("due") + F.col("paid")).cast(MONEY_SUM).alias("opening_balance"),
                    "due", "paid", "closing_balance"))


def write_off_survival(loans: DataFrame, closures: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of loans not written off, by type and months since disbursement (the product-limit estimate).

    A loan that is still open, or ended otherwise, counts as at risk up to the
    age it reached and then leaves without lowering the share. The windows run
    over one row per type and age.
    """
    notices = latest_closures(closures).withColumn("noticed", F.lit(True))
    ended = F.col("closed_on") <= F.lit(as_of)
    end = F.when(ended, month_number("closed_on")).otherwise(F.lit(months_of(as_of)))
    ages = (loans.filter(F.col("disbursement_date").isNotNull()).join(notices, "loan_id", "left")
            .filter(F.col("noticed").isNull() | F.col("closed_on").isNotNull())
            .select("loan_type", (end - month_number("disbursement_date")).cast("int").alias("months"),
                    F.coalesce(ended & (F.col("ended_as") == "Written Off"), F.lit(False)).alias("lost"))
            .filter("months >= 0").groupBy("loan_type", "months")
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if("lost").alias("written_off")))
    by_age = Window.partitionBy("loan_type").orderBy("months")
    oldest_first = Window.partitionBy("loan_type").orderBy(F.desc("months"))
    left = F.product(1 - F.col("written_off") / F.col("at_risk")).over(by_age)
    return (ages.withColumn("at_risk", F.sum("loans").over(oldest_first)).filter("written_off > 0")
            .select("loan_type", "months", "at_risk", "written_off", (100 * left).alias("survival_pct")))
