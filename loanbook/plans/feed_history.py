"""What the loan status feed says about past month ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import dpd_bucket, money_sum, pct, zero_money
from loanbook.operators.rules import floor_at_zero, shuffled_key
from loanbook.plans.feed import known_updates
from loanbook.plans.metrics import active_loans
from loanbook.schemas import MONEY_SUM


def held_updates(updates: DataFrame, clean_loans: DataFrame) -> DataFrame:
    """Per clean loan and month end, the feed row that holds: the one that landed last, nulls included."""
    latest = Window.partitionBy("loan_id", "as_of_date").orderBy(F.desc("landed_at"), F.desc("_ingest_seq"))
    return (known_updates(updates, clean_loans).withColumn("_place", F.row_number().over(latest))
            .filter(F.col("_place") == 1).select("loan_id", "as_of_date", "days_past_due", "loan_status"))


def month_end_before(date: Column) -> Column:
    return F.last_day(F.add_months(date, -1))


def loan_status_history(updates: DataFrame, clean_loans: DataFrame) -> DataFrame:
    """Every loan's history as periods of consecutive month ends with the same bucket and status.

    Two missing statuses are the same status. A month end without a feed row
    ends a period.
    """
    held = held_updates(updates, clean_loans).select(
        "loan_id", "as_of_date", dpd_bucket(floor_at_zero("days_past_due")).alias("dpd_bucket"), "loan_status")
    by_date = Window.partitionBy("loan_id").orderBy("as_of_date")
    before = F.lag(F.struct("as_of_date", "dpd_bucket", "loan_status")).over(by_date)
    goes_on = ((F.col("_before.as_of_date") == month_end_before(F.col("as_of_date")))
               & (F.col("_before.dpd_bucket") == F.col("dpd_bucket"))
               & F.col("_before.loan_status").eqNullSafe(F.col("loan_status")))
    periods = (held.withColumn("_before", before)
               .withColumn("_period", F.count_if(~F.coalesce(goes_on, F.lit(False))).over(by_date)))
    return (periods.groupBy("loan_id", "_period")
            .agg(F.min("as_of_date").alias("valid_from"), F.max("as_of_date").alias("valid_to"),
                 F.first("dpd_bucket").alias("dpd_bucket"), F.first("loan_status").alias("loan_status"),
                 F.count(F.lit(1)).alias("months"))
            .drop("_period"))


def loan_state_at_payment(repayments: DataFrame, updates: DataFrame, clean_loans: DataFrame) -> DataFrame:
    """Each payment with what the feed says about its loan at the last month end before it.

    A loan's month ends, a handful a year, travel as one array, so each payment
    meets one row and a loan with very many payments can be split over tasks.
    """
    state = F.struct("as_of_date", floor_at_zero("days_past_due").alias("days_past_due"), "loan_status")
    states = held_updates(updates, clean_loans).groupBy("loan_id").agg(F.collect_list(state).alias("states"))
    last = F.array_max(F.filter("states", lambda s: s["as_of_date"] < F.col("payment_date")))
    return (repayments.join(states, "loan_id", "left").withColumn("state", last)
            .select("transaction_id", "loan_id", "payment_date", "amount_paid", "state.*"))


def segment_delinquency_trend(updates: DataFrame, clean_loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Delinquency per customer segment at each month end of the feed, beside the month before.

    Loans are summed per customer before their segment is looked up. The month
    before is found among the segment's own few monthly rows.
    """
    held = active_loans(held_updates(updates, clean_loans))
    late = F.col("days_past_due") > 0
    per_customer = (held.join(clean_loans.select("loan_id", "customer_id", "principal_amount"), "loan_id")
                    .groupBy("as_of_date", shuffled_key("customer_id"))
                    .agg(F.count(F.lit(1)).alias("active"), F.count_if(late).alias("late"),
                         money_sum(F.when(late, F.col("principal_amount"))).alias("exposure")))
    trend = (per_customer.join(customers.select("customer_id", "segment"), "customer_id")
             .filter(F.col("segment").isNotNull()).groupBy("as_of_date", "segment")
             .agg(F.sum("active").alias("active_loans"), F.sum("late").alias("delinquent_loans"),
                  F.coalesce(F.sum("exposure").cast(MONEY_SUM), zero_money()).alias("delinquent_exposure"))
             .withColumn("delinquency_rate_pct", pct("delinquent_loans", "active_loans")))
    rates = F.map_from_entries(F.collect_list(F.struct("as_of_date", "delinquency_rate_pct"))
                               .over(Window.partitionBy("segment")))
    return (trend.withColumn("previous_rate_pct", F.try_element_at(rates, month_end_before(F.col("as_of_date"))))
            .orderBy("segment", "as_of_date"))
