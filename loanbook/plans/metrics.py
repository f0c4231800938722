"""Portfolio risk metrics over the clean tables.

All functions take clean DataFrames (or a Portfolio) and return small lazy
DataFrames. Joins with the customers or loans happen after the child side is
aggregated to one row per parent key. The clean tables themselves come out of
joins on these keys, so the keys are grouped through `shuffled_key`: the one
customer owning a large share of loans, or the one loan receiving a large share
of payments, is split over tasks, summed in each, and only sums are shuffled.

Results are not rounded; money sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import BUCKET_LABELS, bucket_dimension, dpd_bucket, money_sum, month_label, pct, zero_money
from loanbook.operators.rules import shuffled_key
from loanbook.portfolio import Portfolio
from loanbook.schemas import ACTIVE, MONEY_SUM

# --------------------------------------------------------- filters (F1, F3)


def active_loans(loans: DataFrame) -> DataFrame:
    """Loans whose status is exactly 'Active' (case- and space-sensitive)."""
    return loans.filter(F.col("loan_status") == ACTIVE)


def severe_delinquency(loans: DataFrame) -> DataFrame:
    """Active loans more than 90 days past due; a null DPD is not included."""
    return (active_loans(loans).filter(F.col("days_past_due") > 90)
            .select("loan_id", "customer_id", "loan_type", "principal_amount", "days_past_due"))


def loan_dpd_buckets(loans: DataFrame) -> DataFrame:
    """Each active loan labelled with its DPD bucket."""
    return active_loans(loans).select("loan_id", "days_past_due", dpd_bucket("days_past_due").alias("dpd_bucket"))


# ------------------------------------------------------------------- joins


def loans_with_customer(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Each clean loan with its customer's segment, state and credit score (left join, nulls kept).

    Customers hold one row per key, so no loan is repeated; a hot customer is
    split across tasks by adaptive skew handling.
    """
    return (loans.select("loan_id", "customer_id", "loan_type", "principal_amount", "days_past_due", "loan_status")
            .join(customers.select("customer_id", "segment", "state", "credit_score"), "customer_id", "left")
            .select("loan_id", "customer_id", "loan_type", "principal_amount", "days_past_due", "loan_status",
                    "segment", "state", "credit_score"))


def repaid_per_loan(repayments: DataFrame) -> DataFrame:
    """loan_id, total_repaid (exact) and payments; loans without payments have no row."""
    return repayments.groupBy(shuffled_key("loan_id")).agg(money_sum("amount_paid").alias("total_repaid"),
                                             F.count(F.lit(1)).alias("payments"))


def loans_with_repaid(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Each clean loan, every status, with its total repaid (0 without payments) and payment count.

    Payments are summed per loan first, so the join is one row to one row and
    a loan's principal is never counted once per payment.
    """
    repaid = repaid_per_loan(repayments)
    return (loans.select("loan_id", "loan_type", "loan_status", "principal_amount")
            .join(repaid, "loan_id", "left")
            .select("loan_id", "loan_type", "loan_status", "principal_amount",
                    F.coalesce("total_repaid", zero_money()).alias("total_repaid"),
                    F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments")))


# ------------------------------------------------------------ aggregations


def _bucket_aggregates(active: DataFrame, *group: str) -> DataFrame:
    return (active.groupBy(*group, dpd_bucket("days_past_due").alias("dpd_bucket"))
            .agg(F.count(F.lit(1)).alias("loan_count"), money_sum("principal_amount").alias("total_exposure")))


def finish_bucket_chart(counts: DataFrame, spark, *group: str) -> DataFrame:
    """Complete per-bucket counts to five rows per group, with average size and share.

    `counts` holds (group..., dpd_bucket, loan_count, total_exposure) for
    non-empty buckets. Missing buckets get zeros; the share is of the group's
    active loans and is null when the group has none.
    """
    if group:
        groups = counts.select(*group).distinct()
        # One row per group and bucket: five fixed buckets joined on an always-true
        # key would be a cross join, so the groups are expanded with an array instead.
        frame = groups.select(*group, F.inline(F.array(*[
            F.struct(F.lit(label).alias("dpd_bucket"), F.lit(i).alias("bucket_order"))
            for i, label in enumerate(BUCKET_LABELS)])))
    else:
        frame = bucket_dimension(spark)
    keys = [*group, "dpd_bucket"]
    j = frame.join(counts, keys, "left")
    loan_count = F.coalesce("loan_count", F.lit(0).cast("bigint"))
    exposure = F.coalesce("total_exposure", zero_money())
    # The share's denominator: a window over the (at most five) aggregated rows of each group.
    total = F.sum(loan_count).over(Window.partitionBy(*group))
    return (j.select(*group, "dpd_bucket", "bucket_order", loan_count.alias("loan_count"),
                     exposure.cast(MONEY_SUM).alias("total_exposure"),
                     F.coalesce(F.try_divide(exposure.cast("double"), loan_count.cast("double")),
                                F.lit(0.0)).alias("avg_loan_size"),
                     pct(loan_count, total).alias("pct_of_portfolio"))
            .orderBy(*group, "bucket_order").drop("bucket_order"))


def delinquency_by_bucket(loans: DataFrame) -> DataFrame:
    """Active loans by DPD bucket: always five rows in bucket order.

    loan_count, total_exposure (0 when empty), avg_loan_size (0.0 when empty)
    and pct_of_portfolio, the share of active loans by count (null when there
    are no active loans). The window for the share runs over the five
    aggregated rows only.
    """
    counts = _bucket_aggregates(active_loans(loans))
    return finish_bucket_chart(counts, loans.sparkSession)


def _per_customer_activity(loans: DataFrame) -> DataFrame:
    """Active and delinquent loan counts per customer (partial aggregation first)."""
    return (active_loans(loans).groupBy(shuffled_key("customer_id"))
            .agg(F.count(F.lit(1)).alias("active"), F.count_if(F.col("days_past_due") > 0).alias("delinquent")))


def delinquency_by_segment(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Delinquency rate of active loans per customer segment as stored, highest first.

    Loans whose customer has a null segment are left out. Delinquent means DPD
    above 0; a null DPD is not delinquent.
    """
    per_customer = _per_customer_activity(loans)
    return (per_customer.join(customers.select("customer_id", "segment"), "customer_id")
            .filter(F.col("segment").isNotNull())
            .groupBy("segment")
            .agg(F.sum("active").cast("bigint").alias("total_loans"),
                 F.sum("delinquent").cast("bigint").alias("delinquent_loans"))
            .withColumn("delinquency_rate_pct", pct("delinquent_loans", "total_loans"))
            .orderBy(F.desc("delinquency_rate_pct"), F.asc("segment")))


def recovery_overall(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """100 x all money repaid / all principal lent, over loans of every status.

    Every clean payment belongs to a clean loan, so the sum over loans of
    their repaid totals is the sum of all clean payments: two independent
    aggregates, no join. Null when there are no loans or the principal is 0.
    """
    repaid = repayments.select(F.coalesce(money_sum("amount_paid"), zero_money())).scalar()
    principal = loans.agg(money_sum("principal_amount").alias("p"))
    return principal.select(pct(repaid, "p").alias("recovery_rate_pct"))


def recovery_by_loan_type(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Recovery rate per loan type as stored (null type left out), ordered by type.

    A type without payments has rate 0; a type whose principal sums to 0 has null.
    """
    per_loan = loans_with_repaid(loans, repayments).filter(F.col("loan_type").isNotNull())
    return (per_loan.groupBy("loan_type")
            .agg(money_sum("total_repaid").alias("repaid"), money_sum("principal_amount").alias("principal"))
            .select("loan_type", pct("repaid", "principal").alias("recovery_rate_pct"))
            .orderBy("loan_type"))


def avg_dpd_overall(loans: DataFrame) -> DataFrame:
    """Mean DPD of active loans; zeros count, nulls are ignored; null if no value."""
    return active_loans(loans).agg(F.avg(F.col("days_past_due").cast("double")).alias("avg_dpd"))


def avg_dpd_by_loan_type(loans: DataFrame) -> DataFrame:
    """Mean DPD of active loans per loan type (null type left out), highest first, nulls last."""
    return (active_loans(loans).filter(F.col("loan_type").isNotNull())
            .groupBy("loan_type").agg(F.avg(F.col("days_past_due").cast("double")).alias("avg_dpd"))
            .orderBy(F.desc_nulls_last("avg_dpd"), F.asc("loan_type")))


def monthly_collections(repayments: DataFrame) -> DataFrame:
    """Money collected per payment month ('yyyy-MM'); bad dates form one null month, listed last."""
    return (repayments.groupBy(month_label("payment_date").alias("month"))
            .agg(money_sum("amount_paid").alias("total_collected"))
            .orderBy(F.asc_nulls_last("month")))


def active_exposure(loans: DataFrame) -> DataFrame:
    """Sum of original principal of active loans, not net of repayments; 0 when none."""
    return active_loans(loans).agg(F.coalesce(money_sum("principal_amount"), zero_money()).alias("total_exposure"))


def delinquency_rate(loans: DataFrame) -> DataFrame:
    """100 x active loans with DPD above 0 / max(active loans, 1)."""
    a = active_loans(loans)
    return a.agg(pct(F.count_if(F.col("days_past_due") > 0), F.greatest(F.count(F.lit(1)), F.lit(1)))
                 .alias("delinquency_rate_pct"))


def kpi_header(portfolio: Portfolio) -> DataFrame:
    """The four headline numbers of a (filtered) portfolio in one row.

    active_exposure, delinquency_rate_pct, recovery_rate_pct (repaid over the
    principal of loans of every status) and avg_dpd. One pass over the loans
    with conditional aggregates plus one sum over the payments.
    """
    loans, repayments = portfolio.loans, portfolio.repayments
    is_active = F.col("loan_status") == ACTIVE
    repaid = repayments.select(F.coalesce(money_sum("amount_paid"), zero_money())).scalar()
    agg = loans.agg(
        F.coalesce(money_sum(F.when(is_active, F.col("principal_amount"))), zero_money()).alias("active_exposure"),
        F.count_if(is_active).alias("_active"),
        F.count_if(is_active & (F.col("days_past_due") > 0)).alias("_delinquent"),
        money_sum("principal_amount").alias("_principal"),
        F.avg(F.when(is_active, F.col("days_past_due").cast("double"))).alias("avg_dpd"),
    )
    return agg.select(
        "active_exposure",
        pct("_delinquent", F.greatest(F.col("_active"), F.lit(1))).alias("delinquency_rate_pct"),
        pct(repaid, "_principal").alias("recovery_rate_pct"),
        "avg_dpd",
    )


def vintage_delinquency(loans: DataFrame) -> DataFrame:
    """Delinquency by disbursement month: how each monthly cohort performs now."""
    is_active = F.col("loan_status") == ACTIVE
    return (loans.filter(F.col("disbursement_date").isNotNull())
            .groupBy(month_label("disbursement_date").alias("vintage"))
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.count_if(is_active).alias("active_loans"),
                 F.count_if(is_active & (F.col("days_past_due") > 0)).alias("delinquent_loans"),
                 money_sum("principal_amount").alias("disbursed"))
            .select("vintage", "loans", "active_loans", "delinquent_loans",
                    pct("delinquent_loans", "active_loans").alias("delinquency_rate_pct"), "disbursed")
            .orderBy("vintage"))


def late_postings_by_month(staged_repayments: DataFrame, lag_days: int = 7) -> DataFrame:
    """Clean payments posted more than `lag_days` after their payment date, per payment month.

    Takes the flagged repayments (which keep the landed_at of the kept raw
    copy). Lateness is measured from 00:00 UTC of the payment date using
    epoch arithmetic, so the session time zone does not matter.
    """
    kept = staged_repayments.filter(F.col("_kept") & F.col("payment_date").isNotNull())
    due_us = (F.unix_date("payment_date").cast("bigint") + F.lit(lag_days)) * F.lit(86_400_000_000)
    late = F.unix_micros("landed_at") > due_us
    return (kept.groupBy(month_label("payment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(late).alias("late_payments"),
                 F.coalesce(money_sum(F.when(late, F.col("amount_paid"))), zero_money()).alias("late_amount"))
            .orderBy("month"))


def recovery_by_vintage(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Recovery of each disbursement-month cohort: principal lent, money repaid and their ratio.

    Loans of every status with a known disbursement date; payments are summed
    per loan before the one-to-one join with the loans.
    """
    repaid = repaid_per_loan(repayments).select("loan_id", "total_repaid")
    per_loan = (loans.filter(F.col("disbursement_date").isNotNull())
                .select("loan_id", "principal_amount", month_label("disbursement_date").alias("vintage"))
                .join(repaid, "loan_id", "left"))
    return (per_loan.groupBy("vintage")
            .agg(F.count(F.lit(1)).alias("loans"), money_sum("principal_amount").alias("disbursed"),
                 F.coalesce(money_sum("total_repaid"), zero_money()).alias("repaid"))
            .withColumn("recovery_rate_pct", pct("repaid", "disbursed"))
            .orderBy("vintage"))


def segment_state_exposure(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Active loans, delinquent loans, active exposure and delinquency rate per (segment, state).

    Segments and states are taken as stored, nulls as their own groups.
    Active loans are summed per customer before the join with customers.
    """
    is_active = F.col("loan_status") == ACTIVE
    per_customer = (loans.filter(is_active).groupBy(shuffled_key("customer_id"))
                    .agg(F.count(F.lit(1)).alias("active"),
                         F.count_if(F.col("days_past_due") > 0).alias("delinquent"),
                         money_sum("principal_amount").alias("exposure")))
    return (per_customer.join(customers.select("customer_id", "segment", "state"), "customer_id")
            .groupBy("segment", "state")
            .agg(F.sum("active").cast("bigint").alias("active_loans"),
                 F.sum("delinquent").cast("bigint").alias("delinquent_loans"),
                 F.sum("exposure").cast(MONEY_SUM).alias("active_exposure"))
            .withColumn("delinquency_rate_pct", pct("delinquent_loans", "active_loans"))
            .orderBy(F.desc("active_exposure"), F.asc_nulls_first("segment"), F.asc_nulls_first("state")))


TOP_CUSTOMERS = 20


def top_customer_exposure(loans: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The k customers with the most active principal, with their share of all active exposure.

    A concentration report: the per-customer sums are partial aggregates and
    the top k is taken with a bounded per-task heap, so only k rows per task
    reach the final sort. Ties are broken by customer_id.
    """
    active = loans.filter(F.col("loan_status") == ACTIVE)
    total = active.select(money_sum("principal_amount")).scalar()
    per_customer = (active.groupBy(shuffled_key("customer_id"))
                    .agg(F.count(F.lit(1)).alias("active_loans"),
                         money_sum("principal_amount").alias("active_exposure")))
    return (per_customer.orderBy(F.desc("active_exposure"), F.asc("customer_id")).limit(k)
            .withColumn("share_of_active_pct", pct("active_exposure", total)))


def _month_index(c) -> Column:
    d = F.col(c) if isinstance(c, str) else c
    return F.year(d) * 12 + F.month(d)


def repayment_curve_by_vintage(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Cumulative share of each disbursement cohort's principal repaid, by months on book.

    months_on_book is the payment month minus the disbursement month. Loans
    without a disbursement date and payments without a date are left out, and
    so are payments dated before their loan's disbursement month, which cannot
    sit on the curve. Payments are summed per (loan, month) before the
    one-to-one join with their loan, and the running total is a window over
    the aggregated (vintage, month) rows only.
    """
    dated = loans.filter(F.col("disbursement_date").isNotNull())
    per_loan_month = (repayments.filter(F.col("payment_date").isNotNull())
                      .groupBy(shuffled_key("loan_id"), _month_index("payment_date").alias("_paid_month"))
                      .agg(money_sum("amount_paid").alias("collected")))
    on_book = (per_loan_month
               .join(dated.select("loan_id", month_label("disbursement_date").alias("vintage"),
                                  _month_index("disbursement_date").alias("_start")), "loan_id")
               .withColumn("months_on_book", (F.col("_paid_month") - F.col("_start")).cast("int"))
               .filter(F.col("months_on_book") >= 0)
               .groupBy("vintage", "months_on_book").agg(F.sum("collected").cast(MONEY_SUM).alias("collected")))
    disbursed = (dated.groupBy(month_label("disbursement_date").alias("vintage"))
                 .agg(money_sum("principal_amount").alias("disbursed")))
    running = Window.partitionBy("vintage").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    return (on_book.join(disbursed, "vintage")
            .withColumn("cumulative_collected", F.sum("collected").over(running).cast(MONEY_SUM))
            .withColumn("cumulative_recovery_pct", pct("cumulative_collected", "disbursed"))
            .select("vintage", "months_on_book", "collected", "cumulative_collected", "disbursed",
                    "cumulative_recovery_pct")
            .orderBy("vintage", "months_on_book"))
