"""Approximate aggregates for cheap monitoring of very large volumes.

Both use mergeable sketches of bounded size, so each task summarises its rows
into one small sketch per group and only sketches are shuffled, however many
rows or distinct values a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import month_label

# Theta sketch size: 2^14 retained hashes. Counts below that are exact; above
# it the relative standard error is about 1 / sqrt(2^14), under 1%.
THETA_LG_ENTRIES = 14
# KLL sketch accuracy parameter; rank error is well under 1% of the count and
# groups of up to this many values are summarised exactly.
KLL_K = 1000
QUARTILES = [0.25, 0.5, 0.75]


def approx_monthly_loans_touched(repayments: DataFrame) -> DataFrame:
    """Estimated distinct loans paid per payment month ('yyyy-MM', null month for null dates)."""
    return (repayments.groupBy(month_label("payment_date").alias("collection_month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("loan_id", THETA_LG_ENTRIES))
                 .cast("double").alias("loans_touched_approx"))
            .orderBy(F.asc_nulls_first("collection_month")))


def approx_credit_score_quantiles(customers: DataFrame) -> DataFrame:
    """Approximate quartiles of credit scores per segment as stored (null segment left out).

    customers is the exact number of customers in the segment.
    """
    sketches = (customers.filter(F.col("segment").isNotNull()).groupBy("segment")
                .agg(F.count(F.lit(1)).alias("customers"), F.count("credit_score").alias("_scored"),
                     F.kll_sketch_agg_double("credit_score", KLL_K).alias("_kll")))
    names = ["p25", "p50", "p75"]
    # The sketch skips null scores; a segment without any score gets null quartiles.
    return (sketches.select("segment", "customers",
                            *[F.when(F.col("_scored") > 0, F.kll_sketch_get_quantile_double("_kll", F.lit(q))).alias(n)
                              for q, n in zip(QUARTILES, names)])
            .orderBy("segment"))
