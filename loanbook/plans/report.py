"""The combined stakeholder report: four metric sections stacked into one sparse table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import bucket_ordinal
from loanbook.plans import metrics as M
from loanbook.portfolio import Portfolio

REPORT_COLUMNS = [
    ("report_section", "string"), ("dpd_bucket", "string"), ("loan_count", "bigint"),
    ("total_exposure", "decimal(28,2)"), ("avg_loan_size", "double"), ("pct_of_portfolio", "double"),
    ("segment", "string"), ("total_loans", "bigint"), ("delinquent_loans", "bigint"),
    ("delinquency_rate_pct", "double"), ("loan_type", "string"), ("recovery_rate_pct", "double"),
    ("avg_dpd", "double"),
]
SECTIONS = ["delinquency_by_bucket", "delinquency_by_segment", "recovery_by_loan_type", "avg_dpd_by_loan_type"]

_LAST = float("inf")


def stacked_sections(portfolio: Portfolio) -> DataFrame:
    """The four sections stacked by column name, with sort keys _section, _k1, _k2.

    Every section carries two sort keys that reproduce its own ordering, so
    one sort of the stacked rows keeps section order and row order. A section
    leaves the columns it lacks null; counts stay whole numbers, money exact.
    """
    loans, customers, repayments = portfolio.loans, portfolio.customers, portfolio.repayments
    sections = [
        (M.delinquency_by_bucket(loans),
         bucket_ordinal("dpd_bucket").cast("double"), F.lit(None).cast("string")),
        (M.delinquency_by_segment(loans, customers),
         -F.col("delinquency_rate_pct"), F.col("segment")),
        (M.recovery_by_loan_type(loans, repayments),
         F.lit(0.0), F.col("loan_type")),
        (M.avg_dpd_by_loan_type(loans),
         F.coalesce(-F.col("avg_dpd"), F.lit(_LAST)), F.col("loan_type")),
    ]
    out = None
    for i, (df, k1, k2) in enumerate(sections):
        tagged = df.select("*", F.lit(SECTIONS[i]).alias("report_section"), F.lit(i).alias("_section"),
                           k1.alias("_k1"), k2.alias("_k2"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    cols = [F.col(c).cast(t).alias(c) for c, t in REPORT_COLUMNS]
    return out.select(*cols, "_section", "_k1", "_k2")


def in_report_order(stacked: DataFrame) -> DataFrame:
    """Sort stacked sections into report order and keep the 13 report columns."""
    return stacked.orderBy("_section", "_k1", "_k2").select(*[c for c, _ in REPORT_COLUMNS])


def stakeholder_report(portfolio: Portfolio) -> DataFrame:
    """The combined report in section order, each section in its own row order."""
    return in_report_order(stacked_sections(portfolio))
