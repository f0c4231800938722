"""The SQL forms of the portfolio metrics, run through `spark.sql`.

They differ from the DataFrame metrics on purpose: money and rates are rounded,
null groups are kept, empty buckets are omitted and the recovery rate is null
rather than 0 when nothing was repaid. Tables are bound as DataFrame
parameters, so no global view name is needed. Each query that joins loans to
customers aggregates the loans per customer first. Keys are grouped as
concat(key, ''): the clean tables are joined on these keys, and grouping on the
plain column would keep a hot key's rows in the one task that joined them.

Rounding is half away from zero on the exact value: the statements divide
whole numbers (counts, cents) with `div`, never a binary double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.buckets import DPD_BUCKETS
from loanbook.portfolio import Portfolio


def round_ratio_sql(num: str, den: str, places: int, scale: int = 1) -> str:
    """SQL for scale x num / den rounded half away from zero to `places`, as a double."""
    n = f"CAST({num} AS DECIMAL(38,0))"
    d = f"CAST({den} AS DECIMAL(38,0))"
    q = f"((abs({n}) * {scale * 10 ** places} * 2 + abs({d})) div nullif(abs({d}) * 2, 0))"
    return f"(CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END AS DOUBLE) / {10 ** places})"


def bucket_case_sql(c: str) -> str:
    whens = " ".join(f"WHEN {c} BETWEEN {lo} AND {hi} THEN '{label}'"
                     for label, lo, hi in DPD_BUCKETS if hi is not None)
    return f"CASE {whens} ELSE '{DPD_BUCKETS[-1][0]}' END"


SQL_DELINQUENCY_BY_BUCKET = f"""
SELECT dpd_bucket,
       COUNT(*) AS loan_count,
       CAST(SUM(principal_amount) AS DECIMAL(28,2)) AS total_exposure,
       {round_ratio_sql("SUM(principal_amount) * 100", "COUNT(principal_amount) * 100", 2)} AS avg_loan_size
FROM (
    SELECT days_past_due, principal_amount, {bucket_case_sql("days_past_due")} AS dpd_bucket
    FROM {{loans}}
    WHERE loan_status = 'Active'
)
GROUP BY dpd_bucket
ORDER BY MIN(days_past_due) ASC NULLS FIRST
"""

SQL_DELINQUENCY_BY_SEGMENT = f"""
WITH per_customer AS (
    SELECT concat(customer_id, '') AS customer_id, COUNT(loan_id) AS loans, COUNT_IF(days_past_due > 0) AS delinquent
    FROM {{loans}}
    WHERE loan_status = 'Active'
    GROUP BY concat(customer_id, '')
)
SELECT c.segment,
       SUM(p.loans) AS total_loans,
       SUM(p.delinquent) AS delinquent_loans,
       {round_ratio_sql("SUM(p.delinquent)", "SUM(p.loans)", 2, scale=100)} AS delinquency_rate_pct
FROM per_customer p
JOIN {{customers}} c ON c.customer_id = p.customer_id
GROUP BY c.segment
ORDER BY delinquency_rate_pct DESC NULLS LAST, c.segment ASC NULLS FIRST
"""

SQL_RECOVERY_RATE = f"""
WITH repaid AS (
    SELECT concat(loan_id, '') AS loan_id, SUM(amount_paid) AS total_repaid
    FROM {{repayments}}
    GROUP BY concat(loan_id, '')
)
SELECT {round_ratio_sql("SUM(r.total_repaid) * 100", "SUM(l.principal_amount) * 100", 2, scale=100)}
       AS portfolio_recovery_rate_pct
FROM {{loans}} l
LEFT JOIN repaid r ON r.loan_id = l.loan_id
"""

SQL_AVG_DPD_BY_LOAN_TYPE = f"""
SELECT loan_type,
       {round_ratio_sql("SUM(days_past_due)", "COUNT(days_past_due)", 1)} AS avg_dpd,
       COUNT(*) AS loan_count
FROM {{loans}}
WHERE loan_status = 'Active'
GROUP BY loan_type
ORDER BY avg_dpd DESC NULLS LAST, loan_type ASC NULLS FIRST
"""

SQL_MONTHLY_COLLECTIONS = """
SELECT date_format(payment_date, 'yyyy-MM') AS collection_month,
       CAST(SUM(amount_paid) AS DECIMAL(28,2)) AS total_collected,
       COUNT(DISTINCT concat(loan_id, '')) AS loans_touched
FROM {repayments}
GROUP BY date_format(payment_date, 'yyyy-MM')
ORDER BY collection_month ASC NULLS FIRST
"""

SQL_TOP_RISK_STATES = """
WITH per_customer AS (
    SELECT concat(customer_id, '') AS customer_id, COUNT(loan_id) AS loans, SUM(principal_amount) AS exposure
    FROM {loans}
    WHERE days_past_due > 90 AND loan_status = 'Active'
    GROUP BY concat(customer_id, '')
)
SELECT c.state,
       SUM(p.loans) AS loans_90plus,
       CAST(SUM(p.exposure) AS DECIMAL(28,2)) AS exposure_90plus
FROM per_customer p
JOIN {customers} c ON c.customer_id = p.customer_id
GROUP BY c.state
ORDER BY exposure_90plus DESC, c.state ASC NULLS FIRST
LIMIT 10
"""


def _run(spark: SparkSession, statement: str, portfolio: Portfolio) -> DataFrame:
    return spark.sql(statement, customers=portfolio.customers, loans=portfolio.loans,
                     repayments=portfolio.repayments)


def sql_delinquency_by_bucket(spark: SparkSession, portfolio: Portfolio) -> DataFrame:
    return _run(spark, SQL_DELINQUENCY_BY_BUCKET, portfolio)


def sql_delinquency_by_segment(spark: SparkSession, portfolio: Portfolio) -> DataFrame:
    return _run(spark, SQL_DELINQUENCY_BY_SEGMENT, portfolio)


def sql_recovery_rate(spark: SparkSession, portfolio: Portfolio) -> DataFrame:
    return _run(spark, SQL_RECOVERY_RATE, portfolio)


def sql_avg_dpd_by_loan_type(spark: SparkSession, portfolio: Portfolio) -> DataFrame:
    return _run(spark, SQL_AVG_DPD_BY_LOAN_TYPE, portfolio)


def sql_monthly_collections(spark: SparkSession, portfolio: Portfolio) -> DataFrame:
    return _run(spark, SQL_MONTHLY_COLLECTIONS, portfolio)


def sql_top_risk_states(spark: SparkSession, portfolio: Portfolio) -> DataFrame:
    return _run(spark, SQL_TOP_RISK_STATES, portfolio)
