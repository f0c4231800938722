"""DuckDB SQL that states independently what the jobs must return.

Each constant reads the raw tables under their own names (customers_raw,
loans_raw, repayments_raw, loan_updates, saved_views) and is used by the tests
to compare the Spark plans row for row. The SQL is a specification, not the
implementation: the library never runs it.
"""

# Strict yyyy-MM-dd parse of a text column, as DuckDB SQL.
def _date(c: str) -> str:
    return (f"CASE WHEN length({c}) = 10 AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


# The clean tables and the flagged intermediate rows, as common table expressions.
CLEAN_TABLES_CTE = f"""
WITH c_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_seq) AS rn FROM customers_raw)
    WHERE rn = 1
),
c_median AS (SELECT median(credit_score) AS m FROM c_first),
c_staged AS (
    SELECT *, {_date('onboarding_date')} AS onboarding_parsed,
           coalesce(credit_score, (SELECT m FROM c_median)) AS score_filled
    FROM c_first
),
clean_customers AS (
    SELECT customer_id, segment, state,
           CASE WHEN score_filled < 300 THEN 300.0 WHEN score_filled > 900 THEN 900.0 ELSE score_filled END
               AS credit_score,
           onboarding_parsed AS onboarding_date
    FROM c_staged
),
l_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY _ingest_seq) AS rn FROM loans_raw)
    WHERE rn = 1
),
l_flagged AS (
    SELECT *, customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM clean_customers) AS is_orphan
    FROM l_first
),
l_kept AS (SELECT * FROM l_flagged WHERE NOT is_orphan AND principal_amount IS NOT NULL),
l_median AS (SELECT median(tenor_months) AS m FROM l_kept),
clean_loans AS (
    SELECT loan_id, customer_id, loan_type, principal_amount, abs(interest_rate) AS interest_rate,
           coalesce(tenor_months, (SELECT m FROM l_median)) AS tenor_months,
           {_date('disbursement_date')} AS disbursement_date,
           CASE WHEN days_past_due < 0 THEN 0 ELSE days_past_due END AS days_past_due,
           loan_status
    FROM l_kept
),
r_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_seq) AS rn FROM repayments_raw)
    WHERE rn = 1
),
r_flagged AS (
    SELECT *, loan_id IS NULL OR loan_id NOT IN (SELECT loan_id FROM clean_loans) AS is_orphan
    FROM r_first
),
r_kept AS (SELECT * FROM r_flagged WHERE NOT is_orphan AND amount_paid IS NOT NULL),
clean_repayments AS (
    SELECT transaction_id, loan_id, {_date('payment_date')} AS payment_date,
           abs(amount_paid) AS amount_paid, payment_method
    FROM r_kept
)
"""

CLEAN_CUSTOMERS_SQL = CLEAN_TABLES_CTE + "SELECT * FROM clean_customers"
CLEAN_LOANS_SQL = CLEAN_TABLES_CTE + "SELECT * FROM clean_loans"
CLEAN_REPAYMENTS_SQL = CLEAN_TABLES_CTE + "SELECT * FROM clean_repayments"

QUALITY_REPORT_SQL = CLEAN_TABLES_CTE + f"""
SELECT "table", rule, rows_affected, CAST(NULL AS VARCHAR) AS detail FROM (
    SELECT 1 AS no, 'customers' AS "table", 'duplicate_customer_id_removed' AS rule,
           (SELECT count(*) FROM customers_raw) - (SELECT count(*) FROM c_first) AS rows_affected
    UNION ALL SELECT 2, 'customers', 'missing_credit_score_imputed_with_median',
           (SELECT count(*) FROM c_first WHERE credit_score IS NULL)
    UNION ALL SELECT 3, 'customers', 'credit_score_out_of_range_clipped',
           (SELECT count(*) FROM c_staged WHERE score_filled < 300 OR score_filled > 900)
    UNION ALL SELECT 4, 'customers', 'invalid_onboarding_date',
           (SELECT count(*) FROM c_staged WHERE onboarding_parsed IS NULL)
    UNION ALL SELECT 5, 'loans', 'duplicate_loan_id_removed',
           (SELECT count(*) FROM loans_raw) - (SELECT count(*) FROM l_first)
    UNION ALL SELECT 6, 'loans', 'orphan_loans_no_matching_customer_removed',
           (SELECT count(*) FROM l_flagged WHERE is_orphan)
    UNION ALL SELECT 7, 'loans', 'null_principal_amount_removed',
           (SELECT count(*) FROM l_flagged WHERE NOT is_orphan AND principal_amount IS NULL)
    UNION ALL SELECT 8, 'loans', 'negative_interest_rate_corrected_to_absolute',
           (SELECT count(*) FROM l_kept WHERE interest_rate < 0)
    UNION ALL SELECT 9, 'loans', 'missing_tenor_months_imputed_with_median',
           (SELECT count(*) FROM l_kept WHERE tenor_months IS NULL)
    UNION ALL SELECT 10, 'loans', 'invalid_disbursement_date',
           (SELECT count(*) FROM clean_loans WHERE disbursement_date IS NULL)
    UNION ALL SELECT 11, 'loans', 'unrecognized_loan_status',
           (SELECT count(*) FROM l_kept WHERE loan_status IS NULL
                OR loan_status NOT IN ('Active', 'Closed', 'Written Off'))
    UNION ALL SELECT 12, 'repayments', 'duplicate_transaction_id_removed',
           (SELECT count(*) FROM repayments_raw) - (SELECT count(*) FROM r_first)
    UNION ALL SELECT 13, 'repayments', 'orphan_repayments_no_matching_loan_removed',
           (SELECT count(*) FROM r_flagged WHERE is_orphan)
    UNION ALL SELECT 14, 'repayments', 'null_amount_paid_removed',
           (SELECT count(*) FROM r_flagged WHERE NOT is_orphan AND amount_paid IS NULL)
    UNION ALL SELECT 15, 'repayments', 'negative_amount_paid_corrected_to_absolute',
           (SELECT count(*) FROM r_kept WHERE amount_paid < 0)
    UNION ALL SELECT 16, 'repayments', 'invalid_payment_date',
           (SELECT count(*) FROM clean_repayments WHERE payment_date IS NULL)
) ORDER BY no
"""


def _bucket(c: str) -> str:
    return (f"CASE WHEN {c} = 0 THEN '0 - Current' WHEN {c} BETWEEN 1 AND 30 THEN '1-30 DPD' "
            f"WHEN {c} BETWEEN 31 AND 60 THEN '31-60 DPD' WHEN {c} BETWEEN 61 AND 90 THEN '61-90 DPD' "
            f"ELSE '90+ DPD' END")


def _round(num: str, den: str, places: int, scale: int = 1) -> str:
    """Half-away-from-zero rounding of scale * num / den for whole-number inputs, as DuckDB SQL."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = f"((abs({n}) * {scale * 10 ** places} * 2 + abs({d})) // nullif(abs({d}) * 2, 0))"
    return f"(CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END AS DOUBLE) / {10 ** places})"


def _pct(n: str, d: str) -> str:
    return f"(100.0::DOUBLE * ({n}) / nullif(CAST({d} AS DOUBLE), 0))"


BUCKETS_CTE = """,
buckets(dpd_bucket, bucket_order) AS (VALUES ('0 - Current', 0), ('1-30 DPD', 1), ('31-60 DPD', 2),
    ('61-90 DPD', 3), ('90+ DPD', 4))
"""

ORPHAN_LOANS_SQL = CLEAN_TABLES_CTE + """
SELECT loan_id, _ingest_seq, customer_id, principal_amount, loan_status, landed_at FROM l_flagged WHERE is_orphan
"""

ORPHAN_REPAYMENTS_SQL = CLEAN_TABLES_CTE + """
SELECT transaction_id, _ingest_seq, loan_id, amount_paid, landed_at,
       CASE WHEN loan_id IS NULL THEN 'null_loan_id'
            WHEN loan_id IN (SELECT loan_id FROM loans_raw) THEN 'loan_dropped_in_cleaning'
            ELSE 'unknown_loan' END AS reason
FROM r_flagged WHERE is_orphan
"""

IMPUTED_MEDIANS_SQL = CLEAN_TABLES_CTE + """
SELECT 'customers' AS "table", 'credit_score' AS column_name, (SELECT m FROM c_median) AS median_value,
       (SELECT count(*) FROM c_first WHERE credit_score IS NULL) AS filled_rows
UNION ALL
SELECT 'loans', 'tenor_months', (SELECT m FROM l_median), (SELECT count(*) FROM l_kept WHERE tenor_months IS NULL)
"""

QUALITY_ISSUE_ROWS_SQL = CLEAN_TABLES_CTE + """
SELECT 'customers' AS "table", 'duplicate_customer_id_removed' AS rule, customer_id AS record_key, _ingest_seq
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_seq) AS rn FROM customers_raw)
WHERE rn > 1
UNION ALL SELECT 'customers', 'missing_credit_score_imputed_with_median', customer_id, _ingest_seq
    FROM c_staged WHERE credit_score IS NULL
UNION ALL SELECT 'customers', 'credit_score_out_of_range_clipped', customer_id, _ingest_seq
    FROM c_staged WHERE score_filled < 300 OR score_filled > 900
UNION ALL SELECT 'customers', 'invalid_onboarding_date', customer_id, _ingest_seq
    FROM c_staged WHERE onboarding_parsed IS NULL
UNION ALL SELECT 'loans', 'duplicate_loan_id_removed', loan_id, _ingest_seq
    FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY _ingest_seq) AS rn FROM loans_raw) WHERE rn > 1
UNION ALL SELECT 'loans', 'orphan_loans_no_matching_customer_removed', loan_id, _ingest_seq
    FROM l_flagged WHERE is_orphan
UNION ALL SELECT 'loans', 'null_principal_amount_removed', loan_id, _ingest_seq
    FROM l_flagged WHERE NOT is_orphan AND principal_amount IS NULL
UNION ALL SELECT 'loans', 'negative_interest_rate_corrected_to_absolute', loan_id, _ingest_seq
    FROM l_kept WHERE interest_rate < 0
UNION ALL SELECT 'loans', 'missing_tenor_months_imputed_with_median', loan_id, _ingest_seq
    FROM l_kept WHERE tenor_months IS NULL
UNION ALL SELECT 'loans', 'invalid_disbursement_date', loan_id, _ingest_seq
    FROM l_kept WHERE """ + _date("disbursement_date") + """ IS NULL
UNION ALL SELECT 'loans', 'unrecognized_loan_status', loan_id, _ingest_seq
    FROM l_kept WHERE loan_status IS NULL OR loan_status NOT IN ('Active', 'Closed', 'Written Off')
UNION ALL SELECT 'repayments', 'duplicate_transaction_id_removed', transaction_id, _ingest_seq
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_seq) AS rn FROM repayments_raw)
    WHERE rn > 1
UNION ALL SELECT 'repayments', 'orphan_repayments_no_matching_loan_removed', transaction_id, _ingest_seq
    FROM r_flagged WHERE is_orphan
UNION ALL SELECT 'repayments', 'null_amount_paid_removed', transaction_id, _ingest_seq
    FROM r_flagged WHERE NOT is_orphan AND amount_paid IS NULL
UNION ALL SELECT 'repayments', 'negative_amount_paid_corrected_to_absolute', transaction_id, _ingest_seq
    FROM r_kept WHERE amount_paid < 0
UNION ALL SELECT 'repayments', 'invalid_payment_date', transaction_id, _ingest_seq
    FROM r_kept WHERE """ + _date("payment_date") + """ IS NULL
"""


def _conflicts(table: str, key: str, cols: list[str], raw: str) -> str:
    checks = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
        for c in sorted(cols))
    return (f"SELECT '{table}' AS \"table\", {key} AS record_key, count(*) AS copies, "
            f"min(_ingest_seq) AS kept_ingest_seq, "
            f"list_filter([{checks}], lambda x: x IS NOT NULL) AS differing_columns "
            f"FROM {raw} GROUP BY {key} HAVING count(*) > 1")


DUPLICATE_KEY_CONFLICTS_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _conflicts("customers", "customer_id", ["segment", "state", "credit_score", "onboarding_date"], "customers_raw"),
    _conflicts("loans", "loan_id", ["customer_id", "loan_type", "principal_amount", "interest_rate", "tenor_months",
                                    "disbursement_date", "days_past_due", "loan_status"], "loans_raw"),
    _conflicts("repayments", "transaction_id", ["loan_id", "payment_date", "amount_paid", "payment_method"],
               "repayments_raw"),
]) + ") WHERE len(differing_columns) > 0"

INVALID_DATE_VALUES_SQL = CLEAN_TABLES_CTE + """
SELECT 'customers' AS "table", 'onboarding_date' AS column_name, onboarding_date AS raw_value, count(*) AS rows
FROM c_staged WHERE onboarding_parsed IS NULL GROUP BY onboarding_date
UNION ALL
SELECT 'loans', 'disbursement_date', disbursement_date, count(*) FROM l_kept
WHERE """ + _date("disbursement_date") + """ IS NULL GROUP BY disbursement_date
UNION ALL
SELECT 'repayments', 'payment_date', payment_date, count(*) FROM r_kept
WHERE """ + _date("payment_date") + """ IS NULL GROUP BY payment_date
"""

UNRECOGNIZED_STATUS_VALUES_SQL = CLEAN_TABLES_CTE + """
SELECT loan_status, count(*) AS loans, CAST(sum(principal_amount) AS DECIMAL(28,2)) AS exposure
FROM clean_loans WHERE loan_status IS NULL OR loan_status NOT IN ('Active', 'Closed', 'Written Off')
GROUP BY loan_status
"""

FILTER_OPTIONS_SQL = CLEAN_TABLES_CTE + """
SELECT DISTINCT dimension, value FROM (
    SELECT 'segment' AS dimension, segment AS value FROM clean_customers
    UNION ALL SELECT 'state', state FROM clean_customers
    UNION ALL SELECT 'loan_type', loan_type FROM clean_loans
) WHERE value IS NOT NULL ORDER BY dimension, value
"""

LOAN_DPD_BUCKETS_SQL = CLEAN_TABLES_CTE + f"""
SELECT loan_id, days_past_due, {_bucket('days_past_due')} AS dpd_bucket FROM clean_loans WHERE loan_status = 'Active'
"""

SEVERE_DELINQUENCY_SQL = CLEAN_TABLES_CTE + """
SELECT loan_id, customer_id, loan_type, principal_amount, days_past_due FROM clean_loans
WHERE loan_status = 'Active' AND days_past_due > 90
"""

LOANS_WITH_CUSTOMER_SQL = CLEAN_TABLES_CTE + """
SELECT l.loan_id, l.customer_id, l.loan_type, l.principal_amount, l.days_past_due, l.loan_status,
       c.segment, c.state, c.credit_score
FROM clean_loans l LEFT JOIN clean_customers c ON c.customer_id = l.customer_id
"""

REPAID_PER_LOAN_SQL = CLEAN_TABLES_CTE + """
SELECT loan_id, CAST(sum(amount_paid) AS DECIMAL(28,2)) AS total_repaid FROM clean_repayments GROUP BY loan_id
"""

LOANS_WITH_REPAID_SQL = CLEAN_TABLES_CTE + """
SELECT l.loan_id, l.loan_type, l.loan_status, l.principal_amount,
       CAST(coalesce(r.total, 0) AS DECIMAL(28,2)) AS total_repaid, coalesce(r.n, 0) AS payments
FROM clean_loans l
LEFT JOIN (SELECT loan_id, sum(amount_paid) AS total, count(*) AS n FROM clean_repayments GROUP BY loan_id) r
    ON r.loan_id = l.loan_id
"""


def _bucket_chart(loans: str) -> str:
    return f"""
SELECT b.dpd_bucket, coalesce(a.n, 0) AS loan_count, CAST(coalesce(a.s, 0) AS DECIMAL(28,2)) AS total_exposure,
       coalesce(CAST(a.s AS DOUBLE) / a.n, 0.0) AS avg_loan_size,
       {_pct('coalesce(a.n, 0)', f"(SELECT count(*) FROM {loans} WHERE loan_status = 'Active')")} AS pct_of_portfolio
FROM buckets b LEFT JOIN (
    SELECT {_bucket('days_past_due')} AS dpd_bucket, count(*) AS n, sum(principal_amount) AS s
    FROM {loans} WHERE loan_status = 'Active' GROUP BY 1
) a ON a.dpd_bucket = b.dpd_bucket
ORDER BY b.bucket_order
"""


DELINQUENCY_BY_BUCKET_SQL = CLEAN_TABLES_CTE + BUCKETS_CTE + _bucket_chart("clean_loans")

DELINQUENCY_BY_SEGMENT_SQL = CLEAN_TABLES_CTE + f"""
SELECT c.segment, count(*) AS total_loans, count(*) FILTER (WHERE l.days_past_due > 0) AS delinquent_loans,
       {_pct('count(*) FILTER (WHERE l.days_past_due > 0)', 'count(*)')} AS delinquency_rate_pct
FROM clean_loans l LEFT JOIN clean_customers c ON c.customer_id = l.customer_id
WHERE l.loan_status = 'Active' AND c.segment IS NOT NULL
GROUP BY c.segment ORDER BY delinquency_rate_pct DESC, c.segment
"""

RECOVERY_OVERALL_SQL = CLEAN_TABLES_CTE + f"""
SELECT {_pct('CAST((SELECT coalesce(sum(amount_paid), 0) FROM clean_repayments) AS DOUBLE)',
             'sum(principal_amount)')} AS recovery_rate_pct
FROM clean_loans
"""

RECOVERY_BY_LOAN_TYPE_SQL = CLEAN_TABLES_CTE + f"""
SELECT l.loan_type, {_pct('CAST(sum(coalesce(r.total, 0)) AS DOUBLE)', 'sum(l.principal_amount)')} AS recovery_rate_pct
FROM clean_loans l
LEFT JOIN (SELECT loan_id, sum(amount_paid) AS total FROM clean_repayments GROUP BY loan_id) r ON r.loan_id = l.loan_id
WHERE l.loan_type IS NOT NULL
GROUP BY l.loan_type ORDER BY l.loan_type
"""

AVG_DPD_OVERALL_SQL = CLEAN_TABLES_CTE + """
SELECT avg(days_past_due) AS avg_dpd FROM clean_loans WHERE loan_status = 'Active'
"""

AVG_DPD_BY_LOAN_TYPE_SQL = CLEAN_TABLES_CTE + """
SELECT loan_type, avg(days_past_due) AS avg_dpd FROM clean_loans
WHERE loan_status = 'Active' AND loan_type IS NOT NULL
GROUP BY loan_type ORDER BY avg_dpd DESC NULLS LAST, loan_type
"""

MONTHLY_COLLECTIONS_SQL = CLEAN_TABLES_CTE + """
SELECT strftime(payment_date, '%Y-%m') AS month, CAST(sum(amount_paid) AS DECIMAL(28,2)) AS total_collected
FROM clean_repayments GROUP BY 1 ORDER BY month NULLS LAST
"""

ACTIVE_EXPOSURE_SQL = CLEAN_TABLES_CTE + """
SELECT CAST(coalesce(sum(principal_amount), 0) AS DECIMAL(28,2)) AS total_exposure
FROM clean_loans WHERE loan_status = 'Active'
"""

DELINQUENCY_RATE_SQL = CLEAN_TABLES_CTE + f"""
SELECT {_pct('count(*) FILTER (WHERE days_past_due > 0)', 'greatest(count(*), 1)')} AS delinquency_rate_pct
FROM clean_loans WHERE loan_status = 'Active'
"""

KPI_HEADER_SQL = CLEAN_TABLES_CTE + f"""
SELECT CAST(coalesce(sum(principal_amount) FILTER (WHERE loan_status = 'Active'), 0) AS DECIMAL(28,2))
           AS active_exposure,
       {_pct("count(*) FILTER (WHERE loan_status = 'Active' AND days_past_due > 0)",
             "greatest(count(*) FILTER (WHERE loan_status = 'Active'), 1)")} AS delinquency_rate_pct,
       {_pct('CAST((SELECT coalesce(sum(amount_paid), 0) FROM clean_repayments) AS DOUBLE)',
             'sum(principal_amount)')} AS recovery_rate_pct,
       avg(days_past_due) FILTER (WHERE loan_status = 'Active') AS avg_dpd
FROM clean_loans
"""

FILTER_PORTFOLIO_SQL = CLEAN_REPAYMENTS_SQL
LOAN_DRILLDOWN_SQL = CLEAN_LOANS_SQL
SELECTION_DELINQUENCY_BY_BUCKET_SQL = DELINQUENCY_BY_BUCKET_SQL
SELECTION_MONTHLY_COLLECTIONS_SQL = MONTHLY_COLLECTIONS_SQL

VINTAGE_DELINQUENCY_SQL = CLEAN_TABLES_CTE + f"""
SELECT strftime(disbursement_date, '%Y-%m') AS vintage, count(*) AS loans,
       count(*) FILTER (WHERE loan_status = 'Active') AS active_loans,
       count(*) FILTER (WHERE loan_status = 'Active' AND days_past_due > 0) AS delinquent_loans,
       {_pct("count(*) FILTER (WHERE loan_status = 'Active' AND days_past_due > 0)",
             "count(*) FILTER (WHERE loan_status = 'Active')")} AS delinquency_rate_pct,
       CAST(sum(principal_amount) AS DECIMAL(28,2)) AS disbursed
FROM clean_loans WHERE disbursement_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

LATE_POSTINGS_BY_MONTH_SQL = CLEAN_TABLES_CTE + """
SELECT strftime(r.payment_date, '%Y-%m') AS month, count(*) AS payments,
       count(*) FILTER (WHERE late) AS late_payments,
       CAST(coalesce(sum(r.amount_paid) FILTER (WHERE late), 0) AS DECIMAL(28,2)) AS late_amount
FROM (
    SELECT c.*, epoch_us(k.landed_at) > (CAST(date_diff('day', DATE '1970-01-01', c.payment_date) AS BIGINT) + 7)
           * 86400000000 AS late
    FROM clean_repayments c JOIN r_kept k ON k.transaction_id = c.transaction_id
    WHERE c.payment_date IS NOT NULL
) r GROUP BY 1 ORDER BY 1
"""

SQL_DELINQUENCY_BY_BUCKET_SQL = CLEAN_TABLES_CTE + f"""
SELECT dpd_bucket, count(*) AS loan_count, CAST(sum(principal_amount) AS DECIMAL(28,2)) AS total_exposure,
       {_round('sum(principal_amount) * 100', 'count(principal_amount) * 100', 2)} AS avg_loan_size
FROM (SELECT *, {_bucket('days_past_due')} AS dpd_bucket FROM clean_loans WHERE loan_status = 'Active')
GROUP BY dpd_bucket ORDER BY min(days_past_due) NULLS FIRST
"""

SQL_DELINQUENCY_BY_SEGMENT_SQL = CLEAN_TABLES_CTE + f"""
SELECT c.segment, count(l.loan_id) AS total_loans,
       count(*) FILTER (WHERE l.days_past_due > 0) AS delinquent_loans,
       {_round('count(*) FILTER (WHERE l.days_past_due > 0)', 'count(l.loan_id)', 2, 100)} AS delinquency_rate_pct
FROM clean_loans l JOIN clean_customers c ON c.customer_id = l.customer_id
WHERE l.loan_status = 'Active'
GROUP BY c.segment ORDER BY delinquency_rate_pct DESC NULLS LAST, c.segment NULLS FIRST
"""

SQL_RECOVERY_RATE_SQL = CLEAN_TABLES_CTE + f"""
SELECT {_round('sum(r.total_repaid) * 100', 'sum(l.principal_amount) * 100', 2, 100)} AS portfolio_recovery_rate_pct
FROM clean_loans l
LEFT JOIN (SELECT loan_id, sum(amount_paid) AS total_repaid FROM clean_repayments GROUP BY loan_id) r
    ON r.loan_id = l.loan_id
"""

SQL_AVG_DPD_BY_LOAN_TYPE_SQL = CLEAN_TABLES_CTE + f"""
SELECT loan_type, {_round('sum(days_past_due)', 'count(days_past_due)', 1)} AS avg_dpd, count(*) AS loan_count
FROM clean_loans WHERE loan_status = 'Active'
GROUP BY loan_type ORDER BY avg_dpd DESC NULLS LAST, loan_type NULLS FIRST
"""

SQL_MONTHLY_COLLECTIONS_SQL = CLEAN_TABLES_CTE + """
SELECT strftime(payment_date, '%Y-%m') AS collection_month,
       CAST(sum(amount_paid) AS DECIMAL(28,2)) AS total_collected, count(DISTINCT loan_id) AS loans_touched
FROM clean_repayments GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SQL_TOP_RISK_STATES_SQL = CLEAN_TABLES_CTE + """
SELECT c.state, count(l.loan_id) AS loans_90plus, CAST(sum(l.principal_amount) AS DECIMAL(28,2)) AS exposure_90plus
FROM clean_loans l JOIN clean_customers c ON c.customer_id = l.customer_id
WHERE l.days_past_due > 90 AND l.loan_status = 'Active'
GROUP BY c.state ORDER BY exposure_90plus DESC, c.state NULLS FIRST LIMIT 10
"""

STREAMING_MONTHLY_COLLECTIONS_SQL = SQL_MONTHLY_COLLECTIONS_SQL
INCREMENTAL_CLEAN_REPAYMENTS_SQL = CLEAN_REPAYMENTS_SQL
CSV_EXPORT_SQL = CLEAN_LOANS_SQL

CLEAN_PORTFOLIO_SQL = CLEAN_TABLES_CTE + """
SELECT 'customers' AS "table", (SELECT count(*) FROM customers_raw) AS raw_rows,
       (SELECT count(*) FROM clean_customers) AS clean_rows, 4 AS rules_logged
UNION ALL SELECT 'loans', (SELECT count(*) FROM loans_raw), (SELECT count(*) FROM clean_loans), 7
UNION ALL SELECT 'repayments', (SELECT count(*) FROM repayments_raw), (SELECT count(*) FROM clean_repayments), 5
"""

LOAD_SQL_TABLES_SQL = CLEAN_TABLES_CTE + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM clean_customers) AS row_count
UNION ALL SELECT 'loans', (SELECT count(*) FROM clean_loans)
UNION ALL SELECT 'repayments', (SELECT count(*) FROM clean_repayments)
"""

_NULL_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
                "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NULL_TOKENS}) THEN NULL ELSE {c} END AS {c}"


CSV_INGEST_SQL = f"""
SELECT {_nulled('loan_id')}, _ingest_seq, {_nulled('customer_id')}, {_nulled('loan_type')}, principal_amount,
       interest_rate, tenor_months, {_nulled('disbursement_date')}, days_past_due, {_nulled('loan_status')}, landed_at
FROM loans_raw
"""

# Feed rows about clean loans, with the row that applies per loan and per (loan, month end).
FEED_CTE = """,
known AS (SELECT * FROM loan_updates WHERE loan_id IN (SELECT loan_id FROM clean_loans)),
applying AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id
            ORDER BY as_of_date DESC, landed_at DESC, _ingest_seq DESC) AS rn FROM known) WHERE rn = 1
),
merged AS (
    SELECT l.loan_id, l.customer_id, l.loan_type, l.principal_amount, l.interest_rate, l.tenor_months,
           l.disbursement_date,
           CASE WHEN a.loan_id IS NULL THEN l.days_past_due
                WHEN a.days_past_due < 0 THEN 0 ELSE a.days_past_due END AS days_past_due,
           CASE WHEN a.loan_id IS NULL THEN l.loan_status ELSE a.loan_status END AS loan_status,
           a.as_of_date
    FROM clean_loans l LEFT JOIN applying a ON a.loan_id = l.loan_id
)
"""

LOAN_UPDATES_MERGE_SQL = CLEAN_TABLES_CTE + FEED_CTE + "SELECT * FROM merged"

LOAN_STATE_AS_OF_SQL = CLEAN_TABLES_CTE + FEED_CTE.replace(
    "known AS (SELECT * FROM loan_updates WHERE loan_id IN (SELECT loan_id FROM clean_loans))",
    "known AS (SELECT * FROM loan_updates WHERE loan_id IN (SELECT loan_id FROM clean_loans) "
    "AND landed_at <= TIMESTAMPTZ '2026-01-15 00:00:00+00')") + \
    "SELECT loan_id, days_past_due, loan_status, as_of_date FROM merged"

LOAN_UPDATE_AUDIT_SQL = CLEAN_TABLES_CTE + FEED_CTE + """,
groups AS (
    SELECT u.loan_id, u._ingest_seq, count(*) AS n,
           bool_or(u.loan_id IN (SELECT loan_id FROM clean_loans)) AS is_known,
           bool_or((u.loan_id, u._ingest_seq) IN (SELECT (loan_id, _ingest_seq) FROM applying)) AS is_applied
    FROM loan_updates u GROUP BY u.loan_id, u._ingest_seq
),
outcomes AS (
    SELECT loan_id, CASE WHEN NOT coalesce(is_known, false) THEN 'unknown_loan'
                         WHEN is_applied THEN 'applied' ELSE 'superseded' END AS outcome,
           CASE WHEN NOT coalesce(is_known, false) THEN n ELSE 1 END AS rows FROM groups
    UNION ALL
    SELECT loan_id, 'replay', n - 1 FROM groups WHERE coalesce(is_known, false) AND n > 1
)
SELECT outcome, CAST(sum(rows) AS BIGINT) AS rows, count(DISTINCT loan_id) AS loans FROM outcomes
GROUP BY outcome ORDER BY outcome
"""

DPD_ROLL_RATES_SQL = CLEAN_TABLES_CTE + FEED_CTE + f""",
held AS (
    SELECT loan_id, as_of_date, CASE WHEN days_past_due < 0 THEN 0 ELSE days_past_due END AS dpd FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, as_of_date ORDER BY landed_at DESC, _ingest_seq DESC) AS rn
        FROM known) WHERE rn = 1 AND days_past_due IS NOT NULL
),
months(m, nxt) AS (VALUES (DATE '2025-10-31', DATE '2025-11-30'), (DATE '2025-11-30', DATE '2025-12-31'),
    (DATE '2025-12-31', DATE '2026-01-31'), (DATE '2026-01-31', DATE '2026-02-28'),
    (DATE '2026-02-28', DATE '2026-03-31')),
pairs AS (
    SELECT {_bucket('a.dpd')} AS from_bucket, {_bucket('b.dpd')} AS to_bucket
    FROM held a JOIN months m ON m.m = a.as_of_date
    JOIN held b ON b.loan_id = a.loan_id AND b.as_of_date = m.nxt
)
SELECT from_bucket, to_bucket, count(*) AS transitions,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS share_pct
FROM pairs GROUP BY from_bucket, to_bucket ORDER BY from_bucket, to_bucket
"""

STREAMING_BUCKET_COUNTS_SQL = CLEAN_TABLES_CTE + FEED_CTE + BUCKETS_CTE + _bucket_chart("merged")

STAKEHOLDER_REPORT_SQL = CLEAN_TABLES_CTE + BUCKETS_CTE + f"""
SELECT * FROM (
    SELECT 'delinquency_by_bucket' AS report_section, dpd_bucket, loan_count, total_exposure, avg_loan_size,
           pct_of_portfolio, NULL::VARCHAR AS segment, NULL::BIGINT AS total_loans, NULL::BIGINT AS delinquent_loans,
           NULL::DOUBLE AS delinquency_rate_pct, NULL::VARCHAR AS loan_type, NULL::DOUBLE AS recovery_rate_pct,
           NULL::DOUBLE AS avg_dpd
    FROM ({_bucket_chart('clean_loans')})
    UNION ALL
    SELECT 'delinquency_by_segment', NULL, NULL, NULL, NULL, NULL, c.segment, count(*),
           count(*) FILTER (WHERE l.days_past_due > 0),
           {_pct('count(*) FILTER (WHERE l.days_past_due > 0)', 'count(*)')}, NULL, NULL, NULL
    FROM clean_loans l LEFT JOIN clean_customers c ON c.customer_id = l.customer_id
    WHERE l.loan_status = 'Active' AND c.segment IS NOT NULL GROUP BY c.segment
    UNION ALL
    SELECT 'recovery_by_loan_type', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, l.loan_type,
           {_pct('CAST(sum(coalesce(r.total, 0)) AS DOUBLE)', 'sum(l.principal_amount)')}, NULL
    FROM clean_loans l
    LEFT JOIN (SELECT loan_id, sum(amount_paid) AS total FROM clean_repayments GROUP BY loan_id) r
        ON r.loan_id = l.loan_id
    WHERE l.loan_type IS NOT NULL GROUP BY l.loan_type
    UNION ALL
    SELECT 'avg_dpd_by_loan_type', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, loan_type, NULL,
           avg(days_past_due)
    FROM clean_loans WHERE loan_status = 'Active' AND loan_type IS NOT NULL GROUP BY loan_type
)
"""


def _view_filter(alias: str) -> str:
    return (f"(v.segments IS NULL OR list_contains(v.segments, {alias}.segment)) "
            f"AND (v.states IS NULL OR list_contains(v.states, {alias}.state)) "
            f"AND (v.loan_types IS NULL OR list_contains(v.loan_types, {alias}.loan_type))")


VIEW_LOANS_CTE = f""",
loan_rows AS (
    SELECT l.*, c.segment, c.state,
           (SELECT sum(amount_paid) FROM clean_repayments r WHERE r.loan_id = l.loan_id) AS repaid
    FROM clean_loans l JOIN clean_customers c ON c.customer_id = l.customer_id
),
view_loans AS (
    SELECT v.view_id, x.* FROM saved_views v JOIN loan_rows x ON {_view_filter('x')}
)
"""

SAVED_VIEW_KPIS_SQL = CLEAN_TABLES_CTE + VIEW_LOANS_CTE + f"""
SELECT v.view_id, v.view_name,
       CAST(coalesce(sum(x.principal_amount) FILTER (WHERE x.loan_status = 'Active'), 0) AS DECIMAL(28,2))
           AS active_exposure,
       coalesce({_pct("count(x.loan_id) FILTER (WHERE x.loan_status = 'Active' AND x.days_past_due > 0)",
                      "greatest(count(x.loan_id) FILTER (WHERE x.loan_status = 'Active'), 1)")}, 0.0)
           AS delinquency_rate_pct,
       {_pct('CAST(coalesce(sum(x.repaid), 0) AS DOUBLE)', 'sum(x.principal_amount)')} AS recovery_rate_pct,
       avg(x.days_past_due) FILTER (WHERE x.loan_status = 'Active') AS avg_dpd
FROM saved_views v LEFT JOIN view_loans x ON x.view_id = v.view_id
GROUP BY v.view_id, v.view_name ORDER BY v.view_id
"""

SAVED_VIEW_BUCKET_CHART_SQL = CLEAN_TABLES_CTE + VIEW_LOANS_CTE + f""",
agg AS (
    SELECT view_id, {_bucket('days_past_due')} AS dpd_bucket, count(*) AS n, sum(principal_amount) AS s
    FROM view_loans WHERE loan_status = 'Active' GROUP BY 1, 2
),
frame AS (
    SELECT view_id, b.dpd_bucket, b.bucket_order FROM (
        SELECT view_id, unnest([{{'dpd_bucket': '0 - Current', 'bucket_order': 0}},
                                {{'dpd_bucket': '1-30 DPD', 'bucket_order': 1}},
                                {{'dpd_bucket': '31-60 DPD', 'bucket_order': 2}},
                                {{'dpd_bucket': '61-90 DPD', 'bucket_order': 3}},
                                {{'dpd_bucket': '90+ DPD', 'bucket_order': 4}}]) AS b
        FROM saved_views)
)
SELECT f.view_id, f.dpd_bucket, coalesce(a.n, 0) AS loan_count,
       CAST(coalesce(a.s, 0) AS DECIMAL(28,2)) AS total_exposure,
       coalesce(CAST(a.s AS DOUBLE) / a.n, 0.0) AS avg_loan_size,
       {_pct('coalesce(a.n, 0)', 'sum(coalesce(a.n, 0)) OVER (PARTITION BY f.view_id)')} AS pct_of_portfolio
FROM frame f
LEFT JOIN agg a ON a.view_id = f.view_id AND a.dpd_bucket = f.dpd_bucket
ORDER BY f.view_id, f.bucket_order
"""

SAVED_VIEW_SEGMENT_RATES_SQL = CLEAN_TABLES_CTE + VIEW_LOANS_CTE + f"""
SELECT view_id, segment, count(*) AS total_loans, count(*) FILTER (WHERE days_past_due > 0) AS delinquent_loans,
       {_pct('count(*) FILTER (WHERE days_past_due > 0)', 'count(*)')} AS delinquency_rate_pct
FROM view_loans WHERE loan_status = 'Active' AND segment IS NOT NULL
GROUP BY view_id, segment
"""

SAVED_VIEW_DPD_BY_TYPE_SQL = CLEAN_TABLES_CTE + VIEW_LOANS_CTE + """
SELECT view_id, loan_type, avg(days_past_due) AS avg_dpd
FROM view_loans WHERE loan_status = 'Active' AND loan_type IS NOT NULL
GROUP BY view_id, loan_type
"""

SAVED_VIEW_MONTHLY_COLLECTIONS_SQL = CLEAN_TABLES_CTE + f""",
pay_rows AS (
    SELECT r.*, l.loan_type, c.segment, c.state
    FROM clean_repayments r JOIN clean_loans l ON l.loan_id = r.loan_id
    JOIN clean_customers c ON c.customer_id = l.customer_id
)
SELECT v.view_id, strftime(p.payment_date, '%Y-%m') AS month,
       CAST(sum(p.amount_paid) AS DECIMAL(28,2)) AS total_collected
FROM saved_views v JOIN pay_rows p ON {_view_filter('p')}
GROUP BY 1, 2
"""

RECOVERY_BY_VINTAGE_SQL = CLEAN_TABLES_CTE + f"""
SELECT strftime(l.disbursement_date, '%Y-%m') AS vintage, count(*) AS loans,
       CAST(sum(l.principal_amount) AS DECIMAL(28,2)) AS disbursed,
       CAST(coalesce(sum(r.total), 0) AS DECIMAL(28,2)) AS repaid,
       {_pct('CAST(coalesce(sum(r.total), 0) AS DOUBLE)', 'sum(l.principal_amount)')} AS recovery_rate_pct
FROM clean_loans l
LEFT JOIN (SELECT loan_id, sum(amount_paid) AS total FROM clean_repayments GROUP BY loan_id) r ON r.loan_id = l.loan_id
WHERE l.disbursement_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SEGMENT_STATE_EXPOSURE_SQL = CLEAN_TABLES_CTE + f"""
SELECT c.segment, c.state, count(*) AS active_loans,
       count(*) FILTER (WHERE l.days_past_due > 0) AS delinquent_loans,
       CAST(sum(l.principal_amount) AS DECIMAL(28,2)) AS active_exposure,
       {_pct('count(*) FILTER (WHERE l.days_past_due > 0)', 'count(*)')} AS delinquency_rate_pct
FROM clean_loans l JOIN clean_customers c ON c.customer_id = l.customer_id
WHERE l.loan_status = 'Active'
GROUP BY c.segment, c.state
ORDER BY active_exposure DESC, c.segment NULLS FIRST, c.state NULLS FIRST
"""

TOP_CUSTOMER_EXPOSURE_SQL = CLEAN_TABLES_CTE + f"""
SELECT customer_id, count(*) AS active_loans, CAST(sum(principal_amount) AS DECIMAL(28,2)) AS active_exposure,
       {_pct('CAST(sum(principal_amount) AS DOUBLE)',
             "(SELECT sum(principal_amount) FROM clean_loans WHERE loan_status = 'Active')")} AS share_of_active_pct
FROM clean_loans WHERE loan_status = 'Active'
GROUP BY customer_id ORDER BY active_exposure DESC, customer_id LIMIT 20
"""

REPAYMENT_CURVE_BY_VINTAGE_SQL = CLEAN_TABLES_CTE + f""",
on_book AS (
    SELECT strftime(l.disbursement_date, '%Y-%m') AS vintage,
           CAST((year(r.payment_date) * 12 + month(r.payment_date))
                - (year(l.disbursement_date) * 12 + month(l.disbursement_date)) AS INTEGER) AS months_on_book,
           r.amount_paid
    FROM clean_repayments r JOIN clean_loans l ON l.loan_id = r.loan_id
    WHERE r.payment_date IS NOT NULL AND l.disbursement_date IS NOT NULL
),
per_month AS (
    SELECT vintage, months_on_book, sum(amount_paid) AS collected FROM on_book
    WHERE months_on_book >= 0 GROUP BY 1, 2
),
disbursed AS (
    SELECT strftime(disbursement_date, '%Y-%m') AS vintage, sum(principal_amount) AS disbursed
    FROM clean_loans WHERE disbursement_date IS NOT NULL GROUP BY 1
)
SELECT p.vintage, p.months_on_book, CAST(p.collected AS DECIMAL(28,2)) AS collected,
       CAST(sum(p.collected) OVER (PARTITION BY p.vintage ORDER BY p.months_on_book) AS DECIMAL(28,2))
           AS cumulative_collected,
       CAST(d.disbursed AS DECIMAL(28,2)) AS disbursed,
       {_pct('CAST(sum(p.collected) OVER (PARTITION BY p.vintage ORDER BY p.months_on_book) AS DOUBLE)',
             'd.disbursed')} AS cumulative_recovery_pct
FROM per_month p JOIN disbursed d ON d.vintage = p.vintage
ORDER BY p.vintage, p.months_on_book
"""

CLEANING_SUMMARY_SQL = f"""
SELECT "table", raw_rows AS rows_before, clean_rows AS rows_after, rules_logged FROM ({CLEAN_PORTFOLIO_SQL})
"""

CATEGORY_VARIANTS_SQL = CLEAN_TABLES_CTE + """,
counted AS (
    SELECT 'customers' AS "table", 'segment' AS column_name, segment AS value, count(*) AS rows
    FROM clean_customers GROUP BY segment
    UNION ALL SELECT 'customers', 'state', state, count(*) FROM clean_customers GROUP BY state
    UNION ALL SELECT 'loans', 'loan_type', loan_type, count(*) FROM clean_loans GROUP BY loan_type
    UNION ALL SELECT 'loans', 'loan_status', loan_status, count(*) FROM clean_loans GROUP BY loan_status
    UNION ALL SELECT 'repayments', 'payment_method', payment_method, count(*) FROM clean_repayments
    GROUP BY payment_method
),
plain AS (
    SELECT *, lower(trim(regexp_replace(value, '[ \\t\\n\\r]+', ' ', 'g'), ' ')) AS alike FROM counted WHERE value IS NOT NULL
)
SELECT a."table", a.column_name, a.value, a.rows,
       (SELECT b.value FROM plain b WHERE b."table" = a."table" AND b.column_name = a.column_name AND b.alike = a.alike
        ORDER BY b.rows DESC, b.value LIMIT 1) AS usual_value
FROM plain a
WHERE EXISTS (SELECT 1 FROM plain b WHERE b."table" = a."table" AND b.column_name = a.column_name
              AND b.alike = a.alike AND b.value <> a.value)
"""

DASHBOARD_REFRESH_SQL = CLEAN_TABLES_CTE + f"""
SELECT c.segment, c.state, l.loan_type,
       CASE WHEN l.loan_status = 'Active' THEN {_bucket('l.days_past_due')} END AS dpd_bucket,
       count(*) AS loans, sum(l.principal_amount) AS principal, coalesce(sum(r.total), 0) AS repaid,
       count(*) FILTER (WHERE l.loan_status = 'Active' AND l.days_past_due > 0) AS delinquent_loans,
       count(l.days_past_due) FILTER (WHERE l.loan_status = 'Active') AS dpd_loans,
       CAST(coalesce(sum(l.days_past_due) FILTER (WHERE l.loan_status = 'Active'), 0) AS BIGINT) AS dpd_total
FROM clean_loans l JOIN clean_customers c ON c.customer_id = l.customer_id
LEFT JOIN (SELECT loan_id, sum(amount_paid) AS total FROM clean_repayments GROUP BY loan_id) r ON r.loan_id = l.loan_id
GROUP BY 1, 2, 3, 4
"""

OVERDUE_CUSTOMERS_SQL = CLEAN_TABLES_CTE + FEED_CTE + """
SELECT c.customer_id, c.segment, c.state, count(*) AS overdue_loans, sum(m.principal_amount) AS overdue_principal,
       max(m.days_past_due) AS worst_dpd, coalesce(sum(r.total), 0) AS repaid, max(r.latest) AS last_payment_date
FROM merged m JOIN clean_customers c ON c.customer_id = m.customer_id
LEFT JOIN (SELECT loan_id, sum(amount_paid) AS total, max(payment_date) AS latest FROM clean_repayments
           GROUP BY loan_id) r ON r.loan_id = m.loan_id
WHERE m.loan_status = 'Active' AND m.days_past_due > 0
GROUP BY 1, 2, 3 ORDER BY worst_dpd DESC, overdue_principal DESC, c.customer_id
"""

# The instalments of clean loans, one row each, before closures.
INSTALMENTS_CTE = """,
closed AS (
    SELECT loan_id, date_trunc('month', closed_on) AS closed_month FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY landed_at DESC, _ingest_seq DESC) AS rn
        FROM loan_closures) WHERE rn = 1
),
terms AS (
    SELECT loan_id, date_trunc('month', disbursement_date) AS lent,
           greatest(1, CAST(floor(tenor_months) AS BIGINT)) AS n, CAST(principal_amount * 100 AS HUGEINT) AS cents
    FROM clean_loans WHERE disbursement_date IS NOT NULL AND tenor_months IS NOT NULL
),
instalments AS (
    SELECT t.loan_id, lent + to_months(CAST(k.k AS INTEGER)) AS month, (2 * cents + n) // (2 * n) AS cents
    FROM terms t, LATERAL (SELECT unnest(range(1, t.n + 1)) AS k) k
)
"""

COLLECTION_EFFICIENCY_BY_MONTH_SQL = CLEAN_TABLES_CTE + INSTALMENTS_CTE + f""",
due AS (
    SELECT i.month, sum(i.cents) / 100.0 AS due FROM instalments i LEFT JOIN closed c ON c.loan_id = i.loan_id
    WHERE c.closed_month IS NULL OR i.month <= c.closed_month GROUP BY i.month
),
paid AS (
    SELECT date_trunc('month', payment_date) AS month, sum(amount_paid) AS collected
    FROM clean_repayments WHERE payment_date IS NOT NULL GROUP BY 1
),
months AS (
    SELECT unnest(generate_series((SELECT min(month) FROM paid), (SELECT max(month) FROM paid), INTERVAL 1 MONTH)) AS month
)
SELECT strftime(m.month, '%Y-%m') AS month, coalesce(p.collected, 0) AS collected, coalesce(d.due, 0) AS due,
       {_pct('CAST(coalesce(p.collected, 0) AS DOUBLE)', 'd.due')} AS efficiency_pct
FROM months m LEFT JOIN paid p ON p.month = m.month LEFT JOIN due d ON d.month = m.month ORDER BY m.month
"""

# The feed row that holds per clean loan and month end, values as delivered.
HELD_CTE = FEED_CTE + """,
held AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, as_of_date ORDER BY landed_at DESC, _ingest_seq DESC) AS rn
        FROM known) WHERE rn = 1
)
"""

LOAN_STATUS_HISTORY_SQL = CLEAN_TABLES_CTE + HELD_CTE + f""",
labelled AS (
    SELECT loan_id, as_of_date, year(as_of_date) * 12 + month(as_of_date) AS m, loan_status,
           {_bucket('greatest(days_past_due, CASE WHEN days_past_due IS NOT NULL THEN 0 END)')} AS dpd_bucket
    FROM held
),
placed AS (
    SELECT *, m - row_number() OVER (PARTITION BY loan_id, dpd_bucket, loan_status ORDER BY m) AS island FROM labelled
)
SELECT loan_id, min(as_of_date) AS valid_from, max(as_of_date) AS valid_to, dpd_bucket, loan_status, count(*) AS months
FROM placed GROUP BY loan_id, dpd_bucket, loan_status, island
"""

SEGMENT_DELINQUENCY_TREND_SQL = CLEAN_TABLES_CTE + HELD_CTE + f""",
trend AS (
    SELECT h.as_of_date, c.segment, count(*) AS active_loans, count(*) FILTER (WHERE h.days_past_due > 0) AS late,
           coalesce(sum(l.principal_amount) FILTER (WHERE h.days_past_due > 0), 0) AS exposure
    FROM held h JOIN clean_loans l ON l.loan_id = h.loan_id JOIN clean_customers c ON c.customer_id = l.customer_id
    WHERE h.loan_status = 'Active' AND c.segment IS NOT NULL GROUP BY 1, 2
)
SELECT t.as_of_date, t.segment, t.active_loans, t.late AS delinquent_loans, t.exposure AS delinquent_exposure,
       {_pct('t.late', 't.active_loans')} AS delinquency_rate_pct,
       {_pct('b.late', 'b.active_loans')} AS previous_rate_pct
FROM trend t LEFT JOIN trend b ON b.segment = t.segment AND b.as_of_date = last_day(t.as_of_date - INTERVAL 1 MONTH)
ORDER BY t.segment, t.as_of_date
"""

OVERDUE_CUSTOMERS_BY_STATE_SQL = f"""
SELECT state, count(*) AS overdue_customers, sum(overdue_loans), sum(overdue_principal) AS money, max(worst_dpd)
FROM ({OVERDUE_CUSTOMERS_SQL}) GROUP BY state ORDER BY money DESC, state ASC NULLS FIRST
"""

# Every instalment owed, closures taken into account, with its due date and place.
OWED_CTE = INSTALMENTS_CTE + """,
owed AS (
    SELECT i.loan_id, i.month, last_day(i.month) AS due_on, i.cents,
           sum(i.cents) OVER (PARTITION BY i.loan_id ORDER BY i.month) AS cents_so_far
    FROM instalments i LEFT JOIN closed c ON c.loan_id = i.loan_id WHERE c.closed_month IS NULL OR i.month <= c.closed_month
)
"""

DPD_FROM_PAYMENTS_SQL = CLEAN_TABLES_CTE + FEED_CTE + OWED_CTE + """,
days AS (
    SELECT loan_id, coalesce(payment_date, DATE '2026-03-31') AS paid_on, sum(amount_paid * 100) AS cents FROM clean_repayments
    WHERE coalesce(payment_date, DATE '2026-03-31') <= DATE '2026-03-31' GROUP BY 1, 2
),
running AS (SELECT *, sum(cents) OVER (PARTITION BY loan_id ORDER BY paid_on) AS cents_so_far FROM days),
covered AS (
    SELECT o.loan_id, o.due_on, o.cents, CASE WHEN o.cents_so_far = 0 THEN o.due_on ELSE min(r.paid_on) END AS covered_on
    FROM owed o LEFT JOIN running r ON r.loan_id = o.loan_id AND r.cents_so_far >= o.cents_so_far
    WHERE o.due_on <= DATE '2026-03-31' GROUP BY o.loan_id, o.due_on, o.cents, o.cents_so_far
),
totals AS (SELECT loan_id, sum(cents) AS cents FROM days GROUP BY 1)
SELECT c.loan_id, count(*) AS instalments_due, greatest(sum(c.cents) - coalesce(any_value(t.cents), 0), 0) / 100.0,
       coalesce(max(DATE '2026-03-31' - c.due_on) FILTER (WHERE c.covered_on IS NULL), 0) AS payment_dpd,
       greatest(0, max(coalesce(c.covered_on, DATE '2026-03-31') - c.due_on)) AS worst_dpd, any_value(m.days_past_due)
FROM covered c JOIN merged m ON m.loan_id = c.loan_id LEFT JOIN totals t ON t.loan_id = c.loan_id
WHERE m.loan_status = 'Active' GROUP BY c.loan_id
"""

BROKEN_PROMISES_SQL = CLEAN_TABLES_CTE + FEED_CTE + OWED_CTE + """,
last_paid AS (
    SELECT loan_id, max(payment_date) AS paid_on FROM clean_repayments
    WHERE amount_paid > 0 AND payment_date <= DATE '2026-03-31' GROUP BY 1
)
SELECT m.loan_id, m.customer_id, p.paid_on, datediff('month', p.paid_on, DATE '2026-03-31') AS months_since_payment,
       count(*) AS instalments_since, sum(o.cents) / 100.0 AS due_since
FROM merged m JOIN last_paid p ON p.loan_id = m.loan_id JOIN owed o ON o.loan_id = m.loan_id
WHERE m.loan_status = 'Active' AND o.month > p.paid_on AND o.month <= DATE '2026-03-31'
GROUP BY 1, 2, 3, 4 ORDER BY due_since DESC, m.loan_id
"""

LOAN_STATEMENTS_SQL = CLEAN_TABLES_CTE + OWED_CTE + """,
entries AS (
    SELECT loan_id, month, cents AS due, 0 AS paid FROM owed
    UNION ALL
    SELECT loan_id, date_trunc('month', payment_date), 0, amount_paid * 100 FROM clean_repayments
    WHERE payment_date IS NOT NULL AND loan_id IN (SELECT loan_id FROM clean_loans WHERE disbursement_date IS NOT NULL)
),
spans AS (SELECT loan_id, min(month) AS first FROM entries GROUP BY 1),
months AS (
    SELECT s.loan_id, m.month FROM spans s, LATERAL (SELECT unnest(generate_series(s.first, DATE '2026-03-01', INTERVAL 1 MONTH)) AS month) m
),
sums AS (
    SELECT m.loan_id, m.month, coalesce(sum(e.due), 0) AS due, coalesce(sum(e.paid), 0) AS paid
    FROM months m LEFT JOIN entries e ON e.loan_id = m.loan_id AND e.month = m.month GROUP BY 1, 2
),
balances AS (SELECT *, sum(due - paid) OVER (PARTITION BY loan_id ORDER BY month) AS closing FROM sums)
SELECT loan_id, strftime(month, '%Y-%m'), (closing - due + paid) / 100.0, due / 100.0, paid / 100.0, closing / 100.0 FROM balances
"""

WRITE_OFF_SURVIVAL_SQL = CLEAN_TABLES_CTE + """,
notices AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY landed_at DESC, _ingest_seq DESC) AS rn
                   FROM loan_closures) WHERE rn = 1
),
ages AS (
    SELECT l.loan_type, coalesce(n.closed_on <= DATE '2026-03-31' AND n.loan_status = 'Written Off', false) AS lost,
           datediff('month', l.disbursement_date, CASE WHEN n.closed_on <= DATE '2026-03-31' THEN n.closed_on
                                                       ELSE DATE '2026-03-31' END) AS age
    FROM clean_loans l LEFT JOIN notices n ON n.loan_id = l.loan_id
    WHERE l.disbursement_date IS NOT NULL AND (n.loan_id IS NULL OR n.closed_on IS NOT NULL)
),
losses AS (SELECT loan_type, age, count(*) AS written_off FROM ages WHERE lost AND age >= 0 GROUP BY 1, 2),
risks AS (
    SELECT w.loan_type, w.age, w.written_off, count(*) AS at_risk FROM losses w
    JOIN ages a ON a.loan_type IS NOT DISTINCT FROM w.loan_type AND a.age >= w.age GROUP BY 1, 2, 3
)
SELECT r.loan_type, r.age, r.at_risk, r.written_off, 100 * product(1 - e.written_off / e.at_risk) AS survival_pct
FROM risks r JOIN risks e ON e.loan_type IS NOT DISTINCT FROM r.loan_type AND e.age <= r.age GROUP BY 1, 2, 3, 4
"""

LOAN_STATE_AT_PAYMENT_SQL = CLEAN_TABLES_CTE + HELD_CTE + """
SELECT r.transaction_id, r.loan_id, r.payment_date, r.amount_paid, h.as_of_date,
       CASE WHEN h.days_past_due < 0 THEN 0 ELSE h.days_past_due END, h.loan_status
FROM clean_repayments r LEFT JOIN held h ON h.loan_id = r.loan_id AND h.as_of_date = (
    SELECT max(as_of_date) FROM held b WHERE b.loan_id = r.loan_id AND b.as_of_date < r.payment_date)
"""

ORPHAN_KEY_REPAIRS_SQL = CLEAN_TABLES_CTE + """,
orphans AS (
    SELECT 'loans' AS "table", customer_id AS key, count(*) AS n FROM l_flagged
    WHERE is_orphan AND customer_id IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'repayments', loan_id, count(*) FROM r_flagged WHERE is_orphan AND loan_id NOT IN (SELECT loan_id FROM loans_raw) GROUP BY 2
),
keys AS (SELECT 'loans' AS "table", customer_id AS key FROM clean_customers UNION ALL SELECT 'repayments', loan_id FROM clean_loans),
near AS (
    SELECT o."table", o.key, levenshtein(lower(o.key), lower(k.key)) AS distance, count(*) AS candidates, min(k.key) AS first
    FROM orphans o JOIN keys k ON k."table" = o."table" AND abs(length(o.key) - length(k.key)) <= 1
    WHERE levenshtein(lower(o.key), lower(k.key)) <= 1 GROUP BY 1, 2, 3
),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "table", key ORDER BY distance) AS rn FROM near) WHERE rn = 1)
SELECT o."table", o.key, o.n, b.distance, coalesce(b.candidates, 0), CASE WHEN b.candidates = 1 THEN b.first END
FROM orphans o LEFT JOIN best b ON b."table" = o."table" AND b.key = o.key
"""

PAYMENT_AUDIT_SAMPLE_SQL = CLEAN_TABLES_CTE + """,
ends AS (
    SELECT *, CAST(sum(amount_paid) OVER (ORDER BY transaction_id) * 100 AS HUGEINT) AS until,
           CAST(amount_paid * 100 AS HUGEINT) AS cents FROM clean_repayments
),
points AS (SELECT (2 * k + 1) * (SELECT max(until) FROM ends) AS p FROM (SELECT unnest(range(1000)) AS k))
SELECT e.transaction_id, e.loan_id, e.payment_date, e.amount_paid, count(*) AS hits
FROM ends e JOIN points ON p > 2000 * (e.until - e.cents) AND p <= 2000 * e.until GROUP BY 1, 2, 3, 4
"""

RISKIEST_COMBINATIONS_SQL = CLEAN_TABLES_CTE + FEED_CTE + """,
active AS (
    SELECT c.segment, c.state, l.loan_type, l.tenor_months, coalesce(l.days_past_due > 0, false) AS late
    FROM merged l JOIN clean_customers c ON c.customer_id = l.customer_id WHERE l.loan_status = 'Active'
),
combos AS (
    SELECT segment, state, loan_type, tenor_months, grouping(segment, state, loan_type, tenor_months) AS free,
           count(*) AS n, count(*) FILTER (WHERE late) AS d
    FROM active GROUP BY CUBE (segment, state, loan_type, tenor_months)
),
valid AS (
    SELECT * FROM combos WHERE (free & 8 <> 0 OR segment IS NOT NULL) AND (free & 4 <> 0 OR state IS NOT NULL)
        AND (free & 2 <> 0 OR loan_type IS NOT NULL) AND (free & 1 <> 0 OR tenor_months IS NOT NULL)
)
SELECT segment, state, loan_type, tenor_months, n, d, 100.0 * d / n FROM valid v
WHERE free < 15 AND 100 * n >= (SELECT count(*) FROM active) AND NOT EXISTS (
    SELECT 1 FROM valid w WHERE bit_count(w.free) = bit_count(v.free) + 1 AND w.free & v.free = v.free
        AND (w.segment IS NULL OR w.segment = v.segment) AND (w.state IS NULL OR w.state = v.state)
        AND (w.loan_type IS NULL OR w.loan_type = v.loan_type) AND (w.tenor_months IS NULL OR w.tenor_months = v.tenor_months)
        AND w.d * v.n >= v.d * w.n)
"""


def _known_at(moment: str, result: str) -> str:
    """A clean table as a run at `moment` would give it."""
    sql = CLEAN_TABLES_CTE + FEED_CTE + f"SELECT * FROM {result}"
    for table in ("customers_raw", "loans_raw", "repayments_raw", "loan_updates"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE landed_at <= TIMESTAMPTZ '{moment} 00:00:00+00')")
    return f"({sql})"


def _changes(table: str, result: str, key: str, columns: list[str]) -> str:
    names = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(columns))
    return f"""
SELECT * FROM (
    SELECT '{table}' AS "table", coalesce(a.{key}, b.{key}) AS record_key,
           CASE WHEN a.{key} IS NULL THEN 'added' WHEN b.{key} IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN a.{key} IS NULL OR b.{key} IS NULL THEN [] ELSE [x FOR x IN [{names}] IF x IS NOT NULL] END AS changed
    FROM {_known_at('2026-03-01', result)} a FULL JOIN {_known_at('2026-04-01', result)} b ON a.{key} = b.{key})
WHERE change <> 'changed' OR len(changed) > 0
"""


CHANGES_BETWEEN_RUNS_SQL = " UNION ALL ".join([
    _changes("customers", "clean_customers", "customer_id", ["segment", "state", "credit_score", "onboarding_date"]),
    _changes("loans", "merged", "loan_id", ["customer_id", "loan_type", "principal_amount", "interest_rate", "tenor_months",
                                            "disbursement_date", "days_past_due", "loan_status", "as_of_date"]),
    _changes("repayments", "clean_repayments", "transaction_id", ["loan_id", "payment_date", "amount_paid", "payment_method"]),
])
