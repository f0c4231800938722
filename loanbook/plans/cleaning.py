"""The cleaning job: raw customers, loans and repayments into clean tables and an audit.

Rules run in a fixed order and each sees only the rows that survived the rules
before it; the parent table is cleaned before the child, so a loan dropped for
any reason orphans its payments.

Each table is first *flagged*: deduplicated, with one boolean column per
audited rule and the row-level fixes applied. The clean table is the flagged
table filtered to kept rows, and the audit is one aggregate over the flags, so
the two can never disagree. Everything here is lazy; `run_cleaning` in
`loanbook.plans.jobs` writes the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators import rules as R
from loanbook.portfolio import Portfolio
from loanbook.schemas import (
    CLEAN_CUSTOMERS, CLEAN_LOANS, CLEAN_REPAYMENTS, KNOWN_LOAN_STATUSES, column_names,
)
from loanbook.sources.raw import RawTables

SCORE_MIN, SCORE_MAX = 300, 900

# Audit rules per table, in the order they run: (rule name, flag column).
# The first rule of each table is the keep-first dedup, counted from row totals.
CUSTOMER_RULES = [
    ("duplicate_customer_id_removed", None),
    ("missing_credit_score_imputed_with_median", "_score_imputed"),
    ("credit_score_out_of_range_clipped", "_score_clipped"),
    ("invalid_onboarding_date", "_bad_onboarding_date"),
]
LOAN_RULES = [
    ("duplicate_loan_id_removed", None),
    ("orphan_loans_no_matching_customer_removed", "_orphan"),
    ("null_principal_amount_removed", "_null_principal"),
    ("negative_interest_rate_corrected_to_absolute", "_negative_rate"),
    ("missing_tenor_months_imputed_with_median", "_tenor_imputed"),
    ("invalid_disbursement_date", "_bad_disbursement_date"),
    ("unrecognized_loan_status", "_unrecognized_status"),
]
REPAYMENT_RULES = [
    ("duplicate_transaction_id_removed", None),
    ("orphan_repayments_no_matching_loan_removed", "_orphan"),
    ("null_amount_paid_removed", "_null_amount"),
    ("negative_amount_paid_corrected_to_absolute", "_negative_amount"),
    ("invalid_payment_date", "_bad_payment_date"),
]
RULES = {"customers": CUSTOMER_RULES, "loans": LOAN_RULES, "repayments": REPAYMENT_RULES}
TABLE_ORDER = ["customers", "loans", "repayments"]
KEY_OF = {"customers": "customer_id", "loans": "loan_id", "repayments": "transaction_id"}

# Which raw text column each date rule parses, per table.
DATE_COLUMNS = {
    "customers": ("onboarding_date", "_onboarding_text", "_bad_onboarding_date"),
    "loans": ("disbursement_date", "_disbursement_text", "_bad_disbursement_date"),
    "repayments": ("payment_date", "_payment_text", "_bad_payment_date"),
}


# ---------------------------------------------------------------- customers

def flag_customers(raw: DataFrame) -> DataFrame:
    """Rule 1 (keep first per customer_id) and rule 4 (strict date), before imputation."""
    kept = R.keep_first(raw, "customer_id")
    text = F.col("onboarding_date")
    return kept.select(
        "customer_id", "_ingest_seq", "landed_at", "segment", "state", "credit_score",
        R.parse_date(text).alias("onboarding_date"),
        text.alias("_onboarding_text"),
        F.col("credit_score").alias("_score_received"),
        F.col("credit_score").isNull().alias("_score_imputed"),
    ).withColumn("_bad_onboarding_date", F.col("onboarding_date").isNull())


def impute_customers(flagged: DataFrame) -> DataFrame:
    """Rules 2 and 3: fill null scores with the exact median of the kept rows, then clip."""
    median = R.median_of(flagged, "credit_score")
    filled = R.impute("credit_score", median)
    return (flagged
            .withColumn("_score_clipped", R.outside(filled, SCORE_MIN, SCORE_MAX))
            .withColumn("credit_score", R.clip(filled, float(SCORE_MIN), float(SCORE_MAX))))


def stage_customers(raw: DataFrame) -> DataFrame:
    return impute_customers(flag_customers(raw))


def customer_keys(raw_customers: DataFrame) -> DataFrame:
    """Keys of the clean customers: cleaning drops no customer except later copies."""
    return raw_customers.select("customer_id").distinct()


# -------------------------------------------------------------------- loans

def flag_loans(raw: DataFrame, clean_customer_keys: DataFrame) -> DataFrame:
    """Rules 1-4, 6, 7 of the loans and the DPD floor, before tenor imputation."""
    kept = R.keep_first(raw, "loan_id")
    joined = R.flag_parent(kept, clean_customer_keys, "customer_id", "_has_customer")
    orphan = ~F.col("_has_customer")
    survivor = ~orphan & F.col("principal_amount").isNotNull()
    text = F.col("disbursement_date")
    date = R.parse_date(text)
    return joined.select(
        "loan_id", "_ingest_seq", "landed_at", "customer_id", "loan_type", "principal_amount",
        R.absolute("interest_rate").alias("interest_rate"),
        "tenor_months",
        date.alias("disbursement_date"),
        R.floor_at_zero("days_past_due").alias("days_past_due"),
        "loan_status",
        text.alias("_disbursement_text"),
        orphan.alias("_orphan"),
        (~orphan & F.col("principal_amount").isNull()).alias("_null_principal"),
        survivor.alias("_kept"),
        (survivor & R.is_negative("interest_rate")).alias("_negative_rate"),
        (survivor & F.col("tenor_months").isNull()).alias("_tenor_imputed"),
        (survivor & date.isNull()).alias("_bad_disbursement_date"),
        (survivor & R.outside_domain("loan_status", KNOWN_LOAN_STATUSES)).alias("_unrecognized_status"),
    )


def impute_loans(flagged: DataFrame) -> DataFrame:
    """Rule 5: null tenors take the exact median tenor of the loans that survived rules 1-3."""
    median = R.median_of(flagged.filter(F.col("_kept")), "tenor_months")
    return flagged.withColumn("tenor_months", R.impute("tenor_months", median))


def stage_loans(raw: DataFrame, clean_customer_keys: DataFrame) -> DataFrame:
    return impute_loans(flag_loans(raw, clean_customer_keys))


def loan_keys(staged_loans: DataFrame) -> DataFrame:
    return staged_loans.filter(F.col("_kept")).select("loan_id")


# --------------------------------------------------------------- repayments

def stage_repayments(raw: DataFrame, clean_loan_keys: DataFrame) -> DataFrame:
    """All five repayment rules; nothing is imputed here."""
    return flag_repayments(R.keep_first(raw, "transaction_id"), clean_loan_keys)


def flag_repayments(kept: DataFrame, clean_loan_keys: DataFrame) -> DataFrame:
    """Rules 2 to 5, on one row per transaction_id."""
    joined = R.flag_parent(kept, clean_loan_keys, "loan_id", "_has_loan")
    orphan = ~F.col("_has_loan")
    survivor = ~orphan & F.col("amount_paid").isNotNull()
    text = F.col("payment_date")
    date = R.parse_date(text)
    return joined.select(
        "transaction_id", "_ingest_seq", "landed_at", "loan_id",
        date.alias("payment_date"),
        R.absolute("amount_paid").alias("amount_paid"),
        "payment_method",
        F.col("amount_paid").alias("_amount_received"),
        text.alias("_payment_text"),
        orphan.alias("_orphan"),
        (~orphan & F.col("amount_paid").isNull()).alias("_null_amount"),
        survivor.alias("_kept"),
        (survivor & R.is_negative("amount_paid")).alias("_negative_amount"),
        (survivor & date.isNull()).alias("_bad_payment_date"),
    )


# ------------------------------------------------------------ clean tables

def clean_customers_from(staged: DataFrame) -> DataFrame:
    return staged.select(*column_names(CLEAN_CUSTOMERS))


def clean_loans_from(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("_kept")).select(*column_names(CLEAN_LOANS))


def clean_repayments_from(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("_kept")).select(*column_names(CLEAN_REPAYMENTS))


@dataclass(frozen=True)
class Staged:
    """Flagged tables of one cleaning run, with the raw tables they came from."""

    raw: RawTables
    customers: DataFrame
    loans: DataFrame
    repayments: DataFrame

    def portfolio(self) -> Portfolio:
        return Portfolio(
            clean_customers_from(self.customers),
            clean_loans_from(self.loans),
            clean_repayments_from(self.repayments),
        )

    def table(self, name: str) -> DataFrame:
        return {"customers": self.customers, "loans": self.loans, "repayments": self.repayments}[name]

    def raw_table(self, name: str) -> DataFrame:
        return {"customers": self.raw.customers, "loans": self.raw.loans, "repayments": self.raw.repayments}[name]


def stage_all(raw: RawTables) -> Staged:
    """Lazy staged tables for all three raw extracts, parents before children."""
    customers = stage_customers(raw.customers)
    loans = stage_loans(raw.loans, customer_keys(raw.customers))
    repayments = stage_repayments(raw.repayments, loan_keys(loans))
    return Staged(raw, customers, loans, repayments)


def clean_portfolio_lazy(raw: RawTables) -> Portfolio:
    """The three clean tables as one lazy plan from the raw extracts."""
    return stage_all(raw).portfolio()


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    return clean_customers_from(stage_customers(raw_customers))


def clean_loans(raw_loans: DataFrame, raw_customers: DataFrame) -> DataFrame:
    return clean_loans_from(stage_loans(raw_loans, customer_keys(raw_customers)))


def clean_repayments(raw_repayments: DataFrame, raw_loans: DataFrame, raw_customers: DataFrame) -> DataFrame:
    loans = stage_loans(raw_loans, customer_keys(raw_customers))
    return clean_repayments_from(stage_repayments(raw_repayments, loan_keys(loans)))


# ------------------------------------------------------------------- audit

def _table_audit(table: str, raw: DataFrame, staged: DataFrame, first_rule_no: int) -> DataFrame:
    """One aggregate over the flags of a table, unpivoted to one row per rule."""
    rules = RULES[table]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for rule, flag in rules:
        if flag is not None:
            aggs.append(F.count_if(F.col(flag)).alias(rule))
    counts = staged.agg(*aggs).withColumn("_raw_rows", raw.select(F.count(F.lit(1))).scalar())
    entries = []
    for i, (rule, flag) in enumerate(rules):
        value = (F.col("_raw_rows") - F.col("_rows")) if flag is None else F.col(rule)
        entries.append(F.struct(
            F.lit(first_rule_no + i).alias("rule_no"), F.lit(table).alias("table"),
            F.lit(rule).alias("rule"), value.cast("bigint").alias("rows_affected")))
    return counts.select(F.inline(F.array(*entries)))


def quality_counts(staged: Staged) -> DataFrame:
    """Sixteen rows (rule_no, table, rule, rows_affected), zero counts included."""
    parts, no = [], 1
    for table in TABLE_ORDER:
        parts.append(_table_audit(table, staged.raw_table(table), staged.table(table), no))
        no += len(RULES[table])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(staged: Staged) -> DataFrame:
    """The audit in rule order: table, rule, rows_affected, detail (always null)."""
    return (quality_counts(staged).orderBy("rule_no")
            .select("table", "rule", "rows_affected", F.lit(None).cast("string").alias("detail")))


def quality_issue_rows(staged: Staged) -> DataFrame:
    """One row per raw row each rule counted: table, rule, record_key, _ingest_seq.

    Dedup rules list the removed later copies. The other rules are read in one
    pass per table: each flagged row yields one output row per rule that hit
    it. Counts per rule equal the audit.
    """
    parts = []
    for table in TABLE_ORDER:
        key = KEY_OF[table]
        rules = RULES[table]
        dedup_rule = rules[0][0]
        removed = R.removed_copies(staged.raw_table(table).select(key, "_ingest_seq"), key)
        parts.append(removed.select(F.lit(table).alias("table"), F.lit(dedup_rule).alias("rule"),
                                    F.col(key).alias("record_key"), "_ingest_seq"))
        hits = F.filter(F.array(*[F.when(F.col(flag), F.lit(rule)) for rule, flag in rules if flag is not None]),
                        lambda r: r.isNotNull())
        flagged = staged.table(table).select(key, "_ingest_seq", hits.alias("_rules")).filter(F.size("_rules") > 0)
        parts.append(flagged.select(F.lit(table).alias("table"), F.explode("_rules").alias("rule"),
                                    F.col(key).alias("record_key"), "_ingest_seq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_summary(staged: Staged, clean_counts: DataFrame | None = None) -> DataFrame:
    """Rows before and after cleaning per table, with the number of audit rules logged."""
    rows = []
    for i, table in enumerate(TABLE_ORDER):
        raw_n = staged.raw_table(table).select(F.count(F.lit(1))).scalar()
        st = staged.table(table)
        kept = st if table == "customers" else st.filter(F.col("_kept"))
        clean_n = kept.select(F.count(F.lit(1))).scalar()
        rows.append(F.struct(F.lit(i).alias("_order"), F.lit(table).alias("table"),
                             raw_n.cast("bigint").alias("raw_rows"), clean_n.cast("bigint").alias("clean_rows"),
                             F.lit(len(RULES[table])).cast("bigint").alias("rules_logged")))
    spark = staged.raw.customers.sparkSession
    return (spark.range(1).select(F.inline(F.array(*rows))).orderBy("_order").drop("_order"))
