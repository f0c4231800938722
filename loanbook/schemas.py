"""Fixed schemas of the raw extracts and of the clean tables.

Raw tables are read with these schemas rather than inferred ones, so a file
that drifts from the expected layout fails loudly instead of changing types silently.
"""

from pyspark.sql import types as T

CUSTOMERS_RAW = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("_ingest_seq", T.LongType()),
    T.StructField("segment", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("credit_score", T.DoubleType()),
    T.StructField("onboarding_date", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

LOANS_RAW = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("_ingest_seq", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("loan_type", T.StringType()),
    T.StructField("principal_amount", T.DecimalType(18, 2)),
    T.StructField("interest_rate", T.DecimalType(9, 2)),
    T.StructField("tenor_months", T.DoubleType()),
    T.StructField("disbursement_date", T.StringType()),
    T.StructField("days_past_due", T.IntegerType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

REPAYMENTS_RAW = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("_ingest_seq", T.LongType()),
    T.StructField("loan_id", T.StringType()),
    T.StructField("payment_date", T.StringType()),
    T.StructField("amount_paid", T.DecimalType(18, 2)),
    T.StructField("payment_method", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

LOAN_UPDATES = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("_ingest_seq", T.LongType()),
    T.StructField("as_of_date", T.DateType()),
    T.StructField("days_past_due", T.IntegerType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

LOAN_CLOSURES = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("_ingest_seq", T.LongType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

SAVED_VIEWS = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("view_name", T.StringType()),
    T.StructField("segments", T.ArrayType(T.StringType())),
    T.StructField("loan_types", T.ArrayType(T.StringType())),
    T.StructField("states", T.ArrayType(T.StringType())),
])

RAW_SCHEMAS = {
    "customers_raw": CUSTOMERS_RAW,
    "loans_raw": LOANS_RAW,
    "repayments_raw": REPAYMENTS_RAW,
    "loan_updates": LOAN_UPDATES,
    "loan_closures": LOAN_CLOSURES,
    "saved_views": SAVED_VIEWS,
}

CLEAN_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("credit_score", T.DoubleType()),
    T.StructField("onboarding_date", T.DateType()),
])

CLEAN_LOANS = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("loan_type", T.StringType()),
    T.StructField("principal_amount", T.DecimalType(18, 2)),
    T.StructField("interest_rate", T.DecimalType(9, 2)),
    T.StructField("tenor_months", T.DoubleType()),
    T.StructField("disbursement_date", T.DateType()),
    T.StructField("days_past_due", T.IntegerType()),
    T.StructField("loan_status", T.StringType()),
])

CLEAN_REPAYMENTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("loan_id", T.StringType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("amount_paid", T.DecimalType(18, 2)),
    T.StructField("payment_method", T.StringType()),
])

CLEAN_SCHEMAS = {
    "customers": CLEAN_CUSTOMERS,
    "loans": CLEAN_LOANS,
    "repayments": CLEAN_REPAYMENTS,
}

# Key column of each table, used for keep-first deduplication.
KEYS = {"customers": "customer_id", "loans": "loan_id", "repayments": "transaction_id"}

# Sums of money keep two decimals and ten more integer digits than the input.
MONEY_SUM = T.DecimalType(28, 2)

# Loan statuses the cleaning job recognises; anything else is reported, not changed.
KNOWN_LOAN_STATUSES = ["Active", "Closed", "Written Off"]

ACTIVE = "Active"
WRITTEN_OFF = "Written Off"


def column_names(schema):
    return [f.name for f in schema.fields]
