"""Column expressions shared by the cleaning rules and the metrics.

Everything here returns a pyspark Column built from built-in functions, so it
stays inside whole-stage code generation.
"""

from loanbook.functions.buckets import BUCKET_LABELS, DPD_BUCKETS, bucket_dimension, bucket_ordinal, dpd_bucket
from loanbook.functions.dates import month_label, strict_date
from loanbook.functions.numeric import cents, money_sum, pct, rounded_ratio, zero_money
from loanbook.functions.selection import in_array, in_selection

__all__ = [
    "BUCKET_LABELS", "DPD_BUCKETS", "bucket_dimension", "bucket_ordinal", "dpd_bucket",
    "month_label", "strict_date", "cents", "money_sum", "pct", "rounded_ratio", "zero_money",
    "in_selection", "in_array",
]
