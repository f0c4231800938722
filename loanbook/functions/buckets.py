"""Days-past-due (DPD) buckets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# DPD buckets: label, lowest and highest DPD. Edges belong to the lower bucket;
# anything not covered (above 90, negative, null) falls into "90+ DPD".
DPD_BUCKETS = [
    ("0 - Current", 0, 0),
    ("1-30 DPD", 1, 30),
    ("31-60 DPD", 31, 60),
    ("61-90 DPD", 61, 90),
    ("90+ DPD", 91, None),
]
BUCKET_LABELS = [label for label, _, _ in DPD_BUCKETS]
CATCH_ALL = "90+ DPD"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def dpd_bucket(c) -> Column:
    """Bucket label of a DPD value; null and out-of-range values get the catch-all bucket."""
    c = _col(c)
    expr = None
    for label, lo, hi in DPD_BUCKETS:
        if hi is None:
            continue
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(CATCH_ALL))


def bucket_ordinal(c) -> Column:
    """Position of a bucket label in the declared order (0-based)."""
    c = _col(c)
    expr = None
    for i, label in enumerate(BUCKET_LABELS):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr


def bucket_dimension(spark: SparkSession) -> DataFrame:
    """The five buckets as a tiny fixed table (dpd_bucket, bucket_order)."""
    schema = T.StructType([
        T.StructField("dpd_bucket", T.StringType(), False),
        T.StructField("bucket_order", T.IntegerType(), False),
    ])
    return spark.createDataFrame([(label, i) for i, label in enumerate(BUCKET_LABELS)], schema)
