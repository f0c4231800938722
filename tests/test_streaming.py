"""Structured Streaming jobs: a restart on the same checkpoint resumes without losing or double counting."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanbook import queries as q
from loanbook.plans import cleaning as C
from loanbook.sources.raw import read_raw
from loanbook.streaming import structured as S

from tests.compare import assert_same_rows
from tests.conftest import dataset


def _slices(df, n):
    bounds = df.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) / n
    for i in range(n):
        end = hi if i == n - 1 else lo + step * (i + 1)
        cond = F.col("landed_at") <= F.lit(end)
        if i:
            cond = cond & (F.col("landed_at") > F.lit(lo + step * i))
        yield df.filter(cond)


@pytest.fixture(scope="module")
def source(data_dir):
    return dataset(data_dir, "odd")


def test_collections_stream_resumes_after_a_stop(spark, source):
    run = tempfile.mkdtemp(prefix="stream-collections-")
    landing, ckpt, out = (os.path.join(run, d) for d in ("landing", "checkpoint", "out"))
    loans = C.clean_loans(read_raw(spark, source, "loans_raw"), read_raw(spark, source, "customers_raw"))
    loans = spark.createDataFrame(loans.select("loan_id").collect(), "loan_id string")
    slices = list(_slices(read_raw(spark, source, "repayments_raw"), 4))
    for part in slices[:2]:
        part.coalesce(1).write.mode("append").parquet(landing)
    S.start_monthly_collections(spark, landing, ckpt, out).awaitTermination()
    # Payments double-posted across the stop must still count once.
    slices[1].limit(50).coalesce(1).write.mode("append").parquet(landing)
    for part in slices[2:]:
        part.coalesce(1).write.mode("append").parquet(landing)
    S.start_monthly_collections(spark, landing, ckpt, out).awaitTermination()
    assert_same_rows(S.monthly_collections_from_stream(spark, out, loans).collect(),
                     q.sql_monthly_collections(spark, source).collect())


def test_bucket_stream_resumes_after_a_stop(spark, source):
    run = tempfile.mkdtemp(prefix="stream-buckets-")
    landing, ckpt, out = (os.path.join(run, d) for d in ("landing", "checkpoint", "out"))
    loans = C.clean_loans(read_raw(spark, source, "loans_raw"), read_raw(spark, source, "customers_raw"))
    loans = spark.createDataFrame(loans.collect(), loans.schema)
    slices = list(_slices(read_raw(spark, source, "loan_updates"), 3))
    # Land the newest slice first: an older month end landing later must not override it.
    for part in (slices[2], slices[0]):
        part.coalesce(1).write.mode("append").parquet(landing)
    S.start_loan_state(spark, landing, ckpt, out).awaitTermination()
    slices[1].coalesce(1).write.mode("append").parquet(landing)
    S.start_loan_state(spark, landing, ckpt, out).awaitTermination()
    merged = q.loan_updates_merge(spark, source)
    from loanbook.plans.metrics import delinquency_by_bucket
    assert_same_rows(S.bucket_counts_from_stream(spark, loans, out).collect(),
                     delinquency_by_bucket(merged).collect(), ordered=True)


def test_stream_state_is_kept_on_disk(spark, source, tmp_path):
    landing, ckpt, out = (str(tmp_path / d) for d in ("landing", "checkpoint", "out"))
    read_raw(spark, source, "repayments_raw").limit(100).write.parquet(landing)
    before = {name: spark.conf.get(name, None) for name in S.STATE_STORE}
    S.start_monthly_collections(spark, landing, ckpt, out).awaitTermination()
    files = [name for _, _, names in os.walk(os.path.join(ckpt, "state")) for name in names]
    assert any(name.endswith(".changelog") for name in files) and not any(name.endswith(".delta") for name in files)
    assert {name: spark.conf.get(name, None) for name in S.STATE_STORE} == before
