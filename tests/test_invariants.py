"""Laws that hold on any data set: totals add up, keys stay unique, reruns give the same tables."""


import pytest
from pyspark.sql import functions as F

from loanbook import queries as q
from loanbook.plans import cleaning as C
from loanbook.sources.raw import read_raw_tables
from loanbook.sources.workspace import fresh_dir

from tests.compare import assert_same_rows
from tests.conftest import dataset


@pytest.fixture(scope="module", params=["odd"])
def source(request, data_dir):
    return dataset(data_dir, request.param)


def test_keys_unique_and_no_orphans(spark, source):
    p = q._portfolio(spark, source)
    for df, key in ((p.customers, "customer_id"), (p.loans, "loan_id"), (p.repayments, "transaction_id")):
        assert df.count() == df.select(key).distinct().count()
    assert p.loans.join(p.customers, "customer_id", "left_anti").count() == 0
    assert p.repayments.join(p.loans, "loan_id", "left_anti").count() == 0
    assert p.loans.filter((F.col("days_past_due") < 0) | (F.col("interest_rate") < 0)).count() == 0


def test_totals_add_up(spark, source):
    p = q._portfolio(spark, source)
    active = p.loans.filter("loan_status = 'Active'").count()
    buckets = q.delinquency_by_bucket(spark, source).collect()
    assert sum(r.loan_count for r in buckets) == active
    paid = p.repayments.agg(F.sum("amount_paid")).first()[0]
    assert sum(r.total_collected for r in q.monthly_collections(spark, source).collect()) == paid
    assert sum(r.total_repaid for r in q.repaid_per_loan(spark, source).collect()) == paid


def test_repartitioned_input_gives_same_clean_tables(spark, source):
    raw = read_raw_tables(spark, source)
    shuffled = type(raw)(raw.customers.repartition(7), raw.loans.repartition(5), raw.repayments.repartition(11))
    a, b = C.clean_portfolio_lazy(raw), C.clean_portfolio_lazy(shuffled)
    for x, y in ((a.customers, b.customers), (a.loans, b.loans), (a.repayments, b.repayments)):
        assert_same_rows(x.collect(), y.collect())


def test_feed_merge_is_independent_of_batching(spark, source):
    a, b = (q.loan_updates_merge(spark, source, n, fresh_dir(spark, source, "test_merge")).collect() for n in (1, 5))
    assert_same_rows(a, b)


def test_state_as_of_after_everything_equals_merge(spark, source):
    import datetime as dt
    late = q.loan_state_as_of(spark, source, known_at=dt.datetime(2100, 1, 1)).collect()
    merged = q.loan_updates_merge(spark, source).select("loan_id", "days_past_due", "loan_status",
                                                        "as_of_date").collect()
    assert_same_rows(late, merged)


def test_roll_projection_conserves_loans(spark, source):
    rows = q.roll_rate_projection(spark, source).collect()
    totals = {}
    for r in rows:
        totals[r.months_ahead] = totals.get(r.months_ahead, 0.0) + r.projected_loans
    start = q.loan_updates_merge(spark, source).filter("loan_status = 'Active'").count()
    assert sorted(totals) == [1, 2, 3, 4, 5, 6]
    for t in totals.values():
        assert t == pytest.approx(start)
    shares = {}
    for r in q.dpd_roll_rates(spark, source).collect():
        shares[r.from_bucket] = shares.get(r.from_bucket, 0.0) + r.share_pct
    assert all(v == pytest.approx(100.0) for v in shares.values())


def test_feed_audit_accounts_for_every_feed_row(spark, source):
    from loanbook.sources.raw import read_raw
    from loanbook.sources.workspace import work_dir

    audit = {r.outcome: r for r in q.loan_update_audit(spark, source).collect()}
    feed = read_raw(spark, source, "loan_updates")
    assert sum(r.rows for r in audit.values()) == feed.count()
    assert audit["applied"].rows == audit["applied"].loans
    assert audit["applied"].loans == q.loan_updates_merge(spark, source).filter("as_of_date IS NOT NULL").count()
    quarantined = spark.read.parquet(work_dir(spark, source, "feed", "unknown_loan_updates"))
    assert quarantined.count() == (audit["unknown_loan"].rows if "unknown_loan" in audit else 0)
