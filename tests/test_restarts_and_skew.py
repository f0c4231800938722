"""Stored progress across clock changes and stops; hot keys are never grouped inside the join that made them."""

import os
import re
import time

import pytest
from pyspark.sql import functions as F

from loanbook import queries as q
from loanbook.plans import feed as FD
from loanbook.sources.raw import read_raw
from loanbook.sources.workspace import fresh_dir
from loanbook.streaming import incremental as INC

from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_cut_points_keep_rows_of_a_repeated_hour(spark):
    zone = os.environ["TZ"]
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        df = spark.sql("SELECT timestamp_seconds(s) AS landed_at FROM VALUES (1762059600), (1762063200), (1762065000) t(s)")
        points = INC.landing_points(df, 3)
        parts = [INC._landed_between(df, a, b).count() for a, b in zip([None, *points], points)]
        assert sum(parts) == 3
    finally:
        os.environ["TZ"] = zone
        time.tzset()


def test_feed_merge_continues_from_its_last_commit(spark, source):
    state, updates = fresh_dir(spark, source, "test_resume"), read_raw(spark, source, "loan_updates")
    loans = q.clean_loans(spark, source)
    INC.merge_feed_batch(spark, loans, updates, state, INC.landing_points(updates, 3)[0])
    assert INC.merged_loans(spark, state).count() == loans.count()
    first = q.loan_updates_merge(spark, source, 3, state)
    assert INC.read_progress(spark, state).last_batch == 3
    rows = first.collect()
    assert_same_rows(q.loan_updates_merge(spark, source, 3, state).collect(), rows)
    assert INC.read_progress(spark, state).last_batch == 3
    assert_same_rows(q.loan_updates_merge(spark, source, 1, fresh_dir(spark, source, "test_resume")).collect(), rows)


def test_feed_merge_takes_up_new_and_changed_loans(spark, source):
    state, updates = fresh_dir(spark, source, "test_new_loans"), read_raw(spark, source, "loan_updates")
    loans = q.clean_loans(spark, source)
    early = loans.filter("hash(loan_id) % 3 != 0").withColumn("tenor_months", F.lit(1.0))
    gone = loans.limit(1).withColumn("loan_id", F.lit("gone"))
    for point in INC.landing_points(updates, 3)[:2]:
        INC.merge_feed_batch(spark, early.union(gone), updates, state, point)
    rows = FD.merge_updates(loans, updates).collect()
    assert_same_rows(q.loan_updates_merge(spark, source, 3, state).collect(), rows)
    assert INC.read_progress(spark, state).last_batch == 4
    assert_same_rows(q.loan_updates_merge(spark, source, 3, state).collect(), rows)
    assert INC.read_progress(spark, state).last_batch == 4


def test_feed_merge_stores_only_what_changed(spark, source):
    updates, loans = read_raw(spark, source, "loan_updates"), q.clean_loans(spark, source)
    points, results = INC.landing_points(updates, 5), []
    for full_every in (2, 30):
        state = fresh_dir(spark, source, "test_changes")
        for point in points:
            INC.merge_feed_batch(spark, loans, updates, state, point, full_every)
        results.append(INC.merged_loans(spark, state).collect())
    assert_same_rows(*results)
    assert_same_rows(results[0], FD.merge_updates(loans, updates).collect())
    landed = updates.filter(F.unix_micros("landed_at") > points[0]).count()
    assert 0 < spark.read.parquet(f"{state}/changes").count() <= landed
    assert spark.read.parquet(f"{state}/loans").select("batch").distinct().count() == 1



@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def nodes(plan):
    """All nodes of the plan as first made, before any of it ran."""
    plan = plan.initialPlan() if plan.nodeName().startswith("AdaptiveSparkPlan") else plan
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def groups_inside_a_join(node):
    """Whether an aggregate per loan or customer reads a join's rows without a shuffle between them and after it."""
    keys = re.search(r"keys=\[(.*?)\]", node.simpleString(1000))
    if "Aggregate" not in node.nodeName() or not keys or not re.search("(loan|customer)_id#", keys[1]):
        return False
    below = node.children().apply(0)
    if "Aggregate" not in below.nodeName():
        return False  # a partial aggregate followed by a shuffle
    while below.nodeName() in ("Project", "Filter", "Sort", "HashAggregate", "SortAggregate", "ObjectHashAggregate"):
        below = below.children().apply(0)
    return "Join" in below.nodeName()


@pytest.mark.parametrize("name", [
    "repaid_per_loan", "loans_with_repaid", "recovery_by_loan_type", "recovery_by_vintage", "sql_recovery_rate",
    "sql_monthly_collections", "repayment_curve_by_vintage", "saved_view_kpis", "saved_view_monthly_collections",
    "delinquency_by_segment", "segment_state_exposure", "top_customer_exposure", "sql_delinquency_by_segment",
    "sql_top_risk_states", "saved_view_bucket_chart", "saved_view_segment_rates", "saved_view_dpd_by_type",
    "overdue_customers", "collection_efficiency_by_month", "segment_delinquency_trend"])
def test_hot_keys_are_shuffled_as_sums(spark, source, no_broadcast, name):
    plan = getattr(q, name)(spark, source)._jdf.queryExecution().executedPlan()
    assert [n.simpleString(80) for n in nodes(plan) if groups_inside_a_join(n)] == []
