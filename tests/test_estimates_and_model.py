"""Approximate aggregates stay within their error bounds; the risk model ranks held-out loans well."""

import math
import os

import pytest
from pyspark.sql import functions as F

from loanbook import queries as q
from loanbook.plans import risk_model as RM


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_loans_touched_within_five_percent(spark, source):
    approx = {r.collection_month: r.loans_touched_approx for r in q.approx_monthly_loans_touched(spark, source).collect()}
    exact = {r.collection_month: r.loans_touched for r in q.sql_monthly_collections(spark, source).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert approx[month] == n
        else:
            assert abs(approx[month] - n) <= 0.05 * n


def test_approx_quartiles_within_one_percent_of_rank(spark, source):
    customers = q.clean_customers(spark, source).filter(F.col("segment").isNotNull())
    scores = {}
    for r in customers.select("segment", "credit_score").collect():
        if r.credit_score is not None:
            scores.setdefault(r.segment, []).append(r.credit_score)
    for r in q.approx_credit_score_quantiles(spark, source).collect():
        values = sorted(scores[r.segment])
        n = len(values)
        assert r.customers == n
        for qv, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be a score that occurs"
            if n <= 100:
                assert values[target - 1] == got
            else:
                assert min(abs(rk - target) for rk in ranks) <= 0.01 * n or ranks[0] <= target <= ranks[-1]


def test_risk_model_keeps_up_with_its_best_feature(spark, source):
    portfolio = q._portfolio(spark, source)
    features = RM.loan_features(portfolio)
    labelled = RM.training_rows(features)
    train, test = labelled.randomSplit([0.7, 0.3], seed=11)
    model = RM.train(train)
    # The outcomes in these tables hardly depend on the terms, so the bar is the best ranking by a single feature.
    alone = max(RM.rank_quality(test, c) for c in RM.NUMERIC_FEATURES)
    assert RM.evaluate(model, test) > alone - 0.05
    scores = RM.score_active(model, features)
    active = portfolio.loans.filter("loan_status = 'Active'").count()
    assert scores.count() == active
    assert scores.filter((F.col("default_probability") < 0) | (F.col("default_probability") > 1)).count() == 0
