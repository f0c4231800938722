"""Hand-checked results on the edge portfolio: rule order, null handling and empty groups."""

import pytest

from loanbook.plans import cleaning as C
from loanbook.plans import dashboard as D
from loanbook.plans import metrics as M
from loanbook.plans import sql_metrics as Q

from tests.edge import edge_raw


@pytest.fixture(scope="module")
def staged(spark):
    return C.stage_all(edge_raw(spark))


@pytest.fixture(scope="module")
def portfolio(staged):
    return staged.portfolio()


def test_first_copy_wins_and_parents_cascade(portfolio):
    assert sorted(r[0] for r in portfolio.customers.select("customer_id").collect()) == [
        "CU1", "CU2", "CU3", "CU4", "CU5"]
    assert sorted(r[0] for r in portfolio.loans.select("loan_id").collect()) == [
        "L1", "L2", "L3", "L4", "L5", "L6", "L7"]
    assert sorted(r[0] for r in portfolio.repayments.select("transaction_id").collect()) == ["T1", "T2", "T3", "T4"]
    cu1 = portfolio.customers.filter("customer_id = 'CU1'").first()
    assert (cu1.segment, cu1.state) == ("Retail", "Delhi")
    assert portfolio.loans.filter("loan_id = 'L1'").first().days_past_due == 0


def test_audit_counts_follow_rule_order(staged):
    counts = [r.rows_affected for r in C.quality_report(staged).collect()]
    assert counts == [1, 1, 2, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 1, 1, 1]


def test_issue_rows_match_audit(staged):
    issues = C.quality_issue_rows(staged).groupBy("table", "rule").count().collect()
    by_rule = {(r["table"], r["rule"]): r["count"] for r in issues}
    for r in C.quality_report(staged).collect():
        assert by_rule.get((r.table, r.rule), 0) == r.rows_affected


def test_exact_medians(portfolio):
    assert portfolio.customers.filter("customer_id = 'CU2'").first().credit_score == 650.5
    assert portfolio.loans.filter("loan_id = 'L2'").first().tenor_months == 21.0


def test_scores_clipped_dates_strict_and_dpd_floored(portfolio):
    scores = {r.customer_id: r.credit_score for r in portfolio.customers.collect()}
    assert scores["CU3"] == 900.0 and scores["CU4"] == 300.0
    loans = {r.loan_id: r for r in portfolio.loans.collect()}
    assert loans["L3"].disbursement_date is None
    assert loans["L5"].days_past_due == 0
    assert loans["L6"].days_past_due is None
    assert float(loans["L2"].interest_rate) == 12.0


def test_bucket_chart_keeps_empty_bucket_and_null_dpd_in_catch_all(portfolio):
    rows = M.delinquency_by_bucket(portfolio.loans).collect()
    assert [r.dpd_bucket for r in rows] == ["0 - Current", "1-30 DPD", "31-60 DPD", "61-90 DPD", "90+ DPD"]
    assert [r.loan_count for r in rows] == [2, 1, 1, 0, 2]
    assert [float(r.total_exposure) for r in rows] == [1500, 2000, 3000, 0, 5500]
    assert rows[3].avg_loan_size == 0.0
    assert abs(sum(r.pct_of_portfolio for r in rows) - 100.0) < 1e-9


def test_sql_bucket_chart_omits_empty_bucket(spark, portfolio):
    rows = Q.sql_delinquency_by_bucket(spark, portfolio).collect()
    assert [r.dpd_bucket for r in rows] == ["0 - Current", "1-30 DPD", "31-60 DPD", "90+ DPD"]


def test_segment_rates_python_and_sql(spark, portfolio):
    py = {r.segment: (r.delinquent_loans, r.total_loans) for r in
          M.delinquency_by_segment(portfolio.loans, portfolio.customers).collect()}
    assert py == {"SME": (2, 3), "Retail": (1, 2)}
    sql = {r.segment: r.delinquency_rate_pct for r in Q.sql_delinquency_by_segment(spark, portfolio).collect()}
    assert sql == {"SME": 66.67, "Retail": 50.0, None: 0.0}


def test_recovery(spark, portfolio):
    assert M.recovery_overall(portfolio.loans, portfolio.repayments).first()[0] == pytest.approx(5.0)
    assert Q.sql_recovery_rate(spark, portfolio).first()[0] == 5.0
    by_type = {r.loan_type: r.recovery_rate_pct for r in
               M.recovery_by_loan_type(portfolio.loans, portfolio.repayments).collect()}
    assert by_type["Auto"] == pytest.approx(100 * 150 / 3500)
    assert by_type["Home"] == pytest.approx(100 * 500 / 8500)
    assert by_type["Personal"] == 0.0


def test_avg_dpd_counts_null_dpd_loans_but_does_not_average_them(spark, portfolio):
    py = {r.loan_type: r.avg_dpd for r in M.avg_dpd_by_loan_type(portfolio.loans).collect()}
    assert py == {"Home": 61.0, "Auto": 10.0}
    sql = {r.loan_type: (r.avg_dpd, r.loan_count) for r in Q.sql_avg_dpd_by_loan_type(spark, portfolio).collect()}
    assert sql == {"Home": (61.0, 3), "Auto": (10.0, 3)}


def test_monthly_collections_keep_bad_dates_as_null_month(spark, portfolio):
    rows = [(r.month, float(r.total_collected)) for r in M.monthly_collections(portfolio.repayments).collect()]
    assert rows == [("2025-04", 150.0), ("2025-06", 300.0), (None, 200.0)]
    sql = [(r.collection_month, r.loans_touched) for r in Q.sql_monthly_collections(spark, portfolio).collect()]
    assert sql == [(None, 1), ("2025-04", 1), ("2025-06", 1)]


def test_top_risk_states(spark, portfolio):
    rows = [(r.state, r.loans_90plus, float(r.exposure_90plus)) for r in
            Q.sql_top_risk_states(spark, portfolio).collect()]
    assert rows == [("Delhi", 1, 4000.0)]


def _kpis(portfolio, selection):
    return M.kpi_header(D.filter_portfolio(portfolio, selection)).first()


def test_kpi_header_unfiltered_partial_and_empty(portfolio):
    k = _kpis(portfolio, D.Selection())
    assert (float(k.active_exposure), k.delinquency_rate_pct, k.recovery_rate_pct) == (12000.0, 50.0,
                                                                                      pytest.approx(5.0))
    assert k.avg_dpd == pytest.approx(30.4)
    k = _kpis(portfolio, D.Selection(segments=["SME"], states=["Gujarat"]))
    assert float(k.active_exposure) == 4500.0 and k.delinquency_rate_pct == 50.0
    assert k.recovery_rate_pct == pytest.approx(100 * 300 / 4500) and k.avg_dpd == 31.0
    k = _kpis(portfolio, D.Selection(segments=[]))
    assert (float(k.active_exposure), k.delinquency_rate_pct, k.recovery_rate_pct, k.avg_dpd) == (0.0, 0.0, None,
                                                                                                   None)


def test_saved_views_match_one_selection_at_a_time(spark, portfolio):
    views = spark.createDataFrame(
        [(1, "all", None, None, None), (2, "none", [], None, None),
         (3, "sme gujarat", ["SME", "SME"], None, ["Gujarat"]), (4, "auto", None, ["Auto"], None)],
        "view_id bigint, view_name string, segments array<string>, loan_types array<string>, states array<string>")
    got = {r.view_id: r for r in D.saved_view_kpis(portfolio, views).collect()}
    for vid, sel in [(1, D.Selection()), (2, D.Selection(segments=[])),
                     (3, D.Selection(segments=["SME"], states=["Gujarat"])), (4, D.Selection(loan_types=["Auto"]))]:
        k = _kpis(portfolio, sel)
        g = got[vid]
        assert float(g.active_exposure) == float(k.active_exposure)
        assert g.delinquency_rate_pct == pytest.approx(k.delinquency_rate_pct)
        assert (g.recovery_rate_pct is None) == (k.recovery_rate_pct is None)
        if k.recovery_rate_pct is not None:
            assert g.recovery_rate_pct == pytest.approx(k.recovery_rate_pct)
        assert (g.avg_dpd is None and k.avg_dpd is None) or g.avg_dpd == pytest.approx(k.avg_dpd)
    chart = D.saved_view_bucket_chart(portfolio, views).filter("view_id = 2").collect()
    assert len(chart) == 5 and all(r.loan_count == 0 and r.pct_of_portfolio is None for r in chart)


def test_page_serves_rows_in_key_order(portfolio):
    page = D.page(portfolio.loans, "loan_id", 1, 3).collect()
    assert [r.loan_id for r in page] == ["L4", "L5", "L6"]


def test_cleaning_summary_counts_rows_before_and_after(staged):
    rows = [tuple(r) for r in C.cleaning_summary(staged).collect()]
    assert rows == [("customers", 6, 5, 4), ("loans", 10, 7, 7), ("repayments", 8, 4, 5)]


def test_orphan_rows_are_children_without_a_parent(spark):
    from loanbook.operators.rules import keep_first, orphans
    raw = edge_raw(spark)
    loans = keep_first(raw.loans, "loan_id")
    assert sorted(r.loan_id for r in orphans(loans, C.customer_keys(raw.customers), "customer_id").collect()) == ["L8"]
