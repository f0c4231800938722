"""Ready-made queries over a folder of raw extracts.

Each function takes a SparkSession and the folder holding the raw Parquet
tables (customers_raw, loans_raw, repayments_raw, loan_updates, loan_closures,
saved_views) and returns a lazy DataFrame. Queries that must leave tables behind write them
under the session's shared checkpoint folder (see loanbook.sources.workspace)
and return what they wrote, read back.

Metrics are computed from the raw tables in one plan: the cleaning rules are
part of it, and Catalyst prunes every rule whose columns a metric does not use.
To clean once and read many times, give metrics the folder that a cleaning run
wrote instead; tables the run does not write, such as loan_updates, are read
from the same folder where a metric needs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.plans import approx as AP
from loanbook.plans import arrears as AR
from loanbook.plans import changes as CH
from loanbook.plans import cleaning as C
from loanbook.plans import collections as CO
from loanbook.plans import dashboard as D
from loanbook.plans import feed as FD
from loanbook.plans import feed_history as FH
from loanbook.plans import key_repair as KR
from loanbook.plans import metrics as M
from loanbook.plans import report as RP
from loanbook.plans import risk_model as RM
from loanbook.plans import sql_metrics as Q
from loanbook.plans.audit_sample import payment_audit_sample as draw_payments
from loanbook.plans.combinations import riskiest_combinations as compare_combinations
from loanbook.portfolio import Portfolio
from loanbook.schemas import CLEAN_LOANS
from loanbook.sources.raw import RawTables, read_raw, read_raw_tables
from loanbook.sources.tables import find_portfolio, publish_version, write_table
from loanbook.sources.workspace import fresh_dir, work_dir
from loanbook.streaming import incremental as INC

DEFAULT_KNOWN_AT = dt.datetime(2026, 1, 15, 0, 0, 0)
REPORTING_DATE = dt.date(2026, 3, 31)


def _staged(spark: SparkSession, source_dir: str) -> C.Staged:
    return C.stage_all(read_raw_tables(spark, source_dir))


def _portfolio(spark: SparkSession, source_dir: str) -> Portfolio:
    """The clean tables stored in the folder, or else cleaned from its raw ones as part of the plan."""
    return find_portfolio(spark, source_dir) or _staged(spark, source_dir).portfolio()


def _stored_stages(spark: SparkSession, source_dir: str, store_payments: bool = True) -> C.Staged:
    """The flagged tables of one cleaning run, each written once and read back, parents first.

    For queries that read them several times, which would otherwise clean the
    raw tables anew for every reading. Payments, by far the largest table, need
    not be stored where they are read once.
    """
    raw, folder = read_raw_tables(spark, source_dir), fresh_dir(spark, source_dir, "staged")
    customers = write_table(C.stage_customers(raw.customers), f"{folder}/customers")
    loans = write_table(C.stage_loans(raw.loans, customers.select("customer_id")), f"{folder}/loans")
    repayments = C.stage_repayments(raw.repayments, C.loan_keys(loans))
    return C.Staged(raw, customers, loans, write_table(repayments, f"{folder}/repayments") if store_payments else repayments)


def _loans(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = find_portfolio(spark, source_dir)
    return stored.loans if stored else C.clean_loans(read_raw(spark, source_dir, "loans_raw"), read_raw(spark, source_dir, "customers_raw"))


# ----------------------------------------------------------------- cleaning


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers: first copy per id, exact-median score for nulls, scores clipped to 300-900, strict
    dates.
    """
    return C.clean_customers(read_raw(spark, source_dir, "customers_raw"))


def clean_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean loans: first copy per id, orphans and null principals dropped, rates made positive, median
    tenor, strict dates, DPD floored at 0.
    """
    return _loans(spark, source_dir)


def clean_repayments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean payments: first copy per transaction, orphans and null amounts dropped, amounts made positive,
    strict dates.
    """
    return _portfolio(spark, source_dir).repayments


def _write_beside_clean(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Each call writes its own version, so results of earlier calls stay readable."""
    return write_table(df, fresh_dir(spark, source_dir, "clean", name))


def quality_issue_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row a cleaning rule dropped, changed or flagged, with the rule; written beside the clean
    tables.
    """
    return _write_beside_clean(spark, source_dir, "quality_issue_rows",
                               C.quality_issue_rows(_stored_stages(spark, source_dir)))


# ------------------------------------------------------------------ metrics

def loan_dpd_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each active loan with its days-past-due bucket."""
    return M.loan_dpd_buckets(_loans(spark, source_dir))


def severe_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active loans more than 90 days past due, for collections follow-up."""
    return M.severe_delinquency(_loans(spark, source_dir))


def loans_with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean loan with its customer's segment, state and credit score."""
    p = _portfolio(spark, source_dir)
    return M.loans_with_customer(p.loans, p.customers)


def loans_with_repaid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean loan, every status, with the money repaid on it and its number of payments."""
    p = _portfolio(spark, source_dir)
    return M.loans_with_repaid(p.loans, p.repayments)


def repaid_per_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total repaid per loan that has at least one clean payment."""
    return M.repaid_per_loan(_portfolio(spark, source_dir).repayments).select("loan_id", "total_repaid")


def delinquency_by_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active loans per DPD bucket: count, exposure, average size and share; always five rows."""
    return M.delinquency_by_bucket(_loans(spark, source_dir))


def delinquency_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency rate of active loans per customer segment, highest first."""
    p = _portfolio(spark, source_dir)
    return M.delinquency_by_segment(p.loans, p.customers)


def recovery_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """All money repaid as a percentage of all principal lent, loans of every status."""
    p = _portfolio(spark, source_dir)
    return M.recovery_overall(p.loans, p.repayments)


def recovery_by_loan_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recovery rate per loan type, loans of every status."""
    p = _portfolio(spark, source_dir)
    return M.recovery_by_loan_type(p.loans, p.repayments)


def avg_dpd_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days past due of active loans."""
    return M.avg_dpd_overall(_loans(spark, source_dir))


def avg_dpd_by_loan_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days past due of active loans per loan type, highest first."""
    return M.avg_dpd_by_loan_type(_loans(spark, source_dir))


def monthly_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money collected per payment month; bad dates form one null month, listed last."""
    return M.monthly_collections(_portfolio(spark, source_dir).repayments)


def active_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total original principal of active loans, not net of repayments."""
    return M.active_exposure(_loans(spark, source_dir))


def delinquency_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of active loans past due, as a percentage."""
    return M.delinquency_rate(_loans(spark, source_dir))


def vintage_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency of each disbursement-month cohort as it stands now."""
    return M.vintage_delinquency(_loans(spark, source_dir))


def late_postings_by_month(spark: SparkSession, source_dir: str, lag_days: int = 7) -> DataFrame:
    """Payments posted more than lag_days after their payment date, and their money, per payment month."""
    return M.late_postings_by_month(_staged(spark, source_dir).repayments, lag_days)


# -------------------------------------------------------------------- SQL

def sql_delinquency_by_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL form of the bucket chart: non-empty buckets only, average rounded to cents."""
    return Q.sql_delinquency_by_bucket(spark, _portfolio(spark, source_dir))


def sql_delinquency_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL form of delinquency by segment: null segment kept, rate rounded to two places."""
    return Q.sql_delinquency_by_segment(spark, _portfolio(spark, source_dir))


def sql_recovery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL form of the portfolio recovery rate, rounded to two places, null when nothing was repaid."""
    return Q.sql_recovery_rate(spark, _portfolio(spark, source_dir))


def sql_avg_dpd_by_loan_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL form of average DPD per loan type, rounded to one place, with loan counts."""
    return Q.sql_avg_dpd_by_loan_type(spark, _portfolio(spark, source_dir))


def sql_monthly_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL form of monthly collections with the exact number of distinct loans paid."""
    return Q.sql_monthly_collections(spark, _portfolio(spark, source_dir))


def sql_top_risk_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten states with the most principal in active loans more than 90 days past due."""
    return Q.sql_top_risk_states(spark, _portfolio(spark, source_dir))


# --------------------------------------------------------------- dashboard

def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct segments, loan types and states a dashboard user can pick, sorted."""
    return D.filter_options(_portfolio(spark, source_dir))


def filter_portfolio(spark: SparkSession, source_dir: str, segments=None, loan_types=None,
                     states=None) -> DataFrame:
    """The clean payments that survive a selection cascaded from customers to loans to payments."""
    return D.filter_portfolio(_portfolio(spark, source_dir), D.Selection(segments, loan_types, states)).repayments


def loan_drilldown(spark: SparkSession, source_dir: str, segments=None, loan_types=None,
                   states=None) -> DataFrame:
    """Every column of the loans a selection keeps, in all statuses."""
    return D.loan_drilldown(_portfolio(spark, source_dir), D.Selection(segments, loan_types, states))


def kpi_header(spark: SparkSession, source_dir: str, segments=None, loan_types=None, states=None) -> DataFrame:
    """The four headline numbers for one selection: active exposure, delinquency, recovery and mean DPD."""
    sel = D.Selection(segments, loan_types, states)
    return M.kpi_header(D.filter_portfolio(_portfolio(spark, source_dir), sel))


def selection_delinquency_by_bucket(spark: SparkSession, source_dir: str, segments=None, loan_types=None,
                                    states=None) -> DataFrame:
    """The bucket chart for one selection."""
    sel = D.Selection(segments, loan_types, states)
    return M.delinquency_by_bucket(D.filter_portfolio(_portfolio(spark, source_dir), sel).loans)


def selection_monthly_collections(spark: SparkSession, source_dir: str, segments=None, loan_types=None,
                                  states=None) -> DataFrame:
    """The monthly collections trend for one selection."""
    sel = D.Selection(segments, loan_types, states)
    return M.monthly_collections(D.filter_portfolio(_portfolio(spark, source_dir), sel).repayments)


def _views(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "saved_views")


def saved_view_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four headline numbers for every saved view, computed together."""
    return D.saved_view_kpis(_portfolio(spark, source_dir), _views(spark, source_dir))


def saved_view_bucket_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five DPD-bucket rows per saved view."""
    return D.saved_view_bucket_chart(_portfolio(spark, source_dir), _views(spark, source_dir))


def saved_view_segment_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency rate per segment for every saved view."""
    return D.saved_view_segment_rates(_portfolio(spark, source_dir), _views(spark, source_dir))


def saved_view_monthly_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly collections for every saved view."""
    return D.saved_view_monthly_collections(_portfolio(spark, source_dir), _views(spark, source_dir))


def saved_view_dpd_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean DPD per loan type for every saved view."""
    return D.saved_view_dpd_by_type(_portfolio(spark, source_dir), _views(spark, source_dir))


# -------------------------------------------------------------- status feed

def _updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "loan_updates")


def loan_state_as_of(spark: SparkSession, source_dir: str, known_at=DEFAULT_KNOWN_AT) -> DataFrame:
    """Each loan's DPD and status as known at known_at (UTC), from feed rows landed by then."""
    return FD.loan_state_as_of(_loans(spark, source_dir), _updates(spark, source_dir), known_at)


def loan_update_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome counts of the feed; the rows about unknown loans are written to a quarantine table."""
    loans, updates = _loans(spark, source_dir), _updates(spark, source_dir)
    write_table(FD.unknown_loan_updates(updates, loans), work_dir(spark, source_dir, "feed", "unknown_loan_updates"))
    return FD.loan_update_audit(updates, loans)


def dpd_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How loans move between DPD buckets from one month end to the next in the status feed."""
    return FD.dpd_roll_rates(_updates(spark, source_dir), _loans(spark, source_dir))


def roll_rate_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active loans per bucket projected one to six months ahead with the observed roll rates."""
    loans, updates = _loans(spark, source_dir), _updates(spark, source_dir)
    return FD.roll_rate_projection(FD.merge_updates(loans, updates), FD.dpd_roll_rates(updates, loans))


def loan_updates_merge(spark: SparkSession, source_dir: str, batches: int = 4,
                       state_dir: str | None = None) -> DataFrame:
    """Apply the status feed to the stored clean loans batch by batch, as landed; the merged loans.

    The stored loans and how far the feed has been applied live in `state_dir`,
    by default one folder per source. A further call, or one after a stop,
    takes up loans that are new or changed and applies only updates that landed
    since.
    """
    loans, updates = _loans(spark, source_dir), _updates(spark, source_dir)
    state = state_dir or work_dir(spark, source_dir, "feed_merge", "loans")
    points = INC.landing_points(updates, batches)
    if not points:
        return FD.merge_updates(loans, updates)
    INC.refresh_loans(spark, loans, updates, state)
    for point in points:
        INC.merge_feed_batch(spark, loans, updates, state, point)
    return INC.merged_loans(spark, state)


def incremental_clean_repayments(spark: SparkSession, source_dir: str, batches: int = 6,
                                 state_dir: str | None = None) -> DataFrame:
    """Take in the payments batch by batch in landing order; the clean payments among all taken in.

    Payments and the last committed point live in `state_dir`, by default one
    folder per source. A further call, or one after a stop, takes in only
    payments that landed since, and matches all of them with the clean loans
    of now, so a payment that landed before its loan counts once the loan is
    there.
    """
    raw = read_raw_tables(spark, source_dir)
    state = state_dir or work_dir(spark, source_dir, "incremental_repayments", "landed")
    done = INC.read_progress(spark, state).landed_until
    for point in INC.landing_points(raw.repayments, batches):
        if done is None or point > done:
            INC.take_in_repayments(spark, raw.repayments, state, point)
    return INC.accumulated_repayments(spark, state, C.clean_loans(raw.loans, raw.customers).select("loan_id"))


# ------------------------------------------------------------- estimates

def approx_monthly_loans_touched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct loans paid per month from bounded-size sketches."""
    return AP.approx_monthly_loans_touched(_portfolio(spark, source_dir).repayments)


def approx_credit_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of clean credit scores per segment from bounded-size sketches."""
    return AP.approx_credit_score_quantiles(clean_customers(spark, source_dir))


def default_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the written-off model on loans with known outcomes and score every active loan.

    The feature table is written once and read back, so the fitting passes
    scan it instead of re-running the cleaning plan for every pass. A ranking
    is only as good as what the loans' terms say about their outcome; on
    generated test loans that is next to nothing.
    """
    features = write_table(RM.loan_features(_portfolio(spark, source_dir)),
                           fresh_dir(spark, source_dir, "model", "loan_features"))
    return RM.score_active(RM.train(features), features)


# ------------------------------------------------------------ added reports

def recovery_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Principal lent, money repaid and recovery rate per disbursement month."""
    p = _portfolio(spark, source_dir)
    return M.recovery_by_vintage(p.loans, p.repayments)


def segment_state_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active loans, delinquency and exposure per (segment, state)."""
    p = _portfolio(spark, source_dir)
    return M.segment_state_exposure(p.loans, p.customers)


def top_customer_exposure(spark: SparkSession, source_dir: str, k: int = M.TOP_CUSTOMERS) -> DataFrame:
    """The customers with the most active principal and their share of all active exposure."""
    return M.top_customer_exposure(_loans(spark, source_dir), k)


def repayment_curve_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative share of each disbursement cohort's principal repaid, by months on book."""
    p = _portfolio(spark, source_dir)
    return M.repayment_curve_by_vintage(p.loans, p.repayments)


def cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after cleaning per table and the rules logged; also the session's view `cleaning_summary`."""
    counts = C.cleaning_summary(_stored_stages(spark, source_dir, store_payments=False))
    summary = counts.withColumnsRenamed({"raw_rows": "rows_before", "clean_rows": "rows_after"})
    summary.createOrReplaceTempView("cleaning_summary")
    return summary


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean once, store the clean tables and a summary that answers any dashboard selection.

    The catalog names dashboard_customers, dashboard_loans, dashboard_repayments
    and dashboard_summary stand for the latest refresh.
    """
    raw, folder = read_raw_tables(spark, source_dir), fresh_dir(spark, source_dir, "dashboard")
    publish = lambda df, table: publish_version(df, f"dashboard_{table}", f"{folder}/{table}")
    customers = publish(C.clean_customers(raw.customers), "customers")
    loans = publish(C.clean_loans_from(C.stage_loans(raw.loans, customers.select("customer_id"))), "loans")
    repayments = publish(C.clean_repayments_from(C.stage_repayments(raw.repayments, loans.select("loan_id"))),
                         "repayments")
    return publish(D.selection_summary(Portfolio(customers, loans, repayments)), "summary")


def overdue_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whom to call: customers with overdue loans by the latest feed, worst first."""
    p = _portfolio(spark, source_dir)
    return CO.overdue_customers(FD.merge_updates(p.loans, _updates(spark, source_dir)), p.customers, p.repayments)


def collection_efficiency_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money collected per month as a share of the instalments due from loans not yet closed."""
    p = _portfolio(spark, source_dir)
    return CO.collection_efficiency_by_month(p.loans, p.repayments, read_raw(spark, source_dir, "loan_closures"))


def loan_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loan in the feed as periods of unchanged bucket and status."""
    return FH.loan_status_history(_updates(spark, source_dir), _loans(spark, source_dir))


def segment_delinquency_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency per segment at each month end, beside the month before."""
    p = _portfolio(spark, source_dir)
    return FH.segment_delinquency_trend(_updates(spark, source_dir), p.loans, p.customers)


def _closures(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "loan_closures")


def overdue_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overdue customers and money at risk per state, for planning field visits."""
    return CO.overdue_by_state(overdue_customers(spark, source_dir))


def dpd_from_payments(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    """Days past due worked out from what was due and paid, beside the recorded figure."""
    p = _portfolio(spark, source_dir)
    merged = FD.merge_updates(p.loans, _updates(spark, source_dir))
    return AR.dpd_from_payments(merged, p.repayments, _closures(spark, source_dir), as_of)


def broken_promises(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    """Active loans whose payments stopped, with what fell due since."""
    p = _portfolio(spark, source_dir)
    merged = FD.merge_updates(p.loans, _updates(spark, source_dir))
    return AR.broken_promises(merged, p.repayments, _closures(spark, source_dir), as_of)


def loan_statements(spark: SparkSession, source_dir: str, last_month: str = "2026-03") -> DataFrame:
    """Monthly account statement of every loan."""
    p = _portfolio(spark, source_dir)
    return AR.loan_statements(p.loans, p.repayments, _closures(spark, source_dir), last_month)


def write_off_survival(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    """Share of loans not yet written off by loan type and months since disbursement."""
    return AR.write_off_survival(_loans(spark, source_dir), _closures(spark, source_dir), as_of)


def loan_state_at_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment with its loan's days past due and status at the month end before it."""
    p = _portfolio(spark, source_dir)
    return FH.loan_state_at_payment(p.repayments, _updates(spark, source_dir), p.loans)


def payment_audit_sample(spark: SparkSession, source_dir: str, n: int = 1000, start: float = 0.5) -> DataFrame:
    """Payments drawn for an audit in proportion to their money."""
    return draw_payments(_portfolio(spark, source_dir).repayments, n, start)


def riskiest_combinations(spark: SparkSession, source_dir: str, min_share_pct: float = 1) -> DataFrame:
    """Combinations of segment, state, loan type and tenor that are delinquent more often than each of their parts."""
    p = _portfolio(spark, source_dir)
    return compare_combinations(FD.merge_updates(p.loans, _updates(spark, source_dir)), p.customers, min_share_pct)


def changes_between_runs(spark: SparkSession, source_dir: str, earlier=dt.datetime(2026, 3, 1),
                         later=dt.datetime(2026, 4, 1)) -> DataFrame:
    """What changed in the clean tables between runs at two moments (UTC), each knowing only rows landed by then.

    Writes the later version of added and changed records to a folder of its own.
    """
    folder = fresh_dir(spark, source_dir, "changes")
    landed = lambda name, moment: read_raw(spark, source_dir, name).filter(F.col("landed_at") <= FD.utc_instant(moment))

    def clean_tables(moment, run: str) -> dict[str, DataFrame]:
        customers = landed("customers_raw", moment)
        loans = FD.merge_updates(C.clean_loans(landed("loans_raw", moment), customers), landed("loan_updates", moment))
        return {"customers": C.clean_customers(customers), "loans": write_table(loans, f"{folder}/runs/{run}/loans")}

    runs = clean_tables(earlier, "earlier"), clean_tables(later, "later")
    (first, known_at), (second, until) = sorted(zip(runs, (earlier, later)), key=lambda run: FD.utc_micros(run[1]))
    first["repayments"], second["repayments"] = CH.payments_of_one_run(
        landed("repayments_raw", known_at), landed("repayments_raw", until).filter(F.col("landed_at") > FD.utc_instant(known_at)),
        first["loans"], second["loans"], f"{folder}/runs/repayments")
    return CH.publish_changes(*runs, folder)
