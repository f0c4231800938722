"""Dashboard selections: filter options, cascaded filters, headline numbers and saved views.

A selection lists the segments, loan types and states to keep. None means no
filter; an empty list keeps nothing; comparison is exact text and a null value
is in no list. The selection cascades down: customers, then their loans, then
the loans' payments. Nothing flows back up.

Saved views are evaluated all at once. Loans (with what was repaid on them)
are first aggregated into additive cells keyed by (segment, state, loan_type,
...), so the heavy work is one pass of partial aggregation. Each view is then
matched to the cells it keeps with equi-joins, and the cells' sums are added
up per view.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import in_array, in_selection, money_sum, month_label, pct, zero_money
from loanbook.functions.buckets import dpd_bucket
from loanbook.plans.metrics import finish_bucket_chart, repaid_per_loan
from loanbook.operators.rules import shuffled_key
from loanbook.portfolio import Portfolio
from loanbook.schemas import ACTIVE, MONEY_SUM


@dataclass(frozen=True)
class Selection:
    """Values to keep per dimension; None is no filter, [] keeps nothing."""

    segments: Sequence[str] | None = None
    loan_types: Sequence[str] | None = None
    states: Sequence[str] | None = None

    @property
    def filters_customers(self) -> bool:
        return self.segments is not None or self.states is not None

    @property
    def is_unfiltered(self) -> bool:
        return not self.filters_customers and self.loan_types is None


def filter_portfolio(portfolio: Portfolio, selection: Selection) -> Portfolio:
    """Cascade a selection from customers to loans to payments.

    Loans of every status are kept when their customer is kept and their type
    is selected; payments when their loan is kept. Each step is a left semi
    join on the parent key, skipped when the parent is unfiltered (every clean
    loan has a clean customer and every clean payment a clean loan).
    """
    customers = portfolio.customers.filter(
        in_selection("segment", selection.segments) & in_selection("state", selection.states))
    loans = portfolio.loans
    if selection.filters_customers:
        loans = loans.join(customers.select("customer_id"), "customer_id", "left_semi")
    loans = loans.filter(in_selection("loan_type", selection.loan_types))
    repayments = portfolio.repayments
    if not selection.is_unfiltered:
        repayments = repayments.join(loans.select("loan_id"), "loan_id", "left_semi")
    return Portfolio(customers, loans, repayments)


def filter_options(portfolio: Portfolio) -> DataFrame:
    """Distinct non-null segments, states (from customers) and loan types (from loans), sorted.

    Values are kept exactly as stored, so case and space variants are
    separate options. Ordering is by dimension, then value by code point.
    """
    c = portfolio.customers
    parts = [
        c.select(F.lit("segment").alias("dimension"), F.col("segment").alias("value")),
        c.select(F.lit("state").alias("dimension"), F.col("state").alias("value")),
        portfolio.loans.select(F.lit("loan_type").alias("dimension"), F.col("loan_type").alias("value")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (out.filter(F.col("value").isNotNull()).distinct()
            .orderBy("dimension", F.col("value").cast("binary")))


def loan_drilldown(portfolio: Portfolio, selection: Selection) -> DataFrame:
    """Every column of the loans a selection keeps, every status included."""
    return filter_portfolio(portfolio, selection).loans


def page(df: DataFrame, order_by: str, page_number: int, page_size: int) -> DataFrame:
    """Rows [page_number x page_size, +page_size) in `order_by` order, for the first few pages.

    Planned as a top-k with an offset, so each task keeps at most
    (page_number + 1) x page_size rows. Deep pages of a large selection
    should go through a PageIndex instead.
    """
    return df.orderBy(order_by).offset(page_number * page_size).limit(page_size)


_POSITION_BITS = (1 << 33) - 1


@dataclass(frozen=True)
class PageIndex:
    """A selection stored sorted by a key, range-partitioned, with row positions per partition.

    Built once per selection; any page is then served by reading only the
    one or two stored partitions it spans, whatever the page number. The
    per-partition row counts (one small row per partition) are all the driver
    holds.
    """

    folder: str
    order_by: str
    counts: tuple[tuple[int, int], ...]

    @property
    def rows(self) -> int:
        return sum(n for _, n in self.counts)

    def page(self, spark, page_number: int, page_size: int) -> DataFrame:
        start, stop = page_number * page_size, (page_number + 1) * page_size
        ranges, seen = [], 0
        for part, n in self.counts:
            lo, hi = max(start - seen, 0), min(stop - seen, n)
            if lo < hi:
                ranges.append((part, lo, hi))
            seen += n
        stored = spark.read.parquet(self.folder)
        if not ranges:
            return stored.limit(0).drop("_part", "_pos")
        cond = None
        for part, lo, hi in ranges:
            c = (F.col("_part") == part) & (F.col("_pos") >= lo) & (F.col("_pos") < hi)
            cond = c if cond is None else cond | c
        return stored.filter(cond).orderBy("_part", "_pos").drop("_part", "_pos")


def build_page_index(df: DataFrame, order_by: str, folder: str, partitions: int | None = None) -> PageIndex:
    """Store `df` sorted by `order_by` under `folder` (replacing it) and index its partitions.

    Range partitioning samples the key to cut balanced partitions; each
    partition is sorted and every row gets its position within the
    partition. Stored partitions are folders, so a page read prunes to them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, order_by).sortWithinPartitions(order_by)
    indexed = ranged.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS)).alias("_pos"))
    indexed.write.mode("overwrite").partitionBy("_part").parquet(folder)
    counts = (spark.read.parquet(folder).groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
              .orderBy("_part").collect())
    return PageIndex(folder, order_by, tuple((int(r["_part"]), int(r["n"])) for r in counts))


# -------------------------------------------------------------- saved views

_DIMENSIONS = [("segment", "segments"), ("state", "states"), ("loan_type", "loan_types")]


def loan_cells(portfolio: Portfolio, *extra: str) -> DataFrame:
    """Additive loan measures per (segment, state, loan_type, *extra).

    `extra` may name 'dpd_bucket'. Loans are aggregated per customer before
    the join with customers, so a customer holding many loans adds one row.
    """
    loans = portfolio.loans
    is_active = F.col("loan_status") == ACTIVE
    repaid = repaid_per_loan(portfolio.repayments).select("loan_id", "total_repaid")
    per_loan = loans.join(repaid, "loan_id", "left")
    if "dpd_bucket" in extra:
        per_loan = per_loan.withColumn("dpd_bucket", dpd_bucket("days_past_due"))
    dpd = F.col("days_past_due").cast("double")
    per_customer = per_loan.groupBy(shuffled_key("customer_id"), "loan_type", *extra).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(is_active).alias("active"),
        F.count_if(is_active & (F.col("days_past_due") > 0)).alias("delinquent"),
        money_sum(F.when(is_active, F.col("principal_amount"))).alias("active_principal"),
        money_sum("principal_amount").alias("principal"),
        money_sum("total_repaid").alias("repaid"),
        F.sum(F.when(is_active, dpd)).alias("dpd_sum"),
        F.count(F.when(is_active, dpd)).alias("dpd_count"),
    )
    customers = portfolio.customers.select("customer_id", "segment", "state")
    return (per_customer.join(customers, "customer_id")
            .groupBy("segment", "state", "loan_type", *extra)
            .agg(*[F.sum(c).alias(c) for c in
                   ("loans", "active", "delinquent", "dpd_count")],
                 *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("active_principal", "principal", "repaid")],
                 F.sum("dpd_sum").alias("dpd_sum")))


def payment_cells(portfolio: Portfolio) -> DataFrame:
    """Money collected per (segment, state, loan_type, month).

    Payments are summed per (loan, month) first, so the hot loan contributes
    one row per month before any join.
    """
    per_loan_month = (portfolio.repayments
                      .groupBy(shuffled_key("loan_id"), month_label("payment_date").alias("month"))
                      .agg(money_sum("amount_paid").alias("collected")))
    per_customer = (per_loan_month.join(portfolio.loans.select("loan_id", "customer_id", "loan_type"), "loan_id")
                    .groupBy("customer_id", "loan_type", "month")
                    .agg(F.sum("collected").alias("collected")))
    customers = portfolio.customers.select("customer_id", "segment", "state")
    return (per_customer.join(customers, "customer_id")
            .groupBy("segment", "state", "loan_type", "month")
            .agg(F.sum("collected").cast(MONEY_SUM).alias("collected")))


def _view_keys(views: DataFrame, dim_list: str) -> DataFrame:
    """(view_id, _any, _value) rows: a null list matches any value, an empty list none."""
    listed = (views.filter(F.col(dim_list).isNotNull())
              .select("view_id", F.explode(F.array_distinct(dim_list)).alias("_value"))
              .filter(F.col("_value").isNotNull())
              .select("view_id", F.lit(False).alias("_any"), "_value"))
    unfiltered = (views.filter(F.col(dim_list).isNull())
                  .select("view_id", F.lit(True).alias("_any"), F.lit(None).cast("string").alias("_value")))
    return listed.unionByName(unfiltered)


def views_by_cell(cells: DataFrame, views: DataFrame) -> DataFrame:
    """Pair every cell with each saved view that keeps it: (view_id, cell columns...).

    Each cell offers its segment and a wildcard; a view lists its segments or,
    with a null list, the wildcard. An equi-join on that key yields exactly the
    pairs passing the segment test, with no cross product. The views' state and
    loan-type lists (a fixed, small table) are then joined on view_id and tested.
    """
    dim, dim_list = _DIMENSIONS[0]
    offered = cells.select("*", F.inline(F.array(
        F.struct(F.lit(False).alias("_any"), F.col(dim).alias("_value")),
        F.struct(F.lit(True).alias("_any"), F.lit(None).cast("string").alias("_value")))))
    keys = _view_keys(views, dim_list)
    cond = (offered["_any"] == keys["_any"]) & offered["_value"].eqNullSafe(keys["_value"])
    paired = (offered.join(keys, cond)
              .drop(offered["_any"]).drop(offered["_value"]).drop(keys["_any"]).drop(keys["_value"]))
    lists = views.select("view_id", *[F.array_distinct(lst).alias(f"_{lst}") for _, lst in _DIMENSIONS[1:]])
    tests = [in_array(d, f"_{lst}") for d, lst in _DIMENSIONS[1:]]
    return (paired.join(lists, "view_id")
            .filter(tests[0] & tests[1])
            .drop(*[f"_{lst}" for _, lst in _DIMENSIONS[1:]]))


def saved_view_kpis(portfolio: Portfolio, views: DataFrame) -> DataFrame:
    """The four headline numbers for every saved view; views keeping nothing included."""
    per_view = (views_by_cell(loan_cells(portfolio), views).groupBy("view_id")
                .agg(F.sum("active_principal").cast(MONEY_SUM).alias("active_principal"),
                     F.sum("active").alias("active"), F.sum("delinquent").alias("delinquent"),
                     F.sum("principal").cast(MONEY_SUM).alias("principal"),
                     F.sum("repaid").cast(MONEY_SUM).alias("repaid"),
                     F.sum("dpd_sum").alias("dpd_sum"), F.sum("dpd_count").alias("dpd_count")))
    j = views.select("view_id", "view_name").join(per_view, "view_id", "left")
    return (j.select("view_id", "view_name",
                     F.coalesce("active_principal", zero_money()).alias("active_exposure"),
                     F.coalesce(pct("delinquent", F.greatest(F.col("active"), F.lit(1))), F.lit(0.0))
                     .alias("delinquency_rate_pct"),
                     pct(F.coalesce("repaid", zero_money()), "principal").alias("recovery_rate_pct"),
                     F.try_divide(F.col("dpd_sum"), F.col("dpd_count").cast("double")).alias("avg_dpd"))
            .orderBy("view_id"))


def saved_view_bucket_chart(portfolio: Portfolio, views: DataFrame) -> DataFrame:
    """Five DPD-bucket rows per saved view over its active loans."""
    cells = loan_cells(portfolio, "dpd_bucket")
    counts = (views_by_cell(cells, views).groupBy("view_id", "dpd_bucket")
              .agg(F.sum("active").alias("loan_count"), F.sum("active_principal").alias("total_exposure")))
    all_views = views.select("view_id").join(counts, "view_id", "left")
    return finish_bucket_chart(all_views, views.sparkSession, "view_id").select(
        "view_id", "dpd_bucket", "loan_count", "total_exposure", "avg_loan_size", "pct_of_portfolio")


def saved_view_segment_rates(portfolio: Portfolio, views: DataFrame) -> DataFrame:
    """Delinquency rate per non-null segment for every saved view with active loans there."""
    per = (views_by_cell(loan_cells(portfolio), views)
           .filter(F.col("segment").isNotNull())
           .groupBy("view_id", "segment")
           .agg(F.sum("active").cast("bigint").alias("total_loans"),
                F.sum("delinquent").cast("bigint").alias("delinquent_loans")))
    return (per.filter(F.col("total_loans") > 0)
            .withColumn("delinquency_rate_pct", pct("delinquent_loans", "total_loans"))
            .orderBy("view_id", F.desc("delinquency_rate_pct"), "segment"))


def saved_view_dpd_by_type(portfolio: Portfolio, views: DataFrame) -> DataFrame:
    """Mean DPD per non-null loan type for every saved view with active loans of that type."""
    per = (views_by_cell(loan_cells(portfolio), views)
           .filter(F.col("loan_type").isNotNull())
           .groupBy("view_id", "loan_type")
           .agg(F.sum("active").alias("active"), F.sum("dpd_sum").alias("dpd_sum"),
                F.sum("dpd_count").alias("dpd_count")))
    return (per.filter(F.col("active") > 0)
            .select("view_id", "loan_type", F.try_divide(F.col("dpd_sum"), F.col("dpd_count").cast("double"))
                    .alias("avg_dpd"))
            .orderBy("view_id", "loan_type"))


def saved_view_monthly_collections(portfolio: Portfolio, views: DataFrame) -> DataFrame:
    """Money collected per payment month for every saved view; null dates form one null month."""
    return (views_by_cell(payment_cells(portfolio), views)
            .groupBy("view_id", "month").agg(F.sum("collected").cast(MONEY_SUM).alias("total_collected"))
            .orderBy("view_id", F.asc_nulls_last("month")))


def selection_summary(portfolio: Portfolio) -> DataFrame:
    """Sums per segment, state, loan type and bucket from which any selection's headline numbers add up.

    The bucket is null for loans that are not active. Payments are summed per
    loan, and loans per customer, before each join.
    """
    is_active = F.col("loan_status") == ACTIVE
    dpd = F.when(is_active, F.col("days_past_due"))
    bucket = F.when(is_active, dpd_bucket("days_past_due")).alias("dpd_bucket")
    per_customer = (portfolio.loans.join(repaid_per_loan(portfolio.repayments), "loan_id", "left")
                    .groupBy(shuffled_key("customer_id"), "loan_type", bucket)
                    .agg(F.count(F.lit(1)).alias("loans"), money_sum("principal_amount").alias("principal"),
                         money_sum("total_repaid").alias("repaid"), F.count_if(dpd > 0).alias("delinquent_loans"),
                         F.count(dpd).alias("dpd_loans"), F.sum(dpd).alias("dpd_total")))
    money = lambda c: F.coalesce(F.sum(c).cast(MONEY_SUM), zero_money()).alias(c)
    number = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c)
    return (per_customer.join(portfolio.customers.select("customer_id", "segment", "state"), "customer_id")
            .groupBy("segment", "state", "loan_type", "dpd_bucket")
            .agg(number("loans"), money("principal"), money("repaid"), number("delinquent_loans"),
                 number("dpd_loans"), number("dpd_total")))
