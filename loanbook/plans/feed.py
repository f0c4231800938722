"""The daily loan status feed: merging month-end restatements into the clean loans.

Each feed row restates one loan's days past due and status as of a month end.
Rows can land late (a later month may land first), a month end can be
corrected by a row landing later, and whole rows can be replayed. A loan takes
the row with the latest as_of_date, then the latest landed_at, then the highest
_ingest_seq. Choosing that row is a keep-first over the loan with the order
reversed, which Spark runs with a partial group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import BUCKET_LABELS, dpd_bucket, pct
from loanbook.operators.rules import floor_at_zero
from loanbook.schemas import ACTIVE, CLEAN_LOANS, column_names

# The month ends the roll-rate job compares, in order.
ROLL_MONTH_ENDS = ["2025-10-31", "2025-11-30", "2025-12-31", "2026-01-31", "2026-02-28", "2026-03-31"]
PROJECTION_MONTHS = 6


def _latest_first(*cols: str) -> list[Column]:
    return [F.col(c).desc() for c in cols]


def _top_row(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def known_updates(updates: DataFrame, clean_loans: DataFrame) -> DataFrame:
    """Feed rows whose loan_id is exactly a clean loan's id."""
    return updates.join(clean_loans.select("loan_id"), "loan_id", "left_semi")


def utc_micros(moment) -> int:
    """Epoch microseconds of `moment`; a naive datetime or plain text is read as UTC."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return round(moment.timestamp() * 1_000_000)


def utc_instant(moment) -> Column:
    """A timestamp literal for `moment`, read as in utc_micros.

    Going through epoch microseconds keeps the instant independent of both the
    session time zone and the local zone of the Python process.
    """
    return F.timestamp_micros(F.lit(utc_micros(moment)))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per loan, the feed row that comes last in the order in which rows apply."""
    return _top_row(updates, ["loan_id"], _latest_first("as_of_date", "landed_at", "_ingest_seq"))


def applying_updates(updates: DataFrame, clean_loans: DataFrame, known_at=None) -> DataFrame:
    """Per clean loan, the one feed row that applies (optionally only rows landed by `known_at`, UTC)."""
    feed = updates
    if known_at is not None:
        feed = feed.filter(F.col("landed_at") <= utc_instant(known_at))
    return latest_updates(known_updates(feed, clean_loans))


def merge_updates(clean_loans: DataFrame, updates: DataFrame, known_at=None) -> DataFrame:
    """Clean loans with days_past_due and loan_status taken from their applying feed row.

    Negative DPD from the feed becomes 0, null stays null, and the status is
    taken as delivered; as_of_date is null for loans never updated. Applying
    the same feed twice, or in any split into batches, gives the same rows
    because the choice depends only on the rows' own ordering columns.
    """
    feed = updates if known_at is None else updates.filter(F.col("landed_at") <= utc_instant(known_at))
    applied = latest_updates(feed).select(  # updates of unknown loans find no row below
        "loan_id", F.col("as_of_date"), F.col("days_past_due").alias("_feed_dpd"),
        F.col("loan_status").alias("_feed_status"))
    j = clean_loans.join(applied, "loan_id", "left")
    updated = F.col("as_of_date").isNotNull()
    cols = []
    for c in column_names(CLEAN_LOANS):
        if c == "days_past_due":
            cols.append(F.when(updated, floor_at_zero("_feed_dpd")).otherwise(F.col(c)).alias(c))
        elif c == "loan_status":
            cols.append(F.when(updated, F.col("_feed_status")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols, "as_of_date")


def loan_state_as_of(clean_loans: DataFrame, updates: DataFrame, known_at) -> DataFrame:
    """Each loan's DPD and status as known at `known_at`, from feed rows landed by then."""
    return merge_updates(clean_loans, updates, known_at).select(
        "loan_id", "days_past_due", "loan_status", "as_of_date")


def update_outcomes(updates: DataFrame, clean_loans: DataFrame) -> DataFrame:
    """Every feed row with its outcome: applied, superseded, replay or unknown_loan.

    Replays share their original's _ingest_seq, so copies are counted per
    (loan_id, _ingest_seq) with partial aggregation and expanded back to rows
    only as counts. Returns (loan_id, _ingest_seq, outcome, rows).
    """
    groups = updates.groupBy("loan_id", "_ingest_seq").agg(F.count(F.lit(1)).alias("_n"))
    keys = clean_loans.select("loan_id").withColumn("_known", F.lit(True))
    applied = (applying_updates(updates, clean_loans)
               .select("loan_id", "_ingest_seq", F.lit(True).alias("_applied")))
    g = (groups.join(keys, "loan_id", "left").join(applied, ["loan_id", "_ingest_seq"], "left")
         .withColumn("_known", F.coalesce("_known", F.lit(False)))
         .withColumn("_applied", F.coalesce("_applied", F.lit(False))))
    first = F.when(~F.col("_known"), F.lit("unknown_loan")).when(F.col("_applied"), F.lit("applied")) \
        .otherwise(F.lit("superseded"))
    first_rows = F.when(~F.col("_known"), F.col("_n")).otherwise(F.lit(1).cast("bigint"))
    entries = F.array(
        F.struct(first.alias("outcome"), first_rows.alias("rows")),
        F.struct(F.lit("replay").alias("outcome"),
                 F.when(F.col("_known"), F.col("_n") - 1).otherwise(F.lit(0).cast("bigint")).alias("rows")))
    return (g.select("loan_id", "_ingest_seq", F.inline(entries)).filter(F.col("rows") > 0))


def loan_update_audit(updates: DataFrame, clean_loans: DataFrame) -> DataFrame:
    """One row per outcome that occurs: raw rows (copies included) and distinct loans."""
    return (update_outcomes(updates, clean_loans).groupBy("outcome")
            .agg(F.sum("rows").cast("bigint").alias("rows"), F.count_distinct("loan_id").alias("loans"))
            .orderBy("outcome"))


def unknown_loan_updates(updates: DataFrame, clean_loans: DataFrame) -> DataFrame:
    """Feed rows naming no clean loan, for quarantine."""
    return updates.join(clean_loans.select("loan_id"), "loan_id", "left_anti")


def held_month_ends(updates: DataFrame, clean_loans: DataFrame) -> DataFrame:
    """Per (loan, month end) the row that holds: latest landed_at, then highest _ingest_seq.

    Returns loan_id, as_of_date and the floored DPD, leaving out rows whose
    held DPD is null.
    """
    held = _top_row(known_updates(updates, clean_loans), ["loan_id", "as_of_date"],
                    _latest_first("landed_at", "_ingest_seq"))
    return (held.select("loan_id", "as_of_date", floor_at_zero("days_past_due").alias("dpd"))
            .filter(F.col("dpd").isNotNull()))


def dpd_roll_rates(updates: DataFrame, clean_loans: DataFrame) -> DataFrame:
    """How loans move between DPD buckets from one listed month end to the next.

    A transition pairs a loan's held values at two consecutive month ends; it
    is an equi-join of the held rows on (loan_id, next month end), one row to
    one row. share_pct is of all transitions leaving the same bucket.
    """
    months = [F.lit(m).cast("date") for m in ROLL_MONTH_ENDS]
    held = held_month_ends(updates, clean_loans).filter(F.col("as_of_date").isin(*months))
    position = F.array_position(F.array(*months), F.col("as_of_date")).cast("int")
    nxt = F.try_element_at(F.array(*months), position + F.lit(1))
    src = held.select("loan_id", nxt.alias("_to_date"), dpd_bucket("dpd").alias("from_bucket")) \
        .filter(F.col("_to_date").isNotNull())
    dst = held.select("loan_id", F.col("as_of_date").alias("_to_date"), dpd_bucket("dpd").alias("to_bucket"))
    counts = (src.join(dst, ["loan_id", "_to_date"]).groupBy("from_bucket", "to_bucket")
              .agg(F.count(F.lit(1)).alias("transitions")))
    out_of = F.sum("transitions").over(Window.partitionBy("from_bucket"))
    return (counts.withColumn("share_pct", pct("transitions", out_of))
            .orderBy("from_bucket", "to_bucket"))


def roll_rate_projection(merged_loans: DataFrame, roll_rates: DataFrame) -> DataFrame:
    """Active loans per bucket projected 1..6 months ahead by applying the roll rates.

    s0 counts the active loans per bucket after the feed merge; each month
    s_k = s_(k-1) x P, where P[a][b] is the observed share from a to b and a
    bucket with no outgoing transitions keeps its loans. Spark computes s0
    and P in one job; both are bounded by the five buckets (at most 5 and 25
    rows), so they are fetched once and the six small vector-matrix products
    are taken locally instead of chaining six joins that would recompute the
    inputs.
    """
    spark = merged_loans.sparkSession
    s0 = (merged_loans.filter(F.col("loan_status") == ACTIVE)
          .groupBy(dpd_bucket("days_past_due").alias("a"))
          .agg(F.count(F.lit(1)).cast("double").alias("v"))
          .select(F.lit("start").alias("kind"), "a", F.lit(None).cast("string").alias("b"), "v"))
    p = roll_rates.select(F.lit("share").alias("kind"), F.col("from_bucket").alias("a"),
                          F.col("to_bucket").alias("b"), (F.col("share_pct") / 100.0).alias("v"))
    state = {b: 0.0 for b in BUCKET_LABELS}
    matrix: dict[str, dict[str, float]] = {}
    for r in s0.unionByName(p).collect():
        if r["kind"] == "start":
            state[r["a"]] = r["v"]
        else:
            matrix.setdefault(r["a"], {})[r["b"]] = r["v"]
    rows = []
    for k in range(1, PROJECTION_MONTHS + 1):
        nxt = {b: 0.0 for b in BUCKET_LABELS}
        for a, n in state.items():
            for b, share in matrix.get(a, {a: 1.0}).items():
                nxt[b] += n * share
        state = nxt
        rows += [(k, b, state[b]) for b in BUCKET_LABELS]
    return spark.createDataFrame(rows, "months_ahead int, dpd_bucket string, projected_loans double")
