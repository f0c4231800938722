"""Batch-incremental jobs that keep a table current as raw rows land.

Progress is kept as a folder of commit records beside the data. Each batch
reads only rows that landed after the last committed point (a filter Spark
pushes into the Parquet scan), writes its output into its own batch folder,
and only then writes its commit record. Readers see committed batches only,
so a stop at any moment loses nothing: the uncommitted batch is recomputed
and its folder overwritten on the next run, and nothing is applied twice.
All reads and writes go through Spark, so the state folder may live on any
shared file system.

Points in landing order are microseconds since 1970 (UTC), never local times,
which repeat an hour when clocks change.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loanbook.operators import rules as R
from loanbook.plans import cleaning as C
from loanbook.plans import feed as FD
from loanbook.schemas import CLEAN_LOANS, LOAN_UPDATES, REPAYMENTS_RAW, column_names

COMMIT_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("landed_after", T.LongType()),
    T.StructField("landed_until", T.LongType()),
    T.StructField("rule", T.StringType()),
    T.StructField("rows_affected", T.LongType()),
])

def _batch_dir(root: str, kind: str, batch: int) -> str:
    return os.path.join(root, kind, f"batch={batch:06d}")


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


@dataclass(frozen=True)
class Progress:
    last_batch: int
    landed_until: int | None


def read_progress(spark: SparkSession, state_dir: str) -> Progress:
    """The last committed batch and the landed_at point it covers."""
    commits = _read_or_none(spark, os.path.join(state_dir, "commits"))
    if commits is None:
        return Progress(0, None)
    row = commits.agg(F.max("batch").alias("b"), F.max("landed_until").alias("t")).first()
    return Progress(int(row["b"] or 0), row["t"])


def _commit(spark: SparkSession, state_dir: str, batch: int, after, until, counts: Iterable[tuple[str, int]]):
    rows = [(batch, after, until, rule, int(n)) for rule, n in counts]
    if not rows:
        rows = [(batch, after, until, None, 0)]
    df = spark.createDataFrame(rows, COMMIT_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(_batch_dir(state_dir, "commits", batch))


def _landed_between(df: DataFrame, after, until) -> DataFrame:
    cond = F.col("landed_at") <= F.timestamp_micros(F.lit(until))
    if after is not None:
        cond = cond & (F.col("landed_at") > F.timestamp_micros(F.lit(after)))
    return df.filter(cond)


# ------------------------------------------------------- clean repayments

DUPLICATES, *_ROW_RULES = C.REPAYMENT_RULES


def take_in_repayments(spark: SparkSession, raw_repayments: DataFrame, state_dir: str, until) -> int:
    """Store the payments landed after the last committed point up to `until`; return the batch id.

    Each transaction is stored once, by the first batch that has it, whatever
    its loan: a payment may land before its loan does, so whether it is an
    orphan is decided when the payments are read.
    """
    progress = read_progress(spark, state_dir)
    if progress.landed_until is not None and until <= progress.landed_until:
        return progress.last_batch
    batch = progress.last_batch + 1
    new_rows = _landed_between(raw_repayments, progress.landed_until, until)
    deduped = R.keep_first(new_rows, "transaction_id")
    # Ids of this batch that an earlier batch already stored. The history grows without
    # bound while a batch is small, so the history is probed with the batch's ids (which
    # Spark may broadcast) and only the matches meet the batch in the anti join.
    history = _stored_repayments(spark, state_dir, progress).select("transaction_id")
    repeated = history.join(deduped.select("transaction_id"), "transaction_id", "left_semi")
    path = _batch_dir(state_dir, "data", batch)
    (deduped.join(repeated, "transaction_id", "left_anti").select(*REPAYMENTS_RAW.fieldNames())
     .write.mode("overwrite").parquet(path))
    stored = spark.read.schema(REPAYMENTS_RAW).parquet(path).count()
    _commit(spark, state_dir, batch, progress.landed_until, until, [(DUPLICATES[0], new_rows.count() - stored)])
    return batch


def _stored_repayments(spark: SparkSession, state_dir: str, progress: Progress) -> DataFrame:
    """Raw payments of the committed batches, one row per transaction (empty when none)."""
    full = T.StructType(list(REPAYMENTS_RAW.fields) + [T.StructField("batch", T.IntegerType())])
    data = _read_or_none(spark, os.path.join(state_dir, "data"), full)
    if data is None or progress.last_batch == 0:
        return spark.createDataFrame([], REPAYMENTS_RAW)
    return data.filter(F.col("batch") <= progress.last_batch).select(*REPAYMENTS_RAW.fieldNames())


def accumulated_repayments(spark: SparkSession, state_dir: str, clean_loan_keys: DataFrame) -> DataFrame:
    """The clean payments of all committed batches, by the clean loans as they are now."""
    stored = _stored_repayments(spark, state_dir, read_progress(spark, state_dir))
    return C.clean_repayments_from(C.flag_repayments(stored, clean_loan_keys))


def incremental_audit(spark: SparkSession, state_dir: str, clean_loan_keys: DataFrame) -> DataFrame:
    """(rule, rows_affected) over all committed batches, by the clean loans as they are now."""
    commits = _read_or_none(spark, os.path.join(state_dir, "commits"))
    if commits is None:
        return spark.createDataFrame([], "rule string, rows_affected bigint")
    removed = commits.filter(F.col("rule").isNotNull()).groupBy("rule").agg(F.sum("rows_affected").alias("rows_affected"))
    stored = _stored_repayments(spark, state_dir, read_progress(spark, state_dir))
    counts = C.flag_repayments(stored, clean_loan_keys).agg(*(F.count_if(F.col(flag)).alias(rule) for rule, flag in _ROW_RULES))
    return removed.unionByName(counts.unpivot([], [rule for rule, _ in _ROW_RULES], "rule", "rows_affected"))


# ------------------------------------------------------------ feed merge

FEED_COLUMNS = ["as_of_date", "landed_at", "_ingest_seq", "days_past_due", "loan_status"]
UPDATE = T.StructType([LOAN_UPDATES[c] for c in FEED_COLUMNS])
MERGED_SCHEMA = T.StructType([*CLEAN_LOANS.fields, T.StructField("_update", UPDATE)])
CHANGES_SCHEMA = T.StructType([CLEAN_LOANS["loan_id"], T.StructField("_update", UPDATE),
                               T.StructField("batch", T.IntegerType())])


def merge_feed_batch(spark: SparkSession, clean_loans: DataFrame, updates: DataFrame, state_dir: str,
                     until, full_every: int = 30) -> int:
    """Apply feed rows landed after the last committed point up to `until` to the stored loans; the batch id.

    The first batch stores all loans. A later one stores only the update that
    comes last for each loan in it, so its cost follows the batch and not the
    table; after `full_every` batches all loans are stored again with their
    updates applied. Every loan keeps the update that comes last by as_of_date,
    then landed_at, then _ingest_seq, so the result does not depend on how the
    feed is split into batches, and replaying a batch changes nothing.
    """
    progress = read_progress(spark, state_dir)
    if progress.landed_until is not None and until <= progress.landed_until:
        return progress.last_batch
    batch = progress.last_batch + 1
    new_rows = _landed_between(updates, progress.landed_until, until)
    changes = FD.latest_updates(new_rows).select("loan_id", F.struct(*FEED_COLUMNS).alias("_update"))
    full = batch == 1 or batch - _last_full_batch(spark, state_dir) >= full_every
    if full:
        loans = (_stored_loans(spark, state_dir, progress) if progress.last_batch else
                 clean_loans.select(*column_names(CLEAN_LOANS), F.lit(None).cast(UPDATE).alias("_update")))
        _with_changes(loans, changes).write.mode("overwrite").parquet(_batch_dir(state_dir, "loans", batch))
    else:
        changes.write.mode("overwrite").parquet(_batch_dir(state_dir, "changes", batch))
    _commit(spark, state_dir, batch, progress.landed_until, until,
            [("rows_landed", new_rows.count()), (FULL_VERSION, full)])
    return batch


def refresh_loans(spark: SparkSession, clean_loans: DataFrame, updates: DataFrame, state_dir: str) -> int:
    """Bring the stored loans in line with the clean loans; the last committed batch id.

    If loans were added, changed or removed since, all loans are stored again
    as a batch of its own. Known ones keep their applied update, new ones get
    theirs from the feed rows landed up to the last committed point. Without
    such loans, or before the first batch, nothing is written.
    """
    progress = read_progress(spark, state_dir)
    if not progress.last_batch:
        return 0
    columns = column_names(CLEAN_LOANS)
    clean = clean_loans.select("loan_id", F.struct(*columns).alias("_clean"))
    stored = _stored_loans(spark, state_dir, progress).select("loan_id", F.struct(*columns).alias("_stored"), "_update")
    both = clean.join(stored, "loan_id", "full")
    if both.filter(~F.col("_clean").eqNullSafe(F.col("_stored"))).isEmpty():
        return progress.last_batch
    batch = progress.last_batch + 1
    new = both.filter(F.col("_stored").isNull())
    delivered = FD.applying_updates(_landed_between(updates, None, progress.landed_until), new)
    loans = both.filter(F.col("_clean").isNotNull()).select("_clean.*", "_update")
    changes = delivered.select("loan_id", F.struct(*FEED_COLUMNS).alias("_update"))
    _with_changes(loans, changes).write.mode("overwrite").parquet(_batch_dir(state_dir, "loans", batch))
    _commit(spark, state_dir, batch, progress.landed_until, progress.landed_until, [("rows_landed", 0), (FULL_VERSION, True)])
    return batch


FULL_VERSION = "full_version"


def _last_full_batch(spark: SparkSession, state_dir: str) -> int:
    commits = spark.read.parquet(os.path.join(state_dir, "commits"))
    return commits.filter((F.col("rule") == FULL_VERSION) & (F.col("rows_affected") == 1)).agg(F.max("batch")).first()[0]


def _with_changes(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Loans with the later of their own update and the one in `changes` (one row per loan)."""
    later = F.greatest("_update", "_change")  # ordered by as_of_date, landed_at and _ingest_seq; nulls are skipped
    return (loans.join(changes.select("loan_id", F.col("_update").alias("_change")), "loan_id", "left")
            .withColumn("_update", later).select(*MERGED_SCHEMA.fieldNames()))


def _stored_loans(spark: SparkSession, state_dir: str, progress: Progress) -> DataFrame:
    """All loans as last stored in full, with the changes of the batches committed since."""
    full = _last_full_batch(spark, state_dir)
    loans = spark.read.schema(MERGED_SCHEMA).parquet(_batch_dir(state_dir, "loans", full))
    if full == progress.last_batch:
        return loans
    since = (spark.read.schema(CHANGES_SCHEMA).parquet(os.path.join(state_dir, "changes"))
             .filter(F.col("batch").between(full + 1, progress.last_batch)))
    return _with_changes(loans, since.groupBy("loan_id").agg(F.max("_update").alias("_update")))


def merged_loans(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored loans as of the last committed batch, with the clean-loans columns and as_of_date."""
    stored = _stored_loans(spark, state_dir, read_progress(spark, state_dir))
    updated = F.col("_update").isNotNull()
    current = {"days_past_due": R.floor_at_zero("_update.days_past_due"), "loan_status": F.col("_update.loan_status")}
    return stored.select(*(F.when(updated, current[c]).otherwise(F.col(c)).alias(c) if c in current else F.col(c)
                           for c in column_names(CLEAN_LOANS)), "_update.as_of_date")


def landing_points(df: DataFrame, batches: int) -> list[int]:
    """`batches` evenly spaced landed_at cut points ending at the latest landed_at."""
    micros = F.unix_micros("landed_at")
    lo, hi = df.agg(F.min(micros), F.max(micros)).first()
    return [] if lo is None else [lo + (hi - lo) * (i + 1) // batches for i in range(batches)]
