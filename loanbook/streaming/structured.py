"""Structured Streaming jobs over landing folders of raw Parquet files.

State lives in the stream's checkpoint: Spark records which files each
micro-batch read before running it and commits the batch after its sink
finishes, so a restarted query resumes where it stopped. The sinks write each
micro-batch's changed rows into a folder named after the batch id, replacing
it, so a batch that Spark re-runs after a failure overwrites its own output
instead of adding to it. No watermark is used: a row landing arbitrarily late
still updates its group.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanbook.functions import month_label
from loanbook.operators import rules as R
from loanbook.plans.metrics import delinquency_by_bucket
from loanbook.schemas import CLEAN_LOANS, LOAN_UPDATES, MONEY_SUM, REPAYMENTS_RAW, column_names


# State on the executors' disks with a bounded cache: it may hold every transaction ever paid, too many for their memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with STATE_STORE. It keeps the settings it starts with, so the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _batch_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(os.path.join(output_dir, f"batch={batch_id:06d}")))
    return write


def _latest_per_key(spark: SparkSession, output_dir: str, keys: list[str]) -> DataFrame:
    """Rows emitted by the stream, keeping for each key the one from the latest batch."""
    emitted = spark.read.parquet(output_dir)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return emitted.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_batch", "batch")


# ---------------------------------------------------- monthly collections

def start_monthly_collections(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
                              files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream raw payments and keep totals per (month, loan).

    A transaction counts once however often it is posted (stateful
    deduplication on transaction_id). Null amounts are dropped, negative ones
    made positive, and a bad payment date gives the null month. Totals are kept
    for every loan id, known or not, because a payment may land before its
    loan; they meet the clean loans when they are read. Each micro-batch emits
    the pairs it changed.
    """
    raw = (spark.readStream.schema(REPAYMENTS_RAW).option("maxFilesPerTrigger", files_per_batch)
           .parquet(landing_dir))
    deduped = raw.dropDuplicates(["transaction_id"])
    kept = deduped.filter(F.col("amount_paid").isNotNull())
    per_pair = (kept.groupBy(month_label(R.parse_date("payment_date")).alias("month"), "loan_id")
                .agg(F.sum(R.absolute("amount_paid")).cast(MONEY_SUM).alias("collected")))
    writer = (per_pair.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_batch_writer(output_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(spark, writer)


def monthly_collections_from_stream(spark: SparkSession, output_dir: str, clean_loan_keys: DataFrame) -> DataFrame:
    """Current totals per payment month over the clean loans: collected money and exact distinct loans touched."""
    pairs = (_latest_per_key(spark, output_dir, ["month", "loan_id"])
             .join(clean_loan_keys.select("loan_id"), "loan_id", "left_semi"))
    return (pairs.groupBy(F.col("month").alias("collection_month"))
            .agg(F.sum("collected").cast(MONEY_SUM).alias("total_collected"),
                 F.count(F.lit(1)).alias("loans_touched"))
            .orderBy(F.asc_nulls_first("collection_month")))


# ---------------------------------------------------------- bucket counts

def start_loan_state(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream the status feed and keep each loan's applying update in the state store, whether the loan is known yet or not.

    The applying update is the maximum by (as_of_date, landed_at,
    _ingest_seq), so an older month end landing late never overrides a newer
    one, while a correction for the same month end that lands later does.
    """
    feed = (spark.readStream.schema(LOAN_UPDATES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))
    latest = feed.groupBy("loan_id").agg(F.max(F.struct(
        "as_of_date", "landed_at", "_ingest_seq", "days_past_due", "loan_status")).alias("u"))
    writer = (latest.select("loan_id", "u.*").writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(_batch_writer(output_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(spark, writer)


def loans_from_stream(spark: SparkSession, clean_loans: DataFrame, output_dir: str) -> DataFrame:
    """Clean loans with DPD and status from their latest streamed update (negative DPD floored)."""
    latest = _latest_per_key(spark, output_dir, ["loan_id"]).select(
        "loan_id", F.col("as_of_date"), F.col("days_past_due").alias("_dpd"), F.col("loan_status").alias("_status"))
    j = clean_loans.join(latest, "loan_id", "left")
    updated = F.col("as_of_date").isNotNull()
    cols = [F.when(updated, R.floor_at_zero("_dpd")).otherwise(F.col(c)).alias(c) if c == "days_past_due"
            else F.when(updated, F.col("_status")).otherwise(F.col(c)).alias(c) if c == "loan_status"
            else F.col(c) for c in column_names(CLEAN_LOANS)]
    return j.select(*cols, "as_of_date")


def bucket_counts_from_stream(spark: SparkSession, clean_loans: DataFrame, output_dir: str) -> DataFrame:
    return delinquency_by_bucket(loans_from_stream(spark, clean_loans, output_dir))
