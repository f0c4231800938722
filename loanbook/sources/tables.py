"""Writing, publishing and reloading clean tables.

Writes replace earlier versions (overwrite mode) and are deterministic, so a
job stopped half-way and run again leaves the same complete tables as a run
that was never interrupted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.portfolio import Portfolio
from loanbook.schemas import CLEAN_SCHEMAS

# Tables are laid out for the two foreign-key joins: loans by customer_id and
# repayments by loan_id (customers by their key), each bucketed and sorted.
PUBLISH_LAYOUT = {"customers": "customer_id", "loans": "customer_id", "repayments": "loan_id"}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet at `path`, replacing what was there; return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_portfolio(portfolio: Portfolio, folder: str) -> Portfolio:
    """Write the three clean tables under `folder` and return them read back from storage."""
    return Portfolio(
        write_table(portfolio.customers, os.path.join(folder, "customers")),
        write_table(portfolio.loans, os.path.join(folder, "loans")),
        write_table(portfolio.repayments, os.path.join(folder, "repayments")),
    )


def load_portfolio(spark: SparkSession, folder: str, persist: bool = False) -> Portfolio:
    """Load the three clean tables once, optionally cached for repeated filtered queries."""
    p = Portfolio(*(spark.read.schema(CLEAN_SCHEMAS[t]).parquet(os.path.join(folder, t))
                    for t in ("customers", "loans", "repayments")))
    return p.persist() if persist else p


def find_portfolio(spark: SparkSession, folder: str) -> Portfolio | None:
    """The clean tables stored in `folder`, or None if it holds none."""
    try:
        return load_portfolio(spark, folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def bucket_count(spark: SparkSession) -> int:
    """Buckets for published tables: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


ROWS_PER_PARTITION = 1_000_000


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffle into enough partitions for a table of `rows` rows meanwhile, so that what one task sorts does not grow with it."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(int(before), -(-rows // ROWS_PER_PARTITION)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


# Column that spreads one bucket's rows over several writer tasks: the table's own unique key.
PUBLISH_SALT = {"customers": None, "loans": "loan_id", "repayments": "transaction_id"}
SALT_SLICES = 8


def publish_table(spark: SparkSession, df: DataFrame, table: str, folder: str, name: str | None = None,
                  buckets: int | None = None, slices: int = SALT_SLICES) -> DataFrame:
    """Publish one clean table (customers, loans or repayments) by name, bucketed for its join.

    Rows are dealt out by (bucket id, salt slice) before the write: the bucket
    id is the same Murmur3 hash modulo the bucket count that bucketing uses,
    and the salt is a hash of the row's own unique key. Each writer task
    therefore holds one slice of one bucket and writes one file, and a bucket
    holding a hot join key (one loan receives a large share of all payments) is
    written by several tasks instead of one.
    Returns the published table as read from the catalog.
    """
    n = buckets or bucket_count(spark)
    key = PUBLISH_LAYOUT[table]
    name = name or table
    salt_column = PUBLISH_SALT[table]
    bucket = F.pmod(F.hash(F.col(key)), F.lit(n))
    slices = slices if salt_column else 1
    salt = F.pmod(F.hash(salt_column), F.lit(slices)) if salt_column else F.lit(0)
    laid_out = df.repartitionById(n * slices, (bucket * slices + salt).cast("int"))
    (laid_out.write.mode("overwrite").format("parquet")
     .option("path", os.path.join(folder, table))
     .bucketBy(n, key).sortBy(key).saveAsTable(name))
    return spark.table(name)


def publish_tables(spark: SparkSession, portfolio: Portfolio, folder: str, buckets: int | None = None,
                   names: dict[str, str] | None = None) -> dict[str, str]:
    """Publish the clean tables under fixed names, replacing earlier tables of those names.

    Each table is saved in the session catalog, bucketed and sorted on the
    key of the join it serves, at `folder/<name>`. Joins between two tables
    bucketed on the join key with the same bucket count read without a shuffle.
    Rows are first hash-partitioned on the bucket key into as many partitions
    as buckets (the same hash the bucketing uses), so each task writes one
    file for one bucket instead of one file per bucket.
    """
    names = names or {"customers": "customers", "loans": "loans", "repayments": "repayments"}
    frames = {"customers": portfolio.customers, "loans": portfolio.loans, "repayments": portfolio.repayments}
    for table, df in frames.items():
        publish_table(spark, df, table, folder, names[table], buckets)
    return names


def publish_version(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write `df` to the new folder `path` and let the catalog name `name` stand for it from now on.

    Readers of the name see the earlier version until the new one is complete,
    and results that still read the earlier version stay valid.
    """
    written = write_table(df, path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return written
