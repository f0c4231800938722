"""Raw extracts as received, read with fixed schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanbook.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table (`<source_dir>/<name>.parquet`) with its fixed schema.

    Filters and projections applied later are pushed into this scan by Catalyst.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The three raw extracts the cleaning job receives."""

    customers: DataFrame
    loans: DataFrame
    repayments: DataFrame


def read_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(
        customers=read_raw(spark, source_dir, "customers_raw"),
        loans=read_raw(spark, source_dir, "loans_raw"),
        repayments=read_raw(spark, source_dir, "repayments_raw"),
    )
