"""Drawing payments for an audit so that every unit of money is equally likely to be checked."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import cents


def payment_audit_sample(repayments: DataFrame, n: int, start: float) -> DataFrame:
    """The payments that hold one of `n` evenly spaced points of all money, laid end to end by transaction_id.

    The order is global but no task sees all of it: payments are dealt into
    ranges of transaction_id, each range knows from the totals of the ranges
    before it where it begins, and adds up its own payments from there.
    """
    ranged = (repayments.select("transaction_id", "loan_id", "payment_date", "amount_paid")
              .repartitionByRange("transaction_id").withColumn("range", F.spark_partition_id()).checkpoint())
    whole = "decimal(38,0)"
    totals = ranged.groupBy("range").agg(F.sum(cents("amount_paid")).cast(whole).alias("money"))
    before = (F.sum("money").over(Window.orderBy("range")) - F.col("money")).cast(whole)
    ranges = totals.select("range", before.alias("before"), F.sum("money").over(Window.partitionBy()).cast(whole).alias("total"))
    in_range = F.sum(cents("amount_paid")).over(Window.partitionBy("range").orderBy("transaction_id"))
    first = Fraction(str(start))

    def points_until(money: Column) -> Column:
        """Points (k + start) * total / n at or before `money`, in whole numbers throughout."""
        scaled = money * F.lit(n * first.denominator) + F.col("total") * F.lit(first.denominator - first.numerator)
        return F.call_function("div", scaled, F.col("total") * F.lit(first.denominator))

    return (ranged.withColumn("so_far", in_range).join(F.broadcast(ranges), "range").filter("total > 0")
            .withColumn("end", (F.col("before") + F.col("so_far")).cast("decimal(24,0)"))
            .withColumn("total", F.col("total").cast("decimal(24,0)"))
            .withColumn("hits", points_until(F.col("end")) - points_until((F.col("end") - cents("amount_paid")).cast("decimal(24,0)")))
            .filter("hits > 0").select("transaction_id", "loan_id", "payment_date", "amount_paid", "hits"))
