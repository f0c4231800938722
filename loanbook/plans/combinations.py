"""Combinations of loan and customer attributes that are delinquent more often than each of their parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import pct
from loanbook.operators.rules import shuffled_key
from loanbook.plans.metrics import active_loans

ATTRIBUTES = ["segment", "state", "loan_type", "tenor_months"]


def riskiest_combinations(merged_loans: DataFrame, customers: DataFrame, min_share_pct: float) -> DataFrame:
    """Groups of active loans with one to four given attributes whose delinquency rate beats every group with one condition less.

    Loans are counted per customer first and per combination of all attributes
    next, so everything after the join works on as many rows as there are
    combinations. A group has no more loans than the groups it is part of, so
    leaving out small groups never takes away one that a larger group is compared with.
    """
    late = F.count_if(F.col("days_past_due") > 0)
    per_customer = (active_loans(merged_loans).groupBy(shuffled_key("customer_id"), "loan_type", "tenor_months")
                    .agg(F.count(F.lit(1)).alias("active"), late.alias("late")))
    groups = (per_customer.join(customers.select("customer_id", "segment", "state"), "customer_id")
              .cube(*ATTRIBUTES).agg(F.grouping_id().alias("free"), F.sum("active").alias("active_loans"),
                                     F.sum("late").alias("delinquent_loans")))

    # `free` has a bit for each attribute without a condition, the first attribute's being the highest.
    bits = {name: 1 << n for n, name in enumerate(reversed(ATTRIBUTES))}
    is_free = {name: F.col("free").bitwiseAND(F.lit(bit)) != 0 for name, bit in bits.items()}
    for name in ATTRIBUTES:
        groups = groups.filter(is_free[name] | F.col(name).isNotNull())
    all_loans = F.max("active_loans").over(Window.partitionBy())
    groups = (groups.withColumn("all_loans", all_loans).filter(F.col("active_loans") * 100 >= F.col("all_loans") * min_share_pct)
              .withColumn("delinquency_rate_pct", pct("delinquent_loans", "active_loans")))

    # Every group goes to its own place and to those of the groups with one condition less, where it meets their rate.
    def place(dropped: str | None):
        values = (F.when(F.lit(name != dropped), F.col(name)).alias(name) for name in ATTRIBUTES)
        return F.struct(F.col("free").bitwiseOR(F.lit(bits.get(dropped, 0))).alias("free"), *values)

    places = F.array_compact(F.array(place(None), *(F.when(~is_free[name], place(name)) for name in ATTRIBUTES)))
    met = groups.select("*", F.explode(places).alias("place"))
    own = F.col("place.free") == F.col("free")
    wider = F.max(F.when(own, F.col("delinquency_rate_pct"))).over(Window.partitionBy("place"))
    result = [*ATTRIBUTES, "active_loans", "delinquent_loans", "delinquency_rate_pct"]
    return (met.withColumn("wider", wider).filter(~own).groupBy(*result).agg(F.max("wider").alias("wider"))
            .filter("delinquency_rate_pct > wider").select(*result))
