"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt_anew(key: str) -> Column:
    """A long key after grouping by it, as an expression that Spark does not match with the grouping.

    A join on it then shuffles both sides itself, and such a join can split a
    key that most rows share; one that reuses the grouping's shuffle cannot.
    """
    return F.col(key).bitwiseXOR(F.lit(0)).alias(key)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b); `component` is the smallest node reachable.

    Alternates two steps that hang every node onto ever smaller neighbours
    until the graph is a set of stars. Each step is a grouped minimum and a
    join, so no component is ever gathered in one place; the number of rounds
    grows with the logarithm of the longest chain. Every round is
    checkpointed, which keeps plans short and survives lost executors.
    """
    pairs = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a <> b").distinct().checkpoint())
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(dealt_anew("a"), F.least("a", "least").alias("least"))
        larger = (both.join(least, "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least")).select(dealt_anew("a"), "least")
        pairs = (larger.join(least, "a").select(F.explode(F.array(
                     F.struct("a", F.col("least").alias("b")),
                     F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("pair"))
                 .select("pair.*").filter("a <> b").distinct().checkpoint())
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
