"""Mixing sources to target weights by weighted fair queueing.

Every document copy gets a virtual finish time: the words its source has sent
up to and including it, divided by the source's target. Taking copies in order
of finish time until the total budget is spent gives each source its share at
every point of the order. Running totals are taken in two steps (totals per
slice of the order, then inside each slice), so a source holding most rows is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def source_targets(sources: DataFrame, share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """Word targets per source: `share` of all words, dealt by weight, at most `most_repeats` times a source's size.

    `sources` has one row per source with `size` and `weight`. What a source
    cannot take is dealt again by weight among the rest: the common level L
    solves sum(min(cap, L * weight)) = budget. With sources in order of
    cap / weight, assuming those before a source capped gives a level for each
    source, and L is the largest of them. Adds `target`.
    """
    cap, everything = F.col("size") * F.lit(float(most_repeats)), Window.partitionBy()
    before = (Window.orderBy(F.col("size") / F.col("weight"), "source")
              .rowsBetween(Window.unboundedPreceding, -1))
    spent, served = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in (cap, F.col("weight").cast("double")))
    budget, weights = F.sum("size").over(everything) * F.lit(share), F.sum("weight").over(everything)
    return (sources.withColumn("level", (budget - spent) / (weights - served))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(cap, F.col("level") * F.col("weight"))).drop("level"))


def running_total(df: DataFrame, value: Column, keys: list[str], slice_of: Column, order: list[str],
                  name: str) -> DataFrame:
    """Add `name`: the sum of `value` up to each row, per `keys`, in the order (slice, order); ties share it."""
    sliced = df.withColumn("slice", slice_of).withColumn("value", value)
    totals = sliced.groupBy(*keys, "slice").agg(F.sum("value").alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*(F.col(k).alias(f"of_{k}") for k in keys), F.col("slice").alias("of_slice"),
                           F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys] + [F.col("slice") == F.col("of_slice")]
    inside = Window.partitionBy(*keys, "slice").orderBy(*order)
    return (sliced.join(totals, same)
            .withColumn(name, F.col("before") + F.sum("value").over(inside))
            .drop("slice", "value", "of_slice", "before", *(f"of_{k}" for k in keys)))


def mix_sources(sizes: DataFrame, targets: DataFrame, most_repeats: int = 2, seed: int = 7) -> DataFrame:
    """How many copies of each document the mix takes.

    `sizes`: one row per document with `key`, `source` and `size`; it is read
    twice, so pass a stored or checkpointed table. `targets`: the output of
    source_targets. Documents are shuffled by a seeded hash of their key, so
    reruns agree. A source is sent up to `most_repeats` times over, each pass
    in the same order. Documents without words are never taken. Rows with an
    equal key and source share one decision and come back as one row, `rows`
    saying how many they are. Adds `source_size`, `target`, `copies`.
    """
    per_source = targets.select(F.col("source").alias("target_source"), F.col("size").alias("source_size"), "target",
                                F.sum("target").over(Window.partitionBy()).alias("budget"))
    shuffled = sizes.select("key", "source", "size", F.xxhash64(F.lit(seed), "key").alias("turn"))
    sent = running_total(shuffled, F.col("size"), ["source"], F.shiftrightunsigned("turn", 52), ["turn"], "sent")
    queued = (sent.join(per_source, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
              .withColumn("finish", F.when(F.col("target") > 0, (F.col("pass") * F.col("source_size") + F.col("sent"))
                                           / F.col("target"))))
    # Sources reach their targets at time 1. From time 2 on the order no longer matters, so turns spread the rows.
    time_slice = (F.when(F.col("finish") < 2, F.floor(F.col("finish") * SLICES))
                  .otherwise(2 * SLICES + F.shiftrightunsigned("turn", 52)))
    served = running_total(queued, F.col("size"), [], time_slice, ["finish", "source", "turn"], "served")
    taken = (F.col("served") <= F.ceil("budget")) & (F.col("size") > 0)
    return (served.groupBy("key", "source", "size", "source_size", "target")
            .agg(F.countDistinct(F.when(taken, F.col("pass"))).alias("copies"),
                 (F.count(F.lit(1)) / most_repeats).cast("long").alias("rows")))
