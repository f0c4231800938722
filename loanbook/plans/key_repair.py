"""Repair proposals for keys that name no existing record: existing keys at most one typing error away.

Two keys are one insertion, deletion or replacement apart only if they agree
after at most one character is taken out of each. So every key is indexed
under itself and under its forms with one character removed, and keys meet
through an equality join on those forms; only those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shortened_forms(key: Column) -> Column:
    """The key and all its forms with one character removed."""
    places = F.sequence(F.lit(1), F.length(key))
    shorter = F.transform(places, lambda i: F.concat(F.substring(key, 1, i - 1), F.substring(key, i + 1, F.length(key))))
    return F.array_distinct(F.concat(F.array(key), F.when(F.length(key) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def key_repairs(orphans: DataFrame, existing: DataFrame) -> DataFrame:
    """(orphan_key, rows, distance, candidates, proposed_key) per distinct key in `orphans`, a column `key`.

    `existing` has one row per existing `key`. The case of A to Z is ignored. A
    key is proposed if it alone is nearest, at a distance of 0 or 1.
    """
    plain = F.translate("key", CAPITALS, CAPITALS.lower())
    unknown = orphans.filter("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    wanted = unknown.select(F.col("key").alias("orphan_key"), plain.alias("orphan"), F.explode(shortened_forms(plain)).alias("form"))
    offered = existing.select(F.col("key").alias("candidate"), plain.alias("offer"), F.explode(shortened_forms(plain)).alias("form"))
    near = (wanted.join(offered, "form").select("orphan_key", "candidate", F.levenshtein("orphan", "offer").alias("distance"))
            .filter("distance <= 1").groupBy("orphan_key", "distance")
            .agg(F.count_distinct("candidate").alias("candidates"), F.min("candidate").alias("first"))
            .groupBy("orphan_key").agg(F.min(F.struct("distance", "candidates", "first")).alias("best")))
    return (unknown.withColumnRenamed("key", "orphan_key").join(near, "orphan_key", "left")
            .select("orphan_key", "rows", "best.distance", F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    F.when(F.col("best.candidates") == 1, F.col("best.first")).alias("proposed_key")))
