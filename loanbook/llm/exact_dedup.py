"""Exact deduplication by naming text blocks with integers.

Texts are cut into blocks of fixed size. Equal blocks get one integer name, by
sorting the distinct blocks. Then adjacent names are paired and each distinct
pair is named the same way, halving a document's names until one is left: the
identity of its whole text. Blocks are compared in full, so two different
texts never share an identity. Only distinct blocks are sorted (copies are
merged before the shuffle), and after the first step only numbers move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1024


def number_in_order(distinct: DataFrame, hashed: Column, *order: str) -> DataFrame:
    """Add `name`, an integer per row, by sorting each of RANGES hash ranges on `order`."""
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return (distinct.withColumn("range", F.shiftrightunsigned(hashed, 54))
            .withColumn("name", F.shiftleft("range", 50) + place).drop("range"))


def name_blocks(rows: DataFrame, block_chars: int) -> DataFrame:
    """(row, id, text_sha256, left, position, name) per block of each text.

    Blocks meet their names through a seeded 64-bit hash. Whether the hash told
    all distinct blocks apart is checked on the blocks themselves; if two
    collide, naming starts again with the next seed.
    """
    seed = 0
    while True:
        blocks = (rows.withColumn("blocks", F.regexp_extract_all(
                      "text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
                  .select("row", "id", F.sha2("text", 256).alias("text_sha256"),
                          F.greatest(F.size("blocks"), F.lit(1)).alias("left"),
                          F.posexplode_outer("blocks").alias("position", "block"))
                  .withColumn("position", F.coalesce("position", F.lit(0)))
                  .withColumn("block", F.coalesce("block", F.lit("")))
                  .withColumn("hash", F.xxhash64(F.lit(seed), "block")))
        distinct = (blocks.groupBy("hash").agg(F.min("block").alias("first"), F.max("block").alias("last"))
                    .select("hash", (F.col("first") != F.col("last")).alias("clash")))
        names = number_in_order(distinct, F.col("hash"), "hash")
        named = blocks.drop("block").join(names, "hash").drop("hash").checkpoint()
        if named.filter("clash").isEmpty():
            return named.drop("clash")
        seed += 1


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_chars: int = 4096) -> DataFrame:
    """(row, id, text_sha256, identity) per row; `identity` is equal exactly where the whole texts are."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    level, names, finished = 0, name_blocks(rows, block_chars), None
    while True:
        done = names.filter("left = 1").select(
            "row", "id", "text_sha256", F.struct(F.lit(level).alias("level"), "name").alias("identity"))
        finished = done if finished is None else finished.unionByName(done)
        names = names.filter("left > 1")
        if names.isEmpty():
            return finished
        at = lambda odd: F.max(F.when(F.col("position") % 2 == odd, F.col("name")))
        pairs = (names.groupBy("row", "id", "text_sha256", "left", F.floor(F.col("position") / 2).alias("half"))
                 .agg(F.coalesce(at(0), F.lit(0)).alias("a"), F.coalesce(at(1), F.lit(0)).alias("b")))
        numbered = number_in_order(pairs.select("a", "b").distinct(), F.xxhash64("a", "b"), "a", "b")
        names = (pairs.join(numbered, ["a", "b"])
                 .select("row", "id", "text_sha256", F.ceil(F.col("left") / 2).cast("int").alias("left"),
                         F.col("half").alias("position"), "name").checkpoint())
        level += 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = 4096) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when identical, with nothing normalised; a null text counts
    as empty. The row with the largest id stays (null ids are smallest; of
    repeated rows with that id, one stays). Columns: id, `keep_id`,
    `group_size`, `kept`, `text_sha256`. An empty table gives no rows.
    """
    texts = text_identities(docs, id_col, text_col, block_chars)
    # Stored first, so that the join deals out both sides anew and can split a large group over several tasks.
    repeated = (texts.groupBy("identity").agg(F.max(F.struct("id", "row")).alias("keep"),
                                              F.count(F.lit(1)).alias("group_size"))
                .filter("group_size > 1").checkpoint())
    alone = F.col("keep").isNull()
    return (texts.join(repeated, "identity", "left")
            .select(F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("row") == F.col("keep.row"))).alias("kept"), "text_sha256"))
