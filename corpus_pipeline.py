"""From raw documents to packed training sequences.

Five stages, in order: drop documents of low quality, keep one of each group of
equal texts, keep one of each group of near duplicates, mix the sources to
their target weights, and pack the mix into fixed-length sequences. Every stage
takes (spark, docs, folder) and works on all rows the stage before it left;
the driver program stores each result before the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import exact_dedup, mixing, packing, quality, queries, simhash
from loanbook.llm.documents import keep_documents, keyed_texts, packed_rows
from loanbook.sources.workspace import checkpoint_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the labels in `folder`, finds good enough."""
    model = queries.quality_model(spark, folder)
    rows = docs.select(F.struct("*").alias("document"), "text")
    scored = quality.score_quality(rows, model, id_col="document")
    return scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select("document.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    groups = exact_dedup.exact_duplicates(keyed_texts(docs), id_col="key")
    return keep_documents(docs, groups.filter("kept"), one_per_key=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = simhash.near_duplicates(keyed_texts(docs), id_col="key")
    return keep_documents(docs, groups.select(F.col("component_id").alias("key")).distinct(), one_per_key=True)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of each source in proportion to its weight; a document taken twice comes back as two rows."""
    sizes = queries.word_sizes(keyed_texts(docs, "source"))
    mixed = mixing.mix_sources(sizes, queries.cycled_targets(sizes)).filter("copies > 0")
    taken = mixed.select(F.struct("key", "source").alias("key"), "copies")
    rows = packed_rows(docs).withColumn("key", F.struct("key", F.col("document.source").alias("source")))
    return (rows.join(taken, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece of a document with its tokens."""
    return packing.pack_sequences(docs, queries.vocabulary(), special_tokens=queries.special_tokens())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near-duplicate detection", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents` in `folder`, storing each result in the shared folder."""
    docs = queries.documents(spark, folder)
    base = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for n, (_, stage) in enumerate(STAGES):
        path = f"{base}/{n}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
