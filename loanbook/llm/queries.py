"""The corpus operations with production parameters, each over a folder of tables.

Every function takes (spark, folder) and reads all rows and whole texts of
`documents.parquet` there. Texts are never normalised beyond what a function
says. Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

import json
import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm import (exact_dedup, jaccard, language, licences, line_frequency, mixing, ngram_lm, packing,
                          personal_data, quality, resampling, simhash)
from loanbook.sources.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in `folder`. Workers on this machine then import this package from where it is now.

    On a cluster, ship the package with the job (`--py-files`).
    """
    root, paths = str(Path(__file__).parents[2]), spark.sparkContext.environment
    if root not in paths.get("PYTHONPATH", "").split(os.pathsep):
        paths["PYTHONPATH"] = os.pathsep.join(filter(None, [paths.get("PYTHONPATH"), root]))
    return spark.read.parquet(f"{folder}/documents.parquet")


def remainder(divisor: int, id_col: str = "doc_id"):
    """CRC-32 of the id as text, modulo `divisor`: a stable way to set documents aside. Null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def vocabulary(folder: str | None = None) -> bytes:
    """The byte-level BPE vocabulary used for packing, from `folder` or the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def special_tokens(folder: str | None = None) -> dict[str, int]:
    """The special tokens of the same vocabulary, with their ids."""
    stored = json.loads(Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes())
    return {token["content"]: token["id"] for token in stored["added_tokens"]}


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens; one row per piece, with a checksum of its tokens."""
    pieces = packing.pack_sequences(documents(spark, folder), vocabulary(), special_tokens=special_tokens())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def word_sizes(docs: DataFrame) -> DataFrame:
    """(key, source, size): what mixing needs of each document, stored so that texts are read once."""
    return docs.select("key", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")).checkpoint()


def cycled_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most_repeats: int = 2) -> DataFrame:
    """Targets for sources in code-point order (null last) that weigh `weights` in turn."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int") + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size")).withColumn("weight", weight)
    return mixing.source_targets(sources, share, most_repeats)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus."""
    docs = documents(spark, folder)
    sizes = word_sizes(docs.select(F.col("doc_id").alias("key"), "source", "text").fillna("", "text"))
    mixed = mixing.mix_sources(sizes, cycled_targets(sizes))
    return (mixed.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
            .select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, folder), words=4, budget=4, seed=42)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out from learning."""
    docs = documents(spark, folder)
    profiles = language.fit_profiles(docs, may_learn=remainder(5) != 0)
    return (language.identify_languages(docs, profiles)
            .select("doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality classifier learned from the labels in `folder`; a quarter is held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.fit_quality_model(documents(spark, folder), labels, may_learn=remainder(4, "id") != 2)


QUALITY_THRESHOLD = 0.7


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    scores = quality.score_quality(documents(spark, folder), quality_model(spark, folder))
    return scores.select("doc_id", F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the line-frequency verdict for every document."""
    return line_frequency.judge_documents(documents(spark, folder))


BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = personal_data.personal_data(documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document, and the sentences that say so."""
    return licences.find_licences(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under a language model of the corpus; a seventh is held out from learning."""
    docs = documents(spark, folder)
    learned = docs.filter(F.coalesce(remainder(7) != 2, F.lit(False)))
    model = ngram_lm.fit_ngram_model(learned, f"{checkpoint_root(spark)}/ngrams-{uuid.uuid4().hex[:12]}")
    return ngram_lm.score_texts(docs, model).withColumn("held_out", F.coalesce(remainder(7) == 2, F.lit(False)))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts by its words, and the tenth drawn by importance."""
    docs, benchmark = documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")
    weighted = resampling.importance_weights(docs, benchmark, run_words=1)
    return resampling.draw(weighted, percent=10).select("doc_id", "n_features", "weight", "score", "rank")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under links of 80 % shared five-word runs."""
    return jaccard.similar_documents(documents(spark, folder))
