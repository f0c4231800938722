"""Importance resampling of documents towards a target distribution of word features.

A document's features are its runs of one to `run_words` consecutive words,
hashed into buckets with CRC-32. A bucket's gain says how much more common its
features are in the target texts than in the corpus; documents are drawn by
their mean gain plus Gumbel noise, which is sampling without replacement in
proportion to importance.

Words are found with an Aho-Corasick dictionary. Its entries are distinct
words between delimiters and carry the word's CRC-32 and length, so a scan
yields a pair of numbers per word, and the checksum of a run of words is
composed from the numbers of adjacent ones. Words that the dictionary lacks
are hashed where they stand.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bytes of UTF-8 text with A-Z in small letters and a space for every other ASCII character that is no letter or digit.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
PIECE = 1 << 20


def plain_pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """The text's plain bytes, one character each, in pieces of about `size` that begin and end with a delimiter."""
    plain = text.encode().translate(PLAIN).decode("latin-1")
    start = 0
    while start < len(plain):
        end = plain.find(" ", start + size)
        end = len(plain) if end < 0 else end
        yield f" {plain[start:end]} "
        start = end


class WordDictionary:
    """CRC-32 and length of the words of a text: checksum in the lower 32 bits of a number, length in the upper."""

    def __init__(self, limit: int = 100_000):
        self.limit, self.known = limit, None

    def learn(self, texts: list[str]) -> None:
        """Take the texts' distinct words, up to `limit` of them, as the dictionary."""
        words: set[str] = set()
        for text in texts:
            for piece in plain_pieces(text):
                words.update(piece.split(" "))
            if len(words) >= self.limit:
                break
        self.known = ahocorasick.Automaton()
        for word in sorted(words - {""})[:self.limit]:
            self.known.add_word(f" {word} ", self.payload(word))
        self.known.make_automaton()

    @staticmethod
    def payload(word: str) -> int:
        return len(word) << 32 | zlib.crc32(word.encode("latin-1"))

    def payloads(self, text: str) -> np.ndarray:
        found = [self.scan(piece) for piece in plain_pieces(text)]
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def scan(self, piece: str) -> np.ndarray:
        hits = list(self.known.iter(piece)) if len(self.known) else []
        numbers = np.fromiter((payload for _, payload in hits), np.int64, len(hits))
        if (numbers >> 32).sum() == len(piece) - piece.count(" "):
            return numbers
        found, at = [], 0  # some words are unknown: they lie between the hits
        for last, payload in [*hits, (len(piece), 0)]:
            start = last - (payload >> 32) - 1
            if start > at:
                found += map(self.payload, filter(None, piece[at:start].split(" ")))
            if payload:
                found.append(payload)
            at = last
        return np.array(found, np.int64)


@lru_cache(maxsize=1)
def shift_tables() -> np.ndarray:
    """[b, i, v]: what byte i of a checksum, of value v, becomes when 2^b zero bytes follow."""
    after_one = np.array([zlib.crc32(bytes([v])) ^ zlib.crc32(b"\0") for v in range(256)], np.uint32)
    value = np.arange(256, dtype=np.uint32)
    tables = [np.stack([after_one, *(value << np.uint32(8 * i) >> np.uint32(8) for i in (1, 2, 3))])]
    for _ in range(31):
        tables.append(shift(tables[-1], tables[-1]))
    return np.stack(tables)


def shift(checksums: np.ndarray, table: np.ndarray) -> np.ndarray:
    c = checksums
    return table[0][c & 255] ^ table[1][c >> 8 & 255] ^ table[2][c >> 16 & 255] ^ table[3][c >> 24]


def append(checksums: np.ndarray, more: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined byte strings each, from those of both and the length of the second."""
    shifted = checksums
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        shifted = np.where(lengths >> bit & 1, shift(shifted, shift_tables()[bit]), shifted)
    return shifted ^ more


def feature_buckets(payloads: np.ndarray, run_words: int, buckets: int) -> np.ndarray:
    """Buckets of all runs of one to `run_words` adjacent words, joined by one space."""
    words, lengths = (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32
    spaced = append(np.full(len(words), zlib.crc32(b" "), np.uint32), words, lengths)
    found, run = [words], words
    for n in range(1, min(run_words, len(words))):
        run = append(run[:-1], spaced[n:], lengths[n:] + 1)
        found.append(run)
    return np.concatenate(found) % np.uint32(buckets)


def scanned(batches: Iterator[pa.RecordBatch], column: int, run_words: int, buckets: int):
    """(batch, number of words and buckets of the features per text), from one dictionary per task."""
    words = WordDictionary()
    for batch in batches:
        texts = [text or "" for text in batch.column(column).to_pylist()]
        if words.known is None:
            words.learn(texts)
        payloads = map(words.payloads, texts)
        yield batch, ((len(p), feature_buckets(p, run_words, buckets)) for p in payloads)


def bucket_counts(texts: DataFrame, text_col: str = "text", run_words: int = 2, buckets: int = 10_000) -> DataFrame:
    """(bucket, features): how many features of all texts fall into each bucket; empty buckets are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, documents in scanned(batches, 0, run_words, buckets):
            for _, found in documents:
                total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "features"])

    return (texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, features long")
            .groupBy("bucket").agg(F.sum("features").alias("features")))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = 10_000) -> DataFrame:
    """(bucket, gain) for every bucket: 1000 times the log ratio of its smoothed shares in target and corpus, floored."""
    both = (corpus.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
            .join(corpus.withColumnRenamed("features", "s"), "bucket", "left")
            .join(target.withColumnRenamed("features", "t"), "bucket", "left").fillna(0, ["s", "t"]))
    total = lambda column: F.sum(column).over(Window.partitionBy()).cast("double")
    ratio = (F.col("t") + 1) * (total("s") + buckets) / ((F.col("s") + 1) * (total("t") + buckets))
    return both.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))


def importance_weights(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       run_words: int = 2, buckets: int = 10_000) -> DataFrame:
    """(id, n_words, n_features, weight) per document of the corpus `docs`.

    `weight` is the floored mean gain of the document's features, 0 without
    any. Null texts count as empty; repeated rows are weighed, and counted in
    the corpus, like any other. The gains, one number per bucket, are all that
    passes through the driver program.
    """
    counts = [bucket_counts(texts, text_col, run_words, buckets) for texts in (docs, target)]
    rows = bucket_gains(*counts, buckets).collect()
    gains = np.zeros(buckets, np.int64)
    gains[[r.bucket for r in rows]] = [r.gain for r in rows]
    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, documents in scanned(batches, 1, run_words, buckets):
            made = [(n, len(found), int(gains[found].sum()) // max(len(found), 1)) for n, found in documents]
            columns = np.array(made, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["id", "n_words", "n_features", "weight"])

    kind = table.schema["id"].dataType.simpleString()
    return (table.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
            .withColumnRenamed("id", id_col))


def gumbel_noise(key: Column) -> Column:
    """1000 times a Gumbel variate, floored, from a hash of `key`; the same key always gives the same."""
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def draw(weighted: DataFrame, percent: int, id_col: str = "doc_id", least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Add `score` and `rank`: the place (from 1) of each drawn document, null for the others.

    Of the documents with at least `least_words` words, `percent` in a hundred
    are drawn, by highest score, then smallest id. Nobody sorts the whole
    table: scores are whole numbers within a narrow range, so a document's
    rank is the number of documents with higher scores, from a small table,
    plus its place among its equals. The noise spreads documents of like
    weight over thousands of scores.
    """
    key = F.concat_ws(":", F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    scored = (weighted.withColumn("score", F.col("weight") + gumbel_noise(key))
              .withColumn("able", F.col("n_words") >= least_words).checkpoint())
    by_score = scored.filter("able").groupBy("score").agg(F.count(F.lit(1)).alias("equals"))
    all_scores = Window.orderBy(F.desc("score"))
    above = by_score.select("score", F.lit(True).alias("able"), F.floor(percent * F.sum("equals").over(Window.partitionBy()) / 100)
                            .alias("wanted"), (F.sum("equals").over(all_scores) - F.col("equals")).alias("above"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("able", "score").orderBy(F.asc_nulls_last(id_col)))
    return (scored.join(F.broadcast(above), ["able", "score"], "left").withColumn("place", place)
            .withColumn("rank", F.when(F.col("place") <= F.col("wanted"), F.col("place")).cast("long"))
            .drop("able", "wanted", "above", "place"))
