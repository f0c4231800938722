"""Language identification by rank-order n-gram profiles.

A language's profile is the ranking of its most frequent letter n-grams. A
document is ranked the same way and goes to the language whose ranking is
nearest in out-of-place distance: how many places each of its n-grams is away
from where the profile has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = 32
LONGEST = 3


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of a text's lower-cased words and their counts.

    Everything between words counts as one space. An n-gram is an integer of 21
    bits per code point. Texts without letters have none.
    """
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    code = np.where(letters()[code], code, SPACE)
    code = np.concatenate([[SPACE], code, [SPACE]])
    code = code[np.append(True, (code[1:] != SPACE) | (code[:-1] != SPACE))]
    if len(code) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, rolling = [code[code != SPACE]], code
    for n in range(2, LONGEST + 1):
        rolling = (rolling[:-1] << 21) | code[n - 1:]
        grams.append(rolling)
    return np.unique(np.concatenate(grams), return_counts=True)


def ranking(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent n-grams, most frequent first, ties by n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def fit_profiles(docs: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", size: int = 300, sample: int = 2000) -> dict[str, list[int]]:
    """Profile of each language: its `size` most frequent n-grams in order.

    Learns from the whole texts of at most `sample` documents per language,
    chosen by a hash of their id, among rows with a language for which
    `may_learn` (a condition on the table's columns) holds. Counts per
    slice of the hash (4096 per language) tell which slices the sample needs;
    only their ids are ranked. The chosen ids are broadcast: at most `sample`
    per language.
    """
    known = docs.filter(may_learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    ids = (known.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id")).distinct()
           .withColumn("turn", F.xxhash64("id")).withColumn("slice", F.shiftrightunsigned("turn", 52)))
    earlier = Window.partitionBy("lang").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    needed = (ids.groupBy("lang", "slice").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .filter(F.col("before") < sample).select("lang", "slice"))
    order = Window.partitionBy("lang").orderBy("slice", "turn", "id")
    chosen = (ids.join(F.broadcast(needed), ["lang", "slice"])
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= sample).select("lang", "id"))
    texts = (known.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), ["lang", "id"]).select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, counts = gram_counts(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                    ["lang", "gram", "n"])

    totals = (texts.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Language profiles laid out for looking up many n-grams at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.size, self.languages = size, sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        for row, lang in zip(self.ranks, self.languages):
            row[np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(self, text: str) -> tuple[str, float]:
        grams = ranking(*gram_counts(text), self.size)
        if not len(grams) or not self.languages:
            return "und", 0.0
        at = np.searchsorted(self.grams, grams)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != grams] = len(self.grams)
        ranks = self.ranks[:, at]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(grams)))).sum(1)
        best = int(away.argmin())
        return self.languages[best], 1 - float(away[best]) / (self.size * len(grams))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id",
                       text_col: str = "text", size: int = 300) -> DataFrame:
    """(id, lang_pred, score) for every row, from the whole text alone.

    `score` is 1 minus the out-of-place distance as a share of the largest
    possible. Null texts and texts without a letter are `und` with score 0, as
    is every text when there are no profiles. Equal distances go to the
    language first in alphabetical order.
    """
    table = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField(id_col, table.schema["id"].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles, size)
        for batch in batches:
            found = [known.nearest(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], schema.names)

    return table.mapInArrow(identify, schema)
