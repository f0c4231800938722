"""Document quality classifier on supervised subword embeddings.

Words, word pairs and character n-grams are hashed into a table of learned
vectors. A document is the average of its vectors; a softmax layer turns that
into the probability of the good class. Training is stochastic gradient
descent in numpy over a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BITS = 17
PRIME = np.uint32(16777619)
SPREAD = np.uint32(2654435761)
POWERS = np.cumprod(np.full(256, PRIME, np.uint32), dtype=np.uint32)
REPEATED = np.uint32(0x5BD1E995)


def features(text: str, grams: tuple[int, ...] = (2, 3, 4)) -> np.ndarray:
    """Buckets of a text's words, word pairs and character n-grams (over UTF-8 bytes), repeats included.

    A word followed by itself counts as one shared pair feature, so that
    repetition is recognised whatever the word.
    """
    raw = np.frombuffer(b" " + text.encode() + b" ", np.uint8)
    code = raw.astype(np.uint32) + np.uint32(1)
    found, rolling = [], code
    for n in range(2, max(grams) + 1):
        rolling = rolling[:-1] * PRIME + code[n - 1:]
        if n in grams:
            found.append(rolling + np.uint32(n))
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(starts):
        place = np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(raw)]])))
        words = np.add.reduceat(np.where(space, np.uint32(0), code * POWERS[place % 256]), starts, dtype=np.uint32)
        pairs = np.where(words[1:] == words[:-1], REPEATED, words[:-1] * PRIME + (words[1:] ^ SPREAD))
        found += [words, pairs]
    return (np.concatenate(found) * SPREAD) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class QualityModel:
    """What each feature bucket adds to the log-odds of the good class, and the bias.

    The vectors enter the softmax only through their average, so for scoring
    each collapses to one number.
    """

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        odds = self.bias + float(self.weights[features(text)].mean())
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 16, epochs: int = 4,
          rate: float = 1.0, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax layer on (buckets, shares, label) examples; buckets of an example are distinct."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            buckets, shares, label = examples[i]
            pace = rate * (1 - done / steps)
            rows = vectors[buckets]
            text = shares @ rows
            odds = text @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            vectors[buckets] = rows - (pace * shares * len(shares) ** 0.5)[:, None] * (layer @ error)
            layer -= pace * np.outer(text, error)
            bias -= pace * 0.1 * error
            done += 1
    side = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ side).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality", sample: int = 2500) -> QualityModel:
    """Learn quality from at most `sample` labelled documents, whole texts, chosen by a hash of their id.

    `labels` has `id_col` and a 0/1 `label_col`; rows with a null in either are
    ignored, and of several labels for one id the largest counts. `may_learn`
    is a condition on the id column that limits what is learned from. Without
    any usable label every document scores one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    if may_learn is not None:
        known = known.filter(may_learn)
    chosen = (known.groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "id").select("id", "text", "label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                buckets, times = np.unique(features(text.as_py()), return_counts=True)
                rows.append((buckets.astype("<u4").tobytes(), (times / times.sum()).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)), batch.column(2)],
                ["id", "buckets", "shares", "label"])

    schema = T.StructType([texts.schema["id"], T.StructField("buckets", T.BinaryType()),
                           T.StructField("shares", T.BinaryType()), T.StructField("label", T.IntegerType())])
    found = sorted(texts.mapInArrow(count, schema).collect())
    return train([(np.frombuffer(r.buckets, "<u4"), np.frombuffer(r.shares, "<f4"), int(r.label > 0)) for r in found])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row: the probability, from 0 to 1, that the whole text is of good quality.

    A null text is scored as an empty one.
    """
    table = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField(id_col, table.schema["id"].dataType), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], schema.names)

    return table.mapInArrow(score, schema)
