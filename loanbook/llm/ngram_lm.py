"""Interpolated modified Kneser-Ney language model over word pairs.

Counting runs in two shuffles. Each task reduces its word pairs to sorted
arrays of distinct pairs with counts and sends one block per shard of the first
word; a shard then knows all followers of its words. What it counted of the
followers goes to the shards of those words. Every shard stores its part of the
model as sorted arrays of 64-bit hashes in a shared folder. Scoring tasks
memory-map these, so a model larger than a worker's memory can be used and
nothing passes through the driver program but a few totals per shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.arrays import map_array, write_array

START, END = (np.uint64(xxhash.xxh64_intdigest(mark)) for mark in (b"\nstart", b"\nend"))  # no word has white space
PREFIX = np.uint64(40)
PAIRS_AT_ONCE = 4_000_000
CHARS_AT_ONCE = 5_000_000


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, A-Z lower-cased, followed by the end mark."""
    words = text.encode().lower().split()
    hashes = np.empty(len(words) + 1, np.uint64)
    hashes[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    hashes[-1] = END
    return hashes


def before(hashes: np.ndarray) -> np.ndarray:
    return np.concatenate([[START], hashes[:-1]])


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of the hash's upper 24 bits."""
    return (((hashes >> PREFIX) * np.uint64(shards)) >> np.uint64(24)).astype(np.int64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash per pair of words that sorts into the shard of the first."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xD6E8FEB86659FD93)
    return (first >> PREFIX << PREFIX) | (mixed >> np.uint64(24))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Positions where a run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def summed(order: np.ndarray, keys: list[np.ndarray], values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order, with their values added up."""
    keys, values = [k[order] for k in keys], values[order]
    new = np.zeros(len(values), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    at = np.flatnonzero(new)
    return [k[at] for k in keys], np.add.reduceat(values, at) if len(at) else values


def blocks(kind: str, first: np.ndarray, second: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row per shard of `first`, which is sorted; runs of equal first hashes are stored once."""
    edges = np.searchsorted(shard_of(first, shards), np.arange(shards + 1))
    rows = []
    for shard in np.flatnonzero(np.diff(edges)):
        part = slice(edges[shard], edges[shard + 1])
        starts = run_starts(first[part])
        runs = np.diff(np.append(starts, edges[shard + 1] - edges[shard]))
        rows.append((int(shard), kind, first[part][starts].tobytes(), runs.astype("<u4").tobytes(),
                     second[part].tobytes(), counts[part].astype("<u4").tobytes()))
    return as_batch(rows)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.string(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], COLUMNS)


COLUMNS = ["shard", "kind", "first", "runs", "second", "counts"]
BLOCK = "shard int, kind string, first binary, runs binary, second binary, counts binary"


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Rows of each shard, from rows sorted by shard, without holding them."""
    return groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("shard"))


def numbers(row: dict, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(row[column], kind)


def added_up(parts: Iterable[tuple[list[np.ndarray], np.ndarray]], n_keys: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys of all (keys, values) parts in order, with their values added up.

    Parts are merged as they come, so memory follows the number of distinct
    keys, however many tasks counted them.
    """
    held, size, distinct = [([np.empty(0, np.uint64)] * n_keys, np.empty(0, np.int64))], 0, 0

    def merged() -> tuple[list[np.ndarray], np.ndarray]:
        keys = [np.concatenate(column) for column in zip(*(k for k, _ in held))]
        return summed(np.lexsort(keys[::-1]), keys, np.concatenate([values for _, values in held]))

    for part in parts:
        held.append(part)
        size += len(part[1])
        if size > 2 * distinct + PAIRS_AT_ONCE:
            held = [merged()]
            size = distinct = len(held[0][1])
    return merged()


def count_of_counts(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, how many there are, and their sum."""
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)] + [len(counts), int(counts.sum())]


def discounts(counts: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
    n = [max(c, 1) for c in counts[:4]]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) for k in (1, 2, 3)])


@dataclass
class NgramModel:
    """Where the arrays are, and the totals that turn counts into probabilities."""

    folder: str
    shards: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int
    follower_pairs: int
    spare: float

    def open(self) -> NgramReader:
        return NgramReader(self)


class Lookup:
    """Sorted hash arrays of all shards, mapped when first needed."""

    def __init__(self, model: NgramModel, name: str):
        self.model, self.name, self.open = model, name, {}

    def find(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Stored values of each key; zeros where a key is unknown."""
        edges = np.searchsorted(shard_of(sorted_keys, self.model.shards), np.arange(self.model.shards + 1))
        found = None
        for shard in np.flatnonzero(np.diff(edges)):
            if shard not in self.open:
                self.open[shard] = [map_array(self.model.folder, f"{self.name}-{part}-{shard:05d}.npy")
                                    for part in ("hashes", "values")]
            hashes, values = self.open[shard]
            part = slice(edges[shard], edges[shard + 1])
            if found is None:
                found = np.zeros((len(sorted_keys), *values.shape[1:]), np.int64)
            if len(hashes):
                at = np.minimum(np.searchsorted(hashes, sorted_keys[part]), len(hashes) - 1)
                hit = hashes[at] == sorted_keys[part]
                found[part][hit] = values[at[hit]]
        return found


class NgramReader:
    """Looks up and scores many texts at once."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.contexts, self.followers, self.pairs = (Lookup(model, name) for name in ("contexts", "followers", "pairs"))

    def score(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, add-one unigram log10 probability, model log10 probability."""
        m = self.model
        hashes = [word_hashes(t) for t in texts]
        starts = np.cumsum([0] + [len(h) for h in hashes[:-1]])
        first, second = np.concatenate([before(h) for h in hashes]), np.concatenate(hashes)
        words, place = np.unique(np.concatenate([first, second]), return_inverse=True)
        of_first, of_second = place[:len(first)], place[len(first):]
        context, following = self.contexts.find(words), self.followers.find(words)
        keys, at = np.unique(pair_keys(first, second), return_inverse=True)
        together = self.pairs.find(keys)[at]

        counts = context[:, 0].copy()
        counts[words == END] = m.n_texts
        base = np.log10((counts + 1) / (m.n_tokens + m.n_distinct + 1))[of_second]
        discounted = following - m.word_discounts[np.minimum(following, 3)]
        alone = (np.maximum(discounted, 0) / max(m.follower_pairs, 1) + m.spare / (m.n_distinct + 1))[of_second]
        total = np.maximum(context[:, 0], 1)
        left = np.where(context[:, 0] > 0, context[:, 1:] @ m.pair_discounts[1:] / total, 1)[of_first]
        likely = np.maximum(together - m.pair_discounts[np.minimum(together, 3)], 0) / total[of_first] + left * alone
        add = lambda values: np.add.reduceat(values, starts)
        return (np.array([len(h) for h in hashes]), add((counts[of_second] > 0).astype(np.int64)), add(base),
                add(np.log10(likely)))


def fit_ngram_model(docs: DataFrame, folder: str, text_col: str = "text") -> NgramModel:
    """Learn from every row of `docs`, whole texts, and store the model's arrays in `folder`.

    `folder` must be new and reachable from all executors. There are as many
    shards as shuffle partitions, so that setting should grow with the corpus.
    A null text counts as empty, which still has an end mark.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            first, second = np.concatenate([before(h) for h in held]), np.concatenate(held)
            held.clear()
            (first, second), counts = summed(np.lexsort((second, first)), [first, second], np.ones(len(first), np.int64))
            return blocks("pairs", first, second, counts, shards)

        size = 0
        for batch in batches:
            for text in batch.column(0):
                held.append(word_hashes(text.as_py()))
                size += len(held[-1])
                if size >= PAIRS_AT_ONCE:
                    yield counted()
                    size = 0
        if held:
            yield counted()

    def count_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in by_shard(batches):
            (first, second), counts = added_up((
                ([np.repeat(numbers(r, "first", "<u8"), numbers(r, "runs", "<u4")), numbers(r, "second", "<u8")],
                 numbers(r, "counts", "<u4").astype(np.int64)) for r in rows), n_keys=2)
            starts = run_starts(first)
            per_word = np.stack([np.add.reduceat(c, starts) if len(c) else c for c in (
                counts, *((counts == n).astype(np.int64) for n in (1, 2)), (counts > 2).astype(np.int64))], axis=1)
            write_array(folder, f"contexts-hashes-{shard:05d}.npy", first[starts])
            write_array(folder, f"contexts-values-{shard:05d}.npy", per_word)
            keys = pair_keys(first, second)
            order = np.argsort(keys)
            write_array(folder, f"pairs-hashes-{shard:05d}.npy", keys[order])
            write_array(folder, f"pairs-values-{shard:05d}.npy", counts[order].astype(np.uint32))
            texts = int(per_word[first[starts] == START, 0].sum())
            yield as_batch([(shard, "pair totals", None, None, None, np.array(
                [*count_of_counts(counts), len(starts), texts], "<i8").tobytes())])
            followers, contexts = np.unique(second, return_counts=True)
            yield blocks("followers", followers, np.empty((len(followers), 0), np.uint8), contexts, shards)

    def store_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in by_shard(batches):
            passed_on = []

            def followers_of(rows: Iterator[dict]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
                for r in rows:
                    if r["kind"] == "followers":
                        yield [numbers(r, "first", "<u8")], numbers(r, "counts", "<u4").astype(np.int64)
                    else:
                        passed_on.append(tuple(r[c] for c in COLUMNS))

            (words,), counts = added_up(followers_of(rows), n_keys=1)
            write_array(folder, f"followers-hashes-{shard:05d}.npy", words)
            write_array(folder, f"followers-values-{shard:05d}.npy", counts.astype(np.uint32))
            yield as_batch([*passed_on, (shard, "word totals", None, None, None,
                                         np.array(count_of_counts(counts), "<i8").tobytes())])

    deal = lambda df: df.repartition(shards, "shard").sortWithinPartitions("shard")
    every = docs.sparkSession.range(shards).select(
        F.col("id").cast("int").alias("shard"), F.lit("none").alias("kind"), *(F.lit("").cast("binary").alias(c) for c in COLUMNS[2:]))
    pairs = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(count_pairs, BLOCK)
    followers = deal(pairs.unionByName(every)).mapInArrow(count_followers, BLOCK)
    totals = deal(followers).mapInArrow(store_followers, BLOCK).select("kind", "counts").collect()
    add = lambda kind: sum((np.frombuffer(r.counts, "<i8") for r in totals if r.kind == kind), np.zeros(8, np.int64))
    of_pairs = add("pair totals")
    of_words = sum((np.frombuffer(r.counts, "<i8") for r in totals if r.kind == "word totals"), np.zeros(6, np.int64))
    word_discounts = discounts(list(of_words))
    more = int(of_words[4] - of_words[0] - of_words[1])
    spare = (word_discounts[1:] @ [of_words[0], of_words[1], more]) / max(int(of_words[5]), 1) if of_words[4] else 1.0
    return NgramModel(folder, shards, discounts(list(of_pairs)), word_discounts, int(of_pairs[7]), int(of_pairs[5]),
                      int(of_words[4]), int(of_words[5]), float(spare))


def texts_at_once(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text (column 1), a longer text in a batch of its own."""
    for batch in batches:
        size, start = 0, 0
        for row, length in enumerate(pc.binary_length(batch.column(1)).to_pylist()):
            if size and size + length > most:
                yield batch.slice(start, row - start)
                size, start = 0, row
            size += length
        if start < len(batch):
            yield batch.slice(start)


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row's whole text; a null text counts as empty, which is the end mark alone.

    Columns: id, `n_tokens` (words and the end mark), `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (log10 probability under add-one
    unigrams), `score` (under this model) and `perplexity` (per token).
    """
    table = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField(id_col, table.schema["id"].dataType)] +
                          [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")] +
                          [T.StructField(c, T.DoubleType()) for c in ("base_score", "score", "perplexity")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = model.open()
        for batch in texts_at_once(batches, CHARS_AT_ONCE):
            tokens, known, base, likely = reader.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens), pa.array(known), pa.array(np.full(len(tokens), model.n_tokens)),
                 pa.array(base), pa.array(likely), pa.array(10 ** np.minimum(-likely / tokens, 300))], schema.names)

    return table.mapInArrow(score, schema)
