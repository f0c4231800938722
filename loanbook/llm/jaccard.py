"""Documents linked by the exact Jaccard similarity of their word n-grams, with a grouped prefix join.

Each text becomes a set of hashed n-grams. With all sets sorted in one order,
two similar ones must share an n-gram near their beginnings, so only those
prefixes are compared. The order puts rare n-grams first, which keeps passages
that many documents quote out of the prefixes. How rare an n-gram is need only
be known for the part of a set with the smallest hashes, its region: similar
sets share several n-grams there, so most n-grams of the corpus are never moved.

Sets of one size with one prefix form a group, and groups that share a prefix
n-gram are candidates. First every group meets, for each n-gram, the one set
most like all others, which joins a crowd of near copies at a cost in
proportion to its size. Sets still apart from a crowd then meet its hub, the set with most links. Only sets
that are not connected after that are paired, filtered by size and by a small
sketch that never rules out a similar pair, and verified. This finds the same
components as all pairs would.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components, dealt_anew
from loanbook.llm.words import word_lists
from loanbook.sources.workspace import checkpoint_root


class WordHashes(dict):
    """64-bit hashes of words, kept for reuse; emptied at `limit` words, which bounds its memory."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of `words` words; a shorter text is one run, one without words has none."""
    own = [np.fromiter(map(hashes.__getitem__, part), np.uint64, len(part)) for part in word_lists(text, lower=True)]
    own = np.concatenate(own) if own else np.empty(0, np.uint64)
    if not len(own):
        return own.view(np.int64)
    words = min(words, len(own))
    run = np.full(len(own) - words + 1, words, np.uint64)
    for n in range(words):
        run = (run ^ own[n:n + len(run)]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(32)
    return np.unique(run.view(np.int64))


SKETCH = ["s0", "s1", "s2", "s3"]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Four longs with a bit per remainder of the hashes, set where an odd number of them leave it.

    Sketches of two sets differ in no more bits than the sets in members.
    """
    odd = np.bincount(shingles & 255, minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, n, set, sketch, shingles) per row.

    Equal sets have equal `set` numbers, and a task gives each one's shingles once.
    """
    table = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kinds = [*[pa.int64()] * 6, pa.list_(pa.int64())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, given = WordHashes(), set()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(start, 1000), []
                for text in part.column(1):
                    shingles = shingle_hashes(text.as_py(), words, hashes)
                    number = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None
                    rows.append((len(shingles), number, *parity_sketch(shingles), None if number in given else shingles))
                    given.add(number)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows), kinds)],
                                                 ["id", "n", "set", *SKETCH, "shingles"])

    kind = table.schema["id"].dataType.simpleString()
    read_sets = table.mapInArrow(read, f"id {kind}, n long, set long, {' long, '.join(SKETCH)} long, shingles array<long>")
    return read_sets.withColumn("sketch", F.struct(*SKETCH)).drop(*SKETCH)


class Similarity:
    """What follows from two sets sharing at least `percent` in a hundred of the n-grams that either has."""

    def __init__(self, percent: int):
        self.percent = percent

    def needed(self, n: Column) -> Column:
        """Least size of a set similar to one of n, and least number of n-grams shared with it."""
        return F.floor((n * self.percent + 99) / 100)

    def spare(self, n: Column) -> Column:
        """N-grams that two similar sets share within their regions, at least, if the smaller has n."""
        return F.greatest(F.floor(n / 10), F.lit(1))

    def region(self, n: Column) -> Column:
        return n - self.needed(n) + self.spare(n)

    def prefix(self, n: Column) -> Column:
        """Length of the prefix of a region, of which similar sets share at least one n-gram."""
        return self.region(n) - self.spare(self.needed(n)) + 1

    def shared(self, both: Column) -> Column:
        """Least number of n-grams that similar sets of `both` n-grams together share."""
        return F.floor((both * self.percent + 99 + self.percent) / (100 + self.percent))

    def reached(self, shared: Column, both: Column) -> Column:
        """Whether sets of `both` n-grams together that share `shared` are similar."""
        return (100 + self.percent) * shared >= self.percent * both

    def possible(self, one: str, two: str) -> Column:
        """Whether two sets can be similar by their sizes and sketches, given as structs."""
        differing = sum(F.bit_count(F.col(f"{one}.sketch.{s}").bitwiseXOR(F.col(f"{two}.sketch.{s}"))) for s in SKETCH)
        sizes = F.col(f"{one}.n"), F.col(f"{two}.n")
        both = sizes[0] + sizes[1]
        return (F.least(*sizes) >= self.needed(F.greatest(*sizes))) & self.reached((both - differing) / 2, both)


def stored(table: DataFrame, path: str) -> DataFrame:
    """The table written and read back: Spark then knows its size, and broadcasts it only if that is small."""
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def broadcast_if_small(numbers: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A stored column of numbers, to be broadcast if it has at most `most` of them; the join is the same either way."""
    return F.broadcast(numbers) if numbers.count() <= most else numbers


def rare_prefixes(sets: DataFrame, similar: Similarity, folder: str) -> DataFrame:
    """(set, alone, prefix): the n-grams of each set's prefix that other sets have too; sets without any are left out.

    `sets` has the `region` of each set, null in rows that repeat one. `alone` counts the n-grams of a set's region that no other set has.
    """
    entries = sets.select("set", "n", F.explode("region").alias("gram"))
    shared = stored(entries.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1"), f"{folder}/shared")
    n, grams = F.col("n"), F.col("grams")
    alone = similar.region(n) - F.size(grams)  # these come first in the prefix
    left = similar.prefix(n) - alone
    return (entries.join(shared, "gram").groupBy("set", "n").agg(F.collect_set(F.struct("sets", "gram")).alias("grams"))
            .filter(left > 0)
            .select("set", alone.alias("alone"), F.slice(F.sort_array("grams"), F.lit(1), left.cast("int"))["gram"].alias("prefix")))


def verified(pairs: DataFrame, whole: DataFrame, similar: Similarity) -> DataFrame:
    """(a, b, differing) for the pairs (a, b) of set numbers whose whole sets are similar."""
    both = (pairs.join(whole.select(F.col("set").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(whole.select(F.col("set").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("shared"), (F.size("of_a") + F.size("of_b")).alias("both")))
    return (both.filter(similar.reached(F.col("shared"), F.col("both")))
            .select("a", "b", (F.col("both") - 2 * F.col("shared")).alias("differing")))


def narrowed(placed: DataFrame, whole: DataFrame, similar: Similarity, folder: str) -> DataFrame:
    """`placed` with prefixes that only serve to find similar sets of other components; sets that cannot have any are left out.

    Sets of different components share only n-grams that several components
    have. A set with too few of these is like none outside its own, and the
    rarest of them, taken from the whole set, are its new prefix.
    """
    several = (F.min("component") < F.max("component")).alias("several")
    lists = placed.select("set", "component", "one.n", F.explode("prefix").alias("gram"))
    met = lists.groupBy("gram").agg(several, F.min("n").alias("least")).filter("several").select(dealt_anew("gram"), "least")
    partners = lists.select("set", "gram").join(met, "gram").groupBy("set").agg(F.min("least").alias("least"))
    live = stored(placed.drop("prefix").join(partners, "set"), f"{folder}/live")
    grams = (whole.select("set", "shingles").join(live.select("set", "component"), "set")
             .select("set", "component", F.explode("shingles").alias("gram")))
    spread = stored(grams.groupBy("gram").agg(several, F.count(F.lit(1)).alias("sets")).filter("several").drop("several"), f"{folder}/spread")
    n = F.col("one.n")
    left = F.size("grams") - similar.shared(n + F.greatest("least", similar.needed(n))) + 1
    return stored(grams.select("set", "gram").join(spread, "gram").groupBy("set").agg(F.collect_list(F.struct("sets", "gram")).alias("grams"))
                  .join(live, "set").filter(left > 0)
                  .select("set", "one", "component", F.slice(F.sort_array("grams"), F.lit(1), left.cast("int"))["gram"].alias("prefix")),
                  f"{folder}/placed")


def main_components(lists: DataFrame) -> DataFrame:
    """(gram, main) for the n-grams that several components have; `main` is the one with most rows in `lists`."""
    return (lists.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("gram").agg(F.max(F.struct("rows", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
            .filter("parts > 1").drop("parts"))


def set_links(sets: DataFrame, full: DataFrame, similar: Similarity, folder: str) -> DataFrame:
    """Links (a, b) that connect exactly the sets which chains of similar ones connect.

    `sets` has the region of each set, `full` all its shingles.
    """
    prefixes = stored(rare_prefixes(sets, similar, folder), f"{folder}/prefixes")
    wanted = stored(prefixes.select("set"), f"{folder}/wanted")
    whole = stored(full.filter("shingles is not null").join(broadcast_if_small(wanted), "set", "left_semi").dropDuplicates(["set"])
                   .select("set", "n", "sketch", "shingles"), f"{folder}/whole")
    members = stored(prefixes.join(whole.drop("shingles"), "set").select(
        "set", "alone", "prefix", F.struct("n", "sketch").alias("one"), F.xxhash64("n", "prefix").alias("group")), f"{folder}/members")

    def close(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of sets that can be similar."""
        one = members.select(F.col("set").alias("a"), "one")
        return (pairs.filter("a <> b").join(one, "a").join(one.withColumnsRenamed({"a": "b", "one": "two"}), "b")
                .filter(similar.possible("one", "two")).select("a", "b"))

    # The set with the fewest n-grams of its own is among those most like all others of a crowd. Whatever met it then
    # meets the set that is closest to it, which is often closer still to the middle of the crowd.
    groups = members.groupBy("group").agg(F.min(F.struct("alone", "set")).alias("head"), F.first("prefix").alias("prefix"))
    lists = groups.select("head", F.explode("prefix").alias("gram"))
    heads = lists.groupBy("gram").agg(F.min("head")["set"].alias("b"), F.count(F.lit(1)).alias("groups")).filter("groups > 1")
    met = (lists.join(heads, "gram").select(F.col("head.set").alias("a"), "b")
           .unionByName(members.join(groups, "group").select(F.col("set").alias("a"), F.col("head.set").alias("b")))
           .distinct().checkpoint())
    first = verified(close(met), whole, similar).checkpoint()
    closest = first.groupBy("b").agg(F.min(F.struct("differing", "a"))["a"].alias("closer"))
    second = met.join(closest, "b").select("a", F.col("closer").alias("b")).distinct()
    near = first.unionByName(verified(close(second), whole, similar)).select("a", "b").checkpoint()

    joined = connected_components(near).select(F.col("node").alias("set"), "component").checkpoint()
    placed = stored(members.join(joined, "set", "left").select("set", "one", F.coalesce("component", "set").alias("component"), "prefix"),
                    f"{folder}/placed")
    placed = narrowed(placed, whole, similar, f"{folder}/first")

    # A set of a crowd may not have met one like it so far. It now meets the hub of the largest component it shares an n-gram
    # with, the set with most links there, so it need not be compared with the whole crowd.
    hubs = (near.groupBy(F.col("b").alias("set")).agg(F.count(F.lit(1)).alias("links")).join(joined, "set")
            .groupBy(F.col("component").alias("main")).agg(F.max(F.struct("links", "set"))["set"].alias("hub")))
    lists = placed.select("set", "component", F.explode("prefix").alias("gram"))
    met = (lists.join(main_components(lists), "gram").filter("component <> main").select("set", "main").distinct()
           .join(hubs, "main", "left").select(F.col("set").alias("a"), F.coalesce("hub", "main").alias("b")))
    found = verified(close(met), whole, similar).select("a", "b").checkpoint()
    label = members.select("set").join(joined, "set", "left").select("set", F.coalesce("component", "set").alias("component"))
    merged = connected_components(found.join(label.toDF("a", "one"), "a").join(label.toDF("b", "two"), "b")
                                  .select(F.col("one").alias("a"), F.col("two").alias("b")))
    placed = stored(placed.join(merged.toDF("component", "joined"), "component", "left")
                    .withColumn("component", F.coalesce("joined", "component")).drop("joined"), f"{folder}/joined")
    # Without the sets left out at first, components share fewer n-grams, so a second look leaves out more.
    placed = narrowed(placed, whole, similar, f"{folder}/second")

    lists = placed.select("set", "one", "component", F.explode("prefix").alias("gram"))
    apart = stored(lists.join(main_components(lists), "gram"), f"{folder}/apart")
    other = apart.select("gram", F.col("set").alias("other"), F.col("component").alias("elsewhere"), F.col("one").alias("two"))
    rest = (apart.filter("component <> main").join(other, "gram").filter("component <> elsewhere").filter(similar.possible("one", "two"))
            .select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct())
    return (joined.toDF("a", "b").unionByName(found)
            .unionByName(verified(rest, whole, similar).select("a", "b")))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """One row per document: its id, `n_shingles` and `component_id`.

    Words are separated by ASCII white space and A-Z counts as small letters. A
    document's set holds its distinct runs of `words` words, or its only run if
    it has fewer. Documents are linked when the n-grams they share are at least
    `percent` in a hundred of those either has. `component_id` is the smallest
    id reachable over such links, the document's own included. Texts that are
    null or have no words are linked with nothing. Repeated rows are linked
    with each other; a component whose ids are all null has a null
    component_id. An empty table gives no rows.
    """
    folder = f"{checkpoint_root(docs.sparkSession)}/shingles-{uuid.uuid4().hex[:12]}"
    similar = Similarity(percent)
    # All n-grams take more room than the texts. Only regions are stored; the few whole sets needed are read from the texts again.
    full = shingle_sets(docs, id_col, text_col, words)
    region = F.slice("shingles", F.lit(1), similar.region(F.col("n")).cast("int"))
    sets = stored(full.select("id", "n", "set", region.alias("region")), f"{folder}/sets")
    components = connected_components(set_links(sets, full, similar, folder))
    distinct = (sets.filter("n > 0").groupBy("set").agg(F.min("id").alias("least_id"))
                .join(components.withColumnRenamed("node", "set"), "set", "left")
                .withColumn("component", F.coalesce("component", "set")).checkpoint())
    least = (distinct.groupBy("component").agg(F.min("least_id").alias("component_id"))
             .select(dealt_anew("component"), "component_id"))
    answers = distinct.join(least, "component").select("set", "component_id")
    return (sets.select("id", "n", "set").join(answers, "set", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")))
