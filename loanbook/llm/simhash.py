"""Near-duplicate detection with SimHash fingerprints and a binary-trie self-join.

Fingerprints that differ in few bits are found by walking pairs of trie nodes
downwards together, adding up the differing bits and dropping a pair once the
budget is spent. To spread the walk over a cluster, the 64 bits are cut into
`budget + 2` blocks: two fingerprints within the budget agree in at least two
blocks, so it suffices to walk, for each choice of two blocks, the subtries of
fingerprints that agree there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.components import connected_components, dealt_anew

BITS = 64


def fingerprint(text: str, words: int, seed: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words.

    Words are separated by ASCII white space and A-Z is lower-cased. A text of
    fewer words than a shingle is one shingle.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = 4, seed: int = 42) -> DataFrame:
    """(id, fingerprint as long) per row; a null text counts as empty."""
    table = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([table.schema["id"], T.StructField("fingerprint", T.LongType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(t.as_py(), words, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["id", "fingerprint"])

    return table.mapInArrow(sign, schema)


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all positions of linked groups the smallest label among them, in place.

    Every label is a position that bears its own label, before and after.
    """
    while len(a):
        np.minimum.at(labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]


def trie_groups(prints: np.ndarray, starts: np.ndarray, budget: int) -> np.ndarray:
    """Group label (a position) of each fingerprint, linking those within `budget` bits.

    `prints` holds several tries one after the other, each sorted and without
    repeats; `starts` are their first positions. A node is a range of
    positions. Pairs of nodes whose fingerprints already form one group are
    not walked further, so dense groups cost little more than their size.
    """
    labels = np.arange(len(prints))
    trie = np.searchsorted(starts, labels, "right")
    for step in range(1, 9):  # neighbours in sorted order join most dense groups before the walk
        near = (np.bitwise_count(prints[step:] ^ prints[:-step]) <= budget) & (trie[step:] == trie[:-step])
        merge(labels, np.flatnonzero(near), np.flatnonzero(near) + step)
    ends = np.append(starts[1:], len(prints))
    a, a_end, b, b_end, spent = starts, ends, starts, ends, np.zeros(len(starts), np.int64)
    for bit in range(BITS - 1, -2, -1):
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])]) if len(labels) else labels
        one_group = (labels[a] == labels[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        a, a_end, b, b_end, spent = (x[~one_group] for x in (a, a_end, b, b_end, spent))
        small = (a_end - a) * (b_end - b) <= (64 if bit >= 0 else np.inf)
        for part in np.array_split(np.flatnonzero(small), 1 + int(small.sum()) // 50_000):
            width = b_end[part] - b[part]
            sizes = (a_end[part] - a[part]) * width
            which = np.repeat(np.arange(len(part)), sizes)
            step = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            left, right = a[part][which] + step // width[which], b[part][which] + step % width[which]
            near = np.bitwise_count(prints[left] ^ prints[right]) <= budget
            merge(labels, left[near], right[near])
        a, a_end, b, b_end, spent = (x[~small] for x in (a, a_end, b, b_end, spent))
        if not len(a) or bit < 0:
            break
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid, same = a_end - ones[a_end] + ones[a], b_end - ones[b_end] + ones[b], a == b
        children = [(a, a_mid, b, b_mid, spent), (a_mid, a_end, b_mid, b_end, spent), (a, a_mid, b_mid, b_end, spent + 1),
                    tuple(x[~same] for x in (a_mid, a_end, b, b_mid, spent + 1))]
        a, a_end, b, b_end, spent = map(np.concatenate, zip(*children))
        alive = (a < a_end) & (b < b_end) & (spent <= budget)
        a, a_end, b, b_end, spent = (x[alive] for x in (a, a_end, b, b_end, spent))
    return labels


def fingerprint_links(distinct: DataFrame, budget: int = 4, crowd: int = 1_000_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `budget` bits of each other.

    `distinct` has one row per `fingerprint`. Each subtrie yields a star per
    group it finds, never all pairs, so the links number at most one per
    fingerprint and choice of blocks. A subtrie of more than `crowd`
    fingerprints is dealt into parts, and every two parts are walked together,
    about `crowd` fingerprints at a time; so all its pairs still meet, but not
    in one task. Such subtries are few (at most one per `crowd` rows dealt
    out), which bounds the table of them that is broadcast.
    """
    edges = [round(i * BITS / (budget + 2)) for i in range(budget + 3)]
    block = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
             for low, high in zip(edges, edges[1:])]
    choices = [F.struct(F.lit(n).alias("choice"), (F.shiftleft(block[i], 32) + block[j]).alias("agreed"))
               for n, (i, j) in enumerate(combinations(range(budget + 2), 2))]
    nodes = (distinct.select("fingerprint", F.explode(F.array(*choices)).alias("node"))
             .select("node.choice", "node.agreed", "fingerprint"))
    crowded = (nodes.groupBy("choice", "agreed").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > crowd)
               .select("choice", "agreed", F.ceil(2 * F.col("size") / crowd).alias("parts")))
    own, other = F.pmod(F.xxhash64("fingerprint"), "parts"), F.col("other")
    walked = F.shiftleft(F.greatest(own, other), 32) + F.shiftleft(F.least(own, other), 8) + F.col("choice")
    subtries = (nodes.join(F.broadcast(crowded), ["choice", "agreed"], "left").fillna(1, "parts")
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                .select(walked.alias("walk"), "agreed", "fingerprint").repartition("walk", "agreed")
                .sortWithinPartitions("walk", "agreed"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for columns in [*([c.to_numpy() for c in batch.columns] for batch in batches), None]:
            if columns is not None:
                held = np.concatenate([held, np.stack(columns)], axis=1)
            new = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(0)) + 1
            ready = held.shape[1] if columns is None else new[-1] if len(new) else 0
            if ready:
                yield star_links(held[:, :ready], new[new < ready], budget)
                held = held[:, ready:]

    return subtries.mapInArrow(walk, "a long, b long").filter("a <> b").distinct()


def star_links(rows: np.ndarray, new: np.ndarray, budget: int) -> pa.RecordBatch:
    """Links from each fingerprint to one of its group, for whole subtries given as (walk, agreed, fingerprint)."""
    starts = np.concatenate([[0], new]).astype(np.int64)
    trie = np.repeat(starts, np.diff(np.append(starts, rows.shape[1])))
    prints = np.ascontiguousarray(rows[2]).view(np.uint64)
    prints = prints[np.lexsort((prints, trie))]
    labels = trie_groups(prints, starts, budget)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)),
                                       pa.array(prints[labels[linked]].view(np.int64))], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    budget: int = 4, seed: int = 42) -> DataFrame:
    """One row per document: its fingerprint and its group of near duplicates.

    Documents are linked when their fingerprints differ in at most `budget`
    bits; `component_id` is the smallest id reachable over such links, the
    document's own included. Texts without words share fingerprint zero and
    link like any other. Repeated rows, ids and texts are allowed; a group
    whose ids are all null has a null component_id. Columns: id,
    `fingerprint` (16 hex digits), `component_id`.
    """
    signed = fingerprints(docs, id_col, text_col, words, seed).checkpoint()
    distinct = signed.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    groups = connected_components(fingerprint_links(distinct, budget))
    grouped = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    least = (grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
             .select(dealt_anew("component"), "component_id"))
    answers = grouped.join(least, "component").select("fingerprint", "component_id")
    return (signed.join(answers, "fingerprint")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
