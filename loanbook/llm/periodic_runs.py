"""Runs of periodically repeated words, such as a sentence that a page prints over and over.

A run is a stretch of words in which words `period` apart are equal. Every run
of at least four periods holds four neighbouring points of the grid 0, q, 2q ...
for its period q, all with the same word; the grids of all periods together
have about n ln n points, and few of them pass that test. From those that
do, a run is measured in both directions with longest-common-extension
queries: how many words from place a on equal those from place b on.

The queries use a difference cover, a sparse set of places such that any two
places reach it together within BLOCK steps. Only the suffixes that begin there
are sorted. A query compares the few words up to such a pair of places; beyond
them the answer is a range minimum over the common prefixes of neighbours in
sorted order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.words import word_lists

BLOCK = 32
# Every difference modulo 32 is one of two of these numbers.
COVER = np.array([1, 2, 3, 4, 8, 12, 20])
POINTS = 1 << 20


def meeting_steps() -> np.ndarray:
    """[x, y]: steps after which places x and y modulo BLOCK are both in the cover."""
    inside = np.isin(np.arange(BLOCK), COVER)
    place, step = np.arange(BLOCK), np.arange(BLOCK)
    reached = inside[(place[:, None] + step) % BLOCK]
    return (reached[:, None, :] & reached[None, :, :]).argmax(2)


STEPS = meeting_steps()


class CommonExtensions:
    """Longest common extensions between places of an array that ends in a number found nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, -1 - np.arange(BLOCK)])  # numbers that equal nothing, so no query runs over the end
        places = (np.arange(0, len(words) + BLOCK, BLOCK)[:, None] + COVER).ravel()
        places = places[places < len(words)]
        order, ranks = self.sort_suffixes(places)
        self.rank = np.zeros(len(self.words), np.int64)
        self.rank[places] = ranks
        self.minima = self.sparse_table(self.neighbour_prefixes(places[order]))

    def sort_suffixes(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order and ranks of the suffixes that begin at `places`: by their first block, then doubling the length."""
        _, names = np.unique(self.words[places[:, None] + np.arange(BLOCK)], axis=0, return_inverse=True)
        names, length = names.ravel(), BLOCK
        self.names = [names]  # names of ever longer beginnings; equal where the beginnings are
        index = np.full(len(self.words) + 1, -1)
        index[places] = np.arange(len(places))
        self.index = index
        while len(names) and names.max() < len(names) - 1:
            after = index[np.minimum(places + length, len(self.words))]
            pairs = (names + 1) * (len(names) + 1) + np.where(after < 0, 0, names[after] + 1)
            _, names = np.unique(pairs, return_inverse=True)
            self.names.append(names)
            length *= 2
        return np.argsort(names), names

    def neighbour_prefixes(self, ordered: np.ndarray) -> np.ndarray:
        """Words that each sorted suffix shares with the one before it."""
        a, b, shared = ordered[:-1].copy(), ordered[1:].copy(), np.zeros(max(len(ordered) - 1, 0), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, length = self.names[level], BLOCK << level
            at, bt = self.index[a], self.index[b]
            same = (at >= 0) & (bt >= 0) & (names[at] == names[bt])
            a, b, shared = a + same * length, b + same * length, shared + same * length
        del self.names, self.index
        return shared + self.compare(a, b, np.full(len(a), BLOCK))

    def compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from a and b on, word by word, up to `most`."""
        equal, left = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        for step in range(BLOCK):
            left = left[(most[left] > step)]
            left = left[self.words[a[left] + step] == self.words[b[left] + step]]
            if not len(left):
                break
            equal[left] += 1
        return equal

    @staticmethod
    def sparse_table(values: np.ndarray) -> list[np.ndarray]:
        table = [values]
        while 2 << (len(table) - 1) <= len(values):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from place a on equal those from place b on; a and b differ."""
        steps = STEPS[a % BLOCK, b % BLOCK]
        equal = self.compare(a, b, steps)
        on = np.flatnonzero(equal == steps)
        ranks = np.sort([self.rank[a[on] + steps[on]], self.rank[b[on] + steps[on]]], axis=0)
        width = np.frexp(ranks[1] - ranks[0])[1] - 1
        for level in np.unique(width):
            at = width == level
            lows, highs, row = ranks[0][at], ranks[1][at], self.minima[level]
            equal[on[at]] += np.minimum(row[lows], row[highs - (1 << level)])
        return equal


def grid_points(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, least_periods: int) -> Iterator[tuple]:
    """(place, period) of the grid points that begin `least_periods` equal words, a period apart, in one document."""
    periods = lengths // least_periods
    document = np.repeat(np.arange(len(starts)), periods)
    period = np.arange(len(document)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (lengths[document] - 1) // period - (least_periods - 2)
    ends = np.cumsum(points)
    cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, POINTS), "left")
    for low, high in zip(cuts, [*cuts[1:], len(points)]):
        which = np.repeat(np.arange(low, high), points[low:high])
        step = np.arange(len(which)) - np.repeat(np.cumsum(points[low:high]) - points[low:high], points[low:high])
        q = period[which]
        place = starts[document[which]] + step * q
        for k in range(1, least_periods):
            same = words[place] == words[place + k * q]
            place, q = place[same], q[same]
        yield place, q


def find_runs(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, least_periods: int = 4,
              least_words: int = 6) -> np.ndarray:
    """(document, start, length, period) of all runs, by document, start and period.

    Documents lie end to end in `words`; each is followed by a number found
    nowhere else, which `lengths` does not count. A run has its smallest
    period, spans at least `least_periods` of it and `least_words` words, and
    cannot be extended.
    """
    suspects = np.zeros(len(starts), bool)
    for place, _ in grid_points(words, starts, lengths, least_periods):
        suspects[np.searchsorted(starts, place, "right") - 1] = True
    used = np.flatnonzero(suspects)
    if not len(used):
        return np.empty((0, 4), np.int64)
    sizes = lengths[used] + 1  # only these documents are sorted and measured
    own_starts = np.cumsum(sizes) - sizes
    own = words[np.repeat(starts[used] - own_starts, sizes) + np.arange(sizes.sum())]
    forwards, backwards = CommonExtensions(own), CommonExtensions(np.append(own[-2::-1], own[-1]))
    found = []
    inside, until = np.ones(len(own), np.int64), np.zeros(len(own), np.int64)  # period and end of a long run at each place
    for place, period in grid_points(own, own_starts, lengths[used], least_periods):
        new = (period % inside[place] > 0) | (place + period >= until[place])  # else it shows a known run once more
        place, period = place[new], period[new]
        mirrored = len(own) - 1 - place
        start = place - backwards.between(mirrored, mirrored - period)
        end = place + period + forwards.between(place, place + period)
        found.append(np.unique(np.stack([start, end - start, period]), axis=1))
        for start, length, period in found[-1][:, found[-1][1] >= 100 * found[-1][2]].T:
            inside[start:start + length], until[start:start + length] = period, start + length
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    smallest = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))
    run = smallest & (length >= np.maximum(least_words, least_periods * period))
    start, length, period = start[run], length[run], period[run]
    document = np.searchsorted(own_starts, start, "right") - 1
    runs = np.stack([used[document], start - own_starts[document], length, period], axis=1)
    return runs[np.lexsort(runs.T[[3, 1, 0]])]


def describe(texts: list[str], least_periods: int, least_words: int) -> list[pa.Array]:
    """Number of words, runs and text without repeats of each text."""
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    documents = [np.concatenate([np.empty(0, np.int64), *(np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
                                                          for words in word_lists(text))]) for text in texts]
    lengths = np.array([len(d) for d in documents])
    ends = np.cumsum(lengths + 1) - 1
    words = np.concatenate([part for n, d in enumerate(documents) for part in (d, [-1 - BLOCK - n])]).astype(np.int64)
    starts = ends - lengths
    document, start, length, period = find_runs(words, starts, lengths, least_periods, least_words).T
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, starts[document] + start + period, 1)
    np.add.at(repeats, starts[document] + start + length, -1)
    kept, names = np.cumsum(repeats)[:-1] == 0, list(ids)
    collapsed = [b" ".join(map(names.__getitem__, words[a:b][kept[a:b]].tolist())).decode() for a, b in zip(starts, ends)]
    runs = pa.ListArray.from_arrays(np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32), pa.StructArray.from_arrays(
        [pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"]))
    return [pa.array(lengths), runs, pa.array(collapsed, pa.string())]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_periods: int = 4,
                  least_words: int = 6) -> DataFrame:
    """One row per document: its id, `n_words`, `runs` and `collapsed`.

    `runs` lists every run of periodically repeated words by start and period,
    as (start, length, period) in words from 0. `collapsed` is the text with
    every run cut down to its first period, words joined by one space. A null
    or empty text has no words and no runs; repeated rows are treated alike,
    and an empty table gives no rows. Texts are measured whole, about a
    million characters of short ones at a time.
    """
    table = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["id", "n_words", "runs", "collapsed"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size = 0, 0
            texts: list[str] = []
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= POINTS or row == batch.num_rows:
                    columns = describe(texts, least_periods, least_words)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, row - start), *columns], names)
                    start, size, texts = row, 0, []

    kind = table.schema["id"].dataType.simpleString()
    return (table.mapInArrow(find, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                   "collapsed string").withColumnRenamed("id", id_col))
