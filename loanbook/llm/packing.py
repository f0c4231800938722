"""Best-fit packing of tokenised documents into fixed-length training sequences.

Each task reads its documents once, tokenises them and places the pieces with
a bounded-space online best-fit packer, so no text or token crosses the
network. A task holds at most `open_sequences` unfinished sequences.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as that pattern sees it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LOOSE_SPACE = re.compile(rf"[{SPACE}](?:[{SPACE}]|\Z)")
SPACE_AND_WORD = re.compile(rf"([{SPACE}]*)([^{SPACE}]*)")


class WordTokens(dict):
    """Token ids (packed little-endian 32-bit) of words that follow a space, kept for reuse.

    A space before a non-space always starts a new token, so a text's tokens
    are those of its space-separated words in turn. Of several white-space
    characters in a row, all but the last form a piece of their own; `encode_piece`
    tokenises it whole, so runs of any length are safe. The store is emptied
    when it holds `limit` words, which bounds its memory.
    """

    def __init__(self, encode: Callable[[str], list[int]], encode_piece: Callable[[str], list[int]],
                 special: dict[str, int], limit: int = 300_000, longest: int = 48):
        super().__init__()
        self.encode, self.encode_piece, self.limit, self.longest = encode, encode_piece, limit, longest
        self.special = {mark: np.array([i], "<u4").tobytes() for mark, i in special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def __missing__(self, word: str) -> bytes:
        ids = self.pack(" " + word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def pack(self, text: str) -> bytes:
        return np.array(self.encode(text), "<u4").tobytes()

    def text(self, text: str) -> bytes:
        """The ids of a whole text; what lies between special tokens is tokenised by itself."""
        if not self.special:
            return self.plain(text)
        return b"".join(self.special[part] if n % 2 else self.plain(part)
                        for n, part in enumerate(self.marks.split(text)))

    def plain(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            return b"".join(self.spaced(text))
        first, *words = text.split(" ")
        return self.pack(first) + b"".join(map(self.__getitem__, words))

    def spaced(self, text: str) -> Iterator[bytes]:
        for match in SPACE_AND_WORD.finditer(text):
            space, word = match.groups()
            before = space[:-1] if word else space
            if before:
                yield np.array(self.encode_piece(before), "<u4").tobytes()
            if word and space.endswith(" "):
                yield self[word]
            elif word:
                yield self.pack(space[-1:] + word)


@lru_cache(maxsize=1)
def word_tokens(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> WordTokens:
    """A tokeniser for a vocabulary in the form "base64 token, space, rank" per line."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encode = [tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=merges, special_tokens={}).encode_ordinary
              for pattern in (SPLIT_PATTERN, r"(?s).+")]
    return WordTokens(*encode, dict(special))


class BestFit:
    """Bounded-space online best-fit.

    `free` has bit s set while some open sequence has s free places, so the
    tightest fit and the fullest sequence are single bit operations. When a
    piece fits nowhere and `limit` sequences are open, the fullest closes.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit, self.count, self.free = capacity, limit, 0, 0
        self.open: list[list[list]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> list:
        sequence = self.open[space].pop()
        if not self.open[space]:
            self.free &= ~(1 << space)
        self.count -= 1
        return sequence

    def place(self, piece, length: int) -> Iterator[list]:
        """Place one piece; yields the sequences that this closes."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count >= self.limit:
                yield self._take((self.free & -self.free).bit_length() - 1)
            space, sequence = self.capacity, []
        sequence.append(piece)
        if space == length:
            yield sequence
            return
        self.open[space - length].append(sequence)
        self.free |= 1 << (space - length)
        self.count += 1

    def rest(self) -> Iterator[list]:
        while self.free:
            yield self._take((self.free & -self.free).bit_length() - 1)


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of full length but the first, which takes the remainder."""
    first = n_tokens % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, n_tokens, capacity)]


def pack_sequences(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2, open_sequences: int = 4096,
                   special_tokens: dict[str, int] | None = None) -> DataFrame:
    """Pack every document into sequences of at most `capacity` tokens.

    A document's tokens are those of its whole text followed by `end_id`; a
    null or empty text is the end token alone. Where a text spells out one of
    `special_tokens` it gets that token's id; by default such a spelling is
    ordinary text. Only documents longer than a
    sequence are cut. One row per piece: the id column, `piece` (from 0),
    `start` (tokens of the document before it), `length`, `ids` (its tokens,
    little-endian unsigned 32-bit), `sequence_id` (unique, not consecutive)
    and `offset` (its place in the sequence, without gaps). Repeated rows and
    null ids are packed like any other; an empty table gives no rows.

    Pieces of a batch are placed longest first, which leaves less unused
    space. Every task leaves its last sequences part-filled, so tasks should
    read many documents each, as scans of large files do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    special = tuple((special_tokens or {}).items())
    end = np.array([end_id], "<u4").tobytes()
    table = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([
        T.StructField("id", table.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = word_tokens(shared.value, special), BestFit(capacity, open_sequences)
        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        id_type = None

        def finished(sequence: list) -> None:
            nonlocal sequence_id
            offset = 0
            for key, piece, start, length, ids in sequence:
                rows.append((key, piece, start, length, ids, sequence_id, offset))
                offset += length
            sequence_id += 1

        def batch() -> pa.RecordBatch:
            kinds = [id_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            made = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(made, schema.names)

        for block in batches:
            id_type = block.column(0).type
            pieces = []
            for key, text in zip(block.column(0).to_pylist(), block.column(1)):
                ids = tokens.text(text.as_py()) + end
                for n, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    piece = (key, n, start, length, ids[4 * start:4 * (start + length)])
                    if length == capacity:
                        finished([piece])
                    else:
                        pieces.append(piece)
                if len(rows) >= 5000:
                    yield batch()
            for piece in sorted(pieces, key=lambda p: -p[3]):
                for sequence in packer.place(piece, piece[3]):
                    finished(sequence)
            if rows:
                yield batch()
        for sequence in packer.rest():
            finished(sequence)
            if len(rows) >= 5000:
                yield batch()
        if rows:
            yield batch()

    return table.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
