"""Packing against the vocabulary's own tokeniser, and the laws of mixing."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanbook.llm import mixing, packing, queries

SCHEMA = "doc_id long, text string, source string, piece string, kept int"


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: odd white space, other scripts, null, empty, repeated and very long.
    words = ["the", "Über", "naïve", "don't", "12,500", "日本語", "🙂", " x", "a\tb", "end.\nNew"]
    rng = random.Random(5)
    texts = [" ".join(rng.choices(words, k=rng.randrange(900))) for _ in range(60)]
    texts += [None, "", " ", "  two  spaces ", "\n \n x", "a \n", "x" * 30000, "one<|endoftext|> two <|endoftext|>", " ".join(["long"] * 5000), texts[0], texts[0]]
    return [(i if i % 9 else None, t, f"s{i % 3}", "clash", i) for i, t in enumerate(texts)]


def test_packing_keeps_every_token_in_place(spark, rows):
    docs = spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(rows)], SCHEMA).repartition(2)
    pieces = packing.pack_sequences(docs, queries.vocabulary(), capacity=256,
                                    special_tokens=queries.special_tokens()).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("piece")
        ids = tokenizer.encode(rows[doc_id][1] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert (own.length[1:] == 256).all() and len(own) == -(-len(ids) // 256)
    assert pieces.doc_id.nunique() == len(rows)
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 256
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 256) + 4


def test_white_space_of_any_length_gives_the_vocabulary_s_own_tokens():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = packing.word_tokens(queries.vocabulary(), tuple(queries.special_tokens().items()))
    rng = random.Random(7)
    parts = ["a", "The", "'s", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u2003", "é", "12", ".", "🙂", "\u200b"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts += [f"b{space * 1_200_000}a" for space in (" ", "\n", "\t", " \n")]
    for text in texts:
        assert np.frombuffer(tokens.text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_closes_the_fullest_first():
    packer = packing.BestFit(10, 2)
    assert [*packer.place("a", 7), *packer.place("b", 5)] == []
    assert list(packer.place("c", 3)) == [["a", "c"]]
    assert list(packer.place("d", 6)) == []
    assert list(packer.place("e", 9)) == [["d"]]
    assert sorted(packer.rest()) == [["b"], ["e"]]


def test_packing_nothing(spark):
    assert packing.pack_sequences(spark.createDataFrame([], SCHEMA), queries.vocabulary()).count() == 0


def water_level(sizes, weights, share):
    """Targets by repeated dealing: cap, then share the excess by weight among the rest."""
    budget, target, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        level = (budget - sum(target[i] for i in range(len(sizes)) if i not in open_)) / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > 2 * sizes[i]}
        for i in full or open_:
            target[i] = 2 * sizes[i] if full else level * weights[i]
        open_ -= full or open_
    return target


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(3)
    sources = ["b", "a", None, "ä", "Z"]
    rows = [(i, rng.choices(sources, [60, 5, 5, 20, 10])[0], rng.choice([0, 1, 5, 40])) for i in range(4000)] + [(7, "b", 5)] * 3
    sizes = spark.createDataFrame(rows, "key long, source string, size long").repartition(5)
    targets = queries.cycled_targets(sizes)
    got = mixing.mix_sources(sizes, targets).toPandas()
    again = mixing.mix_sources(sizes.repartition(3), targets).toPandas()
    by = ["key", "source", "size"]
    assert got.sort_values(by).copies.tolist() == again.sort_values(by).copies.tolist()
    assert got.rows.sum() == len(rows) and got.copies.max() <= 2
    order = ["Z", "a", "b", "ä", None]
    total = [sum(n for _, s, n in rows if s == source) for source in order]
    for source, size, target in zip(order, total, water_level(total, [3, 1, 2, 3, 1], 1.5)):
        own = got[got.source.isna() if source is None else got.source == source]
        assert own.target.iloc[0] == pytest.approx(target) and own.source_size.iloc[0] == size
        assert abs((own["size"] * own.copies * own.rows).sum() - target) <= 160


def test_mixing_nothing(spark):
    sizes = spark.createDataFrame([], "key long, source string, size long")
    assert mixing.mix_sources(sizes, queries.cycled_targets(sizes)).count() == 0
    silent = spark.createDataFrame([(1, "a", 0), (None, None, 0)], "key long, source string, size long")
    assert [r.copies for r in mixing.mix_sources(silent, queries.cycled_targets(silent)).collect()] == [0, 0]
