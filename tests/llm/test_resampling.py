"""Importance resampling against its definition, written out."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from loanbook.llm import resampling

SCHEMA = "doc_id long, text string, weight string, score long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, run_words):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]


@pytest.mark.parametrize("run_words", [1, 3])
def test_sample_matches_its_definition(spark, run_words):
    rng = random.Random(run_words)
    words = ["The", "cat", "sat", "é", "ÉT", "12,5", "a--b", "日本", "x" * 300, " ", "\n", "?!"]
    texts = [" ".join(rng.choices(words[:rng.randrange(1, 13)], k=rng.randrange(80))) for _ in range(200)]
    texts += [None, "", " . ", texts[0], texts[0]]
    target = ["the cat sat", None, "12 cats", "sat é"]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    weighted = resampling.importance_weights(docs, spark.createDataFrame([(t,) for t in target], "text string"),
                                             run_words=run_words, buckets=500)
    got = {r.doc_id: r for r in resampling.draw(weighted, percent=30).collect()}
    features = [plain_features(t, run_words) for t in texts]
    s, t = Counter(b for _, f in features for b in f), Counter(b for x in target for b in plain_features(x, run_words)[1])
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    able = []
    for i, (n, found) in enumerate(features):
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))
        assert (got[i].n_words, got[i].n_features, got[i].weight, got[i].score) == (n, len(found), weight, score)
        able += [(-score, i)] * (n >= 20)
    ranks = {i: rank for rank, (_, i) in enumerate(sorted(able)[:30 * len(able) // 100], 1)}
    assert {i: r.rank for i, r in got.items() if r.rank} == ranks and len(ranks) > 20


def test_unknown_words_and_long_texts_are_hashed_whole():
    words = resampling.WordDictionary(limit=3)
    words.learn(["b a c d"])
    text = "zz a, b  q c" + " a new" * 300_000
    want = [zlib.crc32(w.encode()) for w in re.findall("[a-z]+", text)]
    assert (words.payloads(text) & 0xFFFFFFFF).tolist() == want
    words.learn([""])
    assert len(words.payloads("")) == 0 and words.payloads("a").tolist() == [words.payload("a")]


def test_joined_checksums():
    parts = [b"", b"a", b"word", b"\xff" * 1000, b"x" * 70_000]
    left, right = zip(*[(a, b) for a in parts for b in parts])
    crc = lambda values: np.array([zlib.crc32(v) for v in values], np.uint32)
    joined = resampling.append(crc(left), crc(right), np.array([len(b) for b in right]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(left, right)]


def test_nothing_and_missing_ids(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resampling.draw(resampling.importance_weights(nothing, nothing), 10).count() == 0
    docs = spark.createDataFrame([(None, "a b " * 30, "", 0)] * 4, SCHEMA)
    drawn = resampling.draw(resampling.importance_weights(docs, nothing), 50).collect()
    assert sorted(r.rank or 0 for r in drawn) == [0, 0, 1, 2]
