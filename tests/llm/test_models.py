"""Language, quality and n-gram models: held-out accuracy, and the formula written out."""

import math
import os
import random
import tempfile
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from loanbook.llm import language, ngram_lm, quality, queries

SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_languages_of_held_out_documents(spark, folder):
    got = queries.document_languages(spark, folder).toPandas().merge(queries.documents(spark, folder).toPandas(), on="doc_id")
    held_out = got[got.held_out]
    assert len(held_out) > 100 and (held_out.lang == held_out.lang_pred).mean() > 0.97
    assert got.score.between(0, 1).all()


def test_languages_of_odd_texts(spark):
    rows = [(1, None, "en", ""), (None, "12 !?", "en", ""), (2, "", None, ""), (3, "the cat " * 50000, "en", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language.identify_languages(docs, {"en": language.ranking(*language.gram_counts("the cat sat"), 300).tolist()})
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "und", None: "und", 2: "und", 3: "en"}
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}


def plain_ranking(text, size):
    """Most frequent 1- to 3-grams of the words of a text; of equally frequent ones, lower code points first."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    joined = f" {' '.join(words)} " if words else ""
    grams = Counter(joined[i:i + n] for n in (1, 2, 3) for i in range(len(joined) - n + 1))
    grams.pop(" ", None)
    number = {g: reduce(lambda a, c: a << 21 | ord(c), g, 0) for g in grams}
    return [number[g] for g in sorted(grams, key=lambda g: (-grams[g], number[g]))][:size]


def test_language_distance_against_plain_loops():
    rng, size = random.Random(5), 30
    alphabets = {"aa": "abcd  1", "bb": "bcdé  ", "cc": "ßxyzab  ."}
    invent = lambda letters: "".join(rng.choices(letters, k=rng.randrange(80)))
    profiles = {lang: plain_ranking(invent(letters) + letters, size) for lang, letters in alphabets.items()}
    profiles["dd"] = profiles["aa"]  # always as near as aa, which comes first
    known = language.Profiles(profiles, size)
    for text in [invent(rng.choice([*alphabets.values()])) for _ in range(200)] + ["", "12 .", "A"]:
        own = plain_ranking(text, size)
        away = {lang: sum(abs(i - p.index(g)) if g in p else size for i, g in enumerate(own)) for lang, p in profiles.items()}
        best = min(sorted(away), key=away.get)
        want = (best, pytest.approx(1 - away[best] / (size * len(own)))) if own else ("und", 0)
        assert known.nearest(text) == want


def test_quality_training_against_plain_loops():
    rng = random.Random(6)
    examples = []
    for _ in range(12):
        buckets = rng.sample(range(20), rng.randrange(1, 6))
        examples.append((np.array(buckets), np.full(len(buckets), 1 / len(buckets), np.float32), rng.randrange(2)))
    size, epochs, rate = 3, 2, 0.5
    got = quality.train(examples, dimensions=size, epochs=epochs, rate=rate, seed=7)

    draws = np.random.default_rng(7)
    vectors = draws.uniform(-1 / size, 1 / size, (1 << quality.BUCKET_BITS, size))[:20].tolist()
    layer, bias, done = [[0.0, 0.0] for _ in range(size)], [0.0, 0.0], 0
    for _ in range(epochs):
        for i in draws.permutation(len(examples)):
            buckets, shares, label = examples[i]
            mean = [sum(vectors[b][d] for b in buckets) / len(buckets) for d in range(size)]
            grown = [math.exp(bias[k] + sum(mean[d] * layer[d][k] for d in range(size))) for k in (0, 1)]
            error = [grown[k] / sum(grown) - (k == label) for k in (0, 1)]
            pace = rate * (1 - done / (epochs * len(examples)))
            for b in buckets:
                for d in range(size):
                    vectors[b][d] -= pace / len(buckets) ** 0.5 * sum(layer[d][k] * error[k] for k in (0, 1))
            for k in (0, 1):
                for d in range(size):
                    layer[d][k] -= pace * mean[d] * error[k]
                bias[k] -= pace * 0.1 * error[k]
            done += 1
    want = [sum(v[d] * (layer[d][1] - layer[d][0]) for d in range(size)) for v in vectors]
    assert got.weights[:20] == pytest.approx(want, abs=1e-5)
    assert got.bias == pytest.approx(bias[1] - bias[0], abs=1e-5)


def test_quality_of_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").max("quality").toPandas()
    got = queries.document_quality(spark, folder).toPandas().merge(labels, on="doc_id")
    held_out = got[got.held_out]
    assert len(held_out) > 50 and (held_out.predicted == held_out["max(quality)"]).mean() > 0.9


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "", ""), (None, "", "", ""), (3, "a b " * 100000, "", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5] * 3


class PlainKneserNey:
    """Interpolated modified Kneser-Ney on word pairs."""

    def __init__(self, texts):
        self.pairs = Counter()
        for t in texts:
            words = ["<s>", *t.lower().split(), "</s>"]
            self.pairs.update(zip(words, words[1:]))
        self.followers = Counter(b for _, b in self.pairs)
        self.d_pair, self.d_word = (ngram_lm.discounts([sum(v == n for v in c.values()) for n in (1, 2, 3, 4)])
                                    for c in (self.pairs, self.followers))
        self.spare = sum(self.d_word[min(n, 3)] for n in self.followers.values()) / len(self.pairs)

    def after(self, a, b):
        """Probability of word b after word a."""
        own = {y: n for (x, y), n in self.pairs.items() if x == a}
        known = self.followers[b]
        lower = (max(known - self.d_word[min(known, 3)], 0) / len(self.pairs) + self.spare / (len(self.followers) + 1))
        if not own:
            return lower
        seen = own.get(b, 0)
        left = sum(self.d_pair[min(n, 3)] for n in own.values())
        return (max(seen - self.d_pair[min(seen, 3)], 0) + left * lower) / sum(own.values())

    def score(self, text):
        words = ["<s>", *text.lower().split(), "</s>"]
        return sum(math.log10(self.after(a, b)) for a, b in zip(words, words[1:]))


def test_language_model_follows_its_formula(spark):
    rng = random.Random(8)
    words = [f"W{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, range(1, 41), k=rng.randrange(30))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    model = ngram_lm.fit_ngram_model(docs, tempfile.mkdtemp(prefix="ngrams-") + "/model")
    asked = texts[:20] + ["w1 never seen w2", "", None, "w3 " * 3000]
    table = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(asked)], SCHEMA)
    got = {r.doc_id: r for r in ngram_lm.score_texts(table, model).collect()}
    plain = PlainKneserNey(texts)
    counts = Counter(token for t in texts for token in [*t.lower().split(), "</s>"])
    for i, text in enumerate(asked):
        assert got[i].score == pytest.approx(plain.score(text or ""), rel=1e-9)
        assert got[i].n_tokens == len((text or "").split()) + 1
        tokens = [*(text or "").lower().split(), "</s>"]
        base = sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in tokens)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
    assert got[20].n_known == 3
    for context in ("w5", "w39", "<s>", "unknown"):
        assert sum(plain.after(context, w) for w in [*plain.followers, "unknown"]) == pytest.approx(1)


def test_counts_add_up_however_they_arrive(monkeypatch):
    monkeypatch.setattr(ngram_lm, "PAIRS_AT_ONCE", 50)  # merges many times on the way
    rng = random.Random(9)
    pairs = [(rng.randrange(12), rng.getrandbits(64) >> rng.choice([0, 60]), rng.randrange(1, 9)) for _ in range(900)]
    parts = [np.array(pairs[i:i + 30], np.uint64).T for i in range(0, 900, 30)]
    keys, values = ngram_lm.added_up((([a, b], n.astype(np.int64)) for a, b, n in parts), n_keys=2)
    want = Counter()
    for a, b, n in pairs:
        want[a, b] += n
    assert list(zip(*(k.tolist() for k in keys), values.tolist())) == sorted((a, b, n) for (a, b), n in want.items())


def test_language_model_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = ngram_lm.fit_ngram_model(empty, tempfile.mkdtemp(prefix="ngrams-") + "/model")
    asked = spark.createDataFrame([(1, "a b", "", "")], SCHEMA)
    row = ngram_lm.score_texts(asked, model).first()
    assert row.n_known == 0 and row.score == pytest.approx(0) and row.train_tokens == 0
