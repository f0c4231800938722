"""Periodic runs against following every period through every text."""

import random

from loanbook.llm.periodic_runs import periodic_runs

SCHEMA = "doc_id long, text string, runs string, start long"


def plain_runs(words, least_periods, least_words):
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_words, least_periods * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_following_every_period(spark):
    rng, texts = random.Random(4), []
    for n in [0, 1, 5, 6, 7, 40, 40, 150, 150, 700] * 12:
        words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(n)]
        for _ in range(n // 50):
            start, period = rng.randrange(n), rng.randrange(1, 20)
            for i in range(start, min(n, start + rng.randrange(2, 9) * period + rng.randrange(period))):
                words[i] = words[start + (i - start) % period]
        texts.append(" ".join(words))
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    for periods, least in ((4, 6), (2, 2)):
        got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, SCHEMA), least_periods=periods, least_words=least).collect()}
        for i, text, *_ in rows:
            words = text.split()
            runs = plain_runs(words, periods, least)
            repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert [tuple(run) for run in got[i].runs] == runs and got[i].n_words == len(words)
            assert got[i].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_odd_and_very_long_texts(spark):
    rows = [(1, None, "", 0), (None, " \t\n", "", 0), (2, "a " * 1_000_000, "", 0), (2, "É é\n" * 7, "", 0),
            (3, " ".join(map(str, range(400_000))) + " x y" * 9, "", 0)]
    got = sorted((r.doc_id or 0, [tuple(run) for run in r.runs], len(r.collapsed)) for r in periodic_runs(
        spark.createDataFrame(rows, SCHEMA)).collect())
    assert [g[:2] for g in got] == [(0, []), (1, []), (2, [(0, 7, 1)]), (2, [(0, 1_000_000, 1)]), (3, [(400_000, 18, 2)])]
    assert [g[2] for g in got[:4]] == [0, 0, 3, 1]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
