"""The n-gram similarity join against comparing every two documents."""

import random
from pathlib import Path

import pytest

from loanbook.llm.jaccard import similar_documents
from loanbook.sources.workspace import checkpoint_root

SCHEMA = "doc_id long, text string, n long, component string"


def plain_components(rows, words, percent):
    sets = []
    for _, text, *_ in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return [(r[0], len(s), c) for r, s, c in zip(rows, sets, label)]


@pytest.mark.parametrize("words, percent", [(5, 80), (2, 50)])
def test_components_match_comparing_all_pairs(spark, words, percent):
    rng = random.Random(words)
    # Made-up texts: a crowd of near copies, short texts of few words, a passage that many share, odd rows.
    word = lambda: f"w{rng.randrange(400)}"
    base, passage = [word() for _ in range(120)], [word() for _ in range(40)]
    texts = []
    for _ in range(120):
        copy = list(base)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(rng.randrange(60))] + passage) for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 9))) for _ in range(60)]
    texts += [" ".join(word() for _ in range(200)) for _ in range(30)] + [None, "", " \n", "One", "ONE", "é É", "É é"]
    texts += texts[:20]
    rows = [(i * 7 % 1009, t, i, "clash") for i, t in enumerate(texts)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), words=words, percent=percent).collect()
    assert sorted(map(tuple, got)) == sorted(plain_components(rows, words, percent))


def test_missing_and_repeated_ids_long_texts_and_no_rows(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(None, "a b", 0, ""), (None, "a b", 0, ""), (3, long, 0, ""), (2, long + " end", 0, ""), (3, "c", 0, ""), (3, "c", 0, "")]
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(None, 1, None), (3, 299_996, 2), (2, 299_997, 2), (3, 1, 3)}
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_crowd_too_far_apart_to_link_is_not_paired(spark):
    rng = random.Random(3)
    # Made-up texts: one form filled in differently each time.
    texts = [" ".join(f"own{i}-{n}" if n in filled else f"form{n}" for n in range(150))
             for i in range(80) for filled in [set(rng.sample(range(150), 9))]]
    texts += [text + " end" for text in texts[:3]]
    rows = [(i, t, i, "") for i, t in enumerate(texts)]
    folders = lambda: set(Path(checkpoint_root(spark).removeprefix("file:")).glob("**/shingles-*"))
    before = folders()
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(plain_components(rows, 5, 80))
    folder, = folders() - before
    assert spark.read.parquet(f"{folder}/apart").count() < len(rows)


def test_linked_sets_of_a_crowd_are_joined_before_the_rest_is_paired(spark):
    rng = random.Random(5)
    # Made-up texts: one text and copies of it with up to four words changed.
    texts = [" ".join(f"own{i}-{n}" if n in changed else f"word{n}" for n in range(150))
             for i in range(400) for changed in [set(rng.sample(range(150), rng.randrange(5)))]]
    rows = [(i, t, i, "") for i, t in enumerate(texts)]
    folders = lambda: set(Path(checkpoint_root(spark).removeprefix("file:")).glob("**/shingles-*"))
    before = folders()
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(plain_components(rows, 5, 80))
    folder, = folders() - before
    group = {r.doc_id: r.component_id for r in got}
    group = {r.set: group[r.id] for r in spark.read.parquet(f"{folder}/sets").collect()}
    parts = [r.component for r in spark.read.parquet(f"{folder}/apart").select("component").distinct().collect()]
    assert len({group[part] for part in parts}) == len(parts)
