"""Exact and near duplicates against brute force."""

import random
from collections import defaultdict

import numpy as np
import xxhash

from loanbook.llm import simhash
from loanbook.llm.components import connected_components
from loanbook.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, row long, name string"


def test_exact_duplicates_match_grouping_by_text(spark):
    rng = random.Random(1)
    # Made-up texts of few distinct blocks, so that block names repeat at every level.
    texts = ["".join(rng.choices(["aaaa", "bbbb", "é🙂cd"], k=rng.randrange(1, 9))) for _ in range(300)]
    texts += [None, "", "aaa", "aaaa\n", "\n", "a" * 5000, "a" * 5001] + texts[:40]
    rows = [(None if i % 50 == 3 else i % 330, t, i, "clash") for i, t in enumerate(texts)] + [(5, texts[5], 0, "x")] * 2
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), block_chars=4).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = sorted(((d if d is not None else -1), max(x if x is not None else -1 for x in ids), len(ids))
                  for ids in groups.values() for d in ids)
    none = lambda x: -1 if x is None else x
    assert sorted((none(r.doc_id), none(r.keep_id), r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(none(r.doc_id) == none(r.keep_id) for r in got if r.kept)
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text)
    for gap in "\t\n\x0b\x0c\r":
        words = words.replace(gap, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, budget):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= budget and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_fingerprints_match_their_definition():
    for text in ["", " \n", "One", "A b\tC", "Ä b c d", "the cat sat on the mat " * 3, "x y z É q r s"]:
        assert simhash.fingerprint(text, 4, 42) == plain_fingerprint(text)


def test_trie_join_finds_all_groups(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, 1, (1 << 64) - 1, 1 << 63}
    for _ in range(500):  # chains and dense groups of close fingerprints
        changed = rng.choice(sorted(prints)[:60])
        for _ in range(rng.randrange(1, 7)):
            changed ^= 1 << rng.randrange(64)
        prints.add(changed)
    prints = sorted(prints)
    want = brute_groups(prints, 4)
    labels = simhash.trie_groups(np.array(prints, np.uint64), np.array([0]), 4)
    assert labels.tolist() == want
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    for crowd in (1_000_000, 20):  # the smaller one splits most subtries
        found = {np.int64(r.node).view(np.uint64): r.component for r in
                 connected_components(simhash.fingerprint_links(table.repartition(3), 4, crowd)).collect()}
        seen = defaultdict(set)
        for p, label in zip(prints, want):
            seen[label].add(found.get(p, p))
        assert all(len(s) == 1 for s in seen.values()) and len({x for s in seen.values() for x in s}) == len(seen)


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(9, long, 0, ""), (4, long + " more", 0, ""), (7, "other words here now", 0, ""), (3, None, 0, ""),
            (2, " ", 0, ""), (None, "alone with no id", 0, ""), (7, "other words here now", 0, "")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [
        (-1, -1), (2, 2), (3, 2), (4, 4), (7, 7), (7, 7), (9, 4)]
    assert {r.fingerprint for r in got if r.doc_id in (2, 3)} == {"0" * 16}
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 300), (300, 500), (8, 8)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 300: 300, 500: 300}
