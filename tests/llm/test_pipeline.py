"""Every stage of the corpus pipeline on odd rows: nulls, empty, repeated and very long texts, extra columns, no rows."""

import os
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, component_id long, copies int"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark):
    own = lambda n: " ".join(f"word{n}x{i}" for i in range(120))
    texts = [(1, own(1)), (2, own(2)), (7, own(2)), (3, own(2) + " more"), (4, None), (5, ""), (None, own(6)), (8, own(8)), (8, own(8)),
             (9, " ".join(f"w{i}" for i in range(150_000))), (10, "\n" * 1_100_000 + "end")]
    return spark.createDataFrame([(i, t, None, None if n % 3 == 0 else "ab"[n % 2], None, "clash", n, 5) for n, (i, t) in enumerate(texts)], SCHEMA)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_low_quality_goes_and_kept_rows_are_unchanged(spark, docs, folder):
    kept = rows(pipeline.drop_low_quality(spark, docs, folder))
    assert kept <= rows(docs)
    assert len({bool(kept[row]) for row in rows(docs) if row[0] == 8}) == 1  # equal texts share one fate


def test_one_of_each_text_stays(spark, docs, folder):
    left = pipeline.drop_exact_duplicates(spark, docs, folder)
    assert left.columns == docs.columns and rows(left) <= rows(docs)
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 3, 5, 7, 8, 9, 10]


def test_one_of_each_group_of_near_copies_stays(spark, docs, folder):
    left = pipeline.drop_near_duplicates(spark, docs, folder)
    assert left.columns == docs.columns and rows(left) <= rows(docs)
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 2, 4, 8, 9, 10]


def test_mix_repeats_whole_rows_twice_at_most(spark, docs, folder):
    mixed = pipeline.mix_to_weights(spark, docs, folder)
    before, after = rows(docs), rows(mixed)
    assert mixed.columns == docs.columns and after
    assert all(n <= 2 * before[row] for row, n in after.items())


def test_packing_takes_every_row(spark, docs, folder):
    pieces = pipeline.pack(spark, docs, folder).toPandas()
    assert sorted(pieces[pieces.piece == 0].doc_id.fillna(0).astype(int)) == sorted((r.doc_id or 0) for r in docs.collect())
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_no_documents(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0
