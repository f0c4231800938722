"""Changes between two versions of a table bring a copy up to date, and mirror each other when the versions swap."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook.plans import changes as CH

from tests.compare import assert_same_rows

OPPOSITE = {"added": "removed", "removed": "added", "changed": "changed"}


@pytest.fixture(scope="module")
def versions(spark):
    """Two random versions of all tables, made up for the test, with nulls and texts that differ only in white space."""
    rng = random.Random(4)

    def version(key):
        rows = [(f"k{i}", rng.choice(["a", "a ", "A", None]), rng.choice([1.0, None])) for i in rng.sample(range(60), 40)]
        return spark.createDataFrame(rows, f"{key} string, word string, number double")

    return [{table: version(key) for table, key in CH.KEYS.items()} for _ in range(2)]


def test_changes_bring_a_copy_up_to_date(spark, versions, tmp_path):
    earlier, later = versions
    found = CH.publish_changes(earlier, later, str(tmp_path)).cache()
    for table, key in CH.KEYS.items():
        named = found.filter(F.col("table") == table).select(F.col("record_key").alias(key))
        copy = earlier[table].join(named, key, "left_anti").unionByName(spark.read.parquet(f"{tmp_path}/{table}"))
        assert_same_rows(copy.collect(), later[table].collect())


def test_swapped_and_equal_versions(versions):
    earlier, later = (v["loans"] for v in versions)
    ahead = CH.record_changes(earlier, later, "loan_id").drop("later").collect()
    back = CH.record_changes(later, earlier, "loan_id").drop("later").collect()
    assert {r.change for r in ahead} == set(OPPOSITE)
    assert_same_rows([(r.record_key, OPPOSITE[r.change], r.changed_columns) for r in ahead], back)
    assert all((r.changed_columns != []) == (r.change == "changed") for r in ahead)
    assert CH.record_changes(earlier, earlier, "loan_id").count() == 0


def test_payments_that_both_runs_keep_are_left_out(spark, tmp_path):
    # Made-up payments: p1 stays, p2 has an earlier copy that lands late, p3 is new, the loan of p4 is, that of p5 never comes.
    schema = "transaction_id string, _ingest_seq bigint, landed_at timestamp, loan_id string, payment_date string, amount_paid decimal(18,2), payment_method string"
    row = lambda key, seq, loan, money: (key, seq, None, loan, "2026-01-05", Decimal(money), "Cash")
    known = spark.createDataFrame([row("p1", 1, "a", 1), row("p2", 5, "a", 2), row("p4", 6, "b", 4), row("p5", 7, "c", 5)], schema)
    newer = spark.createDataFrame([row("p1", 9, "a", 7), row("p2", 2, "a", -3), row("p3", 8, "a", 3)], schema)
    loans = [spark.createDataFrame([(x,) for x in ids], "loan_id string") for ids in ("a", "ab")]
    first, second = CH.payments_of_one_run(known, newer, *loans, str(tmp_path / "rows"))
    found = lambda df: sorted((r.transaction_id, int(r.amount_paid)) for r in df.collect())
    assert found(first) == [("p2", 2)] and found(second) == [("p2", 3), ("p3", 3), ("p4", 4)]
