"""Spark results against brute-force Python versions on small inputs built by the tests."""

import random
from fractions import Fraction

import pytest

from loanbook import queries as q
from loanbook.functions.numeric import rounded_ratio
from loanbook.operators.rules import keep_first, removed_copies
from loanbook.plans import dashboard as D
from loanbook.plans import metrics as M
from loanbook.sources.raw import read_raw

from tests.compare import assert_same_rows
from tests.conftest import dataset


def _round_half_away(n: int, d: int, places: int, scale: int) -> float:
    x = Fraction(n * scale, d)
    q10 = x * 10 ** places
    sign = -1 if q10 < 0 else 1
    whole = int(abs(q10) + Fraction(1, 2))
    return sign * whole / 10 ** places


def test_rounded_ratio_matches_exact_fractions(spark):
    rng = random.Random(5)
    cases = [(1, 8, 2, 1), (5, 1000, 2, 1), (-5, 1000, 2, 1), (2, 3, 2, 100), (1, 3, 1, 1), (0, 7, 2, 1)]
    cases += [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6), rng.randint(0, 3), rng.choice([1, 100]))
              for _ in range(300)]
    rows = spark.createDataFrame([(n, d) for n, d, _, _ in cases], "n long, d long")
    for places, scale in {(p, s) for _, _, p, s in cases}:
        got = rows.select("n", "d", rounded_ratio("n", "d", places, scale).alias("r")).collect()
        for r in got:
            assert r.r == _round_half_away(r.n, r.d, places, scale), (r.n, r.d, places, scale)
    zero = spark.createDataFrame([(1, 0)], "n long, d long").select(rounded_ratio("n", "d", 2).alias("r")).first()
    assert zero.r is None


def test_keep_first_and_removed_copies_match_python(spark):
    rng = random.Random(9)
    rows = []
    for key in range(60):
        for _ in range(rng.choice([1, 1, 2, 3, 7])):
            seq = rng.randint(0, 5)
            rows.append((f"K{key}", seq, f"v{seq}"))
        if key % 10 == 0:  # whole-row copies sharing the first arrival order
            rows.append(rows[-1])
    rows.append((None, 1, "null key"))
    rows.append((None, 1, "null key"))
    df = spark.createDataFrame(rows, "k string, _ingest_seq long, v string")
    kept = {r.k: (r._ingest_seq, r.v) for r in keep_first(df, "k").collect()}
    expected = {}
    for k, seq, v in rows:
        if k not in expected or seq < expected[k][0]:
            expected[k] = (seq, v)
    assert kept == expected
    removed = sorted((r.k or "", r._ingest_seq) for r in removed_copies(df.select("k", "_ingest_seq"), "k").collect())
    brute = sorted((k or "", s) for k, s, _ in rows)
    for k, (seq, _) in expected.items():
        brute.remove((k or "", seq))
    assert removed == brute


@pytest.fixture(scope="module")
def odd(data_dir):
    return dataset(data_dir, "odd")


def test_saved_views_equal_one_selection_at_a_time(spark, odd):
    portfolio = q._portfolio(spark, odd)
    views = read_raw(spark, odd, "saved_views").collect()
    kpis = {r.view_id: r for r in q.saved_view_kpis(spark, odd).collect()}
    charts = q.saved_view_bucket_chart(spark, odd).collect()
    months = q.saved_view_monthly_collections(spark, odd).collect()
    for v in views:
        sel = D.Selection(v.segments, v.loan_types, v.states)
        kept = D.filter_portfolio(portfolio, sel)
        k = M.kpi_header(kept).collect()
        got = kpis[v.view_id]
        assert_same_rows([(got.active_exposure, got.delinquency_rate_pct, got.recovery_rate_pct, got.avg_dpd)],
                         [tuple(k[0])])
        assert_same_rows([tuple(r)[1:] for r in charts if r.view_id == v.view_id],
                         M.delinquency_by_bucket(kept.loans).collect(), ordered=True)
        assert_same_rows([tuple(r)[1:] for r in months if r.view_id == v.view_id],
                         M.monthly_collections(kept.repayments).collect())


def test_page_index_serves_any_page_in_key_order(spark, odd):
    import tempfile
    loans = q.loan_drilldown(spark, odd, segments=["Retail", "SME"])
    ids = sorted(r.loan_id for r in loans.select("loan_id").collect())
    index = D.build_page_index(loans, "loan_id", tempfile.mkdtemp(prefix="pages-"), partitions=5)
    assert index.rows == len(ids)
    size = 97
    for number in [0, 1, 7, len(ids) // size, len(ids) // size + 1]:
        got = [r.loan_id for r in index.page(spark, number, size).collect()]
        assert got == ids[number * size:(number + 1) * size]
    assert [r.loan_id for r in D.page(loans, "loan_id", 2, size).collect()] == ids[2 * size:3 * size]
