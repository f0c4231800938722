"""The cleaning pipeline against a plain-Python version of its rules on random raw tables.

The random rows are made up for the test: repeated keys (first copy wins even
when later copies differ), null and unknown parents, null and negative
amounts, padded and mis-cased text, and dates that are valid, impossible or in
other formats.
"""

import datetime as dt
import decimal
import random
import re
import statistics

import pytest

from loanbook.plans import cleaning as C
from loanbook.schemas import CUSTOMERS_RAW, LOANS_RAW, REPAYMENTS_RAW
from loanbook.sources.raw import RawTables

DATES = ["2024-01-31", "2024-02-29", "2023-02-29", "2024-13-01", "0000-00-00", "2024/05/06", "20240506",
         " 2024-01-01", "2024-01-01 ", "2024-1-01", "", None, "NaT", "2025-12-31", "1999-11-30"]
STATUSES = ["Active", "Active", "Active", "Closed", "Written Off", "active", "Active ", None, "Settled"]
SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
LANDED = dt.datetime(2026, 1, 1)


def strict(text):
    if text is None or len(text) != 10 or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def money(rng, lo, hi):
    return decimal.Decimal(rng.randint(lo * 100, hi * 100)) / 100


def make_raw(rng):
    customers, seq = [], 0
    for i in range(40):
        cid = f"C{rng.randint(0, 29)}"
        seq += 1
        score = rng.choice([None, float(rng.randint(200, 999)), float(rng.randint(300, 900))])
        customers.append((cid, seq, rng.choice(["Retail", "SME", "retail", None]), rng.choice(["A", "B ", None]),
                          score, rng.choice(DATES), LANDED))
    # Later copies of a customer repeat the first copy's business columns.
    first = {}
    for i, row in enumerate(customers):
        if row[0] in first:
            f = first[row[0]]
            customers[i] = (row[0], row[1], f[2], f[3], f[4], f[5], LANDED)
        else:
            first[row[0]] = row
    loans, seq = [], 0
    for i in range(80):
        seq += 1
        loans.append((f"L{rng.randint(0, 59)}", seq, rng.choice([f"C{rng.randint(0, 35)}", "C1 ", None]),
                      rng.choice(["Auto", "Home", None]), rng.choice([None, money(rng, 1000, 90000)]),
                      money(rng, -20, 20), rng.choice([None, 6.0, 12.0, 18.0, 24.0, 36.0]), rng.choice(DATES),
                      rng.choice([None, -3, 0, 0, 15, 45, 75, 95, 200]), rng.choice(STATUSES), LANDED))
    repayments, seq = [], 0
    for i in range(200):
        seq += 1
        row = (f"T{i}", seq, rng.choice([f"L{rng.randint(0, 65)}", None]), rng.choice(DATES),
               rng.choice([None, money(rng, -500, 5000), decimal.Decimal("0.00")]), "UPI", LANDED)
        repayments.append(row)
        if rng.random() < 0.1:
            repayments.append(row)  # double-posted whole-row copy
    return customers, loans, repayments


def brute_force(customers, loans, repayments):
    def first_per_key(rows):
        kept = {}
        for r in rows:
            if r[0] not in kept or r[1] < kept[r[0]][1]:
                kept[r[0]] = r
        return kept

    counts = []
    c = first_per_key(customers)
    scores = [r[4] for r in c.values() if r[4] is not None]
    med = statistics.median(scores) if scores else None
    clean_c = {}
    filled = [r[4] if r[4] is not None else med for r in c.values()]
    counts += [len(customers) - len(c), sum(r[4] is None for r in c.values()),
               sum(s is not None and (s < 300 or s > 900) for s in filled),
               sum(strict(r[5]) is None for r in c.values())]
    for r, s in zip(c.values(), filled):
        s = None if s is None else min(max(s, 300.0), 900.0)
        clean_c[r[0]] = (r[0], r[2], r[3], s, strict(r[5]))
    lo = first_per_key(loans)
    orphan = [r for r in lo.values() if r[2] is None or r[2] not in clean_c]
    rest = [r for r in lo.values() if not (r[2] is None or r[2] not in clean_c)]
    kept = [r for r in rest if r[4] is not None]
    tenors = [r[6] for r in kept if r[6] is not None]
    tmed = statistics.median(tenors) if tenors else None
    counts += [len(loans) - len(lo), len(orphan), len(rest) - len(kept), sum(r[5] < 0 for r in kept),
               sum(r[6] is None for r in kept), sum(strict(r[7]) is None for r in kept),
               sum(r[9] not in ("Active", "Closed", "Written Off") for r in kept)]
    clean_l = {r[0]: (r[0], r[2], r[3], r[4], abs(r[5]), r[6] if r[6] is not None else tmed, strict(r[7]),
                      None if r[8] is None else max(r[8], 0), r[9]) for r in kept}
    rp = first_per_key(repayments)
    r_orphan = [r for r in rp.values() if r[2] is None or r[2] not in clean_l]
    r_rest = [r for r in rp.values() if not (r[2] is None or r[2] not in clean_l)]
    r_kept = [r for r in r_rest if r[4] is not None]
    counts += [len(repayments) - len(rp), len(r_orphan), len(r_rest) - len(r_kept), sum(r[4] < 0 for r in r_kept),
               sum(strict(r[3]) is None for r in r_kept)]
    clean_r = {r[0]: (r[0], r[2], strict(r[3]), abs(r[4]), r[5]) for r in r_kept}
    return clean_c, clean_l, clean_r, counts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cleaning_matches_python_rules(spark, seed):
    customers, loans, repayments = make_raw(random.Random(seed))
    raw = RawTables(spark.createDataFrame(customers, CUSTOMERS_RAW), spark.createDataFrame(loans, LOANS_RAW),
                    spark.createDataFrame(repayments, REPAYMENTS_RAW))
    staged = C.stage_all(raw)
    p = staged.portfolio()
    clean_c, clean_l, clean_r, counts = brute_force(customers, loans, repayments)
    assert {r.customer_id: tuple(r) for r in p.customers.collect()} == clean_c
    assert {r.loan_id: tuple(r) for r in p.loans.collect()} == clean_l
    assert {r.transaction_id: tuple(r) for r in p.repayments.collect()} == clean_r
    assert [r.rows_affected for r in C.quality_report(staged).collect()] == counts
