"""Column expressions: bucket edges, strict dates, selection semantics."""

import datetime as dt

from pyspark.sql import functions as F

from loanbook.functions import bucket_ordinal, dpd_bucket, in_array, in_selection, month_label, strict_date


def test_bucket_edges_belong_to_the_lower_bucket(spark):
    values = [0, 1, 30, 31, 60, 61, 90, 91, 240, -1, None]
    df = spark.createDataFrame([(v,) for v in values], "dpd int")
    got = [(r.dpd, r.b, r.o) for r in df.select("dpd", dpd_bucket("dpd").alias("b"),
                                                bucket_ordinal(dpd_bucket("dpd")).alias("o")).collect()]
    expected_labels = ["0 - Current", "1-30 DPD", "1-30 DPD", "31-60 DPD", "31-60 DPD", "61-90 DPD", "61-90 DPD",
                       "90+ DPD", "90+ DPD", "90+ DPD", "90+ DPD"]
    assert [b for _, b, _ in got] == expected_labels
    assert [o for _, _, o in got] == [0, 1, 1, 2, 2, 3, 3, 4, 4, 4, 4]


def test_strict_date_accepts_only_real_dates_in_the_exact_shape(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-13-01", "0000-00-00", "2024-1-01", " 2024-01-01", "2024-01-01 ",
             "20240101", "2024/01/01", "2024-01-01T00:00", "", None, "1999-12-31"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(strict_date("t").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 11 + [dt.date(1999, 12, 31)]
    months = df.select(month_label(strict_date("t")).alias("m")).collect()
    assert months[0].m == "2024-02" and months[2].m is None


def test_selection_none_means_all_empty_means_nothing_null_is_in_no_list(spark):
    df = spark.createDataFrame([("SME",), ("sme",), (None,)], "s string")

    def kept(values):
        return sorted(r.s or "<null>" for r in df.filter(in_selection("s", values)).collect())

    assert kept(None) == ["<null>", "SME", "sme"]
    assert kept([]) == []
    assert kept(["SME", "SME"]) == ["SME"]
    assert kept(["SME", None]) == ["SME"]
    lists = [None, [], ["SME", "SME"], ["sme", None]]
    pairs = spark.createDataFrame([(a, s) for a in lists for s in ("SME", "sme", None)],
                                  "a array<string>, s string")
    rows = pairs.filter(in_array("s", "a")).groupBy(F.to_json("a").alias("a")).count().collect()
    counts = {r.a: r["count"] for r in rows}
    assert counts == {None: 3, '["SME","SME"]': 1, '["sme",null]': 1}
