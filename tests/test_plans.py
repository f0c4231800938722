"""Plan shape: no Python UDFs, filters and projections reach the scan, skew-safe dedup."""

import os

import pytest

from loanbook import queries as q


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["delinquency_by_bucket", "delinquency_by_segment", "kpi_header",
                                  "saved_view_kpis", "sql_monthly_collections", "dpd_roll_rates"])
def test_no_python_in_hot_path(spark, source, name):
    plan = _plan(getattr(q, name)(spark, source))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark, source):
    plan = _plan(q.clean_customers(spark, source))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_metric_scans_read_only_needed_columns(spark, source):
    plan = _plan(q.active_exposure(spark, source))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "loans_raw" in line]
    assert scans
    for line in scans:
        assert "interest_rate" not in line and "tenor_months" not in line and "disbursement_date" not in line


def test_median_subquery_pruned_when_unused(spark, source):
    plan = _plan(q.delinquency_by_bucket(spark, source))
    assert "percentile" not in plan.lower()


def _public_queries():
    import inspect
    return sorted(name for name, fn in vars(q).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == q.__name__)


@pytest.mark.parametrize("name", _public_queries())
def test_no_cross_products_or_python_in_any_query(spark, source, name):
    df = getattr(q, name)(spark, source)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    for bad in ("NestedLoop", "Cartesian", "PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_listed_months_of_statements_are_not_shuffled(spark, source):
    plan = _plan(q.loan_statements(spark, source))
    listed = next(i for i, line in enumerate(plan.splitlines()) if "Generate explode" in line)
    assert not any("Exchange" in line or "Sort " in line for line in plan.splitlines()[:listed])
