"""Physical-plan properties that matter at scale: filters and column choices reach the
Parquet scan, top-k stays distributed, per-group limits run before the shuffle and no
report evaluates Python per row."""

from __future__ import annotations

import os

import pytest

from rillet.plans import export_lines, sales, water


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_risk_filters_are_pushed_into_the_scan(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(water.water_at_risk(spark, tables))
    pushed = plan[plan.index("PushedFilters: ["):].split("]")[0]
    assert "LessThan(rainfall,1000.0)" in pushed
    # Row-group statistics leave out NaN, which passes these tests.
    assert "GreaterThan(groundwater_depletion" not in pushed.replace("Or(", "") or "IsNaN" in pushed


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(sales.sales_by_category(spark, tables))
    assert "ReadSchema: struct<category:string,amount:double>" in plan


def test_top_consumers_is_a_distributed_top_k(spark, tables):
    assert "TakeOrderedAndProject" in _plan(water.water_top_consumers(spark, tables))


def test_per_group_top_n_limits_before_the_shuffle(spark, tables):
    plan = _plan(sales.sales_top_cities_per_category(spark, tables))
    assert "WindowGroupLimit" in plan


def test_aggregations_are_partial_before_the_exchange(spark, tables):
    plan = _plan(sales.sales_by_payment(spark, tables))
    assert plan.count("HashAggregate") >= 2 and "Exchange hashpartitioning(payment" in plan


REPORTS = [getattr(mod, n) for mod in (sales, export_lines, water) for n in dir(mod)
           if (n.startswith("sales_") or n.startswith("water_"))
           and getattr(getattr(mod, n), "__module__", None) == mod.__name__]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_evaluation_in_reports(spark, tables, report):
    plan = _plan(report(spark, tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
