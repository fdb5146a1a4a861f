"""Every table-level report runs on an empty table and on a table of NULL-only rows."""

from __future__ import annotations

import inspect

import pytest

from rillet.plans import export_lines, sales, water
from tests.test_golden import WATER_SCHEMA

PURCHASES = "sale_date date, sale_time string, city string, category string, amount double, payment string"
LINES = "line_id long, landed_at timestamp, source_file string, line string"


def _reports(module, first_param):
    out = []
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ != module.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        if params and params[0].name == first_param and all(p.default is not p.empty for p in params[1:]):
            out.append(fn)
    return out


CASES = ([(f, PURCHASES) for f in _reports(sales, "purchases")]
         + [(f, WATER_SCHEMA) for f in _reports(water, "water")]
         + [(f, LINES) for f in _reports(export_lines, "lines")])


@pytest.mark.parametrize("report,schema", CASES, ids=lambda c: getattr(c, "__name__", "schema"))
def test_report_handles_empty_and_null_tables(spark, report, schema):
    empty = spark.createDataFrame([], schema)
    report(empty).collect()
    n_cols = len(schema.split(","))
    nulls = [tuple([None] * n_cols)] * 3
    if schema == LINES:
        nulls = [(i, None, "f", "") for i in range(3)]
    report(spark.createDataFrame(nulls, schema)).collect()
