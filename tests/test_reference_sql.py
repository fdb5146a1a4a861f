"""Every report that has reference SQL returns the same rows as DuckDB running that SQL over
the same tables, on a generated scale and on the copy full of odd rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from rillet.plans import export_lines, sales, steps, stores, water
from rillet.plans.reference_sql import reference_queries
from tests.compare import diff_rows

TABLES = ("purchase_lines", "purchases", "water_usage", "water_csv_lines")
REPORTS = {name: getattr(mod, name) for mod in (sales, export_lines, water, steps, stores)
           for name in reference_queries() if hasattr(mod, name)}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, folder, name):
    got = REPORTS[name](spark, folder)
    want = _duck(folder).execute(reference_queries()[name]).fetchall()
    rows = got.collect()
    assert [f.name for f in got.schema.fields] == [c for c in _columns(folder, name)]
    problems = diff_rows([tuple(r) for r in rows], want)
    assert not problems, "\n".join(problems)


def _columns(folder: str, name: str) -> list[str]:
    rel = _duck(folder).sql(reference_queries()[name])
    return list(rel.columns)
