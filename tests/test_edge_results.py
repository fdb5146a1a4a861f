"""Results worked out by hand for inputs that reports and jobs once got wrong."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rillet.plans import export_lines, sales, water
from rillet.plans.jobs import run_permissive_sales
from rillet.streaming.merge import current_totals, merge_category_totals

PURCHASES = "sale_date date, sale_time string, city string, category string, amount double, payment string"
PANEL = ("country string, year int, total_consumption double, per_capita double, agri_use double, industrial_use double, "
         "household_use double, rainfall double, groundwater_depletion double")


@pytest.mark.parametrize("report", [water.water_at_risk, water.water_risk_by_country, water.water_risk_by_year,
                                    water.water_risk_first_year, water.water_risk_streaks])
def test_nan_measures_count_as_high(spark, tmp_path, report):
    """The file's statistics leave NaN out, so they show low values only."""
    rows = {"country": ["A", "B"], "year": [2001, 2001], "total_consumption": [1.0, 1.0], "per_capita": [1.0, 1.0],
            "agri_use": [60.0, 60.0], "industrial_use": [1.0, 1.0], "household_use": [1.0, 1.0], "rainfall": [10.0, 10.0],
            "groundwater_depletion": [float("nan"), 1.0]}
    table = pa.table(rows).set_column(1, "year", pa.array(rows["year"], pa.int32()))
    pq.write_table(table, tmp_path / "water_usage.parquet")
    assert report(spark, str(tmp_path)).count() == 1


def test_a_file_split_over_two_batches_is_merged_in_full(spark, tmp_path):
    at = dt.datetime(2012, 1, 2)
    rows = [(i, at, "f.tsv", f"2012-01-01\t09:00\tX\tToys\t{i}.00\tCash") for i in range(1, 6)]
    lines = spark.createDataFrame(rows, "line_id long, landed_at timestamp, source_file string, line string")
    store = str(tmp_path / "store")
    for part, files in (("line_id in (1, 4)", 1), ("line_id not in (1, 4)", 1), ("line_id = 4", 0), ("true", 0)):
        assert merge_category_totals(spark, store, lines.where(part)) == files
    assert [tuple(r) for r in current_totals(spark, store).collect()] == [("Toys", 15.0, 5, "f.tsv")]


def test_permissive_preview_starts_with_the_first_file(spark, tmp_path):
    line = "2012-01-0{}\t09:00\tX\tToys\t1.00\tCash\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.tsv").write_text(line.format(1) + line.format(2))
    (tmp_path / "in" / "b.tsv").write_text(line.format(3) * 500)
    run = run_permissive_sales(spark, str(tmp_path / "in"), str(tmp_path / "out"), preview_rows=3)
    assert [r.sale_date.day for r in run.preview] == [1, 2, 3]
    assert [tuple(r) for r in run.result.collect()] == [("Toys", 502.0)]
    assert run.result.inputFiles() and all("/out/" in f for f in run.result.inputFiles())


def test_empty_city_names_are_counted(spark):
    day = dt.date(2012, 1, 1)
    rows = [(day, None, c, "Toys", 1.0, None) for c in ("", "", None)]
    assert sales.distinct_cities_approx(spark.createDataFrame(rows, PURCHASES)).collect()[0].approx_cities == 1


def test_zero_revenue_has_no_shares(spark):
    rows = [(None, None, "X", "Toys", a, None) for a in (5.0, -5.0)]
    df = spark.createDataFrame(rows, PURCHASES)
    assert [tuple(r) for r in sales.category_share(df).collect()] == [("Toys", 0.0, None)]
    assert [tuple(r) for r in sales.city_pareto(df).collect()] == [(1, "X", 0.0, None)]


def test_fixed_rows_of_reports_on_empty_tables(spark):
    total = sales.city_category_rollup(spark.createDataFrame([], PURCHASES)).collect()
    assert [tuple(r) for r in total] == [("all", None, None, 0, None)]
    grid = water.threshold_sensitivity(spark.createDataFrame([], PANEL)).collect()
    assert len(grid) == 25 and {(r.n_records, r.n_countries) for r in grid} == {(0, 0)}


def test_country_rollup_and_inequality(spark):
    """Spellings and repeats count once; half of 8 is used by the largest country alone."""
    rows = [(c, y, x, *[1.0] * 6) for c, y, x in (
        ("A", 2001, 5.0), (" a", 2001, 4.0), ("A", 2004, float("nan")), ("B", 2001, 2.0), ("C", 2001, 1.0), ("D", 2002, 0.0))]
    df = spark.createDataFrame(rows, PANEL)
    rollup = {r.country_key: tuple(r)[1:] for r in water.country_key_panel_rollup(df).collect()}
    assert rollup["a"] == (5.0, 2, 1, 2001, 2004, 2)
    got = {r.year: tuple(r)[1:] for r in water.consumption_inequality(df).collect()}
    assert got == {2001: (3, pytest.approx(8 / 24), 1), 2002: (1, None, None)}


def test_late_lines_restate_revenue(spark):
    line = "2012-01-01\t09:00\tX\tToys\t{}\tCash"
    rows = [(line.format(a), dt.datetime(2012, 1, day, 12)) for a, day in ((30, 1), (10, 3), (30, 4), ("NaN", 3), ("x", 3))]
    got = export_lines.revenue_restatement(spark.createDataFrame(rows, "line string, landed_at timestamp")).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(0, 1, 30.0, 30.0, 0.75), (2, 1, 10.0, 40.0, 1.0)]
