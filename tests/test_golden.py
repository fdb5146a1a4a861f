"""Hand-built inputs with odd rows, and the exact results the two sales jobs, the water
analyses and the scalar rules must give on them."""

from __future__ import annotations

import math

import pytest

from rillet.functions import parse_double_lenient, parse_double_strict, round_cents, round_half_up
from rillet.plans import export_lines, water

# Twelve made-up export lines: duplicates of real-looking sales plus every kind of damage.
DIRTY = [
    "2012-01-01\t09:00\tSan Jose\tMen's Clothing\t214.05\tAmex",
    "2012-01-01\t09:00\tSan Jose\tWomen's Clothing\t153.57\tVisa",
    "2012-01-01\t09:00\tSan Jose\tMen's Clothing\t10.00\tCash\textra",
    "",
    "2012-01-01\t09:00\tSan Jose\tMusic\t5.00",
    "2012-01-01\t09:00\tSan Jose\tMusic\t7.00\t",
    "2012-01-01\t09:00\tSan Jose\tToys\tabc\tVisa",
    "2012-01-01\t09:00\tSan Jose\t\t3.00\tVisa",
    "\t09:00\tSan Jose\tBooks\t4.00\tVisa",
    '2012-01-01\t09:00\tSan Jose\t"Books"\t2.00\tVisa',
    "2012-01-01\t09:00\tSan Jose\tRefunds\t-0.125\tVisa",
    "2012-01-01\t09:00\tSan Jose\tMusic\t 1e1 \tVisa",
]


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [(i, "f.tsv", line) for i, line in enumerate(DIRTY)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line string")


def test_strict_totals_drop_malformed_lines(dirty):
    got = {r["category"]: r["total_sales"] for r in export_lines.strict_totals(dirty).collect()}
    assert got == {"Men's Clothing": 224.05, "Women's Clothing": 153.57, "Music": 10.0,
                   '"Books"': 2.0, "": 3.0, "Refunds": -0.12}


def test_permissive_totals_keep_every_record(dirty):
    got = {r["category"]: r["total_sales"] for r in export_lines.permissive_totals(dirty).collect()}
    assert got == {"Men's Clothing": 224.05, "Women's Clothing": 153.57, "Music": 22.0,
                   "Books": 6.0, None: 3.0, "Refunds": -0.13, "Toys": None}


def test_quarantine_reasons(dirty):
    got = {r["line_id"]: r["reason"] for r in export_lines.quarantine(dirty).collect()}
    assert got == {3: "blank", 4: "too_few_fields", 5: "too_few_fields", 6: "bad_amount",
                   8: "too_few_fields"}


def test_input_counts(dirty):
    row = export_lines.input_counts(dirty).first()
    assert (row.n_lines, row.n_records, row.n_kept_strict) == (12, 11, 7)


def test_ranked_result_order(dirty):
    rows = export_lines.ranked(export_lines.permissive_totals(dirty)).collect()
    assert [r.category for r in rows] == ["Men's Clothing", "Women's Clothing", "Music", "Books",
                                          None, "Refunds", "Toys"]


# Made-up water rows pinning NULL keys, repeated years, strict bounds and rounding order.
WATER = [
    ("A", 2000, 100.0, 200.0, 60.0, 10.0, 30.0, 500.0, 3.004),
    ("A", 2000, 300.0, 100.0, 60.0, 10.0, 30.0, 500.0, 4.0),
    ("A", 2001, None, 300.0, 60.0, 10.0, 30.0, 500.0, 3.0),
    ("B", 2000, 200.0, None, 50.0, 10.0, 40.0, 500.0, 4.0),
    ("B", 2001, 200.0, 100.0, 60.0, 10.0, 30.0, 1000.0, 4.0),
    ("C", 1999, 50.0, 50.0, 60.0, 10.0, 30.0, 999.96, 4.0),
    ("C", None, 70.0, 50.0, 60.0, 10.0, 30.0, None, 4.0),
]
WATER_SCHEMA = ("country string, year int, total_consumption double, per_capita double, agri_use double, "
                "industrial_use double, household_use double, rainfall double, groundwater_depletion double")


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(WATER, WATER_SCHEMA)


def test_top_consumers(panel):
    rows = [tuple(r) for r in water.top_consumers(panel).collect()]
    assert rows == [("A", 200.0, 3), ("B", 200.0, 2), ("C", 60.0, 1)]


def test_yearly_trend(panel):
    rows = [tuple(r) for r in water.yearly_trend(panel).collect()]
    assert rows == [(None, 70.0, 50.0, 1), (1999, 50.0, 50.0, 1), (2000, 600.0, 150.0, 3),
                    (2001, 200.0, 200.0, 2)]


def test_at_risk_filters_raw_values_then_rounds(panel):
    rows = sorted(tuple(r) for r in water.at_risk(panel).collect())
    assert rows == [("A", 2000, 100.0, 3.0, 60.0, 500.0), ("A", 2000, 300.0, 4.0, 60.0, 500.0),
                    ("C", 1999, 50.0, 4.0, 60.0, 1000.0)]


def test_risk_distributions_have_no_zero_rows(panel):
    risk = water.at_risk(panel)
    assert [tuple(r) for r in water.risk_by_country(risk).collect()] == [("A", 2), ("C", 1)]
    assert [tuple(r) for r in water.risk_by_year(risk).collect()] == [(1999, 1), (2000, 2)]


def test_nan_passes_greater_than_and_fails_less_than(spark):
    nan = float("nan")
    df = spark.createDataFrame([("N", 2000, 1.0, 1.0, nan, 1.0, 1.0, 10.0, nan),
                                ("R", 2000, 1.0, 1.0, 60.0, 1.0, 1.0, nan, 5.0)], WATER_SCHEMA)
    rows = water.at_risk(df).collect()
    assert [r.country for r in rows] == ["N"]
    assert math.isnan(rows[0].agri_use) and math.isnan(rows[0].groundwater_depletion)


STRICT_TOKENS = {"1.5": 1.5, " 1.5 ": 1.5, "1e3": 1000.0, "1.5d": 1.5, "1.5F": 1.5, "0x1p3": 8.0,
                 "NaN": "nan", "Infinity": math.inf, "-Infinity": -math.inf, "nan": None, "inf": None,
                 "1_000": None, "1,5": None, "$3": None, "": None, ".5": 0.5, "3.": 3.0, "+15.00": 15.0,
                 "1.2.3": None, "n/a": None, "-": None}
LENIENT_TOKENS = {**STRICT_TOKENS, "0x1p3": None, "nan": "nan", "inf": math.inf, "-INF": -math.inf,
                  "Infinity": math.inf, "-nan": "nan", "infinity": math.inf}


def _check(spark, fn, table):
    df = spark.createDataFrame([(t,) for t in table], "t string")
    got = {r.t: r.v for r in df.select("t", fn("t").alias("v")).collect()}
    for token, want in table.items():
        value = got[token]
        if want == "nan":
            assert value is not None and math.isnan(value), token
        else:
            assert value == want, token


def test_strict_number_rule(spark):
    _check(spark, parse_double_strict, STRICT_TOKENS)


def test_lenient_number_rule(spark):
    _check(spark, parse_double_lenient, LENIENT_TOKENS)


def test_two_rounding_rules(spark):
    values = [0.125, -0.125, 0.285, 1.005, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select(round_cents("v").alias("c"), round_half_up("v", 2).alias("h")).collect()
    cents = [r.c for r in rows]
    half = [r.h for r in rows]
    assert cents == [0.13, -0.12, 0.28, 1.0, 0.0, 9.223372036854776e16]
    assert half[:4] == [0.13, -0.13, 0.29, 1.01] and math.isnan(half[4]) and half[5] == math.inf


def test_strict_and_lenient_agree_on_clean_whole_cent_lines(spark):
    lines = [(i, "f", f"2012-01-0{1 + i % 9}\t10:00\tCity\tCat{i % 3}\t{(i * 37) % 1000}.{i % 100:02d}\tVisa")
             for i in range(300)]
    df = spark.createDataFrame(lines, "line_id long, source_file string, line string")
    strict = {r[0]: r[1] for r in export_lines.strict_totals(df).collect()}
    loose = {r[0]: r[1] for r in export_lines.permissive_totals(df).collect()}
    assert strict == loose
