"""Properties that hold for any input: agreement of the two number rules on plain
decimals, independence from partitioning, and distributions that add up."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions import parse_double_lenient, parse_double_strict
from rillet.plans import sales, water
from tests.test_golden import WATER_SCHEMA

decimals = st.builds(
    lambda sign, whole, frac, exp: f"{sign}{whole}{'.' + frac if frac is not None else ''}{exp or ''}",
    st.sampled_from(["", "+", "-"]), st.integers(0, 10**6).map(str),
    st.one_of(st.none(), st.text("0123456789", min_size=0, max_size=4)),
    st.one_of(st.none(), st.integers(-20, 20).map(lambda e: f"e{e}")))


@settings(max_examples=40, deadline=None)
@given(st.lists(decimals, min_size=1, max_size=30))
def test_both_number_rules_read_plain_decimals_like_python(spark, tokens):
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    rows = df.select("t", parse_double_strict("t").alias("s"), parse_double_lenient("t").alias("l")).collect()
    for r in rows:
        assert r.s == r.l == float(r.t)


amounts = st.one_of(st.none(), st.integers(-5000, 500000).map(lambda c: c / 100))
purchase_rows = st.lists(st.tuples(st.sampled_from(["A", "B", "b", " B", None]), amounts),
                         min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(purchase_rows, st.integers(1, 7))
def test_category_totals_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "category string, amount double")
    one = sorted(map(tuple, sales.category_totals(df.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, sales.category_totals(df.repartition(parts)).collect()), key=repr)
    assert one == many


measure = st.one_of(st.none(), st.just(float("nan")), st.floats(-10, 2000))
water_rows = st.lists(st.tuples(st.sampled_from(["X", "Y", None]), st.one_of(st.none(), st.integers(1999, 2002)),
                                measure, measure, measure, measure, measure, measure, measure),
                      min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(water_rows)
def test_risk_distributions_add_up_to_the_risk_records(spark, rows):
    df = spark.createDataFrame(rows, WATER_SCHEMA)
    risk = water.at_risk(df)
    n = risk.count()
    by_country = water.risk_by_country(risk).agg(F.sum("n_records")).first()[0]
    by_year = water.risk_by_year(risk).agg(F.sum("n_records")).first()[0]
    assert (by_country or 0) == n == (by_year or 0)
    expected = sum(1 for r in rows if r[8] is not None and r[4] is not None and r[7] is not None
                   and (math.isnan(r[8]) or r[8] > 3.0) and (math.isnan(r[4]) or r[4] > 50.0)
                   and not math.isnan(r[7]) and r[7] < 1000.0)
    assert n == expected


cell_text = st.text(alphabet='ab ,"1.', max_size=6)
csv_lines = st.lists(st.one_of(cell_text, cell_text.map(lambda t: '"' + t.replace('"', "") + '"')),
                     min_size=1, max_size=6).map(",".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(csv_lines, min_size=1, max_size=20))
def test_csv_cells_match_a_plain_splitter(spark, lines):
    from rillet.functions import split_csv_cells

    def plain(line):
        cells, cur, i = [], "", 0
        while True:
            if line.startswith('"', i):
                end = line.find('"', i + 1)
                if end != -1 and (end + 1 == len(line) or line[end + 1] == ","):
                    cells.append(line[i:end + 1])
                    i = end + 2
                    if end + 1 == len(line):
                        return cells
                    continue
            nxt = line.find(",", i)
            if nxt == -1:
                cells.append(line[i:])
                return cells
            cells.append(line[i:nxt])
            i = nxt + 1

    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.c for r in df.select(split_csv_cells("line").alias("c")).collect()]
    assert got == [plain(x) for x in lines]
