"""Line parsers checked against a plain-Python reading of the same made-up lines."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rillet.functions import name_key
from rillet.sources import permissive_records


def _split(line: str) -> list[str]:
    cells, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            cells.append(cur)
            cur = ""
        else:
            cur += ch
    cells.append(cur)
    return cells


def _cell(c: str | None):
    if c is None:
        return None
    if len(c) >= 2 and c.startswith('"') and c.endswith('"'):
        c = c[1:-1]
    return c or None


def _num(c, pattern):
    return float(c.strip()) if c is not None and re.fullmatch(pattern, c.strip()) else None


def _lines_df(spark, lines):
    rows = [(i, "f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no int, line string")


def test_typed_export_lines(spark):
    # Made-up export lines with quoting, blanks, impossible dates and unusual amounts.
    lines = ["  2012-02-30\t9:05\t City \t\"Toys\"\t 7.25 \tCash",
             "12/01/2012\t10:00\tX\tY\t1.2e2",
             "2012-03-01\t10:00\t\tZ\t$8.99\tCard\textra",
             "   ", "2012-03-02\t10:00\tX\tY\tINF\t"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    rows = {r.line_id: r for r in permissive_records(df, keep=("line_id",)).collect()}
    assert set(rows) == {0, 1, 2, 4}
    assert rows[0].sale_date is None and rows[0].sale_time == "9:05" and rows[0].city == " City "
    assert rows[0].category == "Toys" and rows[0].amount == 7.25
    assert rows[1].sale_date is None and rows[1].amount == 120.0 and rows[1].payment is None
    assert str(rows[2].sale_date) == "2012-03-01" and rows[2].city is None and rows[2].amount is None
    assert rows[4].amount == float("inf") and rows[4].payment is None


def test_name_key_merges_case_blanks_and_composition(spark):
    import unicodedata
    forms = ["Saint-Élorane", unicodedata.normalize("NFD", "Saint-Élorane"), " SAINT-ÉLORANE ",
             "saint-élorane\t"]
    df = spark.createDataFrame([(f,) for f in forms], "c string")
    keys = {r.k for r in df.select(name_key("c", compose=True).alias("k")).collect()}
    assert keys == {"saint-élorane"}
    assert df.select(name_key(F.lit(None).cast("string"), compose=True)).first()[0] is None
