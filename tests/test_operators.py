"""Reusable operators checked against brute-force Python on small made-up data."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from rillet.operators import approx_quantiles, exact_quantiles, least_squares, running_total


def _groups(seed=3):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", "c", None]:
        for _ in range(rnd.randint(1, 60)):
            rows.append((g, rnd.choice([None, float(rnd.randint(-5, 40)), rnd.random() * 100])))
    rows.append(("solo", 7.0))
    return rows


def test_exact_quantiles_match_linear_interpolation(spark):
    rows = _groups()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p90, r.n) for r in
           exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, count_col="n").collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        if len(vals) == 0:
            assert g not in got
            continue
        p50, p90, n = got[g]
        assert n == len(vals)
        assert math.isclose(p50, np.quantile(vals, 0.5), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(p90, np.quantile(vals, 0.9), rel_tol=1e-9, abs_tol=1e-9)


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(5)
    rows = [("x", float(rnd.randint(0, 5000))) for _ in range(20000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = approx_quantiles(df, ["g"], "v", {"q": 0.9}).first().q
    vals = sorted(v for _, v in rows)
    n = len(vals)
    target = math.ceil(0.9 * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_running_total_along_a_global_order(spark):
    rnd = random.Random(9)
    rows = [(f"k{i:03d}", float(rnd.choice([1, 2, 3, 5]))) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    order = [F.col("v").desc(), F.col("k").asc()]
    out = running_total(df, order, "v", "cum", before_col="before", position_col="pos", partitions=4)
    got = sorted((r.pos, r.k, r.cum, r.before) for r in out.collect())
    want, acc = [], 0.0
    for pos, (k, v) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
        want.append((pos, k, acc + v, acc))
        acc += v
    assert got == want


def test_least_squares_per_group(spark):
    rows = [("a", 2000 + x, 3.0 + 2.0 * x + (0.5 if x % 2 else -0.5)) for x in range(10)]
    rows += [("a", 2003, 9.0), ("flat", 2001, 4.0), ("flat", 2001, 6.0)]
    df = spark.createDataFrame(rows, "g string, x int, y double")
    got = {r.g: r for r in least_squares(df, ["g"], "x", "y", center=2000).collect()}
    pts = [(x - 2000, y) for g, x, y in rows if g == "a"]
    slope, level = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
    assert math.isclose(got["a"].slope, slope, rel_tol=1e-9)
    assert math.isclose(got["a"].level, level, rel_tol=1e-9)
    assert got["a"].n_points == 11 and got["a"].n_x == 10
    assert got["flat"].slope is None and got["flat"].n_x == 1
