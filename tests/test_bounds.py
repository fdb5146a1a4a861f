"""Reports whose result is approximate or left partly open, checked against exact
computations over the same tables (generated scale and the odd-rows copy)."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from rillet.plans import sales, water


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _rank_ok(values, got, q, tol=0.01):
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got or (math.isnan(v) and math.isnan(got))]
    return any(abs(r - target) <= tol * n for r in ranks)


def test_amount_quantiles_within_rank_error(spark, folder):
    df = _table(folder, "purchases")
    df = df[df.amount.notna()]
    got = sales.sales_amount_quantiles_approx(spark, folder).collect()
    groups = {k: g.amount.tolist() for k, g in df.assign(k=df.category.fillna("<none>")).groupby("k")}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.category if r.category is not None else "<none>"]
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            assert _rank_ok(vals, v, q), (r.category, q)


def test_per_capita_quartiles_within_rank_error(spark, folder):
    df = _table(folder, "water_usage")
    df = df[df.year.notna() & df.per_capita.notna()]
    got = water.water_per_capita_quantiles_approx(spark, folder).collect()
    for r in got:
        vals = df[df.year == r.year].per_capita.tolist()
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, v, q), (r.year, q)


def test_distinct_cities_within_five_percent(spark, folder):
    df = _table(folder, "purchases")
    df = df[df.sale_date.notna()]
    exact = df.groupby("sale_date").city.nunique()
    got = {r.sale_date: r.approx_cities for r in sales.sales_distinct_cities_approx(spark, folder).collect()}
    assert len(got) == len(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, folder):
    df = _table(folder, "purchases")
    n = len(df)
    counts = df.city.value_counts()
    got = {r.city: r.est_rows for r in sales.sales_heavy_hitter_cities_approx(spark, folder).collect()}
    for city, c in counts.items():
        if c >= 0.01 * n:
            assert city in got
        if c < 0.009 * n:
            assert city not in got
    for city, est in got.items():
        assert abs(est - counts[city]) <= 0.001 * n


def test_panel_dedup_takes_whole_rows(spark, folder):
    df = _table(folder, "water_usage")
    df = df[df.country.notna() & df.year.notna()].copy()
    df["key"] = df.country.str.strip().str.lower()
    measures = ["total_consumption", "per_capita", "agri_use", "industrial_use", "household_use",
                "rainfall", "groundwater_depletion"]
    rows = {}
    for r in df.itertuples():
        rows.setdefault((r.key, int(r.year)), []).append(tuple(getattr(r, m) for m in measures))
    got = water.water_panel_dedup(spark, folder).collect()
    assert len(got) == len(rows)

    def same(a, b):
        return all((x is None and (y is None or (isinstance(y, float) and math.isnan(y)))) or x == y
                   or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
                   for x, y in zip(a, b))

    for r in got:
        candidates = rows[(r.country_key, r.year)]
        assert r.n_source_rows == len(candidates)
        assert any(same(tuple(r[m] for m in measures), c) for c in candidates)
