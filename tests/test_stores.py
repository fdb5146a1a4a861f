"""The sales store reads little for one statement, and stored summaries answer periods within
their error. All sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.plans import stores

SCHEMA = "sale_date date, sale_time string, city string, category string, amount double, payment string"


@pytest.fixture(scope="module")
def purchases(spark):
    cities = F.concat(F.lit("City"), F.lpad((F.col("id") % 400).cast("string"), 3, "0"))
    return spark.range(120_000).select(
        F.date_add(F.lit("2012-01-01").cast("date"), (F.col("id") % 60).cast("int")).alias("sale_date"), F.lit("10:00").alias("sale_time"),
        cities.alias("city"), F.lit("Toys").alias("category"), (F.rand(3) * 100).alias("amount"), F.lit("Cash").alias("payment"))


def test_a_statement_reads_one_month_and_few_row_groups(spark, purchases, tmp_path):
    store = str(tmp_path / "store")
    stores.write_sales_store(purchases, store, row_group_bytes=64 << 10)
    statement = stores.city_statement(spark, store, dt.date(2012, 1, 1), " CITY007 ")
    plan = re.sub(r"\s+", " ", statement._jdf.queryExecution().executedPlan().toString())
    assert re.search(r"PartitionFilters: \[[^]]*month[^]]* = 2012-01", plan) and "EqualTo(city_key,city007)" in plan
    want = purchases.where("city = 'City007' and month(sale_date) = 1").agg(F.count("*"), F.sum("amount")).first()
    row = statement.first()
    assert row.n_sales == want[0] and math.isclose(row.revenue, want[1])
    ranges = [[(s.min, s.max) for s in [pq.ParquetFile(f).metadata.row_group(g).column(6).statistics]][0]
              for f in (tmp_path / "store" / "month=2012-01").glob("*.parquet") for g in range(pq.ParquetFile(f).metadata.num_row_groups)]
    assert sum(low <= "city007" <= high for low, high in ranges) <= len(ranges) / 3


def test_a_rerun_replaces_its_months_only(spark, tmp_path):
    store = str(tmp_path / "store")
    row = lambda day, amount: (day, "10:00", "A", "Toys", amount, "Cash")
    january, february = dt.date(2012, 1, 5), dt.date(2012, 2, 5)
    stores.write_sales_store(spark.createDataFrame([row(january, 1.0), row(february, 2.0), row(None, 3.0)], SCHEMA), store)
    stores.write_sales_store(spark.createDataFrame([row(february, 5.0), row(february, 5.0)], SCHEMA), store)
    got = {r.month: (r.n_sales, r.revenue) for r in stores.statements(stores.read_sales_store(spark, store)).collect()}
    assert got == {dt.date(2012, 1, 1): (1, 1.0), dt.date(2012, 2, 1): (2, 10.0), None: (1, 3.0)}


def test_period_quantiles_from_summaries_alone(spark, tmp_path):
    rng = random.Random(9)
    rows = [(dt.date(2012, 1, 1) + dt.timedelta(days=rng.randrange(200)), rng.choice([-5.0, rng.lognormvariate(3, 1)])) for _ in range(60_000)]
    rows += [(None, 1.0), (dt.date(2012, 1, 1), None), (dt.date(2012, 1, 1), float("nan")), (dt.date(2013, 5, 5), 7.5)]
    path = os.path.join(str(tmp_path), "summaries")
    stores.write_daily_summaries(spark.createDataFrame(rows, "sale_date date, amount double"), path)
    stored = spark.read.parquet(path)
    assert stored.agg(F.max(F.length("sketch"))).first()[0] < 40_000
    got = stores.period_quantiles(stored).collect()
    assert sorted({r.period_type for r in got}) == ["month", "quarter", "year"] and len(got) == 8 + 4 + 2
    for r in got:
        months = {"month": 1, "quarter": 3, "year": 12}[r.period_type]
        key = lambda d: (d.year, (d.month - 1) // months)
        amounts = sorted(a for d, a in rows if d and a is not None and a == a and key(d) == key(r.period_start))
        assert r.n_amounts == len(amounts)
        for q, value in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            places = [i for i, a in enumerate(amounts, 1) if a == value]
            assert min(abs(i - math.ceil(q * len(amounts))) for i in places) <= max(1, 0.01 * len(amounts))
