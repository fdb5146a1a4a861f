"""Loads of plain text and CSV files that arrive over time. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rillet.plans.export_lines import clean_and_quarantine
from rillet.session import LISTING_TASKS
from rillet.streaming import sales_feed
from rillet.streaming import current_totals, load_sales_feed, merge_category_totals
from rillet.streaming.sales_feed import daily_revenue_of

GOOD = "2012-01-02\t10:00\tA\tToys\t{}\tCash"
FILES = {
    "f1.tsv": [GOOD.format("1.5"), GOOD.format("1.5"), "", "2012-01-02\t10:00\tA\tToys\t9", GOOD.format("n/a")],
    "f2.tsv": [GOOD.format("1.5"), " " + GOOD.format("1.5"), GOOD.format("2").replace("-02", "-03"), GOOD.format("4").replace("01-02", "02-30")],
    "f3.tsv": [GOOD.format("10"), GOOD.format("-3").replace("2012-01-02", "02/01/2012")],
}
DAILY = {(dt.date(2012, 1, 2), 3, 13.0), (dt.date(2012, 1, 3), 1, 2.0), (None, 2, 1.0)}


def _deliver(folder, name: str, lines: list[str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


@pytest.mark.parametrize("order", [["f1.tsv", "f2.tsv", "f3.tsv"], ["f3.tsv", "f1.tsv", "f2.tsv"]])
def test_sales_feed_counts_each_sale_once(spark, tmp_path, order):
    landing, store, checkpoint = tmp_path / "landing", str(tmp_path / "store"), str(tmp_path / "ck")
    for i, name in enumerate(order):
        _deliver(landing / f"day{i}", name, FILES[name])
        load_sales_feed(spark, str(landing), store, checkpoint)
    _deliver(landing / "again", "copy-of-f1.tsv", FILES["f1.tsv"])
    got = load_sales_feed(spark, str(landing), store, checkpoint, max_files_per_batch=1)
    assert {tuple(r) for r in got.collect()} == DAILY and got.count() == 3
    bad = spark.read.parquet(os.path.join(store, "quarantine")).where("file not like '%copy%'").select("reason")
    assert sorted(r.reason for r in bad.collect()) == ["bad_amount", "blank", "too_few_fields"]


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    """A new checkpoint makes the feed start over with its first batch."""
    landing, store = tmp_path / "landing", str(tmp_path / "store")
    for name, lines in FILES.items():
        _deliver(landing, name, lines)
    for run in ("a", "b"):
        load_sales_feed(spark, str(landing), store, str(tmp_path / run))
    assert {tuple(r) for r in daily_revenue_of(spark, store).collect()} == DAILY


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path, monkeypatch):
    landing, store, seen = tmp_path / "landing", str(tmp_path / "store"), []
    for i in range(40):
        _deliver(landing / f"till{i}", "sales.tsv", [GOOD.format(i)])
    before, run = spark.conf.get(LISTING_TASKS), sales_feed.run_to_end
    monkeypatch.setattr(sales_feed, "run_to_end", lambda *args: (seen.append(int(spark.conf.get(LISTING_TASKS))), run(*args)))
    got = load_sales_feed(spark, str(landing), store, str(tmp_path / "ck"))
    assert [tuple(r) for r in got.collect()] == [(dt.date(2012, 1, 2), 40, 780.0)]
    assert seen == [4 * spark.sparkContext.defaultParallelism] and spark.conf.get(LISTING_TASKS) == before


def test_a_file_that_arrives_twice_in_one_merge_counts_once(spark, tmp_path):
    row = (1, dt.datetime(2012, 1, 3), "f.tsv", GOOD.format("6"))
    lines = spark.createDataFrame([row, row], "line_id long, landed_at timestamp, source_file string, line string")
    merge_category_totals(spark, str(tmp_path), lines)
    assert [(r.total_amount, r.n_lines) for r in current_totals(spark, str(tmp_path)).collect()] == [(6.0, 1)]


def test_quarantine_is_written_without_a_sort(spark, tmp_path, monkeypatch):
    """A write into partitions would sort all lines of a task in memory."""
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *_: pytest.fail("sorts by partition"))
    lines = spark.createDataFrame([(1, "f", "2012-01-01\t09:00\tA\tToys\t1.5\tCash"), (2, "f", " "), (3, "g", "a\tb")],
                                  "line_id long, source_file string, line string")
    clean, dropped = clean_and_quarantine(lines, str(tmp_path / "out"))
    assert [tuple(r) for r in clean.collect()] == [(1, "f", "Toys", 1.5, "Cash")]
    assert sorted(tuple(r) for r in dropped.collect()) == [(2, "f", "blank", " "), (3, "g", "too_few_fields", "a\tb")]
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == ["status=dropped", "status=kept"]
