"""File-to-file jobs on small folders the tests write: round trips, reruns and summaries."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from rillet.plans.jobs import run_permissive_sales, run_strict_sales
from tests.test_golden import DIRTY


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="rillet-job-")


def _write(path: str, name: str, lines: list[str]) -> None:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_strict_job_writes_sorted_text_and_reads_it_back_ranked(spark, folder):
    src, dst = os.path.join(folder, "in"), os.path.join(folder, "out")
    _write(os.path.join(src, "2012-01-01"), "a.tsv", DIRTY[:6])
    _write(os.path.join(src, "2012-01-02"), "b.tsv", DIRTY[6:])
    first = run_strict_sales(spark, src, dst).collect()
    again = run_strict_sales(spark, src, dst).collect()
    assert first == again
    assert [(r.category, r.total_sales) for r in again] == [
        ("Men's Clothing", 224.05), ("Women's Clothing", 153.57), ("Music", 10.0), ("", 3.0),
        ('"Books"', 2.0), ("Refunds", -0.12)]
    parts = glob.glob(os.path.join(dst, "part-*"))
    assert len(parts) == 1
    stored = open(parts[0], encoding="utf-8").read().splitlines()
    assert stored == sorted(stored) and stored[0] == "\t3.0" and len(stored) == 6


def test_permissive_job_counts_previews_and_writes_csv(spark, folder):
    src, dst = os.path.join(folder, "in"), os.path.join(folder, "out")
    _write(src, "a.tsv", DIRTY)
    run = run_permissive_sales(spark, src, dst)
    assert run.records_read == 11 and len(run.preview) == 5
    assert run.preview[0].category == "Men's Clothing"
    back = spark.read.option("header", True).schema("category string, total_sales double").csv(dst)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, run.result.collect()), key=repr)
    run_permissive_sales(spark, src, dst)
    reread = spark.read.option("header", True).schema("category string, total_sales double").csv(dst)
    assert reread.count() == 7
