"""Incremental ingestion, streaming totals and merges on landing folders the tests build:
files arrive in two rounds and every job is stopped and restarted in between."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from rillet.plans import export_lines
from rillet.streaming import (
    current_totals,
    ingest_export_files,
    latest_per_key,
    merge_category_totals,
    stream_category_totals,
    stream_daily_revenue,
)
from tests.compare import diff_rows


def _lines(n_files: int = 6, per_file: int = 40):
    """Made-up landing files: one per day, a few late, re-sent and broken lines in each."""
    rows, line_id = [], 0
    for f in range(n_files):
        landed = f"2012-01-{10 + 3 * f:02d} 23:00:00"
        for i in range(per_file):
            day = 10 + 3 * f - (7 if i % 13 == 0 else i % 3)
            amount = "n/a" if i % 17 == 0 else f"{(i * 7 + f) % 90}.{i % 100:02d}"
            line = f"2012-01-{day:02d}\t10:00\tCity{i % 4}\tCat{i % 3}\t{amount}\tCash"
            rows.append((line_id, landed, f"feeds/f{f}.tsv", "" if i % 19 == 0 else line))
            line_id += 1
    return rows


@pytest.fixture(scope="module")
def lines(spark):
    df = spark.createDataFrame(_lines(), "line_id long, landed_at string, source_file string, line string")
    return df.select("line_id", F.to_timestamp("landed_at").alias("landed_at"), "source_file", "line")


def _stage(lines, landing: str, files: list[str]) -> None:
    for name in files:
        path = os.path.join(landing, name.replace("/", "_"))
        lines.where(F.col("source_file") == name).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + int(name[-5])
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (stamp, stamp))


def _rounds(lines, landing):
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    return [files[:3], files[3:]]


def test_ingest_restarts_without_loss_or_repeats(spark, lines):
    work = tempfile.mkdtemp(prefix="rillet-ingest-")
    landing, table, ck = (os.path.join(work, p) for p in ("landing", "table", "ck"))
    for files in _rounds(lines, landing):
        _stage(lines, landing, files)
        ingest_export_files(spark, landing, table, ck, max_files_per_batch=1)
    ingest_export_files(spark, landing, table, ck)
    got = spark.read.parquet(table)
    want = export_lines.clean_strict(lines)
    assert got.count() == got.select("line_id").distinct().count() == want.count()
    assert not diff_rows([tuple(r) for r in got.select("line_id", "category", "amount").collect()],
                         [tuple(r) for r in want.select("line_id", "category", "amount").collect()])


def test_stream_totals_equal_batch_totals(spark, lines):
    work = tempfile.mkdtemp(prefix="rillet-totals-")
    landing, table, ck = (os.path.join(work, p) for p in ("landing", "updates", "ck"))
    for files in _rounds(lines, landing):
        _stage(lines, landing, files)
        stream_category_totals(spark, landing, table, ck, max_files_per_batch=2)
    got = latest_per_key(spark, table, ["category"], ["total_amount", "n_lines"]).collect()
    want = (export_lines.clean_strict(lines).groupBy("category")
            .agg(F.sum("amount"), F.count("*")).collect())
    assert not diff_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_watermarked_daily_revenue_keeps_every_must_count_line(spark, lines):
    work = tempfile.mkdtemp(prefix="rillet-daily-")
    landing, table, ck, closed = (os.path.join(work, p) for p in ("landing", "updates", "ck", "closed"))
    for files in _rounds(lines, landing):
        _stage(lines, landing, files)
        stream_daily_revenue(spark, landing, table, ck, max_files_per_batch=1, closed=closed)
    got = {r.sale_date: (r.revenue, r.n_lines) for r in
           latest_per_key(spark, table, ["sale_date"], ["revenue", "n_lines"]).collect()}
    emitted = spark.read.parquet(closed).collect()
    assert len(emitted) == len({r.sale_date for r in emitted})
    newest = max(got)
    import datetime as _dt
    assert {r.sale_date for r in emitted} <= {d for d in got if d < newest - _dt.timedelta(days=2)}
    assert len(emitted) >= len(got) // 2
    for r in emitted:
        assert (r.revenue, r.n_lines) == got[r.sale_date]
    kept = export_lines.clean_strict(lines).join(lines.select("line_id", "line", "landed_at"), "line_id")
    rows = sorted(kept.collect(), key=lambda r: (r.landed_at, r.line_id))
    latest, by_file, must, every = None, {}, {}, {}
    for r in rows:
        by_file.setdefault(r.source_file, []).append(r)
    import datetime as dt
    for name in sorted(by_file, key=lambda n: by_file[n][0].landed_at):
        dates = []
        for r in by_file[name]:
            d = dt.date.fromisoformat(r.line.split("\t")[0])
            every[d] = every.get(d, 0) + 1
            if latest is None or d >= latest - dt.timedelta(days=2):
                must[d] = must.get(d, 0) + 1
            dates.append(d)
        latest = max([latest] + dates) if latest else max(dates)
    for d, n_must in must.items():
        assert d in got and n_must <= got[d][1] <= every[d]


def test_merge_is_idempotent_and_equals_recomputation(spark, lines):
    store = tempfile.mkdtemp(prefix="rillet-merge-")
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    first = lines.where(F.col("source_file").isin(files[:2]))
    assert merge_category_totals(spark, store, first) == 2
    assert merge_category_totals(spark, store, lines) == len(files) - 2
    assert merge_category_totals(spark, store, first) == 0
    got = current_totals(spark, store).collect()
    kept = export_lines.clean_strict(lines).join(lines.select("line_id", "landed_at"), "line_id")
    want = kept.groupBy("category").agg(
        F.sum("amount"), F.count("*"), F.max(F.struct("landed_at", "source_file")).source_file).collect()
    assert not diff_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_ingest_stopped_mid_stream_resumes_without_loss_or_repeats(spark, lines):
    work = tempfile.mkdtemp(prefix="rillet-stop-")
    landing, table, ck = (os.path.join(work, p) for p in ("landing", "table", "ck"))
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    _stage(lines, landing, files)
    query = ingest_export_files(spark, landing, table, ck, max_files_per_batch=1, wait=False)
    deadline = time.time() + 120
    while query.isActive and query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    ingest_export_files(spark, landing, table, ck, max_files_per_batch=2)
    got = spark.read.parquet(table)
    want = export_lines.clean_strict(lines)
    assert got.count() == got.select("line_id").distinct().count() == want.count()
