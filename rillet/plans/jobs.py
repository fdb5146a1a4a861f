"""End-to-end batch jobs: files in, stored results out, results read back.

* :func:`run_strict_sales` - raw export lines to a ``category TAB total`` text file, read
  back and ranked by revenue;
* :func:`run_permissive_sales` - export lines read as headerless TSV, counted, previewed,
  totalled per category and written as ranked CSV;
* :func:`run_water` - headered water CSV files to three Parquet datasets (top consumers,
  yearly trend, at-risk records), with the risk distributions and a row-count summary.

Every job takes input and output locations, writes with ``overwrite`` and reads nested
landing folders recursively.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field as dc_field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rillet.functions import field, round_cents, round_half_up, split_fields
from rillet.operators import rank_by, row_count
from rillet.plans.water import at_risk, risk_by_country, risk_by_year, top_consumers, yearly_trend
from rillet.session import reliable_checkpoint
from rillet.sinks import write_csv, write_key_value, write_parquet
from rillet.sources import permissive_records, read_delimited, strict_records
from rillet.sources.water_csv import by_file_header

log = logging.getLogger(__name__)


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).text(path)


def run_strict_sales(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Strict revenue per category from every line of every file under ``source``.

    Malformed lines are dropped silently; totals are ``Math.round(sum * 100) / 100``. The
    result is stored under ``target`` as one key-sorted ``category TAB total`` text file and
    the stored file is read back, ranked by total (largest first, ties by category).
    """
    lines = _read_text(spark, source)
    totals = (strict_records(lines, line="value").groupBy("category")
              .agg(round_cents(F.sum("amount")).alias("total_sales")))
    write_key_value(totals, target, "category", "total_sales", single_file=True)
    stored = split_fields(F.col("value"))
    back = spark.read.text(target).select(
        field(stored, 1).alias("category"), field(stored, 2).try_cast("double").alias("total_sales"))
    return rank_by(back, "total_sales", ["category"])


@dataclass
class PermissiveSalesRun:
    records_read: int
    preview: list[Row]
    result: DataFrame


def run_permissive_sales(spark: SparkSession, source: str, target: str,
                         preview_rows: int = 5) -> PermissiveSalesRun:
    """Revenue per category from the export read as headerless tab-separated values.

    Reports the number of records and the first ``preview_rows`` records (by file path, then
    position in the file), writes the ranked totals as CSV with a header under ``target``,
    replacing older output, and returns the stored file read back.
    Besides the preview the input is scanned once: the per-category aggregate also counts records, and it is
    pinned in the shared checkpoint folder before both the count and the write read it.
    """
    lines = _read_text(spark, source).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    place = ("_file", "_block", "_row")
    records = permissive_records(lines, line="value", keep=place)
    head = records.orderBy(*place).drop(*place).limit(preview_rows).collect()
    per_category = reliable_checkpoint(records.groupBy("category").agg(
        round_half_up(F.sum("amount"), 2).alias("total_sales"), F.count("*").alias("_n")))
    n = per_category.agg(F.sum("_n")).first()[0] or 0
    log.info("records read: %d", n)
    for row in head:
        log.info("record: %s", row)
    ranked = rank_by(per_category.select("category", "total_sales"), "total_sales", ["category"])
    write_csv(ranked, target, header=True)
    stored = read_delimited(spark, target, header=True, schema=ranked.schema)
    return PermissiveSalesRun(n, head, rank_by(stored, "total_sales", ["category"]))


def read_water_csv(spark: SparkSession, source: str) -> DataFrame:
    """Every data line of the water CSV files under ``source``, bound by each file's own
    header: short column names, year an int, measures doubles (unreadable cells NULL)."""
    return by_file_header(_read_text(spark, source).select("_metadata.file_path", "value"), "value", "file_path")


@dataclass
class WaterRun:
    outputs: dict[str, str]
    summary: DataFrame
    risk_by_country: DataFrame
    risk_by_year: DataFrame
    extra: dict[str, DataFrame] = dc_field(default_factory=dict)


def output_summary(outputs: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named output, one row per output."""
    parts = [row_count(df).select(F.lit(name).alias("output"), "n_rows")
             for name, df in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_water(spark: SparkSession, source: str, target: str) -> WaterRun:
    """The water job: typed panel, then top consumers, yearly trend and at-risk records as
    Parquet datasets under ``target``; the at-risk dataset is read back for its
    distributions by country and by year. The typed panel is stored once and reused, so the
    CSV files are parsed a single time and lost executors recompute nothing upstream."""
    panel_path = os.path.join(target, "panel")
    write_parquet(read_water_csv(spark, source), panel_path)
    panel = spark.read.parquet(panel_path)
    outputs = {"top_consumers": top_consumers(panel), "yearly_trend": yearly_trend(panel),
               "at_risk": at_risk(panel)}
    paths = {}
    for name, df in outputs.items():
        paths[name] = os.path.join(target, name)
        write_parquet(df, paths[name])
    stored = {name: spark.read.parquet(p) for name, p in paths.items()}
    risk = stored["at_risk"]
    run = WaterRun(paths, output_summary(stored), risk_by_country(risk), risk_by_year(risk))
    for row in run.summary.collect():  # one row per output
        log.info("%s: %d rows", row.output, row.n_rows)
    for title, dist, shown in (("at-risk records per country", run.risk_by_country, 20),
                               ("at-risk records per year", run.risk_by_year, 25)):
        log.info("%s (first %d): %s", title, shown, dist.limit(shown).collect())
    return run
